"""Survival analysis of time to default, treating non-defaulted loans as censored rather than as last-day defaults.

The model job writes ``predictions``, ``training_loans`` (counts by outcome), ``weights``,
``baseline_hazard`` and ``metrics`` evaluated against the answer key. The comparison job writes ``report``,
and the hazard ratio job writes ``hazard_ratios``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.frames import alias_columns, rows_from, create_local_df, union_all
from tallyhouse.functions.numbers import as_flag
from tallyhouse.metrics.curves import cumulative_confusion, roc_auc
from tallyhouse.metrics.pointwise import rmse
from tallyhouse.metrics.suites import unpivot_metrics
from tallyhouse.models.linear import LinearModel, fit_linear, fit_logistic
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.survival import (
    fit_proportional_hazards,
    hazard_ratio_tests,
    is_valid_duration,
)
from tallyhouse.models.survival_metrics import concordance_index, horizon_scores
from tallyhouse.plans.training import task_examples
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.tasks import LOAN_DEFAULT

EARLY_DEFAULT_DAYS = (365, 730)
HORIZON_DAYS = 1095


@releases_scratch
def loan_survival_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out loan's hazard ratio, one- and two-year default probabilities and expected survival days.

    Fits a proportional hazards model to the standardized loan features. Expected survival time is restricted
    to the first three years. Training loans without a finite, positive duration are excluded.
    """
    examples = task_examples(spark, input_dir, LOAN_DEFAULT).standardized(
        unless_untrained=True
    )
    model = fit_proportional_hazards(examples.train, "amount", "flag")
    hazard_ratio = col("hazard_ratio")
    prediction_cols = {
        f"default_by_{days}": model.event_probability(hazard_ratio, days)
        for days in EARLY_DEFAULT_DAYS
    }
    prediction_cols["expected_days"] = model.expected_time(hazard_ratio, HORIZON_DAYS)
    eval_df = examples.held_out.select(
        "entity_id", "flag", "amount", model.hazard_ratio().alias("hazard_ratio")
    )
    scored_df = materialize(eval_df.withColumns(prediction_cols))

    predictions_df = scored_df.select(
        col("entity_id").alias("loan_id"), hazard_ratio, *prediction_cols
    )
    baseline_df = model.baseline.withColumnsRenamed(
        {"time": "day", "n_events": "n_defaults"}
    ).drop("next_time")
    confusion_df = cumulative_confusion(
        scored_df.withColumnRenamed("default_by_730", "prediction"), []
    )
    rmse_df = scored_df.agg(rmse("amount", "expected_days").alias("expected_days_rmse"))
    tables = {
        "predictions": predictions_df,
        "training_loans": _count_loan_outcomes(examples.train.rows),
        "weights": create_local_df(
            spark, model.log_ratio.weights.items(), "feature STRING, weight DOUBLE"
        ),
        "baseline_hazard": baseline_df.orderBy("day"),
        "metrics": unpivot_metrics(
            rmse_df, confusion_df.agg(roc_auc().alias("default_by_730_auc_roc"))
        ),
    }
    publish_tables(spark, tables, output_dir)
    return predictions_df


@releases_scratch
def loan_hazard_ratios(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each loan feature's hazard ratio per standard deviation and test the proportional hazards assumption.

    The survival model assumes each effect is constant over time. A ``drift_z_score`` far from 0 indicates
    a time-varying effect, so the model misestimates the risk of early versus late defaults. Only the
    training loans are used. See ``models.survival.hazard_ratio_tests`` for the output columns.
    """
    examples = task_examples(spark, input_dir, LOAN_DEFAULT).standardized(
        unless_untrained=True
    )
    hazard_ratios_df = hazard_ratio_tests(examples.train, "amount", "flag")
    publish_tables(spark, {"hazard_ratios": hazard_ratios_df}, output_dir)
    return hazard_ratios_df


@releases_scratch
def compare_survival_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark proportional hazards against models that ignore censoring, using censoring-aware metrics.

    The ``linear`` model treats each loan's last observed day as its default day. The ``logistic`` models, one per
    horizon, treat loans censored before the horizon as non-defaults. Returns one row per ``model``, ``metric``
    and ``horizon_days``, evaluated on the held-out loans. Concordance covers all durations, so its horizon is null.
    """
    examples = task_examples(spark, input_dir, LOAN_DEFAULT).standardized()
    train = examples.train.where(is_valid_duration("amount"))
    eval_df = examples.held_out
    trainers = {
        days: partial(_fit_default_model, train, days) for days in EARLY_DEFAULT_DAYS
    }
    trainers["hazards"] = partial(fit_proportional_hazards, train, "amount", "flag")
    trainers["linear"] = partial(fit_linear, train, "amount")
    models = run_concurrently(spark, trainers)

    hazards_model = models["hazards"]
    horizon_columns = {days: f"default_by_{days}" for days in EARLY_DEFAULT_DAYS}
    risks = {
        "hazards": hazards_model.log_ratio.margin(),
        "linear": -models["linear"].margin(),
    }
    risk_df = eval_df.select(
        "amount",
        "flag",
        rows_from({"model": name, "risk": risk} for name, risk in risks.items()),
    )
    hazards_df = logistic_df = eval_df
    for days, name in horizon_columns.items():
        hazards_df = hazards_df.withColumn(
            name, hazards_model.event_probability(hazards_model.hazard_ratio(), days)
        )
        logistic_df = models[days].predict(logistic_df, name)
    predictions_by_model = {"hazards": hazards_df, "logistic": logistic_df}
    predictions_df = union_all(
        df.withColumn("model", lit(name)) for name, df in predictions_by_model.items()
    )

    def compute_concordance() -> DataFrame:
        concordance_df = concordance_index(risk_df, ["model"], "amount", "flag", "risk")
        return concordance_df.select(
            "model",
            *alias_columns({"metric": lit("concordance"), "value": "concordance"}),
        )

    def compute_horizon_metrics() -> DataFrame:
        scores_df = horizon_scores(
            predictions_df, ["model"], "amount", "flag", horizon_columns
        )
        unpivoted_df = scores_df.unpivot(
            ["model", "horizon"], ["auc_roc", "brier_score"], "metric", "value"
        )
        return unpivoted_df.select(
            "model", "metric", col("horizon").cast("int").alias("horizon_days"), "value"
        )

    metrics = run_concurrently(
        spark,
        {"at_horizons": compute_horizon_metrics, "over_all_days": compute_concordance},
    )
    report_df = materialize(union_all(metrics.values(), allow_missing=True)).orderBy(
        "metric", "horizon_days", "model"
    )
    publish_tables(spark, {"report": report_df}, output_dir)
    return report_df


def _fit_default_model(train: TrainingRows, days: int) -> LinearModel:
    labelled_df = train.rows.withColumn(
        "flag", as_flag(col("flag").eqNullSafe(1) & (col("amount") <= days))
    )
    return fit_logistic(TrainingRows(labelled_df, train.key, train.features), "flag")


def _count_loan_outcomes(train: DataFrame) -> DataFrame:
    has_valid_duration = is_valid_duration("amount")
    has_defaulted = col("flag").eqNullSafe(1)
    return train.agg(
        count_if(has_valid_duration & has_defaulted).alias("n_defaulted"),
        count_if(has_valid_duration & ~has_defaulted).alias("n_censored"),
        count_if(~has_valid_duration).alias("n_left_out"),
    )
