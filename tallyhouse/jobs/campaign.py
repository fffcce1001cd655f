"""Build a call list with a learning-to-rank model. Each run writes ``call_list`` and ``metrics``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.metrics.suites import unpivot_metrics, ranking_metrics
from tallyhouse.models.pairwise import fit_pairwise_ranker
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.plans.training import task_examples
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.tasks import ADOPTION


@releases_scratch
def adoption_ranking_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all held-out customers by call priority, using a model trained on every adopter/non-adopter pair.

    ``ranking_score`` is between 0 and 1, and ties are broken by ID. Eval labels are used only for metrics.
    """
    examples = task_examples(spark, input_dir, ADOPTION).standardized(
        unless_untrained=True
    )
    predictions_df = fit_pairwise_ranker(examples.train, "flag").predict(
        examples.held_out, "prediction"
    )
    scored_df = materialize(
        predictions_df.select("entity_id", "split", "flag", "prediction")
    )
    ranked_df = ordinal_rank(
        scored_df, [], [-col("prediction"), "entity_id"], "list_rank"
    )
    column_renames = {"entity_id": ADOPTION.id_column, "prediction": "ranking_score"}
    call_list_df = materialize(
        ranked_df.select(*column_renames, "list_rank").withColumnsRenamed(
            column_renames
        )
    )
    metrics_df = unpivot_metrics(
        ranking_metrics(scored_df, ["split"]).select(*ADOPTION.kind.metrics)
    )
    publish_tables(
        spark,
        {"call_list": call_list_df.orderBy("list_rank"), "metrics": metrics_df},
        output_dir,
    )
    return call_list_df
