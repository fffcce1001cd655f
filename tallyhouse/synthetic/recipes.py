"""Clean synthetic examples of known difficulty for each prediction task."""

from pyspark.sql import DataFrame

from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.models.examples import Examples
from tallyhouse.operators.binning import censored_duration, signed_rescale
from tallyhouse.operators.splits import split_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.synthetic.signal import (
    ClassSignal,
    LinearSignal,
    with_class_signal,
    with_linear_signal,
)
from tallyhouse.tasks import ADOPTION, CASHFLOW, FRAUD, LOAN_DEFAULT, Task

# How much signal each task's features carry.
SIGNALS = {
    ADOPTION: ClassSignal(
        10, 7, class_shares=(0.65, 0.35), separation=0.5, redraw_rate=0.08
    ),
    FRAUD: ClassSignal(
        10, 7, class_shares=(0.97, 0.03), separation=0.4, redraw_rate=0.03
    ),
    CASHFLOW: LinearSignal(12, 6, noise=250.0),
    LOAN_DEFAULT: LinearSignal(12, 6, noise=180.0),
}
_TRAIN_SHARE = 0.70


def generate_signal_examples(
    ids: DataFrame, task: Task, seed: int = DEFAULT_SEED
) -> Examples:
    """Generate one labelled example per id in a single-column DataFrame of distinct ids, split 70/30."""
    entities = ids.toDF("entity_id")
    draws = Draws("entity_id", seed)
    signal = SIGNALS[task]
    if not task.is_dual:
        labelled_df = materialize(
            with_class_signal(entities, draws, signal)
        ).withColumnRenamed("label", "flag")
    elif task is CASHFLOW:
        amounts = signed_rescale(
            materialize(with_linear_signal(entities, draws, signal)), "target"
        )
        labelled_df = amounts.withColumnsRenamed(
            {"scaled_amount": "amount", "is_negative": "flag"}
        )
    else:
        durations = censored_duration(
            materialize(with_linear_signal(entities, draws, signal)), "target"
        )
        labelled_df = durations.withColumnsRenamed(
            {"duration_days": "amount", "is_event": "flag"}
        )
    return Examples(
        split_rows(labelled_df, draws["split"], _TRAIN_SHARE),
        [f"x{n}" for n in range(signal.n_features)],
    )
