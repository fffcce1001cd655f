"""Declarative specs for generating labelled synthetic tables."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, initcap, lit

from tallyhouse.frames import alias_columns
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.functions.identifiers import (
    fake_email,
    fake_name,
    fake_phone,
    fake_street,
    fake_word,
)
from tallyhouse.operators.binning import compute_ranges
from tallyhouse.synthetic.faults import inject_one_null_per_row
from tallyhouse.synthetic.pools import Pool, with_identities
from tallyhouse.synthetic.signal import ClassSignal, with_class_signal


def _fake_proper_noun(draws: Draws) -> Column:
    return initcap(fake_word(draws))


IDENTITY_KINDS: Mapping[str, Callable[[Draws], Column]] = {
    "name": lambda draws: fake_name(
        _fake_proper_noun(draws["first"]), _fake_proper_noun(draws["last"])
    ),
    "email": fake_email,
    "phone": lambda draws: fake_phone(draws, " - "),
    "street": lambda draws: fake_street(
        draws["house"], _fake_proper_noun(draws["name"])
    ),
    "id": lambda draws: concat_ws(
        "-", draws["head"].integer(10, 900), draws["tail"].integer(1000, 90_000)
    ),
    "blank": lambda draws: lit(""),
}
# Label generators that sample from pools of existing customer names and cities.
POOLED_KINDS = ("full_name", "city")

REPORTS_FOLDER = "reports"
_TABLE_NAME = re.compile(r"[^\W_][\w .-]*")
# A leading underscore is reserved for the library's internal columns.
_COLUMN_NAME = re.compile(r"[^_.`*][^.`]*")
_REPORT_COLUMNS = ("split", "flag", "prediction")


@dataclass(frozen=True)
class GeneratedLabels:
    """Randomly generated category labels. ``generator`` must be in ``IDENTITY_KINDS`` or ``POOLED_KINDS``."""

    generator: str
    n_categories: int

    def __post_init__(self) -> None:
        if (
            self.generator not in (*IDENTITY_KINDS, *POOLED_KINDS)
            or self.n_categories < 1
        ):
            raise ValueError(
                f"Labels need n_categories and one of {', '.join((*IDENTITY_KINDS, *POOLED_KINDS))}."
            )

    def draw(
        self, spark: SparkSession, seed: int, column: str, pools: Sequence[Pool]
    ) -> list[str]:
        """Sample ``n_categories`` labels independently for a column and return the distinct values."""
        ids_df = spark.range(self.n_categories, numPartitions=1)
        draws = Draws("id", seed)["labels"][column]
        if self.generator in POOLED_KINDS:
            labels_df = with_identities(ids_df, draws, *pools).select(
                "id", self.generator
            )
        else:
            labels_df = ids_df.select("id", IDENTITY_KINDS[self.generator](draws))
        return list(dict.fromkeys(label for _, label in sorted(labels_df.collect())))


@dataclass(frozen=True)
class TableSpec:
    """Specification of a synthetic table. The JSON form is a single object with these field names.

    The table has ``n_rows`` rows, or one per ``row_no`` of the catalog table ``rows_from``. Each
    ``numeric`` column (given as inclusive integer bounds) and ``categorical`` column is binned from one
    informative feature of a class signal. A categorical column lists its labels or generates them, as in
    ``{"generator": "city", "n_categories": 100}``. ``identity`` columns carry no signal: each names
    one of ``IDENTITY_KINDS``, or is ``{"sql": ...}`` with a Spark SQL expression over ``row_no``.
    ``classes`` maps each label to its proportion; signal reports treat the second as the positive class.
    """

    name: str
    classes: Mapping[str, float]
    n_rows: int | None = None
    rows_from: str | None = None
    numeric: Mapping[str, Sequence[int]] = field(default_factory=dict)
    categorical: Mapping[str, Sequence[str] | Mapping[str, str | int]] = field(
        default_factory=dict
    )
    identity: Mapping[str, str | Mapping[str, str]] = field(default_factory=dict)
    label_column: str = "event_label"
    separation: float = 1.0
    redraw_rate: float = 0.03
    missing_share: float = 0.0
    signal_report: bool = False
    publish_to: str | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (self.n_rows is None) == (self.rows_from is None):
            raise ValueError("A spec needs exactly one of n_rows and rows_from.")
        for column, kind in self.identity.items():
            if isinstance(kind, str) and kind not in IDENTITY_KINDS:
                raise ValueError(
                    f"{column}: {kind!r} is none of {', '.join(IDENTITY_KINDS)}."
                )
        if not _TABLE_NAME.fullmatch(self.name) or self.name.lower() == REPORTS_FOLDER:
            raise ValueError(f"{self.name!r} can't name the table's folder.")
        used_names = {"row_no", *(_REPORT_COLUMNS if self.signal_report else ())}
        for column in (
            *self.numeric,
            *self.categorical,
            *self.identity,
            self.label_column,
        ):
            if not _COLUMN_NAME.fullmatch(column) or column.lower() in used_names:
                raise ValueError(
                    f"The column name {column!r} is taken, or starts with _ or holds a dot."
                )
            used_names.add(column.lower())
        self.generated_labels()

    def generated_labels(self) -> dict[str, GeneratedLabels]:
        """Return the label generator for each categorical column that uses one."""
        return {
            name: GeneratedLabels(**cfg)
            for name, cfg in self.categorical.items()
            if isinstance(cfg, Mapping)
        }

    @property
    def needs_pools(self) -> bool:
        return any(
            labels.generator in POOLED_KINDS
            for labels in self.generated_labels().values()
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> "TableSpec":
        return cls(**json.loads(text))


def build_table(
    keys: DataFrame, spec: TableSpec, pools: Sequence[Pool] = ()
) -> DataFrame:
    """Generate a table from ``spec``, one row per ``row_no`` in ``keys``. See ``build_identity_pools`` for ``pools``."""
    sampled = {
        name: gen.draw(keys.sparkSession, spec.seed, name, pools)
        for name, gen in spec.generated_labels().items()
    }
    draws = Draws("row_no", spec.seed)
    features = [*spec.numeric, *spec.categorical]
    signal = ClassSignal(
        len(features),
        len(features),
        list(spec.classes.values()),
        spec.separation,
        spec.redraw_rate,
    )
    signal_df = with_class_signal(keys.select("row_no"), draws, signal)
    ranges = dict(
        zip(
            features,
            compute_ranges(signal_df, [f"x{n}" for n in range(len(features))]),
            strict=True,
        )
    )

    columns = {
        name: ranges[name].to_integers(*bounds).cast("double")
        for name, bounds in spec.numeric.items()
    }
    columns |= {
        name: ranges[name].to_categories(labels)
        for name, labels in {**spec.categorical, **sampled}.items()
    }
    for name, kind in spec.identity.items():
        columns[name] = (
            IDENTITY_KINDS[kind](draws["identity"][name])
            if isinstance(kind, str)
            else expr(kind["sql"])
        )
    label = lit(list(spec.classes))[col("label")].alias(spec.label_column)
    table_df = signal_df.select("row_no", *alias_columns(columns), label)
    return inject_one_null_per_row(
        table_df, draws, spec.missing_share, list(columns), "_blanked"
    ).drop("_blanked")
