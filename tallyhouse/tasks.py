"""The four prediction tasks, with the column names of their label and prediction files."""

from dataclasses import dataclass
from enum import Enum

TRAIN, EVAL, TEST = "train", "eval", "test"


class TaskKind(Enum):
    """Type of prediction task. Each value lists its metrics in leaderboard order."""

    RANKING = ("auc_roc", "prec_100", "prec_500", "prec_1000", "map_1000")
    RARE_EVENT = ("auc_pr", "f1", "recall_at_5fpr")
    DUAL_TARGET = ("rmse", "mae", "r2", "auc_roc", "f1")

    @property
    def metrics(self) -> tuple[str, ...]:
        return self.value


@dataclass(frozen=True)
class Task:
    """Prediction task definition. Only dual-target tasks have amount and predicted flag columns."""

    name: str
    kind: TaskKind
    prefix: str
    primary_metric: str
    entity_table: str
    id_column: str
    flag_column: str
    prediction_column: str
    amount_column: str | None = None
    predicted_flag_column: str | None = None
    whole_amounts: bool = False

    @property
    def is_dual(self) -> bool:
        return self.kind is TaskKind.DUAL_TARGET

    @property
    def prediction_fields(self) -> dict[str, str]:
        """Mapping from ``submissions`` columns to the column names required in a prediction file."""
        fields = {"entity_id": self.id_column, "prediction": self.prediction_column}
        if self.is_dual:
            fields["predicted_flag"] = self.predicted_flag_column
        return fields

    @property
    def label_fields(self) -> dict[str, str]:
        """Mapping from ``outcomes`` columns to the column names in a training or ground-truth file."""
        amount_field = {"amount": self.amount_column} if self.is_dual else {}
        return {"entity_id": self.id_column, **amount_field, "flag": self.flag_column}


ADOPTION = Task(
    name="product_recommendation",
    kind=TaskKind.RANKING,
    prefix="pr",
    primary_metric="auc_roc",
    entity_table="bank_customers",
    id_column="customer_id",
    flag_column="adopted_new_product",
    prediction_column="adoption_probability",
)
FRAUD = Task(
    name="fraud_detection",
    kind=TaskKind.RARE_EVENT,
    prefix="fd",
    primary_metric="auc_pr",
    entity_table="card_transactions",
    id_column="transaction_id",
    flag_column="is_fraud",
    prediction_column="fraud_probability",
)
CASHFLOW = Task(
    name="cashflow_shortfall",
    kind=TaskKind.DUAL_TARGET,
    prefix="cf",
    primary_metric="r2",
    entity_table="businesses",
    id_column="business_id",
    flag_column="shortfall_flag",
    prediction_column="predicted_shortfall_amount",
    amount_column="cashflow_shortfall_amount",
    predicted_flag_column="predicted_shortfall_flag",
)
LOAN_DEFAULT = Task(
    name="loan_default",
    kind=TaskKind.DUAL_TARGET,
    prefix="ld",
    primary_metric="r2",
    entity_table="loans",
    id_column="loan_id",
    flag_column="default_flag",
    prediction_column="predicted_days_to_default",
    amount_column="days_to_early_default",
    predicted_flag_column="predicted_default_flag",
    whole_amounts=True,
)

TASKS = (ADOPTION, FRAUD, CASHFLOW, LOAN_DEFAULT)
PROBABILITY_TASKS = (ADOPTION, FRAUD)
DUAL_TASKS = (CASHFLOW, LOAN_DEFAULT)
