"""Synthetic test data derived from the bank's tables, matching their row counts and keys."""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.frames import alias_columns
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.functions.text import clean_category
from tallyhouse.functions.times import iso_date
from tallyhouse.operators.binning import compute_ranges
from tallyhouse.operators.cleaning import normalize_strings
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.entities import read_entities
from tallyhouse.plans.features import LATEST_MONTH
from tallyhouse.plans.fraud_rows import MERCHANT_CATEGORIES
from tallyhouse.sources.catalog import FINANCIAL_MEASURES
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic import expansion, keys
from tallyhouse.synthetic.expansion import Noise
from tallyhouse.synthetic.pools import build_identity_pools, with_identities
from tallyhouse.synthetic.recipes import SIGNALS
from tallyhouse.synthetic.signal import with_class_signal, with_linear_signal
from tallyhouse.synthetic.spec import GeneratedLabels
from tallyhouse.tasks import ADOPTION, CASHFLOW

# Product types in order of adoption, and the business loan types.
PRODUCT_TIERS = (
    "checking",
    "savings",
    "credit_card",
    "mortgage",
    "investment",
    "auto_loan",
)
BUSINESS_LOAN_TYPES = ("term_loan", "line_of_credit", "sba_loan", "equipment_financing")

# Relative noise per reporting month. Older months are less predictive of current values.
MONTH_NOISE = {"2025-10": 0.70, "2025-11": 0.35, "2025-12": 0.02}

# A second loan is about half the size of the first, with a slightly higher interest rate.
SECOND_LOAN = {
    "principal": Noise(0.5, 0.15),
    "monthly_payment": Noise(0.5, 0.15),
    "interest_rate": Noise(1.5, 0.5, additive=True, low=3.0, high=25.0),
}


def classification_signal(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a classification dataset of known difficulty, with ten features and a label per customer."""
    customers = read_entities(spark, folder, "bank_customers")
    return with_class_signal(customers, Draws("customer_id", seed), SIGNALS[ADOPTION])


def regression_signal(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate twelve Gaussian features (six informative) and a noisy regression target per business."""
    businesses = read_entities(spark, folder, "businesses")
    return with_linear_signal(businesses, Draws("business_id", seed), SIGNALS[CASHFLOW])


def surrogate_ids(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each transaction a surrogate ID that leaks neither its original ID nor its arrival order."""
    transactions = materialize(read_entities(spark, folder, "card_transactions"))
    return keys.with_surrogate_ids(
        transactions, Draws("transaction_id", seed), "T", "new_id"
    )


def random_columns(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate independent random categorical, numeric, date and timestamp values for each transaction row."""
    draws = Draws("row_no", seed)
    start_date = draws["start"].day(date(2023, 1, 1), date(2024, 12, 30))
    columns = {
        "status": draws["status"].choice(["active", "closed"], weights=[0.85, 0.15]),
        "loan_type": draws["type"].choice(BUSINESS_LOAN_TYPES),
        "card_digits": draws["digits"].integer(1000, 9998).cast("int"),
        "start_date": start_date,
        "start_text": iso_date(start_date),
        "event_time": draws["time"].minute(
            datetime(2025, 7, 1), datetime(2025, 12, 31, 23, 59)
        ),
        "paid_share": draws["paid"].uniform(0.7, 1.05),
        "days_late": draws["late"].exponential(2.0).cast("int"),
    }
    return read_table(spark, folder, "card_transactions").select(
        "row_no", *alias_columns(columns)
    )


def placeholder_identities(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate clearly fake contact details for each customer, sampling names and cities from the table."""
    pools = build_identity_pools(read_table(spark, folder, "bank_customers"))
    return with_identities(
        read_entities(spark, folder, "bank_customers"),
        Draws("customer_id", seed),
        *pools,
    )


@releases_scratch
def generated_categories(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Map amounts and time gaps to equal-width bins, labelled with up to 100 sampled cities and 100 fake names."""
    transactions = read_table(spark, folder, "card_transactions")
    pools = build_identity_pools(read_table(spark, folder, "bank_customers"))
    ranges = compute_ranges(
        transactions, ["transaction_amount", "hours_since_last_txn"]
    )
    columns = {}
    for (name, generator), value_range in zip(
        {"city": "city", "name": "full_name"}.items(), ranges, strict=True
    ):
        labels = GeneratedLabels(generator, n_categories=100).draw(
            spark, seed, name, pools
        )
        columns |= {
            f"{name}_category": value_range.to_categories(labels),
            f"n_{name}_labels": lit(len(labels)),
        }
    return transactions.select("row_no", *alias_columns(columns))


def quota_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate one merchant slot per 100 transactions, split evenly across categories, with 15% international."""
    n_merchants = read_entities(spark, folder, "card_transactions").count() // 100
    merchants = normalize_strings(
        read_table(spark, folder, "merchants"), ["merchant_category"]
    )
    slots = expansion.allocate_quota_slots(
        merchants, "merchant_category", n_merchants, Fraction(15, 100)
    )
    is_international = when(col("is_flagged"), "Yes").otherwise("No")
    return slots.select(
        "merchant_category", "slot", is_international.alias("is_international")
    )


def expand_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one product row per existing loan for each customer, in typical adoption order."""
    customers = read_entities(spark, folder, "bank_customers", "num_existing_loans")
    products = expansion.expand_tiers(
        customers, "num_existing_loans", PRODUCT_TIERS, "product_type"
    )
    return products.drop("num_existing_loans")


def expand_periods(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a three-month panel from each business's latest financials, with more noise in older months."""
    financials = read_entities(spark, folder, "financials", *FINANCIAL_MEASURES)
    latest = financials.where(col("reporting_month") == LATEST_MONTH).drop(
        "reporting_month"
    )
    panel = expansion.expand_periods(
        latest,
        Draws("business_id", seed),
        "reporting_month",
        MONTH_NOISE,
        FINANCIAL_MEASURES,
    )
    return panel.select(
        "business_id", "reporting_month", "noise_sd", *FINANCIAL_MEASURES
    )


def expand_optional(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a debt row for each loan in the top 60% by principal, plus a smaller second debt for 30% of them."""
    loans = materialize(read_entities(spark, folder, "loans", *SECOND_LOAN))
    debts = expansion.expand_optional_children(
        loans, Draws("loan_id", seed), "principal", 40, 0.30, SECOND_LOAN
    )
    return debts.select("loan_id", "child_no", *SECOND_LOAN)


def assign_weighted_keys(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a new customer ID for each transaction row, weighted by transaction count to preserve key skew."""
    transactions = read_table(spark, folder, "card_transactions")
    txn_counts = transactions.groupBy("customer_id").count()
    candidates = (
        read_entities(spark, folder, "bank_customers")
        .join(txn_counts, "customer_id", "left")
        .select(
            col("customer_id").alias("new_customer_id"),
            (coalesce("count", lit(0)) + 1).alias("weight"),
        )
    )
    return keys.sample_weighted_parents(
        transactions.select("row_no"),
        Draws("row_no", seed),
        materialize(candidates),
        "new_customer_id",
        "weight",
    )


def assign_matching_keys(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a new merchant in the same category for each row, preferring international ones for online purchases."""
    merchants = _read_merchants(spark, folder).withColumnsRenamed(
        {"merchant_category": "wanted_category", "is_international": "wanted_flag"}
    )
    preferred_flag = (
        when(clean_category("is_online") == "yes", "yes")
        .otherwise("no")
        .alias("wanted_flag")
    )
    transactions = read_table(spark, folder, "card_transactions").select(
        "row_no", "merchant_id", preferred_flag
    )
    match_criteria = lookup(transactions, merchants.drop("wanted_flag"), "merchant_id")
    assignments = keys.sample_matching_members(
        match_criteria.select("row_no", "wanted_category", "wanted_flag"),
        Draws("row_no", seed),
        merchants.dropna(),
        key="merchant_id",
        required="wanted_category",
        preferred="wanted_flag",
        fallbacks=["no", "yes"],
    )
    return assignments.withColumnsRenamed(
        {"used_wanted_flag": "used_flag", "merchant_id": "new_merchant_id"}
    )


def merchant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to merchants, partitioned by category and international status."""
    return keys.number_members(
        _read_merchants(spark, folder).dropna(), MERCHANT_CATEGORIES, "merchant_id"
    )


def _read_merchants(spark: SparkSession, folder: str) -> DataFrame:
    merchants = read_entities(spark, folder, "merchants", *MERCHANT_CATEGORIES)
    return materialize(normalize_strings(merchants, MERCHANT_CATEGORIES))
