"""A small synthetic bank dataset for tests, in which nearly every value is an edge case.

Only the constraints of the real tables hold: keys are non-null, ingestion sequence numbers are unique,
and rows sharing a key are exact duplicates in those tables without sequence numbers that guarantee it.
"""

import math
import random
from datetime import date, datetime, timedelta

from tallyhouse.sources.catalog import TABLES
from tallyhouse.tasks import FRAUD, TASKS
from tests.support import write_bank

# All names and strings are synthetic and deliberately malformed.
TEXTS = (
    None,
    "",
    " ",
    "NA",
    " NA",
    "none",
    "unknown",
    "Yes",
    "YES\t",
    "\xa0no",
    "No\N{EM SPACE}",
    "active",
    " Mortgage",
    "credit_card",
    "Zoë",
    "ΩΜΕΓΑ",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "0042",
    "#tag",
    'say "hi", twice',
    "back\\slash\\",
    'a\\"b',
    "two\nlines",
    "old\rmac",
    "dos\r\nline",
    '"',
    '""',
    'nul\0"\0',
)
NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1.0,
    3.0,
    12.0,
    12.0,
    36.0,
    84.0,
    12.5,
    0.125,
    -7.0,
    850.0,
)
# Timestamps span the night daylight saving time ends in much of North America.
BASE_TIMESTAMP = datetime(2025, 11, 1, 12)


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    customers, merchants, businesses, loans, transactions = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("CMBLT", (90, 25, 90, 90, 400), strict=True)
    )

    def sample_skewed_key(ids):
        return rng.choice(
            [
                ids[0],
                rng.choice(ids),
                rng.choice([*ids, "ORPHAN-100-10000", f" {ids[1]}", "c2"]),
            ]
        )

    def make_rows(name, keys, add_duplicates=True):
        rows = [_random_row(rng, name) | key for key in keys]
        return rows + (
            rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 3
            if add_duplicates
            else []
        )

    months = ["2025-09", "2025-10", "2025-11", "2025-12"]
    tables = {
        "bank_customers": make_rows(
            "bank_customers", [{"customer_id": key} for key in customers]
        ),
        "products": make_rows(
            "products",
            [
                {
                    "account_id": f"A{n % 170}",
                    "customer_id": sample_skewed_key(customers),
                }
                for n in range(200)
            ],
        ),
        "digital_activity": make_rows(
            "digital_activity",
            [{"customer_id": key} for key in [*customers[5:], "C1 "]],
        ),
        "merchants": make_rows(
            "merchants",
            [
                {
                    "merchant_id": key,
                    "merchant_category": rng.choice(
                        ["gas", " GAS", "travel", "dining", None]
                    ),
                    "is_international": rng.choice(["Yes", "no ", "No", "maybe", None]),
                }
                for key in merchants
            ],
        ),
        "card_transactions": make_rows(
            "card_transactions",
            [
                {
                    "row_no": 2**53 + 3 * n,
                    "transaction_id": key,
                    "customer_id": sample_skewed_key(customers),
                    "merchant_id": sample_skewed_key(merchants),
                    "is_fraud": rng.choice([0, 0, 1, None]),
                }
                for n, key in enumerate(
                    rng.sample(
                        transactions + transactions[:40] + [transactions[0]] * 40, 480
                    )
                )
            ],
            add_duplicates=False,
        ),
        "businesses": make_rows(
            "businesses", [{"business_id": key} for key in businesses]
        ),
        "financials": make_rows(
            "financials",
            [
                {"business_id": key, "reporting_month": month}
                for key in [*businesses[3:], "b4"]
                for month in rng.sample(months, rng.randint(1, 4))
            ],
        ),
        "business_loans": make_rows(
            "business_loans",
            [
                {"loan_id": f"D{n}", "business_id": sample_skewed_key(businesses)}
                for n in range(80)
            ],
        ),
        "loans": make_rows(
            "loans",
            [
                {
                    "row_no": n - 20,
                    "loan_id": key,
                    "borrower_id": sample_skewed_key(customers),
                }
                for n, key in enumerate(rng.sample(loans + loans[:15], 105))
            ],
            add_duplicates=False,
        ),
        "payment_history": make_rows(
            "payment_history",
            [
                {"loan_id": key, "month_number": month}
                for key in [*loans, "L"]
                for month in rng.sample(range(1, 13), rng.randint(0, 5))
            ],
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    outcomes = [
        {
            "entity_id": entity_id,
            "task": task.name,
            "split": (
                "eval" if task is FRAUD else rng.choice(["train", "train", "eval"])
            ),
            "flag": rng.randint(0, 1),
            "amount": _random_value(rng, "double") if task.is_dual else None,
        }
        for task, ids in zip(
            TASKS, (customers, transactions[:150], businesses, loans), strict=True
        )
        for entity_id in [*ids, f"{task.prefix}-unknown"]
    ]
    return write_bank(
        output_dir,
        **tables,
        outcomes=outcomes,
        submissions=_random_submissions(rng, outcomes),
    )


def _random_row(rng, table_name):
    return {
        column: _random_value(rng, dtype.simpleString())
        for column, dtype in TABLES[table_name].columns.items()
    }


def _random_value(rng, dtype):
    if dtype == "string":
        return rng.choice(TEXTS)
    if dtype == "double":
        return rng.choice([rng.choice(NUMBERS), round(rng.uniform(-50, 2000), 3)])
    if dtype == "date":
        return rng.choice(
            [None, date(2024, 1, 31), date(2023, 12, 1), date(1900, 2, 28)]
        )
    if dtype == "timestamp_ntz" and rng.random() < 0.95:
        return BASE_TIMESTAMP + timedelta(
            hours=rng.randint(0, 60), microseconds=rng.choice([0, 0, 0, 1])
        )
    return None


def _random_submissions(rng, outcomes):
    valid = ["0.5", " 0.5", "5e-1 ", ".25", "1.", "+1", "0", "-0.0", "-3.1e-02", "7"]
    invalid = [
        "",
        None,
        "NA",
        " NA",
        "inf",
        "1e999",
        "0x10",
        "1d",
        "1,5",
        "\t1",
        "1\n",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    team_configs = {
        "plain": {},
        "_tied +50% [b]": {
            "predictions": valid,
            "flags": ["0.9", "-0.5", "1.9", "1e0"],
            "header": reversed,
        },
        "extras": {
            "more_ids": [None, "", "NA", "nobody", 'a,"b"\nc'],
            "repeats": 40,
            "header": lambda h: ["fold", *h],
        },
        "constant": {"predictions": ["0.5"], "flags": ["0"]},
        "also constant": {"predictions": ["0.5"], "flags": ["0"]},
        "junk": {
            "predictions": valid + invalid,
            "flags": ["0", "1", "2", "-1", "yes", None],
        },
        "short": {"skip": 3},
        "misnamed/π": {
            "header": lambda names: [names[0].upper(), *names[1:-1], "other"]
        },
        ".hidden": {},
    }
    rows = [{"team": "lost", "task": "submission", "header": "id", "entity_id": "C1"}]
    for team, config in team_configs.items():
        for task in TASKS:
            ids = [
                row["entity_id"]
                for row in outcomes
                if (row["task"], row["split"]) == (task.name, "eval")
            ]
            ids = (
                ids[config.get("skip", 0) :]
                + config.get("more_ids", [])
                + ids[:1] * config.get("repeats", 0)
            )
            header = ",".join(
                config.get("header", list)(list(task.prediction_fields.values()))
            )
            rows += [
                {
                    "team": team,
                    "task": task.name,
                    "header": header,
                    "entity_id": entity_id,
                    "prediction": rng.choice(
                        config.get("predictions", [repr(rng.random())])
                    ),
                    "predicted_flag": (
                        rng.choice(config.get("flags", ["0", "1"]))
                        if task.is_dual
                        else None
                    ),
                }
                for entity_id in ids
            ]
    return [row | {"row_no": n} for n, row in enumerate(rng.sample(rows, len(rows)))]
