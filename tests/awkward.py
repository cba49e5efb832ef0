"""Generators for small tables dense in edge cases. All names and values are synthetic.

The data covers duplicate and missing ids, a hot account key, a heavily duplicated row, timestamps
and amounts on rule thresholds, a daylight-saving gap and extreme dates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.schema import ACCOUNT_TYPES, TRANSACTION_TYPES

CUSTOMER_IDS = ["", " c1", "C1", *[f"c{number}" for number in range(30)]]
ACCOUNT_IDS = ["", "a1 ", "𝒶", "ａ", *[f"a{number}" for number in range(45)]]
NAMES = [None, "", "NA", "Zoë", "Zoe\u0308", " Ann", "𝒜nn", 'Ann "A", Jr']
MERCHANTS = [
    None,
    None,
    None,
    "",
    " ",
    "Café",
    "Cafe\u0301",
    "café",
    "𝒮hop",
    "Ｓhop",
    "A\\B",
    "Z",
]
COUNTRIES = [None, "", "North", "North", "North", "north", "South "]
STATUSES = [None, "Active", "Active", "Active", "active", "Closed", "Frozen", "Frozen "]
TRANSACTION_TYPE_VALUES = [None, "deposit", "Deposit", "Deposit", *TRANSACTION_TYPES]
AMOUNTS = [
    None,
    "0",
    "-5",
    "9.99",
    "9.99",
    "9.99",
    "12",
    "12",
    "12",
    "20",
    "4500",
    "5000",
    "9000",
]
AMOUNTS += ["9999.99", "10000"]
BASE_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 9, 2, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 5, 31),
    datetime(2024, 7, 1),
]
OUTLIER_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 55),
    datetime(2999, 12, 31),
]
OFFSET_SECONDS = [0, 0, 0, 300, 600, 1200, 1800, 86_400, 6 * 86_400, 30 * 86_400]
VALID_MONEY_STRINGS = [
    None,
    "1",
    "1.005",
    "-1.005",
    " 7.5 ",
    "+3",
    "007",
    "9999999999999.99",
    "12",
    "5.5",
]
INVALID_MONEY_STRINGS = [
    "",
    "1e3",
    "1,250.00",
    "5.",
    ".5",
    "\t5",
    "5\n",
    "٥",
    "9999999999999.995",
    "NaN",
]
VALID_DATE_STRINGS = [None, "2024-02-29", " 2020-01-01 ", "2021-06-30", "1900-01-01"]
INVALID_DATE_STRINGS = [
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    "2024",
    "2024-01-01T00:00:00",
]
VALID_TIMESTAMP_STRINGS = [
    None,
    "2024-03-10T02:30:00",
    "2024-07-02",
    "2024-07-04 23:59:59.999",
    " 2024-06-30 ",
]
INVALID_TIMESTAMP_STRINGS = [
    "",
    "2024-07-01T24:00:00",
    "2024-07-01T10:00",
    "2024-07-01T10:00:00Z",
    "now",
]
BOOLEAN_STRINGS = [None, "True", "TRUE", "tRuE", "True ", "False", "yes", "1", "true\n"]


def generate_edge_case_tables(seed):
    """Return the six tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def weighted_choice(common, rare, rare_probability=0.1):
        return choice(rare if rng.random() < rare_probability else common)

    def random_amount(amounts):
        amount = choice(amounts)
        return None if amount is None else Decimal(amount)

    def random_date():
        return weighted_choice(
            [date(2023, 10, 1) + timedelta(30 * month) for month in range(8)], [None]
        )

    def random_contact(prefix):
        shared_values = [None, "", " ", f"{prefix}0", f" {prefix.upper()}0 ", "both"]
        return weighted_choice(
            [f"{prefix}{number}" for number in range(60)], shared_values, 0.3
        )

    def make_customer(ids, join_date):
        details = (
            choice(NAMES),
            choice(NAMES[:3]),
            random_contact("mail"),
            random_contact("street"),
            choice(NAMES),
        )
        return (choice(ids), *details, choice(COUNTRIES), join_date)

    def make_account(ids, balance, open_date):
        customer_id = weighted_choice(CUSTOMER_IDS + ["c0"] * 10, [None, "nobody"])
        account_type = choice([None, "OTHER", *ACCOUNT_TYPES])
        return (
            choice(ids),
            customer_id,
            account_type,
            balance,
            open_date,
            choice(STATUSES),
        )

    def random_account_id(extra_ids=()):
        return weighted_choice(
            ACCOUNT_IDS[:40] + ["a0"] * 20 + list(extra_ids), [None, "nowhere"], 0.05
        )

    def make_transaction():
        timestamp = choice(BASE_TIMESTAMPS) + timedelta(
            0, choice(OFFSET_SECONDS), choice([0, 0, 1, -1])
        )
        return (
            f"t{rng.randrange(4000)}",
            random_account_id(),
            choice(TRANSACTION_TYPE_VALUES),
            random_amount(choice([AMOUNTS, AMOUNTS[:10]])),
            weighted_choice([timestamp], OUTLIER_TIMESTAMPS, 0.04),
            choice(MERCHANTS),
            weighted_choice([False, False, False, None], [True], 0.04),
        )

    def make_staged_transaction():
        return (
            weighted_choice([f"t{rng.randrange(300)}"], [None, "", "x" * 37, "𝓍" * 36]),
            random_account_id(new_account_ids),
            weighted_choice(TRANSACTION_TYPE_VALUES, ["x" * 51], 0.02),
            weighted_choice(VALID_MONEY_STRINGS, INVALID_MONEY_STRINGS),
            weighted_choice(VALID_TIMESTAMP_STRINGS, INVALID_TIMESTAMP_STRINGS),
            weighted_choice(MERCHANTS, ["x" * 255, "x" * 256], 0.04),
            choice(BOOLEAN_STRINGS),
        )

    def add_duplicates(rows, hot_row_copies):
        return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * hot_row_copies

    def to_staging_rows(rows, hot_row_copies):
        return add_duplicates(
            [(*row, date(2024, 7, choice([1, 2, 3, 6]))) for row in rows],
            hot_row_copies,
        )

    new_account_ids = [f"new{number}" for number in range(30)]
    balances = [
        None,
        "-100",
        "0",
        "300",
        "25000",
        "50000",
        "50000.01",
        "9999999999999.99",
    ]
    staged_accounts = [
        make_account(
            [None, *ACCOUNT_IDS[:30], *new_account_ids],
            weighted_choice(VALID_MONEY_STRINGS, INVALID_MONEY_STRINGS),
            weighted_choice(VALID_DATE_STRINGS, INVALID_DATE_STRINGS),
        )
        for _ in range(120)
    ]
    staged_customers = [
        make_customer(
            [None, "new", "x" * 37, *CUSTOMER_IDS[:25]],
            weighted_choice(VALID_DATE_STRINGS, INVALID_DATE_STRINGS, 0.2),
        )
        for _ in range(60)
    ]
    duplicated_transaction = (
        "t0",
        "a0",
        "Deposit",
        Decimal(9000),
        BASE_TIMESTAMPS[4],
        "Z",
        False,
    )
    return {
        "dim_customers": add_duplicates(
            [make_customer(CUSTOMER_IDS, random_date()) for _ in range(45)], 8
        ),
        "dim_accounts": add_duplicates(
            [
                make_account(
                    ACCOUNT_IDS + ["a0"] * 3, random_amount(balances), random_date()
                )
                for _ in range(70)
            ],
            8,
        ),
        "fact_transactions": add_duplicates(
            [duplicated_transaction] + [make_transaction() for _ in range(2000)], 600
        ),
        "stg_customers": to_staging_rows(staged_customers, 10),
        "stg_accounts": to_staging_rows(staged_accounts, 20),
        "stg_transactions": to_staging_rows(
            [make_staged_transaction() for _ in range(500)], 150
        ),
    }


def generate_sparse_tables(seed):
    """Sample the edge case tables and inject nulls so that some groups have only null values."""
    rng = random.Random(seed)

    def sample_with_nulls(name, rows):
        preserved_index = len(rows[0]) - 1 if name.startswith("stg_") else 0
        return [
            tuple(
                None if index != preserved_index and rng.random() < 0.3 else value
                for index, value in enumerate(row)
            )
            for row in rng.sample(rows, 40)
        ]

    tables = {
        name: sample_with_nulls(name, rows)
        for name, rows in generate_edge_case_tables(seed).items()
    }
    tables["fact_transactions"] += [
        ("alone in its month", None, None, None, datetime(2020, 5, 5), None, None),
        *[("no amount", "a0", None, None, datetime(2024, 8, 8), "Void", True)] * 101,
    ]
    return tables
