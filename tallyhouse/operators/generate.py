"""Stand-in customers, accounts and transactions for demonstrations and load tests.

The same seed gives the same rows on any cluster. All names and places are invented.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.draws import RowRandomGenerator
from tallyhouse.functions.times import from_epoch_micros, duration_to_micros
from tallyhouse.schema import ACCOUNT_TYPES, TRANSACTION_TYPES, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_literal_df

# Percentage of accounts with each status.
STATUS_WEIGHTS = {"Active": 85, "Closed": 10, "Frozen": 5}

# Fragments used to build synthetic names.
_NAME_PREFIXES = "Al Bel Cor Dan El Fen Gar Hal Is Jor Kel Lin Mar Nor Or Pel Ros Sel Tam Val".split()
_NAME_INFIXES = "a e i o u an en il or ur".split()
_GIVEN_NAME_SUFFIXES = "da len mir na ra ric sa ton".split()
_FAMILY_NAME_SUFFIXES = "berg dale ford gren man sen stad wick".split()
_CITY_SUFFIXES = "bridge burg field haven mouth port".split()
_COUNTRY_SUFFIXES = "andia ovia".split()
_STREET_TYPES = ("Avenue", "Lane", "Road", "Square", "Street")
_MERCHANT_TYPES = (
    "Books",
    "Diner",
    "Fuel",
    "Market",
    "Outfitters, Ltd",
    "Pharmacy",
    "Travel",
)
_EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

_NUMBERING_BUCKETS = 4096


def generate_customers(
    spark: SparkSession, num_rows: int = 1000, *, seed: int, as_of: date
) -> DataFrame:
    """Generate ``num_rows`` customers who joined in the five years up to ``as_of``."""
    rng = RowRandomGenerator(seed, ["id"])
    first_name = _generate_name(rng, "first_name", _GIVEN_NAME_SUFFIXES)
    last_name = _generate_name(rng, "last_name", _FAMILY_NAME_SUFFIXES)
    email = format_string(
        "%s.%s%d@%s",
        first_name,
        last_name,
        rng.below("mailbox", 10_000),
        rng.choice("domain", _EMAIL_DOMAINS),
    )
    address = format_string(
        "%d %s %s, %05d",
        rng.below("house", 999) + 1,
        _generate_name(rng, "street", _FAMILY_NAME_SUFFIXES),
        rng.choice("street_kind", _STREET_TYPES),
        rng.below("postcode", 100_000),
    )
    country = concat(
        rng.choice("country", _NAME_PREFIXES), rng.choice("land", _COUNTRY_SUFFIXES)
    )
    return spark.range(num_rows).select(
        rng.uuid("customer_id").alias("customer_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        email.alias("email"),
        address.alias("address"),
        _generate_name(rng, "city", _CITY_SUFFIXES).alias("city"),
        country.alias("country"),
        rng.day("join_date", _five_years_before(as_of), as_of).alias("join_date"),
    )


def generate_accounts(
    customers: DataFrame, max_per_customer: int = 3, *, seed: int, as_of: date
) -> DataFrame:
    """Generate 1 to ``max_per_customer`` accounts for each distinct customer id."""
    extra_account_count = RowRandomGenerator(seed, ["customer_id"]).below(
        "accounts", max_per_customer
    )
    rng = RowRandomGenerator(seed, ["customer_id", "number"])
    return (
        customers.select("customer_id")
        .distinct()
        .withColumn("number", explode(sequence(lit(0), extra_account_count)))
        .select(
            rng.uuid("account_id").alias("account_id"),
            "customer_id",
            rng.choice("account_type", ACCOUNT_TYPES).alias("account_type"),
            rng.money("balance", 0, 100_000).alias("balance"),
            rng.day("open_date", _five_years_before(as_of), as_of).alias("open_date"),
            rng.weighted("status", STATUS_WEIGHTS).alias("status"),
        )
    )


def generate_transactions(
    accounts: DataFrame, num_rows: int = 10_000, *, seed: int, as_of: date
) -> DataFrame:
    """Generate ``num_rows`` transactions on random active accounts in the 365 days up to ``as_of``.

    About half have no merchant and 2% are fraudulent. The result is empty if no account is active.
    """
    spark = accounts.sparkSession
    active_accounts = (
        accounts.filter(col("status") == "Active").select("account_id").distinct()
    )
    indexed_accounts = materialize(_index_accounts(active_accounts), "active-accounts")
    account_count = indexed_accounts.count()
    if not account_count:
        return create_literal_df(spark, [], TRANSACTIONS.schema)

    rng = RowRandomGenerator(seed, ["id"])
    year = timedelta(days=365)
    start_micros = duration_to_micros(
        as_of + timedelta(days=1) - year - date(1970, 1, 1)
    )
    merchant = concat_ws(
        " ",
        _generate_name(rng, "merchant", _FAMILY_NAME_SUFFIXES),
        rng.choice("trade", _MERCHANT_TYPES),
    )
    account_assignments = spark.range(num_rows).withColumn(
        "number", rng.below("account", account_count)
    )
    return account_assignments.join(indexed_accounts, "number", "left").select(
        rng.uuid("transaction_id").alias("transaction_id"),
        "account_id",
        rng.choice("transaction_type", TRANSACTION_TYPES).alias("transaction_type"),
        rng.money("amount", 1, 5_000).alias("amount"),
        from_epoch_micros(
            rng.below("time", duration_to_micros(year)) + start_micros
        ).alias("transaction_date"),
        when(rng.chance("has_merchant", 50), merchant).alias("merchant_name"),
        rng.chance("is_fraud", 2).alias("is_fraud"),
    )


def _index_accounts(accounts: DataFrame) -> DataFrame:
    """Index distinct accounts from 0, using hash buckets and offsets to avoid a global sort."""
    bucket = pmod(xxhash64("account_id"), lit(_NUMBERING_BUCKETS))
    bucketed = accounts.withColumn("bucket", bucket)
    end_offsets = (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", F.sum("count").over(Window.orderBy("bucket")).alias("end"))
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("account_id"))
    return bucketed.join(end_offsets, "bucket").select(
        "account_id", (col("end") - row_number).alias("number")
    )


def _generate_name(rng: RowRandomGenerator, label: str, suffixes: list[str]) -> Column:
    parts = (_NAME_PREFIXES, _NAME_INFIXES, suffixes)
    return concat(
        *[rng.choice(f"{label}/{index}", part) for index, part in enumerate(parts)]
    )


def _five_years_before(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 5, day=28 if is_leap_day else day.day)
