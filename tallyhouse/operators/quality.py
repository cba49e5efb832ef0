"""Data quality checks for the keys, types and business rules that Parquet does not enforce.

Each check returns its violations, so an empty result means that it passed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, lit

from tallyhouse.functions.conversion import invalid_value_details, is_valid_row
from tallyhouse.functions.times import day_of
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.stack import union_all
from tallyhouse.schema import ACCOUNT_STATUSES, ACCOUNT_TYPES, TRANSACTION_TYPES, Entity


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null key with its row count."""
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter((col("row_count") > 1) | col("key_value").isNull())
    )


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, child_entity: Entity
) -> DataFrame:
    """Return child rows that reference a missing parent. Null foreign keys are ignored."""
    foreign_key = child_entity.parent.key
    references = child_df.filter(col(foreign_key).isNotNull()).select(
        child_entity.key, foreign_key
    )
    return skew_join(
        references, parent_df.select(foreign_key).distinct(), [foreign_key], "left_anti"
    ).select(
        col(child_entity.key).alias("row_id"), col(foreign_key).alias("missing_key")
    )


def count_key_violations(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count primary and foreign key violations across tables, grouped by ``problem``.

    Both kinds of key are counted in one aggregation, which avoids a join on skewed parent keys.
    """

    def select_keys(df: DataFrame, key: str, primary_key_flag: int) -> DataFrame:
        return df.selectExpr(
            f"'{key}' AS key", f"{key} AS id", f"{primary_key_flag} AS held"
        )

    primary_keys = [select_keys(df, entity.key, 1) for entity, df in tables.items()]
    foreign_keys = [
        select_keys(df, entity.parent.key, 0).filter("id IS NOT NULL")
        for entity, df in tables.items()
        if entity.parent
    ]
    problem_expr = "IF(held = 0, 'rows with an unknown ' || key, 'null or repeated ' || key || 's')"
    return (
        union_all([*primary_keys, *foreign_keys])
        .groupBy("key", "id")
        .agg(F.sum("held").alias("held"), count("*").alias("uses"))
        .filter("held != 1 OR id IS NULL")
        .groupBy(expr(problem_expr).alias("problem"))
        .agg(expr("sum(IF(held = 0, uses, 1)) AS count"))
    )


def find_type_violations(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Return staged values that exceed their column's length limit or cannot be cast."""
    return staged_df.filter(~is_valid_row(entity)).select(
        col(entity.key).alias("row_id"),
        "drop_date",
        inline(invalid_value_details(entity)),
    )


def audit_warehouse_rules(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Count, per business rule, the stored rows that have valid types but violate the rule.

    Null values and missing parents do not count as violations.
    """
    join_dates = customers.groupBy("customer_id").agg(
        F.min("join_date").alias("joined_on")
    )
    account_rules = {
        "unknown_account_type": ~col("account_type").isin(*ACCOUNT_TYPES),
        "unknown_status": ~col("status").isin(*ACCOUNT_STATUSES),
        "opened_before_joining": col("open_date") < col("joined_on"),
    }
    account_attributes = accounts.select(
        "customer_id", "account_type", "status", "open_date"
    )

    open_dates = accounts.groupBy("account_id").agg(
        F.min("open_date").alias("opened_on")
    )
    transaction_attributes = transactions.select(
        "account_id",
        day_of("transaction_date").alias("day"),
        col("transaction_type").isin(*TRANSACTION_TYPES).alias("known_type"),
        (col("amount") > 0).alias("positive"),
    )
    transaction_rules = {
        "unknown_transaction_type": ~col("known_type"),
        "amount_not_positive": ~col("positive"),
        "dated_before_opening": col("day") < col("opened_on"),
        "dated_in_future": col("day") > lit(as_of),
    }
    return _count_rule_violations(
        skew_join(account_attributes, join_dates, ["customer_id"]), account_rules
    ).union(
        _count_rule_violations(
            skew_join(transaction_attributes, open_dates, ["account_id"]),
            transaction_rules,
        )
    )


def _count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        count("*").alias("checked_rows"),
        *[count_if(is_violation).alias(name) for name, is_violation in rules.items()],
    )
    return counts.unpivot(
        "checked_rows", list(rules), "rule_name", "violating_rows"
    ).select("rule_name", "checked_rows", "violating_rows")
