"""Customer reports. Dimensions are deduplicated by keeping the greatest row for each id."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    months_between,
    posexplode,
    row_number,
    when,
)

from tallyhouse.functions.measures import (
    flagged_count,
    most_frequent,
    zero_if_null,
    percentage,
    sum_money,
    sum_money_or_zero,
)
from tallyhouse.functions.times import day_of, month_of, is_on_or_before
from tallyhouse.operators.activity import aggregate_activity
from tallyhouse.operators.running import rank_in_group
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.versions import deduplicate_accounts, deduplicate_customers
from tallyhouse.sources.scratch import materialize


def aggregate_monthly_customer_activity(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate accounts used, transaction count and last active day by customer and month.

    Transactions with no matching customer are grouped under a null ``customer_id``.
    """
    return (
        transactions.filter(col("transaction_date").isNotNull())
        .groupBy("account_id", month_of("transaction_date").alias("txn_month"))
        .agg(
            count("*").alias("txn_count"),
            F.max(day_of("transaction_date")).alias("last_day"),
        )
        .join(deduplicate_accounts(accounts, "customer_id"), "account_id", "left")
        .groupBy("customer_id", "txn_month")
        .agg(
            count("account_id").alias("account_count"),
            F.sum("txn_count").alias("txn_count"),
            F.max("last_day").alias("last_day"),
        )
    )


def monthly_active_customers(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count active accounts and customers per month.

    A customer is new in their first active month, retained if also active in the previous month,
    and returning otherwise.
    """
    has_customer = col("customer_id").isNotNull()
    last_active = col("last_active")
    previous_month = add_months("txn_month", -1)
    customer_window = Window.partitionBy("customer_id").orderBy("txn_month")
    return (
        aggregate_monthly_customer_activity(accounts, transactions)
        .withColumn("last_active", lag("txn_month").over(customer_window))
        .groupBy("txn_month")
        .agg(
            F.sum("account_count").alias("active_accounts"),
            count_if(has_customer).alias("active_customers"),
            count_if(has_customer & last_active.isNull()).alias("new_customers"),
            count_if(has_customer & (last_active == previous_month)).alias(
                "retained_customers"
            ),
            count_if(has_customer & (last_active < previous_month)).alias(
                "returning_customers"
            ),
        )
    )


def cohort_retention(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the percentage of each monthly signup cohort active in each month since signup."""
    customer_cohorts = (
        deduplicate_customers(customers, "join_date")
        .filter(col("join_date").isNotNull())
        .select("customer_id", month_of("join_date").alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since = months_between("txn_month", "cohort_month").cast("int")
    return (
        aggregate_monthly_customer_activity(accounts, transactions)
        .join(customer_cohorts, "customer_id")
        .filter(col("txn_month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percentage("active_customers", "cohort_size").alias("retention_percentage"),
        )
    )


def customer_overview(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per customer with accounts, balance, activity, fraud and most used merchant."""
    unique_accounts = deduplicate_accounts(accounts, "customer_id", "balance", "status")
    account_summary = unique_accounts.groupBy("customer_id").agg(
        count("*").alias("account_count"),
        count_if(col("status") == "Active").alias("active_accounts"),
        sum_money("balance").alias("total_balance"),
    )
    account_merchant_activity = transactions.groupBy("account_id", "merchant_name").agg(
        count("*").alias("txn_count"),
        flagged_count().alias("fraud_count"),
        sum_money("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_txn_at"),
        F.max("transaction_date").alias("last_txn_at"),
    )
    rollup_columns = [
        F.sum("txn_count").alias("txn_count"),
        F.sum("fraud_count").alias("fraud_count"),
        sum_money("total_amount").alias("total_amount"),
        F.min("first_txn_at").alias("first_txn_at"),
        F.max("last_txn_at").alias("last_txn_at"),
    ]
    account_owners = deduplicate_accounts(accounts, "customer_id")
    customer_activity = (
        skew_join(
            account_merchant_activity,
            account_owners,
            ["account_id"],
            "inner",
            skewed_like=transactions,
        )
        .groupBy("customer_id", "merchant_name")
        .agg(*rollup_columns)
        .groupBy("customer_id")
        .agg(
            *rollup_columns,
            count("merchant_name").alias("merchant_count"),
            most_frequent("merchant_name", "txn_count").alias("top_merchant"),
        )
    )
    count_columns = [
        "account_count",
        "active_accounts",
        "txn_count",
        "fraud_count",
        "merchant_count",
    ]
    return (
        deduplicate_customers(customers)
        .join(account_summary, "customer_id", "left")
        .join(customer_activity, "customer_id", "left")
        .withColumns({name: zero_if_null(name) for name in count_columns})
    )


def customer_rfm_scores(
    accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is a quintile based on the share of customers ranked strictly lower, so ties get
    the same score. Ranks are exact and are computed without sorting all customers in one task.
    """
    account_activity = (
        transactions.filter(is_on_or_before("transaction_date", as_of))
        .groupBy("account_id")
        .agg(
            F.max(day_of("transaction_date")).alias("last_day"),
            count("*").alias("txn_count"),
            sum_money("amount").alias("total_amount"),
        )
    )
    rfm_values = materialize(
        deduplicate_accounts(accounts, "customer_id")
        .filter(col("customer_id").isNotNull())
        .join(account_activity, "account_id")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("last_day")).alias("recency_days"),
            F.sum("txn_count").alias("txn_count"),
            sum_money_or_zero("total_amount").alias("total_amount"),
        ),
        "rfm-values",
    )
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("txn_count"),
        "monetary_score": col("total_amount") * 100,
    }
    unpivoted = rfm_values.select(
        "*",
        posexplode(
            array(*[expr.cast("long") for expr in ranking_exprs.values()])
        ).alias("measure", "merit"),
    )
    ranked = rank_in_group(unpivoted, ["measure"], "merit")
    score = F.expr("CAST(1 + (5 * rows_below) DIV group_size AS INT)")
    return ranked.groupBy(*rfm_values.columns).agg(
        *[
            F.max(when(col("measure") == index, score)).alias(name)
            for index, name in enumerate(ranking_exprs)
        ]
    )


def top_customers_by_country(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top customers by volume in each country, with their share of its total."""
    customer_volumes = materialize(
        aggregate_activity(transactions.filter(col("amount").isNotNull()), "account_id")
        .join(deduplicate_accounts(accounts, "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(sum_money("total_amount").alias("total_amount"))
        .join(deduplicate_customers(customers, "country"), "customer_id"),
        "customer-volumes",
    )
    country_totals = customer_volumes.groupBy(col("country").alias("market")).agg(
        F.sum("total_amount").alias("market_amount")
    )
    # Spark applies the row_number limit before the shuffle, so no task receives an entire country.
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_amount"), "customer_id"
    )
    return (
        customer_volumes.withColumn("country_rank", row_number().over(rank_window))
        .filter(col("country_rank") <= limit)
        .join(country_totals, col("country").eqNullSafe(col("market")))
        .select(
            "country",
            "country_rank",
            "customer_id",
            "total_amount",
            percentage("total_amount", "market_amount").alias("share_percentage"),
        )
    )
