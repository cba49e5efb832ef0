"""Links between customers, accounts and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyhouse.functions.measures import flagged_count, sum_money
from tallyhouse.functions.times import month_of
from tallyhouse.operators.activity import filter_with_account_and_time
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import find_hot_keys, skew_join
from tallyhouse.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def linked_customers(customers: DataFrame) -> DataFrame:
    """Group customer ids linked by a shared email or address, directly or transitively.

    Values are trimmed and compared case-insensitively. Blank values are ignored.
    """
    normalized = {name: lower(trim(name)) for name in ("email", "address")}
    contacts = array(
        *[
            struct(lit(name).alias("kind"), value.alias("value"))
            for name, value in normalized.items()
        ]
    )
    non_blank_contacts = F.filter(contacts, lambda contact: contact["value"] != "")
    # A row without contact details gets an edge to its own id so that it stays in the result.
    self_link = struct(lit("id").alias("kind"), col("member").alias("value"))
    edges = customers.select(
        col("customer_id").alias("member"),
        explode_outer(non_blank_contacts).alias("tie"),
    ).withColumn("tie", coalesce("tie", self_link))
    return connected_components(edges).toDF("customer_id", "group_id", "group_size")


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Group accounts into rings linked by fraud at the same merchant in the same month."""
    monthly_fraud = materialize(
        filter_with_account_and_time(transactions)
        .filter(col("is_fraud") & col("merchant_name").isNotNull())
        .groupBy(
            "account_id", "merchant_name", month_of("transaction_date").alias("month")
        )
        .agg(sum_money("amount").alias("amount")),
        "fraud-hits",
    )
    edges = monthly_fraud.select(
        col("account_id").alias("member"), struct("merchant_name", "month").alias("tie")
    )
    rings = materialize(
        connected_components(edges).toDF("account_id", "ring_id", "ring_accounts"),
        "rings",
    )
    ring_totals = (
        skew_join(monthly_fraud, rings, ["account_id"], "inner")
        .groupBy("ring_id")
        .agg(
            count_distinct("merchant_name").alias("ring_merchants"),
            sum_money("amount").alias("ring_fraud_amount"),
        )
    )
    return skew_join(rings, ring_totals, ["ring_id"], "inner").select(
        *rings.columns, "ring_merchants", "ring_fraud_amount"
    )


def fraud_risk_propagation(transactions: DataFrame, steps: int = 10) -> DataFrame:
    """Propagate risk through the account-merchant graph to find nodes close to known fraud.

    Risk is initialized to a node's own fraud rate. Each step sets it to the average of that rate
    and the transaction-weighted mean risk of its neighbors. Transactions are aggregated into
    weighted edges once, and the steps between two checkpoints reuse one shuffle of those edges.
    """
    account = struct(lit(False).alias("is_merchant"), col("account_id").alias("name"))
    merchant = struct(
        lit(True).alias("is_merchant"), col("merchant_name").alias("name")
    )
    bidirectional_edges = array(
        account.withField("other", col("merchant_name")),
        merchant.withField("other", col("account_id")),
    )
    edges = materialize(
        transactions.filter("account_id IS NOT NULL AND merchant_name IS NOT NULL")
        .groupBy("account_id", "merchant_name")
        .agg(count("*").alias("weight"), flagged_count().alias("flagged"))
        .select(inline(bidirectional_edges), "weight", "flagged"),
        "risk-edges",
    )
    node_keys = ["name", "is_merchant"]
    hot_keys = find_hot_keys(edges, node_keys)
    own_rate = F.sum("flagged") / F.sum("weight")
    neighbor_risk = F.sum(col("weight") * col("risk")) / F.sum("weight")
    node_metrics = [F.sum("weight").alias("txn_count"), own_rate.alias("own_rate")]

    nodes = edges.groupBy(*node_keys).agg(*node_metrics, own_rate.alias("risk"))
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            nodes = materialize(nodes, "risks")
        nodes = (
            skew_join(
                edges,
                nodes.select(*node_keys, "risk"),
                node_keys,
                "inner",
                hot=hot_keys,
            )
            .withColumns({"is_merchant": ~col("is_merchant"), "name": col("other")})
            .groupBy(*node_keys)
            .agg(*node_metrics, ((own_rate + neighbor_risk) / 2).alias("risk"))
        )
    return nodes.select(
        when(col("is_merchant"), "merchant").otherwise("account").alias("node_type"),
        col("name").alias("node_name"),
        "txn_count",
        "own_rate",
        "risk",
    )
