"""Sample a corpus to target weights over a hierarchy of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import doc_id, stored, sanitize_text, with_preceding_total
from tallyhouse.operators.skew import skew_join

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mixture.

    ``domains`` maps each source to its domain. A null language or source, and the domain of an
    unmapped source, default to ``"unknown"``. Weights are relative among siblings and default to
    1; a weight of 0 excludes the node. The token budget is ``tokens`` if set, otherwise
    ``corpus_share`` of all tokens. Each document is sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in LEVELS for weight in self._weights(level).values()
        ]
        if (
            min([*weights, self.tokens or 0, self.corpus_share]) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budget must not be negative, and max_epochs at least 1"
            )

    def _weights(self, level: str) -> Mapping[str, float]:
        weights_by_level = (self.domain_weights, self.lang_weights, self.source_weights)
        return weights_by_level[LEVELS.index(level)]

    def weight(self, level: str) -> Column:
        """Look up the weight for the value in the ``level`` column."""
        weights = {name: float(weight) for name, weight in self._weights(level).items()}
        return _map_with_default(col(level), weights, 1.0)

    def leaf(self) -> Column:
        """Return a document's leaf node as a struct of domain, language and source."""
        lang, source = (coalesce(name, lit(UNKNOWN)).alias(name) for name in LEVELS[1:])
        domain = _map_with_default(source, self.domains, UNKNOWN).alias("domain")
        return struct(domain, lang, source).alias("leaf")


def word_count() -> Column:
    """Count whitespace-separated words. Used as the default token count."""
    return regexp_count(sanitize_text(), lit(r"\S+")).cast("long")


def plan_mixture(
    docs_df: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per ``leaf`` with its ``tokens``, ``quota``, ``full_epochs`` and ``last_lot``.

    The budget is allocated top-down by weight. A node's shortfall is redistributed to its
    siblings, and to other branches only once the siblings are exhausted too. Quotas sum exactly
    to the budget, or to the total available tokens if that is smaller.

    Each epoch of a leaf has its own seeded hash order. A quota is filled with full epochs, then
    with the shortest prefix of the next epoch that covers the remainder; ``last_lot`` is that
    prefix's hash cutoff. Duplicate rows all count, and are included or excluded together. A null
    or negative ``token_count`` is treated as 0.
    """
    doc_tokens = greatest(
        word_count() if token_count is None else token_count.cast("long"), lit(0)
    )
    sizes_df = docs_df.filter(_has_words()).select(
        mixture.leaf(), _sampling_key(), doc_tokens.alias("size")
    )
    sizes_df = stored(sizes_df, "sizes")
    leaves_df = stored(
        sizes_df.groupBy("leaf").agg(F.sum("size").alias("tokens")), "leaves"
    )
    quotas_df = _compute_quotas(leaves_df.filter(col("tokens") > 0), mixture)
    quotas_df = stored(
        quotas_df.withColumn("full_epochs", expr("quota div tokens")), "quotas"
    )

    remainder = (col("quota") % col("tokens")).alias("rest")
    partial_epoch_df = skew_join(
        sizes_df, quotas_df.filter(remainder > 0), ["leaf"], "inner"
    ).select("leaf", "size", remainder, _sampling_hash(mixture).alias("lot"))
    cutoffs_df = (
        with_preceding_total(partial_epoch_df, "leaf", "lot", col("size"))
        .filter(col("total_before") < col("rest"))
        .groupBy("leaf")
        .agg(F.max("lot").alias("last_lot"))
    )
    return stored(quotas_df.join(cutoffs_df, "leaf", "left"), "mixture")


def mix_documents(
    docs_df: DataFrame,
    mixture: Mixture,
    token_count: Column | None = None,
    *,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the rows sampled by ``plan_mixture``, once for each epoch that uses them.

    The epoch number is added as ``epoch_column``, replacing any existing column of that name.
    Blank texts are never sampled. The plan has one row per leaf, so texts are not shuffled as
    long as it is small enough to broadcast.
    """
    plan_df = plan_mixture(docs_df, mixture, token_count).select(
        "leaf", "full_epochs", "last_lot"
    )
    keyed_df = docs_df.filter(_has_words()).select(
        _sampling_key(), mixture.leaf(), struct("*").alias("row")
    )
    n_epochs = col("full_epochs") + when(
        _sampling_hash(mixture) <= col("last_lot"), 1
    ).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1))
    mixed_df = skew_join(
        keyed_df, plan_df, ["leaf"], "inner", skewed_like=docs_df.select(mixture.leaf())
    )
    mixed_df = mixed_df.withColumn("epoch", explode(epochs))
    if epoch_column:
        mixed_df = mixed_df.withColumn(
            "row", col("row").withField(epoch_column, col("epoch"))
        )
    return mixed_df.select("row.*")


def _has_words() -> Column:
    return sanitize_text().rlike(r"\S")


def _sampling_key() -> Column:
    """Return the document id, falling back to a hash of the text if the id is null."""
    return coalesce(doc_id(), xxhash64(sanitize_text())).alias("ticket")


def _sampling_hash(mixture: Mixture) -> Column:
    """Return the seeded hash that orders documents within their leaf's partial epoch."""
    return xxhash64(lit(mixture.seed), "full_epochs", "ticket")


def _map_with_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(map_col, key), lit(default))


def _compute_quotas(leaves_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the budget level by level and return ``leaf``, ``tokens`` and ``quota``."""
    is_included = least(*map(mixture.weight, LEVELS)) > 0
    supply = when(is_included, col("tokens") * mixture.max_epochs).otherwise(0)
    tree_df = leaves_df.select("leaf.*", "tokens").withColumn("supply", supply)
    if mixture.tokens is None:
        budget = floor(
            F.sum("tokens").over(Window.partitionBy()) * mixture.corpus_share
        )
    else:
        budget = lit(mixture.tokens)

    parents_df = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes_df = tree_df.groupBy(*parent_keys, level).agg(
            F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
        )
        if parents_df is None:
            nodes_df = nodes_df.withColumn("budget", budget)
        else:
            nodes_df = nodes_df.join(
                parents_df.select(*parent_keys, col("quota").alias("budget")),
                parent_keys,
            )
        parents_df = _split_budget(
            nodes_df.withColumn("weight", mixture.weight(level)), parent_keys, level
        )
    return parents_df.select(struct(*LEVELS).alias("leaf"), "tokens", "quota")


def _split_budget(nodes_df: DataFrame, parent_keys: list[str], level: str) -> DataFrame:
    """Allocate each parent's ``budget`` to its children by ``weight``, capped at their ``supply``.

    Sorting by supply per unit of weight puts exhausted children first. The others split the
    remaining budget. Rounding is applied to their cumulative allocation so no tokens are lost.
    """
    supply = col("supply")
    weight = col("weight")
    budget = col("budget")
    ordered_window = Window.partitionBy(*parent_keys).orderBy(
        try_divide(supply, weight), level
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    sibling_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = budget - F.sum(supply).over(running_window) + supply
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    nodes_df = nodes_df.withColumn(
        "runs_out", supply * remaining_weight <= remaining_budget * weight
    )

    is_exhausted = col("runs_out")
    uncapped_weight = when(is_exhausted, 0.0).otherwise(weight)
    uncapped_budget = budget - F.sum(when(is_exhausted, supply).otherwise(0)).over(
        sibling_window
    )
    cumulative_share = try_divide(
        F.sum(uncapped_weight).over(running_window),
        F.sum(uncapped_weight).over(sibling_window),
    )
    nodes_df = nodes_df.withColumn(
        "handed_out", F.round(uncapped_budget * cumulative_share).cast("long")
    )
    allocation = col("handed_out") - lag("handed_out", 1, 0).over(ordered_window)
    return nodes_df.withColumn(
        "quota", when(is_exhausted, supply).otherwise(least(allocation, supply))
    )
