"""Connected components of members linked by shared values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.operators.skew import HotKeys, find_hot_keys, skew_join
from tallyhouse.sources.scratch import materialize

_PASSES_PER_SEED = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group members connected by shared ``tie`` values, directly or transitively.

    ``memberships`` has the non-null columns ``member`` and ``tie``. The result has one row per
    member, with the smallest member of its component as ``component`` and the component's ``size``.

    Members sharing a value are never expanded into pairs. Each iteration merges every member into
    the neighbour with the lowest hash and drops values left with a single member. With a new hash
    seed the graph shrinks by a constant factor on average, so even a long chain needs only O(log n)
    iterations (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020). Each seed is reused
    for a few iterations, because a hub then retains a low hash and absorbs all its neighbours.
    """
    edges = materialize(memberships.select("member", "tie").distinct(), "links")
    members = edges.select("member").distinct()
    hot_keys = find_hot_keys(edges, ["tie"])
    merge_mappings = []
    for iteration in count():
        proposals = materialize(
            _propose_leaders(edges, iteration // _PASSES_PER_SEED, hot_keys), "offers"
        )
        if proposals.isEmpty():
            break
        merge_mapping = proposals.groupBy("member").agg(
            F.min("leader")["member"].alias("target")
        )
        merge_mappings.append(merge_mapping)
        mapped_edges = skew_join(
            proposals.drop("leader"), merge_mapping, ["member"], "inner"
        )
        edges = mapped_edges.select(col("target").alias("member"), "tie").distinct()

    # Later mappings are smaller, so composing them in reverse order processes the fewest rows.
    mappings = [members.withColumn("target", col("member")), *merge_mappings]
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _compose_merges(mapping, roots)
    roots = materialize(roots, "roots")
    components = roots.groupBy("target").agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return skew_join(roots, components, ["target"], "inner").select(
        "member", "component", "size"
    )


def _propose_leaders(edges: DataFrame, seed: int, hot_keys: HotKeys) -> DataFrame:
    """Return edges whose ``tie`` has multiple members, with its lowest-hash member as ``leader``."""
    candidate = struct(xxhash64(lit(seed), "member").alias("lot"), "member")
    leaders = (
        edges.groupBy("tie")
        .agg(F.min(candidate).alias("leader"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return skew_join(edges, leaders, ["tie"], "inner", hot=hot_keys)


def _compose_merges(mapping: DataFrame, later_mapping: DataFrame) -> DataFrame:
    """Resolve each member's target by applying ``mapping`` followed by ``later_mapping``."""
    root_lookup = later_mapping.select(
        col("member").alias("target"), col("target").alias("root")
    )
    return skew_join(mapping, root_lookup, ["target"]).select(
        "member", coalesce("root", "target").alias("target")
    )
