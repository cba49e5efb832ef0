"""Deterministic pseudorandom column expressions.

``rand()`` depends on how rows are partitioned. These values are hashes of a seed, the row key
and a label, so the output is stable across reruns, task retries and cluster sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    lit,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from tallyhouse.schema import MONEY


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates deterministic random values per row. Different labels give independent values."""

    seed: int
    key: Sequence[str]

    def below(self, label: str, bound: int) -> Column:
        """Return a random integer from 0 to ``bound - 1``."""
        return pmod(xxhash64(lit(f"{self.seed}/{label}"), *self.key), lit(bound))

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return lit(list(values))[self.below(label, len(values)).cast("int")]

    def weighted(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        population = [value for value, weight in weights.items() for _ in range(weight)]
        return self.choice(label, population)

    def chance(self, label: str, percent: int) -> Column:
        """Return true with probability ``percent / 100``."""
        return self.below(label, 100) < percent

    def money(self, label: str, min_amount: int, max_amount: int) -> Column:
        """Return a random amount with cent precision. Bounds are inclusive, in whole units."""
        cents = (
            self.below(label, (max_amount - min_amount) * 100 + 1) + min_amount * 100
        )
        return (cents.cast("decimal(15,0)") / 100).cast(MONEY)

    def day(self, label: str, start: date, end: date) -> Column:
        """Return a random date between ``start`` and ``end``, inclusive."""
        return date_add(
            lit(start), self.below(label, (end - start).days + 1).cast("int")
        )

    def uuid(self, label: str) -> Column:
        """Return a UUIDv4 string. With 120 hash bits, even trillions of ids should not collide."""
        digest = md5(concat_ws("/", lit(f"{self.seed}/{label}"), *self.key))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
