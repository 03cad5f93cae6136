"""Aggregations that can be computed incrementally."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Rollup:
    """A three-phase aggregation shared by batch jobs, backfills and streams.

    ``partial(rows, *extra_keys)`` aggregates source rows into one state row per key. ``merge``
    combines state rows into one per key and must be associative and commutative. ``finish``
    converts the merged state into the final output. ``partial`` is None if the state of new rows
    depends on earlier rows.
    """

    partial: Callable[..., DataFrame] | None
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = _identity

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Compute the final aggregate over all rows in a single batch."""
        return self.finish(self.partial(rows))
