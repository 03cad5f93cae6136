"""Tiled pairwise comparison within groups of any size.

Each group is split into blocks, and each pair of blocks forms a tile processed by one task. Tasks
emit results per member, so individual pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.llm.jobs import map_groups

# Number of dense matrix columns that `compute_overlap_matrix` multiplies at a time.
ELEMENTS_PER_PRODUCT = 2048

Comparison = Callable[[pa.Table, pa.Table], pa.Table]
# A collection of sets, stored as parallel arrays of set indices and elements.
Sets = tuple[np.ndarray, np.ndarray]


def compare_in_tiles(
    members: DataFrame, group_cols: list[str], compare: Comparison, schema: str
) -> DataFrame:
    """Call ``compare(left, right)`` once for each pair of blocks in a group.

    The ``block`` column assigns each member to one of its group's ``n_blocks`` blocks. The first
    ``n_open`` blocks are compared with all blocks, including themselves; comparisons among the
    remaining blocks are skipped. For a self-comparison, both arguments are the same object.
    """
    partners_sql = "sequence(0, IF(block < n_open, n_blocks, n_open) - 1)"
    replicated = members.withColumn(
        "partner", F.explode(F.expr(partners_sql))
    ).withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low_block"][0] == tile["high_block"][0]:
            return compare(tile, tile)
        is_low = pc.equal(tile["block"], tile["low_block"])
        return compare(tile.filter(is_low), tile.filter(pc.invert(is_low)))

    tiles = replicated.drop("partner", "n_open", "n_blocks")
    return map_groups(
        tiles, [*group_cols, "low_block", "high_block"], compare_tile, schema
    )


def compute_overlap_matrix(
    left: Sets, right: Sets, shape: tuple[int, int]
) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    If both sides are the same object, the diagonal is undefined.
    """
    if left is right:
        elements, frequencies = np.unique(left[1], return_counts=True)
        shared = elements[frequencies > 1]
    else:
        shared = np.intersect1d(left[1], right[1])
    counts = np.zeros(shape, np.int64)
    if not len(shared):
        return counts

    def iter_indicator_chunks(sets: Sets, n_sets: int) -> Iterator[np.ndarray]:
        order = np.argsort(sets[1])
        rows, elements = sets[0][order], sets[1][order]
        columns = np.minimum(np.searchsorted(shared, elements), len(shared) - 1)
        is_shared = shared[columns] == elements
        rows = rows[is_shared]
        columns = columns[is_shared]
        for offset in range(0, len(shared), ELEMENTS_PER_PRODUCT):
            width = min(ELEMENTS_PER_PRODUCT, len(shared) - offset)
            start, end = np.searchsorted(columns, [offset, offset + width])
            chunk = np.zeros((n_sets, width), np.float32)
            chunk[rows[start:end], columns[start:end] - offset] = 1
            yield chunk

    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left, shape[0]), iter_indicator_chunks(right, shape[1])
    ):
        counts += (left_chunk @ right_chunk.T).astype(np.int64)
    return counts
