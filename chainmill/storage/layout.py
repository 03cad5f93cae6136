"""Table specs and file layout: partitioning and clustering for data skipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainmill.columns import to_spark_type
from chainmill.functions.dates import UTC_MONTH
from chainmill.operators.rollup import Rollup


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and file layout. ``chain`` is always the first column.

    Every file is sorted by ``cluster_by``. ``by_month`` adds a ``month`` column, such as 202401,
    for partition pruning. ``stretch_blocks`` partitions a block-ordered table into buckets of that
    many blocks, so no file spans multiple buckets. If ``shuffle_increments`` is False, new rows are
    written without a shuffle, and files get disjoint key ranges only after compaction.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    cluster_by: tuple[str, ...]
    by_month: bool = False
    stretch_blocks: int | None = None
    shuffle_increments: bool = True
    rollup: Rollup | None = None

    @property
    def key(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def subfolders(self) -> dict[str, str]:
        """The partition columns within a part, mapped to the SQL expressions that compute them."""
        if self.stretch_blocks:
            return {"stretch": f"block_number DIV {self.stretch_blocks}"}
        return {"month": UTC_MONTH} if self.by_month else {}


def write_clustered(
    df: DataFrame,
    specs: Sequence[TableSpec],
    path: str,
    partition_by: Sequence[str],
    shuffle: bool,
) -> None:
    """Write one or more tables with the same partition columns in a single pass.

    With ``shuffle``, rows are rebalanced by the partition columns and the first byte of the leading
    clustering key. Addresses are hashes, so each file gets a narrow key range without the sampling
    scan that range partitioning needs. AQE splits skewed partitions and coalesces small ones.
    """
    columns = {name: dtype for spec in specs for name, dtype in spec.columns.items()}
    partition_exprs = specs[0].subfolders
    partition_cols = [*partition_by, *partition_exprs]
    df = df.selectExpr(
        *dict.fromkeys([*partition_by, *columns]),
        *(f"{expr} AS {name}" for name, expr in partition_exprs.items()),
    )
    leading_keys = list(dict.fromkeys(spec.cluster_by[0] for spec in specs))
    if shuffle:
        binary_keys = [
            name for name in leading_keys if to_spark_type(columns[name]) == "binary"
        ]
        first_byte = (
            f"substring(coalesce({', '.join([*binary_keys, 'binary(NULL)'])}), 1, 1)"
        )
        keyed_df = df.selectExpr("*", f"{first_byte} AS first_byte")
        df = keyed_df.hint("rebalance", *partition_cols, "first_byte").drop(
            "first_byte"
        )
    sort_keys = dict.fromkeys(
        [*leading_keys, *(name for spec in specs for name in spec.cluster_by)]
    )
    df.sortWithinPartitions(*partition_cols, *sort_keys).write.partitionBy(
        *partition_cols
    ).parquet(path)
