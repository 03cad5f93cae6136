"""Queries that ingest extracts, refresh stores and report on the stored data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.datasets import Dataset
from chainmill.functions.literals import build_chain_filter, create_literal_df
from chainmill.plans import load, refresh, reports, sync
from chainmill.plans.parallel import run_concurrently
from chainmill.queries.inputs import Inputs, read_formatted_table, create_scratch_store
from chainmill.sources.chains import filter_reachable
from chainmill.sources.nodes import PolledNodes
from chainmill.storage import catalog, views
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store
from chainmill.streaming.extracts import stream_chains

_DERIVED_TABLES = {
    table: name for name, tables in refresh.TABLE_FAMILIES.items() for table in tables
}
_ALL_TABLES = [*catalog.RAW.values(), *_DERIVED_TABLES]

# The (key columns, value columns) used to diff snapshots of each aggregate table.
_DIFF_COLUMNS = {
    catalog.ERC20_BALANCES: (["contract", "address"], ["balance"]),
    catalog.AMM_V3_STATS: (["pool", "date"], ["swap_count", "volume0", "volume1"]),
    catalog.ACTIVE_EOA_SUMMARY: (
        ["eoa"],
        ["number_of_transactions", "total_value_transferred", "number_of_unique_to"],
    ),
}


def row_counts(store: Store, tables: Iterable[TableSpec]) -> DataFrame:
    """Count the current rows per chain and table, including empty tables.

    Parts are immutable, so the result reflects the state at call time even if evaluated later.
    """
    schema = {
        "chain": "string",
        "layer": "string",
        "table_name": "string",
        "rows": "bigint",
    }
    table_chains = {
        table: chains for table in tables if (chains := store[table].chains())
    }
    zero_counts = [
        (chain, table.layer, table.name, 0)
        for table in table_chains
        for chain in table_chains[table]
    ]
    table_dfs = (
        store[table]
        .current()
        .selectExpr(
            "chain", f"'{table.layer}' AS layer", f"'{table.name}' AS table_name"
        )
        .withColumn("rows", F.lit(1))
        for table in table_chains
    )
    return (
        reduce(
            DataFrame.unionByName,
            table_dfs,
            create_literal_df(store.spark, schema, zero_counts),
        )
        .groupBy("chain", "layer", "table_name")
        .agg(F.expr("sum(rows) AS row_count"))
    )


def snapshot_store(store: Store) -> DataFrame:
    """Snapshot the current table row counts, balances, daily pool stats and sender summaries."""

    def concat_columns(columns: list[str]) -> Column:
        return F.concat_ws(",", *(F.col(name).cast("string") for name in columns))

    counts = row_counts(store, _ALL_TABLES).selectExpr(
        "chain", "table_name", "'rows' AS item", "string(row_count) AS value"
    )
    aggregate_dfs = (
        read_formatted_table(store[table]).select(
            "chain", F.lit(table.name), *map(concat_columns, columns)
        )
        for table, columns in _DIFF_COLUMNS.items()
    )
    return reduce(
        DataFrame.unionByName,
        (df.toDF(*counts.columns) for df in aggregate_dfs),
        counts,
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`snapshot_store` results, returning all row counts and changed items."""
    return (
        before.withColumnRenamed("value", "value_before")
        .join(
            after.withColumnRenamed("value", "value_after"), before.columns[:3], "full"
        )
        .filter("item = 'rows' OR NOT value_before <=> value_after")
    )


def _count_raw_rows(store: Store) -> DataFrame:
    counts = row_counts(store, catalog.RAW.values())
    return counts.selectExpr(
        "chain", "table_name AS dataset", "row_count AS rows_stored"
    )


def _ingest(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    store = create_scratch_store(spark)
    load.append_raw(store, dataset, Inputs(spark, data_dir).extract)
    return read_formatted_table(store[catalog.RAW[dataset]])


def ingest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all block extracts into each chain's raw table."""
    return _ingest(spark, data_dir, datasets.BLOCKS)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all successful transactions with exact amounts; invalid amounts are quarantined."""
    return _ingest(spark, data_dir, datasets.TRANSACTIONS)


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log extracts into each chain's raw table."""
    return _ingest(spark, data_dir, datasets.LOGS)


def ingest_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-zero, non-reverted native transfers with their block timestamps."""
    return _ingest(spark, data_dir, datasets.NATIVE_TRANSFERS)


def ingest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-reverted contract creations with their bytecode and block timestamps."""
    return _ingest(spark, data_dir, datasets.CONTRACTS)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and report on three loads: historical blocks, newer blocks, and a no-op rerun."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    load_metrics, counts = [], []
    for run_number, end_blocks in enumerate([inputs.earlier_ends, None, None], start=1):
        load_metrics += [
            (
                result.chain,
                result.dataset,
                run_number,
                result.blocks.start,
                result.blocks.stop,
                result.rows_added,
            )
            for result in load.incremental_ingest(
                store, inputs.chains, inputs.extract, end_blocks
            )
        ]
        counts.append(_count_raw_rows(store).withColumn("run", F.lit(run_number)))
    key_schema = {"chain": "string", "dataset": "string", "run": "int"}
    metric_schema = dict.fromkeys(["from_block", "to_block", "rows_added"], "bigint")
    report = create_literal_df(spark, key_schema | metric_schema, load_metrics)
    return report.join(reduce(DataFrame.unionByName, counts), [*key_schema])


def refresh_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each reachable chain's raw and derived tables twice, then return their row counts."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    labels = inputs.named_labels()
    for _ in range(2):
        refresh.refresh_chains(
            store, inputs.chains, inputs.extract, inputs.nodes.call, labels
        )
    return row_counts(store, _ALL_TABLES)


def refresh_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh token tables from history, then all families from all blocks; count rows per run."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    family_cases = " ".join(
        f"WHEN '{t.name}' THEN '{name}'" for t, name in _DERIVED_TABLES.items()
    )

    def run_refresh(
        run_number: int, end_blocks: dict[str, int], families: list[str] | None
    ) -> DataFrame:
        run_concurrently(
            spark,
            [datasets.TRANSACTIONS, datasets.LOGS],
            lambda dataset: load.load_dataset(
                store, dataset, inputs.extract, end_blocks
            ),
        )
        labels = inputs.named_labels()
        refresh.refresh_derived(
            store, inputs.chains, inputs.nodes.call, labels, families
        )
        return row_counts(store, _DERIVED_TABLES).selectExpr(
            "chain",
            f"{run_number} AS run",
            f"CASE table_name {family_cases} END AS family",
            "table_name",
            "row_count",
        )

    return run_refresh(1, inputs.earlier_ends, ["token"]).unionByName(
        run_refresh(2, inputs.open_ends, None)
    )


def live_node_sync(spark: SparkSession, data_dir: str, polls: int = 3) -> DataFrame:
    """Sync from the recorded nodes and report each table's row count and backlog after each poll.

    The same job syncs from live nodes when given :class:`chainmill.sources.nodes.LiveNodes`.
    """
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)

    def run_poll(poll: int) -> DataFrame:
        nodes = PolledNodes(inputs, poll=poll)
        labels = inputs.named_labels()
        synced_chains = [
            result.chain for result in sync.sync(store, inputs.chains, nodes, labels)
        ]
        return (
            row_counts(store, _ALL_TABLES)
            .filter(build_chain_filter(chain.name for chain in synced_chains))
            .join(
                sync.summarise_backlog(store, synced_chains),
                ["chain", "table_name"],
                "left",
            )
            .selectExpr("chain", f"{poll} AS run", "table_name", "row_count", "waiting")
        )

    return reduce(DataFrame.unionByName, map(run_poll, range(1, polls + 1))).fillna(
        {"waiting": 0}
    )


def backfill_then_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables in batch, switch to streaming, and report what streaming changed."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    chains = filter_reachable(inputs.chains)
    call = inputs.nodes.call
    labels = inputs.named_labels()
    backfill_ends = {
        chain.name: min(chain.earlier_end, chain.safe_end) for chain in chains
    }
    load.incremental_ingest(store, chains, inputs.extract, backfill_ends)
    refresh.refresh_derived(store, chains, call, labels)
    backfill_snapshot = snapshot_store(store)
    safe_ends = {chain.name: chain.safe_end for chain in chains}
    stream_chains(
        store, chains, inputs.stream, call, labels, ends=safe_ends
    ).awaitTermination()
    return diff_snapshots(backfill_snapshot, snapshot_store(store))


def _summarise_database_tables(store: Store) -> DataFrame:
    """Compute statistics for each public table, reading it by its database-qualified name."""

    def select_metric_columns(database: str, table: TableSpec) -> DataFrame:
        df = store.spark.table(f"`{database}`.{table.name}")
        block_expr, count_expr = (
            name if name in df.columns else "bigint(NULL)"
            for name in ("block_number", "transaction_count")
        )
        return df.selectExpr(
            f"'{database}' AS database_name",
            f"'{table.name}' AS table_name",
            "1 AS present",
            f"{block_expr} AS block",
            f"{count_expr} AS transactions",
        )

    tables = [
        (views.database_name(chain, table.layer), table)
        for table in views.list_public_tables(store)
        for chain in store[table].chains()
    ]
    key_schema = dict.fromkeys(["database_name", "table_name"], "string")
    metric_schema = {"present": "int", "block": "bigint", "transactions": "bigint"}
    placeholders = create_literal_df(
        store.spark,
        key_schema | metric_schema,
        [(db, table.name) for db, table in tables],
    )
    return (
        reduce(
            DataFrame.unionByName, starmap(select_metric_columns, tables), placeholders
        )
        .groupBy(*key_schema)
        .agg(
            F.expr("count(present) AS row_count"),
            F.expr("min(block) AS first_block"),
            F.expr("max(block) AS last_block"),
            F.expr("sum(transactions) AS transaction_total"),
        )
    )


def publish_databases(
    spark: SparkSession,
    data_dir: str,
    added_reports: Iterable[str] = tuple(reports.REPORTS),
    windows: Iterable[int] = (1, 30),
) -> DataFrame:
    """Load and compact a store, register its databases, add reports, and summarise each table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    chains = filter_reachable(inputs.chains)
    for end_blocks in (
        {chain.name: min(chain.earlier_end, chain.safe_end) for chain in chains},
        None,
    ):
        load.incremental_ingest(store, chains, inputs.extract, end_blocks)
        refresh.refresh_derived(store, chains, inputs.nodes.call, inputs.named_labels())
    run_concurrently(
        spark, views.list_public_tables(store), lambda table: store[table].compact()
    )
    views.register_databases(store)

    reporting_store = Store(spark.newSession(), store.root)
    labels = Inputs(reporting_store.spark, data_dir).named_labels()
    reports.add_reports(reporting_store, added_reports, windows, labels)
    # Collect the summary (one row per table) in a separate session and recreate it in the caller's.
    summary = _summarise_database_tables(Store(spark.newSession(), store.root))
    return create_literal_df(spark, dict(summary.dtypes), summary.collect())
