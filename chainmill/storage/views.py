"""SQL views over a store. Each view is a snapshot of its table as of the view's creation."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from chainmill.columns import to_spark_type
from chainmill.files import escape_glob
from chainmill.functions import wide
from chainmill.functions.literals import build_chain_filter, sql_literal
from chainmill.plans.parallel import run_concurrently
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store, Table, live_rows_filter

_SOURCE_VERSION = "source_version"


def list_stored_tables(store: Store, *layers: str) -> list[TableSpec]:
    """Return the specs of the store's tables in the given layers."""
    keys = (key for key in store.table_keys() if key.partition(".")[0] in layers)
    return [catalog.get_table_spec(key) for key in keys]


def list_public_tables(store: Store) -> list[TableSpec]:
    return list_stored_tables(store, catalog.RAW_LAYER, catalog.DERIVED_LAYER)


def register_views(store: Store) -> None:
    """Register each table as a temporary view ``<layer>_<name>`` over all chains.

    Also registers the SQL functions from :func:`chainmill.functions.wide.register_sql_functions`.
    """
    wide.register_sql_functions(store.spark)
    for spec in list_stored_tables(
        store, *{table.layer for table in catalog.TABLES.values()}
    ):
        store[spec].current().createOrReplaceTempView(f"{spec.layer}_{spec.name}")


def database_name(chain: str, layer: str) -> str:
    """Return ``<chain>_<layer>``, hex-escaping characters that Spark would reject or normalize."""
    return (
        re.sub(r"[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", chain) + f"_{layer}"
    )


def _materialize_aggregate(table: Table) -> Table:
    """Return the table of an aggregate's final values, refreshing the chains that changed."""
    store = table.store
    spec = table.spec
    columns = dict(table.current().dtypes)
    materialized = store[
        TableSpec(spec.name, catalog.FINISHED_LAYER, columns, spec.cluster_by)
    ]
    with store.transaction() as txn:
        synced_versions = materialized.marks(_SOURCE_VERSION)
        versions = {chain: entry.version for chain, entry in table.entries().items()}
        if stale := {
            chain: v for chain, v in versions.items() if synced_versions.get(chain) != v
        }:
            txn.replace(
                materialized.spec,
                table.current().filter(build_chain_filter(stale)),
                stale,
            )
            txn.mark(materialized.spec, _SOURCE_VERSION, stale)
    return materialized


def _build_view_query(table: Table, chain: str) -> str:
    columns = {
        **table.spec.columns,
        **({"month": "int"} if table.spec.by_month else {}),
    }
    if not (parts := table.parts().get(chain)):
        nulls = (
            f"CAST(NULL AS {to_spark_type(dtype)}) AS `{name}`"
            for name, dtype in columns.items()
        )
        return f"SELECT {', '.join(nulls)} LIMIT 0"
    select_exprs = [
        f"{sql_literal(chain)} AS chain",
        *(f"`{name}`" for name in [*columns][1:]),
    ]
    return " UNION ALL ".join(
        f"SELECT {', '.join(select_exprs)}"
        f" FROM parquet.`{escape_glob(table.path(part)).replace('`', '``')}`"
        f" WHERE {live_rows_filter([part])}"
        for part in parts
    )


def register_databases(store: Store, tables: Iterable[TableSpec] | None = None) -> None:
    """Register each chain's tables as Spark catalog views in ``<chain>_raw`` and ``_derived``.

    Only the store is required, so any later job can call this, with or without a metastore.
    Aggregate views read final values, which are materialized on the first call after a change.
    """
    spark, tables = store.spark, (
        list_public_tables(store) if tables is None else list(tables)
    )
    names = {
        database_name(chain, spec.layer)
        for spec in tables
        for chain in store[spec].chains()
    }
    for name in names:
        # Dropping a database deletes its location, so the location must not contain table data.
        location = f"{store.root}/_databases/{name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")

    def create_views(spec: TableSpec) -> None:
        source = _materialize_aggregate(store[spec]) if spec.rollup else store[spec]
        for chain in store[spec].chains():
            view = f"`{database_name(chain, spec.layer)}`.{spec.name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_build_view_query(source, chain)}"
            )

    run_concurrently(spark, tables, create_views)


def read_by_name(store: Store, spec: TableSpec) -> DataFrame:
    """Read a table across all chains through the views created by :func:`register_databases`."""
    names = (
        f"`{database_name(chain, spec.layer)}`.{spec.name}"
        for chain in store[spec].chains()
    )
    if views := [store.spark.table(name) for name in names]:
        return reduce(DataFrame.unionByName, views)
    return store[spec].current()
