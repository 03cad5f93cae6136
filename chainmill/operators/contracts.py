"""Group deployed contracts by code hash and trace their factory lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.operators import graphs
from chainmill.operators.activity import deduplicate_transactions
from chainmill.operators.skew import lookup_join
from chainmill.scratch import materialize


def _select_creation_per_address(
    creations: DataFrame, agg_func: str, *columns: str
) -> DataFrame:
    """Select the first (``min``) or last (``max``) creation per address, as addresses can be reused."""
    creation_struct = f"struct(block_number, create_index, {', '.join(columns)})"
    return (
        creations.groupBy("contract_address", "chain")
        .agg(F.expr(f"{agg_func}({creation_struct}) AS creation"))
        .select("contract_address", "chain", "creation.*")
    )


def code_families(creations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate deployment and usage statistics for each currently deployed code hash."""
    call_counts = (
        deduplicate_transactions(
            transactions.filter("to_address IS NOT NULL"),
            "to_address AS contract_address",
        )
        .groupBy("contract_address", "chain")
        .agg(F.expr("count(*) AS calls"))
    )
    return (
        _select_creation_per_address(
            creations, "max", "code_hash", "deployer", "factory", "timestamp"
        )
        .join(call_counts, ["contract_address", "chain"], "left")
        .groupBy("chain", "code_hash")
        .agg(
            F.expr("count(*) AS contract_count"),
            F.expr("count(DISTINCT deployer) AS deployer_count"),
            F.expr("count(DISTINCT factory) AS factory_count"),
            F.expr("min(timestamp) AS first_created"),
            F.expr("coalesce(sum(calls), 0) AS transaction_count"),
            F.expr("count(calls) AS used_contracts"),
        )
    )


def lineage(creations: DataFrame) -> DataFrame:
    """Return each contract's root factory, that root's creator, and its depth and descendant count.

    A factory is a parent only if its own creation is known and came earlier, which prevents cycles.
    """
    first_creations = materialize(
        _select_creation_per_address(creations, "min", "factory").selectExpr(
            "chain",
            "contract_address AS node",
            "factory",
            "struct(block_number, create_index) AS at",
        )
    )
    factories = first_creations.selectExpr(
        "chain", "node AS factory", "at AS factory_at"
    )
    forest = lookup_join(first_creations, factories, ["chain", "factory"]).selectExpr(
        "chain", "node", "IF(factory_at < at, factory, NULL) AS parent"
    )
    origins = first_creations.selectExpr("chain", "node AS root", "factory AS origin")
    return lookup_join(
        graphs.compute_forest_stats(forest), origins, ["chain", "root"]
    ).selectExpr(
        "chain",
        "node AS contract_address",
        "root AS root_contract",
        "origin",
        "depth",
        "descendants AS descendant_count",
    )
