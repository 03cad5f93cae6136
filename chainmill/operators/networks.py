"""Graph analytics on transfer and liquidity pool networks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.operators import graphs
from chainmill.operators.labels import get_addresses_in_categories
from chainmill.operators.skew import lookup_join
from chainmill.operators.standards import is_wrapped_native
from chainmill.scratch import materialize

# These categories pay unrelated users, so funding from them does not indicate wallet ownership.
PUBLIC_FUNDER_CATEGORIES = ("exchange", "token", "pool", "app")


def _build_edges(transfers: DataFrame, *columns: str) -> DataFrame:
    """Build (chain, source, target) edges, excluding self-transfers and the zero address."""
    return transfers.filter(
        f"from_address != to_address AND {ZERO_ADDRESS} NOT IN (from_address, to_address)"
    ).selectExpr("chain", "from_address AS source", "to_address AS target", *columns)


def _build_temporal_edges(native_transfers: DataFrame) -> DataFrame:
    return _build_edges(native_transfers, "struct(block_number, transfer_index) AS at")


def funding_clusters(native_transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Cluster addresses by first-funder links, using each cluster's lowest address as its ID."""
    first_funders = (
        _build_temporal_edges(native_transfers)
        .groupBy(F.col("target").alias("node"), "chain")
        .agg(F.expr("min_by(source, at) AS parent"))
    )
    public_funders = get_addresses_in_categories(
        labels, *PUBLIC_FUNDER_CATEGORIES
    ).toDF("parent")
    links = lookup_join(first_funders, public_funders, ["parent"], "left_anti")
    members = materialize(graphs.find_connected_components(links))
    clusters = members.groupBy("component", "chain").agg(
        F.expr("min(node) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return lookup_join(members, clusters, ["chain", "component"]).selectExpr(
        "chain", "node AS address", "cluster_id", "cluster_size"
    )


def address_rank(token_transfers: DataFrame, steps: int = 20) -> DataFrame:
    """Compute PageRank on the sender-to-recipient graph of all token transfers."""
    return graphs.pagerank(_build_edges(token_transfers).distinct(), steps).selectExpr(
        "chain", "node AS address", "score", "in_degree", "out_degree"
    )


def trace_funds(
    native_transfers: DataFrame, labels: DataFrame, source_category: str = "phishing"
) -> DataFrame:
    """Find every address that native funds from ``source_category`` could have reached.

    Paths follow transfers in chronological order and stop at exchanges, where funds are commingled
    with other deposits.
    """
    relevant_labels = labels.filter(F.col("category").isin(source_category, "exchange"))
    roles = relevant_labels.groupBy("address").agg(
        F.bool_or(F.col("category") == source_category).alias("is_source"),
        F.expr("any(category = 'exchange') AS is_exchange"),
    )

    def add_role_flags(df: DataFrame, join_key: str) -> DataFrame:
        joined = lookup_join(
            df, roles.withColumnRenamed("address", join_key), [join_key]
        )
        return joined.fillna(False, ["is_source", "is_exchange"])

    edges = materialize(
        add_role_flags(_build_temporal_edges(native_transfers), "source").filter(
            "is_source OR NOT is_exchange"
        )
    )
    arrivals = graphs.compute_earliest_arrivals(
        edges.filter("NOT is_source"), edges.filter("is_source")
    )
    return (
        add_role_flags(arrivals, "node")
        .filter("NOT is_source")
        .selectExpr(
            "chain",
            "node AS address",
            "hops",
            "arrival.block_number AS first_block",
            "is_exchange",
        )
    )


def token_routes(
    pool_tokens: DataFrame, wrapped_native: Mapping[str, bytes]
) -> DataFrame:
    """Find each pooled token's shortest route (length and next hop) to the wrapped native token."""
    edges = materialize(
        pool_tokens.filter(F.col("chain").isin(*wrapped_native))
        .filter("token0 != token1")
        .selectExpr(
            "chain",
            "pool",
            "stack(2, token0, token1, token1, token0) AS (source, target)",
        )
        .groupBy("source", "target", "chain")
        .agg(F.expr("min(pool) AS pool"))
    )
    native_edges = edges.filter(is_wrapped_native("source", wrapped_native))
    distances = graphs.compute_shortest_distances(
        edges, native_edges.selectExpr("chain", "source AS node").distinct()
    )
    # Except for the wrapped native token itself, a token's best neighbour is exactly one hop closer.
    is_native = is_wrapped_native("token", wrapped_native)
    next_hop = f"min(struct(hops, target, pool)) FILTER (WHERE hops IS NOT NULL AND NOT {is_native})"
    return (
        lookup_join(
            edges, distances.withColumnRenamed("node", "target"), ["chain", "target"]
        )
        .withColumnRenamed("source", "token")
        .groupBy("token", "chain")
        .agg(F.expr(f"{next_hop} AS via"))
        .selectExpr(
            "chain",
            "token",
            f"IF({is_native}, 0, via.hops + 1) AS hops",
            "via.target AS next_token",
            "via.pool AS next_pool",
        )
    )
