"""Graph queries over multi-hop relationships between addresses, contracts and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill.functions.display import format_for_display
from chainmill.operators import audiences, contracts, networks, pools, standards
from chainmill.queries.inputs import open_inputs


def funding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses by first-funder relationships to detect wallets with a common owner."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        networks.funding_clusters(inputs.native_transfers(), inputs.address_labels())
    )


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's centrality in the token transfer graph."""
    return format_for_display(
        networks.address_rank(open_inputs(spark, data_dir).erc20_transfers())
    )


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace native funds forward in time from phishing addresses until they reach an exchange."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        networks.trace_funds(inputs.native_transfers(), inputs.address_labels())
    )


def contract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract through its factories back to the root deployer."""
    return format_for_display(
        contracts.lineage(open_inputs(spark, data_dir).creations())
    )


def token_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest swap route from each pooled token to the wrapped native token."""
    inputs = open_inputs(spark, data_dir)
    pool_tokens = pools.pool_tokens(
        inputs.events(standards.V2_PAIR_CREATED), inputs.v3_pools()
    )
    return format_for_display(networks.token_routes(pool_tokens, inputs.wrapped_native))


def token_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs with near-identical recipient sets, as in spam and airdrop campaigns."""
    return format_for_display(
        audiences.similar_audiences(open_inputs(spark, data_dir).erc20_transfers())
    )


def token_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tokens with identical recipient sets and map each to its group's representative."""
    return format_for_display(
        audiences.audience_groups(open_inputs(spark, data_dir).erc20_transfers())
    )
