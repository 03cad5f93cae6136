"""NFT ownership. A token's owner is the recipient of its latest transfer in chain order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.operators.ordered import with_next_value
from chainmill.operators.rollup import Rollup

NFT_KEYS = ("contract", "token_id", "chain")


def _get_latest_owners(claims: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        claims.groupBy(*NFT_KEYS, *extra_keys)
        .agg(F.expr("max(struct(block_number, log_index, owner)) AS last"))
        .select(*NFT_KEYS, *extra_keys, "last.*")
    )


def _aggregate_partial_owners(transfers: DataFrame, *extra_keys: str) -> DataFrame:
    return _get_latest_owners(
        transfers.withColumnRenamed("to_address", "owner"), *extra_keys
    )


def _exclude_burned(owners: DataFrame) -> DataFrame:
    columns = ["chain", "contract", "token_id", "owner", "block_number", "log_index"]
    return owners.filter(f"owner != {ZERO_ADDRESS}").select(*columns)


current_owners = Rollup(_aggregate_partial_owners, _get_latest_owners, _exclude_burned)
"""The current owner of each unburned token.

Burns remain in the state as tombstones, so a late-arriving older transfer cannot restore a token.
"""


def build_ownership_history(transfers: DataFrame) -> DataFrame:
    """Build an ownership interval from each distinct non-burn transfer to the token's next transfer."""
    order_columns = ["block_number", "log_index"]
    owner_changes = transfers.selectExpr(
        *NFT_KEYS, *order_columns, "to_address AS owner", "timestamp AS held_from"
    )
    return (
        with_next_value(
            owner_changes.distinct(), NFT_KEYS, order_columns, "held_from", "held_until"
        )
        .filter(f"owner != {ZERO_ADDRESS}")
        .selectExpr(
            "chain",
            "contract",
            "token_id",
            "owner",
            *order_columns,
            "held_from",
            "held_until",
            "held_until IS NULL AS is_current",
        )
    )


def compute_collection_stats(transfers: DataFrame, erc721_meta: DataFrame) -> DataFrame:
    """Compute mint, burn and ownership statistics per collection, ignoring duplicate transfers.

    The counts are rolled up by token, then by owner, then by collection.
    """
    count_columns = ["transfer_count", "mint_count", "burn_count"]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_columns]
    is_mint = f"from_address = {ZERO_ADDRESS} AS is_mint"
    owner_stats = (
        transfers.selectExpr(
            *NFT_KEYS, "block_number", "log_index", "to_address", is_mint
        )
        .distinct()
        .groupBy(*NFT_KEYS)
        .agg(
            F.expr("count(*) AS transfer_count"),
            F.expr("count_if(is_mint) AS mint_count"),
            F.expr(f"count_if(to_address = {ZERO_ADDRESS}) AS burn_count"),
            F.expr("max_by(to_address, struct(block_number, log_index)) AS owner"),
        )
        .groupBy("contract", "chain", "owner")
        .agg(*sum_exprs, F.expr(f"count_if(owner != {ZERO_ADDRESS}) AS held"))
    )
    collection_stats = owner_stats.groupBy("contract", "chain").agg(
        *sum_exprs,
        F.expr("sum(held) AS live_tokens"),
        F.expr("count_if(held > 0) AS owner_count"),
        F.expr("max(held) AS largest_holding"),
    )
    return collection_stats.join(erc721_meta, ["contract", "chain"], "left").select(
        "chain",
        "contract",
        "name",
        *count_columns,
        "live_tokens",
        "owner_count",
        "largest_holding",
    )


def detect_sales(transfers: DataFrame, native_transfers: DataFrame) -> DataFrame:
    """Find transfers between two owners where the same transaction pays the seller in native coin.

    ``proceeds`` is the total the seller received in the transaction, so it is net of fees and
    royalties. For a bundle, ``price`` is the proceeds split equally across its tokens. Duplicates
    are counted once.
    """
    sale_keys = ["transaction_hash", "seller", "chain"]
    payments = native_transfers.withColumnRenamed("to_address", "seller")
    payments = payments.select(
        *sale_keys, "block_number", "transfer_index", "value"
    ).distinct()
    proceeds = wide.agg(
        payments.withColumn("limbs", wide.to_limbs("value")).groupBy(*sale_keys),
        proceeds=wide.sum_limbs("limbs"),
    )
    candidate_sales = (
        transfers.withColumnsRenamed({"from_address": "seller", "to_address": "buyer"})
        .filter(f"seller != buyer AND {ZERO_ADDRESS} NOT IN (seller, buyer)")
        .distinct()
        .selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(sale_keys)}) AS bundle_size"
        )
    )
    return candidate_sales.join(proceeds, sale_keys).select(
        "chain",
        "contract",
        "token_id",
        "block_number",
        "timestamp",
        "log_index",
        "seller",
        "buyer",
        "bundle_size",
        "proceeds",
        (wide.to_double("proceeds") / F.col("bundle_size")).alias("price"),
    )
