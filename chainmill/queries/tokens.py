"""Balances and reports for ERC-20, ERC-721 and ERC-1155 tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import I256, U256
from chainmill.functions import wide
from chainmill.functions.display import format_for_display
from chainmill.operators import balances, metadata, nfts, standards, tokens
from chainmill.plans import backfill
from chainmill.queries.inputs import (
    open_inputs,
    read_formatted_table,
    create_scratch_store,
)
from chainmill.storage import catalog


def erc20_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ERC-20 balances per token and holder."""
    table = create_scratch_store(spark)[catalog.ERC20_BALANCES]
    table.replace(
        balances.partial_balances(open_inputs(spark, data_dir).erc20_transfers())
    )
    return read_formatted_table(table)


def backfill_erc20_balances(
    spark: SparkSession, data_dir: str, chunk_blocks: int = backfill.CHUNK_BLOCKS
) -> DataFrame:
    """Compare balances after a chunked historical backfill and after loading the newer blocks."""
    inputs = open_inputs(spark, data_dir)
    table = create_scratch_store(spark)[catalog.ERC20_BALANCES]
    transfers = inputs.erc20_transfers()
    chunks = backfill.chunk_by_blocks(chunk_blocks)
    backfill.backfill(table, transfers, inputs.earlier_ends, chunks)
    backfilled_df = table.current().withColumnRenamed("balance", "backfilled_balance")
    backfill.backfill(table, transfers, inputs.open_ends, chunks)
    comparison_df = backfilled_df.join(
        table.current(), [*balances.HOLDER_KEY], "full"
    ).selectExpr(
        *balances.HOLDER_KEY,
        f"coalesce(backfilled_balance, {wide.ZERO}) AS backfilled_balance",
        f"coalesce(balance, {wide.ZERO}) AS balance",
    )
    return format_for_display(comparison_df, backfilled_balance=I256, balance=I256)


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each day's partial balances, then compact them into one row per holder."""
    table = create_scratch_store(spark)[catalog.ERC20_BALANCES]
    backfill.load_by_day(
        table, open_inputs(spark, data_dir).erc20_transfers(), load="history"
    )
    table.compact()
    return format_for_display(table.read(), balance=I256)


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ERC-20 transfer into debit and credit ledger entries."""
    return format_for_display(
        balances.ledger(open_inputs(spark, data_dir).erc20_transfers()), value=U256
    )


def erc20_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active ERC-20 allowances and how much of the owner's balance each exposes."""
    inputs = open_inputs(spark, data_dir)
    active_allowances = tokens.get_active_allowances(
        inputs.events(standards.ERC20_APPROVAL), inputs.holdings()
    )
    return format_for_display(active_allowances, allowance=U256, exposure=U256)


def erc20_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's balance after every block affecting it, for point-in-time snapshots."""
    history = balances.balance_history(open_inputs(spark, data_dir).erc20_transfers())
    return format_for_display(history, net_change=I256, balance=I256)


def erc20_top_holders(
    spark: SparkSession, data_dir: str, count: int = tokens.TOP_HOLDERS_LIMIT
) -> DataFrame:
    """Rank the largest holders of each ERC-20 token, with their share of total holdings."""
    holdings = open_inputs(spark, data_dir).holdings()
    return format_for_display(tokens.rank_top_holders(holdings, count), balance=U256)


def erc20_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ERC-20 token's symbol, transfers, holders, and raw and scaled supply."""
    inputs = open_inputs(spark, data_dir)
    summary = tokens.summarise_tokens(
        inputs.erc20_transfers(), inputs.recorded(metadata.ERC20_META)
    )
    return format_for_display(summary, minted=U256, burned=U256, supply=I256)


def token_impersonators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible fake ERC-20 tokens that reuse the symbol of a more widely held token."""
    inputs = open_inputs(spark, data_dir)
    return format_for_display(
        tokens.detect_impersonators(inputs.erc20_meta(), inputs.holdings())
    )


def erc20_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transfers, volume, and gained, lost and total holders per ERC-20 token."""
    return format_for_display(
        tokens.compute_daily_stats(open_inputs(spark, data_dir).erc20_transfers()),
        volume=U256,
    )


def wrapped_native_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the wrapped token's daily mints and burns with its contract's native coin flows."""
    inputs = open_inputs(spark, data_dir)
    transfers = inputs.native_transfers()
    wrapped_native = inputs.wrapped_native
    reconciliation = tokens.wrapped_native_reconciliation(
        standards.decode_wrapping_events(inputs.logs(), wrapped_native),
        transfers.filter(standards.is_wrapped_native("to_address", wrapped_native)),
        transfers.filter(standards.is_wrapped_native("from_address", wrapped_native)),
    )
    amount_types = dict.fromkeys(
        ["deposited", "withdrawn", "native_in", "native_out"], U256
    )
    return format_for_display(
        reconciliation, **amount_types, difference=I256, running_difference=I256
    )


def erc721_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ownership intervals for each ERC-721 token, including its current owner."""
    transfers = open_inputs(spark, data_dir).events(standards.ERC721_TRANSFER)
    return format_for_display(nfts.build_ownership_history(transfers), token_id=U256)


def erc721_collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each collection's name, mints, burns, current supply and holder distribution."""
    inputs = open_inputs(spark, data_dir)
    transfers = inputs.events(standards.ERC721_TRANSFER)
    return format_for_display(
        nfts.compute_collection_stats(transfers, inputs.recorded(metadata.ERC721_META))
    )


def erc721_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ERC-721 sales paid in the native coin and compute seller proceeds."""
    inputs = open_inputs(spark, data_dir)
    sales = nfts.detect_sales(
        inputs.events(standards.ERC721_TRANSFER), inputs.native_transfers()
    )
    return format_for_display(sales, token_id=U256, proceeds=U256)


def erc1155_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ERC-1155 balances per token and holder from single and batch transfers."""
    inputs = open_inputs(spark, data_dir)
    balances_df = balances.erc1155_balances(
        inputs.events(standards.ERC1155_TRANSFER),
        standards.erc1155_batch_transfers(inputs.logs()),
    )
    return format_for_display(balances_df, token_id=U256, balance=I256)
