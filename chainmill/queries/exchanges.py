"""DEX queries: pool statistics, trades, prices, valuations and MEV detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import I256, U256
from chainmill.functions.display import format_for_display
from chainmill.operators import pools, prices, profits, standards, trades
from chainmill.operators.events import POSITION_COLUMNS
from chainmill.queries.inputs import (
    open_inputs,
    read_formatted_table,
    create_scratch_store,
)
from chainmill.storage import catalog


def amm_v3_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily swap count and volume per V3 pool."""
    table = create_scratch_store(spark)[catalog.AMM_V3_STATS]
    table.replace(
        pools.v3_stats(open_inputs(spark, data_dir).events(standards.V3_SWAP))
    )
    return read_formatted_table(table)


def amm_v2_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily swap count and volume per V2 pool, including its token pair."""
    inputs = open_inputs(spark, data_dir)
    swaps = inputs.events(standards.V2_SWAP)
    created_pairs = inputs.events(standards.V2_PAIR_CREATED)
    return format_for_display(
        pools.compute_v2_stats(swaps, created_pairs), volume0=U256, volume1=U256
    )


def amm_v2_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each V2 pool's closing reserves and price for every day on which they changed."""
    inputs = open_inputs(spark, data_dir)
    syncs = inputs.events(standards.V2_SYNC)
    created_pairs = inputs.events(standards.V2_PAIR_CREATED)
    return format_for_display(
        pools.compute_v2_closing_reserves(syncs, created_pairs),
        reserve0=U256,
        reserve1=U256,
    )


def amm_v3_pool_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all V3 pools and their fee tiers, including unused pools and spoofed creation events."""
    inputs = open_inputs(spark, data_dir)
    registry = pools.build_v3_registry(
        inputs.events(standards.V3_POOL_CREATED), inputs.v3_pools()
    )
    return format_for_display(registry, fee=U256)


def amm_v3_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles for each V3 pool."""
    swaps = open_inputs(spark, data_dir).events(standards.V3_SWAP)
    return format_for_display(pools.compute_v3_candles(swaps), close_liquidity=U256)


def dex_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine V2 and V3 swaps into one table of traders, tokens and amounts in and out."""
    inputs = open_inputs(spark, data_dir)
    trades_df = trades.with_trader(
        inputs.token_trades(), inputs.all_transactions()
    ).select(
        "chain",
        *POSITION_COLUMNS,
        "version",
        "pool",
        "trader",
        "zero_for_one",
        "token_in",
        "token_out",
        "amount_in",
        "amount_out",
    )
    return format_for_display(trades_df, amount_in=U256, amount_out=U256)


def sandwich_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sandwich attacks that front-run and back-run others' swaps in one pool and block."""
    inputs = open_inputs(spark, data_dir)
    trades_df = trades.with_trader(inputs.swap_trades(), inputs.all_transactions())
    return format_for_display(
        trades.detect_sandwich_attacks(trades_df), gross_profit=I256
    )


def arbitrage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cyclic arbitrage transactions and compute their gross profit."""
    inputs = open_inputs(spark, data_dir)
    cycles = trades.detect_arbitrage_cycles(inputs.token_trades())
    arbitrage_df = trades.with_trader(cycles, inputs.all_transactions()).select(
        "chain",
        "transaction_hash",
        "trader",
        "token",
        "hop_count",
        "route",
        "gross_profit",
    )
    return format_for_display(arbitrage_df, gross_profit=I256)


def token_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded token's daily volume-weighted price across pools, in the native coin."""
    return format_for_display(
        prices.compute_daily_prices(open_inputs(spark, data_dir).pricing_trades())
    )


def transfer_values_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each ERC-20 transfer in the native coin at the latest preceding price (as-of join)."""
    inputs = open_inputs(spark, data_dir)
    transfers = inputs.erc20_transfers()
    pricing_trades = inputs.pricing_trades()
    return format_for_display(
        prices.compute_transfer_values(transfers, pricing_trades, inputs.wrapped_native)
    )


def wallet_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each address's token holdings in the native coin at the latest traded prices."""
    inputs = open_inputs(spark, data_dir)
    holdings = inputs.holdings()
    pricing_trades = inputs.pricing_trades()
    return format_for_display(
        prices.compute_portfolio_values(holdings, pricing_trades, inputs.wrapped_native)
    )


def trader_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised profit and open position per trader and token using FIFO accounting."""
    inputs = open_inputs(spark, data_dir)
    trades_df = trades.with_trader(inputs.pricing_trades(), inputs.all_transactions())
    return format_for_display(profits.compute_fifo_profits(trades_df))
