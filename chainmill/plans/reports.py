"""Reports materialized as store tables, built from its databases without decoding logs again."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from chainmill import datasets
from chainmill.operators import balances, pools, tokens, trades
from chainmill.plans.parallel import run_concurrently
from chainmill.plans.refresh import refresh_snapshot
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store
from chainmill.storage.views import register_databases, read_by_name

TableReader = Callable[[TableSpec], DataFrame]

_TRANSACTIONS = catalog.RAW[datasets.TRANSACTIONS]


def _build_dex_trades(read: TableReader) -> DataFrame:
    swaps = trades.swap_trades(read(catalog.AMM_V2_SWAPS), read(catalog.AMM_V3_SWAPS))
    pool_tokens = pools.pool_tokens(
        read(catalog.AMM_V2_POOLS), read(catalog.AMM_V3_POOLS)
    )
    return trades.with_trader(
        trades.with_tokens(swaps, pool_tokens), read(_TRANSACTIONS)
    )


def _build_top_holders(read: TableReader) -> DataFrame:
    return tokens.rank_top_holders(balances.holdings(read(catalog.ERC20_BALANCES)))


REPORTS = {
    catalog.DEX_TRADES.name: _build_dex_trades,
    catalog.ERC20_TOP_HOLDERS.name: _build_top_holders,
}


def add_reports(
    store: Store,
    reports: Iterable[str],
    windows: Iterable[int],
    named_labels: DataFrame,
) -> None:
    """Rebuild the reports and hot contracts snapshots and register them in each derived database."""
    reports = list(reports)
    if unknown := set(reports).difference(REPORTS):
        raise ValueError(f"unknown report {sorted(unknown)}; choose from {[*REPORTS]}")
    read = partial(read_by_name, store)
    chains = list(store.manifests.current())

    def build_report(name_or_days: str | int) -> TableSpec:
        if isinstance(name_or_days, int):
            sources = read(_TRANSACTIONS), read(catalog.ERC20_META), named_labels
            return refresh_snapshot(store, *sources, days=name_or_days, chains=chains)
        table = catalog.get_table_spec(f"{catalog.DERIVED_LAYER}.{name_or_days}")
        store[table].replace(REPORTS[name_or_days](read), chains)
        return table

    register_databases(
        store, run_concurrently(store.spark, [*reports, *windows], build_report)
    )
