"""Input sources for queries, and helpers for creating scratch stores and displaying tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill import datasets, scratch
from chainmill.datasets import Dataset
from chainmill.functions import wide
from chainmill.functions.display import format_for_display
from chainmill.functions.literals import NO_BLOCK_LIMIT, build_block_range_filter
from chainmill.operators import (
    balances,
    ingest,
    metadata,
    pools,
    prices,
    standards,
    trades,
)
from chainmill.operators.events import Event, decode, select_events
from chainmill.operators.labels import named_labels
from chainmill.plans import decoding, load, refresh
from chainmill.sources.chains import get_wrapped_native_tokens
from chainmill.sources.folder import InputFolder
from chainmill.sources.nodes import RecordedNodes
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store, Table

_DEX_EVENTS = (standards.V2_PAIR_CREATED, standards.V2_SWAP, standards.V3_SWAP)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, scratch.new_folder(spark))


def read_formatted_table(table: Table) -> DataFrame:
    """Read a stored table's current rows and format them for display."""
    return format_for_display(table.current().drop("month"), **table.spec.columns)


class Inputs(InputFolder):
    """An input folder that exposes raw and decoded tables as lazy views over its extracts."""

    @property
    def nodes(self) -> RecordedNodes:
        return RecordedNodes(self)

    @property
    def wrapped_native(self) -> dict[str, bytes]:
        return get_wrapped_native_tokens(self.chains)

    @property
    def earlier_ends(self) -> dict[str, int]:
        """The exclusive end of each chain's historical block range, where newer blocks begin."""
        return {chain.name: chain.earlier_end for chain in self.chains}

    @property
    def open_ends(self) -> dict[str, int]:
        return {chain.name: NO_BLOCK_LIMIT for chain in self.chains}

    @property
    def is_history(self) -> str:
        """A SQL predicate matching rows below their chain's ``earlier_end``."""
        return build_block_range_filter(
            {chain: range(end) for chain, end in self.earlier_ends.items()}
        )

    def all_transactions(self) -> DataFrame:
        return ingest.convert_epoch_timestamp(self.extract(datasets.TRANSACTIONS))

    def successful_transactions(self) -> DataFrame:
        """Return successful transactions, including those with invalid amounts."""
        return self.all_transactions().filter("success")

    def raw_transactions(self) -> DataFrame:
        return ingest.raw_transactions(self.extract(datasets.TRANSACTIONS))

    def logs(self) -> DataFrame:
        return ingest.build_raw_logs(self.extract(datasets.LOGS))

    def native_transfers(self) -> DataFrame:
        source_datasets = (
            datasets.NATIVE_TRANSFERS,
            datasets.BLOCKS,
            datasets.TRANSACTIONS,
        )
        return ingest.build_raw_native_transfers(*map(self.extract, source_datasets))

    def creations(self) -> DataFrame:
        source_datasets = (datasets.CONTRACTS, datasets.BLOCKS, datasets.TRANSACTIONS)
        return ingest.build_raw_contracts(*map(self.extract, source_datasets))

    def events(self, event: Event) -> DataFrame:
        return decode(self.logs(), event)

    def erc20_transfers(self) -> DataFrame:
        return standards.erc20_transfers(self.logs(), self.wrapped_native)

    def holdings(self) -> DataFrame:
        return balances.holdings(balances.erc20_balances(self.erc20_transfers()))

    def erc20_meta(self) -> DataFrame:
        token_keys = metadata.discover_new_keys(self.erc20_transfers(), "contract")
        return metadata.fetch_dimension(
            token_keys, metadata.ERC20_META, self.nodes.call
        )

    def v3_pools(self) -> DataFrame:
        pool_keys = metadata.discover_new_keys(self.events(standards.V3_SWAP), "pool")
        return metadata.fetch_dimension(
            pool_keys, metadata.V3_POOL_TOKENS, self.nodes.call
        )

    def recorded(self, dimension: metadata.Dimension) -> DataFrame:
        """Return a dimension row for every contract with a recorded call.

        When joined to events, this is equivalent to the dimension table and avoids a log scan.
        """
        results = self.call_results().withColumn("answered", F.lit(True))
        return metadata.pivot_call_results(results, dimension).drop("answered")

    def named_labels(self) -> DataFrame:
        return named_labels(self.address_labels(), self.entities())

    @cached_property
    def _exchange_logs(self) -> DataFrame:
        return scratch.materialize(select_events(self.logs(), *_DEX_EVENTS))

    def exchange_events(self, event: Event) -> DataFrame:
        """Decode a DEX event like :meth:`events`, sharing one log scan across DEX event types."""
        return decode(self._exchange_logs, event)

    def pool_tokens(self) -> DataFrame:
        created_pairs = self.exchange_events(standards.V2_PAIR_CREATED)
        return pools.pool_tokens(created_pairs, self.recorded(metadata.V3_POOL_TOKENS))

    def swap_trades(self) -> DataFrame:
        swaps = map(self.exchange_events, (standards.V2_SWAP, standards.V3_SWAP))
        return trades.swap_trades(*swaps)

    def token_trades(self) -> DataFrame:
        return trades.with_tokens(self.swap_trades(), self.pool_tokens())

    def pricing_trades(self) -> DataFrame:
        return prices.pricing_trades(self.token_trades(), self.wrapped_native)


class StoredInputs(Inputs):
    """Inputs backed by a store instead of an input folder. Its root may contain label tables.

    Events, balances and contract metadata are read from the store's derived tables when available.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._store = store

    def _stored(self, table: TableSpec | None) -> DataFrame | None:
        return (
            self._store[table].current()
            if table and self._store[table].chains()
            else None
        )

    @property
    def wrapped_native(self) -> dict[str, bytes]:
        tokens_by_chain = self._store[catalog.ERC20_TRANSFERS].marks(
            refresh.WRAPPED_NATIVE_KEY
        )
        return {chain: bytes.fromhex(token) for chain, token in tokens_by_chain.items()}

    def extract(self, dataset: Dataset) -> DataFrame:
        """Union the raw table with its side tables and convert back to the extract schema."""
        df = self._store[catalog.RAW[dataset]].read()
        for table in load.get_side_tables(dataset):
            df = df.unionByName(self._store[table].read(), allowMissingColumns=True)
        if "value_string" in dataset.columns:
            amount = F.coalesce("value_string", wide.to_decimal_string("value"))
            df = df.withColumn("value_string", amount)
        return df.withColumn("timestamp", F.unix_seconds("timestamp")).select(
            *dataset.columns
        )

    def raw_transactions(self) -> DataFrame:
        return self._store[catalog.RAW[datasets.TRANSACTIONS]].read()

    def native_transfers(self) -> DataFrame:
        return self._store[catalog.RAW[datasets.NATIVE_TRANSFERS]].read()

    def creations(self) -> DataFrame:
        return self._store[catalog.RAW[datasets.CONTRACTS]].read()

    def events(self, event: Event) -> DataFrame:
        tables_by_events = {
            events: table for table, events in decoding.EVENT_TABLES.items()
        }
        return (
            self._stored(tables_by_events.get((event,))) or super().events(event)
        ).drop("month")

    exchange_events = events

    def erc20_transfers(self) -> DataFrame:
        return (
            self._stored(catalog.ERC20_TRANSFERS) or super().erc20_transfers()
        ).drop("month")

    def holdings(self) -> DataFrame:
        stored_balances = self._stored(catalog.ERC20_BALANCES)
        return (
            balances.holdings(stored_balances)
            if stored_balances
            else super().holdings()
        )

    def recorded(self, dimension: metadata.Dimension) -> DataFrame:
        [table] = (
            table
            for table, candidate in refresh.DIMENSIONS.items()
            if candidate is dimension
        )
        return self._store[table].read()

    def erc20_meta(self) -> DataFrame:
        return self.recorded(metadata.ERC20_META)

    def v3_pools(self) -> DataFrame:
        return self.recorded(metadata.V3_POOL_TOKENS)


def open_inputs(spark: SparkSession, path: str) -> Inputs:
    """Open the path as a store if it contains stored tables, otherwise as an input folder."""
    store = Store(spark, str(path))
    return StoredInputs(store) if store.table_keys() else Inputs(spark, path)
