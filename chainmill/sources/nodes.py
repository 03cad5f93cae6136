"""Chain nodes as Spark sources, either live over JSON-RPC or replayed from recordings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill.columns import to_ddl
from chainmill.functions.literals import (
    build_block_range_filter,
    build_chain_filter,
    create_literal_df,
    sql_literal,
)
from chainmill.operators.replies import Method
from chainmill.shipping import ship_package
from chainmill.sources.folder import MAX_CHAINS, REPLY_COLUMNS, InputFolder
from chainmill.sources.rpc import NodeUnavailable, RpcClient

_CALL_KEYS = ["contract", "selector", "chain"]
_REQUEST_KEYS = ["block_number", "rpc_method", "chain"]


class Nodes(Protocol):
    """Interface for querying the nodes of all chains."""

    def head(self, chain: str) -> int | None:
        """Return the chain's latest block number, or None if its node is unreachable."""

    def worth_asking(
        self, chain: str, buckets: list[int], bucket_size: int
    ) -> list[int]:
        """Filter bucket IDs (``bucket_size`` blocks each) to those the node may have data for."""

    def replies(
        self,
        block_ranges: Mapping[str, range],
        methods: Iterable[Method],
        request_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return replies for the given methods and block ranges, possibly including invalid ones.

        ``request_keys`` restricts the requests to its (chain, block_number, rpc_method) rows.
        """

    def call(self, requests: DataFrame) -> DataFrame:
        """Call contracts. Implements :data:`chainmill.operators.metadata.ContractCaller`."""


def _filter_requests(requests: DataFrame, request_keys: DataFrame | None) -> DataFrame:
    return (
        requests
        if request_keys is None
        else requests.join(request_keys, _REQUEST_KEYS, "left_semi")
    )


@dataclass(frozen=True)
class RecordedNodes:
    """Replays the final responses from a folder's ``chains``, ``call_results`` and reply tables."""

    folder: InputFolder
    reply_table: str = "node_replies"

    def _recorded(self) -> DataFrame:
        return self.folder.node_replies(self.reply_table)

    def head(self, chain: str) -> int | None:
        return next(
            (
                config.head_block
                for config in self.folder.chains
                if config.name == chain
            ),
            None,
        )

    def worth_asking(
        self, chain: str, buckets: list[int], bucket_size: int
    ) -> list[int]:
        buckets_df = (
            self._recorded()
            .filter(build_chain_filter([chain]))
            .selectExpr(f"block_number DIV {bucket_size}")
        )
        if not (
            recorded_buckets := {
                bucket for (bucket,) in buckets_df.distinct().collect()
            }
        ):
            raise NodeUnavailable("the recording holds no reply of this node")
        return [bucket for bucket in buckets if bucket in recorded_buckets]

    def replies(
        self,
        block_ranges: Mapping[str, range],
        methods: Iterable[Method],
        request_keys: DataFrame | None = None,
    ) -> DataFrame:
        method_names = ", ".join(sql_literal(method.name) for method in methods)
        replies_df = self._recorded().filter(
            f"{build_block_range_filter(block_ranges)} AND rpc_method IN ({method_names})"
        )
        return _filter_requests(replies_df, request_keys)

    def call(self, requests: DataFrame) -> DataFrame:
        results = self.folder.call_results().dropDuplicates(_CALL_KEYS)
        return requests.join(results, _CALL_KEYS, "left").withColumn(
            "answered", F.lit(True)
        )


@dataclass(frozen=True)
class PolledNodes(RecordedNodes):
    """Replays ``node_heads``, ``node_calls`` and the reply table as of a given ``poll``.

    Poll n includes the first n attempts of every request. A call stays unanswered if all of those
    timed out or were rate limited. Otherwise, its earliest response is used.
    """

    poll: int = 1

    @cached_property
    def _heads(self) -> dict[str, int | None]:
        heads = self.folder.node_heads().filter(F.col("poll") == self.poll).drop("poll")
        return dict(heads.distinct().take(MAX_CHAINS))

    def _recorded(self) -> DataFrame:
        return super()._recorded().filter(F.col("attempt") <= self.poll)

    def head(self, chain: str) -> int | None:
        return self._heads.get(chain)

    def call(self, requests: DataFrame) -> DataFrame:
        results = (
            self.folder.node_calls()
            .filter(f"attempt <= {self.poll} AND outcome IN ('ok', 'reverted')")
            .groupBy(*_CALL_KEYS)
            .agg(
                F.expr("min_by(result, attempt) AS result"), F.expr("true AS answered")
            )
        )
        return requests.join(results, _CALL_KEYS, "left").fillna({"answered": False})


def _batch_requests_by_chain(
    clients: Mapping[str, RpcClient], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group requests by chain and yield chunks of at most that client's batch size."""
    for batch in batches:
        for chain in pc.unique(batch["chain"]).to_pylist():
            chain_requests = batch.filter(pc.equal(batch["chain"], chain))
            batch_size = clients[chain].batch_size
            for offset in range(0, len(chain_requests), batch_size):
                yield chain, chain_requests.slice(offset, batch_size)


def _fetch_replies(
    clients: Mapping[str, RpcClient],
    methods: list[Method],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch block replies. A rejected request leaves a gap; an unavailable node fails the task."""
    extra_params = {method.name: method.extra_params for method in methods}
    for chain, chunk in _batch_requests_by_chain(clients, batches):
        requests = zip(
            chunk["rpc_method"].to_pylist(), chunk["block_number"].to_pylist()
        )
        replies = clients[chain].ask(
            [(name, [hex(block), *extra_params[name]]) for name, block in requests]
        )
        bodies = pa.array(
            [reply and json.dumps(reply) for reply in replies], pa.string()
        )
        attempts = pa.repeat(pa.scalar(1, pa.int32()), len(chunk))
        yield chunk.append_column("attempt", attempts).append_column("body", bodies)


def _fetch_call_results(
    clients: Mapping[str, RpcClient], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch contract call results.

    Once a node is unavailable, its remaining calls stay unanswered while other chains continue.
    """
    unavailable_chains = set()
    for chain, chunk in _batch_requests_by_chain(clients, batches):
        calls = list(zip(chunk["contract"].to_pylist(), chunk["selector"].to_pylist()))
        outcomes = [(None, False)] * len(calls)
        if chain not in unavailable_chains:
            try:
                outcomes = clients[chain].call(calls)
            except NodeUnavailable:
                unavailable_chains.add(chain)
        results, answered = zip(*outcomes)
        with_results = chunk.append_column("result", pa.array(results, pa.binary()))
        yield with_results.append_column("answered", pa.array(answered))


@dataclass(frozen=True)
class LiveNodes:
    """Queries each chain's node from the executors.

    Each task sends one request batch at a time over a single connection, and the library queries a
    node from one job at a time. ``concurrency``, the number of tasks per job, therefore bounds the
    load on a node. Requests are read-only, so task retries are safe.
    """

    spark: SparkSession
    clients: Mapping[str, RpcClient]
    concurrency: int = 16

    def head(self, chain: str) -> int | None:
        try:
            return self.clients[chain].head() if chain in self.clients else None
        except NodeUnavailable:
            return None

    def worth_asking(
        self, chain: str, buckets: list[int], bucket_size: int
    ) -> list[int]:
        return buckets

    def replies(
        self,
        block_ranges: Mapping[str, range],
        methods: Iterable[Method],
        request_keys: DataFrame | None = None,
    ) -> DataFrame:
        methods = list(methods)
        request_dfs = [
            self.spark.range(block_range.start, block_range.stop).select(
                F.lit(chain).alias("chain"),
                F.col("id").alias("block_number"),
                F.explode(F.lit([method.name for method in methods])).alias(
                    "rpc_method"
                ),
            )
            for chain, block_range in block_ranges.items()
            if block_range
        ]
        if not request_dfs:
            return create_literal_df(self.spark, REPLY_COLUMNS, [])
        ship_package(self.spark)
        return (
            _filter_requests(reduce(DataFrame.unionByName, request_dfs), request_keys)
            .select("chain", "block_number", "rpc_method")
            .repartition(self.concurrency, "block_number")
            .mapInArrow(
                partial(_fetch_replies, dict(self.clients), methods),
                to_ddl(REPLY_COLUMNS),
            )
        )

    def call(self, requests: DataFrame) -> DataFrame:
        ship_package(self.spark)
        schema = f"{requests.schema.toDDL()}, result binary, answered boolean"
        repartitioned_df = requests.repartition(self.concurrency, *_CALL_KEYS)
        return repartitioned_df.mapInArrow(
            partial(_fetch_call_results, dict(self.clients)), schema
        )
