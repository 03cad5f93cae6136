"""Readers for an input folder of extracts, chain settings, recorded node replies and labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from chainmill.columns import ADDRESS, to_ddl
from chainmill.datasets import LOGS, Dataset
from chainmill.files import Files, escape_glob
from chainmill.functions.literals import create_literal_df
from chainmill.sources.chains import Chain
from chainmill.sources.extracts import read_extract

# Bounds the size of chain settings and per-chain totals, which are collected or broadcast.
MAX_CHAINS = 1000

# Maximum files per micro-batch, so that an interrupted streaming backfill loses little work.
FILES_PER_BATCH = 10_000

CHAIN_COLUMNS = {
    "chain": "string",
    "datasets": "array<string>",
    "safe_block_margin": "bigint",
    "wrapped_native": ADDRESS,
    "head_block": "bigint",
    "earlier_end": "bigint",
}
REPLY_COLUMNS = {
    "chain": "string",
    "block_number": "bigint",
    "rpc_method": "string",
    "attempt": "int",
    "body": "string",
}
CALL_COLUMNS = {
    "chain": "string",
    "contract": ADDRESS,
    "selector": "binary",
    "result": "binary",
}
LABEL_COLUMNS = {
    "address": ADDRESS,
    "label": "string",
    "entity_id": "bigint",
    "category": "string",
}
ENTITY_COLUMNS = {"entity_id": "bigint", "entity_name": "string"}
HEAD_COLUMNS = {"chain": "string", "poll": "int", "head_block": "bigint"}


def extractor_output(
    spark: SparkSession, folders: Mapping[tuple[str, Dataset], str], dataset: Dataset
) -> DataFrame:
    """Read and union a dataset's per-chain folders, adding the chain column that the files lack."""
    chain_paths = {
        chain: folder for (chain, ds), folder in folders.items() if ds is dataset
    }
    dfs = (
        read_extract(spark, escape_glob(path), dataset, chain)
        for chain, path in chain_paths.items()
    )
    return reduce(
        DataFrame.unionByName,
        dfs,
        create_literal_df(spark, dataset.columns, []).limit(0),
    )


class InputFolder:
    """Reader for a folder of input tables.

    Each table is a Parquet file or folder named ``<name>.parquet``. Dataset X is table ``evm_X``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._scanned: dict[Dataset, DataFrame] = {}

    def _location(self, table: str) -> str:
        return f"{escape_glob(self.path)}/{table}.parquet"

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self._location(table))

    def _read_optional(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        if Files(self.spark, self.path).exists(f"{self.path}/{table}.parquet"):
            return self._read(table, columns)
        return create_literal_df(self.spark, columns, [])

    @cached_property
    def chains(self) -> list[Chain]:
        rows = self._read("chains", CHAIN_COLUMNS).take(MAX_CHAINS + 1)
        if len(rows) > MAX_CHAINS:
            raise ValueError(
                f"{self.path} has settings for more than {MAX_CHAINS} chains"
            )
        return [
            Chain(
                name,
                tuple(datasets),
                margin,
                wrapped and bytes(wrapped),
                head,
                earlier_end,
            )
            for name, datasets, margin, wrapped, head, earlier_end in rows
        ]

    def extract(self, dataset: Dataset) -> DataFrame:
        """Read and validate a dataset. Files are listed once, so every call sees the same ones."""
        if dataset not in self._scanned:
            df = read_extract(
                self.spark, self._location(f"evm_{dataset.name}"), dataset
            )
            self._scanned.setdefault(dataset, df)
        return self._scanned[dataset]

    def stream(
        self, dataset: Dataset, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream a dataset's validated rows as its files arrive."""
        # A glob pattern lets the streaming source read a single file as well as a folder.
        pattern = self._location(f"{{evm_{dataset.name}}}")
        return read_extract(
            self.spark, pattern, dataset, files_per_batch=files_per_batch
        )

    def node_replies(self, table: str = "node_replies") -> DataFrame:
        return self._read(table, REPLY_COLUMNS)

    def node_heads(self) -> DataFrame:
        return self._read("node_heads", HEAD_COLUMNS)

    def node_calls(self) -> DataFrame:
        return self._read(
            "node_calls", CALL_COLUMNS | {"attempt": "int", "outcome": "string"}
        )

    def market_logs(self) -> DataFrame:
        """Read swap logs and their senders for additional pools. Empty if the table is missing."""
        return self._read_optional(
            "market_logs", {**LOGS.columns, "from_address": ADDRESS}
        )

    def call_results(self) -> DataFrame:
        return self._read("call_results", CALL_COLUMNS)

    def address_labels(self) -> DataFrame:
        """Read user-defined labels, which apply to all chains. Empty if the table is missing."""
        return self._read_optional("address_labels", LABEL_COLUMNS)

    def entities(self) -> DataFrame:
        """Read the entities that own the labelled addresses. Empty if the table is missing."""
        return self._read_optional("entities", ENTITY_COLUMNS)
