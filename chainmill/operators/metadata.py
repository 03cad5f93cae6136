"""Metadata only available through contract calls, fetched once per newly discovered contract."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.columns import ADDRESS
from chainmill.functions import abi

ContractCaller = Callable[[DataFrame], DataFrame]
"""Adds ``result`` and ``answered`` to requests with the columns chain, contract and selector.

``result`` is null if the call reverts. ``answered`` is false if there was no response from the
contract, for example after a timeout.
"""


@dataclass(frozen=True)
class Getter:
    """A zero-argument contract function and the decoder for its return value."""

    name: str
    selector: str
    type: str
    decode: Callable[[str], str]


# A selector is the first four bytes of the Keccak-256 hash of the function's signature.
NAME = Getter("name", "06fdde03", "string", abi.returned_text)
SYMBOL = Getter("symbol", "95d89b41", "string", abi.returned_text)
DECIMALS = Getter("decimals", "313ce567", "smallint", abi.returned_uint8)
TOKEN0 = Getter("token0", "0dfe1681", ADDRESS, abi.returned_address)
TOKEN1 = Getter("token1", "d21220a7", ADDRESS, abi.returned_address)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per contract. ``key`` is the name of its address column."""

    key: str
    getters: tuple[Getter, ...]

    @property
    def columns(self) -> dict[str, str]:
        fields = {getter.name: getter.type for getter in self.getters}
        return {"chain": "string", self.key: ADDRESS, **fields}

    @property
    def selectors(self) -> str:
        """The getters' selectors as a SQL list."""
        return ", ".join(f"X'{getter.selector}'" for getter in self.getters)


ERC20_META = Dimension("contract", (NAME, SYMBOL, DECIMALS))
ERC721_META = Dimension("contract", (NAME, SYMBOL))
V3_POOL_TOKENS = Dimension("pool", (TOKEN0, TOKEN1))


def discover_new_keys(
    events: DataFrame, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Return contracts in ``events`` but not in ``existing``, with each one's first event block."""
    first_seen = events.groupBy(key, "chain").agg(
        F.expr("min(block_number) AS first_block")
    )
    return (
        first_seen
        if existing is None
        else first_seen.join(existing, [key, "chain"], "left_anti")
    )


def pivot_call_results(
    results: DataFrame, dimension: Dimension, *extra_keys: str
) -> DataFrame:
    """Pivot call results to one row per contract, marked ``answered`` if all calls got a response.

    A missing or malformed response sets only the corresponding field to null.
    """
    pivot_exprs = [
        F.expr(
            f"max(result) FILTER (WHERE selector = X'{getter.selector}') AS {getter.name}"
        )
        for getter in dimension.getters
    ]
    return (
        results.filter(f"selector IN ({dimension.selectors})")
        .groupBy("contract", "chain", *extra_keys)
        .agg(*pivot_exprs, F.expr("every(answered) AS answered"))
        .selectExpr(
            "chain",
            f"contract AS {dimension.key}",
            *(
                f"{getter.decode(getter.name)} AS {getter.name}"
                for getter in dimension.getters
            ),
            *extra_keys,
            "answered",
        )
    )


def _build_call_requests(keys: DataFrame, dimension: Dimension) -> DataFrame:
    return keys.selectExpr(
        "chain",
        f"{dimension.key} AS contract",
        f"explode(array({dimension.selectors})) AS selector",
    )


def fetch_dimension(
    keys: DataFrame, dimension: Dimension, caller: ContractCaller
) -> DataFrame:
    """Fetch one dimension row per distinct key, dropping keys with any unanswered getter call."""
    pivoted = pivot_call_results(
        caller(_build_call_requests(keys, dimension)), dimension
    )
    return pivoted.filter("answered").drop("answered")


def fetch_dimensions(
    lookups: Mapping[str, tuple[DataFrame, Dimension]], caller: ContractCaller
) -> DataFrame:
    """Fetch rows for several named dimensions in a single batch of contract calls.

    Each row has the columns of all dimensions, its ``dimension`` name and an ``answered`` flag.
    """
    requests = (
        _build_call_requests(keys, dimension).withColumn("dimension", F.lit(name))
        for name, (keys, dimension) in lookups.items()
    )
    dimensions = [dimension for _, dimension in lookups.values()]
    getters = tuple(
        dict.fromkeys(getter for dim in dimensions for getter in dim.getters)
    )
    results = caller(reduce(DataFrame.unionByName, requests))
    pivoted = pivot_call_results(results, Dimension("contract", getters), "dimension")
    return pivoted.withColumns({dim.key: F.col("contract") for dim in dimensions})
