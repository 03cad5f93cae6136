"""Extract rows to typed raw rows. Repeated rows stay: a raw table holds what was extracted."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.datasets import Dataset
from chainmill.functions import wide
from chainmill.operators.skew import lookup_join


class Outcome(StrEnum):
    """Where a load puts an extract row."""

    RAW = "raw"
    QUARANTINE = "quarantine"
    FAILED = "failed"
    WAITING = "waiting"


def require_non_null(extract: DataFrame, dataset: Dataset) -> DataFrame:
    """Fail the job that reads a null in a required column, without a pass of its own."""
    return extract.selectExpr(
        *(
            (
                f"coalesce({name}, raise_error('{dataset.name} extract has a null {name}')) AS {name}"
                if name in dataset.required
                else name
            )
            for name in dataset.columns
        )
    )


def convert_epoch_timestamp(extract: DataFrame) -> DataFrame:
    """Turn ``timestamp`` from epoch seconds into an instant."""
    return extract.withColumn("timestamp", F.expr("timestamp_seconds(timestamp)"))


def parse_amounts(
    rows: DataFrame, text: str = "value_string", word: str = "value"
) -> DataFrame:
    """Keep the rows whose amount is valid, and replace its text by the exact 256-bit value."""
    return (
        rows.filter(wide.is_valid_amount(text))
        .withColumn(word, wide.from_decimal_string(text))
        .drop(text)
    )


def try_parse_amounts(rows: DataFrame) -> DataFrame:
    """Turn each valid ``value_string`` into a ``value``. The other column of the two is null."""
    text = "value_string"
    checked = rows.withColumn(
        "value", F.when(wide.is_valid_amount(text), wide.from_decimal_string(text))
    )
    return checked.withColumn(text, F.when(~wide.is_valid_amount(text), F.col(text)))


def get_failed_hashes(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter("NOT success")
        .select("chain", "transaction_hash")
        .distinct()
    )


def exclude_failed(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Leave out the rows of failed transactions. Rows of unknown transactions stay."""
    failed = get_failed_hashes(transactions)
    return lookup_join(rows, failed, ["chain", "transaction_hash"], "left_anti")


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per block of a block extract, with its time as an instant."""
    return convert_epoch_timestamp(
        blocks.select("chain", "block_number", "timestamp").distinct()
    )


def attach_block_time(
    rows: DataFrame, times: DataFrame, how: str = "inner"
) -> DataFrame:
    """Give trace rows their block's time. By default, rows of unknown blocks are left out."""
    return lookup_join(rows, times, ["chain", "block_number"], how)


def build_raw_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks from before the base fee existed get a base fee of 0."""
    return convert_epoch_timestamp(blocks).fillna({"base_fee_per_gas": 0})


def raw_transactions(transactions: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Successful transactions with a valid amount. A missing gas price becomes 0."""
    kept = transactions if keep_failed else transactions.filter("success")
    return parse_amounts(convert_epoch_timestamp(kept)).fillna({"gas_price": 0})


def build_raw_logs(logs: DataFrame) -> DataFrame:
    """All logs, also those whose block or transaction is missing from the other extracts."""
    return convert_epoch_timestamp(logs)


def filter_effective_transfers(
    transfers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """The native transfers that moved something: a valid amount above 0, and no failure."""
    moving = transfers.filter("trim(LEADING '0' FROM value_string) != ''")
    return parse_amounts(exclude_failed(moving, transactions))


def build_raw_native_transfers(
    transfers: DataFrame, blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """The transfers that moved something in a known block, with its time."""
    return attach_block_time(
        filter_effective_transfers(transfers, transactions), block_times(blocks)
    )


def build_raw_contracts(
    contracts: DataFrame, blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """The creations that did not fail and lie in a known block, with its time."""
    return attach_block_time(
        exclude_failed(contracts, transactions), block_times(blocks)
    )


def filter_non_zero_transfers(transfers: DataFrame) -> DataFrame:
    """The transfers of any amount but a valid 0, after :func:`try_amounts`."""
    return try_parse_amounts(transfers.filter(r"NOT value_string RLIKE '^0+\\z'"))


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """Every transaction in raw form, with its ``outcome``."""
    outcome = f"""CASE WHEN NOT success THEN '{Outcome.FAILED}'
        WHEN value_string IS NOT NULL THEN '{Outcome.QUARANTINE}' ELSE '{Outcome.RAW}' END"""
    rows = try_parse_amounts(convert_epoch_timestamp(transactions)).fillna(
        {"gas_price": 0}
    )
    return rows.withColumn("outcome", F.expr(outcome))


def classify_traces(
    rows: DataFrame, times: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Creations or :func:`non_zero_transfers` in raw form, with their ``outcome``.

    A quarantined row gets no time, so that it is the same row whether or not its block is known.
    """
    is_invalid = (
        "value_string IS NOT NULL" if "value_string" in rows.columns else "false"
    )
    outcome = f"""CASE WHEN {is_invalid} THEN '{Outcome.QUARANTINE}'
        WHEN has_failed THEN '{Outcome.FAILED}'
        WHEN timestamp IS NULL THEN '{Outcome.WAITING}' ELSE '{Outcome.RAW}' END"""
    failed = get_failed_hashes(transactions).withColumn("has_failed", F.lit(True))
    judged = lookup_join(rows, failed, ["chain", "transaction_hash"])
    timed = attach_block_time(judged, times, "left")
    time = F.expr(f"IF({is_invalid}, NULL, timestamp)")
    return timed.withColumns({"outcome": F.expr(outcome), "timestamp": time}).drop(
        "has_failed"
    )
