"""Recipient activity over a recent window, and rankings by distinct sender count.

All functions expect successful transactions. A recipient need not be a contract.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.functions.dates import SECONDS_PER_DAY, UTC_DATE
from chainmill.functions.literals import build_per_chain_filter
from chainmill.operators.accounts import SKETCH_PRECISION
from chainmill.operators.labels import label_addresses
from chainmill.operators.skew import top_k, with_chain_totals

WINDOW_DAYS = 7
RANKING_SIZE = 1000

_RANKING_ORDER = "unique_senders_count DESC, transaction_count DESC, address NULLS LAST"


def filter_recent_days(
    transactions: DataFrame, days: int, as_of: datetime | None = None
) -> DataFrame:
    """Filter transactions to the ``days`` days ending at ``as_of``, with inclusive bounds.

    Without ``as_of``, each chain's window ends at its latest transaction. Naive datetimes are
    treated as UTC. A first pass over the timestamp and block columns finds the first block of each
    chain's window, so the scan of the wide columns skips all older files.
    """
    window_seconds = days * SECONDS_PER_DAY
    block_times = transactions.selectExpr(
        "chain", "block_number", "unix_seconds(timestamp) AS time"
    )
    if as_of is None:
        window_end_sql = "max(latest) OVER (PARTITION BY chain)"
    else:
        window_end_sql = (
            f"{int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp())}L"
        )
    window_bounds = (
        block_times.groupBy("chain", F.expr(f"time DIV {SECONDS_PER_DAY}"))
        .agg(F.expr("min(block_number) AS first_block"), F.expr("max(time) AS latest"))
        .selectExpr("chain", "first_block", "latest", f"{window_end_sql} AS window_end")
        .filter(f"latest >= window_end - {window_seconds}")
        .groupBy("chain", "window_end")
        .min("first_block")
        .collect()
    )
    return transactions.filter(
        build_per_chain_filter(
            {
                chain: f"block_number >= {first_block}"
                f" AND unix_seconds(timestamp) BETWEEN {window_end - window_seconds} AND {window_end}"
                for chain, window_end, first_block in window_bounds
            }
        )
    )


def recipient_activity(transactions: DataFrame) -> DataFrame:
    """Count transactions and exact distinct senders per recipient.

    Contract creations are grouped under a null recipient. Spark shuffles a distinct count by
    recipient and sender first, which mitigates skew from busy recipients.
    """
    return transactions.groupBy("chain", F.col("to_address").alias("address")).agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("count(DISTINCT from_address) AS unique_senders_count"),
    )


def recent_deployments(transactions: DataFrame) -> DataFrame:
    """Return the first deployment timestamp of each contract created by these transactions."""
    return (
        transactions.filter("contract_address IS NOT NULL")
        .groupBy("chain", F.col("contract_address").alias("address"))
        .agg(F.expr("min(timestamp) AS deployment_timestamp"))
    )


def with_deployment_timestamp(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add ``deployment_timestamp``, null for addresses that these transactions did not create."""
    return activity.join(recent_deployments(transactions), ["chain", "address"], "left")


def flag_erc20(activity: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """Add ``is_erc20`` and ``erc20_name``. A token is flagged even if no getter returned a value."""
    tokens = erc20_meta.filter(f"contract != {ZERO_ADDRESS}").selectExpr(
        "chain", "contract AS address", "true AS is_erc20", "name AS erc20_name"
    )
    return activity.join(tokens, ["chain", "address"], "left").fillna(
        {"is_erc20": False}
    )


def hot_contracts(
    transactions: DataFrame,
    erc20_meta: DataFrame,
    labels: DataFrame,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Return the top ``size`` (recipient, label) rows per chain by distinct sender count.

    Every recipient yields at least one row, so only the top ``size`` recipients can qualify and
    need to be joined. Multiple labels fan out into multiple rows, so the limit is applied again.
    """
    top_recipients = top_k(
        recipient_activity(transactions), ["chain"], _RANKING_ORDER, size, "address"
    )
    enriched = flag_erc20(
        with_deployment_timestamp(top_recipients, transactions), erc20_meta
    )
    order = f"{_RANKING_ORDER}, label NULLS LAST, entity NULLS LAST"
    labelled = label_addresses(enriched, labels)
    return top_k(labelled, ["chain"], order, size, "address, label").select(
        "chain",
        "address",
        "entity",
        "label",
        "deployment_timestamp",
        "transaction_count",
        "unique_senders_count",
        "is_erc20",
        "erc20_name",
    )


def compute_ranking_history(
    transactions: DataFrame, days: int = WINDOW_DAYS, size: int = RANKING_SIZE
) -> DataFrame:
    """Compute daily rankings over a rolling window of ``days`` days, with the previous day's rank.

    A sender's daily activity counts until it leaves the window or the sender next calls the same
    recipient. Each sender therefore counts once per date, which turns the exact distinct counts
    into sums that can be pre-aggregated before being exploded across the window.
    """
    calls = transactions.filter("to_address IS NOT NULL").selectExpr(
        "chain", "to_address AS address", "from_address", f"{UTC_DATE} AS date"
    )
    next_active_date = (
        "lead(date) OVER (PARTITION BY from_address, address, chain ORDER BY date)"
    )
    daily_activity = (
        calls.groupBy("chain", "address", "from_address", "date")
        .count()
        .selectExpr(
            "*", f"least({days}, datediff({next_active_date}, date)) AS counts_for"
        )
        .groupBy("chain", "address", "date", "counts_for")
        .agg(F.expr("count(*) AS senders"), F.expr("sum(count) AS transactions"))
    )
    rolling_counts = (
        with_chain_totals(daily_activity, calls, "max(date) AS last_date")
        .selectExpr("*", f"least({days - 1}, datediff(last_date, date)) AS reach")
        .selectExpr("*", "explode(sequence(0, reach)) AS age")
        .groupBy("chain", "address", F.expr("date_add(date, age) AS date"))
        .agg(
            F.expr("sum(IF(age < counts_for, senders, 0)) AS unique_senders_count"),
            F.expr("sum(transactions) AS transaction_count"),
        )
    )
    address_window = "PARTITION BY address, chain ORDER BY date"
    ranked = top_k(
        rolling_counts, ["date", "chain"], _RANKING_ORDER, size, "address", "hot_rank"
    )
    return ranked.selectExpr(
        "chain",
        "date",
        "hot_rank",
        "address",
        "unique_senders_count",
        "transaction_count",
        f"""CASE WHEN lag(date) OVER ({address_window}) = date_sub(date, 1)
            THEN lag(hot_rank) OVER ({address_window}) END AS previous_rank""",
    )


def compute_approximate_ranking(
    transactions: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Rank recipients by estimated distinct senders, shuffling HLL sketches instead of senders."""
    estimates = (
        transactions.filter("to_address IS NOT NULL")
        .groupBy(F.col("to_address").alias("address"), "chain")
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg("from_address", SKETCH_PRECISION)
            ).alias("estimated_senders"),
            F.expr("count(*) AS transaction_count"),
        )
    )
    order = "estimated_senders DESC, transaction_count DESC, address"
    return top_k(estimates, ["chain"], order, size, "address", "hot_rank").select(
        "chain", "address", "hot_rank", "estimated_senders", "transaction_count"
    )
