"""Activity and sender retention metrics for each chain over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import products
from chainmill.functions.dates import UTC_DATE, UTC_WEEK

# With only one sketch per chain and day, 16 KB each is acceptable. The standard error is 0.8%.
DAILY_SKETCH_PRECISION = 14


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns or expressions for each distinct transaction.

    Duplicates are exact copies, so ``distinct`` on the projected rows is enough to remove them.
    """
    return transactions.selectExpr("chain", "transaction_hash", *columns).distinct()


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Compute deduplicated daily totals per chain. Failures only contribute to ``failed_count``."""
    agg_exprs = {
        "transaction_count": "count_if(success)",
        "failed_count": "count_if(NOT success)",
        "contracts_created": "count_if(success AND creates)",
        "gas_used": "sum(gas)",
    }
    fees = F.expr(products.total("fees")).alias("fees")
    daily_sender_totals = (
        deduplicate_transactions(
            transactions,
            "from_address",
            f"{UTC_DATE} AS date",
            "success",
            "contract_address IS NOT NULL AS creates",
            "IF(success, gas_used, 0) AS gas",
            "coalesce(gas_price, 0) AS price",
        )
        .withColumn("fees", F.expr(products.multiply_exact("gas", "price")))
        .groupBy("chain", "from_address", "date")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()), fees)
    )
    active_date = "IF(transaction_count > 0, date, NULL)"
    first_date = f"min({active_date}) OVER (PARTITION BY from_address, chain)"
    return (
        daily_sender_totals.selectExpr("*", f"{first_date} AS first_date")
        .groupBy("chain", "date")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in agg_exprs),
            fees,
            F.expr("count_if(transaction_count > 0) AS active_senders"),
            F.expr("count_if(date = first_date) AS new_senders"),
        )
        .selectExpr(
            "chain",
            "date",
            "transaction_count",
            "failed_count",
            "active_senders",
            "new_senders",
            "contracts_created",
            "gas_used",
            f"{products.to_decimal_string('fees')} AS fees",
        )
    )


def weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new senders, including weeks with no activity."""
    cohort_expr = "min(week) OVER (PARTITION BY from_address, chain) AS cohort_week"
    cohort_activity = (
        transactions.selectExpr("chain", "from_address", f"{UTC_WEEK} AS week")
        .distinct()
        .selectExpr("chain", "week", cohort_expr)
        .groupBy("chain", "cohort_week", "week")
        .count()
    )
    # From here on, each chain has at most one row per cohort week and activity week.
    cohort_window = "PARTITION BY chain, cohort_week ORDER BY week"
    return (
        cohort_activity.selectExpr(
            "*", "date_add(max(week) OVER (PARTITION BY chain), 7) AS history_end"
        )
        .selectExpr(
            "*",
            f"first(count) OVER ({cohort_window}) AS cohort_size",
            f"coalesce(lead(week) OVER ({cohort_window}), history_end) AS next_active_week",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(next_active_week, week) DIV 7 - 1)) AS lull",
        )
        .selectExpr(
            "chain",
            "cohort_week",
            "int(datediff(week, cohort_week) DIV 7 + lull) AS week_offset",
            "cohort_size",
            "IF(lull = 0, count, 0) AS active_senders",
            "active_senders / cohort_size AS retention",
        )
    )


def daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of senders per chain and UTC date."""
    return transactions.groupBy("chain", F.expr(f"{UTC_DATE} AS date")).agg(
        F.hll_sketch_agg("from_address", DAILY_SKETCH_PRECISION).alias("senders")
    )


def active_senders(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct senders over trailing windows for every date in a chain's history.

    Only the daily sketches are read, so the input has one row per chain and date.
    """
    next_date = "lead(date) OVER (PARTITION BY chain ORDER BY date)"
    days_until_end = "datediff(max(date) OVER (PARTITION BY chain), date)"
    max_day_offset = f"least({days_until_end}, greatest({max(window_days)}, datediff({next_date}, date)) - 1)"
    estimates = (
        f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, senders, NULL))) AS senders_{days}d"
        for days in window_days
    )
    return (
        sketches.selectExpr("*", f"{max_day_offset} AS reach")
        .selectExpr("*", "explode(sequence(0, reach)) AS age")
        .groupBy("chain", F.expr("date_add(date, age) AS date"))
        .agg(*map(F.expr, estimates))
    )
