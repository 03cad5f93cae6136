"""ERC-20 reports: holders, supply, daily activity and wrapped native token reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.functions.dates import UTC_DATE
from chainmill.operators.balances import HOLDER_KEY, transfer_legs
from chainmill.operators.skew import lookup_join, top_k
from chainmill.scratch import materialize

TOKEN_KEYS = ["contract", "chain"]
TOP_HOLDERS_LIMIT = 100


def rank_top_holders(holdings: DataFrame, limit: int = TOP_HOLDERS_LIMIT) -> DataFrame:
    """Return each token's largest holders and their share of the total balance."""
    holdings = holdings.withColumn("amount", wide.to_double("balance"))
    totals = holdings.groupBy(*TOKEN_KEYS).agg(F.expr("sum(amount) AS total"))
    ranked = top_k(
        holdings, TOKEN_KEYS, "balance DESC, address", limit, "address", "holder_rank"
    )
    return ranked.join(totals, TOKEN_KEYS).selectExpr(
        "chain",
        "contract",
        "holder_rank",
        "address",
        "balance",
        "amount / total AS share",
    )


def summarise_tokens(transfers: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """Compute each token's transfer count, holder count and supply in one pass over the transfers.

    Debits and credits are netted per address, except for the zero address. Its debits and credits
    represent mints and burns, so they are aggregated separately as ``side`` -1 and 1.
    """
    side = F.expr(f"IF(address = {ZERO_ADDRESS}, sign, 0)")
    account_totals = wide.agg(
        transfer_legs(transfers).withColumn("side", side).groupBy(*HOLDER_KEY, "side"),
        F.expr("count_if(sign = 1) AS receipts"),
        amount=wide.sum_limbs("limbs", "IF(side = 0, sign, 1)"),
    )
    token_totals = account_totals.groupBy(*TOKEN_KEYS).agg(
        F.expr("sum(receipts) AS transfer_count"),
        F.count_if(F.expr("side = 0") & wide.is_positive("amount")).alias(
            "holder_count"
        ),
        F.expr(f"max(IF(side = -1, amount, {wide.ZERO})) AS minted"),
        F.expr(f"max(IF(side = 1, amount, {wide.ZERO})) AS burned"),
    )
    return (
        token_totals.withColumn("supply", wide.subtract("minted", "burned"))
        .join(erc20_meta, TOKEN_KEYS, "left")
        .withColumn(
            "units", wide.to_decimal_string("supply", signed=True).cast("double")
        )
        .selectExpr(
            "chain",
            "contract",
            "symbol",
            "decimals",
            "transfer_count",
            "holder_count",
            "minted",
            "burned",
            "supply",
            "units / pow(10, decimals) AS supply_units",
        )
    )


def compute_daily_stats(transfers: DataFrame) -> DataFrame:
    """Compute transfer count, volume and holders (gained, lost, total) per token and UTC date.

    A third leg with a null address tracks volume, so the transfers are scanned only once. Both
    windows run over daily aggregates, with at most one row per date in each partition.
    """
    legs = transfers.withColumn("limbs", wide.to_limbs("value")).selectExpr(
        *TOKEN_KEYS,
        f"{UTC_DATE} AS date",
        "limbs",
        "stack(3, from_address, -1, to_address, 1, binary(NULL), 1) AS (address, sign)",
    )
    daily_changes = (
        legs.filter(f"address IS DISTINCT FROM {ZERO_ADDRESS}")
        .groupBy(*HOLDER_KEY, "date")
        .agg(
            F.expr("count(*) AS legs"), wide.sum_limbs("limbs", "sign").alias("change")
        )
    )
    holder_window = "PARTITION BY address, contract, chain ORDER BY date"
    running_window = f"{holder_window} ROWS UNBOUNDED PRECEDING"
    daily_balances = (
        wide.propagate_carries(
            daily_changes.withColumn(
                "balance", wide.sum_limbs("change", over=running_window)
            ),
            "balance",
        )
        .withColumn(
            "holds", wide.is_positive("balance") & F.expr("address IS NOT NULL")
        )
        .withColumn("held", F.expr(f"lag(holds, 1, false) OVER ({holder_window})"))
    )
    daily_stats = wide.agg(
        daily_balances.groupBy(*TOKEN_KEYS, "date"),
        F.expr("sum(legs) FILTER (WHERE address IS NULL) AS transfer_count"),
        F.expr("count_if(holds AND NOT held) AS holders_gained"),
        F.expr("count_if(held AND NOT holds) AS holders_lost"),
        volume=wide.sum_limbs("change", "int(address IS NULL)"),
    )
    token_window = "PARTITION BY contract, chain ORDER BY date"
    return daily_stats.selectExpr(
        "chain",
        "contract",
        "date",
        "transfer_count",
        "volume",
        f"sum(holders_gained - holders_lost) OVER ({token_window}) AS holder_count",
        "holders_gained",
        "holders_lost",
    )


def wrapped_native_reconciliation(
    wrapping_events: DataFrame, native_in: DataFrame, native_out: DataFrame
) -> DataFrame:
    """Reconcile a wrapped native token's daily deposits and withdrawals with its native transfers.

    ``difference`` is the contract's net native inflow minus its net token issuance. A non-zero
    value indicates missing logs or traces. Input rows are deduplicated.
    """

    def select_flows(df: DataFrame, kind_expr: str, index_col: str) -> DataFrame:
        key_exprs = ["chain", "block_number", f"{index_col} AS position"]
        return df.selectExpr(
            *key_exprs, f"{UTC_DATE} AS date", f"{kind_expr} AS kind", "value"
        )

    signs = {"deposited": -1, "withdrawn": 1, "native_in": 1, "native_out": -1}
    flow_totals = (
        select_flows(
            wrapping_events, "IF(is_deposit, 'deposited', 'withdrawn')", "log_index"
        )
        .unionByName(select_flows(native_in, "'native_in'", "transfer_index"))
        .unionByName(select_flows(native_out, "'native_out'", "transfer_index"))
        .distinct()
        .withColumn("limbs", wide.to_limbs("value"))
        .groupBy("chain", "date", "kind")
        .agg(wide.sum_limbs("limbs").alias("limbs"))
    )
    sign_cases = " ".join(f"WHEN '{kind}' THEN {sign}" for kind, sign in signs.items())
    daily_totals = (
        wide.propagate_carries(flow_totals.selectExpr("*", "limbs AS total"), "total")
        .groupBy("chain", "date")
        .agg(
            *(
                F.expr(f"max(IF(kind = '{kind}', total, {wide.ZERO})) AS {kind}")
                for kind in signs
            ),
            wide.sum_limbs("limbs", f"CASE kind {sign_cases} END").alias("difference"),
        )
    )
    running_sum = wide.sum_limbs("difference", over="PARTITION BY chain ORDER BY date")
    return wide.propagate_carries(
        daily_totals.withColumn("running_difference", running_sum),
        "difference",
        "running_difference",
    )


def get_active_allowances(approvals: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the latest approval per token, owner and spender, unless it is a revocation.

    ``exposure`` is the maximum amount the spender could currently transfer. It is an upper bound,
    because tokens are not required to log how much of an allowance has been spent.
    """
    latest_expr = "max(struct(block_number, log_index, timestamp, value)) AS last"
    active_approvals = (
        approvals.groupBy("owner", "spender", *TOKEN_KEYS)
        .agg(F.expr(latest_expr))
        .filter(f"last.value != {wide.ZERO}")
    )
    owner_balances = holdings.withColumnRenamed("address", "owner")
    return lookup_join(
        active_approvals, owner_balances, ["owner", *TOKEN_KEYS]
    ).selectExpr(
        "chain",
        "contract",
        "owner",
        "spender",
        "last.timestamp AS approved_at",
        "last.value AS allowance",
        "last.value >= X'80' AS is_unlimited",
        f"least(last.value, coalesce(balance, {wide.ZERO})) AS exposure",
    )


def detect_impersonators(erc20_meta: DataFrame, holdings: DataFrame) -> DataFrame:
    """Find tokens that share a symbol with a more widely held token on the same chain.

    Symbols are compared ignoring case and spaces. When holder counts tie, the lowest contract
    address is treated as the original.
    """
    holder_counts = holdings.groupBy(*TOKEN_KEYS).agg(
        F.expr("count(*) AS holder_count")
    )
    token_symbols = materialize(
        erc20_meta.selectExpr(
            *TOKEN_KEYS, "symbol", "upper(replace(symbol, ' ')) AS looks_like"
        )
        .filter("looks_like != ''")
        .join(holder_counts, TOKEN_KEYS, "left")
        .fillna({"holder_count": 0})
    )
    originals = token_symbols.groupBy("chain", "looks_like").agg(
        F.expr("min(struct(-holder_count, contract, holder_count)) AS original")
    )
    return (
        lookup_join(token_symbols, originals, ["chain", "looks_like"])
        .filter("contract != original.contract")
        .selectExpr(
            "chain",
            "contract",
            "symbol",
            "holder_count",
            "original.contract AS original_contract",
            "original.holder_count AS original_holder_count",
        )
    )
