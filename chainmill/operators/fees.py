"""Gas metrics: block fees, gas price percentiles and gas usage by method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import products
from chainmill.functions.dates import UTC_DATE
from chainmill.operators.activity import deduplicate_transactions
from chainmill.operators.skew import lookup_join
from chainmill.scratch import materialize

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def block_fees(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute total fees, burned base fees and producer income per block as exact decimal strings.

    Failed transactions also pay fees, and duplicates are counted once. The exact median sorts each
    block's transactions, which the gas limit caps at what a single node can execute in seconds.
    """
    block_partition = "PARTITION BY block_number, chain"
    block_totals = (
        deduplicate_transactions(transactions, "block_number", "gas_used", "gas_price")
        .selectExpr(
            "*",
            f"row_number() OVER ({block_partition} ORDER BY gas_price NULLS LAST) AS place",
            f"count(gas_price) OVER ({block_partition}) AS priced",
            f"{products.multiply_exact('gas_used', '1BD')} AS gas",
            f"{products.multiply_exact('gas_used', 'gas_price')} AS paid",
        )
        .groupBy("block_number", "chain")
        .agg(
            F.expr("count(*) AS transaction_count"),
            *(F.expr(products.total(name)).alias(name) for name in ("gas", "paid")),
            F.expr(
                "max(gas_price) FILTER (WHERE place = (priced + 1) DIV 2) AS median_gas_price"
            ),
        )
    )
    return (
        blocks.select("block_number", "chain", "author", "base_fee_per_gas")
        .dropDuplicates(["block_number", "chain"])
        .join(block_totals, ["block_number", "chain"], "left")
        .withColumn("paid", F.expr(products.scale_product("paid", "1")))
        .withColumn("burned", F.expr(products.scale_product("gas", "base_fee_per_gas")))
        .withColumn("income", F.expr(products.difference("paid", "burned")))
        .selectExpr(
            "chain",
            "block_number",
            "author",
            "coalesce(transaction_count, 0) AS transaction_count",
            f"{products.to_decimal_string('paid')} AS fees",
            f"{products.to_decimal_string('burned')} AS burned_fees",
            f"{products.to_decimal_string('income')} AS author_income",
            "median_gas_price",
        )
    )


def gas_price_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact max of non-null gas prices per chain and date."""
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    quantiles = (
        f"percentile_approx(double(gas_price), array({fractions}), {QUANTILE_ACCURACY})"
    )
    return (
        transactions.filter("gas_price IS NOT NULL")
        .groupBy("chain", F.expr(f"{UTC_DATE} AS date"))
        .agg(
            F.expr("count(*) AS transaction_count"),
            *(
                F.expr(f"{quantiles}[{i}] AS p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
            F.expr("max(gas_price) AS max_gas_price"),
        )
    )


def gas_by_method(transactions: DataFrame) -> DataFrame:
    """Aggregate calls, callers and gas per contract and method selector, ignoring duplicates.

    An address that receives arbitrary calldata has about as many selectors as calls. To handle this
    skew, per-address totals are joined back instead of being computed with a window function.
    """
    calls = deduplicate_transactions(
        transactions.filter("to_address IS NOT NULL AND length(input) >= 4"),
        "to_address AS address",
        "substring(input, 1, 4) AS selector",
        "from_address",
        "gas_used",
    )
    method_stats = materialize(
        calls.groupBy("chain", "address", "selector").agg(
            F.expr("count(*) AS call_count"),
            F.expr("count(DISTINCT from_address) AS caller_count"),
            F.expr("sum(gas_used) AS total_gas_used"),
            F.expr("max(gas_used) AS max_gas_used"),
        )
    )
    totals = method_stats.groupBy("chain", "address").agg(
        F.expr("sum(total_gas_used) AS all_gas")
    )
    return lookup_join(method_stats, totals, ["chain", "address"]).selectExpr(
        *method_stats.columns, "try_divide(total_gas_used, all_gas) AS gas_share"
    )
