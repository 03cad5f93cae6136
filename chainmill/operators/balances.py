"""Token balances in exact signed 256-bit arithmetic.

Every transfer debits its sender and credits its recipient, including the zero address, so a token's
balances sum to 0. A balance can be negative if the stored history lacks earlier incoming transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.operators.ordered import with_cumulative_limb_sum
from chainmill.operators.rollup import Rollup

HOLDER_KEY = ("chain", "contract", "address")


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Split each transfer into debit and credit rows with ``address``, ``sign`` and value ``limbs``."""
    return transfers.withColumn("limbs", wide.to_limbs("value")).selectExpr(
        "*", "stack(2, from_address, -1, to_address, 1) AS (address, sign)"
    )


def ledger(transfers: DataFrame) -> DataFrame:
    """Return a debit and a credit ledger entry for each transfer, including the counterparty."""
    return transfer_legs(transfers).selectExpr(
        *HOLDER_KEY,
        "block_number",
        "timestamp",
        "log_index",
        "IF(sign = 1, 'credit', 'debit') AS side",
        "IF(sign = 1, from_address, to_address) AS counterparty",
        "value",
    )


def _sum_net_amounts(transfers: DataFrame, *keys: str) -> DataFrame:
    legs = transfer_legs(transfers)
    return wide.agg(legs.groupBy(*keys), balance=wide.sum_limbs("limbs", "sign"))


def partial_balances(transfers: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the net amount (received minus sent) per holder, including zero balances."""
    return _sum_net_amounts(transfers, *HOLDER_KEY, *extra_keys).selectExpr(
        "*", "1L AS partial_rows"
    )


def merge_balances(partials: DataFrame) -> DataFrame:
    """Merge partial balances per holder. ``partial_rows`` counts the original partial rows merged."""
    return wide.agg(
        partials.withColumn("limbs", wide.to_limbs("balance")).groupBy(*HOLDER_KEY),
        F.expr("sum(partial_rows) AS partial_rows"),
        balance=wide.sum_limbs("limbs"),
    )


def non_zero(balances: DataFrame) -> DataFrame:
    """Filter out holders with a zero balance."""
    non_zero_balances = wide.prevent_filter_pushdown(balances, "balance").filter(
        f"balance != {wide.ZERO}"
    )
    return non_zero_balances.drop("partial_rows")


erc20_balances = Rollup(partial_balances, merge_balances, non_zero)


def holdings(balances: DataFrame) -> DataFrame:
    """Return positive balances, excluding the zero address."""
    return balances.filter(wide.is_positive("balance")).filter(
        f"address != {ZERO_ADDRESS}"
    )


def balance_history(transfers: DataFrame) -> DataFrame:
    """Compute each holder's net change and running balance for every block where it has transfers."""
    changes = (
        transfer_legs(transfers)
        .groupBy(*HOLDER_KEY, "block_number")
        .agg(wide.sum_limbs("limbs", "sign").alias("net_change"))
    )
    history = with_cumulative_limb_sum(
        changes, ["address", "contract", "chain"], "net_change", "balance"
    )
    return wide.propagate_carries(history, "net_change", "balance")


def erc1155_balances(
    single_transfers: DataFrame, batch_transfers: DataFrame
) -> DataFrame:
    """Compute non-zero balances per holder and token ID for ERC-1155 multi-token contracts."""
    columns = ["chain", "contract", "token_id", "from_address", "to_address", "value"]
    transfers = single_transfers.select(*columns).unionByName(
        batch_transfers.select(*columns)
    )
    return non_zero(
        _sum_net_amounts(transfers, "chain", "contract", "token_id", "address")
    )
