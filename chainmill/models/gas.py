"""Predict a transaction's gas usage from features available before execution.

Gas depends mostly on the contract, the method and the input size. The model is a hierarchy of mean
log gas over increasingly specific contexts, each shrunk towards its parent level. Frequently called
methods converge to their own mean, while unseen ones back off to a more general context.
Training is a single aggregation, and the model is a table that is joined, never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.operators.activity import deduplicate_transactions
from chainmill.operators.skew import lookup_join
from chainmill.scratch import materialize

# Gas cost of a plain transfer, which is the minimum for any transaction.
BASE_GAS = 21_000

# Weight of the parent level's estimate, as a pseudo-count of transactions.
PRIOR_WEIGHT = 0.5

_CONTEXT_EXPRS = {
    "creates": "to_address IS NULL",
    "size_class": "int(4 * log2(n_input_bytes + 1))",
    "selector": "IF(to_address IS NULL, X'', substring(input, 1, 4))",
    "recipient": "coalesce(to_address, X'')",
}
_BACKOFF_LEVELS = (
    ["creates"],
    ["creates", "size_class"],
    ["creates", "size_class", "selector"],
)
_FULL_CONTEXT = ["chain", *_CONTEXT_EXPRS]


def _refine_estimate(contexts: DataFrame, count_col: str, sum_col: str) -> DataFrame:
    estimate = (
        f"({sum_col} + {PRIOR_WEIGHT}D * estimate) / ({count_col} + {PRIOR_WEIGHT}D)"
    )
    return contexts.withColumn("estimate", F.expr(estimate))


def predict_gas(transactions: DataFrame, training_condition: str) -> DataFrame:
    """Train on the transactions matching the SQL condition and predict gas for the rest.

    Transactions are deduplicated. ``predicted_gas`` is null only if the training set is empty.
    """
    features = materialize(
        deduplicate_transactions(
            transactions,
            "gas_used",
            f"{training_condition} AS trains",
            *(f"{expr} AS {name}" for name, expr in _CONTEXT_EXPRS.items()),
        )
    )
    log_gas = "IF(trains AND gas_used > 0, ln(gas_used), NULL)"
    context_stats = materialize(
        features.groupBy(*_FULL_CONTEXT).agg(
            F.expr("any(trains) AS trains"),
            F.expr(f"count({log_gas}) AS seen"),
            F.expr(f"coalesce(sum({log_gas}), 0) AS total"),
        )
    )
    has_training_data, mean = context_stats.selectExpr(
        "any(trains)", "try_divide(sum(total), sum(seen))"
    ).first()
    global_prior = (
        (math.log(BASE_GAS) if mean is None else mean) if has_training_data else None
    )

    model = context_stats.withColumn("estimate", F.lit(global_prior).cast("double"))
    for level_keys in _BACKOFF_LEVELS:
        level_stats = context_stats.groupBy(*level_keys).agg(
            F.expr("sum(seen) AS level_seen"), F.expr("sum(total) AS level_total")
        )
        model = _refine_estimate(
            lookup_join(model, level_stats, level_keys), "level_seen", "level_total"
        )
        model = model.drop("level_seen", "level_total")
    model = _refine_estimate(model, "seen", "total").select(*_FULL_CONTEXT, "estimate")
    return lookup_join(features.filter("NOT trains"), model, _FULL_CONTEXT).selectExpr(
        "chain", "transaction_hash", "gas_used", "exp(estimate) AS predicted_gas"
    )
