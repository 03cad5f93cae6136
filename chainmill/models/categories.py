"""Classify senders into account categories based on the behaviour of labelled senders.

A random forest is used because it tolerates noisy, manually curated labels and features on very
different scales. Labels supply the target only; every feature comes from transactions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.operators.activity import deduplicate_transactions
from chainmill.operators.labels import get_unambiguous_categories
from chainmill.scratch import materialize

# Number of feature-hashing buckets for method selectors. Each holds its share of a sender's calls.
METHOD_FEATURES = 256

# Per-transaction features, averaged per sender. The mean defaults to -1 if all values are null.
_FEATURE_EXPRS = {
    "creates": "int(to_address IS NULL)",
    "log_gas": "log1p(gas_used)",
    "log_input": "log1p(n_input_bytes)",
    "value_digits": "length(trim(LEADING '0' FROM value_string))",
    "log_nonce": "log1p(nonce)",
    "legacy": "int(transaction_type = 0)",
    "log_tip": "log1p(max_priority_fee_per_gas)",
    "gas_headroom": "log1p(gas_limit) - log1p(gas_used)",
}


def build_sender_features(transactions: DataFrame) -> DataFrame:
    """Compute ``transaction_count`` and the ``behaviour`` feature array per address across chains."""
    transaction_features = deduplicate_transactions(
        transactions,
        "from_address AS address",
        f"int(pmod(xxhash64(substring(input, 1, 4)), {METHOD_FEATURES})) AS method",
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()),
    )
    by_method = transaction_features.groupBy("address", "method").agg(
        F.expr("count(*) AS calls"),
        *(F.expr(f"sum({name}) AS {name}") for name in _FEATURE_EXPRS),
        *(F.expr(f"count({name}) AS known_{name}") for name in _FEATURE_EXPRS),
    )
    means = (
        f"coalesce(try_divide(sum({name}), sum(known_{name})), -1)"
        for name in _FEATURE_EXPRS
    )
    method_shares = f"""transform(
        sequence(0, {METHOD_FEATURES - 1}), at -> coalesce(calls[at], 0) / transaction_count)"""
    return (
        by_method.groupBy("address")
        .agg(
            F.expr("sum(calls) AS transaction_count"),
            F.expr(f"array(ln(sum(calls)), {', '.join(means)}) AS traits"),
            F.expr("map_from_entries(collect_list(struct(method, calls))) AS calls"),
        )
        .selectExpr(
            "address",
            "transaction_count",
            f"concat(traits, {method_shares}) AS behaviour",
        )
    )


def _fit_and_predict(
    senders: DataFrame, training_data: DataFrame, seed: int
) -> DataFrame:
    if training_data.isEmpty():
        return senders.selectExpr(
            "*", "string(NULL) AS guess", "double(NULL) AS confidence"
        )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(training_data)
    model = RandomForestClassifier(
        numTrees=40,
        maxDepth=8,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.4",
        seed=seed,
    ).fit(indexer.transform(training_data))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=indexer.labels
    )
    confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    return label_decoder.transform(model.transform(senders)).withColumn(
        "confidence", confidence
    )


def predict_categories(
    transactions: DataFrame, labels: DataFrame, seed: int = 1
) -> DataFrame:
    """Return a predicted category and confidence score for every sender.

    Labelled senders whose last address byte is divisible by 5 are held out as ``split`` 'test', so
    accuracy can be computed from the result. Predictions are null if the 'train' split is empty.
    """
    split_expr = """CASE WHEN category IS NULL THEN 'unlabelled'
        WHEN int(conv(hex(substring(address, -1)), 16, 10)) % 5 = 0 THEN 'test'
        ELSE 'train' END"""
    features_with_labels = build_sender_features(transactions).join(
        get_unambiguous_categories(labels), "address", "left"
    )
    senders = materialize(features_with_labels.withColumn("split", F.expr(split_expr)))
    senders = senders.withColumn("features", array_to_vector("behaviour"))
    return _fit_and_predict(
        senders, senders.filter("split = 'train'"), seed
    ).selectExpr(
        "address",
        "split",
        "category AS known_category",
        "transaction_count",
        "guess AS predicted_category",
        "confidence",
    )
