"""Tests for Poisson resampling: count distribution, source proportions and output order."""

import itertools
import math
from collections import Counter
from statistics import NormalDist, mean, pvariance

import pytest
from pyspark.sql import functions as F

from chainmill.llm import mixing
from tests.compare import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_inverts_cdf(spark):
    def compute_expected_count(rate, quantile):
        masses = (
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in itertools.count()
        )
        return next(
            n for n, cdf in enumerate(itertools.accumulate(masses)) if cdf > quantile
        )

    cases = list(
        itertools.product([1e-9, 0.3, 1.0, 17.5, 5000.0], [1e-12, 0.2, 0.5, 0.999999])
    )
    df = spark.createDataFrame([*cases, (0.0, 0.9)], "rate double, u double")
    actual = [
        row[0] for row in df.select(mixing.poisson_quantile(df.rate, df.u)).collect()
    ]
    assert actual == [*itertools.starmap(compute_expected_count, cases), 0]


def test_poisson_quantile_handles_rates_beyond_32_bits(spark):
    quantiles = [F.lit(NormalDist().cdf(z_score)) for z_score in (-2, 0, 3)]
    result_df = spark.range(1).select(
        *(mixing.poisson_quantile(F.lit(1e10), u) for u in quantiles)
    )
    assert result_df.first() == pytest.approx((1e10 - 2e5, 1e10, 1e10 + 3e5), abs=2)


@pytest.fixture
def skewed(spark):
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "repeat('x', IF(id % 20 = 0, 29, 9)) AS text",
        "CASE id % 20 WHEN 0 THEN 'rare' WHEN 1 THEN NULL WHEN 2 THEN 'bad' ELSE 'hot' END source",
    )


def test_source_proportions_match_targets_with_poisson_counts(skewed):
    weights = {"hot": 2, "rare": 5, None: 3, "absent": 9}
    mixed = mixing.mix_sources(skewed, weights, scale=1.5, copy_col="copy").collect()
    sizes = Counter()
    for row in mixed:
        sizes[row.source] += len(row.text) + 1
    targets = {
        source: 1.5 * 440_000 * weights[source] / 10 for source in ("hot", "rare", None)
    }
    assert sizes == pytest.approx(targets, rel=0.03)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert {(row.doc_id, row.copy) for row in mixed} == {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }
    rare_counts = [copy_counts[doc_id] for doc_id in range(0, 40_000, 20)]
    assert (mean(rare_counts), pvariance(rare_counts)) == pytest.approx(
        (5.5, 5.5), rel=0.1
    )


def test_output_is_globally_shuffled_and_order_depends_only_on_seed(skewed, configure):
    def collect_mixed(docs, seed=0):
        mixed_df = mixing.mix_sources(
            docs, mixing.temperature_weights(0.5), seed=seed, position_col="at"
        )
        return mixed_df.select(
            "at", "doc_id", F.spark_partition_id().alias("task")
        ).collect()

    baseline = collect_mixed(skewed)
    assert baseline == sorted(baseline)
    assert max(Counter(row.task for row in baseline).values()) < 0.14 * len(baseline)
    assert mean(row.doc_id for row in baseline[:2000]) == pytest.approx(
        20_000, rel=0.05
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert [row[:2] for row in collect_mixed(skewed.repartition(5))] == [
        row[:2] for row in baseline
    ]
    assert [row.doc_id for row in collect_mixed(skewed, 1)[:9]] != [
        row.doc_id for row in baseline[:9]
    ]


def test_batched_replication_matches_unbatched_for_heavily_upsampled_source(
    table, monkeypatch
):
    docs = table(
        [(0, None, "tiny"), *((n, "x" * 99, "large") for n in range(1, 201))],
        DOCUMENT_SCHEMA,
    )

    def collect_mixed():
        mixed_df = mixing.mix_sources(docs, {"tiny": 1, "large": 1}, copy_col="copy")
        return mixed_df.select("doc_id", "copy").collect()

    monkeypatch.setattr(mixing, "LOT_BYTES", 5000)
    batched = collect_mixed()
    assert sum(row.doc_id == 0 for row in batched) == pytest.approx(10_000, rel=0.04)
    monkeypatch.setattr(mixing, "HIGH_RATE", math.inf)
    assert collect_mixed() == batched


def test_replication_of_one_document_is_balanced_across_partitions(spark):
    sampled_df = spark.range(1).selectExpr(
        "struct(id) AS row", "id AS draw", "80000L AS count"
    )
    replicated_df = mixing._replicate_rows_balanced(
        sampled_df, F.lit(mixing.LOT_BYTES // 100), partitions=8
    )
    partition_counts = replicated_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.sum("count"), F.max("count") < 14_000).first() == (
        80_000,
        True,
    )


def test_preserves_schema_and_values_of_edge_case_rows(table):
    rows = [(1, None, "a"), (2, "", None), (None, "no id", "a"), (3, "x" * 10**6, "b")]
    docs = table([*rows, (4, "twice", "b"), (4, "twice", "b")], DOCUMENT_SCHEMA)
    mixed_df = mixing.mix_sources(docs, mixing.temperature_weights(1), scale=12)
    assert mixed_df.dtypes == docs.dtypes
    copy_counts = Counter(mixed_df.collect())
    assert set(copy_counts) == set(docs.collect())
    assert all(count % 2 == 0 for row, count in copy_counts.items() if row.doc_id == 4)


def test_handles_empty_input_and_zero_weights_and_rejects_negative_weights(table):
    assert (
        mixing.mix_sources(
            table([], DOCUMENT_SCHEMA), mixing.temperature_weights(0.5)
        ).collect()
        == []
    )
    docs = table([(1, "text", "a")], DOCUMENT_SCHEMA)
    assert_rows_equal(
        mixing.compute_sampling_rates(docs, {"b": 1}), [("a", 5, 0.0, 0.0)]
    )
    assert mixing.mix_sources(docs, {"a": 0}).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(docs, {"a": -1})
