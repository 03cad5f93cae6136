"""Tests for query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from chainmill import datasets
from chainmill.cli import reports
from chainmill.functions.literals import build_block_range_filter
from chainmill.operators import accounts, balances, ordered, recipients, standards
from chainmill.operators.skew import lookup_join, top_k
from chainmill.plans.decoding import EVENT_TABLES
from chainmill.queries.inputs import Inputs
from chainmill.session import tune_shuffle_partitions
from chainmill.storage import catalog
from chainmill.streaming.logs import AGGREGATE_SOURCES, stream_logs
from tests.compare import assert_rows_equal


@pytest.fixture
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_decoding_pushes_down_filter_and_avoids_shuffle(inputs, plan_of):
    plan = plan_of(inputs.events(standards.V3_SWAP))
    assert "EqualTo(topic0" in pushed_filters(plan)
    assert "Exchange" not in plan


def test_balances_use_one_scan_one_shuffle_and_no_python_udfs(inputs, plan_of):
    plan = plan_of(balances.erc20_balances(inputs.erc20_transfers()))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "HashAggregate")] == [
        1,
        1,
        2,
    ]
    assert "Python" not in plan and "transaction_hash" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "erc20_top_holders",
        "erc20_daily_stats",
        "amm_v2_stats",
        "native_net_flows",
        "dex_trades",
    ],
)
def test_wide_arithmetic_codegen_stays_under_jit_limit(
    spark, sample_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    reports()[name](spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_eoa_summary_scans_once_and_prunes_calldata(inputs, plan_of):
    plan = plan_of(accounts.eoa_summary(inputs.raw_transactions()))
    assert plan.count("FileScan") == 1 and "input:binary" not in plan


@pytest.mark.parametrize(
    "name, passes",
    [
        ("erc20_transfers", 1),
        ("amm_v3_swaps", 1),
        ("discover_new_keys", 1),
        ("dex_trades", 1),
        ("transfer_values_asof", 2),
        ("wallet_portfolios", 2),
    ],
)
def test_report_has_expected_log_scan_count(
    spark, inputs, counted, monkeypatch, name, passes
):
    log_count, (logs_df, rows_read) = inputs.logs().count(), counted(inputs.logs())
    monkeypatch.setattr(Inputs, "logs", lambda self: logs_df)
    reports()[name](spark, inputs.path).write.format("noop").mode("append").save()
    assert rows_read.value == passes * log_count


@pytest.mark.parametrize(
    "events", [EVENT_TABLES, [catalog.AMM_V2_SWAPS]], ids=["all", "one"]
)
def test_stream_reads_logs_once(inputs, store, counted, events):
    logs_df, rows_read = counted(inputs.stream(datasets.LOGS))
    stream_logs(
        logs_df, store, inputs.wrapped_native, [*events, *AGGREGATE_SOURCES]
    ).awaitTermination()
    assert rows_read.value == inputs.logs().count()


def test_block_range_and_time_window_filters_are_pushed_down(inputs, plan_of):
    range_df = inputs.extract(datasets.LOGS).filter(
        build_block_range_filter({"a": range(5, 9)})
    )
    assert "GreaterThanOrEqual(block_number,5)" in pushed_filters(plan_of(range_df))
    recent_df = recipients.filter_recent_days(inputs.successful_transactions(), 7)
    assert "GreaterThanOrEqual(block_number" in pushed_filters(plan_of(recent_df))


def test_month_filter_prunes_transfer_partitions(inputs, store, plan_of):
    store[catalog.ERC20_TRANSFERS].replace(inputs.erc20_transfers())
    february_df = store[catalog.ERC20_TRANSFERS].current().filter("month = 202402")
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = 202402", plan_of(february_df)
    )


def test_skew_join_applies_to_aggregated_lookup(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(facts_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("k, shuffles", [(1000, 1), (1001, 2)])
def test_top_k_applies_partial_limit_before_final_shuffle(spark, plan_of, k, shuffles):
    df = spark.range(20_000).selectExpr("id % 2 AS key", "id")
    top_df = top_k(df, ["key"], "id", k, spread_by="id")
    plan = plan_of(top_df)
    assert plan.count("Exchange") == shuffles
    assert bool(re.search(r"WindowGroupLimit .* Partial", plan)) == (shuffles == 1)
    assert_rows_equal(
        top_df, [(number % 2, number, number // 2 + 1) for number in range(2 * k)]
    )


@pytest.fixture
def one_long_history(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(100_000).selectExpr(
        "'hot' AS key", "id AS block_number", "0L AS log_index"
    )


def test_with_next_value_distributes_hot_key_across_tasks(one_long_history):
    df = ordered.with_next_value(
        one_long_history, ["key"], ["block_number"], "block_number", "next"
    )
    correct_df = df.filter("next = block_number + 1")
    assert correct_df.count() == 99_999 and largest_task_share(correct_df) < 0.25


def test_as_of_join_distributes_hot_key_across_tasks(one_long_history):
    quotes_df = one_long_history.filter("block_number % 5000 = 0")
    joined_df = ordered.as_of_join(one_long_history, quotes_df, ["key"], "quote")
    correct_df = joined_df.filter(
        "quote.block_number = (block_number - 1) DIV 5000 * 5000"
    )
    assert correct_df.count() == 99_999 and largest_task_share(correct_df) < 0.25


def test_merge_block_ranges_cost_is_independent_of_range_length(spark):
    ranges = [(0, 10**15, 1), (5, 5, -1), (6, 6, -1), (10**15 + 1, 10**15 + 2, 1)]
    ranges_df = spark.createDataFrame(
        ranges, "first_block bigint, last_block bigint, weight int"
    )
    merged_df = ordered.merge_block_ranges(
        ranges_df.selectExpr("'a' AS chain", "*"), ["chain"]
    )
    assert_rows_equal(merged_df, [("a", 0, 4, 5), ("a", 7, 10**15 + 2, 10**15 - 4)])


@pytest.mark.parametrize(
    "size, partitions", [(2**20, None), (2**40, "4096"), (2**47, "100000")]
)
def test_shuffle_partitions_scale_with_input_size(spark, size, partitions):
    session = spark.newSession()
    tune_shuffle_partitions(session, size)
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(config_key, None) == partitions
