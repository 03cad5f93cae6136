"""Tests for table commits, replay, replacement and compaction, and for scratch storage."""

import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainmill import scratch
from chainmill.queries.inputs import Inputs
from chainmill.storage import catalog
from chainmill.storage.layout import TableSpec
from chainmill.storage.table import Store, count_parts_to_compact
from tests.compare import assert_rows_equal

COLUMNS = {"chain": "string", "block_number": "bigint"}
NUMBERS_SPEC = TableSpec(
    "numbers", "raw", COLUMNS, ("block_number",), stretch_blocks=20_000
)
DOWNSTREAM_SPEC = TableSpec("follower", "derived", COLUMNS, ("block_number",))


@pytest.fixture
def blocks(spark):
    def make_blocks(start: int, end: int, chain: str = "a"):
        return spark.range(start, end, 1, 1).select(
            F.lit(chain).alias("chain"), F.col("id").alias("block_number")
        )

    return make_blocks


def spans(table, chain="a"):
    return [(part.blocks[0], part.blocks[1] + 1) for part in table.parts()[chain]]


def append(store, df, batch=None):
    with store.transaction(batch) as txn:
        txn.append(NUMBERS_SPEC, df)
    return txn.row_counts(NUMBERS_SPEC)


def test_missing_and_empty_tables_read_as_empty(store, blocks):
    table = store[NUMBERS_SPEC]
    assert (table.read().collect(), table.chains()) == ([], [])
    with store.transaction() as txn:
        txn.create(NUMBERS_SPEC, ["a"])
        txn.append(NUMBERS_SPEC, blocks(0, 0))
    assert (table.read().collect(), table.chains(), table.next_blocks()) == (
        [],
        ["a"],
        {},
    )


def test_block_zero_counts_as_progress(store, blocks):
    assert append(store, blocks(0, 1).union(blocks(5, 8, "b"))) == {"a": 1, "b": 3}
    assert store[NUMBERS_SPEC].next_blocks() == {"a": 1, "b": 8}


def test_block_range_read_prunes_non_overlapping_parts(store, blocks):
    append(store, blocks(0, 10))
    append(store, blocks(10, 20))
    range_df = store[NUMBERS_SPEC].read(
        {"a": [range(12, 14), range(13, 15), range(19, 99)]}
    )
    assert_rows_equal(range_df, [("a", 12), ("a", 13), ("a", 14), ("a", 19)])
    assert len(range_df.inputFiles()) == 1


def test_failed_write_rolls_back_all_tables(store, blocks, tmp_path):
    with pytest.raises(Exception, match="is not true"), store.transaction() as txn:
        txn.append(DOWNSTREAM_SPEC, blocks(0, 10))
        txn.append(
            NUMBERS_SPEC, blocks(0, 10).filter("assert_true(block_number < 9) IS NULL")
        )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []


def test_downstream_table_receives_rows_exactly_once_across_compaction(store, blocks):
    append(store, blocks(0, 2))
    with store.transaction() as txn:
        txn.create(DOWNSTREAM_SPEC, ["a"], source=NUMBERS_SPEC)
    with store.transaction() as txn:
        txn.consume(DOWNSTREAM_SPEC, store[DOWNSTREAM_SPEC].backlog(["a"]))
    append(store, blocks(2, 3))
    store[NUMBERS_SPEC].compact()
    assert_rows_equal(
        store[NUMBERS_SPEC].read_parts(store[DOWNSTREAM_SPEC].backlog(["a"])),
        [("a", 2)],
    )
    assert (
        len(store.superseded()) == 1
    ), "the part that the follower lacks is still needed"


def test_deleting_rows_rewrites_only_affected_files(store, blocks):
    table = store[NUMBERS_SPEC]
    append(store, blocks(0, 100_000))
    for number in (30_000, 30_001):
        with store.transaction() as txn:
            txn.withdraw(
                NUMBERS_SPEC,
                blocks(number, number + 1),
                {"a": range(number, number + 1)},
            )
    assert spans(table)[-1] == (20_000, 40_000)
    assert_rows_equal(
        table.read({"a": range(29_999, 30_003)}), [("a", 29_999), ("a", 30_002)]
    )
    table.compact()
    assert table.read().count() == 99_998


def test_replace_overwrites_rows_and_preserves_reader_snapshots(store, blocks):
    table = store[NUMBERS_SPEC]
    table.replace(blocks(0, 2).union(blocks(0, 1, "b")))
    snapshot_df = table.read()
    table.replace(blocks(5, 6), chains=["a"])
    assert_rows_equal(table.read(), [("a", 5), ("b", 0)])
    table.replace(blocks(6, 7))
    assert_rows_equal(table.read(), [("a", 6)])
    assert snapshot_df.count() == len(store.superseded()) == 3


def test_partial_compaction_skips_large_historical_part(store, blocks):
    table = store[NUMBERS_SPEC]
    for start, end in [
        (0, 50_000),
        (50_000, 50_001),
        (50_001, 50_002),
        (50_002, 50_003),
    ]:
        append(store, blocks(start, end))
    table.compact(max_parts=3)
    assert spans(table) == [(0, 50_000), (50_000, 50_003)]
    table.compact()
    assert (spans(table), table.read().count()) == ([(0, 50_003)], 50_003)


def test_compaction_skips_full_parts_of_unaggregated_tables(store, blocks, monkeypatch):
    monkeypatch.setattr("chainmill.storage.table.FULL_PART_BYTES", 10_000)
    for start, end in [
        (0, 50_000),
        (50_000, 100_000),
        (100_000, 100_001),
        (100_001, 100_002),
    ]:
        append(store, blocks(start, end))
    store[NUMBERS_SPEC].compact()
    assert spans(store[NUMBERS_SPEC]) == [
        (0, 50_000),
        (50_000, 100_000),
        (100_000, 100_002),
    ]


def test_write_amplification_is_logarithmic_for_small_loads():
    part_sizes = []
    rows_rewritten = 0
    num_loads = 50_000
    for _ in range(num_loads):
        part_sizes.append(1)
        if count := count_parts_to_compact(part_sizes, catalog.MAX_PARTS):
            part_sizes[-count:] = [sum(part_sizes[-count:])]
            rows_rewritten += part_sizes[-1]
        assert len(part_sizes) <= catalog.MAX_PARTS
    assert rows_rewritten / num_loads < math.log2(num_loads)


def test_special_chain_names_round_trip_through_partition_paths(
    spark, tmp_path, blocks
):
    table = Store(spark, str(tmp_path / "a [store] {1}"))[NUMBERS_SPEC]
    names = ["007", "a/b=c", "ü %41*"]
    for name in names:
        append(table.store, blocks(0, 1, name))
    assert sorted(table.chains()) == names
    assert_rows_equal(table.read(), [(name, 0) for name in names])


def test_transfers_are_partitioned_by_month_and_sorted_by_contract(
    spark, store, sample_dir, tmp_path
):
    store[catalog.ERC20_TRANSFERS].replace(Inputs(spark, sample_dir).erc20_transfers())
    pattern = (
        "store/chain=*/layer=derived/table=erc20_transfers/part=*/month=*/*.parquet"
    )
    files = list(tmp_path.glob(pattern))
    assert len({path.parent for path in files}) > 3
    for path in files:
        rows = pq.ParquetFile(path).read().to_pylist()
        assert {f"month={row['timestamp']:%Y%m}" for row in rows} == {path.parent.name}
        sort_keys = [(row["contract"], row["timestamp"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_discard_rejects_directories_not_created_by_this_run(store, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        store.files.discard(str(tmp_path))


def test_scratch_uses_configured_directory(spark, configure, tmp_path):
    (tmp_path / "someone else's").mkdir()
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    df = scratch.materialize(spark.range(10))
    assert df.count() == 10
    assert all(path.startswith(tmp_path.as_uri()) for path in df.inputFiles())
    scratch.release(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_requires_checkpoint_directory_on_cluster():
    def make_stub_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(scratch.get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn"))
