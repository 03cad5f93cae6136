"""Tests for raw load validation, quarantine, block ranges and restarts."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainmill import datasets
from chainmill.operators import ingest
from chainmill.plans import load
from chainmill.sources.chains import Chain
from chainmill.sources.folder import InputFolder, extractor_output
from chainmill.storage import catalog
from tests import made_up as make
from tests.compare import assert_rows_equal

ALPHA = Chain(make.CHAIN, head_block=1000)
BLOCKS = pa.Table.from_pylist([make.block(1)], make.SCHEMAS["evm_blocks"])


@pytest.fixture
def extracts_of(spark, tmp_path):
    return lambda **tables: InputFolder(
        spark, make.create_input_folder(tmp_path, **tables)
    ).extract


def read_block_numbers(store, table):
    return sorted(row.block_number for row in store[table].read().collect())


def test_load_respects_watermark_and_safe_block_margin(store, extracts_of):
    extracts = extracts_of(
        evm_blocks=[make.block(number) for number in (0, 0, 5, 899, 900)]
    )
    runs = [
        load.load_dataset(store, datasets.BLOCKS, extracts, {make.CHAIN: end})[0]
        for end in (1, ALPHA.safe_end, ALPHA.safe_end)
    ]
    assert [(run.blocks.start, run.blocks.stop, run.rows_added) for run in runs] == [
        (0, 1, 2),
        (1, 900, 2),
        (900, 900, 0),
    ]
    assert read_block_numbers(store, catalog.RAW[datasets.BLOCKS]) == [0, 0, 5, 899]


def test_keep_failed_retains_failed_transactions(extracts_of):
    extracts = extracts_of(evm_transactions=[make.transaction(1, success=False)])
    assert ingest.raw_transactions(extracts(datasets.TRANSACTIONS)).count() == 0
    assert (
        ingest.raw_transactions(
            extracts(datasets.TRANSACTIONS), keep_failed=True
        ).count()
        == 1
    )


def test_unknown_dataset_is_rejected_before_loading(store, extracts_of):
    chains = [ALPHA, Chain("beta", ("blocks", "receipts"), head_block=1000)]
    with pytest.raises(ValueError, match="unknown dataset.*receipts"):
        load.incremental_ingest(store, chains, extracts_of(evm_blocks=BLOCKS))
    assert store[catalog.RAW[datasets.BLOCKS]].chains() == []


@pytest.mark.parametrize(
    "column", ["chain", "block_number", "success", "value_string", "input"]
)
def test_null_in_required_column_fails_without_committing(store, extracts_of, column):
    rows = [make.transaction(1), make.transaction(2) | {column: None}]
    rows.append(make.transaction(3, value_string="-1"))
    extracts = extracts_of(evm_transactions=rows)
    with pytest.raises(Exception, match=f"transactions extract has a null {column}"):
        load.load_dataset(store, datasets.TRANSACTIONS, extracts, {make.CHAIN: 9})
    assert store.table_keys() == []


@pytest.mark.parametrize(
    "table, message",
    [
        (BLOCKS.drop_columns("base_fee_per_gas"), "lacks column base_fee_per_gas"),
        (BLOCKS.set_column(2, "timestamp", pa.array(["noon"])), "timestamp is string"),
    ],
    ids=["missing", "mistyped"],
)
def test_extract_validates_schema(spark, tmp_path, table, message):
    folder = InputFolder(spark, make.add_files(tmp_path, evm_blocks=table))
    with pytest.raises(ValueError, match=message):
        folder.extract(datasets.BLOCKS)


@pytest.mark.parametrize(
    "dataset, row, column, message",
    [
        (
            datasets.LOGS,
            make.token_transfer(1, 1, 2, 5),
            "topic3",
            "lacks column|assign default",
        ),
        (
            datasets.BLOCKS,
            make.block(1),
            "base_fee_per_gas",
            "lacks column base_fee_per_gas",
        ),
        (
            datasets.NATIVE_TRANSFERS,
            make.native_transfer(1),
            "transaction_index",
            "lacks column",
        ),
    ],
    ids=["bytes", "decimal", "long"],
)
def test_load_fails_when_one_file_lacks_nullable_column(
    store, extracts_of, tmp_path, dataset, row, column, message
):
    name = f"evm_{dataset.name}"
    table = pa.Table.from_pylist([row], make.SCHEMAS[name])
    make.add_files(tmp_path, **{name: table.drop_columns(column)})
    with pytest.raises(Exception, match=message):
        load.append_raw(
            store, dataset, extracts_of(**{"evm_blocks": BLOCKS, name: table})
        )
    assert store[catalog.RAW[dataset]].parts() == {}


def test_extract_accepts_unsigned_types_extra_columns_and_non_parquet_files(
    spark, tmp_path
):
    table = (
        BLOCKS.set_column(1, "block_number", pa.array([2**32 - 1], pa.uint32()))
        .set_column(5, "gas_used", pa.array([7], pa.uint64()))
        .set_column(6, "base_fee_per_gas", pa.array([2**64 - 1], pa.uint64()))
        .add_column(0, "chain_id", pa.array([1]))
    )
    folder = InputFolder(spark, make.add_files(tmp_path, evm_blocks=table))
    (tmp_path / "evm_blocks.parquet" / "report.json").write_text("{}")
    blocks_df = folder.extract(datasets.BLOCKS)
    assert blocks_df.dtypes == spark.createDataFrame(BLOCKS).dtypes
    numeric_df = blocks_df.select("block_number", "gas_used", "base_fee_per_gas")
    assert_rows_equal(numeric_df, [(2**32 - 1, 7, 2**64 - 1)])


def test_invalid_amounts_are_quarantined_once_across_restarts(
    store, extracts_of, stopped_at
):
    amounts = {1: "5", 2: "-5", 3: "6", 4: "0x6"}
    rows = [
        make.transaction(block, value_string=amount)
        for block, amount in amounts.items()
    ]
    extracts = extracts_of(evm_transactions=rows)

    def run_load():
        load.load_dataset(store, datasets.TRANSACTIONS, extracts, {make.CHAIN: 9})

    with stopped_at("transactions"):
        run_load()
    run_load()
    run_load()
    assert read_block_numbers(store, catalog.RAW[datasets.TRANSACTIONS]) == [1, 3]
    assert read_block_numbers(store, catalog.QUARANTINE[datasets.TRANSACTIONS]) == [
        2,
        4,
    ]


def test_restart_between_chains_leaves_no_gaps_or_duplicates(
    store, extracts_of, stopped_at
):
    rows = [make.block(number, chain=name) for name in ("a", "b") for number in (1, 2)]
    extracts = extracts_of(evm_blocks=rows)
    end_blocks = {"a": 9, "b": 9}
    with stopped_at("blocks", changes_allowed=1):
        load.load_dataset(store, datasets.BLOCKS, extracts, end_blocks)
    resumed_runs = load.load_dataset(store, datasets.BLOCKS, extracts, end_blocks)
    assert [(run.chain, run.rows_added) for run in resumed_runs] == [("a", 0), ("b", 2)]
    assert read_block_numbers(store, catalog.RAW[datasets.BLOCKS]) == [1, 1, 2, 2]


def test_out_of_order_invalid_row_is_quarantined(store, extracts_of):
    def run_load(*rows):
        extracts = extracts_of(evm_transactions=list(rows))
        load.load_dataset(store, datasets.TRANSACTIONS, extracts, {make.CHAIN: 99})

    run_load(make.transaction(1), make.transaction(9, value_string="x"))
    run_load(make.transaction(5), make.transaction(5, 1, value_string="y"))
    assert read_block_numbers(store, catalog.RAW[datasets.TRANSACTIONS]) == [1, 5]
    assert read_block_numbers(store, catalog.QUARANTINE[datasets.TRANSACTIONS]) == [
        5,
        9,
    ]


def test_each_transaction_is_read_once_and_routed_to_one_table(
    store, extracts_of, counted
):
    rows = [make.transaction(1), make.transaction(2, value_string="")]
    rows.append(make.transaction(3, value_string="", success=False))
    extract_df, rows_read = counted(
        extracts_of(evm_transactions=rows)(datasets.TRANSACTIONS)
    )
    load.load_dataset(
        store, datasets.TRANSACTIONS, lambda _: extract_df, {make.CHAIN: 9}
    )
    tables = [
        catalog.RAW[datasets.TRANSACTIONS],
        *load.get_side_tables(datasets.TRANSACTIONS),
    ]
    assert [read_block_numbers(store, table) for table in tables] == [[1], [2], [3]]
    assert rows_read.value == 3


def test_extractor_output_is_filtered_by_stored_blocks_and_failures(
    spark, store, tmp_path
):
    def run_ingest(run_id: int, **rows_by_dataset):
        folders = {}
        for dataset in datasets.get_datasets(rows_by_dataset):
            folder = tmp_path / f"{dataset.name}-{run_id}"
            folder.mkdir()
            if rows := rows_by_dataset[dataset.name]:
                table = pa.Table.from_pylist(rows, make.SCHEMAS[f"evm_{dataset.name}"])
                pq.write_table(table.drop_columns("chain"), folder / "rows.parquet")
            folders[make.CHAIN, dataset] = str(folder)
        chain = Chain(make.CHAIN, tuple(rows_by_dataset), head_block=1000)
        load.incremental_ingest(
            store, [chain], partial(extractor_output, spark, folders)
        )

    failed = make.transaction(2, success=False)
    run_ingest(
        1,
        blocks=[make.block(1), make.block(2)],
        transactions=[failed],
        native_transfers=[],
    )
    run_ingest(
        2,
        blocks=[make.block(3)],
        native_transfers=[make.native_transfer(n) for n in range(1, 5)],
    )
    assert read_block_numbers(store, catalog.RAW[datasets.NATIVE_TRANSFERS]) == [1, 3]


def test_out_of_order_blocks_across_files_are_stored_sorted(spark, store, tmp_path):
    for first_block in range(8):
        numbers = range(first_block, 4 * catalog.BUCKET_BLOCKS, 800)
        make.add_files(
            tmp_path, evm_logs=[make.token_transfer(n, 1, 2, 5) for n in numbers]
        )
    load.append_raw(store, datasets.LOGS, InputFolder(spark, str(tmp_path)).extract)
    files = (
        pq.ParquetFile(path).read() for path in tmp_path.glob("store/**/*.parquet")
    )
    stored_blocks = sum(sorted(file["block_number"].to_pylist() for file in files), [])
    assert len(stored_blocks) == 400 and stored_blocks == sorted(stored_blocks)
