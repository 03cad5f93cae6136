"""Tests that backfill and compaction results are independent of chunking and interruptions."""

import pytest

from chainmill import datasets
from chainmill.plans import backfill
from chainmill.queries.inputs import Inputs, read_formatted_table
from chainmill.storage import catalog
from chainmill.streaming.logs import stream_logs
from tests import made_up as make
from tests.compare import assert_rows_equal
from tests.expected import accounts, tokens
from tests.expected.world import World


@pytest.fixture
def rows_in_blocks(spark):
    def make_df(**blocks_by_chain):
        rows = [
            (chain, block)
            for chain, blocks in blocks_by_chain.items()
            for block in blocks
        ]
        return spark.createDataFrame(rows, "chain string, block_number bigint")

    return make_df


def test_chunk_by_blocks_starts_at_lowest_block_and_skips_gaps(rows_in_blocks):
    chunks = backfill.chunk_by_blocks(10)(
        rows_in_blocks(a=[7, 16, 17, 10**12 + 3], b=[0])
    )
    assert chunks == [
        ("a", range(7, 17)),
        ("a", range(17, 27)),
        ("a", range(10**12 - 3, 10**12 + 4)),
        ("b", range(1)),
    ]


def test_chunk_by_rows_respects_limit_without_splitting_blocks(rows_in_blocks):
    chunks = backfill.chunk_by_rows(3)(
        rows_in_blocks(a=[1, 2, 2, 3, 5, 5, 5, 5, 9], b=[9])
    )
    assert chunks == [
        ("a", range(1, 3)),
        ("a", range(3, 4)),
        ("a", range(5, 6)),
        ("a", range(9, 10)),
        ("b", range(9, 10)),
    ]


def test_interrupted_balance_backfill_resumes_with_different_chunk_size(
    spark, store, awkward_dir, stopped_at
):
    inputs = Inputs(spark, awkward_dir)
    table = store[catalog.ERC20_BALANCES]
    transfers = inputs.erc20_transfers()
    with stopped_at("erc20_balances", changes_allowed=3):
        backfill.backfill(
            table, transfers, inputs.open_ends, backfill.chunk_by_blocks(500), 3
        )
    assert 3 <= sum(map(len, table.parts().values())) <= 9
    backfill.backfill(
        table, transfers, inputs.open_ends, backfill.chunk_by_blocks(7000)
    )
    assert_rows_equal(
        read_formatted_table(table), tokens.erc20_balances(World(awkward_dir))
    )


def test_resumed_account_backfill_does_not_double_count(
    spark, store, awkward_dir, stopped_at
):
    inputs = Inputs(spark, awkward_dir)
    table = store[catalog.ACTIVE_EOA_SKETCHES]
    with stopped_at(table.spec.name, changes_allowed=2):
        backfill.backfill(
            table,
            inputs.raw_transactions(),
            inputs.open_ends,
            backfill.chunk_by_rows(50),
        )
    backfill.backfill(
        table, inputs.raw_transactions(), inputs.open_ends, backfill.chunk_by_rows(50)
    )
    assert_rows_equal(
        read_formatted_table(table), accounts.active_eoa_summary(World(awkward_dir))
    )


def test_balances_are_unchanged_during_and_after_compaction(
    spark, store, awkward_dir, stopped_at
):
    table = store[catalog.ERC20_BALANCES]
    expected = tokens.erc20_balances(World(awkward_dir))
    backfill.load_by_day(table, Inputs(spark, awkward_dir).erc20_transfers(), "all")
    with stopped_at("erc20_balances", changes_allowed=1):
        table.compact()
    assert_rows_equal(read_formatted_table(table), expected)
    table.compact()
    compacted = table.parts()
    table.compact()
    assert table.parts() == compacted and all(
        len(parts) == 1 for parts in compacted.values()
    )
    assert_rows_equal(read_formatted_table(table), expected)


def test_load_by_day_includes_late_rows_and_is_idempotent(spark, store, tmp_path):
    table = store[catalog.ERC20_BALANCES]
    for run, (load_id, amount) in enumerate(
        [("first", 100), ("late", 50), ("late", 50)]
    ):
        logs = [make.token_transfer(amount, 0, 1, amount)]
        inputs = Inputs(
            spark, make.create_input_folder(tmp_path / str(run), evm_logs=logs)
        )
        backfill.load_by_day(table, inputs.erc20_transfers(), load_id)
    assert_rows_equal(
        read_formatted_table(table).select("balance"), [("-150",), ("150",)]
    )


def test_stream_resumes_from_interrupted_backfill(
    spark, store, awkward_dir, stopped_at
):
    inputs = Inputs(spark, awkward_dir)
    table = store[catalog.ERC20_BALANCES]
    transfers = inputs.erc20_transfers()
    with stopped_at("erc20_balances", changes_allowed=2):
        backfill.backfill(
            table, transfers, inputs.earlier_ends, backfill.chunk_by_blocks()
        )
    tables = [catalog.ERC20_TRANSFERS, catalog.ERC20_BALANCES]
    logs = inputs.stream(datasets.LOGS)
    stream_logs(logs, store, inputs.wrapped_native, tables).awaitTermination()
    assert_rows_equal(
        read_formatted_table(table), tokens.erc20_balances(World(awkward_dir))
    )
