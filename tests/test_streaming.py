"""Tests that streaming matches batch results regardless of batching, arrival order, restarts and replays."""

import random

import pyarrow as pa
import pytest

from chainmill import datasets
from chainmill.plans import load
from chainmill.plans.parallel import run_concurrently
from chainmill.queries.inputs import Inputs, read_formatted_table
from chainmill.storage import catalog
from chainmill.streaming.extracts import stream_chains, follow_native_transfers
from chainmill.streaming.logs import stream_logs
from chainmill.streaming.transactions import stream_sender_summary
from tests import made_up as make
from tests.compare import assert_rows_equal
from tests.expected import accounts, events, exchanges, loading, tokens
from tests.expected.world import World
from tests.test_refresh import assert_matches_full_rebuild


@pytest.fixture
def world(awkward_dir):
    return World(awkward_dir)


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(catalog, "MAX_PARTS", 2)


def split_into_thirds(world, table_name):
    rows = [vars(row) for row in world.table(table_name)]
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_log_stream_matches_batch_results(spark, store, tmp_path, world, stopped_at):
    stream_inputs = Inputs(spark, str(tmp_path))
    wrapped_native = Inputs(spark, world.folder).wrapped_native
    expected = {
        catalog.ERC20_TRANSFERS: events.erc20_transfers,
        catalog.ERC20_BALANCES: tokens.erc20_balances,
        catalog.ERC721_OWNERS: tokens.stream_erc721_owners,
        catalog.AMM_V3_SWAPS: events.amm_v3_swaps,
        catalog.AMM_V3_STATS: exchanges.amm_v3_stats,
    }

    def run_stream():
        logs = stream_inputs.stream(datasets.LOGS, files_per_batch=1)
        stream_logs(logs, store, wrapped_native, expected).awaitTermination()

    first_batch, *remaining_batches = split_into_thirds(world, "evm_logs")
    make.add_files(tmp_path, evm_logs=first_batch)
    with stopped_at("erc20_balances", changes_allowed=2):
        run_stream()
    for rows in remaining_batches:
        make.add_files(tmp_path, evm_logs=rows)
    run_stream()
    run_concurrently(
        spark,
        expected,
        lambda t: assert_rows_equal(read_formatted_table(store[t]), expected[t](world)),
    )
    assert store.superseded()

    parts_before = [store[table].parts() for table in expected]
    run_stream()
    assert [store[table].parts() for table in expected] == parts_before


def test_late_transfer_does_not_restore_burned_token(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "MAX_PARTS", 1)
    for block, sender, recipient in [(9, 2, 0), (1, 0, 1), (5, 1, 2)]:
        transfer_log = make.log(
            block, 0, make.address(100), [make.TRANSFER, sender, recipient, 77]
        )
        logs = Inputs(spark, make.add_files(tmp_path, evm_logs=[transfer_log])).stream(
            datasets.LOGS
        )
        stream_logs(logs, store, {}, [catalog.ERC721_OWNERS]).awaitTermination()
    assert store[catalog.ERC721_OWNERS].current().collect() == []


def test_restart_without_checkpoint_rejects_duplicate_writes(spark, store, tmp_path):
    inputs = Inputs(
        spark, make.add_files(tmp_path, evm_logs=[make.token_transfer(1, 1, 2, 5)])
    )
    logs = inputs.stream(datasets.LOGS)
    tables = [catalog.ERC20_TRANSFERS]
    stream_logs(logs, store, {}, tables).awaitTermination()
    with pytest.raises(Exception, match="ConflictingWrite"):
        stream_logs(logs, store, {}, tables, name="afresh").awaitTermination()


def test_sender_summary_stream_matches_batch_results(
    spark, store, tmp_path, world, stopped_at
):
    def run_stream():
        transactions = Inputs(spark, str(tmp_path)).stream(
            datasets.TRANSACTIONS, files_per_batch=1
        )
        stream_sender_summary(transactions, store).awaitTermination()

    for rows in split_into_thirds(world, "evm_transactions"):
        make.add_files(tmp_path, evm_transactions=rows)
    with stopped_at("active_eoa_sketches", changes_allowed=6):
        run_stream()
    run_stream()
    assert_rows_equal(
        read_formatted_table(store[catalog.ACTIVE_EOA_SKETCHES]),
        accounts.active_eoa_summary(world),
    )


def test_transfers_are_buffered_across_restarts_until_blocks_arrive(
    spark, store, tmp_path, world, stopped_at
):
    stream_inputs = Inputs(spark, str(tmp_path))
    transactions = Inputs(spark, world.folder).extract(datasets.TRANSACTIONS)
    raw_table = store[catalog.RAW[datasets.NATIVE_TRANSFERS]]
    pending_table = store[catalog.WAITING[datasets.NATIVE_TRANSFERS]]

    def run_stream():
        streams = stream_inputs.stream(datasets.NATIVE_TRANSFERS), stream_inputs.stream(
            datasets.BLOCKS
        )
        follow_native_transfers(*streams, transactions, store).awaitTermination()

    transfers = split_into_thirds(world, "evm_native_transfers")
    blocks = split_into_thirds(world, "evm_blocks")
    make.add_files(tmp_path, evm_native_transfers=transfers[0], evm_blocks=[])
    run_stream()
    assert raw_table.read().isEmpty() and not pending_table.read().isEmpty()

    make.add_files(
        tmp_path, evm_native_transfers=transfers[1], evm_blocks=blocks[0] + blocks[1]
    )
    with stopped_at("native_transfers", changes_allowed=2):
        run_stream()
    make.add_files(
        tmp_path, evm_native_transfers=transfers[2], evm_blocks=blocks[1] + blocks[2]
    )
    run_stream()
    assert_rows_equal(
        read_formatted_table(raw_table), loading.ingest_native_transfers(world)
    )
    block_keys = {(row.chain, row.block_number) for row in world.table("evm_blocks")}
    assert block_keys.isdisjoint(
        (row.chain, row.block_number) for row in pending_table.read().collect()
    )


def test_streams_complete_backfill_regardless_of_arrival_order(
    spark, store, tmp_path, world, stopped_at
):
    inputs = Inputs(spark, world.folder)
    stream_inputs = Inputs(spark, str(tmp_path))
    chains = [chain for chain in inputs.chains if chain.head_block]
    end_blocks = {chain.name: chain.safe_end for chain in chains}
    load.incremental_ingest(store, chains, inputs.extract, end_blocks | {"main": 2**31})

    def run_stream(*table_names: str):
        for name in table_names:
            make.add_files(tmp_path, **{name: [vars(row) for row in world.table(name)]})
        sources = stream_inputs.stream, inputs.nodes.call, inputs.named_labels()
        stream_chains(store, chains, *sources, ends=end_blocks).awaitTermination()

    run_stream("evm_native_transfers", "evm_contracts")
    with stopped_at("erc20_balances"):
        run_stream("evm_blocks", "evm_logs")
    run_stream("evm_transactions")
    assert_matches_full_rebuild(store, world)


def test_missing_topic_column_fails_stream_and_report(spark, store, tmp_path):
    transfer_log = make.log(1, 0, make.address(100), [make.TRANSFER, 1, 2, 77])
    inputs = Inputs(spark, make.create_input_folder(tmp_path, evm_logs=[transfer_log]))
    logs = inputs.stream(datasets.LOGS)
    arrow_table = pa.Table.from_pylist([transfer_log], make.SCHEMAS["evm_logs"])
    make.add_files(tmp_path, evm_logs=arrow_table.drop_columns("topic3"))
    with pytest.raises(Exception, match="assign default"):
        stream_logs(logs, store, {}, [catalog.ERC20_TRANSFERS]).awaitTermination()
    with pytest.raises(Exception, match="lacks column|assign default"):
        inputs.erc20_transfers().collect()
