"""Tests that incremental and interrupted refreshes produce the same tables as a full rebuild."""

from dataclasses import replace
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from chainmill import datasets
from chainmill.functions.display import format_for_display
from chainmill.operators import recipients
from chainmill.plans import refresh
from chainmill.plans.parallel import run_concurrently
from chainmill.plans.repair import repair_block_ranges
from chainmill.queries.inputs import Inputs, read_formatted_table
from chainmill.storage import catalog, views
from tests import made_up as make
from tests.compare import assert_rows_equal, collect_rows
from tests.expected import accounts, loading
from tests.expected.world import World


def assert_matches_full_rebuild(store, world):
    loaded = [
        loading.get_loaded_data(world, name)
        for name, chain in world.chains.items()
        if chain.head_block
    ]

    def assert_table_matches(table):
        if table.layer == catalog.RAW_LAYER:
            combined = SimpleNamespace(raw={table.name: []})
            for raw, _ in loaded:
                combined.raw[table.name] += raw.get(table.name, [])
            expected = getattr(loading, f"ingest_{table.name}")(combined)
        else:
            expected = [
                row
                for _, source in loaded
                for row in loading.DERIVED_TABLES[table.name][1](source)
            ]
        assert_rows_equal(read_formatted_table(store[table]), expected)

    assert (
        len(
            run_concurrently(
                store.spark, views.list_public_tables(store), assert_table_matches
            )
        )
        == 5 + 13
    )


def test_interrupted_refreshes_match_full_rebuild(
    spark, store, awkward_dir, stopped_at
):
    inputs = Inputs(spark, awkward_dir)
    world = World(awkward_dir)
    truncated_chains = [
        replace(chain, head_block=min(chain.head_block or 0, chain.earlier_end))
        for chain in inputs.chains
    ]

    def run_refresh(chains, families=None):
        call = inputs.nodes.call
        labels_df = inputs.named_labels()
        refresh.refresh_chains(store, chains, inputs.extract, call, labels_df, families)

    with stopped_at("erc20_balances", changes_allowed=1):
        run_refresh(truncated_chains, ["token", "account"])
    assert store[catalog.AMM_V2_SWAPS].chains() == []
    with stopped_at("amm_v3_swaps", changes_allowed=1):
        run_refresh(inputs.chains)
    run_refresh(inputs.chains)
    assert_matches_full_rebuild(store, world)

    manifest_before = store.manifests.current()
    run_refresh(inputs.chains)
    assert (
        store.manifests.current() == manifest_before
    ), "a run with nothing new publishes nothing"


def test_restarted_repair_matches_full_rebuild(spark, store, awkward_dir, stopped_at):
    inputs = Inputs(spark, awkward_dir)
    call = inputs.nodes.call
    labels_df = inputs.named_labels()

    def extract_with_gaps(dataset):
        drop_condition = f"pmod(hash(block_number, '{dataset.name}'), 3) = 0"
        drop_condition += " OR NOT success" * (dataset is datasets.TRANSACTIONS)
        return inputs.extract(dataset).filter(f"NOT ({drop_condition})").distinct()

    def run_repair():
        ranges = {
            chain.name: [range(2**31), range(7, 2**40)] for chain in inputs.chains
        }
        repair_block_ranges(
            store, inputs.chains, ranges, inputs.extract, call, labels_df
        )

    refresh.refresh_chains(store, inputs.chains, extract_with_gaps, call, labels_df)
    with stopped_at("native_transfers", changes_allowed=1):
        run_repair()
    run_repair()
    assert_matches_full_rebuild(store, World(awkward_dir))
    transfers = store[catalog.RAW[datasets.NATIVE_TRANSFERS]]
    assert any(part.withdrawn for part in transfers.parts()["main"])
    views.register_databases(store, [transfers.spec])
    assert_rows_equal(
        views.read_by_name(store, transfers.spec), collect_rows(transfers.read())
    )


def test_unknown_family_is_rejected(store):
    with pytest.raises(ValueError, match="unknown family"):
        refresh.refresh_derived(store, [], call=None, names=None, families=["tokens"])


def test_contract_metadata_is_fetched_once_and_never_overwritten(
    spark, store, tmp_path
):
    request_counts = []

    def load_metadata(block: int, name: bytes) -> None:
        tokens = [make.address(number) for number in range(1, min(block, 2) + 1)]
        topics = [make.TRANSFER, 1, 2]
        logs = [
            make.log(block, index, token, topics)
            for index, token in enumerate(tokens * 2)
        ]
        results = [
            make.call_result(token, "name", make.abi_encode_string(name))
            for token in tokens
        ]
        folder = make.create_input_folder(
            tmp_path / str(block), evm_logs=logs, call_results=results
        )
        inputs = Inputs(spark, folder)

        def count_and_call(requests):
            request_counts.append(requests.count())
            return inputs.nodes.call(requests)

        with store.transaction() as transaction:
            events = {catalog.ERC20_META: inputs.erc20_transfers()}
            refresh.load_new_dimension_keys(
                transaction, events, [make.CHAIN], count_and_call
            )

    for block, name in enumerate([b"first", b"second", b"third"], start=1):
        load_metadata(block, name)
    assert request_counts == [3, 3, 0]
    assert_rows_equal(
        store[catalog.ERC20_META].read().select("name"), [("first",), ("second",)]
    )


def test_refresh_overwrites_only_the_snapshot_for_its_window(spark, store, sample_dir):
    inputs = Inputs(spark, sample_dir)
    world = World(sample_dir)
    as_of = datetime(2024, 2, 1, 12, tzinfo=UTC)
    sources = (
        inputs.successful_transactions(),
        inputs.erc20_meta(),
        inputs.named_labels(),
    )
    snapshot_7d = refresh.refresh_snapshot(store, *sources)
    refresh.refresh_snapshot(store, *sources, days=3)
    snapshot_3d = refresh.refresh_snapshot(store, *sources, days=3, as_of=as_of)
    assert_rows_equal(
        read_formatted_table(store[snapshot_7d]), accounts.hot_contracts(world)
    )
    assert_rows_equal(
        read_formatted_table(store[snapshot_3d]),
        accounts.hot_contracts(world, 3, as_of),
    )


def test_ranking_cutoff_is_deterministic_across_ties_and_labels(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    world = World(awkward_dir)
    transactions_df = inputs.successful_transactions()
    top_df = recipients.hot_contracts(
        transactions_df, inputs.erc20_meta(), inputs.named_labels(), size=9
    )
    assert_rows_equal(
        format_for_display(top_df), accounts.hot_contracts(world, days=10_000, size=9)
    )
    history_df = recipients.compute_ranking_history(transactions_df, days=3, size=2)
    assert_rows_equal(history_df, accounts.hot_contracts_history(world, days=3, size=2))
