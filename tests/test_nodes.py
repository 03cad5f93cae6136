"""Tests for fetching from RPC nodes: retries, missing blocks and incremental sync."""

import json
from http.client import IncompleteRead
from unittest.mock import Mock

import pytest

from chainmill import datasets
from chainmill.operators import replies
from chainmill.plans import sync
from chainmill.plans.extract import extract_block_range
from chainmill.queries.extraction import unanswered_blocks
from chainmill.queries.inputs import Inputs, read_formatted_table
from chainmill.sources.chains import Chain
from chainmill.sources.nodes import LiveNodes
from chainmill.sources.rpc import NodeUnavailable, RpcClient
from chainmill.storage import catalog
from tests import made_up as make
from tests.awkward import make_block_result, make_receipts_result, make_rpc_response
from tests.compare import assert_rows_equal
from tests.expected import loading
from tests.expected.world import World
from tests.fake_node import FakeNode

TOKEN = make.address(100)
NAME, SYMBOL = ((TOKEN, make.SELECTORS[getter]) for getter in ("name", "symbol"))


def test_client_retries_until_response_is_complete():
    assert FakeNode(head=77).client().head() == 77


def test_reverted_call_returns_null_and_outage_raises():
    expected = [(make.abi_encode_string(b"Made Up"), True), (None, True)]
    assert FakeNode().client().call([NAME, SYMBOL]) == expected
    with pytest.raises(NodeUnavailable) as exc_info:
        FakeNode(dead_methods=("eth_call",)).client().call([NAME])
    assert "made-up-key" not in f"{exc_info.value} {FakeNode().client()}"


@pytest.mark.parametrize(
    "message, answered",
    [
        ("write protection", True),
        ("rate limit exceeded", False),
        ("execution timeout", False),
    ],
)
def test_call_retries_transient_errors_but_not_contract_errors(message, answered):
    transport = Mock(return_value=json.dumps({"id": 0, "error": {"message": message}}))
    client = RpcClient(
        "https://node.invalid", first_pause_seconds=0, transport=transport
    )
    assert client.call([NAME]) == [(None, answered)]
    assert transport.call_count == (1 if answered else client.max_attempts)


def test_concurrency_sets_fetch_partition_count(spark):
    nodes = LiveNodes(spark, {"a": FakeNode().client()}, concurrency=3)
    assert nodes.replies({"a": range(500)}, [replies.BLOCK]).rdd.getNumPartitions() == 3


def test_client_retries_http_failures_and_reuses_connection(monkeypatch):
    connection_cls = Mock()
    bodies = [
        ConnectionError(),
        IncompleteRead(b"{"),
        *[b'{"id": 0, "result": "0x2a"}'] * 2,
    ]
    connection_cls.return_value.getresponse.return_value.read.side_effect = bodies
    monkeypatch.setattr("http.client.HTTPSConnection", connection_cls)
    client = RpcClient("https://node.invalid/v1?key=made-up", first_pause_seconds=0)
    assert [client.head(), client.head(), connection_cls.call_count] == [42, 42, 1]
    _, target, body, _ = connection_cls.return_value.request.call_args.args
    assert (target, json.loads(body)["method"]) == (
        "/v1?key=made-up",
        "eth_blockNumber",
    )


def test_fetch_fails_fast_on_node_outage(spark):
    node = FakeNode(dead_methods=(replies.BLOCK.name,))
    nodes = LiveNodes(spark, {"a": node.client()}, concurrency=1)
    with pytest.raises(Exception, match="node did not answer"):
        nodes.replies({"a": range(10**5)}, [replies.BLOCK]).collect()


@pytest.fixture
def synced(spark, store, tmp_path):
    """Provide a function that runs one sync and returns the failed chains and the backlog."""

    def run_sync(dataset_names: tuple[str, ...], **nodes: FakeNode):
        live_nodes = LiveNodes(
            spark, {name: node.client() for name, node in nodes.items()}, 2
        )
        chains = [Chain(name, dataset_names, safe_block_margin=2) for name in nodes]
        labels_df = Inputs(spark, str(tmp_path)).named_labels()
        runs = sync.sync(
            store, chains, live_nodes, labels_df, ["token"], step_blocks=10
        )
        backlog_df = sync.summarise_backlog(store, (run.chain for run in runs)).filter(
            "waiting > 0"
        )
        return [run.chain.name for run in runs if run.failure], sorted(
            backlog_df.collect()
        )

    return run_sync


def test_lagging_block_is_refetched_and_loaded_once(store, synced, tmp_path):
    dataset_names = ("logs", "native_transfers")
    request_log = tmp_path / "journal"
    first_result = synced(dataset_names, a=FakeNode(head=10, lagging_blocks=(4, 6)))
    assert first_result == ([], [("a", "native_transfers", 2)])
    assert (
        store[catalog.RAW[datasets.LOGS]].read().count() == 8
    ), "logs do not wait for traces"
    assert synced(dataset_names, a=FakeNode(head=14, journal=str(request_log))) == (
        [],
        [],
    )

    _, *batches = map(json.loads, request_log.read_text().splitlines())
    calls = [
        (request["method"], request["params"][0])
        for batch in batches
        for request in batch
    ]
    assert len(calls) == len(set(calls)) == 2 * 2 + 3 * 4 and len(batches) <= 2 * 2
    transfers_df = store[catalog.RAW[datasets.NATIVE_TRANSFERS]].read()
    assert_rows_equal(
        transfers_df.select("block_number"), [(number,) for number in range(12)]
    )
    minted = sum(range(12))
    balances_df = read_formatted_table(store[catalog.ERC20_BALANCES]).select(
        "address", "balance"
    )
    assert_rows_equal(
        balances_df, [(make.address(0), str(-minted)), (make.address(1), str(minted))]
    )


def test_node_failures_are_isolated_per_chain_and_store_no_null_metadata(store, synced):
    nodes = {
        "sound": FakeNode(head=5),
        "dying": FakeNode(head=5, dead_methods=(replies.BLOCK.name,)),
        "mute": FakeNode(head=5, dead_methods=("eth_call",)),
        "down": FakeNode(dead_methods=("eth_blockNumber",)),
    }
    expected_backlog = [("dying", "logs", 3), ("mute", "erc20_meta", 1)]
    assert synced(("logs",), **nodes) == (["dying"], expected_backlog)
    assert_rows_equal(
        store[catalog.ERC20_META].read(), [("sound", TOKEN, "Made Up", None, None)]
    )
    assert synced(("logs",), dying=FakeNode(head=5), mute=FakeNode(head=5)) == ([], [])
    assert_rows_equal(
        store[catalog.ERC20_META].read().select("name"), [("Made Up",)] * 3
    )


def test_missing_root_trace_marks_block_unanswered(spark, tmp_path):
    transactions = [make.transaction(0, 0), make.transaction(0, 1)]

    def make_trace(index: int, *path: int) -> dict:
        fields = {
            "transactionHash": transactions[index]["transaction_hash"],
            "traceAddress": path,
        }
        return {"type": "call", "action": {"callType": "staticcall"}, **fields}

    responses = [
        {"chain": make.CHAIN, "block_number": number, "attempt": 1}
        | {
            "rpc_method": method.name,
            "body": make_rpc_response(result, method is replies.BLOCK),
        }
        for number, second_trace in enumerate(
            [make_trace(1), make_trace(0, 0), make_trace(1, 0)]
        )
        for method, result in {
            replies.BLOCK: make_block_result(make.block(number), transactions),
            replies.RECEIPTS: make_receipts_result(transactions, {}),
            replies.TRACES: [make_trace(0), second_trace],
        }.items()
    ]
    folder = make.create_input_folder(
        tmp_path, node_replies=responses, chains=[make.chain(head_block=103)]
    )
    assert_rows_equal(unanswered_blocks(spark, folder), [(make.CHAIN, 1, 2, 2)])


def test_missing_transfer_recipient_marks_block_unanswered(spark, tmp_path):
    create_trace = {"type": "create", "action": {"from": make.address(1), "value": 5}}
    traces = [
        create_trace | {"result": {"address": make.address(2)}},
        create_trace,
        create_trace | {"error": "Reverted"},
    ]
    responses = [
        {"chain": make.CHAIN, "block_number": number, "attempt": 1}
        | {"rpc_method": method.name, "body": make_rpc_response(result)}
        for number, trace in enumerate(traces)
        for method, result in {
            replies.BLOCK: make_block_result(make.block(number), []),
            replies.RECEIPTS: [],
            replies.TRACES: [trace],
        }.items()
    ]
    folder = make.create_input_folder(
        tmp_path, node_replies=responses, chains=[make.chain(head_block=103)]
    )
    assert_rows_equal(unanswered_blocks(spark, folder), [(make.CHAIN, 1, 1, 1)])


def test_extraction_reports_blocks_without_valid_response(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    world = World(awkward_dir)
    blocks = range(3, world.safe_end("007"))
    extract_block_range(inputs.nodes, datasets.LOGS, {"007": blocks}, str(tmp_path))
    gaps = spark.read.parquet(str(tmp_path / "missing_logs.parquet")).collect()
    valid = [
        loading.get_valid_rpc_results(world, m.name)
        for m in (replies.BLOCK, replies.RECEIPTS)
    ]
    missing = [n for n in blocks if not all(("007", n) in results for results in valid)]
    assert (
        sorted(n for gap in gaps for n in range(gap.first_block, gap.last_block + 1))
        == missing
    )
