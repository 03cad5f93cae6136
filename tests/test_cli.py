"""Tests for the CLI and configuration file parsing."""

from pathlib import Path

import pytest

from chainmill import cli
from chainmill.config import read_config
from tests import made_up as make
from tests.compare import assert_rows_equal
from tests.fake_node import FakeNode

EXAMPLE_CONFIG_PATH = Path(__file__).resolve().parents[1] / "chains.example.toml"


def test_parses_example_config():
    ethereum, rollup = read_config(str(EXAMPLE_CONFIG_PATH)).chains
    assert (ethereum.safe_block_margin, len(ethereum.wrapped_native)) == (100, 20)
    assert (rollup.safe_block_margin, rollup.datasets) == (
        1000,
        ("blocks", "transactions", "logs"),
    )


@pytest.mark.parametrize(
    "line, message",
    [
        ("datasets = ['uncles']", "unknown dataset"),
        ("margin = 5", "unknown settings"),
        ("wrapped_native = '0x12'", "not an address"),
    ],
)
def test_rejects_invalid_config(tmp_path, line, message):
    path = tmp_path / "chains.toml"
    path.write_text(f"[chains.a]\nrpc_url = 'https://node.invalid'\n{line}")
    with pytest.raises(ValueError, match=message):
        read_config(str(path))


@pytest.mark.parametrize(
    "commands",
    [
        ["refresh --families token", "repair alpha --blocks 0 5 --families token"],
        ["stream --families token"],
        ["backfill", "stream --no-raw"],
    ],
)
def test_builds_and_queries_store(spark, tmp_path, commands):
    tables = {
        "evm_logs": [make.token_transfer(1, 1, 2, 5)],
        "chains": [make.chain(earlier_end=2)],
    }
    folder = make.create_input_folder(tmp_path / "in", **tables)
    store = str(tmp_path / "store")
    output = str(tmp_path / "out")
    for command, *options in map(str.split, commands):
        cli.main([command, folder, store, *options], spark)
    cli.main(["table", store, "derived.erc20_balances", "--output", output], spark)
    assert_rows_equal(spark.read.parquet(output).select("balance"), [("-5",), ("5",)])

    query = """SELECT address, i256_text(balance) AS exact, i256_double(balance) AS near,
            u256_text(value) AS sent, u256_double(value) AS about
        FROM alpha_derived.erc20_balances JOIN derived_erc20_transfers ON address = from_address
        WHERE month = 202401"""
    cli.main(["sql", store, query, "--output", f"{output}2"], spark)
    assert_rows_equal(
        spark.read.parquet(f"{output}2"), [(make.address(1), "-5", -5.0, "5", 5.0)]
    )
    holders = cli.reports()["erc20_top_holders"](spark, store)
    assert_rows_equal(holders.select("address", "balance"), [(make.address(2), "5")])


def test_extracts_from_node_and_reports_on_output(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("chainmill.config.RpcClient", lambda *_: FakeNode().client())
    options = ["--start", "3", "--end", "10", "--concurrency", "2"]
    cli.main(
        [
            "extract",
            str(EXAMPLE_CONFIG_PATH),
            "rollup",
            "logs",
            str(tmp_path),
            *options,
        ],
        spark,
    )
    cli.main(["report", str(tmp_path), "event_catalog"], spark)
    assert (
        f"|rollup|{make.TRANSFER.hex().upper()}|3|7|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_file_loads_are_bounded_by_node_head(spark, tmp_path, monkeypatch, capsys):
    node = FakeNode(head=103)
    store = str(tmp_path / "store")
    monkeypatch.setattr("chainmill.config.RpcClient", lambda *_: node.client())
    blocks = [make.block(number, chain="ethereum") for number in range(9)]
    folder = make.create_input_folder(
        tmp_path, evm_blocks=blocks, chains=[make.chain("ethereum")]
    )
    cli.main(
        [
            "refresh",
            folder,
            store,
            "--nodes",
            str(EXAMPLE_CONFIG_PATH),
            "--families",
            "amm",
        ],
        spark,
    )
    node.head = 107
    blocks_path = f"{folder}/evm_blocks.parquet"
    cli.main(
        ["load", str(EXAMPLE_CONFIG_PATH), "ethereum", "blocks", blocks_path, store],
        spark,
    )
    assert capsys.readouterr().out == "4 rows from block 3 to before 7\n"


def test_sync_refreshes_stale_windows_and_skips_unchanged_ones(
    spark, tmp_path, monkeypatch, capsys
):
    node, store = FakeNode(head=103), str(tmp_path)
    monkeypatch.setattr("chainmill.config.RpcClient", lambda *_: node.client())

    def run_cli(*args: str) -> str:
        cli.main(args, spark)
        return capsys.readouterr().out

    sync_args = [
        "sync",
        str(EXAMPLE_CONFIG_PATH),
        store,
        "--families",
        "account",
        "--concurrency",
        "1",
    ]
    assert run_cli(*sync_args) == run_cli(*sync_args) != ""
    assert "hot_contracts" not in run_cli("superseded", store)
    run_cli("publish", store, "--windows", "30")
    node.head = 105
    run_cli(*sync_args)
    query = "SELECT transaction_count FROM ethereum_derived.hot_contracts_30d"
    assert "|5|" in run_cli("sql", store, query).replace(" ", "")
    status = run_cli("status", store)
    assert "raw.logs of ethereum: blocks below 5, parts: 2" in status
    assert (
        "raw.logs of rollup: parts: 0" in status
    ), "all its blocks are within its wider margin"
    assert "derived.hot_contracts_30d of ethereum: parts: 1" in status
