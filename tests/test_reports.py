"""Tests that compare deterministic reports with their pure Python and SQL references."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chainmill.cli import reports
from chainmill.queries import duckdb_sql
from tests.compare import assert_rows_equal
from tests.expected import accounts, events, exchanges, loading, networks, tokens, usage
from tests.expected.columns import COLUMNS
from tests.expected.world import World
from tests.made_up import SCHEMAS

REPORTS = reports()
EXPECTED = {
    name: getattr(module, name)
    for module in (events, tokens, exchanges, accounts, usage, networks, loading)
    for name in REPORTS
    if hasattr(module, name)
}
APPROXIMATE_COLUMNS = {
    "stream_eoa_summary": ["number_of_unique_to"],
    "backfill_eoa_summary": ["number_of_unique_to"],
    "approx_active_senders": ["senders_1d", "senders_7d", "senders_30d"],
    "approx_hot_contracts": ["estimated_senders"],
}
REFERENCE_QUERIES = {
    "ingest_blocks": duckdb_sql.RAW_BLOCKS,
    "ingest_transactions": duckdb_sql.RAW_TRANSACTIONS,
    "ingest_logs": duckdb_sql.RAW_LOGS,
    "ingest_native_transfers": duckdb_sql.RAW_NATIVE_TRANSFERS,
    "ingest_contracts": duckdb_sql.RAW_CONTRACTS,
    "erc20_transfers": duckdb_sql.ERC20_TRANSFERS,
    "erc721_transfers": duckdb_sql.ERC721_TRANSFERS,
    "erc1155_transfers": duckdb_sql.ERC1155_TRANSFERS,
    "amm_v2_pools": duckdb_sql.AMM_V2_POOLS,
    "amm_v2_swaps": duckdb_sql.AMM_V2_SWAPS,
    "amm_v3_swaps": duckdb_sql.AMM_V3_SWAPS,
    "erc20_meta": duckdb_sql.ERC20_META,
    "erc721_meta": duckdb_sql.ERC721_META,
    "amm_v3_pools": duckdb_sql.AMM_V3_POOLS,
    "erc20_balances": duckdb_sql.ERC20_BALANCES,
    "amm_v3_stats": duckdb_sql.AMM_V3_STATS,
    "active_eoa_summary": duckdb_sql.ACTIVE_EOA_SUMMARY,
    "hot_contracts": duckdb_sql.HOT_CONTRACTS,
    "recipient_activity": duckdb_sql.RECIPIENT_ACTIVITY,
    "label_addresses": duckdb_sql.LABELLED_ADDRESSES,
    "stream_erc721_owners": duckdb_sql.ERC721_OWNERS,
    "event_catalog": duckdb_sql.EVENT_CATALOG,
    "daily_chain_activity": duckdb_sql.DAILY_CHAIN_ACTIVITY,
    "stream_erc20_balances": duckdb_sql.ERC20_BALANCES,
    "stream_amm_v3_stats": duckdb_sql.AMM_V3_STATS,
    "stream_native_transfers": duckdb_sql.RAW_NATIVE_TRANSFERS,
}
TESTED_ELSEWHERE = {
    "gas_price_quantiles",
    "gas_used_model",
    "sender_category_model",
    "sender_segments",
    "swap_anomalies",
}


@pytest.fixture(scope="module")
def worlds(sample_dir, awkward_dir):
    return {"sample": World(sample_dir), "awkward": World(awkward_dir)}


@pytest.fixture(scope="module")
def results(request, spark, worlds):
    """Precompute the selected tests' reports concurrently, as one small job leaves cores idle."""

    def run_report(name: str, folder: str):
        return REPORTS[name](spark, worlds[folder].folder).toArrow()

    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "results" in item.fixturenames
    )
    thread_pool = ThreadPoolExecutor(4)
    yield {case: thread_pool.submit(run_report, *case) for case in cases}
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_python_reference(results, worlds, name, folder):
    expected = list(EXPECTED[name](worlds[folder]))
    assert expected, "the input does not exercise this report"
    assert_rows_equal(
        results[name, folder].result(), expected, APPROXIMATE_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("folder", ["sample"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_report_matches_sql_reference(results, worlds, name, folder):
    def localize_to_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                f"{worlds[folder].folder}/{table}.parquet"
            ).create_view(table)
        actual = results[name, folder].result()
        expected = connection.sql(REFERENCE_QUERIES[name])
        assert actual.column_names == expected.columns
        assert_rows_equal(
            actual, [map(localize_to_utc, row) for row in expected.fetchall()]
        )


@pytest.mark.parametrize("folder", ["sample"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_has_expected_schema(results, name, folder):
    actual_schema = from_arrow_schema(results[name, folder].result().schema)
    assert (
        actual_schema.simpleString() == StructType.fromDDL(COLUMNS[name]).simpleString()
    )


def test_all_reports_are_covered():
    assert set(REPORTS) == {*EXPECTED, *TESTED_ELSEWHERE}
