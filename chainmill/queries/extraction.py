"""Queries that build extract files from recorded RPC responses, up to each chain's ``safe_end``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmill import datasets, scratch
from chainmill.datasets import Dataset
from chainmill.functions.display import format_for_display
from chainmill.operators import replies
from chainmill.plans.extract import extract_block_range
from chainmill.queries.inputs import Inputs
from chainmill.sources.folder import InputFolder
from chainmill.sources.nodes import RecordedNodes


def _get_safe_block_ranges(inputs: Inputs) -> dict[str, range]:
    return {chain.name: range(chain.safe_end) for chain in inputs.chains}


def _run_extraction(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    recording: str = "node_replies",
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    output_dir = scratch.new_folder(spark)
    extract_block_range(
        RecordedNodes(inputs, recording),
        dataset,
        _get_safe_block_ranges(inputs),
        output_dir,
    )
    return format_for_display(InputFolder(spark, output_dir).extract(dataset))


def extract_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract blocks from the latest valid response for each block."""
    return _run_extraction(spark, data_dir, datasets.BLOCKS)


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract successful transactions by combining block and receipt responses."""
    return _run_extraction(spark, data_dir, datasets.TRANSACTIONS).drop("success")


def extract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract logs from receipt responses, with timestamps from the block responses."""
    return _run_extraction(spark, data_dir, datasets.LOGS)


def extract_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-reverted native transfers from call traces."""
    return _run_extraction(spark, data_dir, datasets.NATIVE_TRANSFERS)


def extract_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-reverted contract creations from traces that include bytecode."""
    return _run_extraction(spark, data_dir, datasets.CONTRACTS, "trace_replies")


def unanswered_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges to refetch due to missing or incomplete blocks, receipts or traces."""
    inputs = Inputs(spark, data_dir)
    methods = (replies.BLOCK, replies.RECEIPTS, replies.TRACES)
    block_ranges = _get_safe_block_ranges(inputs)
    responses = replies.answers(inputs.nodes.replies(block_ranges, methods), methods)
    complete_blocks = responses.filter(replies.is_complete(methods)).select(
        "chain", "block_number"
    )
    return replies.find_missing_blocks(
        scratch.materialize(complete_blocks), block_ranges
    )
