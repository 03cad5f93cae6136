"""Fetch block ranges from RPC nodes and write them to extract files."""

from __future__ import annotations

from collections.abc import Mapping

from chainmill.datasets import Dataset
from chainmill.operators import replies
from chainmill.plans.parallel import run_concurrently
from chainmill.scratch import saved
from chainmill.sources.nodes import Nodes


def extract_block_range(
    nodes: Nodes, dataset: Dataset, block_ranges: Mapping[str, range], output_dir: str
) -> None:
    """Write a dataset's rows for the block ranges to table ``evm_<dataset>`` in a new directory.

    A second table, ``missing_<dataset>``, lists the block ranges without a valid response.
    Responses are materialised first, so writing both tables queries the nodes only once.
    """
    extractor = replies.EXTRACTORS[dataset]
    responses = replies.answers(
        nodes.replies(block_ranges, extractor.methods), extractor.methods
    )
    with saved(responses.filter(replies.is_answered(extractor.methods))) as valid_df:
        tables = {
            f"evm_{dataset.name}": extractor.rows(valid_df).sortWithinPartitions(
                *dataset.order
            ),
            f"missing_{dataset.name}": replies.find_missing_blocks(
                valid_df, block_ranges
            ),
        }
        run_concurrently(
            valid_df.sparkSession,
            tables,
            lambda name: tables[name].write.parquet(f"{output_dir}/{name}.parquet"),
        )
