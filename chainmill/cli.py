"""Command-line interface: ``python -m chainmill [--master URL] <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chainmill import datasets, queries, scratch
from chainmill.config import read_config
from chainmill.files import Files
from chainmill.functions.display import format_for_display
from chainmill.plans import backfill, load, refresh, sync
from chainmill.plans.extract import extract_block_range
from chainmill.plans.repair import repair_block_ranges
from chainmill.plans.reports import REPORTS, add_reports
from chainmill.queries.inputs import Inputs, read_formatted_table
from chainmill.session import get_session, tune_shuffle_partitions
from chainmill.sources.chains import Chain, with_heads
from chainmill.sources.folder import FILES_PER_BATCH, extractor_output
from chainmill.sources.nodes import LiveNodes, Nodes
from chainmill.storage import catalog, views
from chainmill.storage.table import Store
from chainmill.streaming.extracts import stream_chains
from chainmill.streaming.logs import stream_logs
from chainmill.streaming.transactions import stream_sender_summary


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public :mod:`chainmill.queries` functions that take ``spark`` and ``data_dir``."""
    report_funcs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_public = inspect.isfunction(member) and not name.startswith("_")
            if is_public and [*inspect.signature(member).parameters][:2] == [
                "spark",
                "data_dir",
            ]:
                report_funcs[name] = member
    return report_funcs


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _resolve_chains_and_nodes(
    inputs: Inputs, args: argparse.Namespace
) -> tuple[list[Chain], Nodes]:
    """Return the input chains with head blocks, and their nodes (live if ``--nodes`` is set)."""
    nodes = inputs.nodes
    if args.nodes:
        nodes = LiveNodes(
            inputs.spark, read_config(args.nodes).clients, args.concurrency
        )
    return with_heads(inputs.chains, nodes.head), nodes


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new blocks from extract files and bring the derived tables up to date."""
    inputs = Inputs(spark, args.input)
    store = Store(spark, args.store)
    chains, nodes = _resolve_chains_and_nodes(inputs, args)
    labels = inputs.named_labels()
    refresh.refresh_chains(
        store, chains, inputs.extract, nodes.call, labels, args.families
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder that an extractor wrote for one chain and dataset, up to the node's head."""
    config, [dataset] = read_config(args.config), datasets.get_datasets([args.dataset])
    selected_chains = (chain for chain in config.chains if chain.name == args.chain)
    chains = with_heads(selected_chains, LiveNodes(spark, config.clients).head)
    if not (
        end_blocks := {
            chain.name: chain.safe_end for chain in chains if chain.head_block
        }
    ):
        raise SystemExit(
            f"chain {args.chain} is not configured, or its node reports no blocks"
        )
    read_extracts = partial(
        extractor_output, spark, {(args.chain, dataset): args.input}
    )
    [result] = load.load_dataset(
        Store(spark, args.store), dataset, read_extracts, end_blocks
    )
    print(
        f"{result.rows_added} rows from block {result.blocks.start} to before {result.blocks.stop}"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load block ranges of a chain again, and correct the derived tables."""
    inputs = Inputs(spark, args.input)
    store = Store(spark, args.store)
    chains, nodes = _resolve_chains_and_nodes(inputs, args)
    chains = [chain for chain in chains if chain.name == args.chain]
    ranges = {args.chain: [range(first, last + 1) for first, last in args.blocks]}
    labels = inputs.named_labels()
    repair_block_ranges(
        store, chains, ranges, inputs.extract, nodes.call, labels, args.families
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build balances and sender totals from the history in resumable pieces, for --no-raw."""
    inputs = Inputs(spark, args.input)
    store = Store(spark, args.store)
    for spec, source_df, chunker in (
        (catalog.ERC20_BALANCES, inputs.erc20_transfers(), backfill.chunk_by_blocks()),
        (
            catalog.ACTIVE_EOA_SKETCHES,
            inputs.raw_transactions(),
            backfill.chunk_by_rows(),
        ),
    ):
        backfill.backfill(store[spec], source_df, inputs.earlier_ends, chunker)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch new blocks from the configured nodes, load them and refresh the derived tables."""
    config = read_config(args.config)
    store = Store(spark, args.store)
    nodes = LiveNodes(spark, config.clients, args.concurrency)
    while True:
        labels = Inputs(spark, args.labels or args.store).named_labels()
        results = sync.sync(store, config.chains, nodes, labels, args.families)
        for result in results:
            print(
                f"{result.chain.name}: head {result.chain.head_block}, {result.failure or 'answering'}"
            )
        backlog_df = sync.summarise_backlog(
            store, (result.chain for result in results)
        ).filter("waiting > 0")
        for chain, table, count in backlog_df.collect():
            print(f"{chain}: {count} still waiting for {table}")
        if args.every is None:
            return
        time.sleep(args.every)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch one dataset for a block range of a chain into extract files."""
    nodes = LiveNodes(spark, read_config(args.config).clients, args.concurrency)
    [dataset] = datasets.get_datasets([args.dataset])
    extract_block_range(
        nodes, dataset, {args.chain: range(args.start, args.end)}, args.folder
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a store's tables current as files arrive, going on from where batch jobs ended."""
    inputs = Inputs(spark, args.input)
    store = Store(spark, args.store)
    read_stream = partial(inputs.stream, files_per_batch=args.files_per_batch)
    interval = args.interval
    if args.no_raw:
        active_queries = [
            stream_logs(
                read_stream(datasets.LOGS),
                store,
                inputs.wrapped_native,
                interval=interval,
            ),
            stream_sender_summary(read_stream(datasets.TRANSACTIONS), store, interval),
        ]
    else:
        chains, nodes = _resolve_chains_and_nodes(inputs, args)
        sources = read_stream, nodes.call, inputs.named_labels()
        active_queries = [
            stream_chains(store, chains, *sources, args.families, interval=interval)
        ]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the current rows of a stored table."""
    _write_or_show(
        read_formatted_table(
            Store(spark, args.store)[catalog.get_table_spec(args.name)]
        ),
        args.output,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over a store's tables, such as ethereum_raw.logs or, for all chains, raw_logs."""
    store = Store(spark, args.store)
    views.register_views(store)
    views.register_databases(store)
    _write_or_show(format_for_display(spark.sql(args.query)), args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer a store's tables as databases in Spark's catalog, and add reports to them."""
    store = Store(spark, args.store)
    views.register_databases(store)
    labels = Inputs(spark, args.labels or args.store).named_labels()
    add_reports(store, args.reports, args.windows, labels)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Say how far each chain's tables reach. Only the manifests are read."""
    store = Store(spark, args.store)
    for spec in views.list_public_tables(store):
        watermarks = store[spec].next_blocks()
        for chain, entry in store[spec].entries().items():
            progress = (
                f"blocks below {watermarks[chain]}, " if chain in watermarks else ""
            )
            lag = (
                f", behind its source by {len(entry.backlog)}" if entry.backlog else ""
            )
            print(f"{spec.key} of {chain}: {progress}parts: {len(entry.parts)}{lag}")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that compaction and newer snapshots have made obsolete."""
    for path in Store(spark, args.store).superseded():
        print(path)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a ready-made report on an input folder or a store."""
    _write_or_show(reports()[args.name](spark, args.input), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chainmill")
    parser.add_argument(
        "--master", help="the Spark master; by default the configured one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(func: Callable, *positional_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            func.__name__[1:], help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in positional_args:
            subparser.add_argument(name)
        return subparser

    refresh_parser = add_command(_refresh, "input", "store")
    add_command(_load, "config", "chain", "dataset", "input", "store")
    repair_parser = add_command(_repair, "input", "store", "chain")
    repair_parser.add_argument(
        "--blocks",
        nargs=2,
        type=int,
        action="append",
        required=True,
        metavar=("FIRST", "LAST"),
    )
    add_command(_backfill, "input", "store")
    sync_parser = add_command(_sync, "config", "store")
    sync_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep following the nodes"
    )
    extract_parser = add_command(_extract, "config", "chain", "dataset", "folder")
    extract_parser.add_argument(
        "--start", type=int, required=True, help="the first block"
    )
    extract_parser.add_argument(
        "--end", type=int, required=True, help="the first block not wanted"
    )
    stream_parser = add_command(_stream, "input", "store")
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--no-raw", action="store_true", help="keep only events and totals"
    )
    publish_parser = add_command(_publish, "store")
    publish_parser.add_argument("--reports", nargs="+", default=[], choices=[*REPORTS])
    publish_parser.add_argument(
        "--windows", nargs="+", default=[], type=int, metavar="DAYS"
    )
    table_parser = add_command(_table, "store", "name")
    sql_parser = add_command(_sql, "store", "query")
    add_command(_status, "store")
    add_command(_superseded, "store")
    report_parser = add_command(_report, "input")
    report_parser.add_argument("name", choices=sorted(reports()))
    for command in (refresh_parser, repair_parser, stream_parser):
        command.add_argument(
            "--nodes", metavar="CONFIG", help="ask these nodes for heads and calls"
        )
    for command in (sync_parser, publish_parser):
        command.add_argument(
            "--labels", help="folder of the label tables; by default the store"
        )
    for command in (refresh_parser, repair_parser, stream_parser, sync_parser):
        command.add_argument("--families", nargs="+", choices=[*refresh.TABLE_FAMILIES])
    for command in (
        refresh_parser,
        repair_parser,
        stream_parser,
        sync_parser,
        extract_parser,
    ):
        command.add_argument("--concurrency", type=int, default=LiveNodes.concurrency)
    for command in (table_parser, sql_parser, report_parser):
        command.add_argument("--output", help="write Parquet to this new folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or get_session(args.master)
    if "input" in args:
        tune_shuffle_partitions(spark, Files(spark, args.input).size(args.input))
    try:
        args.run(spark, args)
    finally:
        scratch.release(spark)
