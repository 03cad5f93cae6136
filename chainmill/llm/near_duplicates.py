"""Near-duplicate document detection using similarity sketches of word shingles and LSH.

1. Sketch each document (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
   Identical shingle sets share one representative, so exact duplicates add no further cost.
2. Split the sketches into bands. Documents that match in a band share an LSH bucket.
3. Compare each bucket member with the pivot (the member with the lowest id) on their full shingle
   sets. This resolves most buckets in a linear number of comparisons.
4. If a bucket still spans multiple components, compare its members pairwise in tiles. Members are
   shuffled as diffs against the pivot, which are lossless and small for near-duplicates.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmill.llm import arrays
from chainmill.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from chainmill.llm.jobs import Batches, map_batches, save, text_or_empty
from chainmill.llm.sparse_join import sparse_join
from chainmill.llm.tiles import Sets, compare_in_tiles, compute_overlap_matrix
from chainmill.operators.skew import lookup_join

# Target size of a tile's block, in shingles. Each member adds a fixed overhead of 1,024.
BLOCK_WEIGHT = 2**20
MEMBER_WEIGHT = 2**10

_EMPTY_BIN = np.uint64(2**64 - 1)
_PLACEMENTS_PER_STEP = 2**15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. The number of bands, each with ``band_rows`` coordinates, is chosen so
    that a pair exactly at the threshold is missed with a probability of about ``miss_rate``. More
    similar pairs are missed far less often. Increasing ``band_rows`` reduces collisions between
    documents that only share boilerplate, but requires more bands.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie in 1 .. 100, and miss_rate between 0 and 1"
            )
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate, 1 - collision_prob))
        )

    def holds(self, total_size, diff_size):
        """Check the Jaccard threshold from two sets' total size and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = arrays.WordBatch(pc.ascii_lower(texts))
    # Zero-pad each text so windows never cross into the next one and short texts fill a window.
    pad_offsets = (shingle_words - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(words.bounds[-1] + pad_offsets[-1], np.uint64)
    padded[np.arange(words.bounds[-1]) + np.repeat(pad_offsets[:-1], words.counts)] = (
        words.hashes()
    )
    windows = arrays.hash_windows(padded, shingle_words).view(np.int64)

    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = (words.bounds + pad_offsets)[:-1]
    shingles = np.concatenate(
        [np.sort(windows[i : i + n]) for i, n in zip(starts, counts)]
    )
    offsets = arrays.counts_to_offsets(counts)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Build a sketch of ``size`` coordinates per set. Their match rate estimates Jaccard similarity.

    Each round assigns every element to a bin using a new hash. A bin keeps the minimum value from
    the first round that hits it, and a set is complete once all its bins are filled. From round
    ``size`` on, bins are filled sequentially, so even a singleton needs at most ``2 * size`` rounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    counts = np.diff(offsets)
    active_sets = np.flatnonzero(counts)
    elements = shingles.view(np.uint64)
    start_round = 0
    while len(elements):
        # Later rounds cannot change a filled bin, so batch rounds when few elements remain.
        end_round = min(
            start_round + max(1, _PLACEMENTS_PER_STEP // len(elements)), 2 * size
        )
        rounds = np.arange(start_round, end_round)[:, None]
        hashes = arrays.mix64(elements ^ arrays.mix64(rounds))
        bins = np.where(
            rounds < size, arrays.hash_to_bucket(hashes, size), rounds - size
        )
        bins += np.repeat(active_sets * size, counts[active_sets])
        values = (rounds.astype(np.uint64) << 32) | (hashes & 0xFFFFFFFF)
        np.minimum.at(sketches.reshape(-1), bins.ravel(), values.ravel())

        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bin, counts[active_sets])]
        active_sets = active_sets[has_empty_bin]
        start_round = end_round
    return sketches


def _compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    lanes = [shingles.view(np.uint64), arrays.mix64(shingles)]
    totals = [np.diff(np.cumsum(np.insert(lane, 0, 0))[offsets]) for lane in lanes]
    return arrays.to_binary_array(np.stack(totals, axis=1), np.arange(len(offsets)))


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set ``digest`` and LSH ``buckets``."""
    bands = similarity.bands
    rows = similarity.band_rows

    def sketch_batches(batches: Batches) -> Batches:
        position_salts = arrays.mix64(np.arange(bands * rows))
        for chunk in arrays.iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            sketches = build_similarity_sketches(shingles, offsets, bands * rows)
            buckets = (
                arrays.mix64(sketches ^ position_salts)
                .view(np.int64)
                .reshape(-1, rows)
                .sum(axis=1)
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_shingles": np.diff(offsets),
                    "digest": _compute_set_digests(shingles, offsets),
                    "buckets": arrays.to_list_array(
                        buckets, bands * np.arange(len(chunk) + 1)
                    ),
                }
            )

    schema = "id long, n_shingles long, digest binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members (bucket, node, pivot) of every bucket with more than one member."""
    members = representatives.selectExpr("node", "explode(buckets) AS bucket")
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return lookup_join(members, pivots, ["bucket"], "inner")


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = arrays.to_list_array(
                *build_shingle_sets(chunk["text"], shingle_words)
            )
            yield pa.record_batch({"node": chunk["id"], "shingles": shingle_sets})

    return map_batches(texts, shingle_batches, "node long, shingles array<long>")


def _diff_against_pivots(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Compute the added (``extra``) and missing (``lacks``) shingles per (node, pivot) pair.

    Diffs are comparable if they share a ``frame``, the hash of the pivot's shingle set.
    """
    pairs = (
        members.filter("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(shingle_sets, "node")
    )
    pivot_sets = shingle_sets.selectExpr(
        "node AS pivot", "shingles AS base", "xxhash64(shingles) AS frame"
    )
    return lookup_join(pairs, pivot_sets, ["pivot"], "inner").selectExpr(
        "node",
        "pivot",
        "frame",
        "bigint(size(shingles)) AS size",
        "bigint(size(base)) AS pivot_size",
        "array_except(shingles, base) AS extra",
        "array_except(base, shingles) AS lacks",
    )


def _prune_unlinkable_members(
    diffs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any other member of their pivot's buckets.

    Shingles unique to a member put an upper bound on its similarity: its best possible match has
    all its other shingles and is as small as a member can be. This prunes heavily edited copies and
    documents that only share a common passage, in linear time.
    """
    unique_counts = (
        diffs.selectExpr("frame", "node", "explode(extra) AS shingle")
        .groupBy("frame", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("frame", "node")
        .agg(F.count("*").alias("own"))
    )
    size = F.col("size")
    max_overlap = F.expr("size - coalesce(own, 0)")

    def can_match(other_size: Column) -> Column:
        return similarity.holds(size + other_size, size + other_size - 2 * max_overlap)

    candidates = diffs.join(unique_counts, ["frame", "node"], "left").filter(
        can_match(max_overlap)
    )
    min_sizes = candidates.groupBy("frame").agg(F.min("size").alias("smallest"))
    with_min_size = lookup_join(candidates, min_sizes, ["frame"], "inner")
    return with_min_size.filter(can_match(F.greatest("smallest", max_overlap)))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket that spans multiple components into blocks sized by ``weight``.

    The component with the highest weight gets the last blocks, as it needs no internal comparisons.
    If few other members are replicated to those blocks, they are made smaller to balance the load.
    """
    main_block_weight = (
        f"least(greatest(total - main.weight, {BLOCK_WEIGHT // 16}), {BLOCK_WEIGHT})"
    )
    block_counts = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(weight, component)) AS main"),
            F.sum("weight").alias("total"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil((total - main.weight) / {BLOCK_WEIGHT}) AS n_open",
            f"ceil(main.weight / {main_block_weight}) AS n_main",
        )
    )
    return lookup_join(members, block_counts, ["bucket"], "inner").selectExpr(
        "bucket",
        "node",
        "pivot",
        "n_open",
        "n_open + n_main AS n_blocks",
        "IF(component = main, n_open + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_open))"
        " AS block",
    )


def _compare_blocks(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Find edges between two blocks' components. Pivot diffs preserve the symmetric difference."""

    def get_diff_sizes(block: pa.Table) -> np.ndarray:
        return pc.list_value_length(block["difference"]).to_numpy()

    def flatten_diffs(block: pa.Table) -> Sets:
        return (
            arrays.counts_to_group_ids(get_diff_sizes(block)),
            pc.list_flatten(block["difference"]).to_numpy(),
        )

    left_diffs = flatten_diffs(left)
    right_diffs = left_diffs if left is right else flatten_diffs(right)
    overlap = compute_overlap_matrix(left_diffs, right_diffs, (len(left), len(right)))
    is_match = similarity.holds(
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()),
        np.add.outer(get_diff_sizes(left), get_diff_sizes(right)) - 2 * overlap,
    )
    left_components = left["component"].to_numpy()
    right_components = right["component"].to_numpy()
    rows, columns = np.nonzero(
        is_match & np.not_equal.outer(left_components, right_components)
    )
    return pa.table(build_star_edges(left_components[rows], right_components[columns]))


def _find_remaining_edges(
    members: DataFrame,
    diffs: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between ``components`` by comparing the non-pivot members of each bucket."""
    candidates = save(
        _prune_unlinkable_members(diffs, similarity)
        .join(components, "node", "left")
        .selectExpr(
            "node",
            "pivot",
            "frame",
            "size",
            "coalesce(parent, node) AS component",
            "concat(extra, lacks) AS difference",
            f"size(extra) + size(lacks) + {MEMBER_WEIGHT} AS weight",
        )
    )
    join_keys = ["node", "pivot"]
    candidate_members = members.filter("n_members > 2").join(candidates.rows, join_keys)
    blocks = (
        _assign_blocks(candidate_members)
        .join(candidates.rows, join_keys)
        .drop(*join_keys, "weight")
    )
    compare = functools.partial(_compare_blocks, similarity=similarity)
    edges = save(compare_in_tiles(blocks, ["bucket", "frame"], compare, EDGE_SCHEMA))
    candidates.discard()
    return edges.rows


def _find_components(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map representatives to the lowest node id in their connected component."""
    members = save(_find_candidate_buckets(representatives))
    candidate_ids = members.rows.selectExpr("node AS id").distinct()
    candidate_texts = sparse_join(texts, candidate_ids, ["id"], "left_semi")
    shingle_sets = save(_shingle_documents(candidate_texts, similarity.shingle_words))
    diffs = save(_diff_against_pivots(members.rows, shingle_sets.rows))
    shingle_sets.discard()

    matches_pivot = similarity.holds(
        F.expr("size + pivot_size"), F.expr("size(extra) + size(lacks)")
    )
    components = connected_components(
        diffs.rows.filter(matches_pivot).selectExpr("node", "pivot AS parent")
    )
    new_edges = _find_remaining_edges(members.rows, diffs.rows, components, similarity)
    members.discard()
    diffs.discard()
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle yields a
    single shingle of all its words. Shingles are compared by 64-bit hash. ``component_id`` is the
    lowest id in the connected component, and that document is the one kept.

    Null or blank texts have no shingles and never match. Rows with a null id never match either,
    and are kept with a null component. Rows with the same id are treated as one document but are
    all returned, so a document is never dropped as a duplicate of itself.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    sketched = save(_compute_lsh_buckets(texts, similarity)).rows
    valid_docs = sketched.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = valid_docs.groupBy("digest", "buckets").agg(
        F.min("id").alias("node")
    )
    clusters = (
        valid_docs.groupBy("digest")
        .agg(F.min("id").alias("node"))
        .join(_find_components(texts, representatives, similarity), "node", "left")
        .selectExpr("digest", "coalesce(parent, node) AS lowest")
    )
    component_id = F.expr("IF(id IS NOT NULL, coalesce(lowest, id), NULL)")
    return lookup_join(sketched.drop("buckets"), clusters, ["digest"]).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`cluster_near_duplicates`, with all their columns."""
    clusters = cluster_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    keep_flags = clusters.groupBy(F.col(id_col).alias("id")).agg(
        F.expr("any(kept) AS kept")
    )
    duplicate_ids = save(keep_flags.filter("NOT kept").select("id")).rows
    keyed_docs = docs.select(
        F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    )
    return sparse_join(keyed_docs, duplicate_ids, ["id"], "left_anti").select("row.*")
