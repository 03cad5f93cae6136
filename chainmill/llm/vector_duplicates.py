"""Find near-duplicate embeddings with a forest of random-projection trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the hyperplane spill
into both children. Vectors in the same leaf are compared exactly. Hyperplanes are derived from a
seed, so nothing is fitted or stored and any task can compute any vector's leaves independently.
This also allows counting a pair only in its first shared leaf, without materializing pairs.

Hyperplanes cannot split a dense cluster of near-duplicates, so it shows up as an oversized leaf.
Vectors within half the threshold angle of that leaf's centroid form a core, and by the triangle
inequality they are all linked. Core members are counted and compared only with vectors outside the
core, which takes linear time.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.llm import arrays
from chainmill.llm.components import connected_components, build_star_edges
from chainmill.llm.jobs import Batches, map_batches, save
from chainmill.llm.tiles import Sets, compare_in_tiles, compute_overlap_matrix
from chainmill.operators.skew import lookup_join

# Size of the hyperplane pool shared by all nodes, so one matrix product serves every tree.
NUM_HYPERPLANES = 1024
# Trees are searched in passes that each shuffle about this many copies of the vectors.
COPIES_PER_PASS = 4
# At most this many of the largest leaves get a core. Vectors outside a core are compared pairwise.
MAX_CORES = 256

_PATH_BITS = 44
_VECTORS_PER_PRODUCT = 2048
_NO_CORE = -1
_ROUNDING_MARGIN = 1e-9
_MATCH_SCHEMA = "node long, tag long, n_links long, parent long"


@functools.lru_cache(maxsize=4)
def _generate_hyperplanes(seed: int, dimension: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal(
        (dimension, NUM_HYPERPLANES)
    )


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a random split fully separates unit vectors with this cosine."""
    if cosine >= 1:
        return 0.0
    normal, step = NormalDist(), 0.002
    residual = NormalDist(sigma=math.sqrt(1 - cosine**2))
    midpoints = np.arange(spill + step / 2, 8, step)
    return (
        2
        * step
        * sum(normal.pdf(x) * residual.cdf(-spill - cosine * x) for x in midpoints)
    )


@dataclass(frozen=True)
class SpillForest:
    """A forest of ``trees`` spill trees, each ``depth`` splits deep.

    Projections within ``spill`` standard deviations of 0 go to both children.
    """

    trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        cosine: float,
        leaf_size: int,
        spill: float,
        miss_rate: float,
        seed: int,
    ) -> SpillForest:
        """Choose the depth for ``n_vectors`` and the tree count for ``miss_rate`` at ``cosine``."""
        child_fraction = NormalDist().cdf(spill)
        depth = max(
            1, math.ceil(math.log(leaf_size / max(n_vectors, 1), child_fraction))
        )
        if depth > _PATH_BITS:
            raise ValueError(
                "the trees would be too deep; lower spill or raise leaf_size"
            )
        tree_miss_rate = 1 - (1 - _separation_probability(cosine, spill)) ** depth
        return cls(
            math.ceil(math.log(miss_rate, max(tree_miss_rate, miss_rate))),
            depth,
            spill,
            seed,
        )

    def passes(self) -> list[range]:
        copies_per_tree = (2 * NormalDist().cdf(self.spill)) ** self.depth
        step = max(1, round(COPIES_PER_PASS / copies_per_tree))
        return [
            range(self.trees)[start : start + step]
            for start in range(0, self.trees, step)
        ]

    def leaves(self, unit_vectors: np.ndarray, trees: range) -> Sets:
        """Return the vectors' (row, leaf) pairs. A leaf id packs the tree index, then the path."""
        projections = unit_vectors @ _generate_hyperplanes(
            self.seed, unit_vectors.shape[1]
        )
        rows = np.tile(np.arange(len(unit_vectors)), len(trees))
        nodes = np.repeat(np.array(trees, np.int64) << _PATH_BITS, len(unit_vectors))
        for level in range(self.depth):
            margins = projections[
                rows,
                arrays.hash_to_bucket(
                    arrays.mix64(nodes | 1 << level), NUM_HYPERPLANES
                ),
            ]
            left = margins <= self.spill
            right = margins > -self.spill
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([nodes[left], nodes[right] | 1 << level])
        return rows, nodes


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors).cast(pa.float64())).reshape(
        -1, dimension
    )
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _iter_vector_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded chunks of rows with the same dimension, along with their unit vectors."""
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]).to_pylist():
            dimension_batch = batch.filter(pc.equal(batch["dimension"], dimension))
            for start in range(0, len(dimension_batch), _VECTORS_PER_PRODUCT):
                chunk = dimension_batch.slice(start, _VECTORS_PER_PRODUCT)
                yield chunk, _normalize_vectors(chunk["vector"], dimension)


def _assign_leaves(
    distinct_vectors: DataFrame, forest: SpillForest, trees: range, columns: list[str]
) -> DataFrame:
    """Return one row with the given columns for each vector and ``leaf`` it reaches in ``trees``."""

    def route_to_leaves(batches: Batches) -> Batches:
        for chunk, unit_vectors in _iter_vector_chunks(batches):
            rows, leaves = forest.leaves(unit_vectors, trees)
            yield chunk.select(columns).take(rows).append_column(
                "leaf", pa.array(leaves)
            )

    return map_batches(
        distinct_vectors,
        route_to_leaves,
        f"{distinct_vectors.select(columns).schema.toDDL()}, leaf long",
    )


def _find_centroids(
    distinct_vectors: DataFrame, forest: SpillForest, block_size: int
) -> list[np.ndarray]:
    """Return the normalized centroids of the first tree's oversized leaves, largest leaf first."""
    oversized_leaves = (
        _assign_leaves(distinct_vectors, forest, range(1), ["dimension"])
        .groupBy("leaf", "dimension")
        .count()
        .filter(F.col("count") > block_size)
        .orderBy(F.desc("count"), "leaf", "dimension")
        .take(MAX_CORES)
    )
    leaf_ranks = {
        (row.leaf, row.dimension): rank for rank, row in enumerate(oversized_leaves)
    }
    if not leaf_ranks:
        return []

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = {}
        for _, unit_vectors in _iter_vector_chunks(batches):
            rows, leaves = forest.leaves(unit_vectors, range(1))
            for leaf in np.unique(leaves).tolist():
                if (rank := leaf_ranks.get((leaf, unit_vectors.shape[1]))) is not None:
                    totals[rank] = totals.get(rank, 0) + unit_vectors[
                        rows[leaves == leaf]
                    ].sum(axis=0)
        for rank, total in totals.items():
            axes = np.arange(len(total))
            yield pa.record_batch(
                {"number": np.full_like(axes, rank), "axis": axes, "x": total}
            )

    sums = (
        map_batches(
            distinct_vectors, compute_partial_sums, "number long, axis long, x double"
        )
        .groupBy("number", "axis")
        .agg(F.sum("x").alias("x"))
        .toArrow()
        .sort_by([("number", "ascending"), ("axis", "ascending")])
    )
    totals = np.split(
        sums["x"].to_numpy(), np.flatnonzero(sums["axis"].to_numpy() == 0)[1:]
    )
    return [total / norm for total in totals if (norm := np.linalg.norm(total)) >= 1]


def _assign_cores(
    distinct_vectors: DataFrame, centroids: list[np.ndarray], cosine: float
) -> DataFrame:
    """Add a ``core`` column: the index of the first centroid within half the threshold angle."""
    core_threshold = math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN

    def add_core_column(batches: Batches) -> Batches:
        for chunk, unit_vectors in _iter_vector_chunks(batches):
            core_ids = [
                i
                for i, centroid in enumerate(centroids)
                if len(centroid) == unit_vectors.shape[1]
            ]
            centroid_matrix = np.reshape(
                [centroids[i] for i in core_ids], (-1, unit_vectors.shape[1])
            )
            in_core = np.column_stack(
                [
                    unit_vectors @ centroid_matrix.T >= core_threshold,
                    np.ones(len(unit_vectors), bool),
                ]
            )
            cores = np.array([*core_ids, _NO_CORE], np.int32)[in_core.argmax(axis=1)]
            yield chunk.append_column("core", pa.array(cores))

    return map_batches(
        distinct_vectors,
        add_core_column,
        f"{distinct_vectors.schema.toDDL()}, core int",
    )


def _link_core_members(distinct_vectors: DataFrame) -> DataFrame:
    """Link all members of each core, deriving link counts from its size without comparing pairs."""
    members = distinct_vectors.filter(F.col("core") != _NO_CORE).select(
        "core", "node", "tag", "copies"
    )
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("node").alias("parent")
    )
    return lookup_join(members, cores, ["core"], "inner").selectExpr(
        "node", "tag", "size - copies AS n_links", "parent"
    )


def _compare_blocks(
    left: pa.Table, right: pa.Table, forest: SpillForest, cosine: float
) -> pa.Table:
    """Return each vector's link count and component parent for the links first seen in this leaf."""
    non_empty = left if len(left) else right
    leaf = non_empty["leaf"][0].as_py()
    dimension = non_empty["dimension"][0].as_py()
    left_vectors, right_vectors = (
        _normalize_vectors(side["vector"], dimension) for side in (left, right)
    )
    left_cores = left["core"].to_numpy()[:, None]
    right_cores = right["core"].to_numpy()
    linked = (left_vectors @ right_vectors.T >= cosine) & (
        (left_cores != right_cores) | (left_cores == _NO_CORE)
    )
    if left is right:
        linked = np.triu(linked, 1)
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    left, right, linked = (
        left.take(rows),
        right.take(columns),
        linked[np.ix_(rows, columns)],
    )

    def get_earlier_leaves(unit_vectors: np.ndarray) -> Sets:
        vector_indices, leaves = forest.leaves(
            unit_vectors, range((leaf >> _PATH_BITS) + 1)
        )
        return vector_indices[leaves < leaf], leaves[leaves < leaf]

    earlier_overlaps = compute_overlap_matrix(
        get_earlier_leaves(left_vectors[rows]),
        get_earlier_leaves(right_vectors[columns]),
        linked.shape,
    )
    linked &= earlier_overlaps == 0
    rows, columns = np.nonzero(linked)
    star_edges = build_star_edges(
        left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]
    )
    endpoints = pa.concat_tables([left, right]).select(["node", "tag"])
    n_links = np.concatenate(
        [linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ linked]
    )
    parents = star_edges["parent"].take(
        pc.index_in(endpoints["node"], star_edges["node"])
    )
    matches = endpoints.append_column("n_links", pa.array(n_links)).append_column(
        "parent", parents
    )
    return matches.filter(n_links > 0)


def _assign_blocks(
    distinct_vectors: DataFrame, forest: SpillForest, trees: range, block_size: int
) -> DataFrame:
    """Partition the vectors of each leaf into blocks.

    The largest core of an oversized leaf gets the last blocks, as it needs no internal comparisons.
    """
    leaf_keys = ["leaf", "dimension"]
    oversized_leaves = (
        _assign_leaves(distinct_vectors, forest, trees, ["dimension", "core"])
        .groupBy(*leaf_keys, "core")
        .agg(F.count("*").alias("size"))
        .groupBy(leaf_keys)
        .agg(
            F.expr(
                f"max(struct(size, core)) FILTER (WHERE core != {_NO_CORE}) AS main"
            ),
            F.sum("size").alias("total"),
        )
        .filter(F.col("total") > block_size)
        .selectExpr(
            *leaf_keys,
            "main.core AS main",
            f"ceil((total - coalesce(main.size, 0)) / {block_size}) AS n_open",
            f"ceil(main.size / {block_size}) AS n_main",
        )
    )
    leaf_members = _assign_leaves(
        distinct_vectors, forest, trees, distinct_vectors.columns
    )
    return (
        lookup_join(leaf_members, save(oversized_leaves).rows, leaf_keys)
        .fillna({"n_open": 1, "n_main": 0})
        .filter("n_open > 0")
        .selectExpr(
            *leaf_members.columns,
            "n_open",
            "n_open + n_main AS n_blocks",
            "IF(core <=> main, n_open + pmod(tag, n_main), pmod(tag, n_open)) AS block",
        )
    )


def _search_trees(
    distinct_vectors: DataFrame,
    forest: SpillForest,
    trees: range,
    cosine: float,
    block_size: int,
) -> DataFrame:
    block_members = _assign_blocks(distinct_vectors, forest, trees, block_size)
    compare = functools.partial(_compare_blocks, forest=forest, cosine=cosine)
    return compare_in_tiles(
        block_members, ["leaf", "dimension"], compare, _MATCH_SCHEMA
    )


def cluster_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    *,
    leaf_size: int = 1024,
    spill: float = 0.1,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``, with
    no false positives. A pair exactly at the threshold is missed with a probability of about
    ``miss_rate`` regardless of input size. Closer pairs are missed far less often, and identical
    vectors never are. ``leaf_size`` is an average; in an oversized leaf, pairs not covered by a
    core are compared exhaustively in tiles. ``component_id`` is the smallest id in the connected
    component, and that vector is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with a null id have no links either and
    are kept with a null ``component_id``. Duplicate rows count as separate vectors. Other columns
    are ignored, and empty input returns no rows.
    """
    if not (0 < cosine <= 1 and 0 < miss_rate < 1 and spill >= 0 and leaf_size > 0):
        raise ValueError(
            "cosine and miss_rate must lie between 0 and 1, the sizes above 0"
        )
    is_valid_sql = (
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .withColumn("tag", F.expr(f"IF({is_valid_sql}, xxhash64(vector), NULL)"))
        .withColumn("second_tag", F.expr("xxhash64(size(vector), vector)"))
    )
    grouped = save(
        rows.filter("tag IS NOT NULL")
        .groupBy("tag", "second_tag", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dimension", F.size("vector"))
    )
    forest = SpillForest.sized_for(
        grouped.rows.count(), cosine, leaf_size, spill, miss_rate, seed
    )
    block_size = leaf_size * 3 // 2
    distinct_vectors = grouped.rows.withColumn("core", F.lit(_NO_CORE))
    if centroids := _find_centroids(grouped.rows, forest, block_size):
        distinct_vectors = save(_assign_cores(grouped.rows, centroids, cosine)).rows
        grouped.discard()

    search_vectors = distinct_vectors.drop("second_tag")
    matches = _link_core_members(distinct_vectors)
    for trees in forest.passes():
        pass_matches = save(
            _search_trees(search_vectors, forest, trees, cosine, block_size)
        )
        matches = matches.unionByName(pass_matches.rows)
    link_counts = matches.groupBy("node", "tag").agg(F.sum("n_links").alias("n_others"))
    cluster_assignments = (
        distinct_vectors.drop("vector")
        .join(link_counts, ["node", "tag"], "left")
        .join(connected_components(matches.select("node", "parent")), "node", "left")
    )
    component_id = F.coalesce("parent", "node", "id")
    return lookup_join(
        rows.drop("vector"), cluster_assignments, ["tag", "second_tag"]
    ).select(
        F.col("id").alias(id_col),
        F.expr("coalesce(copies - 1, 0) + coalesce(n_others, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
