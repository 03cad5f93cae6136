"""Brute-force reference implementations of the corpus operators, written from their definitions."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def shingles(text, length=5):
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return {tuple(tokens[start : start + length]) for start in starts}


def cluster_near_duplicates(texts_by_id, threshold_percent):
    """Cluster texts by exact Jaccard similarity, returning (id, n_shingles, component, kept)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), count in overlaps.items()
        if 100 * count
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
    ]
    components = connected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in shingle_sets
    )


def cluster_vector_duplicates(vectors_by_id, cosine):
    """Cluster vectors by cosine similarity, returning (id, n_links, component, kept).

    All vectors must be valid and have the same dimension.
    """
    ids = list(vectors_by_id)
    matrix = np.array(list(vectors_by_id.values()), np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= cosine
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (i, int(n), components[i], components[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


def remove_repeated_spans(texts_by_id, window):
    """Remove previously seen word spans, returning (id, n_words, n_removed, remaining words)."""
    seen, results = set(), []
    for doc_id in sorted(texts_by_id):
        doc_words, removed_positions = words(texts_by_id[doc_id]), set()
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(doc_words), len(removed_positions), remaining_words)
        )
    return results


def winnow(hashes, window):
    """Return the (hash, position) of each window's rightmost minimum."""
    selected = set()
    for start in range(max(len(hashes) - window + 1, bool(hashes))):
        positions = range(start, min(start + window, len(hashes)))
        selected.add(min(positions, key=lambda position: (hashes[position], -position)))
    return [(hashes[position], position) for position in sorted(selected)]


def best_fit_offsets(lengths, capacity, max_open_bins):
    """Return each item's offset in its bin under best-fit packing, using a linear search."""
    free_spaces, offsets = [], []
    for length in lengths:
        available = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if available < capacity:
            free_spaces.remove(available)
        offsets.append(capacity - available)
        if available > length:
            free_spaces.append(available - length)
        if len(free_spaces) > max_open_bins:
            free_spaces.remove(min(free_spaces))
    return offsets
