"""Find tokens with similar audiences (recipient sets), as in spam and airdrop campaigns.

A self-join on address would be quadratic, and highly active wallets receive every token. Instead:

1. Deduplicate identical audiences, keeping one representative token for each.
2. Generate candidate pairs by prefix filtering: tokens must share one of their rarest addresses.
   This has no false negatives (Xiao et al., "Efficient similarity joins for near duplicate
   detection", 2008).
3. Verify each candidate pair by computing its exact similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions.abi import ZERO_ADDRESS
from chainmill.operators.skew import lookup_join
from chainmill.scratch import materialize

MIN_AUDIENCE = 10
MIN_SIMILARITY = 0.5

# Addresses are ranked in frequency classes, four per doubling of their token count. Each class is
# split into this many hash buckets. This bounds a token's histogram regardless of audience size.
SLICES_PER_CLASS = 64

_SIDES = ("small", "large")
_TOKEN_KEY = ["chain", "contract"]


def _get_audience_members(transfers: DataFrame) -> DataFrame:
    return materialize(
        transfers.filter(f"to_address != {ZERO_ADDRESS}")
        .selectExpr(*_TOKEN_KEY, "to_address AS address")
        .distinct()
    )


def _build_audience_profiles(members: DataFrame, min_audience: int) -> DataFrame:
    """Compute each token's audience ``size`` and ``model``, the lowest contract with that audience."""
    digests = (
        f"sum(CAST(xxhash64({seed}, address) AS DECIMAL(28, 0)))" for seed in (-1, -2)
    )
    tokens = materialize(
        members.groupBy(_TOKEN_KEY)
        .agg(
            F.expr("count(*) AS size"), F.expr(f"array({', '.join(digests)}) AS digest")
        )
        .filter(f"size >= {min_audience}")
    )
    audience_key = ["chain", "size", "digest"]
    representatives = tokens.groupBy(*audience_key).agg(
        F.expr("min(contract) AS model")
    )
    return lookup_join(tokens, representatives, audience_key).drop("digest")


def _select_prefix_members(members: DataFrame, min_similarity: float) -> DataFrame:
    """Select each token's prefix: the members that any similar token must overlap with.

    If a token must share ``n`` addresses, at least one is outside its ``n - 1`` most frequent.
    Matching an audience at least as large requires more overlap, so the shorter prefix flagged
    ``rarest`` suffices. Cutoffs come from a histogram, so no task has to sort a whole audience.
    """
    frequency_class_expr = f"""floor(4 * log2(count(*))) * {SLICES_PER_CLASS}
        + pmod(xxhash64(address), {SLICES_PER_CLASS}) AS class"""
    address_classes = members.groupBy("chain", "address").agg(
        F.expr(frequency_class_expr)
    )
    ranked = materialize(lookup_join(members, address_classes, ["chain", "address"]))

    def build_cutoff_expr(min_overlap_ratio: float) -> str:
        return f"max(IF(as_common >= size * {min_overlap_ratio}D - 1e-3, class, NULL))"

    frequency_desc_window = "PARTITION BY contract, chain ORDER BY class DESC"
    cutoffs = (
        ranked.groupBy(*_TOKEN_KEY, "size", "class")
        .count()
        .selectExpr("*", f"sum(count) OVER ({frequency_desc_window}) AS as_common")
        .groupBy(_TOKEN_KEY)
        .agg(
            F.expr(f"{build_cutoff_expr(min_similarity)} AS rare"),
            F.expr(
                f"{build_cutoff_expr(2 * min_similarity / (1 + min_similarity))} AS rarer"
            ),
        )
    )
    # The lowest classes hold addresses with only one token, which cannot produce a pair.
    shared_members = ranked.filter(f"class >= {SLICES_PER_CLASS}")
    prefix_members = lookup_join(shared_members, cutoffs, _TOKEN_KEY, "inner").filter(
        "class <= rare"
    )
    return prefix_members.selectExpr(*members.columns, "class <= rarer AS rarest")


def _find_candidate_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return token pairs that pass the prefix and size filters, with the smaller audience first."""
    prefix_members = materialize(_select_prefix_members(members, min_similarity))
    small, large = (
        tokens.selectExpr(
            "chain", "address", f"contract AS {side}", f"size AS {side}_size"
        )
        for side, tokens in zip(
            _SIDES, (prefix_members.filter("rarest"), prefix_members)
        )
    )
    return (
        lookup_join(small, large, ["chain", "address"], "inner")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(f"small_size >= large_size * {min_similarity}")
        .drop("address")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute each pair's exact Jaccard similarity and keep those meeting ``min_similarity``."""
    small_members = members.selectExpr("chain", "contract AS small", "address")
    large_members = members.selectExpr("chain", "contract AS large", "address")
    return (
        lookup_join(small_members, candidates, ["chain", "small"], "inner")
        .join(large_members, ["address", "large", "chain"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.expr("count(*) AS shared_count"))
        .selectExpr(
            "chain",
            "small",
            "large",
            "shared_count",
            "shared_count / (small_size + large_size - shared_count) AS similarity",
        )
        .filter(f"similarity >= {min_similarity}")
    )


def audience_groups(
    transfers: DataFrame, min_audience: int = MIN_AUDIENCE
) -> DataFrame:
    """Map each token to its representative: the lowest contract address with identical recipients."""
    return _build_audience_profiles(
        _get_audience_members(transfers), min_audience
    ).selectExpr(*_TOKEN_KEY, "size AS audience_size", "model AS representative")


def similar_audiences(
    transfers: DataFrame,
    min_audience: int = MIN_AUDIENCE,
    min_similarity: float = MIN_SIMILARITY,
    representatives_only: bool = False,
) -> DataFrame:
    """Return all token pairs with similar recipients, along with their exact Jaccard similarity.

    A group of k tokens with identical audiences produces O(k^2) pairs. ``representatives_only``
    avoids this by pairing only the representatives from :func:`audience_groups`.
    """
    members = _get_audience_members(transfers)
    tokens = materialize(_build_audience_profiles(members, min_audience))
    representatives = tokens.filter("contract = model").drop("model")
    candidates = _find_candidate_pairs(
        lookup_join(members, representatives, _TOKEN_KEY, "inner"), min_similarity
    )
    self_pairs = representatives.selectExpr(
        "chain",
        "contract AS small",
        "contract AS large",
        "size AS shared_count",
        "1D AS similarity",
    )
    pairs = _verify_candidate_pairs(
        materialize(candidates), members, min_similarity
    ).unionByName(self_pairs)
    output_tokens = (
        tokens.filter("contract = model") if representatives_only else tokens
    )
    for side in _SIDES:
        group_tokens = output_tokens.selectExpr(
            "chain", f"model AS {side}", f"contract AS {side}_token"
        )
        pairs = lookup_join(pairs, group_tokens, ["chain", side], "inner")
    return pairs.filter("small != large OR small_token < large_token").selectExpr(
        "chain",
        "least(small_token, large_token) AS contract_a",
        "greatest(small_token, large_token) AS contract_b",
        "shared_count",
        "similarity",
    )
