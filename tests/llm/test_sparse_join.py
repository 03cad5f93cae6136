"""Tests that the sparse join matches a regular join regardless of bitmap saturation."""

import pytest

from chainmill.llm import sparse_join
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(sparse_join, "MAX_PAGES", 2)
    left_df = spark.range(-500, 9000).selectExpr(
        "nullif(id DIV 2, 7) AS id", "string(id) AS text"
    )
    right_df = spark.range(-99, 10**5, 3).selectExpr(
        "nullif(id DIV 6 * 6, 6) AS id", "id AS hit"
    )
    expected = left_df.join(right_df, "id", how).collect()
    assert_rows_equal(sparse_join.sparse_join(left_df, right_df, ["id"], how), expected)
