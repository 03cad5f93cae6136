"""User-defined address labels and the entities that own the addresses.

Both tables are maintained manually, so an address may have several labels and an entity may have
several names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.operators.skew import lookup_join


def named_labels(labels: DataFrame, entities: DataFrame) -> DataFrame:
    """Join each label to every name of its entity, returning address, label, entity_id and entity.

    Joining these tables first avoids shuffling unlabelled addresses on a null entity ID.
    """
    return lookup_join(labels, entities, ["entity_id"]).selectExpr(
        "address", "label", "entity_id", "entity_name AS entity"
    )


def label_addresses(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the output of :func:`named_labels` on ``address``, producing a row per match."""
    return lookup_join(df, labels, ["address"])


def compute_address_activity(transactions: DataFrame) -> DataFrame:
    """Count the transactions sent and received by each address."""
    return (
        transactions.selectExpr(
            "chain",
            "stack(2, from_address, true, to_address, false) AS (address, is_sender)",
        )
        .filter("address IS NOT NULL")
        .groupBy("chain", "address")
        .agg(
            F.expr("count_if(is_sender) AS sent_count"),
            F.expr("count_if(NOT is_sender) AS received_count"),
        )
    )


def get_addresses_in_categories(labels: DataFrame, *categories: str) -> DataFrame:
    """Return the distinct addresses with a label in any of the given categories."""
    return (
        labels.filter(F.col("category").isin(*categories)).select("address").distinct()
    )


def resolve_address_entities(labels: DataFrame) -> DataFrame:
    """Map each address to its lowest entity ID so multiple labels do not cause double counting."""
    entity_labels = labels.filter("entity_id IS NOT NULL")
    return entity_labels.groupBy("address").agg(F.expr("min(entity_id) AS entity_id"))


def get_unambiguous_categories(labels: DataFrame) -> DataFrame:
    """Return the category of each address that has exactly one distinct category."""
    return (
        labels.groupBy("address")
        .agg(F.expr("min(category) AS category"), F.expr("max(category) AS other"))
        .filter("category = other")
        .drop("other")
    )
