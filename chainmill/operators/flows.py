"""Native coin flows: totals per address and flows between labelled entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.functions import wide
from chainmill.functions.dates import UTC_WEEK
from chainmill.operators.balances import transfer_legs
from chainmill.operators.labels import resolve_address_entities
from chainmill.operators.skew import lookup_join


def _deduplicate_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    key_columns = ["chain", "block_number", "transfer_index"]
    projected = transfers.selectExpr(
        *key_columns, "from_address", "to_address", "value", *columns
    )
    return projected.distinct()


def compute_net_flows(transfers: DataFrame) -> DataFrame:
    """Compute inflow, outflow, net flow and counterparty count per address, ignoring duplicates."""
    legs = transfer_legs(_deduplicate_transfers(transfers)).selectExpr(
        "*", "nullif(IF(sign = 1, from_address, to_address), address) AS counterparty"
    )
    counterparty_totals = legs.groupBy("chain", "address", "counterparty").agg(
        F.expr("count_if(sign = 1) AS received_count"),
        F.expr("count_if(sign = -1) AS sent_count"),
        wide.sum_limbs("limbs", "int(sign = 1)").alias("received"),
        wide.sum_limbs("limbs", "int(sign = -1)").alias("sent"),
    )
    address_totals = wide.agg(
        counterparty_totals.groupBy("chain", "address"),
        F.expr("sum(received_count) AS received_count"),
        F.expr("sum(sent_count) AS sent_count"),
        F.expr("count(counterparty) AS counterparties"),
        received=wide.sum_limbs("received"),
        sent=wide.sum_limbs("sent"),
    )
    return address_totals.withColumn(
        "net_flow", wide.subtract("received", "sent")
    ).select(
        "chain",
        "address",
        "received_count",
        "sent_count",
        "received",
        "sent",
        "net_flow",
        "counterparties",
    )


def entity_flows(
    transfers: DataFrame, labels: DataFrame, entities: DataFrame
) -> DataFrame:
    """Aggregate weekly cross-entity transfers, grouping addresses with no entity under null."""
    address_entities = resolve_address_entities(labels)
    entity_names = entities.groupBy("entity_id").agg(F.expr("min(entity_name) AS name"))
    df = _deduplicate_transfers(transfers, f"{UTC_WEEK} AS week_start")
    for side in ("from", "to"):
        entity_lookup = address_entities.toDF(f"{side}_address", f"{side}_entity_id")
        df = lookup_join(df, entity_lookup, [f"{side}_address"])
    keys = ["chain", "week_start", "from_entity_id", "to_entity_id"]
    cross_entity_transfers = df.filter("from_entity_id IS DISTINCT FROM to_entity_id")
    flows = wide.agg(
        cross_entity_transfers.withColumn("limbs", wide.to_limbs("value")).groupBy(
            *keys
        ),
        F.expr("count(*) AS transfer_count"),
        total_value=wide.sum_limbs("limbs"),
    )
    for side in ("from", "to"):
        name_lookup = entity_names.toDF(f"{side}_entity_id", f"{side}_entity")
        flows = lookup_join(flows, name_lookup, [f"{side}_entity_id"])
    return flows.select(
        *keys, "from_entity", "to_entity", "transfer_count", "total_value"
    )
