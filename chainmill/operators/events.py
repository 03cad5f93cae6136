"""Decode event logs using declarative event definitions.

A decoder is a filter that is pushed down to the Parquet scan, followed by a projection. It is
stateless and needs no shuffle, so it works the same way in batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.columns import ADDRESS, HASH, I32, I256
from chainmill.functions import abi, wide
from chainmill.functions.literals import sql_literal

# Columns that locate an event on its chain. Included in every decoded row.
POSITION_COLUMNS = {
    "block_number": "bigint",
    "timestamp": "timestamp",
    "transaction_hash": HASH,
    "transaction_index": "bigint",
    "log_index": "bigint",
}


def _hex_literal(hex_string: str, num_bytes: int) -> str:
    value = bytes.fromhex(hex_string.removeprefix("0x"))
    if len(value) != num_bytes:
        raise ValueError(f"{hex_string} is not {num_bytes} bytes long")
    return sql_literal(value)


@dataclass(frozen=True)
class Field:
    """An event field. ``source`` is a topic such as ``"topic1"``, or ``abi.word(i)``."""

    name: str
    source: str
    type: str

    def __post_init__(self):
        if self.type not in abi.FIELD_TYPES:
            raise ValueError(
                f"unknown field type {self.type!r}; choose from {[*abi.FIELD_TYPES]}"
            )

    @property
    def value(self) -> str:
        return abi.FIELD_TYPES[self.type].format(word=self.source)


@dataclass(frozen=True)
class Decoder:
    """A SQL predicate that selects logs, and a SQL expression for each decoded column."""

    condition: str
    values: Mapping[str, str]

    def __call__(self, logs: DataFrame) -> DataFrame:
        select_exprs = (f"{value} AS `{name}`" for name, value in self.values.items())
        return logs.filter(self.condition).selectExpr(*select_exprs)


@dataclass(frozen=True)
class Event:
    """An event definition: which logs to match and which fields to decode.

    ``topic0`` and the optional ``emitter`` are hex strings. ``topics`` specifies whether each of
    topics 1 to 3 must be non-null (True), must be null (False) or may be either (None or omitted).
    ``emitter_column`` is the name of the output column for the emitting contract.
    """

    name: str
    topic0: str
    fields: tuple[Field, ...]
    topics: tuple[bool | None, ...] = ()
    emitter: str | None = None
    emitter_column: str = "contract"

    @property
    def condition(self) -> str:
        """The SQL predicate that matches this event's logs."""
        predicates = [f"topic0 = {_hex_literal(self.topic0, 32)}"]
        for topic_index, is_set in enumerate(self.topics, start=1):
            if is_set is not None:
                predicates.append(
                    f"topic{topic_index} IS {'NOT NULL' if is_set else 'NULL'}"
                )
        if self.emitter:
            predicates.append(f"address = {_hex_literal(self.emitter, 20)}")
        return f"({' AND '.join(predicates)})"

    @property
    def columns(self) -> dict[str, str]:
        """The schema of the decoded table."""
        fields = {field.name: field.type for field in self.fields}
        return {
            "chain": "string",
            self.emitter_column: ADDRESS,
            **POSITION_COLUMNS,
            **fields,
        }

    @property
    def decoder(self) -> Decoder:
        values = {name: name for name in self.columns} | {
            self.emitter_column: "address"
        }
        return Decoder(
            self.condition, values | {field.name: field.value for field in self.fields}
        )


def select_events(logs: DataFrame, *events: Event) -> DataFrame:
    """Return the logs that match any of the given events."""
    return logs.filter(" OR ".join(event.condition for event in events))


def decode(logs: DataFrame, event: Event) -> DataFrame:
    """Decode each log matching ``event`` into a row with one typed column per field."""
    return event.decoder(logs)


def decode_logs(
    logs: DataFrame, decoders: Mapping[str, Decoder], kind_column: str
) -> DataFrame:
    """Apply named decoders in a single scan. Their conditions must be mutually exclusive.

    Each row has its decoder's name in ``kind_column``. Columns specific to other decoders are null.
    """
    cases = (
        f"WHEN {d.condition} THEN {sql_literal(name)}" for name, d in decoders.items()
    )
    logs = logs.filter(" OR ".join(f"({d.condition})" for d in decoders.values()))

    def build_column_expr(column: str) -> str:
        exprs = {
            name: d.values[column] for name, d in decoders.items() if column in d.values
        }
        if (
            len(exprs) == len(decoders)
            and len(distinct_exprs := set(exprs.values())) == 1
        ):
            return distinct_exprs.pop()
        branches = (
            f"WHEN {sql_literal(name)} THEN {expr}" for name, expr in exprs.items()
        )
        return f"CASE {kind_column} {' '.join(branches)} END"

    columns = dict.fromkeys(column for d in decoders.values() for column in d.values)
    return logs.selectExpr(
        "*", f"CASE {' '.join(cases)} END AS {kind_column}"
    ).selectExpr(
        kind_column,
        *(f"{build_column_expr(column)} AS `{column}`" for column in columns),
    )


def decode_field_values(logs: DataFrame, events: Sequence[Event]) -> DataFrame:
    """Decode events to long format in one scan: a row per log and field, with a string value."""

    def build_struct(event: Event, field: Field) -> str:
        is_int32 = field.type == I32
        return f"""struct(
            {sql_literal(event.name)} AS event_name,
            {sql_literal(field.name)} AS field_name,
            '{field.type}' AS type,
            {"binary(NULL)" if is_int32 else field.value} AS bytes,
            {field.value if is_int32 else "int(NULL)"} AS number)"""

    field_arrays = (
        f"IF({event.condition}, array({', '.join(build_struct(event, f) for f in event.fields)}), array())"
        for event in events
    )
    fields = select_events(logs, *events).selectExpr(
        "chain",
        "block_number",
        "log_index",
        f"inline(concat({', '.join(field_arrays)}))",
    )
    field_type = F.col("type")
    string_value = (
        F.when(field_type == ADDRESS, F.hex("bytes"))
        .when(field_type == I32, F.col("number").cast("string"))
        .when(field_type == I256, wide.to_decimal_string("bytes", signed=True))
        .otherwise(wide.to_decimal_string("bytes"))
    )
    return fields.withColumn("field_value", string_value).drop(
        "type", "bytes", "number"
    )
