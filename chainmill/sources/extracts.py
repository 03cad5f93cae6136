"""Extract file reader shared by batch loads, streams and reports.

Columns are matched by name. Extra columns and non-Parquet files are ignored. Integers of any width
are accepted, since extractors often write unsigned types, which Spark reads as a wider type.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from chainmill.columns import to_ddl, to_spark_type
from chainmill.datasets import Dataset
from chainmill.functions.literals import sql_literal

_PARQUET_GLOB = "*.parquet"

# Field metadata key for the default value Spark uses when a file is missing the column.
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
_NO_BYTES, _NO_NUMBER = "X'00'", "-1"


def _is_integral_type(type_name: str) -> bool:
    return type_name in ("tinyint", "smallint", "int", "bigint") or type_name.endswith(
        ",0)"
    )


def _validate_field(
    file_schema: StructType, dataset: Dataset, name: str
) -> StructField:
    """Validate a column in the first file's schema and return its field for the read schema.

    If another file lacks an optional column, it would be read as nulls, and a missing topic3 would
    turn every NFT transfer into a fungible one. Optional columns therefore default to a sentinel
    that cannot occur in real data, and the job fails when it reads one.
    """
    if name not in file_schema.names:
        raise ValueError(f"{dataset.name} extract lacks column {name}")
    actual = file_schema[name].dataType.simpleString()
    expected = to_spark_type(dataset.columns[name])
    if actual != expected and not (
        _is_integral_type(actual) and _is_integral_type(expected)
    ):
        raise ValueError(
            f"{dataset.name} extract: column {name} is {actual}, not {expected}"
        )
    sentinel = _NO_BYTES if expected == "binary" else _NO_NUMBER
    metadata = {_EXISTS_DEFAULT_KEY: sentinel} if name in dataset.optional else {}
    return StructField(name, file_schema[name].dataType, metadata=metadata)


def _build_validation_expr(
    dataset: Dataset, field: StructField, is_vectorized: bool
) -> str:
    """Build a SQL expression that casts a column and raises on the missing-column sentinel.

    The vectorized reader already rejects binary defaults, so the check is skipped in that case to
    preserve predicate pushdown on binary columns.
    """
    expr = field.name
    default = field.metadata.get(_EXISTS_DEFAULT_KEY)
    if default and not (is_vectorized and default == _NO_BYTES):
        error_expr = f"raise_error('a file of the {dataset.name} extract lacks column {field.name}')"
        expr = f"IF({expr} = {default}, {error_expr}, {expr})"
    return (
        f"CAST({expr} AS {to_spark_type(dataset.columns[field.name])}) AS {field.name}"
    )


def read_extract(
    spark: SparkSession,
    pattern: str,
    dataset: Dataset,
    chain: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a dataset from the files matching a glob pattern and validate its schema.

    If ``chain`` is given, the files hold only that chain's rows and need no chain column. If
    ``files_per_batch`` is given, return a streaming DataFrame that reads files as they arrive.
    """
    columns = {
        name: dtype
        for name, dtype in dataset.columns.items()
        if name != "chain" or not chain
    }
    ignored_errors = [
        "UNABLE_TO_INFER_SCHEMA",
        *["PATH_NOT_FOUND"] * bool(files_per_batch),
    ]
    try:
        file_schema = spark.read.parquet(pattern, pathGlobFilter=_PARQUET_GLOB).schema
    except AnalysisException as error:
        if error.getCondition() not in ignored_errors:
            raise
        file_schema = StructType.fromDDL(to_ddl(columns))
    schema = StructType(
        [_validate_field(file_schema, dataset, name) for name in columns]
    )

    reader = spark.read
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    df = reader.schema(schema).parquet(pattern, pathGlobFilter=_PARQUET_GLOB)
    is_vectorized = spark.conf.get("spark.sql.parquet.enableVectorizedReader") == "true"
    chain_exprs = [f"{sql_literal(chain)} AS chain"] if chain else []
    return df.selectExpr(
        *chain_exprs,
        *(_build_validation_expr(dataset, f, is_vectorized) for f in schema),
    )
