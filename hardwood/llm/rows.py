"""Helpers for document keys, staging intermediate data and attaching results to input rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hardwood.session import JOB_SETTINGS, default_settings
from hardwood.sources.storage import scratch_tables

Store = Callable[[DataFrame], DataFrame]

DOCUMENT_KEY = ["doc_order", "doc_version"]

_STAGING_SETTINGS = {
    **JOB_SETTINGS,
    # Every step writes its output to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep batches small: intermediate arrays in Python are many times larger than the input text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_ROW_BATCH_SIZE = 256


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stages DataFrames in shared storage until the context exits.

    Staged data survives executor loss.
    """
    with default_settings(spark, _STAGING_SETTINGS), scratch_tables(spark) as store:
        yield store


def document_key() -> dict[str, Column]:
    """Return the columns that identify and sort documents: id (nulls last), then content hash.

    Rows with equal ``doc_id`` and ``text`` are treated as the same document.
    """
    return {
        "doc_order": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "doc_version": xxhash64("doc_id", "text"),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, so that even malformed text can be passed to Python."""
    return col("text").cast("binary")


def is_finite_vector() -> Column:
    """Check whether ``embedding`` is non-null and contains only finite values."""
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite, lit(False))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare_{i}") not in existing)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``lookup`` as a single struct column, matching its key columns to ``join_keys``.

    Returns the joined DataFrame and the struct column's name, chosen to avoid collisions. The join
    is null-safe, and Spark can still split a skewed key across multiple tasks.
    """
    key_col = unused_column_name(df)
    df = df.withColumn(key_col, struct(*alias_columns(join_keys)))
    match_col = unused_column_name(df)
    on = [col(key_col)[name].eqNullSafe(col(match_col)[name]) for name in join_keys]
    return (
        df.join(lookup.select(struct("*").alias(match_col)), on, how).drop(key_col),
        match_col,
    )


def apply_row_udf(func: Callable, return_type: str, *args: Column) -> Column:
    """Apply ``func`` row by row, transferring its arguments to Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = batch.slice(start, _ROW_BATCH_SIZE).flatten()
                results = map(func, *(column.to_pylist() for column in columns))
                yield pa.array(list(results), arrow_type)

    args_struct = struct(*(arg.alias(f"_{i}") for i, arg in enumerate(args)))
    return nondeterministic_arrow_udf(apply, return_type)(args_struct)


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so Spark won't duplicate it in downstream filters."""
    return arrow_udf(func, return_type).asNondeterministic()
