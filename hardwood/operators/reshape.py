"""Conform DataFrames to a declared schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hardwood.functions.numbers import double_sql, integer_sql
from hardwood.schemas import Schema

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cast_from_string_sql(expr: str, dtype: str) -> str:
    if dtype in _INTEGER_TYPES:
        return f"try_cast({integer_sql(expr)} AS {dtype})"
    if dtype == "double":
        return double_sql(expr)
    if dtype.startswith("array<"):
        element_sql = _cast_from_string_sql(
            "item", dtype.removeprefix("array<").removesuffix(">")
        )
        return f"transform(from_json({expr}, 'array<string>'), item -> {element_sql})"
    return f"try_cast({expr} AS {dtype})"


def _conform_column_sql(name: str, source_type: str | None, target_type: str) -> str:
    column = _quote_identifier(name)
    if source_type == target_type:
        return column
    if source_type is None:
        return f"CAST(NULL AS {target_type}) AS {column}"
    if source_type == "string":
        return f"{_cast_from_string_sql(column, target_type)} AS {column}"
    return f"try_cast({column} AS {target_type}) AS {column}"


def conform_schema(
    df: DataFrame, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Select, cast and reorder the columns of ``df`` to match ``schema``.

    Missing columns and values that cannot be cast become null. Undeclared columns are
    dropped, or placed last if ``keep_extra`` is set.
    """
    source_types = dict(df.dtypes)
    declared = [
        _conform_column_sql(name, source_types.get(name), dtype)
        for name, dtype in schema.types.items()
    ]
    extra = [
        _quote_identifier(name)
        for name in source_types
        if keep_extra and name not in schema.types
    ]
    return df.selectExpr(*declared, *extra)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_schema(spark.range(0).limit(0), schema)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and cast void columns to string so they can be written."""
    types = {
        name.lower(): "string" if dtype == "void" else dtype
        for name, dtype in df.dtypes
    }
    if len(types) < len(df.columns):
        raise ValueError(f"Some columns differ only in case: {df.columns}")
    return conform_schema(df.toDF(*types), Schema(types))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
