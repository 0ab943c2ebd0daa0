"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hardwood.operators.key_set import MAX_BROADCAST_KEYS, MAX_LISTED_KEYS
from hardwood.operators.skew import MAX_GROUP_ROWS
from hardwood.queries.statements import expand_includes
from hardwood.schemas import Schema
from hardwood.sources.landing import TABLES

# Force large-scale plans on small inputs: split every group, and disable broadcasts and
# partition coalescing.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: 1,
    MAX_LISTED_KEYS: 0,
    MAX_BROADCAST_KEYS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema.ddl)))


def create_dataframe(
    spark: SparkSession, schema: Schema, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_parquet(path: Path, schema: Schema, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_landing_tables(landing_dir: Path, **tables: list[dict]) -> str:
    """Write all landing tables as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        write_parquet(landing_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(landing_dir)


def make_game_document(
    game_id: str, ingested_at: str, actions: list, season: str = "2025-26"
) -> dict:
    content = json.dumps({"game": {"actions": actions}})
    return {
        "game_id": game_id,
        "season": season,
        "raw_content": content,
        "ingested_at": parse_utc(ingested_at),
    }


def make_result_set_document(
    season: str,
    ingested_at: str,
    headers: list[str],
    rows: list,
    league_id: str = "001",
) -> dict:
    content = json.dumps({"resultSets": [{"headers": headers, "rowSet": rows}]})
    return {
        "league_id": league_id,
        "season": season,
        "raw_content": content,
        "ingested_at": parse_utc(ingested_at),
    }


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_order)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL query in DuckDB against the tables in a landing directory."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(expand_includes(sql)).to_arrow_table().to_pylist()


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _order(value) -> tuple:
    """Return a sort key that orders nulls last at every nesting level."""
    return value is None, (
        list(map(_order, value)) if isinstance(value, (tuple, list)) else value
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[dict]) -> None:
    """Assert rows are equal as multisets, matching columns by name and floats within tolerance."""
    expected = records(expected) if isinstance(expected, DataFrame) else expected
    assert not expected or sorted(expected[0]) == sorted(actual.columns)
    columns = [
        name
        for name, dtype in sorted(actual.dtypes, key=lambda field: field[1] == "double")
    ]
    actual_counts, expected_counts = (
        Counter(tuple(_normalize_value(row[name]) for name in columns) for row in rows)
        for rows in (records(actual), expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_order)
    missing = sorted((expected_counts - actual_counts).elements(), key=_order)
    message = f"{columns}\n{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert len(extra) == len(missing), message
    assert all(all(map(_values_match, *pair)) for pair in zip(extra, missing)), message
