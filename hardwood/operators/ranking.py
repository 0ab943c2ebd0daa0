"""Top-k, row numbering and ranking operators that avoid moving a table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str,
    ties: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    With ``ties``, tied rows share a rank and are all kept. Spark applies the limit in each task
    before the shuffle, so even a skewed group shuffles only a few rows per task.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn(output_col, rank).filter(f"{output_col} <= {limit}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_first").drop("_first")


def add_global_row_number(
    df: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at 1.

    The rows are range-partitioned, and each task numbers its own partition, offset by the row count
    of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets, next_position = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    offset_literals = (
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position_sql = f"_id + array({', '.join(offset_literals)})[_range] AS {output_col}"
    return sorted_df.selectExpr(position_sql, "* EXCEPT (_range, _id)")


def rank_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str = "place"
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a higher score.

    Only each group's distinct scores are sorted, which suits low-cardinality scores.
    """
    score_window = Window.partitionBy(*keys).orderBy(desc(score_col))
    ranks = (
        df.groupBy(*keys, score_col)
        .agg(count("*").alias("tied"))
        .select(
            *keys,
            score_col,
            (F.sum("tied").over(score_window) - col("tied") + 1).alias(output_col),
        )
    )
    return lookup_join(df, ranks, [*keys, score_col])
