"""Detect and mitigate data skew caused by hot keys or uneven input files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from hardwood.session import default_settings, materialize

# Session config: groups with more rows than this are split. Defaults to twice the average rows
# per shuffle partition, with a lower bound so groups that one task can process quickly stay whole.
MAX_GROUP_ROWS = "spark.hardwood.maxGroupRows"
_MIN_SKEWED_GROUP_ROWS = 100_000

MAX_BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 16


class GroupSizes(NamedTuple):
    """The total row count, and whether any group is large enough to cause a straggler task."""

    total: int
    outsized: bool


def measure_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Count rows per group to detect skew, reading only the key columns."""
    sizes = df.groupBy(*keys).count()
    max_group_size, total_rows = sizes.selectExpr(
        "nvl(max(count), 0)", "nvl(sum(count), 0)"
    ).first()
    conf = df.sparkSession.conf
    rows_per_partition = total_rows // int(conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = conf.get(MAX_GROUP_ROWS, None) or max(
        _MIN_SKEWED_GROUP_ROWS, 2 * rows_per_partition
    )
    return GroupSizes(total_rows, outsized=max_group_size > int(skew_threshold))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup with few rows per key.

    The join is null-safe and adds no broadcast hint: adaptive query execution (AQE) broadcasts a
    small lookup and otherwise splits skewed partitions across tasks. Splitting requires both
    sides to come directly from a shuffle. A plain join would prevent it by reusing the
    partitioning of a lookup just aggregated by the same keys; a null-safe join cannot reuse it.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def stream_lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a stream to a static lookup with one row per key.

    Stateful streams are not re-planned at runtime, so the join strategy is chosen here from the
    size of the materialized lookup. A small lookup is broadcast. A large one is replicated across
    salt buckets, and each key's stream rows are assigned to buckets by hashing ``salt_by``.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return stream.join(broadcast(lookup), join_key, "left")
    salted_stream = stream.withColumn("_salt", pmod(F.hash(salt_by), SALT_BUCKETS))
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_stream.join(
        salted_lookup.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")


def repartition_small_scan(
    scan: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive parsing.

    JSON compresses well, so even a few files can be expensive to parse. Large scans are unchanged.
    A stream has no partitions yet, so pass a static scan of the same files as ``sized_like``.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = (scan if sized_like is None else sized_like).rdd.getNumPartitions()
    return scan.repartition(parallelism) if num_partitions < parallelism else scan


def scale_shuffle_partitions(
    materialized_df: DataFrame,
) -> AbstractContextManager[None]:
    """Temporarily use at least as many shuffle partitions as ``materialized_df`` has partitions.

    Larger inputs then produce more tasks rather than longer ones. AQE coalesces small partitions.
    """
    spark = materialized_df.sparkSession
    num_partitions = max(
        materialized_df.rdd.getNumPartitions(),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
    }
    return default_settings(spark, settings)
