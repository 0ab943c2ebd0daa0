"""Skew-tolerant running aggregates over ordered groups of rows.

A window processes each group in a single task. That works well for typical games and careers,
but not for a hot key, such as a replayed demo game or a placeholder ID covering a third of a
table. :class:`Sequences` therefore measures group sizes first and uses plain windows if there is
no skew. Otherwise it range-partitions the rows evenly, evaluates the windows within each
partition, and carries one summary row from each partition into the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    isnull,
    last,
    lead,
    lit,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from hardwood.operators.ranking import Order
from hardwood.operators.reshape import union_batches
from hardwood.operators.skew import lookup_join, measure_group_sizes
from hardwood.session import materialize

_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative or rolling aggregate over an ordered group.

    ``fold`` aggregates the values in a window frame and must also accept its own partial results.
    ``merge`` combines an earlier and a later partial result; either may be null.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    with_current: bool = True
    reach: int | None = None

    def over(self, window: WindowSpec) -> Column:
        end = Window.currentRow if self.with_current else -1
        start = (
            Window.unboundedPreceding if self.reach is None else end - self.reach + 1
        )
        return self.fold(self.value, window.rowsBetween(start, end))


def running_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` up to and including the current row, treating null as 0."""
    return RunningAggregate(
        coalesce(value, lit(0)),
        lambda values, frame: F.sum(values).over(frame),
        lambda earlier, later: coalesce(earlier, lit(0)) + later,
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def last_non_null(value: Column) -> RunningAggregate:
    """Forward-fill with the last non-null value at or before the current row."""
    return RunningAggregate(
        value,
        lambda values, frame: last(values, ignorenulls=True).over(frame),
        lambda earlier, later: coalesce(later, earlier),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(last_non_null(value), with_current=False)


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(
        value, lambda values, frame: F.max(values).over(frame), greatest, False
    )


def trailing_values(
    value: Column, count: int, with_current: bool = True
) -> RunningAggregate:
    """Collect the last ``count`` values, oldest first. ``value`` must never be null."""

    def merge(earlier: Column, later: Column) -> Column:
        combined = coalesce(concat(earlier, later), later)
        return F.slice(combined, greatest(size(combined) - count + 1, lit(1)), count)

    return RunningAggregate(
        array(value),
        lambda values, frame: flatten(collect_list(values).over(frame)),
        merge,
        with_current,
        reach=count,
    )


@dataclass(frozen=True)
class Sequences:
    """Window operations over rows grouped by ``keys`` and sorted by ``order``.

    ``split`` is true if any group is too large for one task. ``tasks`` is the partition count for
    hash-partitioning the measured rows by key, or None if that would overload a task.
    """

    keys: Sequence[str]
    order: Order
    split: bool
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        row_id: str | None = None,
    ) -> "Sequences":
        """Check ``rows`` for skew. Within a group, rows with the same ``row_id`` are duplicates."""
        sizes = measure_group_sizes(rows, keys)
        if not sizes.outsized:
            max_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            return cls(
                keys,
                order,
                split=False,
                tasks=min(max_tasks, sizes.total // _MIN_TASK_ROWS + 1),
            )
        if row_id:
            sizes = measure_group_sizes(rows.select(*keys, row_id).distinct(), keys)
        return cls(keys, order, split=sizes.outsized)

    def within(self, *keys: str) -> "Sequences":
        """Return a copy with additional grouping keys."""
        return replace(self, keys=[*self.keys, *keys])

    def ordered_by(self, *order: Column | str) -> "Sequences":
        """Return a copy with a different sort order."""
        return replace(self, order=order)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing a single shuffle with subsequent scans where possible."""
        return (
            rows.repartition(self.tasks, *self.keys) if self.tasks else rows
        ).distinct()

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        if self.split:
            return self._scan_ranges(rows, aggregates)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        if self.split:
            agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
            return lookup_join(
                rows, rows.groupBy(*self.keys).agg(*agg_exprs), self.keys
            )
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join a ``lookup`` with one row per group, dropping unmatched groups."""
        # A plain join reuses the existing partitioning but cannot split a skewed group.
        return (
            rows.join(lookup, self.keys)
            if self.tasks
            else lookup_join(rows, lookup, self.keys)
        )

    def stretches(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Number each run of consecutive rows with equal values in ``columns`` (gaps and islands).

        Adds ``stretch_no`` and ``row_no``, both starting at 1 in each group.
        """
        state = struct(*columns)
        rows = self.scan(rows, _before=previous_non_null(state), row_no=running_count())
        is_run_start = ~state.eqNullSafe(col("_before"))
        return self.scan(rows, stretch_no=running_count(is_run_start)).drop("_before")

    def streaks(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Add ``streak``, the number of consecutive rows up to this one that meet ``condition``.

        Also adds ``row_no``, starting at 1 in each group.
        """
        rows = self.scan(rows, row_no=running_count())
        reset_row_no = when(~condition.eqNullSafe(True), col("row_no"))
        rows = self.scan(rows, _broken_at=last_non_null(reset_row_no))
        return rows.withColumn("streak", expr("row_no - nvl(_broken_at, 0)")).drop(
            "_broken_at"
        )

    def as_of(
        self, rows: DataFrame, history: DataFrame, time: str, value: str
    ) -> DataFrame:
        """As-of join each row to its group's latest ``value`` in ``history`` at or before ``time``.

        Uses a union and forward fill to avoid joining each row to every earlier history entry.
        """
        timeline = union_batches(
            rows, history.select(*self.keys, time, col(value).alias("_new"))
        )
        is_left_row = isnull("_new")
        filled = self.ordered_by(time, is_left_row).scan(
            timeline, **{value: last_non_null(col("_new"))}
        )
        return filled.filter(is_left_row).drop("_new")

    def _scan_ranges(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        segment_keys = ["_range", *self.keys]
        local_window = Window.partitionBy(*segment_keys).orderBy(*self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy("_range")
        local_exprs = {"_ends_piece": lead(lit(False), default=True).over(local_window)}
        carry_exprs, merged_exprs = {}, {}
        for name, agg in aggregates.items():
            local_col = f"_own_{name}"
            summary_col = f"_summary_{name}"
            carry_col = f"_carry_{name}"
            local_exprs[local_col] = agg.over(local_window)
            inclusive_value = replace(agg, with_current=True).over(local_window)
            local_exprs[summary_col] = when(local_exprs["_ends_piece"], inclusive_value)
            carry_exprs[carry_col] = replace(
                agg, value=col(summary_col), with_current=False
            ).over(carry_window)
            merged_exprs[name] = agg.merge(col(carry_col), col(local_col))

        # Range boundaries are sampled, so materialize the segments to keep both reads consistent.
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        segments = materialize(
            partitioned.withColumn("_range", spark_partition_id()).withColumns(
                local_exprs
            )
        )
        carryovers = (
            segments.filter("_ends_piece")
            .withColumns({"_piece_no": row_number().over(carry_window), **carry_exprs})
            .filter("_piece_no > 1")
            .select(*segment_keys, *carry_exprs)
        )
        # Only a partition's first group can continue from an earlier one: at most one carryover per task.
        result = lookup_join(
            segments, broadcast(carryovers), segment_keys, "left"
        ).withColumns(merged_exprs)
        return result.select(*dict.fromkeys([*rows.columns, *aggregates]))
