"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Each document is assigned a sampling rate: its expected number of copies. Among all rates between 0
and ``max_copies`` that meet each source's target word count, those closest to 1 in relative
entropy have the form ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source.
The tilts are found by minimising the convex dual with Newton's method. The rates are then rounded.

All computation uses DataFrame expressions; only a few aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hardwood.llm.rows import (
    Store,
    join_lookup,
    unused_column_name,
    staging,
    expand_struct,
)
from hardwood.operators.ranking import add_global_row_number
from hardwood.operators.sequences import Sequences, running_sum
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 200


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A budget of ``share`` times the total word count is allocated across sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_copies`` times the source's word count,
    and the excess is redistributed by weight. Adds ``size`` (word count), ``source_size``,
    ``target``, ``rate`` and ``copies``. Each source's sampled word count differs from its target
    by at most half a document.

    Null is treated as a regular source. Sources without a positive weight get no copies. A null or
    blank text has size 0 and gets one copy if its source has a positive target. The random draw
    depends only on ``seed``, ``doc_id`` and ``text``, so results are deterministic and duplicate
    rows are rounded together.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    with staging(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select("source", word_count.alias("size"), uniform_draw.alias("draw"))
        )
        # Documents with the same source and size share a rate, so the solver needs only their sum.
        size_groups = store(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        targets = _compute_source_targets(
            size_groups, weights, share, max_copies, store
        )
        tilts = _solve_tilts(size_groups, targets, max_copies, store)
        sources = lookup_join(
            tilts,
            _compute_priority_cutoffs(doc_sizes, tilts, max_copies),
            ["source"],
            "left",
        )
        # Staging gives Spark the table's actual size, so it is broadcast only if it is small.
        joined, lookup_col_name = join_lookup(
            docs, {"source": col("source")}, materialize(store(sources))
        )

    source_params = col(lookup_col_name)
    rate = _sampling_rate(source_params["target"], source_params["tilt"], max_copies)
    should_round_up = coalesce(
        _sampling_priority(uniform_draw, rate) <= source_params["cutoff"], lit(False)
    )
    result = struct(
        source_params["source_size"].alias("source_size"),
        source_params["target"].alias("target"),
        rate.alias("rate"),
        (floor(rate) + should_round_up.cast("int")).cast("int").alias("copies"),
    )
    return expand_struct(joined.withColumn("size", word_count), result).drop(
        lookup_col_name
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row of ``plan`` ``copies`` times."""
    temp_col_name = unused_column_name(plan)
    return plan.withColumn(
        temp_col_name, explode(array_repeat(lit(0), col("copies")))
    ).drop(temp_col_name)


def _compute_source_targets(
    size_groups: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    store: Store,
) -> DataFrame:
    """Allocate target word counts by water-filling, moving any excess to uncapped sources."""
    source_sizes = size_groups.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        expr("nvl(min(nullif(size, 0)), 1) AS smallest"),
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = lookup_join(source_sizes, weights, ["source"], "left")
    sources = store(sources.withColumn("weight", greatest("weight", lit(0.0))))

    words_per_weight = 0.0
    max_words = col("source_size") * max_copies
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(target: Column, tilt: Column, max_copies: int) -> Column:
    capped_rate = least(exp(tilt * col("size")), lit(float(max_copies)))
    return when(target > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    size_groups: DataFrame, targets: DataFrame, max_copies: int, store: Store
) -> DataFrame:
    """Solve the dual with Newton's method, using one aggregation per step for all sources.

    The gradient is a source's expected word count minus its target. Each document belongs to one
    source, so the Hessian is diagonal. The rate cap makes it discontinuous, so the solver falls
    back to bisection when a step would leave the bracketing interval. Also returns each source's
    ``remainder``: the shortfall in words when every rate is rounded down.
    """
    max_tilt_sql = f"{math.log(max_copies) + 1e-9!r}D / smallest"
    state = targets.selectExpr(
        "source",
        "source_size",
        "target",
        f"if(target >= source_size * {max_copies}, {max_tilt_sql}, 0D) AS tilt",
        "least(ln(try_divide(target, source_size)) - 1, 0D) / smallest AS low",
        f"{max_tilt_sql} AS high",
    )
    rate = _sampling_rate(col("target"), col("tilt"), max_copies)
    newton_update_sql = "tilt - try_divide(gradient, curvature)"
    for _ in range(_MAX_NEWTON_STEPS):
        state = store(
            lookup_join(size_groups, state, ["source"])
            .withColumn("rate", rate)
            .groupBy("source", "source_size", "target", "tilt", "low", "high")
            .agg(
                expr("sum(rate * words) - target AS gradient"),
                expr(
                    f"sum(rate * words * size) FILTER (WHERE rate < {max_copies}) AS curvature"
                ),
                expr("target - sum(floor(rate) * words) AS remainder"),
            )
            .selectExpr(
                "* EXCEPT (low, high)",
                f"abs(gradient) <= {_TOLERANCE} * target AS solved",
                "if(gradient < 0, tilt, low) AS low",
                "if(gradient > 0, tilt, high) AS high",
            )
            .selectExpr(
                "* EXCEPT (tilt, gradient, curvature)",
                f"""CASE WHEN solved THEN tilt
                         WHEN {newton_update_sql} > low AND {newton_update_sql} < high THEN {newton_update_sql}
                         ELSE (low + high) / 2 END AS tilt""",
            )
        )
        if not state.filter("NOT solved").count():
            return state
    raise ArithmeticError(f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps.")


def _sampling_priority(uniform_draw: Column, rate: Column) -> Column:
    """Return the odds of the draw divided by the odds of rounding up; null for an integer rate."""
    return try_divide(uniform_draw * (1 - rate % 1), (1 - uniform_draw) * (rate % 1))


def _compute_priority_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's priority cutoff, at or below which rates are rounded up.

    Selecting documents in priority order until the remainder is reached gives each an inclusion
    probability close to the fractional part of its rate (Pareto sampling; Rosén, 1997), with little
    variance in the total. The running sum is range-partitioned, so a large source is spread across
    many tasks.
    """
    priority = _sampling_priority(
        col("draw"), _sampling_rate(col("target"), col("tilt"), max_copies)
    )
    candidates = (
        lookup_join(doc_sizes, tilts, ["source"])
        .groupBy("source", "remainder", priority.alias("priority"))
        .agg(F.sum("size").alias("words"))
        .filter("priority IS NOT NULL")
    )
    priority_sequences = Sequences(["source"], ["priority"], split=True)
    return (
        priority_sequences.scan(candidates, so_far=running_sum(col("words")))
        .filter("so_far - words / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("priority").alias("cutoff"))
    )
