"""Game clock expressions. The feed encodes the time left in the period as ``PT04M30.50S``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    rlike,
    split_part,
    substring,
    translate,
    when,
)

REGULAR_PERIODS = 4
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300

_DURATION_PATTERN = r"PT(\d+)M(\d+(?:\.\d*)?)S"


def parse_clock_seconds(clock: Column | str, exact: bool = False) -> Column:
    """Parse the first duration in a clock string into seconds, or return null if there is none.

    If ``exact`` is true, the entire string must match the duration pattern.
    """
    pattern = rf"\A{_DURATION_PATTERN}\z" if exact else _DURATION_PATTERN
    minutes, seconds = (
        regexp_extract(clock, pattern, group).cast("double") for group in (1, 2)
    )
    return when(rlike(clock, lit(pattern)), 60 * minutes + seconds)


def period_length(period: Column) -> Column:
    """Return the length of a period in seconds."""
    return when(period > REGULAR_PERIODS, OVERTIME_SECONDS).otherwise(PERIOD_SECONDS)


def seconds_before_period(period: Column) -> Column:
    """Return the total length of all preceding periods in seconds."""
    prior_periods = greatest(period.cast("double") - 1, lit(0.0))
    regular_periods = least(prior_periods, lit(REGULAR_PERIODS))
    return (
        regular_periods * PERIOD_SECONDS
        + (prior_periods - regular_periods) * OVERTIME_SECONDS
    )


def format_clock(clock: Column) -> Column:
    """Format a clock for display: ``PT5M07.90S`` becomes ``05:07``. Other text is unchanged."""
    stripped = translate(replace(clock, lit("PT")), "MS", ":")
    minutes, seconds = (split_part(stripped, lit(":"), lit(part)) for part in (1, 2))
    padded_minutes = lpad(minutes, greatest(length(minutes), lit(2)), lit("0"))
    return (
        when(~clock.contains("PT"), clock)
        .when(
            stripped.contains(":"),
            concat_ws(":", padded_minutes, substring(seconds, 1, 2)),
        )
        .otherwise(stripped)
    )
