"""Deduplicate runs of lines, such as boilerplate and quoted sections, keeping the first occurrence.

Each document is encoded as a sequence of line ids. A suffix array over these sequences finds, for
every line, the longest run starting there that also starts at an earlier position. Unique lines
cannot be part of such a run, so only the segments between them are indexed.
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    unhex,
)

from hardwood.llm.rows import (
    DOCUMENT_KEY,
    Store,
    document_key,
    join_lookup,
    alias_columns,
    apply_row_udf,
    staging,
    text_bytes,
    expand_struct,
)
from hardwood.llm.suffix_array import find_longest_earlier_matches
from hardwood.session import materialize

_WHITESPACE = " \t\x0b\x0c\r"
_RESULT_SCHEMA = (
    "text binary, removed_lines int, removed_runs array<struct<start: int, end: int>>"
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 40, block_rows: int = 250_000
) -> DataFrame:
    """Remove runs of lines from ``text`` that also start earlier in the same or another document.

    A maximal repeated run is removed if it has at least ``min_lines`` lines and ``min_bytes``
    bytes, so a short line is kept when it repeats by chance but removed as part of a copied
    section. Lines are split on line feeds and trimmed before comparison. Blank lines are ignored
    when matching and removed only inside a removed range. Adds ``removed_lines`` and
    ``removed_runs``, the latter as zero-based, half-open ranges of the original line numbers.

    Documents are ordered by ``doc_id`` (nulls last), then by text hash. Every row is returned.
    Rows with the same id and text are treated as one document and get the same result. Null and
    empty texts are unchanged. ``block_rows`` bounds memory per task and does not affect the result.
    """
    with staging(docs.sparkSession) as store:
        lines = _find_repeated_lines(docs, store)
        matches = find_longest_earlier_matches(
            lines.select("at", "last", "symbol"), store, block_rows
        )
        match = struct("line_no", coalesce("length", lit(0)).alias("length"))
        matches_by_document = (
            lines.join(matches.hint("merge"), "at", "left")
            .groupBy(DOCUMENT_KEY)
            .agg(sort_array(collect_list(match)).alias("matches"))
        )
        joined, lookup_col_name = join_lookup(
            docs, document_key(), materialize(matches_by_document)
        )

    matches = col(lookup_col_name)["matches"]
    remove_runs = partial(
        _remove_runs, min_lines=max(min_lines, 1), min_bytes=min_bytes
    )
    result = apply_row_udf(
        remove_runs, _RESULT_SCHEMA, text_bytes(), matches["line_no"], matches["length"]
    )
    return (
        expand_struct(joined, result)
        .drop(lookup_col_name)
        .withColumn("text", col("text").cast("string"))
    )


def _find_repeated_lines(docs: DataFrame, store: Store) -> DataFrame:
    """Return the lines that occur more than once, encoded as sequences for the suffix array."""
    trimmed_line = btrim("line", lit(_WHITESPACE))
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    document_window = Window.partitionBy(DOCUMENT_KEY).orderBy("line_no")
    lines = store(
        docs.select(*alias_columns(document_key()), "text")
        .select(*DOCUMENT_KEY, exploded_lines)
        .filter(trimmed_line != "")
        .select(*DOCUMENT_KEY, "line_no", unhex(md5(trimmed_line)).alias("digest"))
        .distinct()
        .withColumn("place", row_number().over(document_window))
    )
    repeated_digests = lines.groupBy("digest").count().filter("count > 1")
    symbols = store(
        repeated_digests.select("digest", monotonically_increasing_id().alias("symbol"))
    )

    # Gaps and islands: `at - place` stays constant until a unique line breaks the sequence.
    segment_window = Window.partitionBy(*DOCUMENT_KEY, col("at") - col("place"))
    return store(
        lines.join(symbols.hint("merge"), "digest")
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY, "place")
        .withColumn("at", monotonically_increasing_id())
        .select(
            *DOCUMENT_KEY,
            "line_no",
            "symbol",
            "at",
            F.max("at").over(segment_window).alias("last"),
        )
    )


def _all_blank(lines: list[bytes], start: int, end: int) -> bool:
    return not any(line.strip() for line in lines[start:end])


def _remove_runs(
    text: bytes | None,
    numbers: list[int] | None,
    lengths: list[int] | None,
    min_lines: int,
    min_bytes: int,
) -> tuple:
    """Remove runs that meet both thresholds, given each repeated line's longest earlier match."""
    if not numbers:
        return text, 0, []
    lines = text.split(b"\n")
    cumulative_bytes = [
        0,
        *accumulate(len(lines[line_no].strip()) for line_no in numbers),
    ]
    intervals = []
    for start, length in enumerate(lengths):
        end = start + length
        if (
            length >= min_lines
            and cumulative_bytes[end] - cumulative_bytes[start] >= min_bytes
        ):
            # Successive repeated lines may be separated by unique lines, which must be kept.
            if intervals and _all_blank(
                lines, numbers[intervals[-1][1] - 1] + 1, numbers[start]
            ):
                intervals[-1][1] = max(intervals[-1][1], end)
            else:
                intervals.append([start, end])

    runs = [(numbers[start], numbers[end - 1] + 1) for start, end in intervals]
    removed_line_numbers = {line_no for run in runs for line_no in range(*run)}
    remaining_lines = (
        line
        for line_no, line in enumerate(lines)
        if line_no not in removed_line_numbers
    )
    return b"\n".join(remaining_lines), len(removed_line_numbers), runs
