"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of a text, and a chunk starts at each word boundary
where the hash is a local minimum. A boundary depends only on the few dozen bytes around it, so a
passage produces the same chunks at any offset, and an insertion affects only adjacent chunks.
Chunks are then deduplicated by digest, keeping the first occurrence. Passages rarely align with
chunk boundaries, so each run of duplicate chunks is finally extended by comparing it with the
bytes around the first occurrence.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    posexplode,
    struct,
)

from hardwood.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    join_lookup,
    alias_columns,
    apply_row_udf,
    staging,
    text_bytes,
    expand_struct,
)
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

GEAR = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)

_NO_CUT = np.iinfo(np.uint16).max
_MAX_WORD_LENGTH = 32
_SPACE_BYTE = ord(" ")

_CHUNKS_SCHEMA = "digests array<long>, edges array<int>"
_RESULT_SCHEMA = (
    "text binary, n_chunks int, removed_bytes long,"
    " removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100, reach: int = 160
) -> DataFrame:
    """Remove passages from each ``text`` that occur earlier in it or in an earlier document.

    Chunks are about ``2 * radius`` bytes long. Each run of duplicate chunks is extended by whole
    words, up to ``reach`` bytes at each end, while they match the context of that end's chunk at
    its first occurrence. The run is removed if it then spans at least ``min_bytes``. This threshold
    preserves common phrases and makes an accidental digest collision harmless. Adds ``n_chunks``,
    ``removed_bytes`` and ``removed_spans``, which are half-open offsets into the UTF-8 bytes of
    the original text.

    Documents are ordered by ``doc_id``, nulls last, and then by a hash of the text. Every row is
    returned. Rows with the same id and text count as one document and get the same result. Null
    and empty texts are unchanged.
    """
    texts = docs.select(*alias_columns(document_key()), text_bytes().alias("text"))
    with staging(docs.sparkSession) as store:
        chunks = apply_row_udf(
            partial(_chunk_text, radius=radius), _CHUNKS_SCHEMA, col("text")
        )
        chunked_docs = store(expand_struct(texts, chunks).drop("text"))
        annotated_docs = lookup_join(
            chunked_docs,
            store(_find_first_occurrences(chunked_docs)),
            DOCUMENT_KEY,
            "left",
        )
        runs = store(_find_repeated_runs(annotated_docs))
        chunk_context = store(_fetch_chunk_context(texts, annotated_docs, runs, reach))
        for digest_col, context_col in (("head", "before"), ("tail", "after")):
            runs = lookup_join(
                runs,
                chunk_context.selectExpr(f"digest AS {digest_col}", context_col),
                [digest_col],
                "left",
            )
        run_struct = struct("start", "end", "before", "after")
        runs = runs.groupBy(DOCUMENT_KEY).agg(collect_list(run_struct).alias("runs"))
        chunk_counts = chunked_docs.selectExpr(
            *DOCUMENT_KEY, "size(digests) AS n_chunks"
        ).distinct()
        runs_by_document = chunk_counts.join(runs, DOCUMENT_KEY, "left")
        joined, lookup_col = join_lookup(
            docs, document_key(), materialize(runs_by_document)
        )

    remove_runs = partial(_remove_runs, min_bytes=min_bytes)
    result = apply_row_udf(
        remove_runs,
        _RESULT_SCHEMA,
        text_bytes(),
        col(lookup_col)["n_chunks"],
        col(lookup_col)["runs"],
    )
    return (
        expand_struct(joined, result)
        .drop(lookup_col)
        .withColumn("text", col("text").cast("string"))
    )


def _find_first_occurrences(chunked_docs: DataFrame) -> DataFrame:
    """Return each document's first-seen chunk indices (``new``) and those that recur (``copied``)."""
    chunks = chunked_docs.select(
        *DOCUMENT_KEY, posexplode("digests").alias("chunk", "digest")
    )
    # min is aggregated map-side, so a chunk found in every document shuffles one row per task.
    first_occurrences = chunks.groupBy("digest").agg(
        F.min(struct(*DOCUMENT_KEY, "chunk")).alias("first"),
        expr("count(*) > 1 AS recurs"),
    )
    return (
        first_occurrences.select("first.*", "recurs")
        .groupBy(DOCUMENT_KEY)
        .agg(
            expr("sort_array(collect_list(chunk)) AS new"),
            expr("collect_list(chunk) FILTER (WHERE recurs) AS copied"),
        )
    )


def _find_repeated_runs(annotated_docs: DataFrame) -> DataFrame:
    """Return runs of duplicate chunks, with the digests of their ``head`` and ``tail`` chunks."""
    boundaries_sql = (
        "concat(array(-1), nvl(new, array()), array(size(digests))) AS fences"
    )
    start_sql = "fences[gap - 1] + 1"
    end_sql = "fences[gap]"
    gaps_sql = f"filter(sequence(1, size(fences) - 1), gap -> {start_sql} < {end_sql})"
    run_sql = f"""struct(
        edges[{start_sql}] AS start, edges[{end_sql}] AS end,
        digests[{start_sql}] AS head, digests[{end_sql} - 1] AS tail
    )"""
    runs_sql = f"inline(transform({gaps_sql}, gap -> {run_sql}))"
    return (
        annotated_docs.selectExpr("*", boundaries_sql)
        .selectExpr(*DOCUMENT_KEY, runs_sql)
        .distinct()
    )


def _fetch_chunk_context(
    texts: DataFrame, annotated_docs: DataFrame, runs: DataFrame, reach: int
) -> DataFrame:
    """Return the bytes ``before`` and ``after`` the first occurrence of each head or tail chunk.

    Context is fetched once per ``digest``, regardless of how many duplicates the passage has.
    """
    boundary_digests = runs.selectExpr(
        "explode(array(head, tail)) AS digest"
    ).distinct()
    span_sql = (
        "n -> struct(digests[n] AS digest, edges[n] AS start, edges[n + 1] AS end)"
    )
    first_occurrences = (
        annotated_docs.selectExpr(
            *DOCUMENT_KEY, f"inline(transform(copied, {span_sql}))"
        )
        .join(boundary_digests, "digest", "left_semi")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set(struct("digest", "start", "end")).alias("wanted"))
    )
    width_sql = f"least(chunk.start, {reach})"
    context_sql = f"""chunk -> struct(
        chunk.digest AS digest,
        substring(text, chunk.start + 1 - {width_sql}, {width_sql}) AS before,
        substring(text, chunk.end + 1, {reach}) AS after
    )"""
    source_texts = lookup_join(texts, first_occurrences, DOCUMENT_KEY)
    return source_texts.selectExpr(
        f"inline(transform(wanted, {context_sql}))"
    ).distinct()


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR[byte]`` per byte in four vectorized steps."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_bounds(text: bytes, radius: int) -> list[int]:
    """Return the chunk start offsets of a non-empty text, followed by its length.

    Candidate boundaries follow whitespace, or any character in a script without whitespace. A
    candidate is selected if its hash is lower than that of every candidate in the preceding
    ``radius`` bytes, and no higher than those in the following ones. Text that repeats within that
    radius has no such local minimum, so chunks longer than ``3 * radius`` bytes are split again.
    """
    data = np.frombuffer(text, np.uint8)
    is_non_space = data > _SPACE_BYTE
    in_long_word = _trailing_min(is_non_space, _MAX_WORD_LENGTH)[:-1] & (
        data[1:] & 0xC0 != 0x80
    )
    in_long_word[:_MAX_WORD_LENGTH] = False
    is_candidate = is_non_space[1:] & (~is_non_space[:-1] | in_long_word)
    hashes = np.full(len(data) + radius, _NO_CUT, np.uint16)
    np.copyto(hashes[1 : len(data)], gear_hashes(data)[:-1], where=is_candidate)
    window_min = _trailing_min(hashes, radius)
    center_hashes = hashes[1 : len(data)]
    cut_points = (
        np.flatnonzero(
            (center_hashes < window_min[: len(center_hashes)])
            & (center_hashes <= window_min[radius + 1 :])
        )
        + 1
    )
    bounds = [0]
    for end in [*cut_points.tolist(), len(text)]:
        start = bounds[-1]
        # Split at the minimum hash rather than at a fixed length, so periodic text produces the
        # same chunks regardless of which word it starts with.
        while end - start > 3 * radius:
            window_start = start + radius + 1
            cut_point = window_start + int(
                hashes[window_start : window_start + radius].argmin()
            )
            if is_candidate[cut_point - 1]:
                bounds.append(cut_point)
                start = cut_point
            else:
                start += radius
        bounds.append(end)
    return bounds


def _trailing_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling minimum over each value and the ``window_size - 1`` values before it."""
    window_min, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        window_min[step:] = np.minimum(window_min[step:], window_min[:-step])
        covered += step
    return window_min


def _chunk_text(text: bytes | None, radius: int) -> tuple[np.ndarray, list[int]]:
    bounds = chunk_bounds(text, radius) if text else [0]
    digests = [
        xxhash.xxh3_64_intdigest(text[start:end]) for start, end in pairwise(bounds)
    ]
    return np.array(digests, np.uint64).view(np.int64), bounds


def _common_prefix_length(left: bytes, right: bytes) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _extend_run(
    text: bytes, start: int, end: int, before: bytes, after: bytes
) -> tuple[int, int]:
    """Extend a run in both directions over whole words that match the first occurrence's context."""
    new_start = start - _common_prefix_length(
        before[::-1], text[max(start - len(before), 0) : start][::-1]
    )
    new_end = end + _common_prefix_length(after, text[end : end + len(after)])
    while (
        0 < new_start < start
        and not text[new_start - 1] <= _SPACE_BYTE < text[new_start]
    ):
        new_start += 1
    while (
        end < new_end < len(text)
        and min(text[new_end - 1], text[new_end]) > _SPACE_BYTE
    ):
        new_end -= 1
    return new_start, new_end


def _remove_runs(
    text: bytes | None, n_chunks: int, runs: list[dict] | None, min_bytes: int
) -> tuple:
    """Remove extended runs of at least ``min_bytes``, merging adjacent or overlapping spans."""
    if not runs:
        return text, n_chunks, 0, []
    spans = []
    for start, end in sorted(_extend_run(text, **run) for run in runs):
        if end - start < min_bytes:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    deduped_text = b"".join(text[end:start] for (_, end), (start, _) in gaps)
    return deduped_text, n_chunks, len(text) - len(deduped_text), spans
