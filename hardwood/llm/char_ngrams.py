"""Character n-gram feature hashing and training data sampling, shared by the text classifiers."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from hardwood.llm.rows import Store, text_bytes
from hardwood.operators.ranking import top_per_group

_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**18
# There are no letters or digits above this code point.
_LAST_CODE_POINT = 0x33FFF


class CharNgrams:
    """Hashes the character n-grams of lowercased words into ``2 ** bits`` buckets.

    A word is a run of characters from the given Unicode categories, padded with a boundary marker
    at both ends. Bucket 0 is reserved.
    """

    def __init__(self, shortest: int, longest: int, bits: int, categories: str):
        self.shortest = shortest
        self.longest = longest
        self.bits = bits
        self.categories = categories
        char_categories = map(
            unicodedata.category, map(chr, range(_LAST_CODE_POINT + 1))
        )
        self._in_word = np.array(
            [category[0] in categories for category in char_categories]
        )

    @property
    def size(self) -> int:
        return 2**self.bits

    def count(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-empty buckets for the full text and the n-gram count of each."""
        padded = (
            f" {(text or b'').decode(errors='replace').lower()}{' ' * self.longest}"
        )
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        if len(codes) <= _CHARACTERS_AT_ONCE:
            buckets, counts = np.unique(self._buckets(codes), return_counts=True)
        else:
            totals = np.zeros(self.size, np.int64)
            for start in range(0, len(codes) - self.longest, _CHARACTERS_AT_ONCE):
                chunk = codes[start : start + _CHARACTERS_AT_ONCE + self.longest]
                totals += np.bincount(self._buckets(chunk), minlength=self.size)
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        first_valid = int(buckets[0] == 0)
        return buckets[first_valid:].astype(np.int32), counts[first_valid:]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket for each n-gram start and length, or 0 if it is not within one word."""
        in_word = self._in_word.take(codes, mode="clip")
        symbols = codes * in_word + np.uint32(1)
        num_starts = len(codes) - self.longest
        hashes = np.uint32(0)
        interior_in_word = True
        ngram_hashes = []
        for length in range(1, self.longest + 1):
            hashes = (hashes ^ symbols[length - 1 :][:num_starts]) * _MULTIPLIER
            if length <= 2:
                is_valid = in_word[:num_starts] | in_word[length - 1 :][:num_starts]
            else:
                is_valid = interior_in_word = (
                    interior_in_word & in_word[length - 2 :][:num_starts]
                )
            if length >= self.shortest:
                ngram_hashes.append(hashes * is_valid)
        return np.concatenate(ngram_hashes) >> (32 - self.bits)

    def document_frequencies(self, docs: DataFrame) -> tuple[np.ndarray, int]:
        """Return the document frequency of each bucket and the total document count."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.size, np.int64)
            for batch in batches:
                totals[0] += len(batch)
                for text in batch.column(0).to_pylist():
                    totals[self.count(text)[0]] += 1
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "docs": totals[totals > 0]}
            )

        partial_counts_df = docs.select(text_bytes()).mapInArrow(
            count_partition, "bucket long, docs long"
        )
        bucket_counts = (
            partial_counts_df.groupBy("bucket")
            .agg(F.sum("docs").alias("docs"))
            .toArrow()
        )
        frequencies = np.zeros(self.size, np.int64)
        frequencies[bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "docs"
        ].to_numpy()
        return frequencies, int(frequencies[0])


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_per_label: int, materialize: Store
) -> DataFrame:
    """Deterministically sample up to ``max_per_label`` distinct texts for each label.

    ``labels`` has the columns ``text_hash`` and ``label``. Sampling uses only these columns and
    the result is broadcast, so the caller must ensure that label cardinality is low.
    """
    labels = materialize(labels.distinct())
    with_counts_df = labels.join(broadcast(labels.groupBy("label").count()), "label")
    # Hashes are uniform, so the smallest fall in a predictable range. Rank only that range.
    expected_rank = (col("text_hash") / 2.0**64 + 0.5) * col("count")
    candidates_df = with_counts_df.filter(expected_rank <= 2 * max_per_label + 100)
    ranked_df = top_per_group(
        candidates_df, ["label"], ["text_hash"], max_per_label, "place"
    )
    sample_keys_df = ranked_df.select("text_hash", "label")
    sample_df = docs.select(text_hash(), "text").join(
        broadcast(sample_keys_df), "text_hash"
    )
    return materialize(sample_df.distinct())
