"""Distributed n-gram counting, with per-block lookup of corpus-wide counts.

The count table grows with the corpus, so it is never collected on a single node. Each block (a few
megabytes of text) sends its distinct n-grams and their local counts to shards, partitioned by the
n-gram's 64-bit hash. Each shard aggregates the counts and returns the totals in request order.
A block sends each n-gram only once, regardless of its frequency, and all data for a
(block, shard) pair is packed into a single row.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
)

from hardwood.llm.arrays import lengths_to_offsets, iter_group_slices
from hardwood.llm.rows import Store, text_bytes
from hardwood.operators.reshape import union_batches

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_START_TOKEN = np.uint64(1)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<int>, words binary,"
    " tokens binary, all_tokens long, train_tokens long, train_docs long"
)


class TrainingTotals(NamedTuple):
    """Document count, token count and vocabulary size of the training split."""

    docs: int
    tokens: int
    vocabulary: int


class TokenBlock:
    """A batch of documents as a flat array of token hashes, with an end token per document."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids = row["doc_ids"].values
        self.training = row["training"].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        buffer = pa.decompress(
            row["tokens"].as_buffer(), 4 * row["all_tokens"].as_py(), "zstd"
        )
        byte_planes = np.frombuffer(buffer, np.uint8).reshape(4, -1)
        token_ids = np.stack(byte_planes, axis=1).view(np.int32)[:, 0]
        self.hashes = np.frombuffer(row["words"].as_py(), np.uint64).take(token_ids)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, padding the start of each document."""
        keys = self.hashes
        for _ in range(order - 1):
            context = self.before(keys, _START_TOKEN) * _MULTIPLIER
            keys = (context ^ (context >> np.uint64(29))) + self.hashes
        return keys

    def counts_within_documents(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        salts = np.arange(len(self.lengths), dtype=np.uint64) * _MULTIPLIER
        keys = self.ngrams(order) + np.repeat(salts, self.lengths)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts.take(inverse)


class CountedCorpus:
    """A corpus split into token blocks, with training counts for all n-grams up to ``order``.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token.
    Each shard holds at most roughly ``shard_ngrams`` distinct n-grams.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        order: int,
        shard_ngrams: int,
        store: Store,
    ):
        texts = docs.select(
            col("doc_id").cast("long"),
            coalesce(training, lit(False)).alias("training"),
            concat(coalesce(text_bytes(), lit(b"")), lit(b" ")).alias("text"),
        )
        blocks = texts.mapInArrow(
            lambda batches: map(_tokenize, batches), _BLOCK_SCHEMA
        )
        self._blocks = store(blocks.withColumn("block", monotonically_increasing_id()))
        sums = (
            f"nvl(sum({name}), 0)"
            for name in ("train_docs", "train_tokens", "all_tokens")
        )
        train_docs, train_tokens, all_tokens = self._blocks.selectExpr(*sums).first()

        self._order = order
        self._count_type = np.min_scalar_type(train_tokens)
        shards = max(1, math.ceil(all_tokens / shard_ngrams))
        responses = [store(self._exchange(n, shards)) for n in range(1, order + 1)]
        self._answers = union_batches(*responses)
        vocab_size = (
            responses[0]
            .select("shard", "owned")
            .distinct()
            .agg(F.sum("owned"))
            .first()[0]
        )
        self.totals = TrainingTotals(train_docs, train_tokens, vocab_size or 0)

    def _exchange(self, order: int, shards: int) -> DataFrame:
        mapper = partial(
            _build_count_requests,
            order=order,
            shards=shards,
            count_type=self._count_type,
        )
        requests = self._blocks.mapInArrow(
            mapper, "block long, shard long, keys binary, own binary"
        )
        # Each shard streams its requests twice (aggregate, then look up) and holds only the totals.
        return (
            requests.repartition("shard")
            .withColumn("reading", explode(lit([1, 2])))
            .sortWithinPartitions("shard", "reading")
            .mapInArrow(
                partial(_resolve_count_requests, count_type=self._count_type),
                "block long, shard long, counts binary, owned long",
            )
            .withColumn("order", lit(order))
        )

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-token n-gram counts (one array per order)."""
        orders = range(1, self._order + 1)
        count_type = self._count_type

        def process_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock(block_rows.to_struct_array()[0])
            counts = []
            for order in orders:
                matching = responses.filter(
                    pc.equal(responses["order"], order)
                ).sort_by("shard")
                totals = _unpack(
                    matching["counts"].combine_chunks(), count_type
                ).astype(np.int64)
                counts.append(
                    totals.take(np.unique(block.ngrams(order), return_inverse=True)[1])
                )
            return func(block, counts)

        cogrouped = self._blocks.groupBy("block").cogroup(
            self._answers.groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, schema)


def _tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch into one block. Each text's trailing space yields its (empty) end token."""
    texts = pc.ascii_ltrim_whitespace(
        pc.ascii_lower(batch["text"].cast(pa.string(), safe=False))
    )
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    lengths = words.value_lengths().to_numpy()
    training = batch["training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": [training],
            "lengths": [lengths],
            "words": [hashes.tobytes()],
            "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "all_tokens": [int(lengths.sum())],
            "train_tokens": [int(lengths[training].sum())],
            "train_docs": [int(training.sum())],
        }
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` and pack each slice into a byte string."""
    buffers = [
        None,
        pa.py_buffer(np.int32(offsets * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.BinaryArray, dtype: np.dtype) -> np.ndarray:
    """Unpack byte strings into a single flat array of ``dtype``."""
    as_list = pa.ListArray.from_arrays([0, len(packed)], packed.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(as_list, b"")[0].as_py(), dtype)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    sort_indices = keys.argsort()
    keys = keys.take(sort_indices)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    cumsum = np.append(0, counts.take(sort_indices).cumsum(dtype=np.int64))
    return keys.take(starts), np.diff(cumsum.take(starts), append=cumsum[-1]).astype(
        counts.dtype
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, count_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (block, shard) pair, with its n-gram hashes and local training counts."""
    for batch in batches:
        for row in batch.to_struct_array():
            block = TokenBlock(row)
            is_training = np.repeat(block.training, block.lengths).astype(count_type)
            keys, counts = _sum_by_key(block.ngrams(order), is_training)
            shard_ids = np.int64(
                (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            )
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            ids = {
                "block": pa.repeat(row["block"], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
            }
            yield pa.record_batch(
                ids | {"keys": _pack(keys, offsets), "own": _pack(counts, offsets)}
            )


def _resolve_count_requests(
    batches: Iterator[pa.RecordBatch], count_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's counts in the first pass and emit requested totals in the second."""
    chunks = (
        batch[run]
        for batch in batches
        for run in iter_group_slices(batch["reading"].to_numpy())
    )
    for pass_number, requests in groupby(
        chunks, lambda chunk: chunk["reading"][0].as_py()
    ):
        if pass_number == 1:
            keys = np.empty(0, np.uint64)
            totals = np.empty(0, count_type)
        for request in requests:
            request_keys = _unpack(request["keys"], np.uint64)
            if pass_number == 1:
                counts = _unpack(request["own"], count_type)
                keys, totals = _sum_by_key(
                    np.append(keys, request_keys), np.append(totals, counts)
                )
                continue
            offsets = lengths_to_offsets(
                pc.binary_length(request["keys"]).to_numpy() // 8
            )
            packed_totals = _pack(totals.take(keys.searchsorted(request_keys)), offsets)
            response = request.select(["block", "shard"]).append_column(
                "counts", packed_totals
            )
            yield response.append_column(
                "owned", pa.repeat(np.count_nonzero(totals), len(response))
            )
