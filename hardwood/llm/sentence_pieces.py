"""N-best SentencePiece encoding and decoding.

A segmentation's score is the sum of its piece scores. Pieces never cross word boundaries, so a
task builds the lattice only for the distinct words in a few megabytes of text. The N best
segmentations of a text can differ only in the N - 1 words with the smallest margin between their
best and second-best paths, so only those words are searched, regardless of text length.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame

from hardwood.llm.arrays import lengths_to_offsets, flatten_lists, iter_batch_slices
from hardwood.llm.piece_lattice import Lattice, PieceTrie
from hardwood.llm.rows import nondeterministic_arrow_udf, text_bytes, expand_struct

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 2**20
_RESULT_SCHEMA = (
    "segmentations array<struct<score: double, ids: array<int>>>, round_trip boolean"
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the bytes and score of each id, plus a trie for matching."""

    spellings: pa.BinaryArray
    scores: np.ndarray
    trie: PieceTrie

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model must use byte fallback and split on spaces. Its normalizer is not applied, so
        every text round-trips unchanged. Unigram scores are log probabilities and are used as is.
        BPE models provide only merge ranks, which are converted to log probabilities using Zipf's
        law, so the best path may differ from the result of standard BPE merging.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        piece_bytes = [b""] * len(processor)
        ids = {}
        byte_ids = np.full(256, -1, np.int32)
        all_ids = list(range(len(processor)))
        for piece_id, piece in zip(all_ids, processor.id_to_piece(all_ids)):
            if processor.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[ord(piece_bytes[piece_id])] = piece_id
            elif processor.is_unknown(piece_id):
                piece_bytes[piece_id] = "\N{REPLACEMENT CHARACTER}".encode()
            elif not (processor.is_control(piece_id) or processor.is_unused(piece_id)):
                piece_bytes[piece_id] = piece.replace(
                    "\N{LOWER ONE EIGHTH BLOCK}", " "
                ).encode()
                ids[piece_bytes[piece_id]] = piece_id
        if (byte_ids < 0).any() or any(b" " in piece.lstrip(b" ") for piece in ids):
            raise ValueError(
                f"{path} must have byte fallback, and no piece that spans two words."
            )
        scores = np.array(processor.get_score(all_ids))
        are_merge_ranks = (scores == scores.round()).all()
        if are_merge_ranks:
            ranks = np.full(len(scores), len(ids) + 1)
            ranks[list(ids.values())] = np.arange(1, len(ids) + 1)
            scores = -np.log(ranks * (1 / ranks).sum())
        return cls(pa.array(piece_bytes, pa.binary()), scores, PieceTrie(ids, byte_ids))


def encode_pieces(docs: DataFrame, model: PieceModel, n_best: int = 3) -> DataFrame:
    """Add the ``n_best`` ``segmentations`` of each full text, each with ``score`` and ``ids``.

    Segmentations are sorted best first with deterministic tie-breaking; short texts may have fewer.
    A space is prepended to the text, and out-of-vocabulary characters fall back to bytes.
    ``round_trip`` indicates whether every segmentation decodes to the original text. An empty text
    yields one segmentation with no ids, and a null text yields nulls. Rows are encoded
    independently, with no shuffle.
    """
    if n_best < 1:
        raise ValueError("n_best must be 1 or more.")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for batch_slice in iter_batch_slices(sizes, _BATCH_BYTES):
                yield _encode(texts[batch_slice].cast(pa.binary()), model, n_best)

    return expand_struct(
        docs, nondeterministic_arrow_udf(encode, _RESULT_SCHEMA)(text_bytes())
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, stripping the leading space added by encoding.

    Control ids are skipped. Unknown, null and out-of-range ids decode to the replacement
    character, as do invalid UTF-8 bytes. A null array decodes to null.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            for batch_slice in iter_batch_slices(sizes, _BATCH_BYTES):
                texts = _decode(id_lists[batch_slice], model).to_pylist()
                decoded = [text and text.decode(errors="replace") for text in texts]
                yield pa.array(decoded, pa.string())

    return nondeterministic_arrow_udf(decode, "string")(ids)


def _decode(id_lists: pa.ListArray, model: PieceModel) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown = (ids < 0) | (ids >= len(model.spellings))
    pieces = model.spellings.take(
        pa.array(ids, mask=unknown if unknown.any() else None)
    )
    pieces = (
        pieces.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        if unknown.any()
        else pieces
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _encode(texts: pa.BinaryArray, model: PieceModel, n_best: int) -> pa.StructArray:
    contents = texts.to_pylist()
    segmented = _segment([text for text in contents if text], model, n_best)
    empty = [(0.0, np.empty(0, np.int32))]
    results = [
        next(segmented) if text else [] if text is None else empty for text in contents
    ]
    scores = pa.array([score for paths in results for score, _ in paths], pa.float64())
    ids = pa.array([ids for paths in results for _, ids in paths], pa.list_(pa.int32()))

    decoded = iter(_decode(ids, model).to_pylist())
    round_trip = [
        None if text is None else set(islice(decoded, len(paths))) == {text}
        for text, paths in zip(contents, results)
    ]
    segmentations = pa.ListArray.from_arrays(
        lengths_to_offsets([len(paths) for paths in results]),
        pa.StructArray.from_arrays([scores, ids], ["score", "ids"]),
        mask=texts.is_null(),
    )
    columns = [segmentations, pa.array(round_trip, pa.bool_())]
    return pa.StructArray.from_arrays(columns, ["segmentations", "round_trip"])


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, list[int]]:
    """Return dictionary-encoded words, including leading spaces, and each text's word offsets."""
    data = b" " + b" ".join(texts)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.concatenate(([True], is_space[1:] & ~is_space[:-1], [True]))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), word_offsets.searchsorted(text_offsets).tolist()


def _segment(
    texts: list[bytes], model: PieceModel, n_best: int
) -> Iterator[list[tuple[float, np.ndarray]]]:
    """Yield the N best (score, ids) pairs for each text. Texts must be non-empty."""
    encoded, text_offsets = _split_words(texts)
    lattice = Lattice(encoded.dictionary, model.trie, model.scores)
    word_ids = encoded.indices.to_numpy()
    best_ids, word_offsets = flatten_lists(lattice.best.take(encoded.indices))
    for start, end in zip(text_offsets, text_offsets[1:]):
        text_words = word_ids[start:end]
        margins = lattice.margins.take(text_words)
        k = min(max(n_best - 1, 1), len(text_words))
        candidates = np.flatnonzero(margins <= np.partition(margins, k - 1)[k - 1])
        positions = start + np.sort(
            candidates[margins[candidates].argsort(kind="stable")[:k]]
        )
        fixed_spans = zip(
            word_offsets[[start, *positions + 1]], word_offsets[[*positions, end]]
        )
        parts = [None] * (2 * k + 1)
        parts[::2] = [
            best_ids[span_start:span_end] for span_start, span_end in fixed_spans
        ]

        best_score = float(lattice.scores.take(text_words).sum())
        segmentations = []
        for loss, ids_per_word in islice(
            lattice.paths(word_ids[positions].tolist()), n_best
        ):
            parts[1::2] = ids_per_word
            segmentations.append(
                (best_score - loss, np.concatenate(parts, dtype=np.int32))
            )
        yield segmentations
