"""Tests for n-best segmentation against brute force and SentencePiece, and for round trips."""

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import expr, lit, try_element_at

from hardwood.llm import queries
from hardwood.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import documents, generate_text
from tests.support import records, values


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def enumerate_segmentations(text: str, processor) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (end, [processor.piece_to_id(text[:end])]) for end in range(1, len(text) + 1)
    ]
    if prefixes[0][1] == [processor.unk_id()]:
        prefixes[0] = 1, [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
        ]
    in_vocab = [
        (end, prefix) for end, prefix in prefixes if prefix != [processor.unk_id()]
    ]
    return [
        prefix + suffix
        for end, prefix in in_vocab
        for suffix in enumerate_segmentations(text[end:], processor)
    ]


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_n_best_segmentations_match_brute_force(spark, model, library, n_best):
    texts = ["a", "the cat is in", "to to to to", "  größe\n", "x🦩y 日本", "aaaaaaaa"]
    for row in records(
        encode_pieces(documents(spark, enumerate(texts)), model, n_best)
    ):
        candidates = enumerate_segmentations(
            f" {row['text']}".replace(" ", "▁"), library
        )
        top_scores = sorted(
            (model.scores[ids].sum() for ids in candidates), reverse=True
        )[:n_best]
        actual = row["segmentations"]
        assert [path["score"] for path in actual] == pytest.approx(top_scores)
        assert [model.scores[path["ids"]].sum() for path in actual] == pytest.approx(
            top_scores
        )
        assert len(
            {tuple(path["ids"]) for path in actual} & set(map(tuple, candidates))
        ) == len(top_scores)


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    # Build a synthetic protobuf model file: pieces over a two-letter alphabet with random scores.
    def encode_field(tag: bytes, content: bytes) -> bytes:
        return tag + bytes([len(content)]) + content

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(
            b"\x0a", encode_field(b"\x0a", text.encode()) + score_and_type
        )

    rng = random.Random(1)
    path = tmp_path / "unigram.model"
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text, -rng.uniform(1, 9), 1)
        for text in "▁ a b ▁a ab ba bb ▁ab aba".split()
    ]
    byte_fallback = b"\x98\x02\x01"
    identity_normalizer = encode_field(b"\x0a", b"identity")
    path.write_bytes(
        b"".join(pieces)
        + encode_field(b"\x12", byte_fallback)
        + encode_field(b"\x1a", identity_normalizer)
    )

    text = "abab bba aébb"
    model = PieceModel.load(path)
    expected = sentencepiece.SentencePieceProcessor(str(path)).nbest_encode_as_ids(
        text, 6
    )
    actual = encode_pieces(documents(spark, [(1, text)]), model, 6).first()[
        "segmentations"
    ]
    assert actual[0]["ids"] == expected[0]
    scores = [model.scores[ids].sum() for ids in expected]
    assert [segmentation["score"] for segmentation in actual] == pytest.approx(scores)


def test_encode_decode_round_trip_preserves_text(spark, model, library):
    texts = ["", None, " ", "a  b ", "b", "b", "\0\t\r\n", "▁ <s> <0x41>", "z" * 9000]
    texts.append(generate_text(1, 250_000))
    encoded_df = encode_pieces(
        documents(spark, [(None, text) for text in texts]), model
    )
    last_path_ids = try_element_at("segmentations", lit(-1))["ids"]
    actual = records(
        encoded_df.withColumn("decoded", decode_pieces(last_path_ids, model))
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert row["decoded"] == row["text"] and row["x`y"] == "extra"
        assert row["round_trip"] is (None if row["text"] is None else True)
        for path in row["segmentations"] or []:
            assert library.decode(path["ids"]) == row["text"]
    assert records(encode_pieces(documents(spark, []), model)) == []


def test_invalid_ids_decode_to_replacement_character(spark, model, library):
    word_id, lead_byte_id = library.piece_to_id(["▁the", "<0xC3>"])
    ids = expr(f"array(1, {word_id}, 0, NULL, -5, 99999, {lead_byte_id}, 2)")
    assert values(spark.range(1).select(decode_pieces(ids, model))) == [
        ("the" + "�" * 5,)
    ]


def test_all_documents_round_trip(spark, data_dir):
    valid_df = queries.piece_segmentations(spark, data_dir).filter(
        "round_trip AND n_tokens > 0"
    )
    assert valid_df.count() == queries.read_table(spark, data_dir, "documents").count()
