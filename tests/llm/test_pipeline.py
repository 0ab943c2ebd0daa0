"""Tests for the corpus pipeline stages, run in sequence."""

import corpus_pipeline
from hardwood.session import materialize_as_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table
from tests.support import records, values, write_parquet

SCHEMA = DOCUMENTS_SCHEMA.plus("n_chars bigint")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    banner = generate_text("banner", 12)
    texts = {n: generate_text(n, 60) for n in range(24)}
    texts |= {n: f"{banner}\n{texts[n]}" for n in (0, 1)}
    texts |= {
        30: None,
        31: "42",
        32: "日本語のテキストです",
        33: texts[5],
        34: texts[6].upper(),
    }
    rows = [(n, text, "aa", "xyz"[n % 3], len(text or "")) for n, text in texts.items()]
    docs_df = table(spark, SCHEMA, [*rows, rows[2]])
    outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        outputs.append(sorted(records(docs_df), key=lambda row: row["doc_id"]))

    filtered_ids, line_deduped_ids, deduped_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in output] for output in outputs
    )
    assert filtered_ids == sorted([*range(24), 2, 33, 34])
    assert line_deduped_ids == sorted([*range(24), 2, 34])
    assert (outputs[1][1]["text"], outputs[1][1]["n_chars"]) == (
        generate_text(1, 60),
        len(generate_text(1, 60)),
    )
    assert deduped_ids == list(range(24))
    assert [sum(row["source"] == name for row in outputs[3]) for name in "xyz"] == [
        15,
        6,
        3,
    ]
    assert (
        {row["score"] for row in outputs[3]}
        == {row["copies"] for row in outputs[3]}
        == {"extra"}
    )
    assert encoded_ids == mixed_ids and all(
        row["round_trip"] and row["n_tokens"] for row in outputs[4]
    )


def test_repeated_short_line_is_kept_only_in_first_document(spark, tmp_path):
    # The copyright notice is synthetic test data.
    texts = [
        f"{generate_text(n, 9)}\nAll rights reserved.\n{generate_text(-n - 1, 9)}"
        for n in range(30)
    ]
    docs_df = table(spark, SCHEMA, enumerate([*texts, "All rights reserved."]))
    expected = [
        texts[0],
        *(f"{generate_text(n, 9)}\n{generate_text(-n - 1, 9)}" for n in range(1, 30)),
    ]
    deduped_df = corpus_pipeline.cut_repeated_lines(spark, docs_df, str(tmp_path))
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_line_deduplication_avoids_broadcast_joins(spark, tmp_path, staged_plans):
    docs_df = table(spark, SCHEMA, enumerate(["a\nb\na", "a\nb\nown"]))
    deduped_df = corpus_pipeline.cut_repeated_lines(spark, docs_df, str(tmp_path))
    assert values(deduped_df, "doc_id", "text") == [(0, "a\nb"), (1, "own")]
    assert any("Join" in plan for plan in staged_plans)
    assert not any("Broadcast" in plan for plan in staged_plans)
