"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, make_text, words
from tests.support.compare import assert_rows, collect_rows

FOOTER = "\n".join(make_text(f"footer {line}", 6) for line in range(3))
LETTER = "\n".join(make_text(f"letter {line}", 30) for line in range(3))
CONFLICTING_COLUMNS = (
    "size",
    "copies",
    "kept",
    "removed_spans",
    "_others",
    "_key",
    "a.b",
)


def with_conflicting_columns(docs):
    with_length_df = docs.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture
def outputs(monkeypatch):
    """Capture each pipeline stage's input as an Arrow table, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs, sf_dir):
            stage_inputs[name] = docs.toArrow()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_pipeline_applies_every_stage(spark, tmp_path, outputs):
    valid_rows = [(n, make_text(n), "en", "web") for n in range(60)] + [
        (None, make_text(60), None, None)
    ]
    rows = [
        *valid_rows,
        (61, f"{make_text(61)}\n{FOOTER}"),
        (62, f"{make_text(62)}\n{FOOTER}"),
    ]
    rows += [(63, LETTER), (64, LETTER), (65, " ".join(words(7, 79))), valid_rows[0]]
    rows += [(70, None), (71, ""), (72, make_text(72).replace(" ", "$$$ "))]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    def get_input_ids(stage_name):
        return set(outputs[stage_name]["doc_id"].to_pylist())

    assert get_input_ids("quality_rules") - get_input_ids("line_dedup") == {70, 71, 72}
    assert get_input_ids("line_dedup") - get_input_ids("near_dedup") == {64}
    assert get_input_ids("near_dedup") - get_input_ids("source_mixing") == {65}
    assert len(outputs["source_mixing"]) == len(get_input_ids("source_mixing"))
    assert (
        62,
        make_text(62),
        "en",
        "web",
        len(make_text(62)),
        *CONFLICTING_COLUMNS,
    ) in collect_rows(outputs["near_dedup"])
    for table in outputs.values():
        assert table.schema == outputs["quality_rules"].schema
        assert {row[5:] for row in collect_rows(table)} == {CONFLICTING_COLUMNS}
    mixed_ids = outputs["byte_bpe"]["doc_id"].to_pylist()
    assert mixed_ids.count(None) == 3 and len(set(mixed_ids)) < len(
        get_input_ids("source_mixing")
    )
    assert_rows(
        tokens_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in mixed_ids],
    )


def test_downstream_stages_handle_unfiltered_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (3, make_text(1, 50_000))])
    )
    for name, stage in corpus_pipeline.STAGES[1:]:
        output_ids = sorted(row[0] for row in collect_rows(stage(spark, docs, "")))
        assert output_ids == ([3] if name == "source_mixing" else [1, 2, 3])


def test_handles_empty_input(spark, tmp_path):
    with_conflicting_columns(documents(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
