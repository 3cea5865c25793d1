"""Test that a staged pipeline resumes after an interruption and reruns when its input changes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ratingflow.llm.stages import summarize_funnel, run_stages
from tests.support import create_arrow_table, create_df, collect_sorted

SCHEMA = "doc_id bigint, text string"
ROWS = [(1, "é"), (2, None), (3, ""), (3, "")]


@pytest.fixture
def calls():
    return []


@pytest.fixture
def stages(calls):
    def drop_nulls(spark, docs, data_dir):
        calls.append("drop_nulls")
        return docs.dropna()

    def measure_text_length(spark, docs, data_dir):
        calls.append("measure")
        return docs.select("doc_id", length("text").alias("length"))

    return [("drop_nulls", drop_nulls), ("measure", measure_text_length)]


def test_reruns_only_the_incomplete_stage(spark, stages, calls, tmp_path):
    docs = create_df(spark, ROWS, SCHEMA)
    run_stages(stages, docs, "", str(tmp_path))
    [success_marker] = tmp_path.glob("measure/*/_SUCCESS")
    success_marker.unlink()
    for _ in range(2):
        tables = run_stages(stages, docs, "", str(tmp_path))
        assert collect_sorted(tables["measure"]) == [(1, 1), (3, 0), (3, 0)]
    assert calls == ["drop_nulls", "measure", "measure"]


def test_funnel_summary_counts_rows_and_bytes(spark):
    docs = create_df(spark, ROWS, SCHEMA)
    report = summarize_funnel(
        {"all": docs, "none": docs.limit(0), "ids": docs.drop("text")}
    )
    assert list(map(tuple, report.collect())) == [
        (0, "all", 4, 2),
        (1, "none", 0, 0),
        (2, "ids", 4, None),
    ]


def test_pipeline_reuses_stage_outputs_only_when_input_is_unchanged(
    spark, stages, calls, tmp_path, monkeypatch
):
    def run_pipeline() -> list[tuple]:
        return collect_sorted(
            corpus_pipeline.run_resumable_pipeline(
                spark, str(tmp_path), str(tmp_path / "work")
            )["measure"]
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pq.write_table(create_arrow_table(ROWS, SCHEMA), tmp_path / "documents.parquet")
    assert run_pipeline() == run_pipeline() == [(1, 1), (3, 0), (3, 0)]
    assert len(calls) == 2
    pq.write_table(
        create_arrow_table([(4, "another text")], SCHEMA),
        tmp_path / "documents.parquet",
    )
    assert run_pipeline() == [(4, 12)]
