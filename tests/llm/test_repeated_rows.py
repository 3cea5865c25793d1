"""Test that a heavily duplicated row (including its ID) is distributed across tasks without causing skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ratingflow.llm import frames, line_templates, repeats, warc
from tests.llm.corpus import documents, random_text

NUM_DUPLICATES = 900


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so Spark does not mitigate join skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def docs(unaided):
    rng = random.Random(21)
    texts = [random_text(rng, 30) for _ in range(100)]
    return documents(unaided, [*enumerate(texts), *[(None, texts[0])] * NUM_DUPLICATES])


def test_row_key_reuses_unique_ids_and_disambiguates_duplicate_ids(spark):
    unique_ids_df = frames.with_row_key(
        documents(spark, [(-1, "a"), (7, "a"), (None, None)])
    )
    assert sorted(row.key for row in unique_ids_df.collect()) == [-1, 7, frames.MAX_ID]
    duplicate_ids_df = frames.with_row_key(
        documents(spark, [(7, "a"), (7, "a"), (None, None), (frames.MAX_ID, "b")])
    )
    assert (
        len({row.key for row in duplicate_ids_df.union(duplicate_ids_df).collect()})
        == 4
    )


@pytest.mark.parametrize(
    "edit",
    [
        repeats.drop_repeats,
        lambda docs: line_templates.drop_template_lines(
            docs, line_templates.TemplateRules(2)
        ),
    ],
    ids=["passages", "lines"],
)
def test_all_duplicates_are_cleaned_without_partition_skew(docs, edit):
    result = (
        edit(docs)
        .select("doc_id", "text", spark_partition_id().alias("task"))
        .collect()
    )
    assert len(result) == NUM_DUPLICATES + 100 and all(
        (row.text == "") == (row.doc_id is None) for row in result
    )
    assert max(Counter(row.task for row in result).values()) < 0.7 * NUM_DUPLICATES


def test_duplicate_pages_are_distributed_across_archives(docs, tmp_path):
    pages_df = docs.select(
        col("doc_id").alias("page_id"), lit("").alias("url"), col("text").alias("html")
    )
    record_counts = [
        row.records
        for row in warc.write_archives(pages_df, str(tmp_path / "archives")).collect()
    ]
    assert (
        sum(record_counts) == NUM_DUPLICATES + 100
        and max(record_counts) < NUM_DUPLICATES / 4
    )
