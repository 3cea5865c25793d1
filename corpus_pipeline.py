"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Stages that modify text update ``n_chars`` and drop documents that become whitespace-only;
unmodified documents are kept, even if their text is null or empty. See each operator for how it handles null or
duplicate ids, duplicate rows and extra columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when, xxhash64

from ratingflow.llm import language, line_templates, packing, repeats, sharding, simhash
from ratingflow.llm.frames import unpack_rows
from ratingflow.llm.queries import NUM_SHARDS, read_corpus_table, build_sequence_plan
from ratingflow.llm.stages import (
    fingerprint_files,
    summarize_funnel,
    run_stages,
    get_or_write_table,
)
from ratingflow.session import build_session
from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those it cannot classify confidently."""
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, keeping them only in the first document."""
    return _apply_text_transform(docs, line_templates.drop_template_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text covered by any 50-byte substring that also occurs in an earlier document."""
    return _apply_text_transform(docs, repeats.drop_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a 2,048-token sequence."""
    return build_sequence_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the checkpoint directory."""
    *_, placed = run_stages(
        STAGES, read_corpus_table(spark, sf_dir), sf_dir, create_scratch_folder(spark)
    ).values()
    return placed


def run_resumable_pipeline(
    spark: SparkSession, sf_dir: str, folder: str, shards: int = NUM_SHARDS
) -> dict[str, DataFrame]:
    """Run the pipeline and return the ``documents``, each stage's table and the training ``sequences``, if any.

    Outputs are persisted in ``folder``. Sequences are shuffled and written to ``shards`` directories of similar size.

    A rerun on the same input files resumes after the last completed stage; changed files start a new run in a
    sibling directory. Use a different ``folder`` after changing a stage or the tokenizer.
    """
    docs = read_corpus_table(spark, sf_dir)
    fingerprint = fingerprint_files(spark, table_path(sf_dir, "documents"))
    folder = join_path(folder, f"corpus-{fingerprint}")
    tables = {"documents": docs, **run_stages(STAGES, docs, sf_dir, folder)}
    placed = tables.get("best_fit_packing")
    if placed is not None and not placed.isEmpty():
        write = partial(_write_sequences, placed, shards)
        tables["sequences"] = get_or_write_table(
            spark, join_path(folder, f"sequences-in-{shards}-shards"), write
        )
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and show how much data each stage retained."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument(
        "output", help="the folder that keeps every stage's table and the sequences"
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=NUM_SHARDS,
        help="folders of sequences; default: %(default)s",
    )
    args = parser.parse_args(argv)
    summarize_funnel(
        run_resumable_pipeline(build_session(), args.data_dir, args.output, args.shards)
    ).show(truncate=False)


def _write_sequences(placed: DataFrame, shards: int, path: str) -> None:
    sequences = packing.assemble_sequences(placed)
    sequence_id = col("sequence_id")
    sharding.write_shards(
        sharding.assign_shards(
            sequences, shards, xxhash64(sequence_id), length("ids"), sequence_id
        ),
        path,
    )


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that shortens ``text``.

    The original row is passed through as a struct, with ``text`` replaced by its byte length to detect changes.
    """
    row_struct = struct("*").withField("text", octet_length("text")).alias("row")
    transformed = transform(docs.select("doc_id", "text", row_struct))
    is_unchanged = octet_length("text").eqNullSafe(col("row.text"))
    filtered = transformed.filter(is_unchanged | col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return unpack_rows(filtered, "text")
    return unpack_rows(
        filtered,
        "text",
        n_chars=when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    )


if __name__ == "__main__":
    main()
