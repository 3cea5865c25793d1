"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with digests.

Tokenizer files are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from ratingflow.llm import (
    alignment,
    bpe,
    collocations,
    extraction,
    language,
    line_templates,
    packing,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    warc,
)
from ratingflow.llm.frames import text_bytes
from ratingflow.sources.folders import join_path
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import table_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
EMBEDDING_SCALE = 1_024
QUERY_SAMPLE_INTERVAL = 100
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents by text hash into 40 shards of near-equal byte size, keeping duplicates in the same shard."""
    sized_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    sharded_df = sharding.assign_shards(
        sized_df, NUM_SHARDS, col("digest"), col("size"), col("doc_id")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    deduped_df = repeats.find_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded bytes."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    encoded_df = bpe.encode(
        docs, bpe.read_vocabulary(get_tokenizer_path(RANK_FILE)), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product, excluding itself."""
    vector = search.quantize(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector
    )
    return search.top_k(
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors_df
    )


def build_sequence_plan(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, with its token IDs and their checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(TOKENIZER_FILE)
    ).withColumn("ids_crc32", crc32("ids"))
    packed_df = packing.pack_pieces(chunks_df if keep_ids else chunks_df.drop("ids"))
    return packed_df.select(*sorted(packed_df.columns, key=lambda name: name == "ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, using bin completion to reduce the sequence count."""
    return build_sequence_plan(read_corpus_table(spark, data_dir), keep_ids=False)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and the removed line numbers."""
    return line_templates.drop_template_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component of near-duplicates."""
    components_df = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, plus the rule's ablation count if only one rule rejects it."""
    metrics_df = quality.build_quality_metrics(read_corpus_table(spark, data_dir))
    ablations_df = quality.compute_rule_ablations(
        metrics_df, [quality.STANDARD]
    ).select("bit", col("rule").alias("deciding_rule"), "decided_documents")
    flagged_df = quality.apply_policy(metrics_df, quality.STANDARD).withColumn(
        "base_failed", quality.MINIMAL.failures() != 0
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    # The ablation table has one row per rule, so it is small enough to broadcast.
    joined_df = flagged_df.join(
        broadcast(ablations_df), quality.STANDARD.failures() == col("bit"), "left"
    )
    return joined_df.select(
        *base_cols, "policy", "failed", "deciding_rule", "decided_documents"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise the archives and read the records back through the index."""
    scratch_dir = create_scratch_folder(spark)
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), join_path(scratch_dir, "whole")
    )
    records_df = warc.read_records(
        warc.read_index(
            warc.normalise_archives(archives, join_path(scratch_dir, "seekable"))
        )
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and return a digest of the aligned IDs."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    paths = get_tokenizer_path(TOKENIZER_FILE), get_tokenizer_path(PIECE_MODEL_FILE)
    aligned = alignment.align_tokenizers(
        read_corpus_table(spark, data_dir), *paths, store_groups_as=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return collocations.top_collocations(
        collocations.mine_phrases(read_corpus_table(spark, data_dir))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labeled synthetic layouts of the pages' own words."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    model = extraction.fit_content_model(extraction.generate_synthetic_pages(pages_df))
    extracted_df = extraction.extract_main_text(pages_df, model)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
