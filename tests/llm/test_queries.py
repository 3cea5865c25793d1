"""Test the built-in queries and the corpus pipeline on the smallest dataset and on empty tables."""

import hashlib
import html
import math
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratingflow.llm import __main__ as command_line
from ratingflow.llm import bpe, queries, queries_sql
from ratingflow.llm.line_templates import TemplateRules
from ratingflow.sources.scratch import materialize
from tests.llm import (
    test_alignment,
    test_bpe,
    test_collocations,
    test_line_templates,
    test_packing,
    test_quality,
    test_repeats,
    test_search,
    test_simhash,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
)

TABLES = ("documents", "embeddings", "pages")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUERIES = [corpus_pipeline.run, *command_line.QUERIES]


def run_all(spark, folder) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, str(folder)).collect(), QUERIES),
            )
        )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def result(spark, folder):
    return run_all(spark, folder)


@pytest.fixture(scope="module")
def table(folder):
    return pq.read_table(folder / "documents.parquet").to_pydict()


@pytest.fixture(scope="module")
def rows(table):
    return list(zip(table["doc_id"], table["text"]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS),
    ],
    ids=["embeddings", "pages", "phrases"],
)
def test_query_matches_reference_sql(result, folder, query, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
        assert sort_rows(result[query]) == sort_rows(conn.sql(sql).fetchall()) != []


def test_shards_are_balanced_and_duplicates_are_colocated(result, rows):
    sharded = result[queries.document_shards]
    texts = dict(rows)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in rows
    ]
    assert sort_rows(row[:4] for row in sharded) == sort_rows(expected)
    assert len({(texts[row.doc_id], row.shard) for row in sharded}) == len(
        set(texts.values())
    )
    shard_sizes, group_sizes = Counter(), Counter()
    for row in sharded:
        shard_sizes[row.shard] += row.size
        group_sizes[texts[row.doc_id]] += row.size
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 40 + max(
        group_sizes.values()
    )


def test_predicts_language_of_held_out_documents(result, table):
    labels = dict(zip(table["doc_id"], table["lang"]))
    predictions = result[queries.document_languages]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.95 * len(is_correct)


def test_repeated_passages_match_brute_force(result, rows):
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, spans, deduplicated in test_repeats.brute_force(rows, 50)
    ]
    assert sort_rows(result[queries.repeated_passages]) == expected


def test_token_digests_match_reference_encoder(result, rows):
    encode = test_bpe.build_reference_encoder(
        bpe.read_vocabulary(queries.get_tokenizer_path(queries.RANK_FILE))
    )
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in rows
    ]
    assert sort_rows(result[queries.token_round_trip]) == sort_rows(expected)


def test_all_chunks_are_packed_near_optimally(result, rows):
    packed_rows = result[queries.packed_documents]
    chunks = test_packing.expected_pieces(
        rows, queries.get_tokenizer_path(queries.TOKENIZER_FILE), 2_048
    )
    assert sort_rows(row[:5] for row in packed_rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    assert (
        test_packing.validate_and_count_sequences(packed_rows, 2_048)
        <= 1.02 * sum(row.length for row in packed_rows) / 2_048 + 1
    )


def test_boilerplate_and_near_duplicates_match_brute_force(result, rows):
    cleaned = test_line_templates.brute_force(rows, TemplateRules(), keep_first=True)
    assert sort_rows(result[queries.documents_without_boilerplate]) == cleaned
    components = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.brute_force(rows)
    ]
    assert sort_rows(result[queries.near_duplicate_components]) == components


def test_quality_verdicts_match_metrics_and_labels(result, rows, folder):
    verdicts = result[queries.quality_verdicts]
    expected = [
        (doc_id, *test_quality.reference_quality_metrics(text)) for doc_id, text in rows
    ]
    assert sort_rows(row[:6] for row in verdicts) == sort_rows(expected)
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in verdicts
    )
    assert not any(row.kept and row.base_failed for row in verdicts)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_tokenizer_alignment_matches_reference_libraries(result, rows):
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()))
        for row in test_alignment.brute_force(rows)[0]
    ]
    assert sort_rows(result[queries.tokenizer_alignment]) == expected


def test_collocations_match_brute_force(result, table):
    phrases = test_collocations.brute_force(
        zip(table["doc_id"], table["text"], table["lang"])
    )
    assert sort_rows(
        result[queries.phrase_collocations]
    ) == test_collocations.rank_phrases(phrases, 2_000)


def test_page_texts_match_article_content(result, folder):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(folder / "pages.parquet").to_pylist()
    assert sort_rows(result[queries.page_texts]) == sort_rows(
        map(build_expected_row, pages)
    )


def test_nearest_embeddings_handles_outlier_components_in_candidates_and_queries(
    spark, folder, tmp_path
):
    embeddings = pq.read_table(folder / "embeddings.parquet")
    rows = embeddings.to_pylist()
    for remainder, component in ((0, 3), (7, 5)):
        next(row for row in rows if row["vec_id"] % 100 == remainder)["embedding"][
            component
        ] = 1.5e6
    pq.write_table(
        pa.Table.from_pylist(rows, embeddings.schema), tmp_path / "embeddings.parquet"
    )
    vectors = {
        row["vec_id"]: [math.floor(1_024 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    actual = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == test_search.brute_force(
        query_vectors, vectors, 10, skip_own_id=True
    )


def test_archived_pages_with_many_duplicates_match_reference(spark, folder, tmp_path):
    pages = pq.read_table(folder / "pages.parquet").sort_by("page_id")
    contents = pages["html"].to_pylist()
    contents = [
        [contents[5], text, text, "<p>short", text, contents[5]][n % 6]
        for n, text in enumerate(contents)
    ]
    pq.write_table(
        pages.drop_columns("html").append_column("html", [contents]),
        tmp_path / "pages.parquet",
    )
    expected, first_id_by_payload = [], {}
    for page_id, payload in zip(
        pages["page_id"].to_pylist(), map(str.encode, contents)
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha256(payload), *record))
    assert sort_rows(queries.archived_pages(spark, str(tmp_path)).collect()) == expected


def test_no_query_truncates_multi_megabyte_text(spark, folder, table, tmp_path):
    rng = random.Random(20)
    words = " ".join(table["text"]).split()[:20_000]
    text = (
        "\n".join(" ".join(rng.choices(words, k=100)) for _ in range(5_000))
        + "\nvery last words" * 40
    )
    size, suffix = len(text.encode()), text[-2_000:]
    docs = {"doc_id": [1, 2], "text": [text, suffix], "lang": ["en"] * 2}
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    page = f"<article><h1>Title</h1><p>{html.escape(text)}</p></article>"
    pq.write_table(
        pa.table({"page_id": [1], "url": ["/"], "html": [page]}),
        tmp_path / "pages.parquet",
    )
    pq.write_table(
        pq.read_schema(folder / "embeddings.parquet").empty_table(),
        tmp_path / "embeddings.parquet",
    )
    outputs = {query: sorted(rows) for query, rows in run_all(spark, tmp_path).items()}

    assert size > 3_000_000
    assert outputs[queries.document_shards][0].size == size + 16
    assert {row.lang_pred for row in outputs[queries.document_languages]} == {"en"}
    assert [row.n_removed for row in outputs[queries.repeated_passages]] == [
        0,
        len(suffix.encode()),
    ]
    assert outputs[queries.token_round_trip][0].decoded_sha256 == sha256(text.encode())
    assert outputs[queries.documents_without_boilerplate][0].text == text
    assert (
        outputs[queries.near_duplicate_components][0].fingerprint
        == f"{test_simhash.reference_simhash(text):016x}"
    )
    assert outputs[queries.quality_verdicts][0].n_words == len(text.split())
    assert outputs[queries.archived_pages][0].payload_digest == sha256(page.encode())
    assert (
        outputs[queries.tokenizer_alignment][0][1:3]
        == test_alignment.align_one(text)[:2]
    )
    assert ("very last words", 80) in {
        (row.phrase, row.a) for row in outputs[queries.phrase_collocations]
    }
    assert outputs[queries.page_texts][0].text == " ".join(["Title", *text.split()])
    num_tokens = (
        len(Tokenizer.from_file(test_alignment.BYTE_LEVEL).encode(text).ids) + 1
    )
    for query in (queries.packed_documents, corpus_pipeline.run):
        assert (
            sum(row.length for row in outputs[query] if row.doc_id == 1) == num_tokens
        )


def test_written_sequences_decode_to_cleaned_texts(spark, folder, tmp_path):
    corpus_pipeline.main([str(folder), str(tmp_path), "--shards", "3"])
    tables = corpus_pipeline.run_resumable_pipeline(
        spark, str(folder), str(tmp_path), shards=3
    )
    sequences = {row.sequence_id: row for row in tables["sequences"].collect()}
    assert len(list(tmp_path.glob("*/sequences-*/*/shard=*"))) == 3
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 2_048 for row in sequences.values()
    )

    tokens_by_doc = {}
    for chunk in sorted(tables["best_fit_packing"].drop("ids").collect()):
        sequence = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            sequence[chunk.offset : chunk.offset + chunk.length].tolist()
        )
    decode = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.TOKENIZER_FILE)
    ).decode
    cleaned = dict(tables["suffix_array_dedup"].select("doc_id", "text").collect())
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == cleaned


def test_pipeline_retains_most_documents_and_reduces_sequence_count(result, rows):
    cleaned = result[corpus_pipeline.run]
    raw = result[queries.packed_documents]
    assert 0.7 * len(rows) < len({row.doc_id for row in cleaned}) < len(rows)
    assert test_packing.validate_and_count_sequences(
        cleaned, 2_048
    ) < test_packing.validate_and_count_sequences(raw, 2_048)


def test_cli_writes_query_output(spark, result, folder, tmp_path):
    command_line.main(["nearest_embeddings", str(folder), str(tmp_path / "out")])
    assert sort_rows(spark.read.parquet(str(tmp_path / "out")).collect()) == sort_rows(
        result[queries.nearest_embeddings]
    )


def test_empty_tables_return_empty_results(spark, folder, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(folder / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not any(run_all(spark, tmp_path).values())


def test_each_stage_removes_only_its_injected_defects(spark):
    rng = random.Random(18)
    clean_texts = [random_text(rng, 600) for _ in range(8)]
    passage = random_text(rng, 60)
    texts = dict(
        enumerate(
            f"{text}\nRead {i} more stories" for i, text in enumerate(clean_texts)
        )
    )
    texts |= {10: "404 ...", 11: clean_texts[1] + " extra"}
    texts |= {12: f"first {passage}.", 13: f"second {passage}!", 14: passage[9:150]}
    docs = documents(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    expected_changes = [
        {10: None},
        dict(enumerate(clean_texts[1:], start=1)),
        {11: None},
        {13: "second!", 14: None},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        docs = materialize(stage(spark, docs, ""))
        actual = docs.collect()
        assert sort_rows(row[:5] for row in actual) == [
            (n, text, "en", "web", len(text)) for n, text in texts.items()
        ]
        assert_passed_through(actual)
    assert {
        row.doc_id for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == set(texts)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rng = random.Random(19)
    input_rows = with_edge_case_rows(random_text(rng, 80) for _ in range(5))
    docs = documents(
        spark,
        [
            (doc_id, text, "en" if doc_id else None, None, None)
            for doc_id, text in input_rows
        ],
        DOCUMENTS_SCHEMA,
    )
    with ThreadPoolExecutor(5) as pool:
        *filtered_dfs, packed_df = pool.map(
            lambda named_stage: materialize(named_stage[1](spark, docs, "")),
            corpus_pipeline.STAGES,
        )
    # The third text is duplicated under a smaller doc_id.
    canonical_rows = {
        *input_rows[:2],
        *input_rows[3:5],
        (input_rows[1][0], input_rows[2][1]),
    }
    for filtered_df in filtered_dfs:
        assert filtered_df.dtypes == docs.dtypes
        assert canonical_rows <= {row[:2] for row in filtered_df.collect()}
    assert packed_df.filter("piece = 0").count() == len(input_rows)
