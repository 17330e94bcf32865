"""Tests for the corpus pipeline and built-in queries on injected cases, empty tables and the sample tables."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lineweave.llm import queries
from lineweave.llm.corpus import ARROW_BATCH_BYTES, map_texts
from lineweave.runtime.checkpoints import written
from tests.llm.corpora import (
    NEEDS_TOKENIZERS,
    TextGenerator,
    frame,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)

pytestmark = NEEDS_TOKENIZERS

PER_DOCUMENT_QUERIES = [
    queries.simhash_components,
    queries.texts_without_repeated_lines,
    queries.word_piece_counts,
    queries.token_file_index,
    queries.exact_duplicate_groups,
    queries.language_model_scores,
    queries.quality_selection,
    queries.jaccard_components,
]
ALL_QUERIES = [
    *PER_DOCUMENT_QUERIES,
    queries.benchmark_leaks,
    queries.benchmark_search,
    queries.packing_layout,
    queries.shared_passages,
    corpus_pipeline.run,
]


def write_tables(spark, folder, docs, labels, benchmark_items) -> str:
    docs.selectExpr("*", "CAST(length(text) AS bigint) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), frame(spark, []).limit(0), [], []
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_map_texts_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return ({"size": [batch.nbytes]} for batch in batches)

    docs = spark.range(0, 300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = [
        size
        for (size,) in map_texts(
            docs, get_batch_sizes, "size bigint", batch_bytes=1 << 30
        ).collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 1.1 * ARROW_BATCH_BYTES


def test_each_stage_removes_its_injected_cases(spark, tmp_path, large_scale):
    generator = TextGenerator(1)
    footer = "\n".join(generator.lines(30))
    benchmark_item = generator.text(30)
    original = generator.text(3000)
    injected = {
        100: f"{generator.text(400)}\n{footer}",
        101: f"{generator.text(400)}\n{footer}",
        102: original,
        103: generator.edited(original, 1),
        104: f"{generator.text(200)} {benchmark_item} {generator.text(200)}",
    }
    low_quality = {doc_id: generator.junk(300) for doc_id in range(200, 220)}
    rows = [
        *with_edge_case_rows(generator.text(150) for _ in range(60)),
        *injected.items(),
        *low_quality.items(),
    ]
    labels = [(doc_id, int(doc_id not in low_quality), 0) for doc_id, _ in rows]
    folder = write_tables(
        spark, tmp_path, frame(spark, rows), labels, [(1, benchmark_item)]
    )
    docs = queries.table(spark, folder, "documents")
    stage_texts = [dict(rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = written(stage(spark, docs, folder))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.drop("text", "n_chars")
            .exceptAll(input_docs.drop("text", "n_chars"))
            .isEmpty()
        )
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    rejected, dropped_by_line_dedup, duplicates, contaminated = (
        before.keys() - after.keys()
        for before, after in zip(stage_texts, stage_texts[1:])
    )
    assert rejected <= low_quality.keys() and len(rejected) >= 15
    assert not dropped_by_line_dedup and [
        doc_id
        for doc_id in stage_texts[2]
        if stage_texts[2][doc_id] != stage_texts[1][doc_id]
    ] == [101]
    assert duplicates == {103, 58, 59} and contaminated == {104}
    assert (
        docs.count() == len(stage_texts[-1])
        and docs.where("NOT n_chars <=> length(text)").isEmpty()
    )
    pieces = corpus_pipeline.packing(spark, docs, folder)
    assert collect_sorted_rows(pieces.where("start = 0"), "doc_id") == sort_rows(
        (doc_id,) for doc_id in stage_texts[-1]
    )


def test_line_dedup_preserves_non_integer_length_column(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "'a\\nb' AS text", "'three' AS n_chars"
    )
    assert collect_sorted_rows(
        corpus_pipeline.line_dedup(spark, docs, ""), "text", "n_chars"
    ) == [("", "three"), ("a\nb", "three")]


def test_pipeline_keeps_one_document_per_multiline_duplicate_group(spark, tmp_path):
    generator = TextGenerator(2)
    originals = [
        "\n".join(generator.text(6000 // num_lines) for _ in range(num_lines))
        for num_lines in (2, 3, 5, 8, 13, 40)
    ]
    rows = list(
        enumerate(
            [*originals, *originals, *(generator.edited(text, 1) for text in originals)]
        )
    )
    pieces = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, frame(spark, rows), [], [])
    )
    assert collect_sorted_rows(pieces.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(len(originals))
    ]


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    return folder, dict(
        queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_queries_cover_sample_documents(spark, sample, query):
    folder, texts = sample
    doc_ids = sorted(row.doc_id for row in query(spark, folder).collect())
    assert (
        doc_ids == sorted(texts)
        if query in PER_DOCUMENT_QUERIES
        else doc_ids and set(doc_ids) <= texts.keys()
    )


def test_checksums_match_reference_tokenizer(spark, sample):
    folder, texts = sample

    def encode_documents(tokenizer_name: str, end_id: int) -> dict:
        encodings = Tokenizer.from_file(
            queries.get_tokenizer_path(tokenizer_name)
        ).encode_batch([*texts.values()], add_special_tokens=False)
        return {
            doc_id: np.array([*encoding.ids, end_id], "<u4")
            for doc_id, encoding in zip(texts, encodings)
        }

    word_bpe_ids = encode_documents("word_bpe_49k.json", 1)
    byte_bpe_ids = encode_documents("byte_bpe_50k.json", 0)
    for row in queries.token_file_index(spark, folder).collect():
        assert row.ids_crc32 == zlib.crc32(word_bpe_ids[row.doc_id])
    for row in queries.packing_layout(spark, folder).collect():
        assert row.ids_crc32 == zlib.crc32(
            byte_bpe_ids[row.doc_id][row.start : row.start + row.length]
        )


def test_exact_duplicate_groups_match_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert collect_sorted_rows(
        queries.exact_duplicate_groups(spark, str(folder)), "*"
    ) == sort_rows(expected)
