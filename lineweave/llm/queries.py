"""Corpus operators with their production settings, each exposed as a function of ``(spark, folder)``.

The folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Tokenizer files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm.decontamination import find_contamination
from lineweave.llm.exact_duplicates import find_exact_duplicates, remove_whitespace
from lineweave.llm.importance import classify_quality
from lineweave.llm.jaccard_join import JaccardJoin
from lineweave.llm.language_model import LanguageModel
from lineweave.llm.lexical_search import Bm25Params, rank_documents
from lineweave.llm.line_chunks import remove_repeated_chunks
from lineweave.llm.packing import pack
from lineweave.llm.passages import find_repeated_passages
from lineweave.llm.simhash import find_near_duplicates
from lineweave.llm.token_counts import PieceAutomaton, count_tokens
from lineweave.llm.token_files import read_token_files, write_token_files
from lineweave.runtime.checkpoints import new_scratch_folder
from lineweave.runtime.parallel import repartition_if_few_files

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
HOLDOUT_CONDITION = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 7 = 2"

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    doc_id = keep_id AS kept,
    text_sha256
FROM contents
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_SEARCH_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), corpus AS (
    SELECT count(DISTINCT id) AS documents, count(*) AS all_terms FROM terms WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS own_terms, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * documents + 2) / (2 * df + 1))) AS bigint)
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * own_terms * documents // all_terms)))
    ) AS bigint) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS int) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full corpus, repartitioning it if it has few files."""
    return repartition_if_few_files(table(spark, folder, "documents"), "doc_id")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens; return each piece's position, checksum and ids."""
    return pack(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, window=1024
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(
        read_documents(spark, folder), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus and count the lines removed from each text."""
    return remove_repeated_chunks(
        read_documents(spark, folder).select("doc_id", "text"), count_as="removed_lines"
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching with a multilingual vocabulary."""
    automaton = PieceAutomaton.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    return count_tokens(read_documents(spark, folder), automaton)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and the amount of overlap."""
    return find_contamination(
        read_documents(spark, folder), table(spark, folder, "benchmark")
    ).drop("text_key")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        table(spark, folder, "documents"),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group (ignoring whitespace), the retained document's id and a text digest."""
    return find_exact_duplicates(
        read_documents(spark, folder),
        report={"text_sha256": F.sha2(remove_whitespace("text"), 256)},
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layout of the corpus packed into training sequences, one row per piece."""
    return pack_corpus(read_documents(spark, folder)).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    docs = read_documents(spark, folder)
    model = LanguageModel.train(docs.where(f"NOT {HOLDOUT_CONDITION}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.tokens}L AS train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight (targeting high-quality labels), keep flag and toxicity flag."""
    return classify_quality(
        read_documents(spark, folder), table(spark, folder, "labels")
    ).drop("text_key")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return passages of 50+ words that exactly or nearly duplicate an earlier document, with their sources."""
    return find_repeated_passages(read_documents(spark, folder)).drop("text_key")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct 3-word shingle count and its component at a Jaccard threshold of 0.9."""
    return JaccardJoin(
        read_documents(spark, folder), shingle_words=3, threshold=0.9
    ).components()


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_documents(spark, folder),
        table(spark, folder, "benchmark"),
        50,
        Bm25Params(k1=200, b=50),
    )
