"""Tests for benchmark contamination and repeated passage detection, using brute-force references and injected cases."""

import re
import tracemalloc
from functools import cache
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineweave.llm import decontamination
from lineweave.llm.chaining import (
    GAP_COST,
    Match,
    align,
    compute_chain_scores,
    build_chains,
)
from lineweave.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    signature_bits,
)
from lineweave.llm.passages import remove_passages, find_repeated_passages
from lineweave.llm.words import SPLIT_PUNCTUATION, hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    frame,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
    split_words,
)


@given(st.lists(st.text("abé\x00.! \n", max_size=12), min_size=1, max_size=6))
def test_word_hashes_are_batch_independent_and_collision_free(texts):
    encoded = [text.encode() for text in texts]
    hashes = hash_words(encoded, SPLIT_PUNCTUATION)
    word_by_hash = {}
    for i, text in enumerate(encoded):
        for word, value in zip(
            re.findall(rb"[.!]+|[^.!\s]+", text), hashes.of_text(i), strict=True
        ):
            assert (
                value == hash_words([word], SPLIT_PUNCTUATION).values[0]
                and word_by_hash.setdefault(value, word) == word
            )


@given(
    st.lists(st.text("ab.! ", max_size=30).map(str.encode), max_size=5),
    st.integers(1, 9),
    st.integers(1, 5),
)
def test_hashes_are_independent_of_window_boundaries(texts, window, length):
    with patch("lineweave.llm.words.WINDOW", window):
        ngrams = hash_words(texts, SPLIT_PUNCTUATION).grams(length)
    expected = [
        hash_words([text], SPLIT_PUNCTUATION).grams(length).values.tolist()
        for text in texts
    ]
    assert [ngrams.of_text(i).tolist() for i in range(len(texts))] == expected
    assert len(ngrams.values) == sum(
        max(len(re.findall(rb"[.!]+|[ab]+", text)) - length + 1, 0) for text in texts
    )


def test_hashing_long_text_has_bounded_peak_memory():
    text = f"{TextGenerator(3).text(50_000)} ".encode() * 100
    tracemalloc.start()
    ngrams = hash_words([text], SPLIT_PUNCTUATION).grams(5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ngrams.values) == 5_000_000 - 4 and peak_bytes < 4 * len(text)


@cache
def extract_shingles(text, length: int) -> set:
    words = re.findall(r"[一-鿿]|[^\W一-鿿]+", (text or "").casefold())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


@pytest.fixture(params=["broadcast", "join", "join behind a full filter"])
def any_benchmark_size(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(decontamination, "INDEX_BYTES", -1)
    if request.param == "join behind a full filter":
        monkeypatch.setattr("lineweave.llm.summaries.FILTER_WORDS", 1)
        request.getfixturevalue("large_scale")


def test_contamination_matches_brute_force(spark, any_benchmark_size):
    generator = TextGenerator(1)
    items = list(
        enumerate(
            generator.text(size)
            for size in (5, 6, 9, 14, 14, 29, 30, 40, 54, 59, 120, 300, 900)
        )
    )
    leaks = [
        leak
        for _, text in items
        for leak in (
            text,
            f"“{text.upper().replace(' ', ', ')}”",
            generator.edited(text, 1),
            text[: len(text) * 5 // 6],
        )
    ]
    doc_texts = [
        f"{generator.text(size)} {leak} {generator.text(size)}"
        for leak in leaks
        for size in (0, 150)
    ]
    question = "请问下列哪一种动物生活在海洋里并且用肺呼吸"
    doc_texts += [
        "So, WHO wrote Moby Dick? Nobody.",
        "Who wrote Moby",
        f"第3题：{question}？答案是鲸。",
        question[:12],
    ]
    rows = with_edge_case_rows(
        [
            *doc_texts,
            f"{generator.text(40_000)} {' | '.join(leaks[:20])}",
            *generator.lines(50),
        ]
    )
    items += [items[3], (None, items[4][1]), (90, None), (91, ""), (92, "ka lo")]
    items += [(93, "Who wrote Moby Dick?"), (94, f"{question}的？")]
    shingles_by_item = {
        item_id: next(
            filter(None, (extract_shingles(text, n) for n in (5, 4, 3, 2, 1))), ()
        )
        for item_id, text in items
    }
    expected = [
        (doc_id, item_id, shared, len(shingles))
        for doc_id, text in rows
        for item_id, shingles in shingles_by_item.items()
        if shingles
        and (shared := len(extract_shingles(text, len(min(shingles))) & shingles))
        / len(shingles)
        >= 0.8
    ]
    assert [item_id for _, item_id, *_ in expected if item_id in (93, 94)] == [93, 94]
    assert any(shared < size for *_, shared, size in expected)
    docs = frame(spark, rows)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    contamination_df = find_contamination(docs, benchmark)
    assert collect_sorted_rows(
        contamination_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
    ) == sort_rows(expected)
    clean_rows = [row for row in rows if row[0] not in {hit[0] for hit in expected}]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark), "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_no_contamination_for_empty_documents_or_benchmark(spark, any_benchmark_size):
    docs = frame(spark, [(1, "ka lo mi")])
    benchmark = spark.createDataFrame(
        [(1, "ka lo mi"), (2, "?!")], "item_id bigint, text string"
    )
    assert find_contamination(docs.where("false"), benchmark).isEmpty()
    assert find_contamination(docs, benchmark.where("item_id = 2")).isEmpty()
    assert find_contamination(docs, benchmark.where("false")).isEmpty()


def test_large_benchmark_scans_documents_once_and_prunes_common_phrase_candidates(
    spark, monkeypatch
):
    generator = TextGenerator(2)
    phrase = "which of the following statements about this is true"
    items = [(i, f"{phrase} {generator.text(30)}") for i in range(600)]
    rows = [
        (i, f"{generator.text(50)} {phrase} indeed {generator.text(50)}")
        for i in range(600)
    ]
    rows += [(1000 + i, f"{generator.text(50)} {text}") for i, text in items[:20]]
    rows_read = spark.sparkContext.accumulator(0)
    candidate_dfs = []
    collected_columns = []
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    original_verified = decontamination._verified
    original_to_arrow = type(docs).toArrow

    def count_rows(texts):
        rows_read.add(len(texts))
        return texts

    monkeypatch.setattr(decontamination, "INDEX_BYTES", 10_000)
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: candidate_dfs.append(args[1]) or original_verified(*args),
    )
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    contamination_df = find_contamination(
        docs.withColumn(
            "text", F.arrow_udf(count_rows, "string").asNondeterministic()("text")
        ),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    assert collect_sorted_rows(contamination_df, "doc_id", "item_id") == [
        (1000 + i, i) for i in range(20)
    ]
    assert (
        rows_read.value == len(rows)
        and "text" not in collected_columns
        and candidate_dfs[0].count() < 40
    )


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    assert (
        signature_bits(1 << 16, 16, 0.8, 1e-9)
        > signature_bits(1 << 10, 16, 0.8, 1e-9)
        > signature_bits(1 << 10, 256, 0.8, 1e-9)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 15)),
        max_size=14,
    )
)
def test_fenwick_chaining_matches_quadratic_recurrence(matches):
    matches, best_scores = sorted(matches), []
    for match in matches:
        predecessors = [
            (prev, score)
            for prev, score in zip(matches, best_scores)
            if prev.x_end <= match.x and prev.y_end <= match.y
        ]
        gains = [
            score - GAP_COST * (match.x - prev.x_end + match.y - prev.y_end)
            for prev, score in predecessors
        ]
        best_scores.append(match.length + max([0, *gains]))
    assert [score for score, _ in compute_chain_scores(matches)] == best_scores
    assert (
        sorted(match for chain in build_chains(matches, 10) for match in chain)
        == matches
    )


def test_align_splits_low_identity_alignment_and_ignores_false_seed():
    left = [*range(20), *range(100, 115), *range(20, 25)]
    right = [*range(20), *range(200, 215), *range(20, 25)]
    chain = [Match(3, 3, 4), Match(25, 25, 4), Match(36, 36, 4)]
    assert list(align(left, right, chain, 0.8)) == [
        (0, 20, 0, 20, 0),
        (35, 40, 35, 40, 0),
    ]
    assert list(align(left, right, chain, 0.5)) == [(0, 40, 0, 40, 15)]


@pytest.mark.parametrize(
    "group_size",
    [10**9, 8, 1],
    ids=["no frequent seeds", "some frequent", "all frequent"],
)
def test_finds_spans_of_injected_passages_and_removes_them(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr("lineweave.llm.passages.PROBE_RATE", 1)
    monkeypatch.setattr("lineweave.llm.passages.SEEDS_PER_GROUP", group_size)
    monkeypatch.setattr("lineweave.llm.passages.CHAINS_PER_REQUEST", 4)
    generator, rows, expected = TextGenerator(2), [], []

    def add_document(
        passage: str,
        source_id: int | None = None,
        original: str | None = None,
        identity: float = 1.0,
    ) -> int:
        doc_id = len(rows)
        prefix, suffix = (
            " ".join(f"😀{side}{doc_id}x{i}" for i in range(doc_id * 7 % 40))
            for side in "ab"
        )
        rows.append((doc_id, f"{prefix}\n{passage}  {suffix}"))
        if source_id is not None:
            start, source_start = len(prefix) + 1, rows[source_id][1].index(
                original := original or passage
            )
            expected.append(
                (
                    doc_id,
                    start,
                    start + len(passage),
                    source_id,
                    source_start,
                    source_start + len(original),
                    identity,
                )
            )
        return doc_id

    frequent = generator.text(50)
    short = generator.text(49)
    long = generator.text(30_000)
    words = generator.words(100)
    near_duplicate = " ".join(
        [
            *words[:5],
            "swap",
            *words[6:30],
            "more",
            "words",
            *words[30:60],
            *words[62:94],
            "swap",
            *words[95:],
        ]
    )
    source_ids = {
        text: add_document(text)
        for text in (frequent, short, long, " ".join(words), "again " * 59 + "again")
    }
    for _ in range(40):
        add_document(frequent, source_ids[frequent])
    add_document(
        frequent.replace("k", "K").replace(" ", "\t\n"), source_ids[frequent], frequent
    )
    add_document(long, source_ids[long])
    add_document(near_duplicate, source_ids[" ".join(words)], " ".join(words), 0.94)
    add_document(short)
    add_document(f"{generator.text(60)} " * 3)
    rows += [*enumerate(EDGE_CASE_TEXTS * 2, len(rows)), rows[0], rows[7]]

    docs = frame(spark, rows)
    passages_df = find_repeated_passages(docs)
    assert collect_sorted_rows(
        passages_df,
        "doc_id",
        "start",
        "end",
        "source_id",
        "source_start",
        "source_end",
        "identity",
    ) == sort_rows(expected)
    spans = {doc_id: (start, end) for doc_id, start, end, *_ in expected}
    cleaned = [
        (
            doc_id,
            (
                text[: spans[doc_id][0]] + text[spans[doc_id][1] :]
                if doc_id in spans
                else text
            ),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        remove_passages(docs, passages_df), "doc_id", "text"
    ) == sort_rows(cleaned)


def test_finds_passage_whose_halves_first_occur_in_separate_documents(spark):
    generator = TextGenerator(3)
    first = generator.text(30)
    second = generator.text(30)
    passages_df = find_repeated_passages(
        frame(
            spark,
            list(enumerate([first, second, f"{first} {second}", f"{first} {second}"])),
        )
    )
    assert collect_sorted_rows(passages_df, "doc_id", "source_id", "n_words") == [
        (3, 2, 60)
    ]


def test_finds_long_repeated_word_run_after_shorter_run(spark):
    passages_df = find_repeated_passages(
        frame(spark, list(enumerate(["so " * 25, "so " * 80, "so " * 80])))
    )
    assert (2,) in collect_sorted_rows(passages_df, "doc_id")


def test_spans_cover_all_exact_repeats_despite_earlier_fragments(spark, large_scale):
    generator, texts = TextGenerator(4), []
    for trial in range(60):
        random_passages = [generator.words(size) for size in (50, 52, 75)]
        words = [
            *random_passages,
            generator.random.choices("abc", k=70),
            generator.words(1 + trial % 3) * 120,
        ][trial % 5]
        fragments = [
            words[start : start + generator.random.randint(10, 49)]
            for start in (0, 1, 5, 20, 30)
        ]
        first_occurrence = (
            [*fragments[3], "but", *fragments[0], "and", *words[:80]]
            if trial % 2
            else words[:80]
        )
        texts += [
            " ".join([generator.text(9), *part, generator.text(9)])
            for part in (*fragments, first_occurrence, words, words[-50:])
        ]
    spans = collect_sorted_rows(
        find_repeated_passages(frame(spark, list(enumerate(texts)))),
        "doc_id",
        "start",
        "n_words",
    )
    covered = {
        (doc_id, len(split_words(texts[doc_id][:start])) + i)
        for doc_id, start, size in spans
        for i in range(size)
    }
    first_seen, repeated = {}, set()
    for doc_id, words in enumerate(map(split_words, texts)):
        for start in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                repeated |= {(doc_id, i) for i in range(start, start + 50)}
    assert (
        len(repeated) > 5000
        and repeated <= covered
        and min(size for *_, size in spans) >= 50
    )


def test_edited_passage_recall_is_at_least_90_percent(spark):
    generator = TextGenerator(5)
    rows = []
    cases = [(60, 3), (60, 6), (60, 9), (100, 10), (100, 15), (1000, None)]
    for size, edits in cases:
        for _ in range(100):
            text = generator.text(size)
            evenly_edited = " ".join(
                word if i % 10 else "edit" for i, word in enumerate(text.split())
            )
            variants = text, generator.edited(text, edits) if edits else evenly_edited
            rows += enumerate(
                (
                    f"{generator.text(40)} {variant} {generator.text(40)}"
                    for variant in variants
                ),
                len(rows),
            )
    pairs = set(
        collect_sorted_rows(
            find_repeated_passages(frame(spark, rows)), "source_id", "doc_id"
        )
    )
    assert all(
        source_id % 2 == 0 and doc_id == source_id + 1 for source_id, doc_id in pairs
    )
    recall = {
        case: sum(source_id // 200 == case_index for source_id, _ in pairs)
        for case_index, case in enumerate(cases)
    }
    assert min(recall.values()) >= 90, recall
