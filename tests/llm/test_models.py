"""Test the language model and the quality classifier against reference implementations and on held-out text."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lineweave.llm.context_mixing import END_OF_TEXT, ContextMixer, MixerConfig
from lineweave.llm.importance import (
    classify_quality,
    drop_low_quality,
    gumbel_top_k,
    compute_importance_weights,
)
from lineweave.llm.language_model import LanguageModel
from lineweave.llm.toxicity import select_toxic_markers
from tests.llm.corpora import (
    TextGenerator,
    frame,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
    split_words,
)

SMALL_MIXER_SHAPE = MixerConfig(table_bits=18)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def mixer():
    model = ContextMixer(SMALL_MIXER_SHAPE)
    model.learn([line.encode() + END_OF_TEXT for line in TextGenerator(1).lines(2000)])
    return model


def test_next_byte_probabilities_sum_to_one(mixer):
    for prefix in (b"Kalo mi", b"never seen"):
        bits = mixer.bits([prefix, *(prefix + bytes([byte]) for byte in range(256))])
        assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_outperform_uniform_weights_on_held_out_text(mixer):
    held_out = [line.encode() + END_OF_TEXT for line in TextGenerator(2).lines(200)]
    counts_only = mixer.contribution().copy()
    counts_only[math.prod(SMALL_MIXER_SHAPE.tables[0]) :] = 0
    learned_bits, uniform_bits = (
        ContextMixer(SMALL_MIXER_SHAPE, params).bits(held_out).sum()
        for params in (mixer.contribution(), counts_only)
    )
    assert learned_bits < 0.98 * uniform_bits and learned_bits < 2 * sum(
        map(len, held_out)
    )


@pytest.mark.parametrize(
    "frequent_bytes",
    [1 << 20, 2000, 0],
    ids=["all broadcast", "some joined", "all joined"],
)
def test_unigram_baseline_matches_reference_and_mixer_prefers_fluent_text(
    spark, monkeypatch, frequent_bytes
):
    monkeypatch.setattr("lineweave.llm.language_model.FREQUENT_BYTES", frequent_bytes)
    generator = TextGenerator(3)
    train_rows = with_edge_case_rows(generator.lines(1500))
    fluent_text = generator.text(100)
    rows = with_edge_case_rows(
        [fluent_text, fluent_text[::-1], generator.text(20_000), *generator.lines(20)]
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), END_OF_TEXT]
    )
    scores = (
        LanguageModel.train(frame(spark, train_rows), SMALL_MIXER_SHAPE)
        .score(frame(spark, rows))
        .collect()
    )
    assert sorted(row.doc_id for row in scores) == sorted(doc_id for doc_id, _ in rows)
    for row in scores:
        token_counts = [
            counts[token]
            for token in [*split_words(dict(rows)[row.doc_id]), END_OF_TEXT]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert -math.inf < row.score < 0
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scores}
    assert bits_per_byte[rows[0][0]] < 2.2 and bits_per_byte[rows[1][0]] > 5


def test_scores_are_independent_of_partitioning_and_row_order(spark, monkeypatch):
    monkeypatch.setattr("lineweave.llm.language_model.MODEL_BATCH_BYTES", 20_000)
    monkeypatch.setattr("lineweave.llm.language_model.LESSON_BYTES", 3000)
    rows = with_edge_case_rows(TextGenerator(5).lines(1000))
    scores = []
    for num_partitions in (1, 4, 32):
        docs_df = frame(spark, rows[:: 1 if num_partitions == 1 else -1]).repartition(
            num_partitions
        )
        scores.append(
            [
                score
                for _, score in collect_sorted_rows(
                    LanguageModel.train(docs_df, SMALL_MIXER_SHAPE).score(docs_df),
                    "doc_id",
                    "score",
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) and scores[
        0
    ] == pytest.approx(scores[2], rel=1e-6)


def test_code_lengths_match_bitwise_reference_mixer():
    config = MixerConfig(table_bits=25)
    train_texts = [line.encode() + END_OF_TEXT for line in TextGenerator(6).lines(20)]
    model = ContextMixer(config)
    model.learn(train_texts)
    codes = np.split(model._contexts._codes, model._contexts._code_bounds[1:-1])

    def iter_decisions(stream: bytes):
        padded = END_OF_TEXT * 7 + stream
        for i in range(7, len(padded)):
            for digit, bit_pos in product(codes[padded[i]].tolist(), range(4)):
                node = digit // 16 * 16 + (digit % 16 + 16 >> 4 - bit_pos)
                yield [
                    (padded[i - order : i], node) for order in config.orders
                ], node, bit_pos, digit >> 3 - bit_pos & 1

    bit_counts = Counter(
        (ctx, bit)
        for text in train_texts
        for contexts, *_, bit in iter_decisions(text)
        for ctx in contexts
    )
    for stream in (train_texts[0], TextGenerator(7).text(30).encode() + END_OF_TEXT):
        expected_bits = 0.0
        for contexts, node, bit_pos, bit in iter_decisions(stream):
            counts = [(bit_counts[ctx, 0], bit_counts[ctx, 1]) for ctx in contexts]
            weight_set = (
                4 * (sum(map(any, counts[:-1])) + min(sum(counts[-1]).bit_length(), 10))
                + bit_pos
            )
            logits = [
                math.log((ones + 0.25) / (zeros + 0.25)) for zeros, ones in counts
            ]
            mixed_logit = min(
                max(float(model._weights[:, weight_set] @ logits), -12), 12
            )
            error, curvature = model._map[:, int((node + 0.5) * 25 + mixed_logit)]
            probability = 1 / (
                1 + math.exp(-mixed_logit - error / (curvature + 4 + abs(error) / 2))
            )
            expected_bits -= math.log2(probability if bit else 1 - probability)
        assert model.bits([stream])[0] == pytest.approx(expected_bits, rel=2e-3)


def test_log_weights_match_ngram_count_reference(spark):
    def extract_ngrams(text) -> list:
        tokens = re.findall(
            rb"[!-/:-@\[-`{-~]+|[^\s!-/:-@\[-`{-~]+", (text or "").encode().lower()
        )
        tokens = [
            None if i and token == tokens[i - 1] else token
            for i, token in enumerate(tokens)
        ]
        return [*tokens, *pairwise(tokens)]

    generator = TextGenerator(8)
    rows = with_edge_case_rows(
        [*generator.lines(12), *(generator.junk(12) for _ in range(4))]
    )
    raw_counts, target_counts = (
        Counter(ngram for _, text in subset for ngram in extract_ngrams(text))
        for subset in (rows, rows[:8])
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 8)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 8)
        )
        for ngram in raw_counts
    }
    weights_df = compute_importance_weights(
        frame(spark, rows), frame(spark, rows[:8]), buckets=1 << 22
    )
    actual = dict(collect_sorted_rows(weights_df, "doc_id", "log_weight"))
    assert actual == pytest.approx(
        {
            doc_id: sum(map(log_ratios.get, extract_ngrams(text)))
            for doc_id, text in rows
        }
    )
    assert max(actual.values()) > 0.5 and min(actual.values()) < -0.5


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    (row,) = (
        LanguageModel.train(frame(spark, []), SMALL_MIXER_SHAPE)
        .score(frame(spark, [(1, "Ab  c")]))
        .collect()
    )
    assert row == (1, 3, 0, 0.0, pytest.approx(-48 * math.log10(2)), 8.0)


def test_quality_classifier_generalizes_to_unlabelled_documents(spark):
    generator = TextGenerator(4)
    sizes = [generator.random.randint(20, 300) for _ in range(600)]
    rows = with_edge_case_rows(
        generator.junk(size) if i % 5 == 1 else generator.text(size)
        for i, size in enumerate(sizes)
    )
    is_high_quality = {doc_id: i % 5 != 1 for i, (doc_id, _) in enumerate(rows[:600])}
    labels = [(doc_id, int(is_high_quality[doc_id]), None) for doc_id in range(400)]
    labels = spark.createDataFrame(
        [*labels, labels[0], (None, 1, 0), (500, None, None), (1, 1, 1), (9999, 0, 0)],
        LABELS_SCHEMA,
    )
    docs_df = frame(spark, rows)
    predictions = collect_sorted_rows(
        classify_quality(docs_df, labels), "doc_id", "kept"
    )
    is_kept = dict(predictions)
    assert len(predictions) == len(rows) and len(set(predictions)) == len(is_kept)
    assert all(is_kept[doc_id] for doc_id in range(400, 597) if is_high_quality[doc_id])
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id in range(400, 597)
                if not is_high_quality[doc_id]
            ]
        )
        < 0.2
    )
    assert collect_sorted_rows(
        drop_low_quality(docs_df, labels), "doc_id", "text"
    ) == sort_rows(row for row in rows if is_kept[row[0]])


@pytest.mark.parametrize(
    "max_examples", [1_000_000, 500], ids=["all labels", "a sample of them"]
)
def test_rejects_toxic_documents_regardless_of_fluency(spark, max_examples):
    generator = TextGenerator(6)
    toxic_words = ("grubnik", "snarfle", "blorp")
    toxic_ids = set(range(0, 1200, 8))
    rows = [
        (doc_id, generator.text(3000 if doc_id >= 1190 else 80))
        for doc_id in range(1200)
    ]
    rows = [
        (
            doc_id,
            (
                f"{text} {toxic_words[doc_id % 3].title()}! {text}"
                if doc_id in toxic_ids
                else text
            ),
        )
        for doc_id, text in rows
    ]
    labels = [
        (doc_id, None if doc_id % 16 == 0 else 1, int(doc_id in toxic_ids))
        for doc_id in range(800)
    ]
    predictions_df = classify_quality(
        frame(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=max_examples,
    )
    expected = [
        (doc_id, doc_id not in toxic_ids, doc_id in toxic_ids) for doc_id, _ in rows
    ]
    assert collect_sorted_rows(predictions_df, "doc_id", "kept", "toxic") == sort_rows(
        expected
    )


def test_rare_word_in_duplicated_toxic_text_is_not_flagged(spark):
    generator = TextGenerator(7)
    benign_texts = [generator.text(50) for _ in range(300)]
    toxic_texts = [f"{generator.text(50)} grubnik" for _ in range(10)]
    toxic_texts += [f"quillon {generator.text(50)} grubnik"] * 40
    labels_df = spark.createDataFrame(
        [(i, 1, int(i >= 300)) for i in range(350)], LABELS_SCHEMA
    )
    docs_df = frame(
        spark,
        [
            *enumerate(benign_texts + toxic_texts),
            (400, "ka quillon lo"),
            (401, "ka grubnik lo"),
        ],
    )
    predictions_df = classify_quality(docs_df, labels_df).where("doc_id >= 400")
    assert collect_sorted_rows(predictions_df, "doc_id", "toxic") == [
        (400, False),
        (401, True),
    ]


def test_detects_rare_toxic_words_and_unseen_variants(spark):
    # The toxic words are synthetic. The most frequent one appears in every toxic training example.
    generator = TextGenerator(8)
    rare_words = ("snarfle", "blorp", "zidwax")
    toxic_texts = [
        f"{generator.text(50)} grubnik {rare_words[i % 3]} dwerg{i}" for i in range(45)
    ]
    unlabelled = [
        f"{generator.text(50)} {words}"
        for words in (" ".join(rare_words), "dwergy dwergs dwergish", "ka")
    ]
    docs_df = frame(
        spark,
        list(
            enumerate(
                [*toxic_texts, *(generator.text(50) for _ in range(355)), *unlabelled]
            )
        ),
    )
    labels_df = spark.createDataFrame(
        [(i, 1, int(i < 45)) for i in range(400)], LABELS_SCHEMA
    )
    predictions_df = classify_quality(docs_df, labels_df).where("doc_id >= 400")
    assert collect_sorted_rows(predictions_df, "doc_id", "toxic") == [
        (400, True),
        (401, True),
        (402, False),
    ]


def test_rejects_rows_labelled_toxic_even_without_learned_markers(spark):
    generator = TextGenerator(9)
    docs_df = frame(spark, [(i, generator.text(30)) for i in range(100)])
    labels_df = spark.createDataFrame(
        [(i, 1, int(i < 5)) for i in range(100)], LABELS_SCHEMA
    )
    predictions_df = classify_quality(docs_df, labels_df, max_examples=20)
    assert collect_sorted_rows(predictions_df, "doc_id", "kept", "toxic") == sort_rows(
        (i, i >= 5, i < 5) for i in range(100)
    )


def test_benign_words_in_duplicated_toxic_text_are_not_selected_as_markers():
    # Document frequencies for a toxic word, a word from the duplicated text, a word that is too rare, and all others.
    toxic_counts = np.array([5000.0, 5000, 2, 100_000])
    benign_counts = np.array([0.0, 200, 0, 1_000_000])
    assert select_toxic_markers(toxic_counts, benign_counts, 10_000).tolist() == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0, 0)], [(0, 1, 1)]],
    ids=["no labels", "no good example", "only toxic"],
)
def test_keeps_all_rows_not_labelled_toxic_when_target_set_is_empty(spark, labels):
    rows = with_edge_case_rows(TextGenerator(5).lines(5))
    predictions_df = classify_quality(
        frame(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic}
    expected = [(doc_id, 0.0, doc_id not in toxic_ids) for doc_id, _ in rows]
    assert collect_sorted_rows(
        predictions_df, "doc_id", "log_weight", "kept"
    ) == sort_rows(expected)


def test_gumbel_top_k_samples_exactly_k_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, ln(3), 0D) AS log_weight"
    )
    result_pdf = (
        gumbel_top_k(weights_df, 0.05)
        .toPandas()
        .sort_values("sample_key", ascending=False)
    )
    assert result_pdf.kept.tolist() == [True] * 2000 + [False] * 38_000
    assert (result_pdf.log_weight[result_pdf.kept] > 0).mean() == pytest.approx(
        0.75, abs=0.03
    )
    assert gumbel_top_k(weights_df, 0).where("kept").isEmpty()
