"""Tests for token counts, token files and packing, using round trips and the ``tokenizers`` library as a reference."""

import random
import subprocess
import sys
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lineweave.llm import simple8b
from lineweave.llm.corpus import broadcast_object
from lineweave.llm.packing import WindowCapacityTree, pack, build_sequences
from lineweave.llm.queries import get_tokenizer_path
from lineweave.llm.token_counts import PieceAutomaton, count_tokens
from lineweave.llm.token_files import parse_segment, read_token_files, write_token_files
from lineweave.llm.tokenizing import Encoder
from tests.llm.corpora import (
    NEEDS_TOKENIZERS,
    SYLLABLES,
    TextGenerator,
    frame,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)

pytestmark = NEEDS_TOKENIZERS

EDGE_CASE_FRAGMENTS = [
    *"aZs'.,!1 \n\t\r\x1c\x85\xa0 ᠎   　́Σİà€😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def count_greedy_pieces(word: str, pieces: set[str]) -> int:
    count, max_length = 0, max(map(len, pieces), default=0)
    while word:
        size = next(
            (
                size
                for size in range(max_length, 0, -1)
                if "##" * bool(count) + word[:size] in pieces
            ),
            None,
        )
        if size is None:
            return 0
        word, count = word[size:], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=20),
    st.text("abé", min_size=1, max_size=14),
)
def test_automaton_count_equals_greedy_longest_match(pieces, word):
    assert PieceAutomaton.from_pieces(pieces).count(
        word.encode()
    ) == count_greedy_pieces(word, pieces)


def test_token_counts_match_greedy_wordpiece(spark):
    pieces = {
        *SYLLABLES,
        *(f"##{piece}" for piece in SYLLABLES[1:]),
        "kalom",
        "kalo",
        "##mirentu",
        "##mir",
        "x",
        "##xx",
        "##x",
    }
    rows = with_edge_case_rows(TextGenerator(1).lines(300))
    counts = {
        doc_id: [
            count_greedy_pieces(word.decode(), pieces)
            for word in (text or "").encode().split()
        ]
        for doc_id, text in rows
    }
    expected = [
        (
            doc_id,
            len(counts[doc_id]),
            sum(n or 1 for n in counts[doc_id]),
            counts[doc_id].count(0),
        )
        for doc_id, _ in rows
    ]
    assert collect_sorted_rows(
        count_tokens(frame(spark, rows), PieceAutomaton.from_pieces(pieces)), "*"
    ) == sort_rows(expected)


def test_byte_level_vocabulary_has_no_unknown_words():
    automaton = PieceAutomaton.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    assert automaton.count(b"language") == 1
    assert all(
        automaton.count(word) for word in random.Random(1).randbytes(20_000).split()
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr("lineweave.llm.tokenizing.REMEMBERED_WORDS", 500)
    rng = random.Random(2)
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(500)
        ]
        ids, offsets = encoder.encode([text.encode() for text in texts], 7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_broadcast_encoder_works_without_package_installed(spark, tmp_path):
    broadcast_encoder = broadcast_object(
        spark, Encoder(get_tokenizer_path("byte_bpe_50k.json"))
    )
    script = "import pickle, sys; print(*pickle.load(open(sys.argv[1], 'rb')).encode([b'! !'], 7)[0])"
    assert (
        subprocess.check_output(
            [sys.executable, "-E", "-c", script, broadcast_encoder._path], cwd=tmp_path
        )
        == b"0 5145 7\n"
    )


def test_encoder_uses_full_texts_when_tokens_span_words(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "new york": 1}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(";")
    tokenizer.save(str(tmp_path / "cities.json"))
    assert Encoder(str(tmp_path / "cities.json")).encode([b"new york;rome", b""], 9)[
        0
    ].tolist() == [1, 0, 9, 9]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_packed_ids_round_trip_for_any_range(runs, fraction_a, fraction_b):
    rng = np.random.default_rng(len(runs))
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, count) for bits, count in runs)]
    ).astype(np.uint32)
    start, stop = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    packed = simple8b.PackedIds.of(ids)
    assert packed.ids(0, len(ids)).tolist() == ids.tolist()
    assert packed.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_packs_maximum_values_per_word():
    words, offsets = simple8b.pack(
        np.array([0] * 240 + [1] * 60 + [32767, 2, 3, 4] + [5], np.uint32)
    )
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 32767,
        15 << 60 | 5,
    ]
    assert offsets.tolist() == [0, 4]
    boundary_ids = [2**32 - 1, simple8b.ESCAPE, simple8b.ESCAPE - 1, 3]
    packed = simple8b.PackedIds.of(np.array(boundary_ids, np.uint32))
    assert len(packed.words) == 1 and packed.ids(0, 4).tolist() == boundary_ids


def test_token_files_contain_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lineweave.llm.token_files.ENCODE_BATCH_BYTES", 2000)
    generator = TextGenerator(3)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    folder = tmp_path / "token files"
    rows = with_edge_case_rows([*generator.lines(300), generator.text(20_000)])
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_docs = sorted(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    starts = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    generator.random.shuffle(rows)
    write_token_files(frame(spark, rows), str(folder), tokenizer_path, end_id=1)
    actual = sorted(
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_token_files(spark, str(folder)).collect()
    )
    assert actual == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(sorted_docs, starts)
    ]
    assert len(files := sorted(folder.glob("*.s8b"))) > 1
    with pytest.raises(ValueError, match="whole segment"):
        parse_segment(files[0].read_bytes()[:200])
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, rows), str(folder), tokenizer_path, end_id=1)


@given(st.lists(st.integers(1, 13), max_size=60))
def test_segment_tree_finds_best_fit_window(lengths):
    windows, remaining = WindowCapacityTree(13), {}
    for piece_index, length in enumerate(lengths):
        sequence_id, capacity = windows.take_tightest(length) or (piece_index, 13)
        assert (
            capacity
            == remaining.get(sequence_id, 13)
            == min((free for free in remaining.values() if free >= length), default=13)
        )
        remaining[sequence_id] = capacity - length
        windows.add(sequence_id, remaining[sequence_id])


@pytest.mark.parametrize("group_pieces", [8192, 200])
def test_packing_places_every_token_once_with_low_padding(
    spark, monkeypatch, group_pieces
):
    monkeypatch.setattr("lineweave.llm.packing.GROUP_PIECES", group_pieces)
    generator = TextGenerator(4)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    window = 96
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = with_edge_case_rows(
        [
            *(generator.text(generator.random.randint(1, 50)) for _ in range(500)),
            " a" * (window - 1),
        ]
    )
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    packed = pack(frame(spark, rows), tokenizer_path, end_id=0, window=window)
    pieces = sorted(packed.collect(), key=lambda piece: piece.offset)
    sequences = defaultdict(list)
    assert sorted(
        (piece.doc_id, piece.start, piece.doc_tokens, unpack_token_ids(piece.ids))
        for piece in pieces
    ) == sorted(
        (doc_id, start, len(ids[doc_id]), ids[doc_id][start : start + window])
        for doc_id, _ in rows
        for start in range(0, len(ids[doc_id]), window)
    )
    for piece in pieces:
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids) // 4,
        )
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert max(map(len, sequences.values())) == window
    assert sum(map(len, sequences.values())) > 0.98 * window * len(sequences)
    padded = {
        key: tokens + [9] * (window - len(tokens)) * (len(tokens).bit_count() > 1)
        for key, tokens in sequences.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_sequences(packed, 9, window).collect()
    } == padded


def test_packing_layout_matches_best_fit_decreasing(spark):
    generator, window = TextGenerator(5), 64
    rows = list(
        enumerate(generator.text(generator.random.randint(1, 30)) for _ in range(200))
    )
    pieces = pack(
        frame(spark, rows),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        window=window,
    ).collect()
    # Keep the most recently updated window first, so it wins ties on remaining capacity.
    windows = []
    for piece in sorted(pieces, key=lambda piece: (-piece.length, piece.doc_id)):
        candidates = [entry for entry in windows if entry[0] + piece.length <= window]
        used, sequence_id = best_fit = max(
            candidates, key=lambda entry: entry[0], default=(0, piece.sequence_id)
        )
        assert (piece.offset, piece.sequence_id) == best_fit
        windows = [
            (used + piece.length, sequence_id),
            *(entry for entry in windows if entry != best_fit),
        ]
    assert len(windows) == len({piece.sequence_id for piece in pieces})
