"""Test exact, near-duplicate and line-chunk deduplication against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest
import xxhash

from lineweave.llm.exact_duplicates import find_exact_duplicates
from lineweave.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from lineweave.llm.simhash import (
    drop_near_duplicates_by_original_text,
    drop_near_duplicates,
    link_fingerprints,
    choose_index_depth,
    find_near_duplicates,
)
from lineweave.runtime.checkpoints import written
from tests.llm.corpora import (
    TextGenerator,
    frame,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("mark_words", [1 << 20, 1], ids=["sparse marks", "full marks"])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, mark_words):
    monkeypatch.setattr("lineweave.llm.summaries.MARK_WORDS", mark_words)
    generator = TextGenerator(1)
    long_text = generator.text(20_000)
    short_text = generator.text(30)
    same_prefix = [f"{short_text} {suffix}" for suffix in ("aa", "ab", "a b", "a\tb")]
    rows = with_edge_case_rows(
        [
            short_text,
            long_text,
            f"{long_text}\n",
            f"{long_text}!",
            short_text.upper(),
            *same_prefix,
            *["hot"] * 200,
            *generator.lines(50),
        ]
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (doc_id, min(group)[1], len(group), rank == 0)
        for group in groups.values()
        for rank, (_, doc_id) in enumerate(sorted(group))
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(frame(spark, rows)), "*"
    ) == sort_rows(expected)


def compute_simhash(text) -> int:
    words = split_words(text)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                doc_id
                for doc_id, other in fingerprints.items()
                if doc_id not in component_ids
                and (current ^ other).bit_count() <= max_distance
            ]
            component_ids |= dict.fromkeys(neighbors, root_id)
            frontier += neighbors
    return component_ids


def test_near_deduplication_matches_brute_force_and_keeps_one_doc_per_component(spark):
    generator = TextGenerator(2)
    originals = [generator.text(400) for _ in range(8)]
    copies = [
        generator.edited(text, num_edits)
        for text in originals
        for num_edits in (0, 1, 1, 2, 40)
    ]
    rows = with_edge_case_rows(
        [*originals, *copies, "A b C d E", "a B c D e", "a b " * 35_000]
    )
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    component_ids = components(fingerprints, 4)
    docs_df = frame(spark, rows)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = sort_rows(
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id, _ in rows
    )
    assert (
        collect_sorted_rows(
            find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "text"
    ) == sort_rows({row for row in rows if component_ids[row[0]] == row[0]})


def test_index_depth_scales_with_corpus_size():
    assert [choose_index_depth(10**power, 4) for power in (0, 9, 10, 14)] == [
        3,
        3,
        4,
        4,
    ]
    assert choose_index_depth(10**12, 5) == 5 and choose_index_depth(10**12, 1) == 1


@pytest.mark.parametrize(
    ("distance", "block_rows", "list_rows"),
    [(4, 512, 64), (4, 3, 64), (7, 8, 64), (0, 512, 64), (4, 512, 0)],
)
def test_index_finds_all_links_regardless_of_bit_positions(
    spark, monkeypatch, distance, block_rows, list_rows
):
    monkeypatch.setattr("lineweave.llm.simhash.LIST_ROWS", list_rows)
    monkeypatch.setattr("lineweave.llm.simhash.BLOCK_ROWS", block_rows)
    rng, values = random.Random(3), []

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )

    for _ in range(150):
        values.append(rng.getrandbits(64))
        for num_bits in (distance, distance + 1, distance):
            values.append(flip_bits(values[-1], num_bits))
    values += [flip_bits(values[0], 3) for _ in range(60)]
    rng.shuffle(values)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(to_signed_int64, values))),
        "doc_id bigint, fingerprint bigint",
    )
    actual = (
        link_fingerprints(fingerprints_df, distance)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == components(dict(enumerate(values)), distance)


def count_non_blank_lines(lines: list[str]) -> int:
    return sum(bool(split_words(line)) for line in lines)


def split_chunks(text: str) -> list[list[str]]:
    chunks, prev_hash = [[]], 0
    for line in text.split("\n"):
        line_hash = xxhash.xxh64_intdigest(line.encode(), 42)
        rolling_hash = line_hash ^ (prev_hash << 1 & UINT64_MASK | prev_hash >> 63)
        prev_hash = line_hash
        chunks[-1].append(line)
        is_boundary_candidate = (
            to_signed_int64(
                xxhash.xxh64_intdigest(rolling_hash.to_bytes(8, "little"), 42)
            )
            % 3
            == 0
        )
        if split_words(line) and count_non_blank_lines(chunks[-1]) >= (
            2 if is_boundary_candidate else 6
        ):
            chunks.append([])
    if len(chunks) > 1 and count_non_blank_lines(chunks[-1]) < 2:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    return chunks


@pytest.mark.parametrize("mark_words", [1 << 20, 1], ids=["sparse marks", "full marks"])
def test_removes_repeated_chunks_and_keeps_first_occurrence(
    spark, monkeypatch, mark_words
):
    monkeypatch.setattr("lineweave.llm.summaries.MARK_WORDS", mark_words)
    generator = TextGenerator(4)
    footer = generator.lines(30)
    repeated_lines = generator.lines(20)
    bodies = [
        [*generator.lines(offset), *footer, *generator.lines(3)] for offset in range(25)
    ]
    bodies += [
        repeated_lines * 3,
        generator.lines(15_000) + footer,
        [""] * 40,
        [" "] * 40,
        bodies[1],
    ]
    rows = with_edge_case_rows("\n".join(body) for body in bodies)
    seen, expected = set(), {}
    for doc_id, text in dict(rows).items():
        retained_lines = []
        for chunk in split_chunks(text or ""):
            if (
                tuple(chunk) not in seen
                or sum(bool(split_words(line)) for line in chunk) < 2
            ):
                retained_lines += chunk
            seen.add(tuple(chunk))
        expected[doc_id] = (
            doc_id,
            text and "\n".join(retained_lines),
            (text or "").count("\n") + 1 - len(retained_lines),
        )
    cleaned_df = remove_repeated_chunks(frame(spark, rows), count_as="removed")
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed") == sort_rows(
        expected[doc_id] for doc_id, _ in rows
    )
    assert expected[rows[0][0]][2] == 0 and all(
        expected[doc_id][2] >= 18 for doc_id, _ in rows[1:25]
    )


def test_removes_all_lines_of_multiline_duplicate(spark):
    generator = TextGenerator(5)
    layouts = (("\n", ""), ("\n\n", "\n "))
    originals = [
        sep.join(generator.lines(size)) + suffix
        for size in range(2, 20)
        for sep, suffix in layouts
    ]
    cleaned_df = remove_repeated_chunks(frame(spark, list(enumerate(originals * 2))))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        enumerate(originals + [""] * len(originals))
    )


def test_reduces_run_of_identical_lines_to_first_and_last_chunks(spark):
    lines = TextGenerator(6).lines(20)
    cleaned_df = remove_repeated_chunks(
        frame(spark, [(i, "\n".join([line] * 180)) for i, line in enumerate(lines)])
    )
    remaining = [
        text.split("\n")
        for _, text in sorted(collect_sorted_rows(cleaned_df, "doc_id", "text"))
    ]
    assert [set(doc_lines) for doc_lines in remaining] == [
        {line} for line in lines
    ] and max(map(len, remaining)) <= 13


def test_drops_duplicate_by_original_text_only_if_canonical_doc_remains(spark):
    first, second, third = (
        f"{TextGenerator(seed).text(100)}\nrest" for seed in range(3)
    )
    original_df = frame(
        spark,
        [(1, first), (2, first), (3, second), (4, second), (5, first), (5, third)],
    )
    docs_df = frame(
        spark, [(1, first), (2, "rest"), (4, second), (5, "rest"), (6, "new")]
    )
    deduped_df = drop_near_duplicates_by_original_text(docs_df, original_df)
    assert deduped_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(1,), (4,), (5,), (6,)]


def test_ignores_unrelated_original_text_with_same_doc_id(spark):
    original = "\n".join(TextGenerator(1).lines(10))
    docs_df = frame(
        spark,
        [
            (1, original),
            (2, "Other words."),
            (3, f"{original}\nMore."),
            (4, ""),
            (5, None),
        ],
    )
    deduped_df = drop_near_duplicates_by_original_text(
        docs_df, frame(spark, [(doc_id, original) for doc_id in range(6)])
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,), (2,), (3,)]


def test_rerun_overwrites_removed_line_count_column(spark):
    text = "\n".join(TextGenerator(7).lines(4))
    first_pass_df = written(
        remove_repeated_chunks(frame(spark, [(1, text), (2, text)]), count_as="count")
    )
    assert collect_sorted_rows(first_pass_df, "doc_id", "count") == [(1, 0), (2, 4)]
    second_pass_df = remove_repeated_chunks(first_pass_df, count_as="count")
    assert collect_sorted_rows(second_pass_df, "doc_id", "text", "count") == [
        (1, text, 0),
        (2, "", 0),
    ]


def test_chunk_and_exact_deduplication_use_no_python_udfs(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    for result_df in (
        split_line_chunks(docs_df),
        remove_repeated_chunks(docs_df),
        find_exact_duplicates(docs_df),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
