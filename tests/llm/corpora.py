"""Small test corpora. All text is synthetic."""

import os
import random

import pytest

NEEDS_TOKENIZERS = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to the vocabularies"
)
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "né", "ßi", "ot", "pre", "un")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  WORDS",
    "É é İ ß wide  space",
    "\x00 😀\n\n中文。",
    "x" * 70_000,
]
# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "text_key",
    "document",
    "fingerprint",
    "cuts",
    "lines",
    "count",
    "kept",
    "ids",
    "start",
    "seed",
    "a.b",
)


class TextGenerator:
    """Generate random text in a synthetic language with a few common words and many rare ones."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        sizes = self.random.choices((1, 2, 3, 4), k=count)
        return ["".join(self.random.choices(SYLLABLES, k=size)) for size in sizes]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def lines(self, count: int) -> list[str]:
        return [
            f"{self.text(self.random.randint(4, 12)).capitalize()}."
            for _ in range(count)
        ]

    def junk(self, count: int) -> str:
        words = self.words(count)
        return self.random.choice(
            [
                "$$$ ".join(words),
                " ".join(word for word in words[:4] for _ in range(count // 4)),
            ]
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), num_edits):
            words[i] = f"edit{i}"
        return " ".join(words)


def frame(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding the conflicting columns and one row with a null ID."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [
        (*row, *([None, "extra"][i % 2],) * len(CONFLICTING_COLUMN_NAMES))
        for i, row in enumerate([*rows, (None, "no id")])
    ]
    return spark.createDataFrame(
        padded_rows, f"doc_id bigint, text string, {extra_ddl}"
    ).coalesce(num_partitions)


def with_edge_case_rows(texts):
    """Append the edge cases to ``texts``, assign IDs starting at -3, and duplicate the first row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -3))
    return [*rows, rows[0]]


def split_words(text) -> list[bytes]:
    return (text or "").encode().lower().split()


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
