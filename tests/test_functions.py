"""Tests for name similarity scores and their upper bounds, pattern compilation, and text expressions."""

import random
import re
from difflib import SequenceMatcher
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lineweave.functions import similarity, text
from lineweave.operators.rules import compile_rules
from tests.brute_force import files
from tests.builders import RUN_TIME, frame, make_rule
from tests.comparing import assert_rows, rows

NAMES = st.text("abAB_é🙂", max_size=12)


@pytest.mark.parametrize(
    ("source", "target", "score"),
    [
        ("EMAIL", "email", 0.0),
        ("tide", "diet", 0.25),
        ("diet", "tide", 0.5),
        ("", "", 1.0),
        (None, "a", None),
        ("x" + "a" * 198, "y" + "a" * 198, 198 / 199),
        ("x" + "a" * 199, "y" + "a" * 199, 0.0),
    ],
    ids=range(7),
)
def test_ratio_returns_expected_scores(source, target, score):
    assert similarity.ratio(source, target) == score


@given(NAMES, NAMES)
def test_ratio_matches_difflib(source, target):
    assert (
        similarity.ratio(source, target)
        == SequenceMatcher(None, source, target).ratio()
    )


def test_score_never_exceeds_upper_bound(spark):
    rng = random.Random(1)
    names = {"".join(rng.choices("aab0p!é🙂_", k=rng.randrange(9))) for _ in range(150)}
    profiles_df = frame(spark, "name string", zip(names)).selectExpr(
        "name", *similarity.profile_exprs("name")
    )
    pairs = [(*a, *b) for a, b in product(rows(profiles_df), repeat=2)]
    schema = ", ".join(
        f"{prefix}name string, {prefix}size int, {prefix}once bigint, {prefix}twice bigint"
        for prefix in ("a_", "b_")
    )
    bounds_df = frame(spark, schema, pairs).selectExpr(
        "a_name", "b_name", similarity.score_upper_bound("a_", "b_")
    )
    assert all(
        similarity.ratio(a, b) <= upper_bound for a, b, upper_bound in rows(bounds_df)
    )


# Maps each Perl-style pattern to (matching names, non-matching names).
PERL_SYNTAX_CASES = {
    r"\x{41}\x9\o{102}\N{U+1F642}": (["a\tB🙂"], ["x41"]),
    r"\e\cA[\x{61}-\x{63}]": (["\x1b\x01B"], ["\x1b\x01d"]),
    r"\pL+\PL": (["größe1"], ["größe", "1"]),
    r"\p{Greek}+\p{^Greek}": (["οδοςx"], ["οδος", "odos"]),
    r"a\hb[\h,]\N\R": (["a\tb x\r\n"], ["a\nb x\n", "a b \n\n"]),
    r"(?<n>a|b)\k<n>(?'m'c)\k{m}": (["aacc"], ["abcc"]),
    r"(a)(b)\g1\g{-1}\g{2}": (["ababb"], ["abbbb"]),
    r"(a)?(?(1)b|c)": (["ab", "c"], ["ac", "b"]),
    r"(a)*(?(1)x|ab)": (["aax", "ab"], ["x", "aab"]),
    r"(a|b)?(?<q>')?(x)(?(<q>)')\3": (["a'x'x", "bxx"], ["'xx", "x'x"]),
    r"(stg_|raw_)?(?(1).+|.+_hist)": (["stg_a", "a_hist"], ["stg_", "a"]),
    r"(?a:\w+)": (["Id_1"], ["größe"]),
    r"(?a:ék)é": (["éKÉ"], ["Éké", "é\u212aé"]),
    r"(?a:a\b).": (["aé"], ["ab"]),
    r"\QV$S.(\E\d\Q+": (["v$s.(1+"], ["v$sx(1+"]),
    "a\\": (["a$b"], ["a", "a\\"]),
    r".*(?<=a|bc)": (["xa", "BC"], ["c", "ab"]),
    r".*(?<!_v\d{1,2})": (["t_v", "t_v123"], ["t_v1", "t_v12"]),
    r"(?|(a)|(b))c": (["ac", "bc"], ["abc"]),
    r"(?(?=a)ab|c)": (["ab", "c"], ["a", "ac"]),
    r"(?(?!a).|(?(?=ab)..))x?": (["b", "abx"], ["a", "ax", "bb"]),
    r"T[[:digit:]]+": (["T12"], ["Td]", "T:]"]),
    r"[^[:space:][:punct:]][[:^word:]x]": (["a-", "ax"], [" -", "ab"]),
}
MALFORMED_PATTERNS = [
    r"\p{Nothing}",
    "[[:nothing:]]",
    r"\k<n>",
    r"(a)\g{-2}",
    "(?(1)a)",
    "(a)(?(1)b|c|d)",
    r"\x{110000}",
    r"\q",
    "[]",
]
MALFORMED_PATTERNS += ["(?<=a+)b", "(?<=a", "(?|a", "(?(?=a)b|c|d)", "(?(?=a)b"]


def test_compile_rules_parses_thresholds_and_flags_malformed_patterns(spark):
    valid_scores = {
        "": 0.0,
        " 0.7\t": 0.7,
        ".8": 0.8,
        "8E-1": 0.8,
        "+1.": 1.0,
        "-inf": float("-inf"),
        "NaN": float("nan"),
    }
    invalid_scores = ["0,8", "80%", "1d", "0x1", "٣", "1_0"]
    rules = [
        make_rule(scores=(raw_score, None))
        for raw_score in (*valid_scores, *invalid_scores)
    ]
    rules += [
        make_rule("(a", "[b"),
        make_rule(tgt_element="*x"),
        make_rule(r"(?i)\p{L}+", "a{x}"),
    ]
    compiled_df = compile_rules(frame(spark, "lineage_rules", rules), RUN_TIME).frame
    expected = [(value, False, None) for value in valid_scores.values()] + [
        (0.0, True, None)
    ] * len(invalid_scores)
    expected += [
        (-1.0, False, "src_dataset"),
        (-1.0, False, "tgt_element"),
        (-1.0, False, None),
    ]
    actual_df = compiled_df.select(
        "rule_id", "dataset_min_score", "score_warning", "bad_pattern"
    )
    assert_rows(actual_df, [(rule_id, *row) for rule_id, row in enumerate(expected, 1)])
