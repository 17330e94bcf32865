"""Tests for matching on synthetic catalogs: expected pairs, edge-case rows and strategies for very large scopes."""

import random

import pytest

from lineweave.operators.catalog import build_catalog_assets, conform_assets
from lineweave.operators.matching import match
from lineweave.operators.rules import compile_rules
from lineweave.queries.inputs import Inputs
from tests import tiny_catalog
from tests.builders import (
    timestamp_at,
    make_dataset,
    frame,
    resource,
    make_rule,
    write_tables,
)
from tests.comparing import assert_rows

MATCHING_CASES = [
    (
        make_rule(scores=("0.7", "0.8")),
        {"d1 d3": 1.0, "d2 d5": 0.7059, "e1 e4": 0.9231, "e2 e5": 1.0, "e3 e8": 1.0},
    ),
    (
        make_rule(".*", "{name}", "{name}"),
        {"d1 d3": 1.0, "d2 d4": 0.0, "e2 e5": 1.0, "e3 e7": 0.125},
    ),
    (
        make_rule(".*", "{name}", scores=("-1", "0.9")),
        {"d1 d3": 1.0, "d2 d4": 0.0, "e1 e4": 0.9231, "e2 e5": 1.0},
    ),
    (
        make_rule("ORD.*", scores=("0.5", "1")),
        {"d2 d3": 0.5455, "d2 d5": 0.7059, "e3 e8": 1.0},
    ),
    (
        make_rule("us.*", ".*", ".*{name}", ("0.6", "0.1")),
        {"d1 d3": 1.0, "e2 e5": 1.0, "e2 e6": 0.7143},
    ),
    (make_rule("USE|XX", "XX|HIST", src_element=""), {"d1 d5": 0.375}),
    (
        make_rule("(O)?(?(1)RDERS|x)", "{name}[[:punct:]](?a:\\w+)", "{name}"),
        {"d2 d5": 0.7059, "e3 e8": 1.0},
    ),
    (make_rule(scores=("NaN", "0")), {}),
    (make_rule(src_resource="SRC/app"), {}),
]


def test_rules_produce_expected_pairs_and_scores(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        lineage_rules=[rule for rule, _ in MATCHING_CASES],
        **tiny_catalog.TABLES
    )
    pairs_df = Inputs(spark, folder).matches().all_pairs()
    expected = [
        (rule_id, *scored_pair)
        for rule_id, (_, scores) in enumerate(MATCHING_CASES, 1)
        for scored_pair in scores.items()
    ]
    assert_rows(
        pairs_df.selectExpr(
            "rule_id", "concat(src_id, ' ', tgt_id)", "round(match_score, 4)"
        ),
        expected,
    )


def test_asset_paths_start_with_first_non_reference_resource_name(spark):
    resources = [
        resource("stand-in", "r1", "Cross-REFERENCE"),
        resource("untyped", "r1", None),
        resource("src", "r1"),
    ]
    resources += [resource("later", "r1"), resource(None, "r2")]
    expected_paths = {
        "r1://r1/app/T": "src/app/T",
        "x://r1/r1_x": "src/src_x",
        "x://r9/T": "r9/T",
        "x://r2/T": "/T",
        "a/b": "",
        None: "",
    }
    hits = [
        make_dataset(str(location), "r1/T", location=location)
        for location in expected_paths
    ]
    hits += [
        make_dataset("x~core.DataElement", "r1/T"),
        make_dataset(None, "r1/T"),
        make_dataset("y", "r1/T", types=None),
    ]
    assets_df = build_catalog_assets(
        frame(spark, "asset_hits", hits * 2), frame(spark, "resource_hits", resources)
    )
    assert_rows(
        assets_df.select("reference_id", "path"),
        [(str(location), path) for location, path in expected_paths.items()],
    )


def test_conform_assets_maps_and_validates_custom_columns(spark):
    column_mapping = {"reference_id": "the.id", "path": "place"}
    source_df = frame(
        spark,
        "`the.id` int, name string, place string",
        [(1, "T", "a/T"), (None, "U", "a/U")],
    )
    assert_rows(
        conform_assets(source_df, source_df.limit(0), column_mapping),
        [("", "dataset", "1", "T", "a/T")],
    )
    with pytest.raises(ValueError, match="elements lack the required columns: place"):
        conform_assets(source_df, source_df.drop("place"), column_mapping)
