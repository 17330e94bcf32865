"""Tests for template encoding of IDs and paths, using synthetic strings that include control characters."""

from itertools import product

from lineweave.functions.stencils import (
    ASSET_TEXT_COLUMNS,
    encode_templates,
    apply_with_template_encoding,
)
from lineweave.runtime.checkpoints import checkpoint_columnar
from lineweave.runtime.parallel import deduplicate_and_sort
from tests.builders import frame
from tests.comparing import assert_rows

ASSETS_SCHEMA = "id string, name string, path string"


def test_template_encoding_round_trips_without_collisions(spark):
    values = [
        None,
        "",
        "a",
        "aa",
        "aaa",
        "t/a~a",
        "\x01",
        "t/\x01~\x01",
        "a\x01",
        "$1\\",
        "é🙂",
        "t/é🙂",
    ]
    assets = list(product(values, repeat=3))
    assert_rows(
        apply_with_template_encoding(
            frame(spark, ASSETS_SCHEMA, assets * 2),
            ASSET_TEXT_COLUMNS,
            checkpoint_columnar,
            deduplicate_and_sort,
        ),
        assets,
    )


def test_columns_of_same_table_share_templates(spark):
    columns = [
        (f"r://T/{name}~db.Column", name, f"db/T/{name}") for name in ("EMAIL", "ZIP")
    ]
    assert (
        encode_templates(frame(spark, ASSETS_SCHEMA, columns), ASSET_TEXT_COLUMNS)
        .drop("name")
        .distinct()
        .count()
        == 1
    )
