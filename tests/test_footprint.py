"""Tests for the disk footprint (shuffled and persisted bytes) of job steps. The catalog and its IDs are synthetic."""

import hashlib
import os
from contextlib import suppress
from dataclasses import replace
from itertools import product
from urllib.parse import urlparse

import pytest

from lineweave.analysis import column_mapping
from lineweave.graph.traversal import Graph
from lineweave.model import ELEMENT_FLOW
from lineweave.operators import etl, matching
from lineweave.operators.name_index import build_index
from lineweave.operators.saved_index import save_name_index
from lineweave.plans import lineage, publishing, snapshots
from lineweave.queries.inputs import Inputs
from lineweave.runtime.checkpoints import checkpoint, get_checkpoint_folder
from lineweave.runtime.store import Store
from tests import tiny_catalog
from tests.builders import (
    OPTIONS,
    RUN_TIME,
    make_dataset,
    make_element,
    frame,
    make_rule,
    write_tables,
)

TABLES = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(300)]
COLUMNS = [f"column_{letter}" for letter in "abcdefghijklmnop"]
SIDES = ("r1/app", "r2")


class MirroredCatalog(Inputs):
    """Two resources with identical tables, incompressible table names and one stored link per column."""

    def edges(self):
        path_exprs = ("src_id AS src_path", "tgt_id AS tgt_path")
        return self["catalog_links"].selectExpr(
            "*", *path_exprs, "resource_name AS lineage_name", "1D AS match_score"
        )


@pytest.fixture(scope="module")
def mirror(spark, tmp_path_factory):
    tables = [f"{side}/{table}" for side in SIDES for table in TABLES]
    hits = [make_dataset(table, table) for table in tables]
    hits += [
        make_element(f"{table}/{column}", f"{table}/{column}")
        for table in tables
        for column in COLUMNS
    ]
    link_endpoints = [
        [f"{side}/{table}/{column}" for side in SIDES]
        for table in TABLES
        for column in COLUMNS
    ]
    overrides = {
        "asset_hits": hits,
        "lineage_rules": [make_rule(".*", "{name}", "{name}")],
        "catalog_links": [("Sales", *link, ELEMENT_FLOW) for link in link_endpoints],
    }
    return MirroredCatalog(
        spark,
        write_tables(
            tmp_path_factory.mktemp("mirror"), **tiny_catalog.TABLES | overrides
        ),
    )


def write_varied_tables(folder, *extra_hits: dict) -> str:
    """Write as many tables and columns as the ``mirror`` fixture, with column names unique within each resource."""
    hits = list(extra_hits)
    for side, table in product(SIDES, TABLES):
        hits.append(make_dataset(table_path := f"{side}/{table}", table_path))
        names = (
            hashlib.sha256(f"{table}{column}".encode()).hexdigest()[: 6 + i]
            for i, column in enumerate(COLUMNS)
        )
        hits += [
            make_element(f"{table_path}/{name}~db.Column", f"{table_path}/{name}")
            for name in names
        ]
    overrides = {
        "asset_hits": hits,
        "lineage_rules": [make_rule(".*", "{name}", "{name}")],
    }
    return write_tables(folder, **tiny_catalog.TABLES | overrides)


@pytest.fixture(scope="module")
def varied(spark, tmp_path_factory):
    return Inputs(spark, write_varied_tables(tmp_path_factory.mktemp("varied")))


@pytest.fixture
def bytes_per_link(spark, monkeypatch):
    """Yield a function that evaluates an optional final DataFrame and returns the new bytes on disk per link.

    Only narrow tables are broadcast while the fixture is active.
    """
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    folders = [
        urlparse(get_checkpoint_folder(spark)).path,
        *disk_manager.localDirsString(),
    ]

    def list_files() -> set[str]:
        return {
            f"{folder}/{name}"
            for root in folders
            for folder, _, names in os.walk(root)
            for name in names
        }

    def measure(result_df=None) -> float:
        if result_df is not None:
            result_df.write.save(format="noop", mode="append")
        total_bytes = 0
        for path in list_files() - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += os.path.getsize(path)
        return total_bytes / (len(TABLES) * len(COLUMNS))

    existing_files = list_files()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr("lineweave.runtime.checkpoints.BROADCAST_BYTES", 50_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield measure
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_new_row_detection_footprint(mirror, bytes_per_link):
    store = Store(mirror.spark, mirror.output())
    with store.commit() as commit:
        commit.append_to_buckets("edges", mirror.edges(), "0")
    assert bytes_per_link(store.unseen("edges", mirror.edges(), [0])) < 180


def test_find_unmapped_elements_footprint(mirror, bytes_per_link):
    assert bytes_per_link(column_mapping.find_unmapped_elements(mirror.matches())) < 760


def test_build_import_records_footprint(mirror, bytes_per_link):
    context_exprs = (
        "'' AS workspace",
        "'' AS run",
        "resource_name AS resource",
        "'Task' AS class_name",
    )
    node_exprs = (
        "tgt_id AS external_id",
        "'step' AS name",
        "src_id AS parent_id",
        "'Job' AS parent_class",
    )
    attributes_expr = (
        "CAST(array() AS array<struct<key: string, value: string>>) AS attributes"
    )
    associations = frame(
        mirror.spark,
        "parent_class string, child_class string, association string",
        [("Job", "Task", "a")],
    )
    occurrences = mirror.edges().selectExpr(
        *context_exprs, *node_exprs, attributes_expr
    )
    assert (
        bytes_per_link(
            etl.build_import_records(
                occurrences, associations.hint("broadcast"), mirror["class_templates"]
            )
        )
        < 80
    )


def test_save_name_index_footprint(mirror, bytes_per_link):
    save_name_index(mirror.sightings(), mirror.output())
    assert bytes_per_link() < 380


def test_export_bundles_footprint(mirror, bytes_per_link):
    lineage.export_bundles(
        mirror["lineage_rules"],
        mirror.catalog(),
        mirror.model(),
        mirror.output(),
        OPTIONS,
    )
    assert bytes_per_link() < 450


def test_stored_link_validation_footprint(mirror, bytes_per_link):
    matches = mirror.matches()
    matcher = matching.BlockMatcher(
        matching.build_element_blocks(matches.datasets.pairs), matches.elements
    )
    assert bytes_per_link(matcher.pairs_among(mirror.edges())) < 750


def test_graph_vertex_indexing_footprint(mirror, bytes_per_link):
    assert (
        bytes_per_link(Graph.of(mirror.edges().select("src_id", "tgt_id")).edges.frame)
        < 260
    )


def test_element_matching_footprint_with_raw_tokens(mirror, bytes_per_link):
    matches = matching.match(
        mirror["lineage_rules"], mirror.assets(), RUN_TIME, raw_tokens=True
    )
    assert bytes_per_link(matches.element_pairs) < 570


def test_merge_scans_footprint(mirror, bytes_per_link):
    output = mirror.output()
    for load in ("early", "late"):
        snapshots.merge_scans(mirror["asset_hits"], output, load)
    assert bytes_per_link() < 660


def test_write_review_report_footprint(mirror, bytes_per_link):
    lineage.write_review_report(
        mirror["lineage_rules"], mirror.catalog(), mirror.output(), OPTIONS
    )
    assert bytes_per_link() < 610


def test_element_matching_footprint(mirror, bytes_per_link):
    assert bytes_per_link(mirror.matches().element_pairs) < 520


def test_edge_deduplication_footprint(mirror, bytes_per_link):
    assert bytes_per_link(mirror.lineage().edges()) < 340


def test_pair_routing_avoids_join_with_rules(mirror, capsys):
    routed = mirror.lineage().saved().routed()
    routed.explain()
    assert "Join" not in capsys.readouterr().out
    assert routed.where("lineage_name = 'Sales'").count() == len(TABLES) * (
        len(COLUMNS) + 1
    )


def test_element_index_footprint_when_ids_contain_names(varied, request):
    assets = checkpoint(varied.assets())
    bytes_per_link = request.getfixturevalue("bytes_per_link")
    assert bytes_per_link(build_index(assets, "element")) < 60


def test_catalog_preparation_footprint_when_ids_contain_names(varied, bytes_per_link):
    assert bytes_per_link(varied.assets()) < 92


def test_replace_lineage_links_footprint(mirror, bytes_per_link):
    store = Store(mirror.spark, mirror.output())
    with store.commit() as commit:
        commit.replace("links", mirror["catalog_links"])
        publishing._replace_links(commit, mirror.edges(), OPTIONS)
    assert bytes_per_link() < 65
    assert store.read("links").count() == len(TABLES) * len(COLUMNS)


def test_pair_deduplication_footprint_when_table_has_two_paths(
    spark, tmp_path, request
):
    table = f"{SIDES[0]}/{TABLES[0]}"
    second_path_hits = [
        make_dataset(table, f"{table}/old", name=TABLES[0]),
        make_element("e", f"{table}/old/note"),
    ]
    matches = Inputs(
        spark,
        write_varied_tables(
            tmp_path,
            *second_path_hits,
            make_element("f", f"{SIDES[1]}/{TABLES[0]}/note"),
        ),
    ).matches()
    matches = replace(matches, element_pairs=checkpoint(matches.element_pairs))
    bytes_per_link = request.getfixturevalue("bytes_per_link")
    distinct_pairs = matches.without_repeats().element_pairs
    assert bytes_per_link(distinct_pairs) < 120
    assert (
        distinct_pairs.count()
        == matches.element_pairs.count() - 1
        == len(TABLES) * len(COLUMNS) + 1
    )


def test_element_matching_footprint_with_varied_schemas(varied, request):
    matches = varied.matches()
    bytes_per_link = request.getfixturevalue("bytes_per_link")
    assert (
        bytes_per_link(matches.datasets.with_elements(matches.elements).element_pairs)
        < 215
    )


def test_edge_deduplication_footprint_with_saved_pairs(varied, request):
    saved_lineage = varied.lineage().saved()
    bytes_per_link = request.getfixturevalue("bytes_per_link")
    assert bytes_per_link(saved_lineage.edges()) < 100
