"""End-to-end job tests covering output files, quarantined records and idempotent reruns."""

import csv
import io
import json
import os
import zipfile
from pathlib import Path

import pytest

from lineweave import cli
from lineweave.operators.etl import pivot_class_records
from lineweave.plans import lineage, publishing, workspaces
from lineweave.plans.snapshots import merge_scans
from lineweave.queries.inputs import Inputs
from lineweave.runtime.store import Store
from tests import tiny_catalog
from tests.builders import (
    OPTIONS,
    RUN_TIME,
    timestamp_at,
    make_dataset,
    frame,
    resource,
    make_rule,
    write_tables,
)
from tests.comparing import assert_rows, rows

TASK = "prod_repl_copy_users"
RUN = f"{TASK}_copy_users__1_"
CALC = f"{RUN}_sync_email"
LINK_COLUMNS = ["Source", "Target", "Association"]
NODE_COLUMNS = ["core.name", "core.externalId"]
IMPORT_FILES = {
    ("Sales", "links.csv"): [
        LINK_COLUMNS,
        ["d1", f"r3://{RUN}~etl.Run", "core.DataSetDataFlow"],
        ["e2", f"r3://{CALC}~etl.Calc", "core.DirectionalDataFlow"],
        [f"r3://{CALC}~etl.Calc", "e5", "core.DirectionalDataFlow"],
        [f"r3://{RUN}~etl.Run", "d3", "core.DataSetDataFlow"],
    ],
    ("Loader", "links.csv"): [
        LINK_COLUMNS,
        ["$resource", "prod", "core.ResourceParentChild"],
        ["prod", "prod_repl", "etl.ContainerToFolder"],
        ["prod_repl", TASK, "etl.FolderToTask"],
        [TASK, RUN, "etl.TaskToRun"],
        [RUN, CALC, "etl.RunToField"],
    ],
    ("Loader", "etl.Project.csv"): [NODE_COLUMNS, ["Prod", "prod"]],
    ("Loader", "etl.Folder.csv"): [NODE_COLUMNS, ["Repl", "prod_repl"]],
    ("Loader", "etl.Task.csv"): [
        [*NODE_COLUMNS, "core.description"],
        ["copy_USERS", TASK, "Task for USERS"],
    ],
    ("Loader", "etl.Run.csv"): [
        [*NODE_COLUMNS, "core.description"],
        ["copy_USERS (1)", RUN, 'Run into "USERS",\nnightly'],
    ],
    ("Loader", "etl.Calc.csv"): [
        ["core.externalId", "core.name", "core.description", "etl.expression"],
        [CALC, "sync_EMAIL", "USERS.EMAIL", "EMAIL = EMAIL"],
        ["spare", "Spare", "", ""],
    ],
}


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def parse_csv_tables(csv_files) -> dict:
    """Parse (table, CSV bytes) pairs into a mapping from each table to its header and sorted records."""
    tables = {}
    for table, content in csv_files:
        header, *records = csv.reader(io.StringIO(content.decode(), newline=""))
        tables[table] = [header, *sorted(tables.get(table, [])[1:] + records)]
    return tables


def make_tiny_inputs(spark, folder, rules, **tables) -> Inputs:
    return Inputs(
        spark, write_tables(folder, lineage_rules=rules, **tiny_catalog.TABLES | tables)
    )


def test_lineage_job_writes_import_files_and_reports_problems(
    spark, tmp_path, stop_at_commit
):
    rules = [
        tiny_catalog.ETL_RULE,
        make_rule("("),
        tiny_catalog.ETL_RULE | {"etl_path_types": "a/b", "element_score": "high"},
    ]
    inputs = make_tiny_inputs(spark, tmp_path, rules)
    output_dir = str(tmp_path / "out put%20")
    stop_at_commit(1)
    with pytest.raises(RuntimeError, match="stopped"):
        lineage.run_direct_lineage(
            inputs["lineage_rules"], inputs.catalog(), output_dir, OPTIONS
        )
    assert Store(spark, output_dir).contents() == {}

    store = lineage.run_lineage(
        inputs["lineage_rules"], inputs.catalog(), inputs.model(), output_dir, OPTIONS
    )
    manifest = rows(
        store.read("manifest").select("resource_name", "member", "file_location")
    )
    assert (
        parse_csv_tables(
            ((name, member), to_local_path(location).read_bytes())
            for name, member, location in manifest
        )
        == IMPORT_FILES
    )
    assert_rows(
        store.read("quarantine").select("subject", "subject_id"),
        [("rule", "2"), ("ETL pair", "3")],
    )
    assert_rows(store.read("warnings").select("subject_id"), [("3",)])
    pivoted_df = pivot_class_records(store.read("etl_records"), "etl.Calc").select(
        "`core.name`", "`etl.expression`"
    )
    assert_rows(pivoted_df, [("sync_EMAIL", "EMAIL = EMAIL"), ("Spare", None)])


def test_review_report_preserves_duplicate_lines(spark, tmp_path):
    inputs = make_tiny_inputs(
        spark, tmp_path, [make_rule("ORDERS", "{name}_HIST", "{name}")] * 2
    )
    store = lineage.write_review_report(
        inputs["lineage_rules"], inputs.catalog(), str(tmp_path / "out"), OPTIONS
    )
    expected_lines = [
        "src/app/ORDERS -> dw/ORDERS_HIST (0.7058823529411765)",
        "src/app/ORDERS/ORDER_ID -> dw/ORDERS_HIST/ORDER_ID (1.0)",
    ]
    assert_rows(
        store.read("lines"),
        [(rule_id, line) for rule_id in (1, 2) for line in expected_lines],
    )
    report_text = "".join(
        file.read_text(encoding="utf-8")
        for file in to_local_path(store.location("report")).glob("part-*")
    )
    assert sorted(report_text.splitlines()) == sorted(expected_lines * 2)


def test_cli_strict_attributes_omits_columns_not_in_template(spark, tmp_path, capsys):
    make_tiny_inputs(spark, tmp_path, [tiny_catalog.ETL_RULE])
    cli.main(
        [
            "etl",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--strict-attributes",
        ]
    )
    output_locations = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    (csv_path,) = to_local_path(output_locations["files"]).glob(
        "etl/Loader-*/etl.Calc.csv/part-00000.csv"
    )
    assert (
        csv_path.read_text().splitlines()[0]
        == "core.externalId,core.name,core.description"
    )


def test_missing_required_columns_raise_before_matching(spark, tmp_path):
    inputs = make_tiny_inputs(spark, tmp_path, [make_rule()])
    with pytest.raises(
        ValueError, match="rules lack the required columns: tgt_dataset"
    ):
        lineage.run_direct_lineage(
            inputs["lineage_rules"].drop("tgt_dataset"),
            inputs.catalog(),
            str(tmp_path),
            OPTIONS,
        )
    with pytest.raises(
        ValueError, match="asset hits lack the required columns: location"
    ):
        lineage.Catalog.from_hits(
            inputs["asset_hits"].drop("location"), inputs["resource_hits"]
        )


def test_sync_resumes_idempotently_after_failure(spark, tmp_path, stop_at_commit):
    existing_links = [
        ("Sales", "old", "gone", "x", timestamp_at(0)),
        ("Other", "a", "b", "x", timestamp_at(0)),
        ("Other", None, "b", "x", None),
    ]
    inputs = make_tiny_inputs(
        spark,
        tmp_path,
        [tiny_catalog.ETL_RULE | {"etl_resource": "New"}],
        catalog_links=existing_links,
    )

    def run_sync() -> Store:
        tables = (
            inputs[name]
            for name in (
                "lineage_rules",
                "asset_hits",
                "resource_hits",
                "catalog_links",
            )
        )
        return publishing.sync_catalog(
            *tables, inputs.model(), str(tmp_path / "out"), OPTIONS
        )

    stop_at_commit(4)
    with pytest.raises(RuntimeError, match="stopped"):
        run_sync()
    partial_store = Store(spark, str(tmp_path / "out"))
    ((name, origin),) = rows(
        partial_store.read("published").select("resource_name", "origin")
    )
    assert name == "New" and partial_store.read("links").count() == 2

    store = run_sync()
    assert_rows(store.read("registrations"), [("New", 1, origin)])
    published_df = store.read("published").select(
        "resource_name", "action", "registered"
    )
    assert_rows(published_df, [("New", "update", True), ("Sales", "create", False)])
    source_ids = [
        "d1",
        "e2",
        f"{origin}://{RUN}~etl.Run",
        f"{origin}://{CALC}~etl.Calc",
    ]
    links_df = store.read("links").select("resource_name", "src_id", "loaded_at")
    assert_rows(
        links_df,
        [
            ("Other", "a", timestamp_at(0)),
            *(("Sales", source_id, RUN_TIME) for source_id in source_ids),
        ],
    )
    assert store.read("link_quarantine").count() == 1


def test_register_etl_resources_is_idempotent(spark, tmp_path):
    inputs = make_tiny_inputs(
        spark,
        tmp_path,
        [make_rule(etl_resource=name) for name in ("New/sub", "New", "Loader", "x")],
    )
    first_store = publishing.register_etl_resources(
        inputs["lineage_rules"], inputs["resource_hits"], str(tmp_path / "a")
    )
    assert_rows(first_store.read("registrations").drop("origin"), [("New", 2)])
    second_store = publishing.register_etl_resources(
        inputs["lineage_rules"], first_store.read("resources"), str(tmp_path / "b")
    )
    assert_rows(second_store.read("resources"), rows(first_store.read("resources")))


def test_merge_scans_is_idempotent_and_keeps_latest_scan(spark, tmp_path):
    first_load_df = frame(
        spark,
        "asset_hits",
        [
            make_dataset("a", "r/new", scanned_time=timestamp_at(5)),
            make_dataset("b", "r/kept"),
        ],
    )
    second_load_df = frame(
        spark,
        "asset_hits",
        [
            make_dataset("c", "r/added"),
            make_dataset("a", "r/old", scanned_time=timestamp_at(1)),
        ],
    )
    for hits_df, load_id in (
        (first_load_df, "1"),
        (second_load_df, "2"),
        (second_load_df, "2"),
    ):
        store = merge_scans(hits_df, str(tmp_path), load_id)
    objects_df = store.read("objects").select("name", "first_load", "last_load")
    assert_rows(
        objects_df, [("new", "1", "2"), ("kept", "1", "1"), ("added", "2", "2")]
    )


def test_extract_files_are_appended_once(spark, tmp_path):
    def make_extract_file(*names):
        page = {
            "hits": {"hits": [{"sourceAsMap": {"core.name": name}} for name in names]}
        }
        return {
            "workspace": "w",
            "file_name": "assets.json",
            "content": json.dumps([page]),
        }

    extracts_df = frame(
        spark,
        "extract_files",
        [
            make_extract_file("a", "b"),
            make_extract_file() | {"content": "["},
            make_extract_file("a"),
        ],
    )
    for max_file_id in (1, 3, 3):
        store = workspaces.append_extracts(
            extracts_df.where(f"file_id <= {max_file_id}"), str(tmp_path)
        )
    assert_rows(store.read("hits").select("position", "name"), enumerate("aba", 1))
    assert store.read("quarantine").count() == 1
