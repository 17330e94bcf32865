"""Tests for reading, diffing and importing bundles from previous runs. The corrupt files are synthetic."""

from itertools import pairwise

import pytest

from lineweave import cli
from lineweave.plans.bundle_review import diff_bundles, import_bundles
from lineweave.runtime.store import Store
from tests.builders import make_archive, frame
from tests.comparing import assert_rows

LINKS = "Source,Target,Association\n"
NODES = "core.externalId,core.name,note\n"
CHAIN = ["$resource", *(f"n{i}" for i in range(20))]


def make_bundle(name: str, run: int, *members, folder: str = "resources") -> dict:
    return {
        "workspace": "w",
        "file_name": f"{name}_{run:014d}.zip",
        "folder": folder,
        "content": make_archive(*members),
    }


FILES = [
    make_bundle(
        "Loader",
        1,
        ("a.csv", f"{NODES}x,X,old\ny,Y,\ngone,G,\n,,\n"),
        ("links.csv", f"{LINKS}$resource,x,\n"),
    ),
    make_bundle("Loader", 2, ("a.csv", f"{NODES}superseded,,\n")),
    make_bundle(
        "Loader",
        2,
        ("a.csv", b"\xff"),
        (
            "a.csv",
            "\ufeffnote,core.name,core.externalId,note\r\n"
            '-,X,x,"new,\nline"\r\n\r\nshort\r\n-,"Y",y,\r\n-,5" disk,,\r\n',
        ),
        ("b.csv", f"{NODES}x,second,\nz,,\nloop,L,\n$resource,R,\n"),
        ("sub/c.csv", '"'),
        (
            "links.csv",
            f"{LINKS}$resource,y,\n$resource,x,\ny,z,\nx,z,p\nz,x,\nloop,loop,\nnone,loop,\nz,$resource,\n",
        ),
    ),
    make_bundle("Loader", 3, ("a.csv", f'{NODES}"never closed')),
    make_bundle("Loader", 4) | {"content": b"PK cut off"},
    make_bundle("Loader", 5, ("a.csv", f"{NODES}elsewhere,,\n"), folder="backup"),
    make_bundle("Same", 1, ("empty.csv", "")),
    make_bundle("Same", 2),
    make_bundle(
        "Deep",
        1,
        ("c.csv", NODES + "".join(f"{node},{node},\n" for node in CHAIN[1:])),
        (
            "links.csv",
            LINKS
            + "".join(f"{parent},{child},\n" for parent, child in pairwise(CHAIN)),
        ),
    ),
    make_bundle(
        "Sales",
        1,
        ("links.csv", f"{LINKS}s,p://x~a,f\ns,p://x~a,f\nq://x~a,x~a,f\n,p://x~b,\n"),
        folder="links",
    ),
]


def test_diff_summarizes_each_series_and_quarantines_invalid_input(spark, tmp_path):
    store = diff_bundles(frame(spark, "bundle_files", FILES[:8]), str(tmp_path))
    assert_rows(
        store.read("summary").drop("workspace", "kind"),
        [("Loader", 3, 1, 11, 1, 2), ("Same", 8, 7, 0, 0, 0)],
    )
    assert_rows(
        store.read("quarantine").select("subject", "subject_id"),
        [("bundle", "4"), ("bundle", "5"), ("bundle record", "3")],
    )


def test_import_replaces_only_imported_resources_and_recovers_from_interruption(
    spark, tmp_path, stop_at_commit
):
    output = str(tmp_path / "out")
    store = import_bundles(
        frame(
            spark,
            "bundle_files",
            [FILES[2], make_bundle("Other", 1, ("c.csv", f"{NODES}o,,\n"))],
        ),
        output,
    )
    expected_warnings = [
        ("node", "loop"),
        ("node", "o"),
        ("containment link", "loop"),
        ("containment link", "$resource"),
    ]
    assert_rows(
        store.read("warnings").select("subject", "subject_id"), expected_warnings
    )

    for file in (make_bundle("Loader", 9, ("a.csv", f"{NODES}x,X,last\n")), FILES[-1]):
        (tmp_path / "in/w" / file["folder"]).mkdir(parents=True)
        (tmp_path / "in/w" / file["folder"] / file["file_name"]).write_bytes(
            file["content"]
        )
    arguments = ["import", "--bundles", str(tmp_path / "in"), "--output", output]
    stop_at_commit(2)
    with pytest.raises(RuntimeError, match="stopped"):
        cli.main(arguments)
    cli.main(arguments)
    store = Store(spark, output)
    nodes = store.read("nodes").selectExpr(
        "external_id", "attributes['note']", "upstream_links"
    )
    assert_rows(nodes, [("x", "last", 1), ("o", None, 0)])
    assert (
        store.read("containment_links").isEmpty()
        and store.read("lineage_links").count() == 3
    )
