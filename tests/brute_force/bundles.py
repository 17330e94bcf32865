"""Reference implementations for reading, diffing and loading import bundles."""

import io
import re
import zipfile
from collections import Counter, namedtuple

from tests.brute_force.files import READ_ERRORS, parse_csv_records
from tests.brute_force.inference import group_by

Bundle = namedtuple("Bundle", "file_id workspace kind resource_name run_stamp rows")
LINK_COLUMNS = ("Source", "Target", "Association")


def _rows(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member in sorted(
        {name for name in archive.namelist() if re.fullmatch(r"[^/]*\.csv", name)}
    ):
        text = archive.read(member).decode("utf-8-sig")
        header, *records = parse_csv_records(text) or [None]
        if header is None and text.strip("\r\n"):
            raise ValueError("a quote is never closed")
        for row_no, record in enumerate(records, 1):
            if len(record) == len(header):
                yield member, row_no, {
                    key: value
                    for key, value in dict(zip(header, record)).items()
                    if value
                }


def parse_valid_bundles(files):
    for file in files:
        kind = {"links": "lineage", "resources": "etl"}.get(file["folder"])
        if kind and (
            name_match := re.fullmatch(r"(?s)(.*)_([0-9]{14})\.zip", file["file_name"])
        ):
            try:
                yield Bundle(
                    file["file_id"],
                    file["workspace"],
                    kind,
                    *name_match.groups(),
                    list(_rows(file["content"])),
                )
            except READ_ERRORS:
                continue


def read(files):
    for bundle in parse_valid_bundles(files):
        for member, row_no, cells in bundle.rows:
            record = "|".join(f"{key}={value}" for key, value in sorted(cells.items()))
            column_values = map(
                cells.get, (*LINK_COLUMNS, "core.externalId", "core.name")
            )
            yield bundle.file_id, member, row_no, *bundle[1:5], *column_values, record


def _group_runs_newest_first(files):
    for bundles in group_by(
        parse_valid_bundles(files), lambda bundle: bundle[1:4]
    ).values():
        runs_by_timestamp = {bundle.run_stamp: bundle for bundle in sorted(bundles)}
        yield [
            runs_by_timestamp[timestamp]
            for timestamp in sorted(runs_by_timestamp, reverse=True)
        ]


def _extract_items(bundle):
    items = {}
    for member, _, cells in bundle.rows if bundle else []:
        if member == "links.csv":
            items[member, *map(cells.get, LINK_COLUMNS), None] = set()
        else:
            items.setdefault(
                (member, None, None, None, cells.get("core.externalId")), set()
            ).update(cells.items())
    return items


def diff_latest_bundles(files):
    for latest, previous, *_ in (
        [*runs, None] for runs in _group_runs_newest_first(files)
    ):
        new_items, old_items = _extract_items(latest), _extract_items(previous)
        row_prefix = *latest[1:4], latest.file_id, previous and previous.file_id
        for item_key in new_items | old_items:
            if item_key not in old_items or item_key not in new_items:
                yield *row_prefix, *item_key, (
                    "added" if item_key in new_items else "removed"
                ), None
            elif new_items[item_key] != old_items[item_key]:
                yield *row_prefix, *item_key, "changed", ",".join(
                    sorted(
                        {
                            column
                            for column, _ in new_items[item_key] ^ old_items[item_key]
                        }
                    )
                )


def _extract_links(bundle):
    return {
        tuple(map(cells.get, LINK_COLUMNS))
        for member, _, cells in bundle.rows
        if member == "links.csv"
    }


def extract_imported_nodes(files):
    latest_bundles = [runs[0] for runs in _group_runs_newest_first(files)]
    lineage_edges = {
        (bundle.workspace, *link)
        for bundle in latest_bundles
        if bundle.kind == "lineage"
        for link in _extract_links(bundle)
    }
    endpoint_counts = Counter(
        (edge[0], side, (edge[side] or "").partition("://")[2])
        for edge in lineage_edges
        for side in (1, 2)
    )
    for bundle in (bundle for bundle in latest_bundles if bundle.kind == "etl"):
        nodes, links = {}, _extract_links(bundle)
        for member, _, cells in bundle.rows:
            if member != "links.csv" and cells.get("core.externalId") not in (
                None,
                "$resource",
            ):
                nodes.setdefault(
                    cells["core.externalId"], (member[:-4], cells.get("core.name", ""))
                )
        hierarchy = frontier = {"$resource": (None, 0, bundle.resource_name)}
        while frontier:
            child_edges = sorted(
                (
                    link[:2]
                    for link in links
                    if link[0] in frontier and link[1] in nodes
                ),
                reverse=True,
            )
            frontier = {
                child: (
                    parent,
                    frontier[parent][1] + 1,
                    f"{frontier[parent][2]}/{nodes[child][1]}",
                )
                for parent, child in child_edges
                if child not in hierarchy
            }
            hierarchy = hierarchy | frontier
        for external_id, (class_name, name) in nodes.items():
            degrees = (
                endpoint_counts[bundle.workspace, side, f"{external_id}~{class_name}"]
                for side in (2, 1)
            )
            yield bundle.workspace, bundle.resource_name, external_id, class_name, name, *hierarchy.get(
                external_id, [None] * 3
            ), *degrees
