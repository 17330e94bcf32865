"""Command-line interface with one subcommand per end-to-end job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lineweave.operators.metamodel import Metamodel
from lineweave.operators.saved_index import save_name_index
from lineweave.plans import (
    bundle_review,
    discovery,
    drift,
    lineage,
    publishing,
    verification,
    workspaces,
)
from lineweave.plans.lineage import Catalog, ImportModel, Options
from lineweave.plans.refresh import LineageRefresher
from lineweave.runtime.session import build_session
from lineweave.runtime.store import Store
from lineweave.sources.workbooks import ExportLayout

TABLE_JOBS = {
    "lineage": "infer all lineage and write the import files as CSV",
    "bundles": "infer all lineage and pack the import files as ZIPs",
    "direct": "run only the rules without an ETL path",
    "etl": "build only the ETL resources",
    "report": "list every match as a readable line",
    "refresh": "add the direct lineage that new asset hits cause to an earlier output",
    "publish": "replace each lineage's links in the stored link table",
    "sync": "extract, register, infer, pack and publish",
    "verify": "pack all lineage, read the ZIPs back and resolve both ends of every link",
    "drift": "list the links that catalog changes broke or created between two extracts",
    "discover": "find the likely sources of one resource without rules, and draft the rules",
    "index": "save the catalog's name index, for later runs with --index",
}
INDEXED_JOBS = ("lineage", "bundles", "direct", "etl", "report", "publish", "verify")
FOLDER_JOBS = {
    "workbooks": "infer lineage from the newest export of each workspace",
    "extracts": "infer lineage from the saved searches of each workspace",
}
BUNDLE_JOBS = {
    "diff": "compare each resource's newest bundle with that of the run before",
    "import": "load the newest bundles into node and link tables",
}


def _parse_rename(text: str) -> tuple[str, str]:
    key, name = text.split("=", 1)
    return key, name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lineweave", description="Rule-driven table and column lineage on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, summary in (TABLE_JOBS | FOLDER_JOBS).items():
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        if name in TABLE_JOBS:
            job_parser.add_argument(
                "--tables",
                required=True,
                help="folder with the input tables as <name>.parquet",
            )
        else:
            job_parser.add_argument(
                "--catalog",
                required=True,
                help=f"folder with the {name}, one sub-folder per workspace",
            )
            job_parser.add_argument(
                "--rules",
                required=True,
                help="a rule CSV, or a folder of them laid out the same way",
            )
            job_parser.add_argument(
                "--templates",
                help="folder with metamodels and class templates, for ETL rules",
            )
        job_parser.add_argument(
            "--output", required=True, help="folder to commit the results to"
        )
        if name in ("discover", "index"):
            continue
        job_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="time to stamp the run with (default: now)",
        )
        job_parser.add_argument(
            "--raw-tokens",
            action="store_true",
            help="put names into target patterns unescaped",
        )
        job_parser.add_argument(
            "--strict-attributes",
            action="store_true",
            help="set only attributes that templates have",
        )
    for name in INDEXED_JOBS:
        subparsers.choices[name].add_argument(
            "--index", help="folder of a saved name index to use instead of asset_hits"
        )
    for version in ("old", "new"):
        subparsers.choices["drift"].add_argument(
            f"--{version}", required=True, help=f"the {version} extract, one JSON file"
        )
    discover_parser = subparsers.choices["discover"]
    workbooks_parser = subparsers.choices["workbooks"]
    discover_parser.add_argument(
        "--resource",
        required=True,
        help="the resource, or folder of one, whose sources are wanted",
    )
    for kind, default in (("dataset", 0.7), ("element", 0.8)):
        discover_parser.add_argument(
            f"--{kind}-score",
            type=float,
            default=default,
            help=f"lowest {kind} name score ({default})",
        )
    for flag, example in (
        ("--sheet", "dataset=Tables"),
        ("--column", "path=Place or dataset.path=Place"),
    ):
        workbooks_parser.add_argument(
            flag,
            type=_parse_rename,
            action="append",
            default=[],
            help=f"another name, as in {example}",
        )
    workbooks_parser.add_argument(
        "--newest-sound",
        action="store_true",
        help="fall back to the newest export that fits",
    )
    for name, summary in BUNDLE_JOBS.items():
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument(
            "--bundles",
            required=True,
            help="folder with <workspace>/links and <workspace>/resources",
        )
        job_parser.add_argument(
            "--output", required=True, help="folder to commit the results to"
        )
    return parser


def _build_options(args: argparse.Namespace) -> Options:
    return Options(
        args.run_time or datetime.now(timezone.utc),
        args.raw_tokens,
        args.strict_attributes,
    )


def _run_folder_job(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.job in BUNDLE_JOBS:
        run_job = (
            bundle_review.diff_bundle_folders
            if args.job == "diff"
            else bundle_review.import_bundle_folders
        )
        return run_job(spark, args.bundles, args.output)
    folders = (args.catalog, args.rules, args.templates, args.output)
    if args.job == "extracts":
        return workspaces.run_extract_folders(spark, *folders, _build_options(args))
    layout = ExportLayout(dict(args.sheet), dict(args.column))
    return workspaces.run_workbook_folders(
        spark, *folders, _build_options(args), layout, args.newest_sound
    )


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> Store:
    def read_table(name: str):
        return spark.read.parquet(f"{args.tables}/{name}.parquet")

    def load_model() -> ImportModel:
        return ImportModel(
            Metamodel(read_table("metamodels")), read_table("class_templates")
        )

    def load_catalog() -> Catalog:
        if args.job in INDEXED_JOBS and args.index:
            return Catalog.from_index(args.index, resources)
        return Catalog.from_hits(read_table("asset_hits"), resources)

    resources = read_table("resource_hits")
    output = args.output
    if args.job == "index":
        return save_name_index(load_catalog().assets, output)
    if args.job == "discover":
        min_scores = args.dataset_score, args.element_score
        return discovery.discover_lineage(
            load_catalog().assets, args.resource, *min_scores, output
        )
    rules = read_table("lineage_rules")
    options = _build_options(args)
    if args.job == "drift":
        return drift.lineage_drift(
            args.old, args.new, resources, rules, output, options
        )
    if args.job == "refresh":
        return LineageRefresher(rules, resources, options).refresh(
            read_table("asset_hits"), output
        )
    if args.job == "sync":
        tables = read_table("asset_hits"), resources, read_table("catalog_links")
        return publishing.sync_catalog(rules, *tables, load_model(), output, options)
    if args.job == "publish":
        return publishing.publish_lineage(
            rules, load_catalog(), read_table("catalog_links"), output, options
        )
    if args.job in ("direct", "report"):
        run_job = (
            lineage.run_direct_lineage
            if args.job == "direct"
            else lineage.write_review_report
        )
        return run_job(rules, load_catalog(), output, options)
    run_job = {
        "lineage": lineage.run_lineage,
        "bundles": lineage.export_bundles,
        "etl": lineage.build_etl_resources,
        "verify": verification.verify_bundles,
    }
    return run_job[args.job](rules, load_catalog(), load_model(), output, options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the locations of its output tables and file sets."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    run_job = _run_table_job if args.job in TABLE_JOBS else _run_folder_job
    for name, locations in run_job(build_session(), args).contents().items():
        print(name, *locations, sep="\t")
