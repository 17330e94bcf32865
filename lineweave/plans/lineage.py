"""Lineage jobs that derive edges, ETL resources and their import files from rules and a catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lineweave.operators import etl
from lineweave.operators.catalog import build_catalog_assets
from lineweave.operators.lineage import Lineage, infer
from lineweave.operators.matching import match_indexed
from lineweave.operators.metamodel import Metamodel
from lineweave.operators.rules import filter_direct_rules, filter_etl_rules
from lineweave.operators.saved_index import NameIndex
from lineweave.plans.reporting import report_problems
from lineweave.runtime.parallel import run_concurrently, union_all
from lineweave.runtime.store import Commit, Store
from lineweave.sinks.bundles import write_bundles
from lineweave.sinks.import_tables import etl_chunks, lineage_chunks, write_csv_tables
from lineweave.sinks.link_files import report_lines


@dataclass(frozen=True)
class Options:
    """Runtime options for a lineage job.

    ``run_time`` is the timestamp used in generated names and load times. ``raw_tokens`` substitutes names
    into target patterns without escaping. ``strict_attributes`` limits a node's attributes to those in
    its class template.
    """

    run_time: datetime
    raw_tokens: bool = False
    strict_attributes: bool = False


@dataclass(frozen=True)
class Catalog:
    """The distinct datasets and elements to match, and the resources that own them."""

    assets: DataFrame
    resource_hits: DataFrame
    index: NameIndex | None = None

    @classmethod
    def from_hits(cls, asset_hits: DataFrame, resource_hits: DataFrame) -> Catalog:
        """Build the catalog from raw search hits."""
        return cls(build_catalog_assets(asset_hits, resource_hits), resource_hits)

    @classmethod
    def from_index(cls, folder: str, resource_hits: DataFrame) -> Catalog:
        """Load the catalog from the name index in ``folder``. Useful when rules run more often than catalog scans."""
        index = NameIndex.open(resource_hits.sparkSession, folder)
        return cls(index.assets, resource_hits, index)

    def lineage(self, rules: DataFrame, options: Options) -> Lineage:
        """Run ``rules`` against this catalog."""
        match_args = options.run_time, options.raw_tokens
        if self.index:
            return Lineage.of(
                lambda: match_indexed(rules, self.index, *match_args),
                rules,
                self.resource_hits,
            )
        return infer(rules, self.assets, self.resource_hits, *match_args)


@dataclass(frozen=True)
class ImportModel:
    """The metamodel and class templates that ETL resources must conform to."""

    metamodel: Metamodel
    templates: DataFrame


def _store_edges(commit: Commit, lineage: Lineage) -> DataFrame:
    return lineage_chunks(commit.replace("edges", lineage.edges()))


def _materialize_and_build_records(
    lineage: Lineage, model: ImportModel, options: Options
) -> tuple[Lineage, DataFrame]:
    """Materialize the matched pairs and look up link labels concurrently, then build the ETL records from both."""
    rules = lineage.matches.rules.frame
    materialized, labels = run_concurrently(
        rules.sparkSession, lineage.saved, lambda: model.metamodel.link_labels(rules)
    )
    occurrences = etl.build_node_occurrences(materialized.routed())
    if options.strict_attributes:
        occurrences = etl.filter_template_attributes(occurrences, model.templates)
    return materialized, etl.build_import_records(occurrences, labels, model.templates)


def _store_etl_records(
    commit: Commit, records: DataFrame, model: ImportModel
) -> DataFrame:
    return etl_chunks(commit.replace("etl_records", records), model.templates)


def _store_problems(
    commit: Commit, lineage: Lineage, rejected_files: Sequence[DataFrame] = ()
) -> None:
    report_problems(commit, "quarantine", lineage.quarantine(), *rejected_files)
    report_problems(commit, "warnings", lineage.warnings())


def store_lineage(
    commit: Commit,
    lineage: Lineage,
    model: ImportModel,
    options: Options,
    rejected_files: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the ``edges``, ``etl_records``, ``quarantine`` and ``warnings`` tables and return the CSV chunks."""
    lineage, records = _materialize_and_build_records(lineage, model, options)
    *chunks, _ = run_concurrently(
        commit.store.spark,
        lambda: _store_edges(commit, lineage),
        lambda: _store_etl_records(commit, records, model),
        lambda: _store_problems(commit, lineage, rejected_files),
    )
    return union_all(chunks)


def store_csv_files(commit: Commit, chunks: DataFrame) -> DataFrame:
    """Write plain CSV files to the ``files`` folder and list them in the ``manifest`` table."""
    return commit.replace("manifest", write_csv_tables(chunks, commit.folder("files")))


def store_bundles(commit: Commit, chunks: DataFrame, options: Options) -> DataFrame:
    """Write ZIP bundles to the ``files`` folder and list them in the ``manifest`` table."""
    return commit.replace(
        "manifest", write_bundles(chunks, commit.folder("files"), options.run_time)
    )


def run_lineage(
    rules: DataFrame,
    catalog: Catalog,
    model: ImportModel,
    output: str,
    options: Options,
) -> Store:
    """Run all rules and write a link CSV per lineage and the class and link CSVs of each ETL resource."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        store_csv_files(
            commit,
            store_lineage(commit, catalog.lineage(rules, options), model, options),
        )
    return store


def export_bundles(
    rules: DataFrame,
    catalog: Catalog,
    model: ImportModel,
    output: str,
    options: Options,
) -> Store:
    """Run all rules and write one import ZIP per ETL resource and per lineage."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        store_bundles(
            commit,
            store_lineage(commit, catalog.lineage(rules, options), model, options),
            options,
        )
    return store


def run_direct_lineage(
    rules: DataFrame, catalog: Catalog, output: str, options: Options
) -> Store:
    """Run the rules that have no ETL path and write a link CSV per lineage. No import model is required."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        lineage = catalog.lineage(filter_direct_rules(rules), options)
        run_concurrently(
            store.spark,
            lambda: store_csv_files(commit, _store_edges(commit, lineage)),
            lambda: _store_problems(commit, lineage),
        )
    return store


def build_etl_resources(
    rules: DataFrame,
    catalog: Catalog,
    model: ImportModel,
    output: str,
    options: Options,
) -> Store:
    """Run the ETL rules and write only the class and link CSVs of each ETL resource."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        lineage, records = _materialize_and_build_records(
            catalog.lineage(filter_etl_rules(rules), options), model, options
        )
        run_concurrently(
            store.spark,
            lambda: store_csv_files(commit, _store_etl_records(commit, records, model)),
            lambda: _store_problems(commit, lineage),
        )
    return store


def write_review_report(
    rules: DataFrame, catalog: Catalog, output: str, options: Options
) -> Store:
    """Write one human-readable line per match: as text in ``report``, and with its rule in the ``lines`` table."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        lines = commit.replace(
            "lines",
            report_lines(catalog.lineage(rules, options).without_repeats().hops()),
        )
        lines.select("line").write.text(commit.folder("report"))
    return store
