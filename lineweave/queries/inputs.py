"""Inputs and fixed timestamps shared by the predefined queries."""

from __future__ import annotations

from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame

from lineweave.functions.naming import timestamp_literal
from lineweave.operators.catalog import (
    parse_asset_hits,
    build_catalog_assets,
    get_resource_names,
)
from lineweave.operators.lineage import Lineage
from lineweave.operators.matching import Matches, match
from lineweave.operators.metamodel import Metamodel
from lineweave.plans.lineage import Catalog, ImportModel, Options
from lineweave.runtime.checkpoints import new_scratch_folder
from lineweave.sources.tables import Tables

RUN_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
# Cutoff for jobs that load in two batches: earlier rows go in the first batch.
SECOND_LOAD_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)
OPTIONS = Options(RUN_TIME)


class Inputs(Tables):
    """Input tables, with helpers for the derived inputs that most queries need."""

    def output(self) -> str:
        """Return a unique directory path for job output."""
        return new_scratch_folder(self.spark, "output")

    def two_loads(self, table: str, timestamp_col: str) -> tuple[DataFrame, DataFrame]:
        """Split a table into two batches at ``SECOND_LOAD_FROM``, with null timestamps in the first batch."""
        is_second_load = (
            f"coalesce({timestamp_col} >= {timestamp_literal(SECOND_LOAD_FROM)}, false)"
        )
        return self[table].where(f"NOT {is_second_load}"), self[table].where(
            is_second_load
        )

    def sightings(self) -> DataFrame:
        """Return datasets and elements including duplicates, for queries that deduplicate downstream."""
        return parse_asset_hits(
            self["asset_hits"], get_resource_names(self["resource_hits"])
        )

    def assets(self) -> DataFrame:
        """Return the deduplicated datasets and elements."""
        return build_catalog_assets(self["asset_hits"], self["resource_hits"])

    def catalog(self) -> Catalog:
        """Build a catalog from the assets and their resources."""
        return Catalog(self.assets(), self["resource_hits"])

    def model(self) -> ImportModel:
        """Build the import model from the metamodel and class templates."""
        return ImportModel(Metamodel(self["metamodels"]), self["class_templates"])

    def matches(self) -> Matches:
        """Return the matched dataset and element pairs for all rules."""
        return match(self["lineage_rules"], self.assets(), RUN_TIME)

    def lineage(self) -> Lineage:
        """Infer lineage from all rules."""
        return self.catalog().lineage(self["lineage_rules"], OPTIONS)


def get_sql_statements() -> dict[str, str]:
    """Return the available DuckDB SQL statements over the input tables, keyed by query name."""
    package_dir = resources.files(__package__)
    statements = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in package_dir.iterdir()
        if file.name.endswith(".sql")
    }
    assets_sql = statements["catalog_assets"]
    return {
        name: sql.replace("{catalog_assets}", assets_sql)
        for name, sql in sorted(statements.items())
    }
