"""Queries for validating rules before a run, inspecting their matches and tuning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineweave.analysis import (
    column_mapping,
    coverage,
    rule_grades,
    rule_mistakes,
    rule_tuning,
)
from lineweave.operators import rules
from lineweave.operators.lineage import get_bundles_to_publish, route_datasets
from lineweave.operators.links import change_set
from lineweave.operators.matching import (
    DATASET_PAIR_COLUMNS,
    BlockMatcher,
    build_dataset_matcher,
    match,
    match_datasets,
)
from lineweave.plans.reporting import quarantine
from lineweave.queries.inputs import RUN_TIME, Inputs


def _build_dataset_matcher(spark: SparkSession, sf_dir: str) -> BlockMatcher:
    data = Inputs(spark, sf_dir)
    return build_dataset_matcher(data["lineage_rules"], data.assets(), RUN_TIME)


def rule_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule's parsed thresholds and its first malformed pattern, if any."""
    compiled = rules.compile_rules(
        Inputs(spark, sf_dir)["lineage_rules"], RUN_TIME
    ).frame
    return compiled.select(
        "rule_id",
        "dataset_min_score",
        "element_min_score",
        "score_warning",
        "bad_pattern",
        "valid",
    )


def lineage_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lineage resource name for each rule file."""
    return rules.get_lineage_names(Inputs(spark, sf_dir)["lineage_rules"], RUN_TIME)


def referenced_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rules' source and target resources and whether each exists in the catalog."""
    data = Inputs(spark, sf_dir)
    return rules.resolve_referenced_resources(
        data["lineage_rules"], data["resource_hits"]
    )


def empty_rule_scopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rule scopes that contain no datasets and suggest corrections."""
    data = Inputs(spark, sf_dir)
    return rule_mistakes.find_empty_scopes(data["lineage_rules"], data.assets()).drop(
        "workspace"
    )


def dataset_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract literal search keywords from the rules' dataset patterns."""
    return rules.extract_dataset_keywords(Inputs(spark, sf_dir)["lineage_rules"])


def dataset_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule's source-target dataset pairs, matched by scope, name patterns and name similarity."""
    return _build_dataset_matcher(spark, sf_dir).pairs().select(*DATASET_PAIR_COLUMNS)


def dataset_pairs_raw_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dataset pairs in compatibility mode, substituting unescaped source names into target patterns."""
    data = Inputs(spark, sf_dir)
    matches = match_datasets(
        data["lineage_rules"], data.assets(), RUN_TIME, raw_tokens=True
    )
    quarantine(data.output(), matches.quarantine)
    return matches.pairs.frame.select(*DATASET_PAIR_COLUMNS)


def element_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the element pairs that each rule matches within its dataset pairs."""
    return Inputs(spark, sf_dir).matches().without_repeats().element_pairs


def element_pairs_raw_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return element pairs in compatibility mode.

    Source names are substituted unescaped into both dataset and element target patterns.
    """
    data = Inputs(spark, sf_dir)
    matches = match(data["lineage_rules"], data.assets(), RUN_TIME, raw_tokens=True)
    quarantine(data.output(), matches.quarantine)
    return matches.without_repeats().element_pairs


def rule_match_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the assets that pass each matching stage per rule and report where matching stops."""
    return rule_tuning.compute_match_funnel(Inputs(spark, sf_dir).matches())


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each rule would match at different dataset score thresholds."""
    return rule_tuning.sweep_thresholds(_build_dataset_matcher(spark, sf_dir))


def ambiguous_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find source datasets that a rule matches to multiple targets."""
    return rule_tuning.find_ambiguous_matches(
        _build_dataset_matcher(spark, sf_dir).pairs()
    )


def near_miss_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three closest targets for each source dataset that a rule leaves unmatched."""
    return rule_tuning.find_near_misses(_build_dataset_matcher(spark, sf_dir))


def redundant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping rules and rules whose matches are fully covered by another rule."""
    return rule_tuning.find_redundant_rules(Inputs(spark, sf_dir).matches())


def score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute match score quantiles per rule file to identify files that rely on low-scoring matches."""
    return rule_tuning.compute_score_quantiles(Inputs(spark, sf_dir).matches())


def unmapped_elements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find columns without lineage within matched dataset pairs."""
    return column_mapping.find_unmapped_elements(Inputs(spark, sf_dir).matches())


def one_to_one_element_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce element matches to a one-to-one mapping per dataset pair, taking the highest scores first."""
    return column_mapping.match_one_to_one(
        Inputs(spark, sf_dir).matches().element_pairs
    )


def lineage_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the proportion of each resource's datasets and elements covered by inferred lineage."""
    data = Inputs(spark, sf_dir)
    return coverage.lineage_coverage(data.sightings(), data.lineage().hops())


def resource_flow_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate inferred lineage by source and target resource."""
    return coverage.resource_flows(Inputs(spark, sf_dir).lineage().hops())


def lineage_change_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the links that publishing would add, remove or keep for each lineage."""
    data = Inputs(spark, sf_dir)
    lineage = data.lineage()
    bundles = get_bundles_to_publish(route_datasets(lineage.matches.datasets)).where(
        "kind = 'lineage'"
    )
    return change_set(
        lineage.hops(),
        bundles.selectExpr("resource_name AS lineage_name"),
        data["catalog_links"],
    )


def rule_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each rule against data steward reviews.

    Reports confirmed, rejected and missed matches, along with precision and recall.
    """
    data = Inputs(spark, sf_dir)
    return rule_grades.evaluate_rules(data.matches(), data["match_reviews"])
