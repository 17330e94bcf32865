"""Lineage rules: validation, threshold parsing, pattern preparation and resource references."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.naming import lineage_name
from lineweave.functions.patterns import pattern_error, prepared
from lineweave.functions.text import first_segment, trim_space
from lineweave.model import to_problem_rows, require_columns, with_defaults
from lineweave.runtime.checkpoints import SizedFrame, materialize_with_size

MATCH_COLUMNS = (
    "src_resource",
    "src_dataset",
    "src_element",
    "tgt_resource",
    "tgt_dataset",
    "tgt_element",
    "dataset_score",
    "element_score",
)
ETL_COLUMNS = (
    "etl_resource",
    "etl_path",
    "etl_path_types",
    "etl_dataset_type",
    "etl_dataset_name",
    "etl_element_type",
    "etl_element_name",
)
# The tokens supported in each pattern. ``{name}`` is the name of the source being matched.
PATTERN_TOKENS = {
    "src_dataset": {},
    "src_element": {},
    "tgt_dataset": {"{name}": "{name}", "{s_dataset}": "{name}"},
    "tgt_element": {
        "{name}": "{name}",
        "{s_element}": "{name}",
        "{s_dataset}": "{s_dataset}",
        "{t_dataset}": "{t_dataset}",
    },
}
IS_ETL = "coalesce(length(etl_path) > 1 AND length(etl_path_types) > 1, false)"


def _threshold(column: str) -> str:
    """Build SQL that parses a score column as a double: 0 if blank, null if unparseable."""
    trimmed = trim_space(column)
    return rf"""CASE WHEN {trimmed} = '' THEN 0D
        WHEN {trimmed} RLIKE r'(?i)\A[+-]?nan\z' THEN double('NaN')
        WHEN {trimmed} RLIKE r'(?i)\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z'
        THEN try_cast({trimmed} AS double) END"""


def parse_attribute_rule(extra: str) -> str:
    """Parse an extra column with header ``<node name template>:<attribute>`` into node, attribute and value fields."""
    return f"""named_struct(
        'node_template', split_part({extra}.header, ':', 1),
        'attribute', split_part({extra}.header, ':', 2),
        'value_template', {extra}.cell)"""


def compile_rules(rules: DataFrame, run_time: datetime) -> SizedFrame:
    """Validate rules and prepare them for matching. Invalid rules are kept, with ``valid`` set to false.

    The ETL columns, ``extras``, ``workspace`` and ``run`` are optional. Rules with different
    ``run`` values never share a lineage or an ETL resource.
    """
    rules_with_defaults = with_defaults(
        require_columns(rules, ("rule_id", "file_name", *MATCH_COLUMNS), "rules"),
        extras="CAST(NULL AS array<struct<header: string, cell: string>>)",
        **dict.fromkeys(("workspace", "run", *ETL_COLUMNS), "''"),
    )
    normalized = rules_with_defaults.hint("rebalance").selectExpr(
        "rule_id",
        "file_name",
        "workspace",
        "run",
        *(
            f"coalesce(CAST({column} AS string), '') AS {column}"
            for column in MATCH_COLUMNS + ETL_COLUMNS
        ),
        "filter(coalesce(extras, array()), extra -> contains(extra.header, ':') AND extra.cell != '') AS extras",
    )
    error_structs = ", ".join(
        f"named_struct('cell', '{column}', 'error', {pattern_error(f'{column}_pattern')})"
        for column in PATTERN_TOKENS
    )
    return materialize_with_size(
        normalized.withColumns(
            {
                f"{column}_pattern": prepared(column, tokens)
                for column, tokens in PATTERN_TOKENS.items()
            }
        )
        .selectExpr(
            "*",
            f"get(filter(array({error_structs}), fault -> fault.error IS NOT NULL), 0) AS fault",
            f"{_threshold('dataset_score')} AS dataset_threshold",
            f"{_threshold('element_score')} AS element_threshold",
        )
        .selectExpr(
            "* EXCEPT (extras, fault, dataset_threshold, element_threshold)",
            f"{lineage_name('file_name', run_time)} AS lineage_name",
            f"transform(extras, extra -> {parse_attribute_rule('extra')}) AS attribute_rules",
            "coalesce(dataset_threshold, 0D) AS dataset_min_score",
            "coalesce(element_threshold, 0D) AS element_min_score",
            "dataset_threshold IS NULL OR element_threshold IS NULL AS score_warning",
            "fault.cell AS bad_pattern",
            "fault.error AS pattern_error",
            "fault IS NULL AS valid",
            f"{IS_ETL} AS is_etl",
        )
    )


def filter_direct_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that link sources directly to targets."""
    return with_defaults(rules, etl_path="''", etl_path_types="''").where(
        f"NOT {IS_ETL}"
    )


def filter_etl_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that route their matches through generated ETL nodes."""
    return with_defaults(rules, etl_path="''", etl_path_types="''").where(IS_ETL)


def get_invalid_rules(compiled_rules: SizedFrame) -> DataFrame:
    """Return quarantine rows for rules with a malformed pattern."""
    reason = "concat('malformed pattern in ', bad_pattern)"
    return to_problem_rows(
        compiled_rules.frame.where("NOT valid"),
        "rule",
        "rule_id",
        reason,
        "pattern_error",
    )


def get_score_warnings(compiled_rules: SizedFrame) -> DataFrame:
    """Return warning rows for rules with an unparseable score, which defaults to 0 and so accepts every name."""
    scores_json = "to_json(struct(dataset_score, element_score))"
    return to_problem_rows(
        compiled_rules.frame.where("score_warning"),
        "rule",
        "rule_id",
        "'unreadable score read as 0'",
        scores_json,
    )


def get_lineage_names(rules: DataFrame, run_time: datetime) -> DataFrame:
    """Return the lineage resource name and rule count for each rule file."""
    counts_by_file = rules.groupBy("file_name").count()
    return counts_by_file.selectExpr(
        "file_name",
        f"{lineage_name('file_name', run_time)} AS lineage_name",
        "count AS rule_count",
    )


def count_resource_references(rules: DataFrame) -> DataFrame:
    """Count the rules that use each resource (a scope's first path segment) as a source and as a target."""
    source, target = (
        first_segment(f"coalesce({side}_resource, '')") for side in ("src", "tgt")
    )
    return (
        rules.selectExpr(f"posexplode(array({source}, {target})) AS (side, resource)")
        .groupBy("resource")
        .agg(
            F.expr("count_if(side = 0) AS source_rules"),
            F.expr("count_if(side = 1) AS target_rules"),
        )
    )


def resolve_referenced_resources(
    rules: DataFrame, resource_hits: DataFrame
) -> DataFrame:
    """Return the resources referenced by rules, with the number of distinct catalog origins for each name."""
    origin_counts = resource_hits.groupBy(F.expr("name AS resource")).agg(
        F.expr("count(DISTINCT origin) AS origin_count")
    )
    return (
        count_resource_references(rules)
        .join(origin_counts, "resource", "left")
        .fillna(0, "origin_count")
    )


def extract_dataset_keywords(rules: DataFrame) -> DataFrame:
    """Extract plain search keywords from dataset patterns without tokens, with a rule count for each."""
    keywords = ", ".join(
        f"IF(contains({column}, '{{'), NULL, regexp_replace({column}, '[^a-zA-Z0-9_ ]', ''))"
        for column in ("src_dataset", "tgt_dataset")
    )
    return (
        rules.selectExpr(f"explode(array_distinct(array({keywords}))) AS keyword")
        .where("length(keyword) > 1")
        .groupBy("keyword")
        .agg(F.expr("count(*) AS rule_count"))
    )
