"""Build the lineage graph from matched pairs, as direct edges or two hops through a generated ETL node."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from lineweave.functions.stencils import (
    ENDPOINT_TEXT_COLUMNS,
    apply_with_template_encoding,
)
from lineweave.functions.text import render_template, slash_count, slug
from lineweave.model import DATASET_FLOW, EDGE_COLUMNS, ELEMENT_FLOW, to_problem_rows
from lineweave.operators.matching import PARENT_BINDINGS, DatasetMatches, Matches, match
from lineweave.operators.resources import get_reference_prefixes
from lineweave.operators.rules import ETL_COLUMNS, get_score_warnings
from lineweave.runtime.checkpoints import SizedFrame, checkpoint_columnar, lookup
from lineweave.runtime.parallel import run_concurrently, deduplicate_and_sort

RUN_KEY = ("workspace", "run")
# Rule columns required to route a pair.
ROUTE_COLUMNS = (*RUN_KEY, "lineage_name", "is_etl", *ETL_COLUMNS, "attribute_rules")
# The label of an edge between two assets of the same ``kind``.
ASSOCIATION_EXPR = f"IF(kind = 'dataset', '{DATASET_FLOW}', '{ELEMENT_FLOW}')"
# ETL template token bindings, in substitution order. Element tokens stay literal for non-element nodes.
NODE_BINDINGS = {
    "{name}": "src_name",
    **PARENT_BINDINGS,
    "{s_element}": "IF(kind = 'element', src_name, '{s_element}')",
    "{t_element}": "IF(kind = 'element', tgt_name, '{t_element}')",
}
_FOLDER_BINDINGS = {"{name}": "src_dataset_name", **PARENT_BINDINGS}


def route_pairs(pairs: DataFrame, rules: SizedFrame) -> DataFrame:
    """Enrich each pair with its rule's ETL columns and its intermediate ETL node.

    ``folders`` is the rendered ETL path and ``node_parent`` is the path of the node's parent within
    the ETL resource. A pair is ``rejected`` if its path has more segments than the rule has types.
    If ``pairs`` already has all ``ROUTE_COLUMNS``, the join to ``rules`` is skipped to avoid a shuffle.
    """
    existing_columns = set(pairs.columns)
    if missing_columns := [
        column for column in ROUTE_COLUMNS if column not in existing_columns
    ]:
        pairs = pairs.join(
            rules.select("rule_id", *missing_columns).joinable, "rule_id"
        )
    return pairs.selectExpr(
        "*",
        f"{render_template('etl_path', _FOLDER_BINDINGS)} AS folders",
        f"{render_template('etl_dataset_name', _FOLDER_BINDINGS)} AS dataset_node",
    ).selectExpr(
        "*",
        f"is_etl AND {slash_count('folders')} > {slash_count('etl_path_types')} AS rejected",
        "IF(kind = 'dataset', folders, concat(folders, '/', dataset_node)) AS node_parent",
        f"IF(kind = 'dataset', dataset_node, {render_template('etl_element_name', NODE_BINDINGS)}) AS node_name",
        "IF(kind = 'dataset', etl_dataset_type, etl_element_type) AS node_class",
    )


def route_datasets(dataset_matches: DatasetMatches) -> DataFrame:
    """Apply :func:`route_pairs` to the dataset pairs only."""
    return route_pairs(dataset_matches.all_pairs(), dataset_matches.rules)


def get_rejected_pairs(routed_pairs: DataFrame) -> DataFrame:
    """Return quarantine rows, keyed by rule, for routed dataset pairs with too few ETL path types."""
    detail_expr = (
        "to_json(struct(src_path, tgt_path, folders AS etl_path, etl_path_types))"
    )
    return to_problem_rows(
        routed_pairs.where("rejected"),
        "ETL pair",
        "rule_id",
        "'fewer ETL path types than segments'",
        detail_expr,
    )


def with_etl_nodes(routed_pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Drop rejected pairs and add the ETL node's ``via_id``, ``via_path`` and ``via_name`` to the rest."""
    node_path_expr = "concat(node_parent, '/', node_name)"
    node_exprs = {
        "id": f"concat(prefix, '://', {slug(node_path_expr)}, '~', node_class)",
        "path": f"concat(etl_resource, '/', {node_path_expr})",
        "name": "node_name",
    }
    return (
        routed_pairs.where("NOT rejected")
        .join(prefixes, ["workspace", "etl_resource"])
        .selectExpr(
            "*",
            *(
                f"IF(is_etl, {expr}, NULL) AS via_{field}"
                for field, expr in node_exprs.items()
            ),
        )
    )


def hops(routed_pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the edges of each routed pair, before deduplication. Both hops inherit the pair's score."""
    endpoint_fields = ("id", "path", "name")
    return (
        with_etl_nodes(routed_pairs, prefixes)
        .selectExpr(
            "*", "explode(IF(is_etl, array('in', 'out'), array('direct'))) AS hop"
        )
        .selectExpr(
            "rule_id",
            *RUN_KEY,
            "lineage_name",
            *(
                f"IF(hop = 'out', via_{field}, src_{field}) AS src_{field}"
                for field in endpoint_fields
            ),
            *(
                f"IF(hop = 'in', via_{field}, tgt_{field}) AS tgt_{field}"
                for field in endpoint_fields
            ),
            f"{ASSOCIATION_EXPR} AS association",
            "match_score",
        )
    )


def get_bundles_to_publish(routed_pairs: DataFrame) -> DataFrame:
    """Return the lineage and ETL resources populated by the routed pairs. Dataset pairs are sufficient input."""
    return (
        routed_pairs.where("NOT rejected")
        .selectExpr(
            "stack(2, 'lineage', lineage_name, 'etl', IF(is_etl, etl_resource, NULL)) AS (kind, resource_name)"
        )
        .where("resource_name IS NOT NULL")
        .distinct()
    )


@dataclass(frozen=True)
class Lineage:
    """The lineage inferred by applying a set of rules to a catalog."""

    matches: Matches
    pairs: DataFrame
    prefixes: DataFrame
    is_saved: bool = False

    @classmethod
    def of(
        cls,
        find_matches: Callable[[], Matches],
        rules: DataFrame,
        resource_hits: DataFrame,
    ) -> Lineage:
        """Build the lineage, running matching and the ETL resource id prefix lookup concurrently."""
        matches, prefixes = run_concurrently(
            rules.sparkSession,
            find_matches,
            lambda: lookup(get_reference_prefixes(rules, resource_hits)),
        )
        return cls(matches, matches.all_pairs(), prefixes)

    def without_repeats(self) -> Lineage:
        """Deduplicate the pairs, for callers of :meth:`hops` that do not deduplicate its output."""
        return replace(
            self, pairs=self.matches.without_repeats().all_pairs(), is_saved=False
        )

    def saved(self) -> Lineage:
        """Checkpoint the pairs so that a job with several outputs computes them only once."""
        return replace(
            self,
            pairs=apply_with_template_encoding(
                self.pairs, ENDPOINT_TEXT_COLUMNS, checkpoint_columnar
            ),
            is_saved=True,
        )

    def routed(self) -> DataFrame:
        """Return all pairs with their ETL route; see :func:`route_pairs`."""
        return route_pairs(self.pairs, self.matches.rules)

    def hops(self) -> DataFrame:
        """Return the edges of every pair, with its ``rule_id``; see :func:`hops`."""
        return hops(self.routed(), self.prefixes)

    def edges(self) -> DataFrame:
        """Return the distinct edges of each lineage. An edge with two different scores appears twice."""
        transforms = (
            [deduplicate_and_sort]
            if self.is_saved
            else [checkpoint_columnar, deduplicate_and_sort]
        )
        return apply_with_template_encoding(
            self.hops().selectExpr(*RUN_KEY, "lineage_name", *EDGE_COLUMNS),
            ENDPOINT_TEXT_COLUMNS,
            *transforms,
        )

    def quarantine(self) -> DataFrame:
        """Return invalid rules and rejected pairs, with reasons."""
        return self.matches.quarantine.union(
            get_rejected_pairs(route_datasets(self.matches.datasets))
        )

    def warnings(self) -> DataFrame:
        """Return warnings for rules whose score could not be parsed and defaulted to 0."""
        return get_score_warnings(self.matches.rules)


def infer(
    rules: DataFrame,
    catalog: DataFrame,
    resource_hits: DataFrame,
    run_time: datetime,
    raw_tokens: bool = False,
) -> Lineage:
    """Run direct and ETL ``rules`` against a ``catalog`` of distinct assets."""
    return Lineage.of(
        lambda: match(rules, catalog, run_time, raw_tokens, ROUTE_COLUMNS),
        rules,
        resource_hits,
    )
