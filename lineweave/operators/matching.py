"""Match sources to targets: datasets within a rule's scopes, then elements within each dataset pair.

Both levels run the same operation on *blocks*. A block is a row with source and target columns
(``*_space``, ``*_scope``, ``*_pattern``) and a ``min_score``; its other columns are passed through.
A rule defines a block of datasets, and each dataset pair it matches defines a block of elements.
All blocks are matched together in one query plan.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.patterns import bind, pattern_error, prepared
from lineweave.functions.similarity import PROFILE_COLUMNS
from lineweave.functions.stencils import (
    ENDPOINT_TEXT_COLUMNS,
    apply_with_template_encoding,
)
from lineweave.functions.text import first_segment, render_template
from lineweave.model import (
    ENDPOINT_COLUMNS,
    with_default_workspace,
    to_problem_rows,
    require_columns,
)
from lineweave.operators.name_index import (
    Reduction,
    SavedEntries,
    ScopeSearch,
    get_searchable_assets,
    build_index,
    search_inline_assets,
)
from lineweave.operators.rules import MATCH_COLUMNS, compile_rules, get_invalid_rules
from lineweave.operators.saved_index import NameIndex
from lineweave.operators.scopes import scope_key_expr
from lineweave.runtime.checkpoints import (
    SizedFrame,
    checkpoint,
    checkpoint_columnar,
    materialize_with_size,
)
from lineweave.runtime.parallel import (
    run_concurrently,
    deduplicate_and_sort,
    prepare_for_skew_join,
    union_all,
)
from lineweave.runtime.skew import tiled_join

DATASET_PAIR_COLUMNS = ("rule_id", *ENDPOINT_COLUMNS, "match_score")
PARENT_COLUMNS = (
    "src_dataset_id",
    "src_dataset_name",
    "tgt_dataset_id",
    "tgt_dataset_name",
)
ELEMENT_PAIR_COLUMNS = ("rule_id", *PARENT_COLUMNS, *ENDPOINT_COLUMNS, "match_score")
# Rule columns retained on each dataset pair for element matching.
ELEMENT_RULE_COLUMNS = (
    "workspace",
    "src_element_pattern",
    "tgt_element_pattern",
    "tgt_element",
    "element_min_score",
)
# When at least this many blocks share names, patterns and threshold, match one and reuse its result.
SIMILAR_BLOCKS_THRESHOLD = 4

# Token-to-column bindings, in substitution order.
PARENT_BINDINGS = {"{s_dataset}": "src_dataset_name", "{t_dataset}": "tgt_dataset_name"}
_RAW_BINDINGS = {
    "dataset": {"{name}": "src_name", "{s_dataset}": "src_name"},
    "element": {"{name}": "src_name", **PARENT_BINDINGS, "{s_element}": "src_name"},
}


def build_dataset_blocks(rules: SizedFrame) -> SizedFrame:
    """Build one block per valid compiled rule."""
    return rules.where("valid").select(
        "rule_id",
        *ELEMENT_RULE_COLUMNS,
        "workspace AS src_space",
        "src_resource AS src_scope",
        "src_dataset_pattern AS src_pattern",
        "workspace AS tgt_space",
        "tgt_resource AS tgt_scope",
        "tgt_dataset_pattern AS tgt_pattern",
        "tgt_dataset AS tgt_text",
        "dataset_min_score AS min_score",
    )


def build_element_blocks(
    dataset_pairs: SizedFrame, *passthrough_columns: str
) -> SizedFrame:
    """Build one block per dataset pair, using the two dataset paths as its scopes."""
    return dataset_pairs.where("element_min_score <= 1").select(
        "rule_id",
        *passthrough_columns,
        "src_id AS src_dataset_id",
        "src_name AS src_dataset_name",
        "tgt_id AS tgt_dataset_id",
        "tgt_name AS tgt_dataset_name",
        "workspace AS src_space",
        "src_path AS src_scope",
        "src_element_pattern AS src_pattern",
        "workspace AS tgt_space",
        "tgt_path AS tgt_scope",
        f"{bind('tgt_element_pattern', {'{s_dataset}': 'src_name', '{t_dataset}': 'tgt_name'})} AS tgt_pattern",
        "tgt_element AS tgt_text",
        "element_min_score AS min_score",
    )


class BlockMatcher:
    """Matches ``blocks`` against an index of datasets or elements."""

    def __init__(
        self,
        blocks: SizedFrame,
        index: DataFrame,
        saved_entries: SavedEntries | None = None,
    ):
        self.blocks = blocks
        self.index = index
        self._search = ScopeSearch.open(index, blocks, saved_entries)

    @property
    def is_crowded(self) -> bool:
        """Whether any target scope is so large or so often probed that scoring all its candidates is expensive."""
        return self._search.census.crowded_targets is not None

    def sources(self) -> DataFrame:
        """Join each block to the assets in its source scope that match its source pattern."""
        probes = self.blocks.select(
            "* EXCEPT (src_space, src_scope, src_pattern)",
            "src_space AS space",
            "src_scope AS scope",
            "src_pattern AS pattern",
        )
        return _as_sources(self._search.select(probes))

    def pairs(
        self, sources: DataFrame | None = None, reduction: Reduction | None = None
    ) -> DataFrame:
        """Pair each source with every target that matches the target pattern and scores at least ``min_score``.

        Names are substituted into the pattern as literals. Pass ``sources`` to match a subset or to use
        different thresholds. Pass a ``reduction`` to return its aggregate columns instead of the targets.
        """
        return self._targets(
            _build_target_probes(self.sources() if sources is None else sources),
            self._asked(),
            reduction,
        )

    def pairs_by_table(self) -> DataFrame:
        """Compute :meth:`pairs`, shuffling a block with two small scopes as one row instead of one per source."""
        if self._search.saved:
            return self.pairs()
        heavy_scopes = self._search.census.heavy
        blocks = self.blocks.frame
        if heavy_scopes is None:
            return self._listed_pairs(blocks)
        for side in ("src_", "tgt_"):
            blocks = blocks.join(
                heavy_scopes.toDF(f"{side}heavy"),
                F.expr(f"{side}heavy = {scope_key_expr(side)}"),
                "left",
            )
        small_scope_filter = "src_heavy IS NULL AND tgt_heavy IS NULL"
        columns = self.blocks.frame.columns
        small_scope_pairs = self._listed_pairs(
            blocks.where(small_scope_filter).select(*columns)
        )
        remaining_blocks = materialize_with_size(
            blocks.where(f"NOT ({small_scope_filter})").select(*columns)
        )
        if not remaining_blocks.rows:
            return small_scope_pairs
        remaining_pairs = self._only(remaining_blocks).pairs()
        return remaining_pairs.union(small_scope_pairs.select(*remaining_pairs.columns))

    def pairs_by_layout(self) -> DataFrame:
        """Compute :meth:`pairs`, matching once per group of blocks that differ only in their scope paths.

        Tenants, stages and dated snapshots repeat the same columns across many tables. One representative block
        per fingerprint (``likeness``) is matched, and the others only look up the matched names in their own scopes.
        """
        layouts = self._search.census.layouts
        blocks = self.blocks.frame
        if layouts is None:
            return self.pairs_by_table()
        for side in ("src_", "tgt_"):
            join_condition = F.expr(f"{side}key = {scope_key_expr(side)}")
            blocks = blocks.join(
                layouts.toDF(f"{side}key", f"{side}layout"), join_condition, "left"
            )
        hash_input_expr = "to_json(struct(src_layout, tgt_layout, src_pattern, tgt_pattern, min_score))"
        fingerprint_expr = f"IF(src_layout IS NULL OR tgt_layout IS NULL, NULL, sha2({hash_input_expr}, 256)) AS likeness"
        blocks = materialize_with_size(
            blocks.selectExpr(*self.blocks.frame.columns, fingerprint_expr)
        )
        representative_blocks = materialize_with_size(
            blocks.frame.groupBy("likeness")
            .agg(F.expr("count(*) AS copies"), F.expr("first(struct(*)) AS model"))
            .where(f"likeness IS NOT NULL AND copies >= {SIMILAR_BLOCKS_THRESHOLD}")
            .select("model.*")
        )
        if not representative_blocks.rows:
            return self.pairs_by_table()
        matched_names = (
            self._only(representative_blocks)
            .pairs()
            .select("likeness", "src_name", "tgt_name", "match_score")
            .distinct()
        )
        reused_pairs = tiled_join(blocks.frame, checkpoint(matched_names), ["likeness"])
        reused_pairs = self._search.named(
            self._search.named(reused_pairs, "src_"), "tgt_"
        )
        remaining_blocks = blocks.frame.join(
            representative_blocks.select("likeness").joinable, "likeness", "left_anti"
        )
        remaining_pairs = (
            self._only(replace(blocks, frame=remaining_blocks))
            .pairs_by_table()
            .drop("likeness")
        )
        common_columns = [
            column
            for column in remaining_pairs.columns
            if column in reused_pairs.columns
        ]
        return remaining_pairs.select(*common_columns).union(
            reused_pairs.select(*common_columns)
        )

    def pairs_among(self, links: DataFrame) -> DataFrame:
        """Compute :meth:`pairs`, evaluating only the id pairs in ``links``, which must be distinct."""
        probes = _build_target_probes(self.sources()).where("min_score <= 1")
        return _as_targets(
            self._search.confirm(probes, links.selectExpr("src_id", "tgt_id AS id"))
        )

    def candidate_counts(self) -> DataFrame:
        """Count each rule's ``sources`` and ``candidates`` (targets that match the pattern, before scoring).

        Sources with identical probes are grouped, so a wildcard pattern scans its target scope once
        rather than once per source.
        """
        probe_key = ["space", "scope", "regex"]
        source_counts = checkpoint(
            _build_target_probes(self.sources())
            .groupBy("rule_id", "space", "scope", "pattern")
            .count()
        )
        probes = source_counts.select("space", "scope", "pattern").distinct()
        keyed_probes = probes.selectExpr(
            "*", "struct(space, scope, pattern.regex AS regex) AS question"
        )
        candidates = self._search.search(
            keyed_probes, self._asked(), scored=False
        ).selectExpr("question.*")
        return (
            source_counts.selectExpr("*", "pattern.regex AS regex")
            .join(
                prepare_for_skew_join(
                    candidates.groupBy(*probe_key).agg(F.expr("count(*) AS fitting"))
                ),
                probe_key,
                "left",
            )
            .groupBy("rule_id")
            .agg(
                F.expr("sum(count) AS sources"),
                F.expr("coalesce(sum(count * fitting), 0) AS candidates"),
            )
        )

    def match(self, kind: str, raw_tokens: bool) -> tuple[DataFrame, list[DataFrame]]:
        """Return the dataset or element :meth:`pairs`, and quarantine rows for the skipped sources.

        With ``raw_tokens``, names are substituted into the target pattern unescaped, which can make it malformed.
        """
        if not raw_tokens:
            return self.pairs_by_layout() if kind == "element" else self.pairs(), []
        probes = materialize_with_size(
            self.sources()
            .withColumn(
                "pattern",
                prepared(F.expr(render_template("tgt_text", _RAW_BINDINGS[kind])), {}),
            )
            .selectExpr(
                "*",
                "tgt_space AS space",
                "tgt_scope AS scope",
                f"{pattern_error('pattern')} AS error",
            ),
            checkpoint_columnar,
        )
        valid_probes = probes.where("error IS NULL")
        quarantined_sources = to_problem_rows(
            probes.frame.where("error IS NOT NULL"),
            "source",
            "rule_id",
            "concat('its name makes the target pattern malformed: ', error)",
            "to_json(struct(src_id, src_name))",
        )
        return self._targets(
            valid_probes.frame,
            valid_probes.select("space", "scope", "pattern.exact AS exact"),
        ), [quarantined_sources]

    def _only(self, blocks: SizedFrame) -> BlockMatcher:
        """Return a matcher for a subset of the blocks, reusing the open index."""
        subset_matcher = copy.copy(self)
        subset_matcher.blocks, subset_matcher._search = blocks, self._search.narrowed(
            blocks
        )
        return subset_matcher

    def _listed_pairs(self, blocks: DataFrame) -> DataFrame:
        sources = _as_sources(
            self._search.select_with_targets(blocks.where("min_score <= 1"))
        )
        return _as_targets(search_inline_assets(_build_target_probes(sources)))

    def _asked(self) -> SizedFrame:
        return self.blocks.select(
            "tgt_space AS space", "tgt_scope AS scope", "tgt_pattern.exact AS exact"
        )

    def _targets(
        self,
        probes: DataFrame,
        target_scopes: SizedFrame,
        reduction: Reduction | None = None,
    ) -> DataFrame:
        return _as_targets(
            self._search.search(
                probes.where("min_score <= 1"),
                target_scopes,
                scored=True,
                reduction=reduction,
            )
        )


def _as_sources(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {column: f"src_{column}" for column in ("id", "path", "name", *PROFILE_COLUMNS)}
    )


def _as_targets(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {column: f"tgt_{column}" for column in ("id", "path", "name")}
    )


def _merge_score_bands(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(
        *keys, F.expr("floor(match_score * 10 + 1e-9) / 10D AS match_score")
    ).agg(
        F.expr("sum(targets) AS targets"),
        F.expr("min(least_id) AS least_id"),
        F.expr("max(greatest_id) AS greatest_id"),
    )


# Bucket scores by rounding down to tenths, with the ``targets`` count and min/max target id per bucket.
SCORE_BANDS = Reduction(
    {"targets": "1L", "least_id": "id", "greatest_id": "id"}, _merge_score_bands
)


def _build_target_probes(sources: DataFrame) -> DataFrame:
    """Build a probe of the block's target scope for each source."""
    pattern_expr = bind("tgt_pattern", {"{name}": "src_name"})
    return sources.selectExpr(
        "*", "tgt_space AS space", "tgt_scope AS scope", f"{pattern_expr} AS pattern"
    )


@dataclass(frozen=True)
class DatasetMatches:
    """The dataset pairs and quarantine rows produced by a set of compiled rules.

    The rule columns named in ``keep`` are joined to the dataset pairs, and their element pairs inherit them.
    """

    rules: SizedFrame
    matcher: BlockMatcher
    pairs: SizedFrame
    quarantine: DataFrame
    raw_tokens: bool
    keep: Sequence[str] = ()

    @classmethod
    def find(
        cls,
        rules: SizedFrame,
        matcher: BlockMatcher,
        raw_tokens: bool = False,
        passthrough_columns: Sequence[str] = (),
    ) -> DatasetMatches:
        """Match datasets and checkpoint the pairs."""
        pairs, quarantine_dfs = matcher.match("dataset", raw_tokens)
        pairs = pairs.selectExpr(*DATASET_PAIR_COLUMNS, *ELEMENT_RULE_COLUMNS)
        if extra_columns := [
            column
            for column in passthrough_columns
            if column not in ELEMENT_RULE_COLUMNS
        ]:
            pairs = pairs.join(
                rules.select("rule_id", *extra_columns).joinable, "rule_id"
            )
        checkpointed_pairs = materialize_with_size(
            pairs, checkpoint_columnar if extra_columns else checkpoint
        )
        return cls(
            rules,
            matcher,
            checkpointed_pairs,
            union_all([get_invalid_rules(rules), *quarantine_dfs]),
            raw_tokens,
            passthrough_columns,
        )

    def all_pairs(self) -> DataFrame:
        """Return the pairs in the element pair schema, with each dataset as its own parent."""
        parent_exprs = (
            f"{column.replace('_dataset', '')} AS {column}" for column in PARENT_COLUMNS
        )
        return self.pairs.frame.selectExpr(
            *DATASET_PAIR_COLUMNS, *parent_exprs, *self.keep, "'dataset' AS kind"
        )

    def with_elements(
        self, element_index: DataFrame, saved_entries: SavedEntries | None = None
    ) -> Matches:
        """Match the elements of every dataset pair."""
        matcher = BlockMatcher(
            build_element_blocks(self.pairs, *self.keep), element_index, saved_entries
        )
        pairs, quarantine_dfs = matcher.match("element", self.raw_tokens)
        quarantine = union_all([self.quarantine, *quarantine_dfs])
        return Matches(
            self,
            element_index,
            pairs.selectExpr(*ELEMENT_PAIR_COLUMNS, *self.keep),
            quarantine,
        )


@dataclass(frozen=True)
class Matches:
    """Dataset and element pairs. Element pairs are not checkpointed, so each query can prune unused columns."""

    datasets: DatasetMatches
    elements: DataFrame
    element_pairs: DataFrame
    quarantine: DataFrame

    @property
    def rules(self) -> SizedFrame:
        """The compiled rules, including invalid ones."""
        return self.datasets.rules

    @property
    def dataset_pairs(self) -> DataFrame:
        """One row per rule, source dataset and matched target dataset."""
        return self.datasets.pairs.frame.selectExpr(*DATASET_PAIR_COLUMNS)

    def all_pairs(self) -> DataFrame:
        """Return the union of dataset and element pairs, distinguished by ``kind``."""
        return self.element_pairs.selectExpr("*", "'element' AS kind").unionByName(
            self.datasets.all_pairs()
        )

    def without_repeats(self) -> Matches:
        """Deduplicate the element pairs, for callers that count them.

        Duplicates occur only when a dataset has the same id and name at several paths, so hashes of the
        much smaller set of dataset pairs are checked first. A hash collision only costs an extra shuffle.
        """
        pair_counts = self.dataset_pairs.groupBy(
            F.xxhash64("rule_id", "src_id", "src_name", "tgt_id", "tgt_name")
        ).count()
        if pair_counts.where("count > 1").isEmpty():
            return self
        distinct_pairs = apply_with_template_encoding(
            self.element_pairs,
            ENDPOINT_TEXT_COLUMNS,
            checkpoint_columnar,
            deduplicate_and_sort,
        )
        return replace(self, element_pairs=distinct_pairs)


def _filter_referenced_assets(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter the catalog to resources referenced by ``rules``. Spark applies this before the catalog is shuffled."""
    scopes = with_default_workspace(
        require_columns(rules, MATCH_COLUMNS, "rules")
    ).selectExpr(
        "workspace",
        "stack(2, coalesce(src_resource, ''), coalesce(tgt_resource, '')) AS path",
    )
    resource_key_expr = f"xxhash64(workspace, {first_segment('path')})"
    referenced_keys = materialize_with_size(
        scopes.selectExpr(f"{resource_key_expr} AS named")
    ).keys("named")
    return with_default_workspace(catalog).join(
        referenced_keys, F.expr(f"{resource_key_expr} = named"), "left_semi"
    )


def _prepare_matcher(
    rules: DataFrame, assets: DataFrame, run_time: datetime
) -> tuple[SizedFrame, BlockMatcher]:
    compiled_rules, dataset_index = run_concurrently(
        rules.sparkSession,
        lambda: compile_rules(rules, run_time),
        lambda: build_index(assets, "dataset"),
    )
    return compiled_rules, BlockMatcher(
        build_dataset_blocks(compiled_rules), dataset_index
    )


def build_dataset_matcher(
    rules: DataFrame, catalog: DataFrame, run_time: datetime
) -> BlockMatcher:
    """Compile ``rules`` and build a matcher over the datasets in ``catalog``."""
    return _prepare_matcher(rules, _filter_referenced_assets(rules, catalog), run_time)[
        1
    ]


def match_datasets(
    rules: DataFrame, catalog: DataFrame, run_time: datetime, raw_tokens: bool = False
) -> DatasetMatches:
    """Run dataset-level matching for all ``rules``, without reading any elements."""
    return DatasetMatches.find(
        *_prepare_matcher(rules, _filter_referenced_assets(rules, catalog), run_time),
        raw_tokens,
    )


def match(
    rules: DataFrame,
    catalog: DataFrame,
    run_time: datetime,
    raw_tokens: bool = False,
    passthrough_columns: Sequence[str] = (),
) -> Matches:
    """Run all ``rules`` against a catalog of distinct assets. Matching is many-to-many.

    Each pair also includes the compiled rule columns listed in ``passthrough_columns``.
    """
    assets = _filter_referenced_assets(rules, catalog)
    dataset_matches, element_index = run_concurrently(
        rules.sparkSession,
        lambda: DatasetMatches.find(
            *_prepare_matcher(rules, assets, run_time), raw_tokens, passthrough_columns
        ),
        lambda: build_index(assets, "element"),
    )
    return dataset_matches.with_elements(element_index)


def match_indexed(
    rules: DataFrame, index: NameIndex, run_time: datetime, raw_tokens: bool = False
) -> Matches:
    """Run :func:`match` against a saved index, without rebuilding or reshuffling it.

    With ``raw_tokens``, any lookup may require a full scan of its scope, so only the index's assets are reused.
    """
    if raw_tokens:
        return match(rules, index.assets, run_time, raw_tokens)
    compiled_rules = compile_rules(rules, run_time)
    matcher = BlockMatcher(
        build_dataset_blocks(compiled_rules),
        get_searchable_assets(index.assets, "dataset"),
        index.datasets,
    )
    dataset_matches = DatasetMatches.find(compiled_rules, matcher, raw_tokens)
    return dataset_matches.with_elements(
        get_searchable_assets(index.assets, "element"), index.elements
    )
