"""Search a scope for assets whose names match a pattern and, optionally, are similar to a source name.

A *probe* is a row with a ``space``, a ``scope`` and a bound ``pattern``. Probes are matched to assets using
equi-joins only, and every join strategy gives exact results:

* An exact-name pattern joins on scope and name, regardless of scope size. A hot name, shared by many
  probes and many assets, is scored once and expanded into pairs with a tiled join.
* Any other pattern joins on the scope. The required substring (``needle``), the score bounds and the regex
  form the join condition, so only candidate pairs reach the scorer. In small scopes, all patterns join this
  way, because the rows of one table only compress well when they are shuffled together.
* In a skewed (``crowded``) scope, both sides are deduplicated by name and joined on a substring that every
  match must contain: the needle, or one of the segments that a strict threshold leaves intact. A loose
  threshold guarantees no such segment and uses :mod:`lineweave.operators.prefix_index`. Thresholds too low
  for that index fall back to a tiled join on the length bands that can still reach them.
* If neither scope of a block is ``heavy``, the assets of both are joined to the block as two arrays. Its
  probes are then generated and matched within that row, and are never shuffled.

Scopes are hashed to 64-bit join keys, so each pair is verified against the actual path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.patterns import fold, name_matches
from lineweave.functions.similarity import (
    PROFILE_COLUMNS,
    passes_subsequence_filter,
    length_band,
    name_similarity,
    segment_count,
    profile_exprs,
    candidate_length_bands,
    score_upper_bound,
)
from lineweave.functions.stencils import (
    ASSET_TEXT_COLUMNS,
    encode_templates,
    decode_template_expr,
    apply_with_template_encoding,
)
from lineweave.functions.text import slash_count
from lineweave.model import with_default_workspace
from lineweave.operators.prefix_index import MIN_INDEXABLE_SCORE, PrefixIndex
from lineweave.operators.scopes import (
    NAME_ENTRY_EXPR,
    ScopeStats,
    explode_by_scope,
    common_names,
    get_candidate_members,
    scope_key_expr,
    tallies,
)
from lineweave.runtime.checkpoints import (
    SizedFrame,
    checkpoint,
    checkpoint_columnar,
    lookup,
    materialize_with_size_and_metrics,
    materialize_with_metrics,
)
from lineweave.runtime.parallel import (
    run_concurrently,
    prepare_for_skew_join,
    repartition_for_compute,
    union_all,
)
from lineweave.runtime.skew import FEW_ROWS, tiled_join

MAX_KEY_LENGTH = 24
MIN_SEGMENT_LENGTH = 3
# Building a name's prefix keys costs about as much as comparing it against this many queries.
FEW_LOOSE_QUESTIONS = 2048

_IS_IN_SCOPE = "startswith(concat(asset_space, chr(0), path), scope_start)"
_QUERY_COLUMNS = ["scope_key", "regex", "needle", "exact"]
_SIMILARITY_COLUMNS = [
    "src_name",
    *(f"src_{column}" for column in PROFILE_COLUMNS),
    "min_score",
]
# Sentinel ``key_length`` values for the two key types that are not substrings.
_WHOLE_NAME = -1
_LENGTH_BAND = -2
_NAME_COLUMNS = ["scope_key", "name", "folded", *PROFILE_COLUMNS]
_ASSET_COLUMNS = ["id", "path", "name", *PROFILE_COLUMNS]
_NAME_FEATURE_EXPRS = [f"{fold('name')} AS folded", *profile_exprs("name")]
_SEGMENT_LENGTH_EXPR = f"src_size DIV {segment_count('src_size', 'min_score')}"
_LACKS_SUBSTRING = (
    f"greatest({_SEGMENT_LENGTH_EXPR}, length(needle)) < {MIN_SEGMENT_LENGTH}"
)
_IS_LOOSE = f"NOT exact AND min_score >= {MIN_INDEXABLE_SCORE} AND {_LACKS_SUBSTRING}"


@dataclass(frozen=True)
class Reduction:
    """An aggregation of each probe's scored assets, for callers that do not need individual matches.

    ``columns`` maps output names to SQL expressions over one asset. ``merge(df, keys)`` reduces rows of ``keys``,
    ``match_score`` and those columns to fewer rows with the same schema, and may be applied any number of times.
    """

    columns: Mapping[str, str]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame]

    def start(self, assets: DataFrame, *extra_exprs: str) -> DataFrame:
        """Project asset rows into the schema that ``merge`` expects."""
        return assets.selectExpr(
            *extra_exprs, *(f"{sql} AS {name}" for name, sql in self.columns.items())
        )


def with_search_features(assets: DataFrame) -> DataFrame:
    """Add the search columns: the case-folded name, its profile, and a hash of each ancestor scope."""
    depths = f"sequence(1, nullif({slash_count('path')}, 0))"
    scopes = f"transform({depths}, depth -> xxhash64(substring_index(path, '/', depth))) AS scopes"
    return assets.selectExpr("*", *_NAME_FEATURE_EXPRS, scopes)


def get_searchable_assets(catalog: DataFrame, kind: str) -> DataFrame:
    """Return a catalog's datasets or elements with search features, using the workspace as ``space``."""
    assets = with_default_workspace(catalog).where(f"kind = '{kind}'")
    return with_search_features(
        assets.selectExpr("workspace AS space", "reference_id AS id", "path", "name")
    )


def build_index(catalog: DataFrame, kind: str) -> DataFrame:
    """Checkpoint the result of :func:`get_searchable_assets` for reuse within a run.

    Elements are numerous, so they are stored template-encoded and without the columns derived from their names.
    """
    if kind == "dataset":
        return checkpoint_columnar(get_searchable_assets(catalog, kind))
    checkpointed = apply_with_template_encoding(
        get_searchable_assets(catalog, kind).drop("folded", *PROFILE_COLUMNS),
        ASSET_TEXT_COLUMNS,
        checkpoint_columnar,
    )
    return checkpointed.selectExpr("* EXCEPT (scopes)", *_NAME_FEATURE_EXPRS, "scopes")


@dataclass(frozen=True)
class SavedEntries:
    """A table of all scope members, bucketed by ``entry``, plus the counts needed for scope statistics.

    Members of wide scopes appear twice. ``access`` indicates whether an entry is keyed by ``name``,
    keyed by ``scope``, or ``scattered`` because the scope is too large for one bucket.
    """

    entries: DataFrame
    tallies: DataFrame
    common_names: DataFrame

    def members(self, *access_types: str, key: str = "scope_key") -> DataFrame:
        """Return the members with the given access types, using the ``key`` column as ``scope_key``."""
        filtered = self.entries.where(F.col("access").isin(*access_types))
        return filtered.selectExpr(
            "* EXCEPT (entry, access, scope_key)", f"{key} AS scope_key"
        )


@dataclass(frozen=True)
class ScopeSearch:
    """An index search over a set of scopes. A probe only matches assets in its own ``space``.

    ``members`` may include scopes that were not requested, so it is never shuffled unfiltered.
    ``wanted`` holds the requested scopes and few others. With ``saved`` entries, only the probes are shuffled.
    """

    members: DataFrame
    wanted: DataFrame
    census: ScopeStats
    saved: SavedEntries | None

    @classmethod
    def open(
        cls,
        index: DataFrame,
        blocks: SizedFrame,
        saved_entries: SavedEntries | None = None,
    ) -> ScopeSearch:
        """Open ``index`` for the source and target scopes of ``blocks`` and compute their statistics."""
        block_scopes = _get_block_scopes(blocks)
        keys = block_scopes.keys(f"{scope_key_expr()} AS scope_key")
        if saved_entries or block_scopes.has_few_keys:
            members = (
                saved_entries.members("scope", "scattered")
                if saved_entries
                else explode_by_scope(index)
            )
            requested_members = members.join(keys, "scope_key", "left_semi")
        else:
            members = requested_members = get_candidate_members(index, block_scopes)
        if saved_entries:
            counts = (
                saved_entries.tallies.join(keys, "scope_key", "left_semi"),
                saved_entries.common_names,
            )
        else:
            counts = tallies(requested_members), common_names(requested_members)
        return cls(
            members,
            requested_members,
            ScopeStats.take(blocks.frame, *counts),
            saved_entries,
        )

    def narrowed(self, blocks: SizedFrame) -> ScopeSearch:
        """Return the search for a subset of its blocks, restricting ``wanted`` to their scopes if they are few."""
        block_scopes = _get_block_scopes(blocks)
        if not block_scopes.has_few_keys:
            return self
        keys = block_scopes.keys(f"{scope_key_expr()} AS scope_key")
        return replace(self, wanted=self.members.join(keys, "scope_key", "left_semi"))

    def select_with_targets(self, blocks: DataFrame) -> DataFrame:
        """Join blocks with no heavy scope to their sources, collecting the target scope's assets in ``listed``.

        Both joins read the same aggregated arrays, so the members are shuffled only once.
        """
        members = _exclude_skewed_scopes(self.census.heavy, self.wanted).select(
            "scope_key", "asset_space", "id", "path", "name"
        )
        assets_by_scope = (
            encode_templates(members, ASSET_TEXT_COLUMNS)
            .selectExpr(
                "scope_key", "struct(asset_space, id, path, stencilled, name) AS asset"
            )
            .repartition("scope_key")
            .groupBy("scope_key")
            .agg(F.expr("collect_list(asset) AS assets"))
        )
        decoded_fields = ", ".join(
            f"{decode_template_expr(column, name, 'a.')} AS {column}"
            for column, name in ASSET_TEXT_COLUMNS.items()
        )
        asset_fields = f"a.asset_space AS asset_space, {decoded_fields}, a.name AS name"
        target_struct = f"struct({asset_fields}, {fold('a.name')} AS folded, {', '.join(_block_profile_exprs('a.name'))})"
        source_filter = f"filter(assets, a -> {name_matches('a.name', 'src_pattern.regex')}) AS fitting"
        sources_expr = f"inline(transform(fitting, a -> struct({asset_fields})))"
        return (
            blocks.join(
                assets_by_scope.hint("merge"),
                F.expr(f"scope_key = {scope_key_expr('src_')}"),
            )
            .selectExpr(*blocks.columns, source_filter)
            .join(
                assets_by_scope.hint("merge"),
                F.expr(f"scope_key = {scope_key_expr('tgt_')}"),
            )
            .selectExpr(
                *blocks.columns,
                "fitting",
                _scope_start_expr("src_"),
                f"transform(assets, a -> {target_struct}) AS listed",
            )
            .selectExpr("*", sources_expr)
            .where(_IS_IN_SCOPE)
            .selectExpr(
                *blocks.columns,
                "listed",
                "id",
                "path",
                "name",
                *_block_profile_exprs("name"),
            )
        )

    def select(self, probes: SizedFrame) -> DataFrame:
        """Join each block's source probe to the assets that match its pattern."""
        skewed_scopes = self.census.crowded_sources
        keyed_probes = _with_probe_keys(probes.frame)
        regular_probes = replace(
            probes, frame=_exclude_skewed_scopes(skewed_scopes, keyed_probes)
        )
        if self.saved:
            assets = self.saved.members("scope", key="entry")
        else:
            assets = _exclude_skewed_scopes(
                skewed_scopes, self.members if probes.is_small else self.wanted
            )
        joined = regular_probes.joinable.join(assets.hint("merge"), "scope_key")
        if self.saved and self.census.large_sources is not None:
            large_scope_probes = lookup(
                regular_probes.frame.join(
                    self.census.large_sources, "scope_key", "left_semi"
                )
            )
            joined = joined.unionByName(
                large_scope_probes.join(self.saved.members("scattered"), "scope_key")
            )
        return _finalize_matches(
            joined,
            keyed_probes,
            self._crowds(keyed_probes, skewed_scopes),
            scored=False,
        )

    def search(
        self,
        probes: DataFrame,
        requests: SizedFrame,
        scored: bool,
        reduction: Reduction | None = None,
    ) -> DataFrame:
        """Like :meth:`select`, but for probes that are as numerous as the assets.

        ``requests`` holds their ``space``, ``scope`` and ``exact``, so that unneeded assets are
        dropped before the shuffle. If ``scored``, probes include a ``src_name`` and its profile, and
        only assets whose ``match_score`` reaches the probe's ``min_score`` are returned. A ``reduction``
        replaces the asset columns with its own, and in skewed scopes merges rows before any pair is checkpointed.
        """
        skewed_scopes = self.census.crowded_targets
        hot_names = self.census.hot_names
        keyed_probes = _with_probe_keys(probes)
        skewed_inputs = self._crowds(keyed_probes.where("NOT exact"), skewed_scopes)
        regular_probes = self._with_entry(
            _exclude_skewed_scopes(skewed_scopes, keyed_probes, "NOT exact"),
            "scope_key",
            "needle",
            "exact",
        )
        if hot_names is not None:
            hot_members = self.members.join(
                hot_names, F.expr(f"{NAME_ENTRY_EXPR} = entry"), "left_semi"
            )
            skewed_inputs.append(
                (
                    regular_probes.join(hot_names, "entry", "left_semi").drop("entry"),
                    hot_members,
                )
            )
            regular_probes = regular_probes.join(hot_names, "entry", "left_anti")
        joined = regular_probes.join(
            self._entries(requests).hint("merge"), "entry"
        ).where("NOT exact OR folded = needle")
        return _finalize_matches(joined, keyed_probes, skewed_inputs, scored, reduction)

    def _with_width(self, df: DataFrame, key: str = "scope_key") -> DataFrame:
        """Add an ``is_wide`` flag for the scope identified by ``key``."""
        if self.census.wide is None:
            return df.selectExpr("*", "false AS is_wide")
        joined = df.join(
            self.census.wide.toDF("wide_key"), F.expr(f"{key} = wide_key"), "left"
        )
        return joined.selectExpr(
            "* EXCEPT (wide_key)", "wide_key IS NOT NULL AS is_wide"
        )

    def _with_entry(
        self, df: DataFrame, key: str, folded_name: str, is_exact: str = "true"
    ) -> DataFrame:
        """Add the ``entry`` join key: a scope-and-name hash for exact names in wide scopes, else the scope key."""
        entry_expr = f"IF(is_wide AND {is_exact}, xxhash64({key}, {folded_name}), {key}) AS entry"
        return self._with_width(df, key).selectExpr("* EXCEPT (is_wide)", entry_expr)

    def _crowds(
        self, probes: DataFrame, skewed_scopes: DataFrame | None
    ) -> list[tuple[DataFrame, ...]]:
        """Return the probes and members in ``skewed_scopes``, if there are any."""
        if skewed_scopes is None:
            return []
        return [
            tuple(
                df.join(skewed_scopes, "scope_key", "left_semi")
                for df in (probes, self.members)
            )
        ]

    def _entries(self, requests: SizedFrame) -> DataFrame:
        """Return members with an ``entry`` for their scope unless it is skewed, and for their name if it is wide."""
        if self.saved:
            return self.saved.members("name", "scope", key="entry").withColumnRenamed(
                "scope_key", "entry"
            )
        entries = self._with_width(
            self.members if requests.has_few_keys else self.wanted
        ).selectExpr(
            "*", "explode(IF(is_wide, array(true, false), array(false))) AS by_name"
        )
        entries = _exclude_skewed_scopes(
            self.census.crowded_targets, entries, "is_wide AND NOT by_name"
        )
        if requests.has_few_keys:
            requests = replace(
                requests, frame=self._with_width(requests.frame, scope_key_expr())
            )
            request_keys = requests.keys(
                f"{scope_key_expr()} ^ int(is_wide AND exact) AS request"
            )
            entries = entries.join(
                request_keys, F.expr("scope_key ^ int(by_name) = request"), "left_semi"
            )
        entry_expr = f"IF(by_name, {NAME_ENTRY_EXPR}, scope_key) AS entry"
        return entries.selectExpr("* EXCEPT (scope_key, is_wide, by_name)", entry_expr)

    def named(self, df: DataFrame, side: str) -> DataFrame:
        """Look up assets by scope and exact name, and add their id and path. ``side`` is the column prefix."""
        if self.saved:
            entries = self.saved.entries.where("access IN ('name', 'scope')")
        else:
            entries = self._with_entry(self.wanted, "scope_key", "folded")
        entries = entries.select("entry", "asset_space", "id", "path", "name")
        # An equality predicate would make the name a second join key and prevent a bucketed join.
        return (
            self._with_entry(
                df.selectExpr("*", _scope_start_expr(side)),
                scope_key_expr(side),
                fold(f"{side}name"),
            )
            .join(entries.hint("merge"), "entry")
            .where(
                f"startswith(name, {side}name) AND startswith({side}name, name) AND {_IS_IN_SCOPE}"
            )
            .selectExpr(*df.columns, f"id AS {side}id", f"path AS {side}path")
        )

    def confirm(self, probes: DataFrame, links: DataFrame) -> DataFrame:
        """Run a scored :meth:`search` restricted to ``links`` from a probe's ``src_id`` to an asset's ``id``."""
        linked_assets = tiled_join(
            links.withColumnRenamed("src_id", "linked_id"), self.wanted, ["id"]
        )
        linked_assets = checkpoint_columnar(
            self._with_entry(linked_assets, "scope_key", "linked_id").drop("scope_key")
        )
        keyed_probes = checkpoint_columnar(
            self._with_entry(_with_probe_keys(probes), "scope_key", "src_id")
        )
        # An equality predicate would make the id a second join key and spread a table's probes across partitions.
        is_linked = "startswith(src_id, linked_id) AND startswith(linked_id, src_id)"
        joined = (
            tiled_join(keyed_probes, linked_assets, ["entry"])
            .where(is_linked)
            .drop("entry", "linked_id")
        )
        return _filter_by_min_score(
            joined.where(_candidate_condition(True, _IS_IN_SCOPE))
        )


def search_inline_assets(probes: DataFrame) -> DataFrame:
    """Run a scored :meth:`ScopeSearch.search` for probes that hold their scope's assets in ``listed``."""
    keyed_probes = _with_probe_keys(probes)
    pairs = keyed_probes.selectExpr("*", "inline(listed)").where(
        "NOT exact OR folded = needle"
    )
    return _finalize_matches(pairs, keyed_probes.drop("listed"), [], scored=True)


def _block_profile_exprs(name: str) -> list[str]:
    """Build a name's profile, with empty sets where they would prune little. Lengths then bound the score."""
    return [
        profile_exprs(name)[0],
        *profile_exprs(f"IF(tgt_pattern.exact OR min_score <= 0, '', {name})")[1:],
    ]


def _get_block_scopes(blocks: SizedFrame) -> SizedFrame:
    return blocks.select(
        "stack(2, src_space, src_scope, tgt_space, tgt_scope) AS (space, scope)",
        copies=2,
    )


def _finalize_matches(
    pairs: DataFrame,
    probes: DataFrame,
    skewed_inputs: Sequence[tuple[DataFrame, ...]],
    scored: bool,
    reduction: Reduction | None = None,
) -> DataFrame:
    """Filter the pairs from the regular join, then union the matches from each skewed (probes, members) input."""
    columns = [
        column
        for column in probes.columns
        if column not in (*_QUERY_COLUMNS, "scope_start")
    ]
    candidates = pairs.where(_candidate_condition(scored, _IS_IN_SCOPE))
    if scored:
        candidates = _filter_by_min_score(candidates)
        columns = [*columns, "match_score"]
    matches = (
        reduction.start(candidates, *columns)
        if reduction
        else candidates.select(*columns, *_ASSET_COLUMNS)
    )
    for inputs in skewed_inputs:
        checkpointed = run_concurrently(
            probes.sparkSession, *(partial(checkpoint, df) for df in inputs)
        )
        skewed_matches = (
            _reduce_skewed_scopes(*checkpointed, reduction)
            if reduction
            else _search_skewed_scopes(*checkpointed, scored)
        )
        matches = matches.union(skewed_matches.select(*matches.columns))
    return matches


def _exclude_skewed_scopes(
    skewed_scopes: DataFrame | None, df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Drop rows in ``skewed_scopes`` that satisfy ``condition``, as they are searched separately."""
    if skewed_scopes is None:
        return df
    return df.join(
        skewed_scopes.toDF("crowded_key"),
        F.expr(f"scope_key = crowded_key AND {condition}"),
        "left_anti",
    )


def _scope_start_expr(side: str = "") -> str:
    return f"concat({side}space, chr(0), {side}scope, '/') AS scope_start"


def _with_probe_keys(probes: DataFrame) -> DataFrame:
    return probes.selectExpr(
        "* EXCEPT (space, scope, pattern)",
        f"{scope_key_expr()} AS scope_key",
        _scope_start_expr(),
        "pattern.regex AS regex",
        f"coalesce({fold('pattern.needle')}, '') AS needle",
        "pattern.exact AS exact",
    )


def _candidate_condition(scored: bool, *extra_predicates: str) -> str:
    """Build the join condition, with predicates ordered from cheapest to most expensive."""
    predicates = [
        "contains(folded, needle)",
        *extra_predicates,
        name_matches("name", "regex"),
    ]
    if scored:
        predicates = [
            f"{score_upper_bound('src_', '')} >= min_score",
            *predicates,
            passes_subsequence_filter("src_", "", "min_score"),
        ]
    return " AND ".join(predicates)


def _filter_by_min_score(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("match_score", name_similarity("src_name", "name")).where(
        "match_score >= min_score"
    )


def _with_search_keys(queries: DataFrame, scored: bool) -> DataFrame:
    """Explode each query by its join keys: substrings, one of which every match must contain, or length bands.

    ``earlier`` lists the preceding substrings, so that each match is emitted for only one key.
    """
    substrings = f"array(IF(exact, needle, left(needle, {MAX_KEY_LENGTH})))"
    bands = "CAST(NULL AS array<bigint>)"
    if scored:
        num_segments = segment_count("src_size", "min_score")
        start, end = (
            f"CAST(bigint(src_size) * {boundary} DIV {num_segments} AS int)"
            for boundary in ("(piece - 1)", "piece")
        )
        key = f"left({fold(f'substr(src_name, {start} + 1, {end} - {start})')}, {MAX_KEY_LENGTH})"
        use_segments = f"NOT exact AND {_SEGMENT_LENGTH_EXPR} >= greatest({MIN_SEGMENT_LENGTH}, length(needle))"
        substrings = f"IF({use_segments}, array_distinct(transform(sequence(1, {num_segments}), piece -> {key})), {substrings})"
        candidate_bands = candidate_length_bands("src_size", "min_score")
        bands = f"IF(texts = array('') AND NOT exact AND min_score > 0, {candidate_bands}, NULL)"
    return (
        queries.selectExpr("*", f"{substrings} AS texts")
        .selectExpr("*", "posexplode(texts) AS (at, text)")
        .selectExpr("*", f"explode_outer({bands}) AS band")
        .selectExpr(
            "* EXCEPT (texts, at)",
            "slice(texts, 1, at) AS earlier",
            f"IF(exact, {_WHOLE_NAME}, IF(band IS NULL, length(text), {_LENGTH_BAND})) AS key_length",
        )
        .selectExpr(
            "* EXCEPT (text, band)",
            "xxhash64(scope_key, key_length, coalesce(string(band), text)) AS key",
        )
    )


def _explode_name_keys(names: DataFrame, queries: SizedFrame) -> DataFrame:
    """Explode each name by its distinct join keys, keeping those used by a query in the same scope."""
    key_lengths = prepare_for_skew_join(
        queries.frame.select("scope_key", "key_length").distinct()
    )
    substrings = "transform(sequence(1, length(folded) - key_length + 1), at -> substr(folded, at, key_length))"
    key_values = f"""CASE key_length WHEN {_WHOLE_NAME} THEN array(folded)
        WHEN {_LENGTH_BAND} THEN array(string({length_band("size")})) ELSE array_distinct({substrings}) END"""
    return (
        repartition_for_compute(names, "scope_key", "name")
        .join(key_lengths, "scope_key")
        .where("key_length <= length(folded)")
        .selectExpr("*", f"explode({key_values}) AS text")
        .selectExpr(
            "* EXCEPT (scope_key, key_length, text)",
            "xxhash64(scope_key, key_length, text) AS key",
        )
        .join(queries.keys("key"), "key", "left_semi")
    )


def _find_substring_candidates(
    queries: SizedFrame, names: DataFrame, scored: bool
) -> DataFrame:
    """Join keyed queries to the candidate names that share their key."""
    joined = tiled_join(
        queries.frame, checkpoint(_explode_name_keys(names, queries)), ["key"]
    )
    return joined.where(_candidate_condition(scored))


def _find_prefix_candidates(queries: SizedFrame, names: DataFrame) -> DataFrame:
    """Join loose queries to candidate names, replacing their keys with prefix index keys."""
    index = PrefixIndex.of(queries.frame.drop("key", "key_length").distinct(), names)
    return index.candidates().where(_candidate_condition(scored=True))


def _materialize_queries(
    queries: DataFrame, scored: bool, **metrics: str
) -> tuple[SizedFrame, dict]:
    """Materialize the queries with their join keys and count the ``loose`` ones."""
    keyed_queries = _with_search_keys(
        queries.selectExpr("*", f"{_IS_LOOSE if scored else 'false'} AS loose"), scored
    )
    query_hash = "xxhash64(scope_key, regex, src_name, min_score)" if scored else "0"
    count_exprs = {
        "loose": f"approx_count_distinct(IF(loose, {query_hash}, NULL), 0.1)",
        "others": "count_if(NOT loose)",
    }
    return materialize_with_size_and_metrics(keyed_queries, **count_exprs, **metrics)


def _match_queries(
    queries: SizedFrame, counts: Mapping[str, int], names: DataFrame, scored: bool
) -> DataFrame:
    """Return one row per materialized query and distinct matching name."""
    if counts["loose"] <= FEW_LOOSE_QUESTIONS:
        candidates = _find_substring_candidates(queries, names, scored)
    else:
        searches = [lambda: _find_prefix_candidates(queries.where("loose"), names)]
        searches += (
            [
                lambda: _find_substring_candidates(
                    queries.where("NOT loose"), names, scored
                )
            ]
            if counts["others"]
            else []
        )
        columns = dict.fromkeys(
            queries.frame.drop("key", "key_length").columns + names.columns
        )
        candidates = union_all(
            df.select(*columns)
            for df in run_concurrently(names.sparkSession, *searches)
        )
    matches = _filter_by_min_score(candidates) if scored else candidates
    return matches.where("NOT exists(earlier, text -> contains(folded, text))")


def _search_skewed_scopes(
    probes: DataFrame, members: DataFrame, scored: bool
) -> DataFrame:
    """Match distinct queries against distinct names, then join back to the probes and assets."""
    query_columns = [*_QUERY_COLUMNS, *(_SIMILARITY_COLUMNS if scored else [])]
    max_count_expr = "coalesce(max(count), 0)"
    (queries, query_metrics), (names, name_metrics) = run_concurrently(
        probes.sparkSession,
        lambda: _materialize_queries(
            probes.groupBy(*query_columns).count(), scored, copies=max_count_expr
        ),
        lambda: materialize_with_metrics(
            members.groupBy(*_NAME_COLUMNS).count(), copies=max_count_expr
        ),
    )
    matches = _match_queries(queries, query_metrics, names.drop("count"), scored)
    matches = checkpoint(
        matches.select(*query_columns, "name", *(["match_score"] if scored else []))
    )
    if max(query_metrics["copies"], name_metrics["copies"]) <= FEW_ROWS:
        pairs = probes.join(matches, query_columns).join(members, ["scope_key", "name"])
    else:
        pairs = tiled_join(
            checkpoint(tiled_join(probes, matches, query_columns)),
            members,
            ["scope_key", "name"],
        )
    return pairs.where(_IS_IN_SCOPE)


def _reduce_skewed_scopes(
    probes: DataFrame, members: DataFrame, reduction: Reduction
) -> DataFrame:
    """Pre-aggregate assets by name, then aggregate each query's matches directly after scoring."""
    query_columns = [*_QUERY_COLUMNS, *_SIMILARITY_COLUMNS, "scope_start"]
    name_columns = [*_NAME_COLUMNS, "name_scope"]
    scopes = lookup(probes.select("scope_key", "scope_start").distinct())
    assets = (
        members.join(scopes, "scope_key")
        .where(_IS_IN_SCOPE)
        .withColumnRenamed("scope_start", "name_scope")
    )
    names = (
        reduction.merge(
            reduction.start(assets, *name_columns, "0D AS match_score"), name_columns
        )
        .groupBy(*name_columns)
        .agg(
            F.expr(
                f"sort_array(collect_set(struct({', '.join(reduction.columns)}))) AS kept"
            )
        )
    )
    queries, query_metrics = _materialize_queries(
        probes.select(*query_columns).distinct(), scored=True
    )
    matches = _match_queries(queries, query_metrics, names, scored=True).where(
        "scope_start = name_scope"
    )
    merged = reduction.merge(
        matches.selectExpr(*query_columns, "match_score", "inline(kept)"), query_columns
    )
    return probes.join(checkpoint(merged), query_columns)
