"""Validation and minimum-cost repair of chat transcripts.

A repair is a shortest path through the lattice of :mod:`lineweave.llm.turn_edits`, found with the auction algorithm.
The unit of work is a *segment* of at most ``SEGMENT_ROWS`` rows, which is almost always a whole conversation. Longer
conversations are split into segments, each reduced to one layer of a coarser lattice. Solving that lattice the same
way gives the boundary states of each segment, so no task has to hold a long conversation in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineweave.llm.auction import Layer, find_shortest_state_path, crossings
from lineweave.llm.turn_edits import (
    COMPLETE,
    END,
    START,
    NUM_STATES,
    EditCosts,
    EditLattice,
)
from lineweave.runtime.checkpoints import materialize_with_size_and_metrics, written
from lineweave.runtime.parallel import prepare_for_skew_join, union_all
from lineweave.runtime.skew import with_row_number
from lineweave.runtime.tasks import map_rows

SEGMENT_ROWS = 64
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Allowed pairs of consecutive roles, by initial.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_LAST_CHAR_EXPR = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
_ARCS_TYPE = "array<struct<origin: int, destination: int, cost: bigint>>"
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "role": pa.string(),
            "cost": pa.int64(),
            "row": pa.int32(),
        }
    )
)


def _turn_faults_expr(turns_col: str, is_duplicate_expr: str) -> str:
    """Build a SQL expression that labels each turn in the array ``turns_col`` with its first ``fault``, or null."""
    fault_expr = f"""CASE WHEN one.last_sign = '' THEN 'blank' WHEN {is_duplicate_expr} THEN 'duplicate'
        WHEN one.last_sign NOT IN ('.', '!', '?') THEN 'truncated' END"""
    return f"transform({turns_col}, (one, at) -> struct(one.turn, one.role, one.text, {fault_expr} AS fault)) AS turns"


def _segment_short_conversations(df: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one segment, using a single shuffle."""
    is_duplicate_expr = "exists(slice(turns, 1, at), earlier -> earlier.role = one.role AND earlier.text = one.text)"
    return (
        df.repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(turn, role, text, last_sign))) AS turns"
            )
        )
        .selectExpr(
            "conv_id",
            "0L AS place",
            "1L AS places",
            _turn_faults_expr("turns", is_duplicate_expr),
        )
        .selectExpr("*", f"{START} AS origin", f"{COMPLETE} AS destination")
    )


def _segment_long_conversations(df: DataFrame) -> DataFrame:
    """Split long conversations into segments, with the segment index in ``place`` and the total in ``places``.

    Each input row must have its conversation's row ``count``.
    """
    df = with_row_number(df, ["conv_id"], ["turn", "role", "text"], "position")
    df = written(df.selectExpr("*", "sha2(text, 256) AS digest"))
    dedup_keys = ["conv_id", "role", "digest"]
    first_positions = df.groupBy(*dedup_keys).agg(
        F.expr("min(position) AS first_position")
    )
    return (
        df.join(prepare_for_skew_join(first_positions), dedup_keys)
        .selectExpr("*", "position - 1 AS place", "count AS places")
        .transform(
            _group_into_segments,
            "turn, role, text, last_sign, position > first_position AS is_repeat",
        )
        .selectExpr(
            "conv_id", "place", "places", _turn_faults_expr("members", "one.is_repeat")
        )
    )


def _group_into_segments(df: DataFrame, columns: str) -> DataFrame:
    """Group every ``SEGMENT_ROWS`` consecutive rows, collecting ``columns`` into ``members`` in ``place`` order."""
    segment_exprs = (
        f"place DIV {SEGMENT_ROWS} AS place",
        f"(places - 1) DIV {SEGMENT_ROWS} + 1 AS places",
    )
    members = df.selectExpr(
        "conv_id", *segment_exprs, f"struct(place, {columns}) AS member"
    )
    return members.groupBy("conv_id", "place", "places").agg(
        F.expr("sort_array(collect_list(member)) AS members")
    )


def _with_shape(segments: DataFrame) -> DataFrame:
    """Add the ``shape`` column, which encodes each turn's role and fault and is all the lattice needs."""
    initial_expr = "IF(left(one.role, 1) IN ('s', 'u', 'a'), left(one.role, 1), '?')"
    tokens_expr = f"transform(turns, one -> concat({initial_expr}, coalesce(left(one.fault, 1), '-')))"
    return segments.selectExpr(
        "*",
        f"concat_ws(' ', {tokens_expr}, IF(place = places - 1, '{END}', NULL)) AS shape",
    )


def _build_keyed_schema(df: DataFrame, columns: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(columns).fields])


def _as_arcs(layer: Layer) -> list[tuple[int, int, int]]:
    return [(origin, *arc) for origin, arcs in layer.items() for arc in arcs]


def _as_layers(members: list[dict]) -> list[Layer]:
    get_arc = itemgetter("destination", "cost")
    get_origin = itemgetter("origin")
    return [
        {
            state: [*map(get_arc, arcs)]
            for state, arcs in groupby(member["arcs"], get_origin)
        }
        for member in members
    ]


def _find_boundary_states(layers: DataFrame, max_layers: int) -> DataFrame:
    """Find the shortest path's ``origin`` and ``destination`` in each layer, given its ``arcs`` and ``place``."""
    groups = written(_group_into_segments(layers, "arcs"))
    group_size = SEGMENT_ROWS

    def merge_layers(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row | {"arcs": _as_arcs(crossings(_as_layers(row["members"]), NUM_STATES))}
            for row in rows
        )

    def expand_paths(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            states = find_shortest_state_path(
                _as_layers(row["members"]),
                NUM_STATES,
                row["origin"],
                row["destination"],
            )
            for layer_index, (origin, destination) in enumerate(
                pairwise(states), row["place"] * group_size
            ):
                yield row | {
                    "place": layer_index,
                    "origin": origin,
                    "destination": destination,
                }

    if max_layers <= group_size:
        groups = groups.selectExpr(
            "*", f"{START} AS origin", f"{COMPLETE} AS destination"
        )
    else:
        coarse_layers = map_rows(groups, merge_layers, layers.schema, batch_rows=64)
        groups = groups.join(
            _find_boundary_states(coarse_layers, -(-max_layers // group_size)),
            ["conv_id", "place"],
        )
    return map_rows(
        groups,
        expand_paths,
        _build_keyed_schema(layers, "place bigint, origin int, destination int"),
        batch_rows=64,
    )


def _with_boundary_states(
    segments: DataFrame, lattice: EditLattice, max_segments: int
) -> DataFrame:
    def compute_arcs(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row | {"arcs": _as_arcs(lattice.crossings(row["shape"].split()))}
            for row in rows
        )

    schema = _build_keyed_schema(
        segments, f"place bigint, places bigint, arcs {_ARCS_TYPE}"
    )
    layers = map_rows(segments.drop("turns"), compute_arcs, schema, batch_rows=1024)
    return segments.join(
        _find_boundary_states(layers, max_segments), ["conv_id", "place"]
    )


def _with_repair_steps(segments: DataFrame, lattice: EditLattice) -> DataFrame:
    """Add the repair ``steps``. Texts stay in the JVM, and each distinct UDF input is solved once per batch."""

    def compute_edits(
        shapes: pa.Array, origins: pa.Array, destinations: pa.Array
    ) -> pa.Array:
        key_ids: dict[tuple, int] = {}
        keys = zip(shapes.to_pylist(), origins.to_pylist(), destinations.to_pylist())
        indices = pa.array(
            [key_ids.setdefault(key, len(key_ids)) for key in keys], pa.int32()
        )
        return pa.array(
            [lattice.edits(shape.split(), *states) for shape, *states in key_ids],
            _EDITS_TYPE,
        ).take(indices)

    edits_udf = F.arrow_udf(
        compute_edits,
        "array<struct<edit: string, role: string, cost: bigint, row: int>>",
    )
    turn_expr = "get(turns, one.row)"
    steps_expr = f"""transform(edits, one -> struct(one.edit, one.cost, {turn_expr}.turn AS turn, {turn_expr}.fault AS fault,
        coalesce(one.role, {turn_expr}.role) AS role, coalesce({turn_expr}.text, '') AS text)) AS steps"""
    edits_df = segments.withColumn(
        "edits", edits_udf.asNondeterministic()("shape", "origin", "destination")
    )
    return edits_df.selectExpr("conv_id", "place", "turns", steps_expr)


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Compute each segment's ``COUNT_COLUMNS``, ``audit``, repaired ``transcript``, and boundary turns and roles."""

    def pairwise_sum_expr(pair_expr: str) -> str:
        values_expr = f"zip_with(slice(turns, 1, size(turns) - 1), slice(turns, 2, size(turns)), (a, b) -> {pair_expr})"
        return f"aggregate({values_expr}, 0L, (total, amount) -> total + amount)"

    lines_expr = "transform(filter(steps, one -> one.edit != 'D'), one -> concat(one.role, ':', one.text))"
    return segments.selectExpr(
        "conv_id",
        "place",
        f"{pairwise_sum_expr('greatest(b.turn - a.turn - 1, 0)')} AS gaps",
        *(
            f"size(filter(turns, one -> one.fault = '{fault}')) AS {fault}"
            for fault in COUNT_COLUMNS[1:4]
        ),
        f"{pairwise_sum_expr(f'int(concat(left(a.role, 1), left(b.role, 1)) NOT IN {_VALID_ROLE_TRANSITIONS})')} AS illegal",
        "aggregate(steps, 0L, (total, one) -> total + one.cost) AS cost",
        "array_join(steps.edit, '') AS audit",
        f"CAST(array_join({lines_expr}, '\\n') AS binary) AS transcript",
        *(
            f"element_at(turns, {i}).turn AS {prefix}_turn"
            for i, prefix in ((1, "first"), (-1, "last"))
        ),
        *(
            f"left(element_at(turns, {i}).role, 1) AS {prefix}_initial"
            for i, prefix in ((1, "first"), (-1, "last"))
        ),
    )


def _merge_segment_summaries(summaries: Iterator[dict]) -> Iterator[dict]:
    """Aggregate sorted segment summaries by conversation, including gaps and illegal transitions between segments."""
    for _, segments in groupby(summaries, itemgetter("conv_id")):
        totals, audits, digest, separator, previous = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
            None,
        )
        for segment in segments:
            totals = {name: value + segment[name] for name, value in totals.items()}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
            if previous:
                totals["illegal"] += (
                    previous["last_initial"] + segment["first_initial"]
                    not in _VALID_ROLE_TRANSITIONS
                )
                if previous["last_turn"] is not None:
                    totals["gaps"] += max(
                        segment["first_turn"] - previous["last_turn"] - 1, 0
                    )
            previous = segment
        yield totals | {
            "conv_id": previous["conv_id"],
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }


class ConversationRepair:
    """Finds the minimum-cost repair of each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row's fault is the first that applies of: *blank* (only ASCII whitespace), *duplicate* (same role and text as an
    earlier row of the conversation) and *truncated* (does not end in ``.``, ``!`` or ``?``, ignoring whitespace). Rows
    are kept, relabelled as user or assistant, or deleted, and empty user or assistant turns are inserted, so that the
    role initials match ``(s?(ua)+)?``. Blank and duplicate rows are always deleted. Ties between equal-cost repairs
    are broken by taking the one whose edit initials sort first in ASCII order.

    Rows are ordered by ``turn`` (nulls first), then role, then text. A null role or text is treated as empty, rows
    with a null ``conv_id`` are dropped, and repeated rows count as duplicates. Texts and conversations of any length
    are processed in full, other columns are ignored, and empty input produces no rows.
    """

    def __init__(self, turns: DataFrame, costs: EditCosts = EditCosts()):
        lattice = EditLattice(costs)
        string_exprs = (
            f"coalesce(CAST({column} AS string), '') AS {column}"
            for column in ("role", "text")
        )
        df = turns.where("conv_id IS NOT NULL").selectExpr(
            "conv_id", "CAST(turn AS bigint) AS turn", *string_exprs
        )
        df = df.selectExpr("*", f"{_LAST_CHAR_EXPR} AS last_sign")
        long_convs, metrics = materialize_with_size_and_metrics(
            df.groupBy("conv_id").count().where(f"count > {SEGMENT_ROWS}"),
            longest="max(count)",
        )
        self._cut: list[DataFrame] = []
        if long_convs.rows:
            segments = written(
                _with_shape(
                    _segment_long_conversations(df.join(long_convs.joinable, "conv_id"))
                )
            )
            segments = _with_boundary_states(
                segments, lattice, -(-metrics["longest"] // SEGMENT_ROWS)
            )
            self._cut.append(_with_repair_steps(segments, lattice))
            df = df.join(long_convs.joinable, "conv_id", "left_anti")
        self._whole = _with_repair_steps(
            _with_shape(_segment_short_conversations(df)), lattice
        )

    def edits(self) -> DataFrame:
        """Return one row per edit: ``conv_id``, ``step``, the ``edit`` initial, its ``cost``, and the resulting row.

        Steps increase within a conversation but are not consecutive. Inserted rows have a null ``turn`` and ``fault``.
        """
        steps = union_all([self._whole, *self._cut]).selectExpr(
            "conv_id", "place", "posexplode(steps)"
        )
        return steps.selectExpr(
            "conv_id", f"place * {3 * (SEGMENT_ROWS + 1)} + pos AS step", "col.*"
        )

    def repaired(self) -> DataFrame:
        """Return the ``role`` and ``text`` of the repaired turns. Sort by ``step`` to get conversation order."""
        return (
            self.edits().where("edit != 'D'").select("conv_id", "step", "role", "text")
        )

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Return each conversation's ``COUNT_COLUMNS``, ``audit`` string of edit initials, and ``repaired_sha256``.

        ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions. The digest covers the
        repaired ``role:text`` lines. It must be computed sequentially, so the segments of a long conversation stream
        through one task. IDs in ``conversations`` that have no turns are reported as empty.
        """
        partitioned_dfs = (
            _summarize_segments(segments).repartition("conv_id")
            for segments in self._cut
        )
        sorted_dfs = (
            df.sortWithinPartitions("conv_id", "place") for df in partitioned_dfs
        )
        schema = _build_keyed_schema(
            self._whole,
            f"{' bigint, '.join(COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string",
        )
        report = union_all(
            map_rows(df, _merge_segment_summaries, schema, 1024)
            for df in (_summarize_segments(self._whole), *sorted_dfs)
        )
        if conversations is None:
            return report
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(report, "conv_id", "full")
            .fillna(defaults)
        )
