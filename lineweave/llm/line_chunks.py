"""Deduplicate runs of lines with content-defined chunking, using only DataFrame operations.

Once a chunk reaches the minimum length, it ends where a rolling hash of the last few line hashes is divisible by
``average_lines``. All occurrences of a passage are therefore split identically after their first shared boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import ROW_KEY, join_on_row_key, texts
from lineweave.llm.summaries import KeyBitmap
from lineweave.runtime.checkpoints import materialize_with_size, written

_CHUNK_LOCATION_COLUMNS = [*ROW_KEY, "first_line", "n_lines"]


def _rolling_hashes(hashes_col: str, window_lines: int) -> str:
    """Build SQL for a cyclic polynomial hash per line: the XOR of the window's hashes, each rotated by its lag."""
    rolling_sql = hashes_col
    for lag in range(1, window_lines):
        lagged_sql = f"slice(concat(array_repeat(0L, {lag}), {hashes_col}), 1, size({hashes_col}))"
        rotated_sql = f"(shiftleft(old, {lag}) | shiftrightunsigned(old, {64 - lag}))"
        rolling_sql = (
            f"zip_with({rolling_sql}, {lagged_sql}, (new, old) -> new ^ {rotated_sql})"
        )
    return rolling_sql


def _chunk_pattern(min_lines: int, max_lines: int) -> str:
    """Build a regex for the next chunk in a string of line types: ``_`` blank, ``e`` candidate end, ``x`` other."""
    line_pattern = "(?:_*+[xe])"
    short_tail_pattern = f"{line_pattern}{{0,{min_lines - 1}}}+_*+$"
    return rf"\G{line_pattern}{{{min_lines - 1}}}(?:_*+x){{0,{max_lines - min_lines}}}{line_pattern}(?:{short_tail_pattern})?"


def split_line_chunks(
    docs: DataFrame,
    window_lines: int = 2,
    average_lines: int = 3,
    min_lines: int = 2,
    max_lines: int = 6,
) -> DataFrame:
    """Split each text into chunks at line feeds, returning ``first_line`` (0-based), ``n_lines`` and ``chunk``.

    A chunk has ``min_lines`` to ``max_lines`` non-blank lines, and a shorter remainder is merged into the last
    chunk. Every line therefore belongs to exactly one chunk, unless the whole text is too short to form one.
    """
    if not 1 <= min_lines <= max_lines:
        raise ValueError("min_lines must lie between 1 and max_lines")
    line_types_sql = rf"""array_join(zip_with(lines, {_rolling_hashes("hashes", window_lines)}, (line, rolled) ->
        IF(line RLIKE r'\S', IF(pmod(xxhash64(rolled), {average_lines}) = 0, 'e', 'x'), '_')), '')"""
    delimited_sql = f"split(regexp_replace({line_types_sql}, r'{_chunk_pattern(min_lines, max_lines)}', '$0|'), '')"
    ends_sql = f"""transform(filter(transform({delimited_sql}, (kind, place) -> IF(kind = '|', place, 0)), place -> place > 0),
        (place, earlier_marks) -> place - earlier_marks)"""
    chunks_sql = """zip_with(slice(concat(array(0), ends), 1, size(ends)), ends, (first, last) -> struct(
        first AS first_line, last - first AS n_lines,
        array_join(slice(lines, first + 1, last - first), '\n') AS chunk))"""
    # The optimizer would inline a single-use expression into the lambda that references it and
    # re-evaluate it for every element. Wrapping it in a generator (explode) prevents that.
    return (
        texts(docs)
        .selectExpr(*ROW_KEY, "explode(array(split(text, '\n'))) AS lines")
        .selectExpr("*", "transform(lines, line -> xxhash64(line)) AS hashes")
        .selectExpr("*", f"{ends_sql} AS ends")
        .selectExpr(*ROW_KEY, f"inline({chunks_sql})")
    )


def find_repeated_chunks(
    docs: DataFrame,
    window_lines: int = 2,
    average_lines: int = 3,
    min_lines: int = 2,
    max_lines: int = 6,
) -> DataFrame:
    """Return the locations of all chunks that are byte-for-byte duplicates of an earlier chunk.

    Locations are ordered by ``doc_id`` and then by line, so duplicates within a text are included. Texts with
    fewer than ``min_lines`` non-blank lines have no chunks. Duplicate rows are treated as one document.

    Hashes are counted first, and only chunks with a duplicate hash are shuffled for exact comparison.
    Both steps are aggregations, so even a hot key shuffles only one row per task.
    """
    chunks = split_line_chunks(docs, window_lines, average_lines, min_lines, max_lines)
    chunks = chunks.selectExpr("*", "xxhash64(chunk) AS chunk_hash")
    locations = written(chunks.drop("chunk"))
    candidate_filter = KeyBitmap.of(
        locations.groupBy("chunk_hash").count().where("count > 1"), "chunk_hash"
    )
    first_occurrences = (
        candidate_filter.select(chunks)
        .groupBy("chunk_hash", "chunk")
        .agg(F.min(F.struct(*_CHUNK_LOCATION_COLUMNS)).alias("place"))
    )
    return (
        candidate_filter.select(locations)
        .select(*_CHUNK_LOCATION_COLUMNS)
        .join(first_occurrences.select("place.*"), _CHUNK_LOCATION_COLUMNS, "left_anti")
        .distinct()
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = 2,
    average_lines: int = 3,
    min_lines: int = 2,
    count_as: str | None = None,
    max_lines: int = 6,
) -> DataFrame:
    """Return all documents with the lines found by :func:`find_repeated_chunks` removed from ``text``.

    Other texts, including nulls, are unchanged, and a text with every line removed becomes empty.
    Duplicate rows all get the same result. If set, ``count_as`` names an appended column with the number of
    removed lines, replacing any existing column of that name.
    Texts are never truncated, other columns pass through, and empty input returns no rows.
    """
    docs = docs.drop(count_as) if count_as else docs
    removal_ranges = (
        find_repeated_chunks(docs, window_lines, average_lines, min_lines, max_lines)
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_line AS first, first_line + n_lines AS last))) AS cuts"
            )
        )
    )
    remaining_text_sql = """array_join(flatten(zip_with(concat(array(0), cuts.last), concat(cuts.first, array(size(lines))),
        (first, last) -> transform(array_repeat(first, last - first), (line, step) -> lines[line + step]))), '\n')"""
    document = F.col("document").withField(
        "text", F.expr(f"IF(cuts IS NULL, document.text, {remaining_text_sql})")
    )
    if count_as:
        removed_count_sql = "coalesce(aggregate(cuts, 0L, (total, cut) -> total + cut.last - cut.first), 0)"
        document = document.withField(count_as, F.expr(removed_count_sql))
    return (
        join_on_row_key(docs, materialize_with_size(removal_ranges, written), "left")
        .selectExpr(
            "*",
            "explode(array(IF(cuts IS NULL, NULL, split(document.text, '\n')))) AS lines",
        )
        .select(F.inline(F.array(document)))
    )
