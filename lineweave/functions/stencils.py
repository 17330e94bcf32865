"""Template encoding of ids and paths, to reduce shuffle and storage size.

An asset's id and path usually contain its name. Replacing the name with a placeholder yields a *template*
that is shared by all columns of a table and therefore compresses very well. The encoding is lossless,
and two encoded rows are equal only if the original rows were equal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

# Maps each text column to the name column whose value it may contain.
ASSET_TEXT_COLUMNS = {"id": "name", "path": "name"}
ENDPOINT_TEXT_COLUMNS = {
    f"{side}_{text_col}": f"{side}_name"
    for side in ("src", "tgt")
    for text_col in ASSET_TEXT_COLUMNS
}

_NAME_PLACEHOLDER = "chr(1)"


def encode_templates(df: DataFrame, text_columns: Mapping[str, str]) -> DataFrame:
    """Encode ``text_columns`` as templates and move the name columns, which vary between adjacent rows, to the end.

    Rows that lack a name or already contain the placeholder are left unencoded, with ``stencilled`` set to false.
    """
    name_columns = list(dict.fromkeys(text_columns.values()))
    conditions = [
        *(f"{name_col} != ''" for name_col in name_columns),
        *(
            f"NOT contains({text_col}, {_NAME_PLACEHOLDER})"
            for text_col in text_columns
        ),
    ]
    encode_exprs = {
        text_col: f"IF(stencilled, replace({text_col}, {name_col}, {_NAME_PLACEHOLDER}), {text_col}) AS {text_col}"
        for text_col, name_col in text_columns.items()
    }
    flagged_df = df.selectExpr(
        "*", f"({' AND '.join(conditions)}) <=> true AS stencilled"
    )
    return flagged_df.selectExpr(
        *(encode_exprs.get(c, c) for c in df.columns if c not in name_columns),
        "stencilled",
        *name_columns,
    )


def decode_template_expr(text_col: str, name_col: str, prefix: str = "") -> str:
    """Return a SQL expression that decodes one template. ``prefix`` qualifies columns that are struct fields."""
    return f"IF({prefix}stencilled, replace({prefix}{text_col}, {_NAME_PLACEHOLDER}, {prefix}{name_col}), {prefix}{text_col})"


def decode_templates(df: DataFrame, text_columns: Mapping[str, str]) -> DataFrame:
    """Reverse :func:`encode_templates`. The original column order is not restored."""
    decode_exprs = {
        text_col: f"{decode_template_expr(text_col, name_col)} AS {text_col}"
        for text_col, name_col in text_columns.items()
    }
    return df.selectExpr(
        *(
            decode_exprs.get(column, column)
            for column in df.columns
            if column != "stencilled"
        )
    )


def apply_with_template_encoding(
    df: DataFrame,
    text_columns: Mapping[str, str],
    *steps: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Encode ``df``, apply ``steps`` that materialize or deduplicate rows, and decode the result."""
    encoded_df = encode_templates(df, text_columns)
    for step in steps:
        encoded_df = step(encoded_df)
    return decode_templates(encoded_df, text_columns).select(*df.columns)
