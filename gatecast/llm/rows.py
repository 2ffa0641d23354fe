"""Helpers for adding results to a DataFrame while preserving its existing columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.operators.joins import Lookup, unique_column_name


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def attach(
    df: DataFrame,
    key: Column,
    lookup: Lookup,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``key`` to the first column of ``lookup`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the other lookup columns as a struct, which is null for unmatched rows.
    A small lookup table is broadcast; for a large one, the skewed keys of ``df`` are salted.
    """
    join_key = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_found")
    key_col, *value_cols = lookup.rows.columns
    packed = replace(
        lookup,
        rows=lookup.rows.select(
            F.col(key_col).alias(join_key), F.struct(*value_cols).alias(match_col)
        ),
    )
    joined = packed.attach(df.withColumn(join_key, key), [join_key], how, salt_by=())
    return joined.withColumns(build_columns(F.col(match_col))).drop(join_key, match_col)


def apply_preserving_schema(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    changes_text: bool = False,
) -> DataFrame:
    """Apply a transform that filters or rewrites documents, and return the result with the input columns.

    The transform sees ``doc_id`` and ``text``, so its output cannot overwrite any other column. With
    ``changes_text``, an existing ``n_chars`` column is recomputed for the texts that changed.
    """
    # Avoid carrying the text twice when the transform does not modify it.
    original = F.struct("*") if changes_text else F.struct("*").dropFields("text")
    transformed = transform(docs.select("doc_id", "text", original.alias("_original")))
    columns = {name: F.col("_original")[name] for name in docs.columns}
    if changes_text and "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("text") != columns["text"], length).otherwise(
            columns["n_chars"]
        )
    columns["text"] = F.col("text")
    return transformed.select([column.alias(name) for name, column in columns.items()])
