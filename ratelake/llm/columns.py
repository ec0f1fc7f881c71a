"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.sql import bind

TEXT = "coalesce(text, '')"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any with the same name.

    The struct is wrapped in `explode` so that predicate pushdown doesn't inline its expression into later filters.
    """
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null key for joining results back to their rows, even when ids are null or duplicated."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(*map(F.xxhash64, content_cols))))


def let(bindings: Mapping[str, str], body: str) -> str:
    """Build an expression that evaluates each binding once, in order, then `body` with all of them in scope."""
    for name, value in reversed(bindings.items()):
        body = bind(name, value, body)
    return body
