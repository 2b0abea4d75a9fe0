"""Column expressions on text: white space is the six ASCII characters, and only A-Z change case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores added as it takes to differ from the ``taken`` names, whatever their case."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but ``used``, and the columns that bring the names back.

    So columns that pass through a job can't clash with those it adds on the way.
    """
    names = {column: column if column in used else f"other_{i}" for i, column in enumerate(docs.columns)}
    return (
        docs.select(*(F.col(f"`{column}`").alias(name) for column, name in names.items())),
        [F.col(name).alias(column) for column, name in names.items()],
    )


def whole_text(text: Column) -> Column:
    """The text; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Array of the text's runs of other characters than white space; empty for null and blank texts."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE_RUN)).otherwise(
        F.array().cast("array<string>")
    )
