"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``docs`` has no column of that name in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
