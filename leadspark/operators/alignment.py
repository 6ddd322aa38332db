"""Tables with different columns laid out alike, so that one model can read both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_columns(train: DataFrame, test: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``keys`` first and then all columns of either, by name; 0 where a table lacks one."""
    names = sorted({*train.columns, *test.columns} - {*keys})

    def laid_out(table: DataFrame) -> DataFrame:
        return table.select(*keys, *[F.col(f"`{c}`") if c in table.columns else F.lit(0.0).alias(c) for c in names])

    return laid_out(train), laid_out(test)
