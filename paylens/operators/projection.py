"""Row filters and projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def filter_project(df: DataFrame, where: Column | None = None, columns: list[str] | None = None,
                   derived: dict[str, Column] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep rows matching `where`, select `columns`, add `derived` columns, drop `drop`.

    A plain select/filter chain: Catalyst pushes the filter and the column
    choice into the scan.
    """
    if where is not None:
        df = df.filter(where)
    if columns is not None or derived:
        df = df.select(*(columns if columns is not None else df.columns),
                       *[expr.alias(name) for name, expr in (derived or {}).items()])
    if drop:
        df = df.drop(*drop)
    return df
