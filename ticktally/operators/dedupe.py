"""Removing redelivered copies.

Copies share their id and every other column, so one row per id is one row per distinct value of the
columns a job needs. The grouping combines copies before the shuffle and moves only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_id(df: DataFrame, id_col: str, columns, copies: str | None = None) -> DataFrame:
    """One row per ``id_col`` with ``columns`` (which must include ``id_col``).

    With ``copies`` set, a column of that name holds how many rows shared the id.
    """
    columns = list(columns)
    if id_col not in columns:
        raise ValueError(f"the columns must include {id_col}")
    if copies is None:
        return df.select(*columns).distinct()
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))
