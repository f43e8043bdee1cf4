"""Top-k lists and shares of a total, over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def top_k(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending.

    ``rank`` is 1 to k.  Spark plans the order-and-limit as a per-task top-k
    followed by a merge of at most k rows per task; the rank is numbered on
    those k rows only.
    """
    order = [F.desc(value), F.asc(key)]
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *df.columns)


def with_share(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Each row's ``value`` divided by the sum over all rows.

    The rows are materialized once; the total is then a scalar subquery over
    them, a small aggregate whose single value is handed to the projection,
    with no join and no single-task window.
    """
    df = materialize(df)
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total))
