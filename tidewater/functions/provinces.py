"""Province lookup for payments: a 0-based id to one of seven names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Province names in id order: id 0 is Beijing, id 6 is Xizang.
PROVINCES = ["Beijing", "Shanghai", "Hangzhou", "Shenzhen", "Jiangxi", "Chongqing", "Xizang"]


def _names() -> Column:
    return F.array(*[F.lit(p) for p in PROVINCES])


def valid_province_id(province_id: Column) -> Column:
    """True for ids 0 to 6; false for null and anything else."""
    return F.coalesce(province_id.between(0, len(PROVINCES) - 1), F.lit(False))


def province_name(province_id: Column, on_bad: str = "null") -> Column:
    """The name for an id, never wrapping negative ids around.

    ``on_bad="null"`` gives null for a null or unknown id; ``"error"`` fails
    the query on such an id instead.
    """
    name = F.get(_names(), province_id)
    if on_bad == "null":
        return name
    if on_bad == "error":
        return F.when(valid_province_id(province_id), name).otherwise(
            F.raise_error(F.concat(F.lit("unknown province id: "),
                                   F.coalesce(province_id.cast("string"), F.lit("null")))))
    raise ValueError(f"unknown on_bad {on_bad!r}")


def register_province_function(spark: SparkSession, name: str = "province_id_to_name") -> str:
    """Register the lookup as a SQL function callable by name from query text.

    It is a SQL function, so it is inlined into the plan and evaluated by
    generated code, not by a Python worker.  A null or unknown id gives null.
    """
    names = ", ".join(f"'{p}'" for p in PROVINCES)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id INT) "
              f"RETURNS STRING RETURN get(array({names}), id)")
    return name


def register_province_python_function(spark: SparkSession, name: str = "province_id_to_name_py") -> str:
    """The same lookup as a Python function, registered by name for SQL text.

    It is an Arrow-batched pandas UDF (whole column batches per call, never a
    row at a time), for lookups that need Python; the SQL function above is
    the faster default because it never leaves the JVM.
    """
    names = list(PROVINCES)

    @F.pandas_udf("string")
    def lookup(ids: pd.Series) -> pd.Series:
        valid = ids.notna() & ids.between(0, len(names) - 1)
        out = pd.Series([None] * len(ids), index=ids.index, dtype="object")
        out[valid] = [names[int(i)] for i in ids[valid]]
        return out

    spark.udf.register(name, lookup)
    return name
