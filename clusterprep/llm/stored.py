"""Intermediate results: tables on shared storage, helper columns, and values within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder, and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    later readers load just the columns they use.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    Spark may copy an expression to every place that refers to it, and within
    a lambda function that means once per element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
