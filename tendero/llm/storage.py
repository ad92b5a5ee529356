"""Tables that a job writes for its own later steps, on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tendero.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it as read back.

    The steps that follow start from files, so a lost executor costs no more than its own
    tasks, and Spark knows the table's true size when it plans a join.
    """
    spark = df.sparkSession
    path = work_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
