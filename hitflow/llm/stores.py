"""Intermediate tables of the corpus jobs, written where every executor can read them."""

from pyspark.sql import DataFrame

from hitflow.plans.workspace import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and the
    planner knows the table's true size when it chooses how to join it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
