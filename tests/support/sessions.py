"""Helpers for creating Spark sessions with config overrides and inspecting executed plans."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def session_with(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )
