"""Ad hoc SQL metrics over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_metrics(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
                args: Mapping[str, object] | None = None) -> DataFrame:
    """Run an analyst's SQL over DataFrames registered as temporary views.

    Values are bound as named parameters (``:name`` in the query), never
    pasted into the text. The query is planned by Catalyst like any other
    DataFrame, so filters and column pruning reach the sources.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
