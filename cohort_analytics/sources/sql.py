"""Running SQL text over tables.

``spark.sql`` binds DataFrames to names for one query and fills named
parameter markers (``:fall``) from ``args``, so SQL written for a stored
database runs over any extracts without registering session-wide views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, text: str, tables: dict[str, DataFrame],
                    args: dict | None = None) -> DataFrame:
    """Run ``text``, whose ``{name}`` placeholders refer to ``tables``."""
    return spark.sql(text, args=args or {}, **tables)
