"""Run ad hoc SQL queries against the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from countrymart.warehouse import Warehouse

# Countries above the yearly mean in GDP per capita but below it in quality of life. Comparing
# value * count with the sum avoids rounding the mean. The broadcast table has one row per year.
RICH_WITH_LOW_QUALITY_SQL = """
WITH rated AS (
    SELECT time_key, country_key, country_name, gdp_per_capita, quality_of_life_value
    FROM fact_country_metrics
    JOIN dim_time USING (time_key)
    JOIN dim_country USING (country_key)
    JOIN dim_quality_of_life USING (country_key)
    WHERE is_historical AND gdp_per_capita > 0 AND quality_of_life_value > 0
),
yearly AS (
    SELECT time_key, count(*) AS countries, sum(gdp_per_capita) AS wealth,
           sum(CAST(quality_of_life_value AS DECIMAL(8, 2))) AS quality
    FROM rated
    GROUP BY time_key
)
SELECT /*+ BROADCAST(yearly) */ rated.*
FROM rated JOIN yearly ON rated.time_key = yearly.time_key
WHERE gdp_per_capita * countries > wealth AND quality_of_life_value * countries < quality
"""


def query_warehouse(
    warehouse: Warehouse, sql: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against the four warehouse tables, binding ``params`` to ``:name`` parameter markers.

    The tables are registered as temp views only while the query is resolved, so they do not shadow catalog tables later.
    """
    spark = warehouse.fact.sparkSession
    tables = warehouse.tables()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=dict(params or {}))
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
