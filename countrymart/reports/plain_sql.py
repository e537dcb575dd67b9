"""DuckDB SQL equivalents of the report and chart queries, run against the tables in a data folder."""

from countrymart.functions.plain_sql import (
    COUNTRIES_WITH_REGION,
    LATEST_USABLE_YEAR,
    category_rank,
    mean,
    decimal_divide,
    union_all,
)
from countrymart.plans.plain_sql import WITH_LOADED_WAREHOUSE
from countrymart.schemas import CATEGORY_COLUMNS, VALUE_COLUMNS, WAREHOUSE_TABLES


def _star_join_sql(prefix: str = "") -> str:
    return f"""{prefix}fact_country_metrics
        JOIN {prefix}dim_country USING (country_key)
        JOIN {prefix}dim_time USING (time_key)
        JOIN {prefix}dim_quality_of_life USING (country_key)"""


def _cost_report_sql(star_join: str) -> str:
    return f"""
    SELECT year_value, country_name,
           {mean("cost_of_living_value", 9)} AS avg_cost_of_living,
           {mean("purchasing_power_value", 9)} AS avg_purchasing_power,
           {decimal_divide("avg_cost_of_living", "avg_purchasing_power", 12, 2)}
               AS avg_inflation_pressure_ratio,
           (grouping(year_value) + grouping(country_name))::INT AS rollup_level
    FROM {star_join} GROUP BY ROLLUP (year_value, country_name) HAVING count(*) > 0
    """


GDP_VS_POPULATION = f"""
SELECT country_name, population, gdp_usd, time_key
FROM {LATEST_USABLE_YEAR} JOIN dim_country USING (country_key)
"""

COST_VS_PURCHASING_POWER = _cost_report_sql(_star_join_sql())

REPORT_FROM_CATALOG = COST_VS_PURCHASING_POWER

SOURCES_TO_COST_REPORT = WITH_LOADED_WAREHOUSE + _cost_report_sql(
    _star_join_sql("loaded_")
)

CLIMATE_VS_DEVELOPMENT = f"""
SELECT country_name, year_value, {mean("climate_value", 9)} AS climate_quality_2025,
       sum(gdp_usd) AS total_gdp_usd,
       {decimal_divide("total_gdp_usd", "climate_quality_2025", 32, 2)} AS development_efficiency_ratio
FROM {_star_join_sql()} WHERE year_value BETWEEN 2020 AND 2025 GROUP BY country_name, year_value
"""

COMMUTE_CATEGORIES = f"""
SELECT min(traffic_commute_category) AS traffic_commute_category,
       {mean("gdp_per_capita", 14)} AS avg_gdp_per_capita,
       sum(population)::BIGINT AS total_population,
       min({category_rank("traffic_commute_category")}) AS sort_order
FROM fact_country_metrics JOIN dim_quality_of_life USING (country_key)
GROUP BY lower(traffic_commute_category)
"""

QUALITY_BY_REGION = f"""
SELECT region, round({mean("quality_of_life_value", 9)}, 2) AS avg_quality_of_life_index
FROM dim_quality_of_life JOIN {COUNTRIES_WITH_REGION} USING (country_key) GROUP BY region
"""

_FACT_REPORTS = {
    "gdp_vs_population": GDP_VS_POPULATION,
    "cost_vs_purchasing_power": COST_VS_PURCHASING_POWER,
    "climate_vs_development": CLIMATE_VS_DEVELOPMENT,
    "commute_categories": COMMUTE_CATEGORIES,
}
_REPORTS = _FACT_REPORTS | {"quality_by_region": QUALITY_BY_REGION}

PUBLISH_REPORTS = union_all(
    f"""
    SELECT '{report}' AS report_name, count(*) AS row_count,
           coalesce(sum({measure}), 0)::DECIMAL(38, 2) AS measure_sum
    FROM ({_REPORTS[report]})
    """
    for report, measure in (
        ("gdp_vs_population", "gdp_usd"),
        ("cost_vs_purchasing_power", "avg_inflation_pressure_ratio"),
        ("climate_vs_development", "development_efficiency_ratio"),
        ("commute_categories", "total_population"),
        ("quality_by_region", "avg_quality_of_life_index"),
    )
)

_COPIED_TABLES = union_all(f"""
    SELECT 'table' AS object_kind, '{spec.name}' AS object_name, count(*) AS row_count,
           (SELECT count(*) FROM main.{spec.name}) - count(*) AS rejected_rows, NULL AS measure_sum
    FROM {spec.name}
    """ for spec in WAREHOUSE_TABLES)

COPY_WAREHOUSE_TO_DATABASE = f"""
WITH dim_country AS (FROM main.dim_country WHERE (length(country_name) > 100 OR length(country_code) > 3) IS NOT TRUE),
dim_time AS (FROM main.dim_time WHERE (length(period_type) > 20) IS NOT TRUE),
dim_quality_of_life AS (
    FROM main.dim_quality_of_life SEMI JOIN dim_country USING (country_key)
    WHERE ({" OR ".join(f"length({name}) > 20" for name in CATEGORY_COLUMNS)}) IS NOT TRUE
),
fact_country_metrics AS (
    FROM main.fact_country_metrics SEMI JOIN dim_country USING (country_key) SEMI JOIN dim_time USING (time_key)
)
{_COPIED_TABLES}
UNION ALL
SELECT 'report', report_name, row_count, NULL, measure_sum FROM ({PUBLISH_REPORTS})
"""

PUBLISH_COUNTRY_YEARS = f"""
SELECT country_key, time_key, country_name, country_code, region, is_historical, gdp_usd,
       population, gdp_per_capita, {", ".join(VALUE_COLUMNS + CATEGORY_COLUMNS)}
FROM {_star_join_sql()} JOIN (SELECT country_key, region FROM {COUNTRIES_WITH_REGION}) USING (country_key)
"""

CHECK_REPORT_EXPECTATIONS = union_all(
    f"""
    SELECT '{report}' AS report_name, '{rule}' AS rule_name, ({violations})::BIGINT AS violations,
           violations = 0 AS passed
    FROM ({_REPORTS[report]})
    """
    for report, rule, violations in (
        *((report, "not_empty", "count(*) = 0") for report in _FACT_REPORTS),
        *((report, "has_columns", "0 * count(*)") for report in _FACT_REPORTS),
        (
            "gdp_vs_population",
            "population_positive",
            "count(*) FILTER (population <= 0)",
        ),
        ("gdp_vs_population", "gdp_positive", "count(*) FILTER (gdp_usd <= 0)"),
        (
            "climate_vs_development",
            "years_in_range",
            "count(*) FILTER (year_value NOT BETWEEN 2020 AND 2025)",
        ),
    )
)

QUERY_WAREHOUSE_SQL = f"""
SELECT time_key, country_key, country_name, gdp_per_capita, quality_of_life_value
FROM {_star_join_sql()} WHERE is_historical AND gdp_per_capita > 0 AND quality_of_life_value > 0
WINDOW same_year AS (PARTITION BY time_key)
QUALIFY gdp_per_capita * count(*) OVER same_year > sum(gdp_per_capita) OVER same_year
    AND quality_of_life_value * count(*) OVER same_year < sum(quality_of_life_value) OVER same_year
"""

_COST_ROWS = f"""(
    SELECT * EXCLUDE (rollup_level) FROM ({COST_VS_PURCHASING_POWER})
    WHERE country_name IS NOT NULL AND avg_cost_of_living + avg_purchasing_power IS NOT NULL
)"""

_HEATMAP_ROWS = f"""(
    FROM ({CLIMATE_VS_DEVELOPMENT})
    WHERE country_name IS NOT NULL AND climate_quality_2025 + total_gdp_usd IS NOT NULL
)"""

_SELECTED_COUNTRIES = "(SELECT DISTINCT selection_id, unnest(countries) AS country_name FROM country_selections)"

SELECTABLE_COUNTRIES = union_all(f"""
    SELECT '{chart}' AS chart, country_name,
           row_number() OVER (ORDER BY country_name) AS list_position,
           count(*) OVER () AS available_countries
    FROM {subquery} GROUP BY country_name
    """ for chart, subquery in (("cost", _COST_ROWS), ("heatmap", _HEATMAP_ROWS)))

SAMPLE_DEFAULT_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY md5('42:' || country_name)))::INT AS sample_position,
       country_name, count(*) OVER () AS available_countries
FROM {_COST_ROWS} GROUP BY country_name QUALIFY sample_position <= 10
"""

COST_COMPARISON = f"""
SELECT selection_id, eligible.*
FROM (SELECT *, count(DISTINCT country_name) OVER () AS available_countries FROM {_COST_ROWS})
    AS eligible
JOIN {_SELECTED_COUNTRIES} USING (country_name)
"""

DEFAULT_COST_COMPARISON = f"""
SELECT * EXCLUDE (sample_position) FROM {_COST_ROWS} JOIN ({SAMPLE_DEFAULT_COUNTRIES}) USING (country_name)
"""

COST_CHART_SERIES = f"""
SELECT selection_id, country_name, year_value, metric, index_value
FROM ({COST_COMPARISON})
UNPIVOT (index_value FOR metric IN (avg_cost_of_living, avg_purchasing_power))
"""


def _efficiency_matrix_sql(selections_sql: str) -> str:
    year_exprs = ", ".join(
        f"""CASE WHEN bool_or(bool_or(year_value = {year})) OVER (PARTITION BY selection_id)
                 THEN coalesce(max(development_efficiency_ratio) FILTER (year_value = {year}), 0)
            END AS y{year}"""
        for year in range(2020, 2026)
    )
    return f"""
    SELECT selection_id, country_name, {year_exprs}
    FROM {selections_sql} JOIN {_HEATMAP_ROWS} USING (country_name)
    WHERE development_efficiency_ratio IS NOT NULL GROUP BY selection_id, country_name
    """


EFFICIENCY_MATRIX = _efficiency_matrix_sql(_SELECTED_COUNTRIES)

_DEFAULT_HEATMAP_COUNTRIES = f"""(
    SELECT DISTINCT 1 AS selection_id, country_name FROM {_HEATMAP_ROWS}
    ORDER BY country_name LIMIT 15
)"""

DEFAULT_EFFICIENCY_MATRIX = f"SELECT * EXCLUDE (selection_id) FROM ({_efficiency_matrix_sql(_DEFAULT_HEATMAP_COUNTRIES)})"

COMMUTE_TREEMAP = f"""
WITH tiles AS (FROM ({COMMUTE_CATEGORIES}) WHERE total_population > 0)
SELECT traffic_commute_category, false AS is_root, total_population,
       avg_gdp_per_capita::DOUBLE AS colour_value,
       total_population / sum(total_population) OVER () AS population_share
FROM tiles
UNION ALL
SELECT NULL, true, sum(total_population)::BIGINT,
       weighted_avg(avg_gdp_per_capita::DOUBLE, total_population), 1.0
FROM tiles HAVING count(*) > 0
"""
