"""DuckDB reference queries for the analyses, written against the tables in a data folder."""

from countrymart.functions.plain_sql import (
    COUNTRIES_WITH_REGION,
    GDP_RECORDS,
    LATEST_USABLE_YEAR,
    POPULATION_RECORDS,
    category_rank,
    latest,
    mean,
    union_all,
)
from countrymart.schemas import METRICS

GDP_DRILLDOWN = f"""
WITH levels AS (
    SELECT (grouping(region) + grouping(country_key))::INT AS rollup_level, time_key, region,
           country_key, sum(gdp_usd) AS total_gdp_usd, sum(population)::BIGINT AS total_population
    FROM fact_country_metrics JOIN {COUNTRIES_WITH_REGION} USING (country_key)
    WHERE gdp_usd > 0 AND population > 0 GROUP BY time_key, ROLLUP (region, country_key)
)
SELECT *, total_gdp_usd * 1000000 / total_population AS gdp_per_head,
       CASE WHEN rollup_level < 2 THEN total_gdp_usd / sum(total_gdp_usd) OVER siblings END
           AS parent_share
FROM levels
WINDOW siblings AS (PARTITION BY rollup_level, time_key, if(rollup_level = 0, region, NULL))
"""

TOP_ECONOMIES_BY_REGION = f"""
SELECT region, time_key, (row_number() OVER by_size)::INT AS gdp_rank, country_key, country_name,
       gdp_usd,
       sum(gdp_usd) OVER by_size / sum(gdp_usd) OVER (PARTITION BY region, time_key)
           AS cumulative_share
FROM fact_country_metrics JOIN {COUNTRIES_WITH_REGION} USING (country_key) WHERE gdp_usd > 0
WINDOW by_size AS (PARTITION BY region, time_key ORDER BY gdp_usd DESC, country_key)
QUALIFY gdp_rank <= 10
"""

CATEGORY_CUBE = f"""
SELECT safety_rank, pollution_rank, cost_rank, count(*) AS country_count,
       sum(gdp_usd) AS total_gdp_usd, sum(population)::BIGINT AS total_population,
       {mean("gdp_per_capita", 14)} AS avg_gdp_per_capita
FROM (
    SELECT *, {category_rank("safety_category")} AS safety_rank,
           {category_rank("pollution_category")} AS pollution_rank,
           {category_rank("cost_of_living_category")} AS cost_rank
    FROM {LATEST_USABLE_YEAR} JOIN dim_quality_of_life USING (country_key)
)
GROUP BY CUBE (safety_rank, pollution_rank, cost_rank) HAVING count(*) > 0
"""

ALL_CATEGORY_SUMMARIES = union_all(f"""
    SELECT '{metric}' AS metric, time_key, {category_rank(f"{metric}_category")} AS sort_order,
           count(*) AS country_count, sum(population)::BIGINT AS total_population,
           {mean("gdp_per_capita", 14)} AS avg_gdp_per_capita
    FROM fact_country_metrics JOIN dim_quality_of_life USING (country_key)
    GROUP BY time_key, sort_order
    """ for metric in METRICS)

_INDEX_VALUES = union_all(f"""
    SELECT '{metric}' AS metric, country_key, {metric}_value AS index_value
    FROM dim_quality_of_life WHERE index_value > 0
    """ for metric in METRICS)

REGIONAL_QUALITY_PROFILE = f"""
SELECT region, metric, count(*) AS country_count, avg(index_value) AS mean_value,
       median(index_value::DOUBLE) AS median_value,
       sum(index_value::DOUBLE * population) / sum(population) AS weighted_mean
FROM ({_INDEX_VALUES})
JOIN {COUNTRIES_WITH_REGION} USING (country_key)
LEFT JOIN (FROM {LATEST_USABLE_YEAR} WHERE population > 0) USING (country_key)
GROUP BY region, metric
"""

QUALITY_RANKINGS = f"""
SELECT metric, country_key, region, index_value,
       rank() OVER (PARTITION BY metric ORDER BY index_value DESC) AS world_rank,
       rank() OVER (PARTITION BY metric, region ORDER BY index_value DESC) AS region_rank,
       cume_dist() OVER (PARTITION BY metric ORDER BY index_value) AS world_percentile
FROM ({_INDEX_VALUES}) JOIN {COUNTRIES_WITH_REGION} USING (country_key)
"""


def _average_rank(measure: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY time_key, {measure})"
    return f"rank() OVER (PARTITION BY time_key ORDER BY {measure}) + ({tie_count} - 1) / 2"


_BOTH_HAVE_VARIANCE = "count(DISTINCT x) > 1 AND count(DISTINCT y) > 1"

GDP_POPULATION_CORRELATION = f"""
SELECT time_key, count(*) AS country_count,
       if({_BOTH_HAVE_VARIANCE}, corr(x, y), NULL) AS pearson,
       if({_BOTH_HAVE_VARIANCE}, corr(ln(x), ln(y)), NULL) AS log_pearson,
       if({_BOTH_HAVE_VARIANCE}, corr(x_rank, y_rank), NULL) AS spearman,
       if({_BOTH_HAVE_VARIANCE}, regr_slope(ln(y), ln(x)), NULL) AS elasticity
FROM (
    SELECT time_key, population AS x, gdp_usd AS y,
           {_average_rank("population")} AS x_rank, {_average_rank("gdp_usd")} AS y_rank
    FROM fact_country_metrics WHERE gdp_usd > 0 AND population > 0
)
GROUP BY time_key
"""

QUALITY_CORRELATIONS = f"""
WITH present AS (
    {_INDEX_VALUES}
    UNION ALL
    SELECT 'gdp_per_capita', country_key, gdp_per_capita
    FROM {LATEST_USABLE_YEAR} WHERE gdp_per_capita > 0
),
variables AS (SELECT unnest({[*METRICS, "gdp_per_capita"]}) AS variable)
SELECT variable_a, variable_b, count(y) AS country_count,
       if({_BOTH_HAVE_VARIANCE}, corr(x, y), NULL) AS pearson
FROM variables AS a(variable_a)
JOIN variables AS b(variable_b) ON variable_a < variable_b
LEFT JOIN (
    FROM present AS a(variable_a, country_key, x)
    JOIN present AS b(variable_b, country_key, y) USING (country_key)
) USING (variable_a, variable_b)
GROUP BY variable_a, variable_b
"""

INCOME_INEQUALITY = """
WITH lorenz AS (
    SELECT *, gdp_per_capita::DOUBLE * population AS income,
           sum(population) OVER from_poorest AS people_so_far,
           sum(gdp_per_capita::DOUBLE * population) OVER from_poorest AS income_so_far,
           sum(population) OVER (PARTITION BY time_key) AS people
    FROM fact_country_metrics WHERE gdp_per_capita > 0 AND population > 0
    WINDOW from_poorest AS (PARTITION BY time_key ORDER BY gdp_per_capita, country_key)
)
SELECT time_key, count(*) AS country_count, sum(income) / sum(population) AS weighted_mean,
       min(gdp_per_capita) FILTER (2 * people_so_far >= people) AS weighted_median,
       1 - sum(population * (2 * income_so_far - income)) / sum(population) / sum(income) AS gini
FROM lorenz GROUP BY time_key
"""


def _growth_rate(measure: str, prior_alias: str, years: int) -> str:
    current = f"now.{measure}"
    prior = f"{prior_alias}.{measure}"
    return f"CASE WHEN {current} > 0 AND {prior} > 0 THEN pow({current} / {prior}, 1 / {years}) - 1 END"


COUNTRY_GROWTH_RATES = f"""
SELECT now.country_key, now.time_key, {_growth_rate("gdp_usd", "previous", 1)} AS gdp_growth,
       {_growth_rate("population", "previous", 1)} AS population_growth,
       {_growth_rate("gdp_usd", "distant", 5)} AS gdp_growth_5y
FROM fact_country_metrics AS now
LEFT JOIN fact_country_metrics AS previous
    ON previous.country_key = now.country_key AND previous.time_key = now.time_key - 1
LEFT JOIN fact_country_metrics AS distant
    ON distant.country_key = now.country_key AND distant.time_key = now.time_key - 5
"""

PER_CAPITA_LAST_KNOWN = """
SELECT now.country_key, now.time_key, known.time_key AS population_year,
       known.population AS population_used,
       now.gdp_usd::DOUBLE * 1000000 / known.population AS gdp_per_head
FROM fact_country_metrics AS now
ASOF LEFT JOIN (FROM fact_country_metrics WHERE population > 0) AS known
    ON known.country_key = now.country_key AND known.time_key <= now.time_key
WHERE now.gdp_usd > 0
"""

FLAG_GDP_OUTLIERS = """
SELECT own.country_key, own.time_key, own.gdp_usd, count(*)::INT AS neighbour_count,
       median(near.gdp_usd::DOUBLE)::DECIMAL(16, 3) AS neighbour_median,
       if(own.gdp_usd > neighbour_median, 'high', 'low') AS direction
FROM fact_country_metrics AS own JOIN fact_country_metrics AS near USING (country_key)
WHERE own.gdp_usd > 0 AND near.gdp_usd > 0 AND abs(own.time_key - near.time_key) BETWEEN 1 AND 3
GROUP BY own.country_key, own.time_key, own.gdp_usd
HAVING count(*) >= 3 AND (own.gdp_usd > 5 * neighbour_median OR 5 * own.gdp_usd < neighbour_median)
"""

_OBSERVATIONS = f"""
    SELECT country_norm, year_value, people::DOUBLE AS people FROM {POPULATION_RECORDS}
    WHERE country_norm IS NOT NULL AND year_value IS NOT NULL AND people > 0
    {latest("country_norm, year_value")}
"""

INTERPOLATE_POPULATION = f"""
WITH observed AS ({_OBSERVATIONS}),
wanted AS (
    SELECT country_norm, unnest(range(min(year_value), max(year_value) + 1))::INT AS year_value
    FROM observed GROUP BY country_norm
)
SELECT country_norm, year_value,
       if(x0 = x1, y0, y0 + (y1 - y0) * (year_value - x0) / (x1 - x0)) AS population,
       x0 <> x1 AS is_filled
FROM wanted
ASOF JOIN observed AS earlier(name0, x0, y0) ON name0 = country_norm AND x0 <= year_value
ASOF JOIN observed AS later(name1, x1, y1) ON name1 = country_norm AND x1 >= year_value
"""

FORECAST_POPULATION = f"""
SELECT country_norm, count(*)::INT AS years_used, max(year_value) AS last_year,
       exp(regr_slope(ln(people), year_value)) AS growth_factor,
       exp(avg(ln(people))) * pow(growth_factor, 2025 - avg(year_value)) AS forecast_2025
FROM ({_OBSERVATIONS}) WHERE year_value < 2025 GROUP BY country_norm HAVING count(*) >= 3
"""

# Exact baselines for the two approximate queries.
EXACT_COUNTRY_COUNTS = f"""
SELECT coalesce(source, 'both'), year_value, count(*), count(DISTINCT country_norm)
FROM (
    SELECT 'gdp_long' AS source, year_value, country_norm FROM {GDP_RECORDS}
    UNION ALL SELECT 'population_records', year_value, country_norm FROM {POPULATION_RECORDS}
)
WHERE year_value IS NOT NULL AND country_norm IS NOT NULL GROUP BY CUBE (source, year_value)
"""

SORTED_PER_CAPITA = f"""
SELECT region, time_key, list(gdp_per_capita ORDER BY gdp_per_capita)
FROM fact_country_metrics JOIN {COUNTRIES_WITH_REGION} USING (country_key)
WHERE gdp_per_capita > 0 GROUP BY ALL ORDER BY ALL
"""
