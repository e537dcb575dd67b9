"""DuckDB SQL equivalents of the streaming jobs' final tables, computed over the complete feeds."""

from countrymart.functions.plain_sql import (
    GDP_RECORDS,
    LISTED_REGIONS,
    POPULATION_RECORDS,
    STORED_KEYS,
    fact_measures,
    latest,
)

_LATEST_RECORD_FILTER = f"country_norm IS NOT NULL AND year_value IS NOT NULL {latest('country_norm, year_value')}"

STREAM_LATEST_POPULATION = f"""
SELECT country_norm, year_value, record_id, country_code,
       round(coalesce(people, 0))::BIGINT AS population
FROM {POPULATION_RECORDS} WHERE {_LATEST_RECORD_FILTER}
"""

STREAM_FACT_UPDATES = f"""
SELECT country_key, year_value::BIGINT AS time_key, {fact_measures("gdp", "people")}
FROM (FROM {GDP_RECORDS} WHERE {_LATEST_RECORD_FILTER})
JOIN {STORED_KEYS} USING (country_norm)
LEFT JOIN (FROM {POPULATION_RECORDS} WHERE {_LATEST_RECORD_FILTER}) USING (country_norm, year_value)
"""

STREAM_FEED_MONITOR = f"""
SELECT published_at::DATE AS release_day, count(*) AS record_count,
       count(*) - count(country_key) AS unmatched_records,
       count(*) - count(year_value) AS bad_years, count(*) - count(people) AS bad_figures,
       count(*) - count(country_code) AS codeless_records
FROM (SELECT DISTINCT * FROM {POPULATION_RECORDS}) LEFT JOIN {STORED_KEYS} USING (country_norm)
GROUP BY release_day
"""

STREAM_REGIONAL_GDP = f"""
SELECT coalesce(region_name, 'Antarctica') AS region, year_value, count(*) AS country_count,
       sum(round(gdp, 2)) AS total_gdp_usd
FROM (FROM {GDP_RECORDS} WHERE gdp IS NOT NULL AND {_LATEST_RECORD_FILTER})
LEFT JOIN {LISTED_REGIONS} ON listed_name = lower(country_norm)
GROUP BY ALL
"""
