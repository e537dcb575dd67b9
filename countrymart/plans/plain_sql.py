"""DuckDB reference SQL for the build, load and merge queries, run against a data folder's tables."""

from countrymart.functions.plain_sql import (
    GDP_RECORDS,
    POPULATION_RECORDS,
    SHEET_CELLS,
    STORED_KEYS,
    fact_measures,
    parse_index_value,
    latest,
    named,
    per_capita,
    title_case,
    union_all,
)
from countrymart.schemas import (
    CATEGORY_COLUMNS,
    SURVEY_COLUMNS,
    VALUE_COLUMNS,
    WAREHOUSE_TABLES,
    TableSpec,
)

STAGE_GDP_LAYOUTS = f"""
SELECT 'wide' AS layout, row_id AS source_id, country AS country_name, country_norm,
       year_value::VARCHAR AS year_text, gdp_text
FROM {SHEET_CELLS}
UNION ALL
SELECT 'long', record_id, country_name, country_norm, year_text, gdp_text FROM {named("gdp_long")}
"""

_STAGED_TEXT = {
    "quality_of_life": ("quality_survey", f"country, {', '.join(SURVEY_COLUMNS)}"),
    "gdp": ("gdp_wide", "country, y2020, y2021, y2022, y2023, y2024, y2025"),
    "population": (
        "population_records",
        "raw_name, country_code, year_text, population_text",
    ),
}

DATABASE_STAGING_ROUND_TRIP = union_all(f"""
    SELECT '{table}' AS table_name, country_norm, count(*) AS row_count,
           sum(len([{text_columns}]) - list_count([{text_columns}]))::BIGINT AS null_cells,
           sum(length(concat({text_columns})))::BIGINT AS character_count
    FROM {named(source)} GROUP BY ALL
    """ for table, (source, text_columns) in _STAGED_TEXT.items())

_CODED_COUNTRIES = f"""(
    WITH numbered AS (
        SELECT country_norm, row_number() OVER (ORDER BY min(row_id)) AS country_key
        FROM {named("gdp_wide")} WHERE country_norm IS NOT NULL GROUP BY country_norm
    )
    SELECT DISTINCT country_norm, country_key, country_code
    FROM numbered JOIN {named("population_records")} USING (country_norm)
    WHERE country_code IS NOT NULL
    UNION ALL
    SELECT 'kosovo', count(*) + 1, 'XKX' FROM numbered
    HAVING count(*) FILTER (country_norm = 'kosovo') = 0
)"""

_NEW_KEYS = f"(SELECT DISTINCT country_norm, country_key FROM {_CODED_COUNTRIES})"

BUILD_DIM_COUNTRY = f"""
SELECT country_key, {title_case("country_norm")} AS country_name, country_code
FROM {_CODED_COUNTRIES}
"""

BUILD_DIM_TIME = f"""
SELECT year_value::BIGINT AS time_key, year_value::INT AS year_value,
       year_value < 2025 AS is_historical, 'Annual' AS period_type
FROM (SELECT year_value FROM {POPULATION_RECORDS} UNION SELECT * FROM range(2020, 2026))
WHERE year_value IS NOT NULL
"""

_CLEAN_SURVEY_COLUMNS = ", ".join(
    [
        *(
            f"try_cast(round(coalesce({parse_index_value(name)}, 0), 2) AS DECIMAL(5, 2)) AS {name}"
            for name in VALUE_COLUMNS
        ),
        *(f"coalesce({name}, 'None') AS {name}" for name in CATEGORY_COLUMNS),
    ]
)

_SURVEY_FITS = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in VALUE_COLUMNS),
        *(f"length({name}) <= 20" for name in CATEGORY_COLUMNS),
    ]
)

BUILD_DIM_QUALITY = f"""
SELECT row_id, country_key, {_CLEAN_SURVEY_COLUMNS}
FROM {named("quality_survey")} JOIN {_NEW_KEYS} USING (country_norm)
"""

BUILD_FACT = f"""
SELECT DISTINCT country_key, year_value::BIGINT AS time_key, {fact_measures("gdp", "people")}
FROM (SELECT DISTINCT country_norm, year_value, gdp FROM {SHEET_CELLS})
JOIN {_NEW_KEYS} USING (country_norm)
LEFT JOIN (SELECT DISTINCT country_norm, year_value, people FROM {POPULATION_RECORDS})
    USING (country_norm, year_value)
"""

_AS_OF_FILTER = f"""
    WHERE published_at < TIMESTAMP '2025-07-01' AND country_norm IS NOT NULL AND year_value IS NOT NULL
    {latest("country_norm, year_value")}
"""

BUILD_FACT_AS_OF = f"""
SELECT country_norm, year_value, {fact_measures("gdp", "people")}
FROM (FROM {GDP_RECORDS} {_AS_OF_FILTER})
LEFT JOIN (FROM {POPULATION_RECORDS} {_AS_OF_FILTER}) USING (country_norm, year_value)
"""

# CTEs for the four tables loaded by a refresh, each named loaded_<table>.
WITH_LOADED_WAREHOUSE = f"""
WITH loaded_dim_country AS (
    FROM ({BUILD_DIM_COUNTRY})
    QUALIFY count(*) OVER (PARTITION BY country_key) = 1
        AND length(country_name) <= 100 AND length(country_code) <= 3
),
loaded_dim_time AS ({BUILD_DIM_TIME}),
loaded_dim_quality_of_life AS (
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM ({BUILD_DIM_QUALITY}))
    SEMI JOIN loaded_dim_country USING (country_key)
    QUALIFY count(*) OVER (PARTITION BY country_key) = 1 AND {_SURVEY_FITS}
),
loaded_fact_country_metrics AS (
    FROM ({BUILD_FACT}) SEMI JOIN loaded_dim_country USING (country_key)
    QUALIFY count(*) OVER (PARTITION BY country_key, time_key) = 1
        AND gdp_usd IS NOT NULL AND gdp_per_capita IS NOT NULL
)
"""

REFRESH_WAREHOUSE = f"""{WITH_LOADED_WAREHOUSE}
SELECT country_key, country_name, country_code, time_key, is_historical, gdp_usd, population,
       gdp_per_capita, quality_of_life_value
FROM loaded_fact_country_metrics
JOIN loaded_dim_country USING (country_key)
JOIN loaded_dim_time USING (time_key)
LEFT JOIN loaded_dim_quality_of_life USING (country_key)
"""

UNMATCHED_ROWS = f"""
WITH listed AS (SELECT DISTINCT country_norm, true AS in_gdp FROM {named("gdp_wide")}),
counted AS (
    SELECT country_norm, count(country_code) AS codes FROM {named("population_records")} GROUP BY ALL
)
SELECT source_name, row_id, country, country_norm,
       CASE WHEN country_norm IS NULL THEN 'no_name'
            WHEN in_gdp IS NULL THEN if(country_norm = 'kosovo', NULL, 'not_in_gdp')
            WHEN codes IS NULL THEN 'not_in_population'
            WHEN codes = 0 THEN 'no_code' END AS reason
FROM (
    SELECT 'gdp_wide' AS source_name, * FROM {named("gdp_wide")}
    UNION ALL BY NAME
    SELECT 'quality_survey' AS source_name, * FROM {named("quality_survey")}
)
LEFT JOIN listed USING (country_norm) LEFT JOIN counted USING (country_norm)
WHERE reason IS NOT NULL
"""


def _outcomes_sql(spec: TableSpec, candidates: str) -> str:
    rejection_rules = {
        "shared_key": f"count(*) OVER (PARTITION BY {', '.join(spec.primary_key)}) > 1"
    }
    rejection_rules |= {
        f"misfit_{name}": f"length({name}) > {limit}"
        for name, limit in spec.text_limits.items()
    }
    rejection_rules |= {f"misfit_{name}": f"{name} IS NULL" for name in spec.measures}
    if spec.parents:
        rejection_rules["not_in_dim_country"] = (
            "country_key NOT IN (SELECT country_key FROM loaded_dim_country)"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return f"""
    SELECT if(outcome = 'loaded', '', 'rejected_') || '{spec.name}' AS table_name, outcome
    FROM (
        SELECT CASE {when_clauses} ELSE 'loaded' END AS outcome
        FROM (SELECT DISTINCT {", ".join(spec.columns)} FROM ({candidates}))
    )
    WHERE outcome <> 'shared_key' OR '{spec.name}' <> 'fact_country_metrics'
    """


_CONFLICTING_FIGURES = f"""
SELECT 'conflicting_figures', 'shared_key'
FROM (
    SELECT country_norm, year_value AS time_key, 'gdp', coalesce(gdp, 0) FROM {SHEET_CELLS}
    UNION
    SELECT country_norm, year_value, 'population', coalesce(people, 0) FROM {POPULATION_RECORDS}
)
JOIN {_NEW_KEYS} USING (country_norm)
JOIN (SELECT country_key, time_key FROM ({BUILD_FACT}) GROUP BY ALL HAVING count(*) > 1) USING (country_key, time_key)
"""

_OUTCOMES = union_all(
    [
        *map(
            _outcomes_sql,
            WAREHOUSE_TABLES,
            (BUILD_DIM_COUNTRY, BUILD_DIM_TIME, BUILD_DIM_QUALITY, BUILD_FACT),
        ),
        _CONFLICTING_FIGURES,
        f"""SELECT if(source_name = 'gdp_wide', 'unmatched_gdp', 'unmatched_quality'), reason
            FROM ({UNMATCHED_ROWS})""",
    ]
)

REFRESH_OUTCOMES = f"""{WITH_LOADED_WAREHOUSE}
SELECT table_name, outcome, count(*) AS row_count FROM ({_OUTCOMES}) GROUP BY ALL
"""

RESUME_STOPPED_REFRESH = WITH_LOADED_WAREHOUSE + union_all(
    f"""
    SELECT '{phase}' AS phase, '{spec.name}' AS table_name, count(*) AS row_count,
           count(DISTINCT {spec.primary_key[0]}) AS distinct_keys
    FROM {prefix}{spec.name}
    """
    for phase, prefix in (("stopped", ""), ("resumed", "loaded_"))
    for spec in WAREHOUSE_TABLES
)

UPSERT_GDP_REVISIONS = f"""
WITH revisions AS (
    SELECT country_key, time_key, gdp
    FROM {GDP_RECORDS} AS records
    JOIN {STORED_KEYS} USING (country_norm)
    JOIN dim_time ON time_key = records.year_value
    WHERE abs(round(gdp, 2)) < 10000000000000
    {latest("country_key, time_key")}
)
SELECT country_key, time_key,
       coalesce(round(gdp, 2), gdp_usd)::DECIMAL(15, 2) AS gdp_usd,
       if(old.time_key IS NULL, 0, old.population) AS population,
       if(gdp IS NULL, gdp_per_capita, {per_capita("gdp", "old.population")}) AS gdp_per_capita,
       CASE WHEN gdp IS NULL THEN 'kept' WHEN old.time_key IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM fact_country_metrics AS old FULL JOIN revisions USING (country_key, time_key)
"""

BACKFILL_POPULATION = f"""
SELECT country_key, time_key, gdp_usd, round(people)::BIGINT AS population,
       {per_capita("gdp_usd", "people")} AS gdp_per_capita
FROM fact_country_metrics AS old
JOIN {STORED_KEYS} USING (country_key)
JOIN {POPULATION_RECORDS} USING (country_norm)
WHERE coalesce(old.population, 0) = 0 AND year_value = time_key AND people >= 1
{latest("country_key, time_key")}
"""

_CURRENT_SHEET_CELLS = f"""(
    SELECT *, year_value::BIGINT AS time_key
    FROM {SHEET_CELLS} JOIN {STORED_KEYS} USING (country_norm)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_key)
)"""

RELOAD_SHEET_YEARS = f"""
WITH reloaded AS (
    SELECT country_key, time_key, {fact_measures("gdp", "people")}
    FROM {_CURRENT_SHEET_CELLS}
    LEFT JOIN (FROM {POPULATION_RECORDS} {latest("country_norm, year_value")})
        USING (country_norm, year_value)
)
SELECT time_key, count(*) AS row_count, sum(gdp_usd) AS total_gdp_usd,
       sum(population)::BIGINT AS total_population, sum(gdp_per_capita) AS total_gdp_per_capita,
       time_key BETWEEN 2020 AND 2025 AS reloaded
FROM (
    FROM fact_country_metrics WHERE time_key NOT BETWEEN 2020 AND 2025
    UNION ALL
    FROM reloaded WHERE gdp_usd IS NOT NULL AND gdp_per_capita IS NOT NULL
)
GROUP BY time_key
"""

DIFF_GDP_WITH_WAREHOUSE = f"""
SELECT country_key, time_key,
       CASE WHEN old.time_key IS NULL THEN 'added' WHEN new_gdp IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       gdp_usd AS old_gdp, new_gdp, new_gdp - gdp_usd AS difference
FROM (FROM fact_country_metrics WHERE time_key BETWEEN 2020 AND 2025) AS old
FULL JOIN (SELECT *, round(coalesce(gdp, 0), 2) AS new_gdp FROM {_CURRENT_SHEET_CELLS})
    USING (country_key, time_key)
WHERE (gdp_usd = new_gdp) IS NOT TRUE
"""

EXTEND_DIM_COUNTRY = f"""
SELECT *, false AS is_new FROM dim_country
UNION ALL
SELECT (SELECT coalesce(max(country_key), 0) FROM dim_country) + row_number() OVER (ORDER BY row_id),
       {title_case("country_norm")}, code, true
FROM (SELECT country_norm, min(row_id) AS row_id FROM {named("gdp_wide")} GROUP BY ALL)
JOIN (
    SELECT country_norm, min(country_code) AS code FROM {named("population_records")}
    GROUP BY ALL HAVING count(DISTINCT country_code) = 1
) USING (country_norm)
ANTI JOIN {STORED_KEYS} USING (country_norm)
ANTI JOIN dim_country ON country_name = {title_case("country_norm")}
WHERE length(country_norm) <= 100 AND length(code) <= 3
"""

_KEYED_SURVEY = f"""(
    SELECT published_at, row_id, country_key, {_CLEAN_SURVEY_COLUMNS}
    FROM {named("quality_survey")} JOIN {STORED_KEYS} USING (country_norm)
)"""

MERGE_QUALITY_SURVEY = f"""
WITH revisions AS (
    SELECT * EXCLUDE (published_at, row_id) FROM {_KEYED_SURVEY}
    WHERE {_SURVEY_FITS} {latest("country_key", "row_id")}
)
SELECT *, if(country_key IN (SELECT country_key FROM dim_quality_of_life), 'updated', 'inserted')
          AS outcome
FROM revisions
UNION ALL
SELECT *, 'kept' FROM dim_quality_of_life ANTI JOIN revisions USING (country_key)
"""


def _override_tables(query: str, **overrides: str) -> str:
    """Wrap ``query`` in CTEs that shadow the stored tables named in ``overrides``."""
    return f"WITH {', '.join(f'{name} AS (FROM {source})' for name, source in overrides.items())} FROM ({query})"


UPDATE_WAREHOUSE = f"""
WITH countries AS (SELECT * EXCLUDE (is_new) FROM ({EXTEND_DIM_COUNTRY})),
quality AS ({_override_tables(MERGE_QUALITY_SURVEY, dim_country="countries")}),
years AS (
    SELECT time_key, is_historical FROM dim_time
    UNION
    SELECT year_value, year_value < 2025 FROM {GDP_RECORDS}
    WHERE country_norm IN (SELECT lower(countries.country_name) FROM countries) AND year_value IS NOT NULL
        AND abs(round(gdp, 2)) < 10000000000000 AND year_value NOT IN (SELECT time_key FROM dim_time)
),
revised AS ({_override_tables(UPSERT_GDP_REVISIONS, dim_country="countries", dim_time="years")}),
gaps AS ({_override_tables(BACKFILL_POPULATION, dim_country="countries", fact_country_metrics="revised")}),
filled AS (FROM gaps UNION ALL SELECT * EXCLUDE (outcome) FROM revised ANTI JOIN gaps USING (country_key, time_key)),
facts AS ({_override_tables(UPSERT_GDP_REVISIONS, dim_country="countries", dim_time="years", fact_country_metrics="filled")})
SELECT country_key, country_name, country_code, time_key, is_historical, gdp_usd, population,
       gdp_per_capita, quality_of_life_value
FROM facts
LEFT JOIN countries USING (country_key) LEFT JOIN years USING (time_key) LEFT JOIN quality USING (country_key)
"""

APPEND_QUALITY_BY_NAME = f"""
FROM dim_quality_of_life
UNION ALL BY NAME
SELECT traffic_commute_category, quality_of_life_value, country_key
FROM (FROM {_KEYED_SURVEY} {latest("country_key", "row_id")})
ANTI JOIN dim_quality_of_life USING (country_key)
WHERE quality_of_life_value IS NOT NULL AND length(traffic_commute_category) <= 20
"""

QUALITY_HISTORY = f"""
WITH editions AS (
    SELECT country_norm, row_id, published_at, [{", ".join(SURVEY_COLUMNS)}] AS answers
    FROM {named("quality_survey")} WHERE country_norm IS NOT NULL
    {latest("country_norm, published_at", "row_id")}
),
changes AS (
    FROM editions
    QUALIFY answers IS DISTINCT FROM lag(answers) OVER (PARTITION BY country_norm ORDER BY published_at)
)
SELECT country_norm, (row_number() OVER in_order)::INT AS version_no, row_id,
       published_at AS valid_from, lead(published_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY country_norm ORDER BY published_at)
"""

POPULATION_REVISIONS = f"""
WITH releases AS (
    SELECT DISTINCT country_norm, year_value, published_at, record_id, round(people)::BIGINT AS figure
    FROM {POPULATION_RECORDS}
    WHERE country_norm IS NOT NULL AND year_value IS NOT NULL AND people IS NOT NULL
),
steps AS (
    SELECT *, row_number() OVER in_order AS place, abs(figure - lag(figure) OVER in_order) AS step
    FROM releases
    WINDOW in_order AS (PARTITION BY country_norm, year_value ORDER BY published_at, record_id)
)
SELECT country_norm, year_value, count(*) AS release_count,
       count(*) FILTER (step > 0) AS change_count, arg_min(figure, place) AS first_population,
       arg_max(figure, place) AS latest_population, max(step) AS largest_change
FROM steps GROUP BY ALL HAVING count(DISTINCT figure) > 1
"""
