"""DuckDB SQL equivalents of the audit queries, run against the tables in a data folder."""

from countrymart.functions.plain_sql import (
    COUNTRIES_WITH_REGION,
    GDP_RECORDS,
    POPULATION_RECORDS,
    SHEET_CELLS,
    STORED_KEYS,
    parse_index_value,
    named,
    per_capita,
    strip_whitespace,
    title_case,
    union_all,
)
from countrymart.plans.plain_sql import (
    BUILD_DIM_COUNTRY,
    BUILD_DIM_QUALITY,
    BUILD_FACT,
    UNMATCHED_ROWS,
)
from countrymart.schemas import (
    CATEGORY_COLUMNS,
    FACT,
    METRICS,
    RAW_NAME_COLUMNS,
    VALUE_COLUMNS,
)

SOURCE_SUMMARY = union_all(f"""
    SELECT '{source}' AS source_name, count(*) AS row_count,
           count(*) FILTER (country_norm IS NULL) AS nameless_rows,
           count(*) FILTER (via_alias) AS aliased_rows,
           count(DISTINCT raw_name) AS spelling_count, count(DISTINCT country_norm) AS country_count
    FROM {named(source)}
    """ for source in RAW_NAME_COLUMNS)


def _missing_and_invalid_counts(text_col: str, number_col: str) -> str:
    return f"""count(*) FILTER (coalesce({strip_whitespace(text_col)}, '') = '') AS missing_cells,
               count(*) FILTER ({strip_whitespace(text_col)} <> '' AND {number_col} IS NULL) AS invalid_cells"""


SOURCE_YEAR_COVERAGE = union_all(
    f"""
    SELECT '{source}' AS source_name, year_value, count(*) AS cell_count,
           count(DISTINCT country_norm) AS country_count, {_missing_and_invalid_counts(text_col, number_col)},
           count(*) FILTER ({number_col} > 0) AS positive_cells,
           min({number_col})::DOUBLE AS min_value, max({number_col})::DOUBLE AS max_value
    FROM {relation} GROUP BY year_value
    """
    for source, relation, text_col, number_col in (
        ("gdp_wide", SHEET_CELLS, "gdp_text", "gdp"),
        ("gdp_long", GDP_RECORDS, "gdp_text", "gdp"),
        ("population_records", POPULATION_RECORDS, "population_text", "people"),
    )
)

_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{source}' AS source_name, * FROM {named(source)}"
    for source in RAW_NAME_COLUMNS
)

COUNTRY_NAME_CROSSWALK = f"""
SELECT raw_name, country_norm, {title_case("country_norm")} AS display_name, via_alias,
       count(*) AS row_count
FROM ({_ALL_ROWS}) WHERE raw_name IS NOT NULL GROUP BY raw_name, country_norm, via_alias
"""

COUNTRY_SOURCE_COVERAGE = f"""
SELECT country_norm,
       count(*) FILTER (source_name = 'quality_survey') AS quality_rows,
       count(*) FILTER (source_name = 'gdp_wide') AS gdp_wide_rows,
       count(*) FILTER (source_name = 'gdp_long') AS gdp_long_rows,
       count(*) FILTER (source_name = 'population_records') AS population_rows,
       count(DISTINCT country_code) AS code_count, min(country_code) AS first_code,
       min(country_key) AS stored_key
FROM ({_ALL_ROWS}) LEFT JOIN {STORED_KEYS} USING (country_norm)
WHERE country_norm IS NOT NULL GROUP BY country_norm
"""

PROFILE_QUALITY_VALUES = union_all(f"""
    SELECT '{metric}' AS metric, {_missing_and_invalid_counts(f"{metric}_value", "number")},
           count(*) FILTER (number < 0) AS negative_cells, count(*) FILTER (number = 0) AS zero_cells,
           count(*) FILTER (number > 0) AS positive_cells,
           min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
    FROM (SELECT *, {parse_index_value(f"{metric}_value")} AS number FROM quality_survey)
    """ for metric in METRICS)

PREVIEW_QUALITY_CLEANING = f"""
SELECT row_id, country, quality_of_life_value AS raw_value,
       coalesce({parse_index_value("quality_of_life_value")}, 0)::DOUBLE AS cleaned_value,
       count(*) FILTER (cleaned_value > 0) OVER () AS positive_total
FROM quality_survey ORDER BY row_id LIMIT 15
"""

POPULATION_SERIES_GAPS = f"""
SELECT country_norm, year_value + 1 AS gap_start,
       lead(year_value) OVER (PARTITION BY country_norm ORDER BY year_value) - 1 AS gap_end,
       gap_end - gap_start + 1 AS gap_years
FROM {POPULATION_RECORDS} WHERE country_norm IS NOT NULL AND people > 0
QUALIFY gap_years > 0
"""

AUDIT_COUNTRY_CODES = f"""
SELECT country_norm, country_code, count(*) OVER (PARTITION BY country_norm) AS codes_of_name,
       count(*) OVER (PARTITION BY country_code) AS names_of_code
FROM {named("population_records")} WHERE country_norm IS NOT NULL AND country_code IS NOT NULL
GROUP BY country_norm, country_code QUALIFY codes_of_name > 1 OR names_of_code > 1
"""

_CANDIDATE_TABLE_SQL = {
    "dim_country": BUILD_DIM_COUNTRY,
    "dim_quality_of_life": f"SELECT * EXCLUDE (row_id) FROM ({BUILD_DIM_QUALITY})",
    "fact_country_metrics": BUILD_FACT,
}
_CANDIDATE_CTES = "WITH " + ", ".join(
    f"new_{name} AS ({sql})" for name, sql in _CANDIDATE_TABLE_SQL.items()
)

CHECK_PRIMARY_KEYS = _CANDIDATE_CTES + union_all(f"""
    SELECT '{table}' AS table_name, country_key,
           {"time_key" if table == FACT.name else "NULL::BIGINT"} AS time_key, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM new_{table}) GROUP BY ALL HAVING count(*) > 1
    """ for table in _CANDIDATE_TABLE_SQL)

CHECK_TYPE_FIT = _CANDIDATE_CTES + union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
           count(*) FILTER ({overflow_condition}) AS misfit_rows
    FROM new_{table}
    """
    for table, column, overflow_condition in (
        ("dim_country", "country_name", "length(country_name) > 100"),
        ("dim_country", "country_code", "length(country_code) > 3"),
        *(
            ("dim_quality_of_life", name, f"length({name}) > 20")
            for name in CATEGORY_COLUMNS
        ),
        *(("dim_quality_of_life", name, f"{name} IS NULL") for name in VALUE_COLUMNS),
        *(("fact_country_metrics", name, f"{name} IS NULL") for name in FACT.measures),
    )
)

AUDIT_UNMATCHED_ROWS = (
    f"SELECT *, if(source_name = 'gdp_wide', 6, 1) AS lost_rows FROM ({UNMATCHED_ROWS})"
)

CHECK_FOREIGN_KEYS = union_all(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, {key} AS missing_key,
           count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) GROUP BY ALL
    """
    for child, parent, key in (
        ("dim_quality_of_life", "dim_country", "country_key"),
        ("fact_country_metrics", "dim_country", "country_key"),
        ("fact_country_metrics", "dim_time", "time_key"),
    )
)

CHECK_PER_CAPITA = f"""
SELECT *, ({per_capita("gdp_usd", "population")})::DECIMAL(10, 2) AS expected_per_capita
FROM fact_country_metrics
WHERE (gdp_per_capita IS NULL) <> (expected_per_capita IS NULL)
   OR abs(gdp_per_capita - expected_per_capita) > greatest(abs(expected_per_capita) * 0.01, 0.01)
"""

ZERO_FILL_IMPACT = union_all(
    f"""
    SELECT region, '{measure}' AS measure_name, count(*) AS value_count,
           count(*) FILTER ({measure} = 0) AS zero_count, avg({measure}) AS mean_with_zeros,
           avg({measure}) FILTER ({measure} <> 0) AS mean_without_zeros
    FROM {table} JOIN {COUNTRIES_WITH_REGION} USING (country_key)
    WHERE {measure} IS NOT NULL GROUP BY region
    """
    for table, measures in (
        (FACT.name, FACT.measures),
        ("dim_quality_of_life", VALUE_COLUMNS),
    )
    for measure in measures
)

AUDIT_REGION_LISTS = """
SELECT if(country_key IS NULL, 'unused', 'unlisted') AS finding, country_key,
       coalesce(country.country_name, entry.country_name) AS country_name,
       coalesce(region_name, 'Antarctica') AS region
FROM dim_country AS country
FULL JOIN country_regions AS entry ON lower(country.country_name) = lower(entry.country_name)
WHERE country_key IS NULL OR region_name IS NULL
"""
