"""Cleaning rules and lookups implemented in DuckDB SQL.

Each package's ``plain_sql`` module is a reference implementation of its queries. It favors simple SQL
over scalability and shares no logic with the Spark code. The tests compare the two.
"""

from countrymart.schemas import RAW_NAME_COLUMNS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_name(name: str) -> str:
    return f"nullif(lower({strip_whitespace(name)}), '')"


def title_case(name: str) -> str:
    tokens = rf"regexp_extract_all({name}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || run[2:] FOR run IN {tokens}], '')"


def number(text: str) -> str:
    """Parse text as a decimal with scale 9, which is exact for typical source values."""
    stripped = strip_whitespace(text)
    return f"try_cast(CASE WHEN regexp_full_match({stripped}, '{_NUMBER_PATTERN}') THEN {stripped} END AS DECIMAL(27, 9))"


def year(text: str) -> str:
    value = number(text)
    return f"CASE WHEN {value} BETWEEN 1 AND 9999 AND {value} % 1 = 0 THEN try_cast({value} AS INT) END"


def parse_index_value(column: str) -> str:
    if column == "quality_of_life_value":
        return number(
            f"if(contains({column}, ':'), translate({column}, ':''', ''), {column})"
        )
    return number(f"replace({column}, ',', '')")


def category_rank(category: str) -> str:
    return f"""CASE WHEN {category} ILIKE '%very high%' THEN 1
                    WHEN {category} ILIKE '%high%' THEN 2
                    WHEN {category} ILIKE '%moderate%' THEN 3
                    WHEN {category} ILIKE '%very low%' THEN 5
                    WHEN {category} ILIKE '%low%' AND {category} NOT ILIKE '%very%' THEN 4
                    ELSE 6 END"""


def decimal_divide(
    dividend: str, divisor: str, precision: int, scale: int, times: int = 1
) -> str:
    """Divide and round half away from zero. Uses integer arithmetic because DuckDB divides in floating point."""
    a, b = (
        f"(({operand})::DECIMAL(38, 9) * 1000000000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    unscaled = (
        f"(2 * abs({a}) * {times * 10**scale} + abs({b})) // nullif(2 * abs({b}), 0)"
    )
    signed = f"try_cast(sign({a}) * sign({b}) * ({unscaled}) AS DECIMAL(32, 0))"
    return (
        f"try_cast({signed} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"
    )


def mean(column: str, precision: int) -> str:
    return decimal_divide(f"sum({column})", f"count({column})", precision, 6)


def per_capita(gdp: str, population: str) -> str:
    return f"if({population} > 0, {decimal_divide(gdp, population, 10, 2, times=1_000_000)}, 0)"


def fact_measures(gdp: str, population: str) -> str:
    gdp = f"coalesce({gdp}, 0)"
    population = f"coalesce({population}, 0)"
    return f"""try_cast(round({gdp}, 2) AS DECIMAL(15, 2)) AS gdp_usd,
               round({population})::BIGINT AS population,
               {per_capita(gdp, population)} AS gdp_per_capita"""


def latest(key: str, row_id: str = "record_id") -> str:
    order_by = f"ORDER BY published_at DESC, {row_id} DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {key} {order_by}) = 1"


def named(source: str) -> str:
    """Return a subquery that adds ``country_norm``, ``via_alias`` and ``raw_name`` to a raw source table."""
    name_column = RAW_NAME_COLUMNS[source]
    return f"""(
        SELECT {source}.*, {name_column} AS raw_name, alias_name IS NOT NULL AS via_alias,
               coalesce(target_name, {normalize_name(name_column)}) AS country_norm
        FROM {source} LEFT JOIN country_aliases ON alias_name = {normalize_name(name_column)}
    )"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


STORED_KEYS = """(
    SELECT lower(country_name) AS country_norm, min(country_key) AS country_key
    FROM dim_country GROUP BY ALL
)"""

LISTED_REGIONS = """(
    SELECT lower(country_name) AS listed_name, min(region_name) AS region_name
    FROM country_regions GROUP BY ALL
)"""

COUNTRIES_WITH_REGION = f"""(
    SELECT dim_country.*, coalesce(region_name, 'Antarctica') AS region
    FROM dim_country LEFT JOIN {LISTED_REGIONS} ON listed_name = lower(country_name)
)"""

LATEST_USABLE_YEAR = """(
    SELECT * FROM fact_country_metrics
    QUALIFY time_key = max(time_key) FILTER (gdp_usd > 0 AND population > 0) OVER ()
)"""

SHEET_CELLS = f"""(
    SELECT row_id, country, country_norm, header[2:]::INT AS year_value, gdp_text,
           {number("gdp_text")} AS gdp
    FROM {named("gdp_wide")} UNPIVOT INCLUDE NULLS (gdp_text FOR header IN (COLUMNS('^y[0-9]+$')))
)"""

GDP_RECORDS = f"""(
    SELECT *, {year("year_text")} AS year_value, {number("gdp_text")} AS gdp
    FROM {named("gdp_long")}
)"""

POPULATION_RECORDS = f"""(
    SELECT *, {year("year_text")} AS year_value, {number("population_text")} AS people
    FROM {named("population_records")}
)"""
