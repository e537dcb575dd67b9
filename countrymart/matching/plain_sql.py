"""DuckDB SQL equivalent of alias resolution, run against the tables in a data folder."""

RESOLVE_ALIAS_CHAINS = """
WITH RECURSIVE walk AS (
    SELECT alias_name AS start, target_name AS reached, [alias_name] AS passed FROM country_aliases
    UNION ALL
    SELECT start, target_name, list_append(passed, reached)
    FROM walk JOIN country_aliases ON alias_name = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT alias_name, reached AS final_name, len(passed)::INT AS hop_count, reached IS NULL AS in_loop
FROM country_aliases
LEFT JOIN (FROM walk ANTI JOIN country_aliases ON alias_name = reached) ON start = alias_name
"""
