"""Match name variants that refer to the same country."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from countrymart.functions.text import (
    decompose_unicode,
    keep_alphanumeric,
    normalize_name,
)
from countrymart.operators.countries import count_spellings, resolve_spellings
from countrymart.operators.graphs import connected_components, follow_links
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import members
from countrymart.operators.similarity import edit_distance_join
from countrymart.sources.scratch import materialize


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve aliases transitively to their ``final_name``, flagging those that run into a cycle as ``in_loop``."""
    paths = follow_links(
        aliases.select("alias_name", "target_name").toDF("source", "target")
    )
    is_resolved = col("ended")
    return paths.select(
        col("source").alias("alias_name"),
        when(is_resolved, col("target")).alias("final_name"),
        when(is_resolved, col("hops")).cast("int").alias("hop_count"),
        (~is_resolved).alias("in_loop"),
    )


def cluster_name_variants(
    sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Cluster names that are connected by aliases or differ only in accents, spaces and punctuation.

    Return each normalized name in the sources and aliases with its cluster's minimum name and size.
    """
    alias_edges = aliases.select(
        normalize_name("alias_name").alias("name"),
        normalize_name("target_name").alias("other"),
    )
    spellings = count_spellings(sources, by=()).select(
        normalize_name("raw_name").alias("name")
    )
    names = members(
        spellings.union(alias_edges.select(explode(array("name", "other")))), "name"
    )
    match_key = nullif(keep_alphanumeric(decompose_unicode("name")), lit(""))
    names = materialize(names.withColumn("skeleton", match_key), "names")

    # Link names that share a match key to their minimum name, which connects them without generating all pairs.
    min_names = names.groupBy("skeleton").agg(F.min("name").alias("other"))
    variant_edges = lookup(names, min_names, ["skeleton"], "inner").select(
        "name", "other"
    )
    roots = connected_components(alias_edges.union(variant_edges)).withColumnRenamed(
        "node", "name"
    )

    sizes = roots.groupBy(col("root").alias("cluster_name")).agg(
        count("*").alias("others")
    )
    clustered = names.join(roots, "name", "left").select(
        col("name").alias("variant_name"),
        coalesce("root", "name").alias("cluster_name"),
    )
    return lookup(clustered, sizes, ["cluster_name"]).select(
        *clustered.columns, (zeroifnull("others") + 1).alias("cluster_size")
    )


def suggest_aliases(
    sources: Mapping[str, DataFrame],
    aliases: DataFrame,
    reference_source: str = "population_records",
) -> DataFrame:
    """Suggest the closest name in ``reference_source`` for each canonical name missing from it.

    ``candidate_count`` is the number of names within edit distance 2; ties go to the name that sorts first.
    """
    names = materialize(
        resolve_spellings(count_spellings(sources), aliases)
        .filter(col("country_norm").isNotNull())
        .groupBy("country_norm")
        .agg(bool_or(col("source_name") == reference_source).alias("is_known")),
        "names",
    )
    unmatched_names = names.filter(~col("is_known")).select("country_norm")
    reference_names = names.filter("is_known").select(
        col("country_norm").alias("suggested_name")
    )
    candidates = edit_distance_join(
        unmatched_names, reference_names, "country_norm", "suggested_name"
    )
    best_matches = candidates.groupBy("country_norm").agg(
        F.min(struct("edit_distance", "suggested_name")).alias("nearest"),
        count("*").alias("candidates"),
    )
    return unmatched_names.join(best_matches, "country_norm", "left").select(
        "country_norm",
        "nearest.suggested_name",
        "nearest.edit_distance",
        zeroifnull("candidates").alias("candidate_count"),
    )
