"""Allow or block URLs by host and path, using the longest matching rule.

Rules are stored in a trie keyed by host labels from right to left, then by path segments. The trie is
broadcast, so matching needs no shuffle and is unaffected by host skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    split,
    startswith,
    struct,
    transform,
    translate,
)

from countrymart.functions.arrays import let
from countrymart.operators.joins import salted_join
from countrymart.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    most_trie_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's, even mid-segment. The longest rule by character count wins; ties go to ``block``
    over ``allow``, then to the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    continues up to ``?`` or ``#``. Both are empty for a URL that is null or lacks ``://``.

    If the total rule text exceeds ``most_trie_bytes``, matching uses a join instead of a broadcast trie.
    """
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    size_metric = F.sum(octet_length(concat("host", "path", "verdict")))
    stored, (rule_bytes,) = materialize_with_metrics(
        valid_rules, "url_rules", size_metric
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    matched = (
        _match_rules_by_trie
        if (rule_bytes or 0) <= most_trie_bytes
        else _match_rules_by_join
    )(urls, stored)
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", "match.rule", verdict)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> tuple[dict, dict]:
    """Build a trie of (children, terminals) nodes, where terminals are the rules ending in the next path segment.

    Children are keyed by a host label, or by a full path segment plus its slash, which no label contains.
    Terminals are indexed by prefix length and then by prefix, and their entries sort by precedence.
    """
    root = ({}, {})
    for host, path, verdict in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = node[0].setdefault(key, ({}, {}))
        terminals = node[1].setdefault(len(last_segment), {})
        entry = (len(host + path), verdict, len(host), host + path)
        terminals[last_segment] = max(entry, terminals.get(last_segment, entry))
    return root


def _find_matching_rules(
    trie: tuple[dict, dict], host: str, path: str
) -> Iterator[tuple]:
    segments, domain_node = path.split("/"), trie
    for label in reversed(host.split(".")):
        if (domain_node := domain_node[0].get(label)) is None:
            return
        node = domain_node
        for segment in segments:
            yield from (
                terminals[segment[:size]]
                for size, terminals in node[1].items()
                if segment[:size] in terminals
            )
            if (node := node[0].get(f"{segment}/")) is None:
                break


def _match_rules_by_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    trie = urls.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))

    @arrow_udf("verdict string, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(_find_matching_rules(trie.value, *pair), default=(None,) * 4)
            for pair in pairs
        ]
        match_type = pa.struct({"verdict": pa.string(), "rule": pa.string()})
        return pa.array(
            [(verdict, rule) for _, verdict, _, rule in best_matches], match_type
        )

    return urls.withColumn("match", longest_match("host", "path"))


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Run the trie lookup as a join, exploding each distinct URL into (domain suffix, path prefix) join keys."""

    def domain_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, F.size(labels)), ".")
        )

    def path_prefixes(segments: Column) -> Column:
        return transform(
            segments,
            lambda _, i: array_join(array_append(F.slice(segments, 1, i), ""), "/"),
        )

    rule = concat("host", "path")
    match = struct(
        length(rule).alias("size"),
        "verdict",
        length("host").alias("depth"),
        rule.alias("rule"),
    )
    keyed_rules = rules.distinct().select(
        col("host").alias("domain"),
        regexp_extract("path", r"(?s)^(.*/)?", 0).alias("folder"),
        col("path").alias("prefix"),
        match.alias("match"),
    )
    keyed_urls = (
        materialize(urls.select("host", "path").distinct(), "distinct_urls")
        .withColumn("domain", explode(let(split("host", r"\."), domain_suffixes)))
        .withColumn("folder", explode(let(split("path", "/"), path_prefixes)))
    )
    matches = salted_join(
        keyed_urls, keyed_rules, ["domain", "folder"], "inner"
    ).filter(startswith("path", "prefix"))
    best_matches = matches.groupBy("host", "path").agg(F.max("match").alias("match"))
    return salted_join(urls, best_matches, ["host", "path"], "left")
