"""Tests for name matching against brute-force results and known renames of synthetic countries."""

import random
import unicodedata
from decimal import Decimal
from itertools import combinations

import pytest

from countrymart.matching import queries
from countrymart.schemas import RAW_NAME_COLUMNS
from tests.brute_force import (
    canonicalize_name,
    find_connected_components,
    edit_distance,
)
from tests.messy import generate_messy_tables
from tests.support import read_rows, collect_sorted_rows, write_folder


@pytest.fixture(scope="module", params=["ordinary", "messy"])
def data_dir(request, small_data, tmp_path_factory):
    if request.param == "ordinary":
        return small_data
    tables = generate_messy_tables(seed=3)
    misspelled_names = ["Gradn Orvia", "Telvi", "B", "Star Isles", "L" + "o" * 98 + "x"]
    tables["gdp_wide"] += list(enumerate(misspelled_names, start=1000))
    return write_folder(tmp_path_factory.mktemp("messy"), **tables)


def read_aliases(data_dir):
    return {
        row["alias_name"]: row["target_name"]
        for row in read_rows(data_dir, "country_aliases")
    }


def read_canonical_names(data_dir, sources, aliases):
    raw_names = (
        row[RAW_NAME_COLUMNS[source]]
        for source in sources
        for row in read_rows(data_dir, source)
    )
    return {canonicalize_name(raw, aliases) for raw in raw_names} - {None}


def test_name_clusters_match_brute_force(spark, data_dir):
    aliases = read_aliases(data_dir)
    names = read_canonical_names(data_dir, RAW_NAME_COLUMNS, {}) | {
        *aliases,
        *aliases.values(),
    }
    match_keys = {
        name: [
            c
            for c in unicodedata.normalize("NFD", name)
            if c.isalpha() or c.isdecimal()
        ]
        for name in names
    }
    matching_pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if match_keys[a] and match_keys[a] == match_keys[b]
    ]
    clusters = find_connected_components(
        [*zip(names), *aliases.items(), *matching_pairs]
    )
    expected = sorted(
        (name, min(cluster), len(cluster)) for cluster in clusters for name in cluster
    )
    assert (
        collect_sorted_rows(queries.cluster_name_variants(spark, data_dir)) == expected
    )


def test_alias_suggestions_match_brute_force(spark, data_dir):
    aliases = read_aliases(data_dir)
    known_names = read_canonical_names(data_dir, ["population_records"], aliases)
    expected = []
    for name in sorted(
        read_canonical_names(data_dir, ["gdp_wide", "quality_survey"], aliases)
        - known_names
    ):
        candidates = [
            (distance, other)
            for other in known_names
            if (distance := edit_distance(name, other)) <= 2
        ]
        distance, nearest = min(candidates, default=(None, None))
        expected.append((name, nearest, distance, len(candidates)))
    assert expected
    assert collect_sorted_rows(queries.suggest_aliases(spark, data_dir)) == expected


def test_links_renames_by_name_and_series_without_false_positives(spark, tmp_path):
    rng = random.Random(7)
    names = {
        key: "Republic Of " + "".join(rng.choices("bdklmnrstvaeiou", k=10)).title()
        for key in range(200)
    }
    series = {
        key: [rng.uniform(0.9, 1.1) * scale for scale in [10 ** rng.uniform(2, 6)] * 6]
        for key in names
    }

    def perturb_series(key, factor=1):
        return [
            f"{value * factor * rng.uniform(0.98, 1.02):.2f}" for value in series[key]
        ]

    cases = [
        *(
            (names[key][:-3] + "x" + names[key][-2:], perturb_series(key), key)
            for key in range(10)
        ),
        *(
            (names[key].replace("Republic", "Free Republic"), perturb_series(key), key)
            for key in range(10, 20)
        ),
        *(
            (names[key] + "*", [*perturb_series(key)[:4], None, "1e9"], key)
            for key in range(20, 30)
        ),
        *(
            (f"Wholly New {key}", [f"{value:.2f}" for value in series[key]], key)
            for key in range(30, 40)
        ),
        *(
            (names[key] + "o", perturb_series(key, factor=3), None)
            for key in range(40, 50)
        ),
        *((f"Unrelated {key}", perturb_series(key), None) for key in range(50, 60)),
        (names[60] + "z", [], None),
        ("???", perturb_series(61), None),
    ]
    sheet = [(name, *values) for name, values, _ in cases] + [
        (names[99], "1"),
        (None, "1"),
    ]
    data_dir = write_folder(
        tmp_path,
        dim_country=[*names.items(), (999, None)],
        fact_country_metrics=[
            (key, year, round(Decimal(value), 2))
            for key in names
            for year, value in enumerate(series[key], start=2020)
        ],
        gdp_wide=[(row_id, *row) for row_id, row in enumerate(sheet)],
    )
    links = collect_sorted_rows(
        queries.link_renamed_countries(spark, data_dir), "country_norm", "country_key"
    )
    assert links == sorted((name.lower(), key) for name, _, key in cases)


@pytest.mark.parametrize("crowd", [0, 3000])
def test_links_renames_when_many_countries_share_tokens_and_values(
    spark, tmp_path, crowd
):
    rng = random.Random(8)
    tokens = ["".join(rng.choices("bdklmnrstvaeiou", k=9)).title() for _ in range(30)]
    series = [
        [round(rng.uniform(0.9, 1.1) * 10 ** (2 + key % 4), 2) for _ in range(6)]
        for key in range(30)
    ]
    names = list(tokens)
    for i in range(crowd):
        names.append(
            f"{rng.choice(['North', 'Republic Of', 'Isle Of'])} {tokens[i % 30]} {i}"
        )
        series.append([round(rng.uniform(1e7, 1e9), 2) for _ in range(6)])
        series[-1][i // 30 % 6] = series[i % 30][i // 30 % 6]
    renamed = [
        (f"Republic Of {tokens[key]}", [value * 1.01 for value in series[key]])
        for key in range(15)
    ]
    renamed += [(f"Wholly New {key}", series[key]) for key in range(15, 30)]
    data_dir = write_folder(
        tmp_path,
        dim_country=list(enumerate(names)),
        fact_country_metrics=[
            (key, year, round(Decimal(value), 2))
            for key, values in enumerate(series)
            for year, value in enumerate(values, start=2020)
        ],
        gdp_wide=[
            (key, name, *(f"{value:.2f}" for value in values))
            for key, (name, values) in enumerate(renamed)
        ],
    )
    links = collect_sorted_rows(
        queries.link_renamed_countries(spark, data_dir), "country_norm", "country_key"
    )
    assert links == sorted((name.lower(), key) for key, (name, _) in enumerate(renamed))
