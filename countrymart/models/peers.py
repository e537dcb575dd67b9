"""Approximate nearest-neighbour search over country quality profiles, without an all-pairs comparison.

Countries are sorted along several randomly rotated space-filling curves, which tend to keep similar
profiles close together. Each sorted run is split into blocks of bounded size, each block is searched
exactly, and the best neighbours from all curves are merged. The work per country is constant, and
range partitioning avoids skew even when many profiles are identical.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
)

from countrymart.functions.numbers import all_positive
from countrymart.models import neighbourhoods
from countrymart.models.moments import Scaler
from countrymart.schemas import VALUE_COLUMNS

# Pickle the module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(neighbourhoods)

_MAX_ROWS_PER_TASK = 1_000_000
_MIN_BLOCKS_PER_TASK = 4


def similar_countries(
    quality: DataFrame,
    count: int = 5,
    num_curves: int = 12,
    block_size: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each country that has all nine indices.

    Distances are exact and use the standardized indices. Neighbour selection is approximate; increase
    ``num_curves`` or ``block_size`` to improve recall.
    """
    countries = quality.filter(all_positive(*VALUE_COLUMNS))
    scaler = Scaler.fit(countries, VALUE_COLUMNS)
    profiles = countries.select(
        "country_key", array(*scaler.profile()).alias("profile")
    )

    rng = np.random.default_rng(seed)
    num_features = len(VALUE_COLUMNS)
    add_sort_keys = partial(
        neighbourhoods.place_on_curves,
        rotations=np.linalg.qr(
            rng.normal(size=(num_curves, num_features, num_features))
        ).Q,
        shifts=rng.normal(size=(num_curves, num_features)),
    )
    search_blocks = partial(
        neighbourhoods.nearest_within_blocks, count=count, block_size=block_size
    )
    num_partitions = _task_count(quality, scaler.count * num_curves, block_size)
    candidates = (
        profiles.mapInArrow(
            add_sort_keys,
            "country_key bigint, profile array<double>, curve int, place binary",
        )
        .repartitionByRange(num_partitions, "place", "country_key")
        .sortWithinPartitions("place", "country_key")
        .drop("place")
        .mapInArrow(
            search_blocks,
            "country_key bigint, neighbours array<struct<distance: double, neighbour_key: bigint>>",
        )
    )
    merged = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return (
        candidates.groupBy("country_key")
        .agg(F.slice(merged, 1, count).alias("nearest"))
        .select("country_key", posexplode("nearest").alias("index", "neighbour"))
        .select(
            "country_key",
            (col("index") + 1).alias("neighbour_rank"),
            "neighbour.neighbour_key",
            "neighbour.distance",
        )
    )


def _task_count(quality: DataFrame, row_count: int, block_size: int) -> int:
    """Choose enough tasks to use all cores and limit partition size, capped so that blocks stay full."""
    cores = quality.sparkSession.sparkContext.defaultParallelism
    target_tasks = max(cores, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    return max(min(target_tasks, row_count // (block_size * _MIN_BLOCKS_PER_TASK)), 1)
