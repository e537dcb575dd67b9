"""Merge the sorted capture runs of many archives into one index ordered by URL key and timestamp.

Range partitioning splits every run at the same sampled boundaries. Each task merges the runs in its partition
with a loser tree (Knuth, "The Art of Computer Programming", section 5.4.1). The boundaries use the full sort
key, so the captures of a hot URL are spread across several tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    left,
    lit,
    max_by,
    regexp_replace,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from countrymart.functions.arrays import array_literal
from countrymart.sources.scratch import materialize, materialize_with_metrics

CAPTURE_ORDER = ("url_key", "timestamp", "record_id", "archive", "offset")

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?(?P<host>[^/?#]*?)(?::(?:80|443))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)


def url_key(url: str) -> str:
    """Canonicalize a URL to the SURT form used by capture indexes, such as ``org,example)/a?x=1&y=2``.

    Ignores case, scheme, user info, ``www.``, ports 80 and 443, query parameter order and the fragment.
    """
    host, path, query = _URL_PATTERN.fullmatch(url.lower()).groups()
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}){path or '/'}{sorted_query}"


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs, with one comparison per tree level for each item. Ties are broken by run index.

    Each internal node stores the loser of its comparison, so a new item only updates its own path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, None, run_index),
        )

    if not num_runs:
        return
    winners = [None] * num_runs + [
        read_next(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = read_next(run_index)
        node = num_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def merge_index(captures: DataFrame, captures_per_task: int = 100_000) -> DataFrame:
    """Merge the output of :func:`~countrymart.llm.warc.read_captures` into one index by URL key and timestamp.

    Adds ``position``, a contiguous zero-based global index, and ``capture_no``, a one-based row number within each
    ``url_key``. Timestamp ties are broken by record ID, and duplicate records are ordered by archive and offset.
    """
    runs, (row_count,) = materialize_with_metrics(captures, "capture_runs", count("*"))
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    partitioned = runs.repartitionByRange(
        max(math.ceil(row_count / captures_per_task), parallelism), *CAPTURE_ORDER
    )
    partitioned = partitioned.sortWithinPartitions("archive", "run_place").withColumn(
        "range", spark_partition_id()
    )
    schema = f"{partitioned.schema.toDDL()}, position bigint, capture_no bigint"
    merged = materialize(partitioned.mapInArrow(_merge_range, schema), "capture_index")

    partition_stats = merged.groupBy("range").agg(
        count("*"), F.min("url_key"), F.max("url_key"), max_by("capture_no", "position")
    )
    offsets_by_partition = {}
    position = 0
    prev_key = None
    prev_capture_no = 0
    for partition_id, size, first_key, last_key, last_capture_no in sorted(
        partition_stats.collect()
    ):
        capture_offset = prev_capture_no if first_key == prev_key else 0
        offsets_by_partition[partition_id] = [position, capture_offset]
        position, prev_key = position + size, last_key
        prev_capture_no = last_capture_no + (
            capture_offset if last_key == first_key else 0
        )
    offset_table = [
        offsets_by_partition.get(i)
        for i in range(max(offsets_by_partition, default=0) + 1)
    ]
    offsets = get(array_literal(offset_table, "array<array<bigint>>"), "range")
    is_first_key_in_partition = col("capture_no") == col("position") + 1
    return merged.withColumns(
        {
            "position": offsets[0] + col("position"),
            "capture_no": when(is_first_key_in_partition, offsets[1]).otherwise(0)
            + col("capture_no"),
        }
    ).drop("range", "run_place")


def write_index(
    index: DataFrame, output_dir: str, lines_per_file: int = 1_000_000
) -> None:
    """Write the result of :func:`merge_index` to a new ``output_dir`` as CDXJ, the text format of replay tools.

    Each line has a URL key, a 14-digit timestamp, and JSON with the record's location. Reading the files in
    filename order yields the lines in index order, so the captures of a URL can be found by binary search.
    """
    json_keys = {
        "payload_digest": "digest",
        "record_type": "type",
        "archive": "filename",
    }
    metadata = struct(
        "url",
        *(col(name).alias(key) for name, key in json_keys.items()),
        "offset",
        "length",
    )
    timestamp = left(regexp_replace("timestamp", r"\D", ""), lit(14))
    lines = index.orderBy("position").select(
        concat_ws(" ", "url_key", timestamp, to_json(metadata))
    )
    lines.write.option("maxRecordsPerFile", lines_per_file).text(output_dir)


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    sort_keys = zip(
        *(table[name].to_pylist() for name in CAPTURE_ORDER), range(len(table))
    )
    runs = [
        list(run)
        for _, run in groupby(sort_keys, itemgetter(CAPTURE_ORDER.index("archive")))
    ]
    row_indices, capture_numbers = [], []
    for _, url_captures in groupby(loser_tree_merge(runs), itemgetter(0)):
        for capture_no, sort_key in enumerate(url_captures, start=1):
            row_indices.append(sort_key[-1])
            capture_numbers.append(capture_no)
    sorted_table = table.take(row_indices).append_column(
        "position", pa.array(np.arange(len(row_indices)))
    )
    yield from sorted_table.append_column(
        "capture_no", pa.array(capture_numbers, pa.int64())
    ).to_batches()
