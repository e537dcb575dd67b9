"""NumPy routines for the nearest-neighbour search, operating on Arrow batches of bounded size.

This module is serialized to the executors with each task, so it must not import the rest of the library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BITS_PER_AXIS = 16


def _profile_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(batch.num_rows, -1)


def place_on_curves(
    batches: Iterator[pa.RecordBatch], rotations: np.ndarray, shifts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per curve, with the Z-order code of its rotated profile in ``place``."""
    for batch in filter(len, batches):
        profiles = _profile_matrix(batch)
        for curve_id, (rotation, shift) in enumerate(
            zip(rotations, shifts, strict=True)
        ):
            normalized = np.arctan(profiles @ rotation + shift) / np.pi + 0.5
            quantized = (normalized * (2**_BITS_PER_AXIS - 1)).astype(">u2")
            bits = np.unpackbits(quantized.view(np.uint8)).reshape(
                *quantized.shape, _BITS_PER_AXIS
            )
            z_codes = np.packbits(
                bits.transpose(0, 2, 1).reshape(len(quantized), -1), axis=1
            )
            z_codes = np.insert(z_codes, 0, curve_id, axis=1)
            sort_keys = pa.array(
                z_codes.view(f"S{z_codes.shape[1]}").ravel(),
                pa.binary(z_codes.shape[1]),
            )
            curve_ids = pa.array(np.full(len(z_codes), curve_id, dtype=np.int32))
            yield batch.append_column("curve", curve_ids).append_column(
                "place", sort_keys.cast(pa.binary())
            )


def nearest_within_blocks(
    batches: Iterator[pa.RecordBatch], count: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Split Z-ordered rows into blocks and find each row's nearest neighbours within its block."""
    for batch in _coalesce_batches(block_size, batches):
        keys = batch["country_key"].to_numpy()
        profiles = _profile_matrix(batch)
        curve_starts = np.flatnonzero(np.diff(batch["curve"].to_numpy())) + 1
        for curve_rows in np.split(np.arange(len(keys)), curve_starts):
            for block in np.array_split(
                curve_rows, max(len(curve_rows) // block_size, 1)
            ):
                sorted_block = block[np.argsort(keys[block])]
                yield _find_nearest_neighbours(
                    keys[sorted_block],
                    profiles[sorted_block],
                    min(count, len(block) - 1),
                )


def _coalesce_batches(
    min_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate small adjacent batches so that the Arrow batch size does not limit the block size."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) >= 2 * min_rows:
            yield buffer[:-min_rows]
            buffer = buffer[-min_rows:]
    if buffer is not None:
        yield buffer


def _find_nearest_neighbours(
    keys: np.ndarray, profiles: np.ndarray, count: int
) -> pa.RecordBatch:
    """Return the keys and distances of each row's ``count`` nearest neighbours, excluding the row itself."""
    centred = profiles - profiles.mean(axis=0)
    # The cost is half the squared distance, minus a term that is constant for each query row.
    queries = np.column_stack([-centred, np.ones(len(keys))])
    targets = np.column_stack([centred, np.square(centred).sum(axis=1) / 2]).T
    neighbour_indices = np.empty((len(keys), count), dtype=np.int64)
    for row_indices in np.array_split(np.arange(len(keys)), len(keys) // 32 + 1):
        costs = queries[row_indices] @ targets
        local_indices = np.arange(len(row_indices))
        costs[local_indices, row_indices] = np.inf
        for rank in range(count):
            neighbour_indices[row_indices, rank] = nearest = costs.argmin(axis=1)
            costs[local_indices, nearest] = np.inf

    distances = np.sqrt(
        np.square(profiles[neighbour_indices] - profiles[:, None]).sum(axis=2)
    )
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), keys[neighbour_indices].ravel()],
        ["distance", "neighbour_key"],
    )
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * count
    return pa.record_batch(
        {
            "country_key": keys,
            "neighbours": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )
