"""Arrow batches of texts inside tasks: cut to an even size, and split into terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def stretches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Neighbouring rows with about ``most`` bytes of column ``text`` together; a longer text stands alone."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, before = 0, 0
        while start < len(ends):
            stop = int(np.searchsorted(ends, before + most - size, "right"))
            if stop == start and not held:
                stop += 1
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start, before = stop, int(ends[stop - 1])
            if start < len(ends) or size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def split_terms(text: pa.Array, between: str) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, and the row that each stands in; ``between`` matches what separates terms.

    A null text has no terms.
    """
    parts = pc.split_pattern_regex(pc.fill_null(text.cast(pa.large_string()), ""), pattern=between)
    row = np.repeat(np.arange(len(parts), dtype=np.int32), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    terms = parts.flatten()
    real = pc.not_equal(terms, "")
    return terms.filter(real), row[real.to_numpy(zero_copy_only=False)]


def lists_of(values: np.ndarray | pa.Array, ends: np.ndarray | list[int], kind: pa.DataType) -> pa.Array:
    """One list for each of ``ends``, which holds the values from the end before up to its own."""
    return pa.ListArray.from_arrays(pa.array(np.append([0], ends), pa.int32()), pa.array(values, kind))
