"""Arrow batches of a size that tasks can hold, whatever the length of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of ``column`` take at most ``most_bytes`` in each, or are one row."""
    for batch in batches:
        sizes = np.cumsum([0, *(x or 0 for x in pc.binary_length(batch.column(column)).to_pylist())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most_bytes, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
