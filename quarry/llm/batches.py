"""Arrow batches cut by the size of their texts, which bounds the memory of a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
BYTES = 4 << 20


def by_text_size(batches: Iterator[pa.RecordBatch], text_col: str = "text", size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts take at most ``size`` bytes together, or one text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end
