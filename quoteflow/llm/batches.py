"""Whole texts from Arrow batches as flat byte buffers, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_pieces(batch: pa.RecordBatch | pa.Table, column: str = "text",
                limit: int = 1 << 22) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, data, offsets): row rows.start+i holds data[offsets[i]:offsets[i+1]], as UTF-8.

    A piece has about `limit` bytes, or one longer text.  A null text is empty.
    """
    texts = batch.column(column)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = texts.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")
    if not len(texts):
        return
    _, places, values = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield slice(first, last), data[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        first = last


def concat_batches(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> pa.RecordBatch:
    """One batch from many; an empty one from none."""
    found = list(batches)
    return pa.concat_batches(found) if found else pa.RecordBatch.from_pylist([], schema=schema)
