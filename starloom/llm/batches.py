"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, which bounds a task's memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], starts[i] + 1, ...``, ``lengths[i]`` of them, for every i in turn."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words between ASCII white space, A-Z in lower case.

    Returns ``bounds`` (text i holds the words ``bounds[i]:bounds[i + 1]``), the words as codes,
    and the distinct words that the codes index.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(column.fill_null("")))
    coded = split.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    if "" in distinct:  # left by white space at the ends of a text
        real = codes != distinct.index("")
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return bounds, codes, distinct


def byte_table(kept: str) -> np.ndarray:
    """By byte: what it becomes in ``coded_words``, with the ASCII characters in ``kept`` as parts of words."""
    return np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).lower() in kept else 32 for b in range(256)], np.uint8)


def coded_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words as ``words`` returns them, but of the characters in a ``byte_table``, and the distinct ones as an array."""
    column = column.fill_null("")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.int32), pa.array([], pa.string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(column), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data])))
    coded = split.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    bounds = split.offsets.to_numpy().astype(np.int64)
    empty = distinct.index("").as_py()
    if empty >= 0:  # left by the ends of a text
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return bounds, codes, distinct


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and these as rows of a matrix in double precision.

    Null vectors and those with a null or non-finite component are left out. Shorter vectors are
    filled up with zeros, which changes neither products nor lengths.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = flat
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(axis=1)
    return np.flatnonzero(usable), matrix[usable]


def table(**columns: pa.Array | np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)
