"""Packing documents into fixed-size training windows by the sum-of-squares rule.

Each piece goes to the fill level for which the sum of the squared numbers of partly filled windows
per level grows least. That keeps windows of many different levels open, so that most later pieces
find one they fill exactly. The level array holds these numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.batches import slices, table
from starloom.llm.bpe import codec, read_specification


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(ids=self.ids[4 * at :], start=self.start + at)


class Windows:
    """Partly filled windows by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """The level to place a piece of ``length`` at; 0 opens a window."""
        n = self.levels[: self.size - length + 1]
        after = 2 * self.levels[length:] + 1
        after[-1] = 0  # a full window is no longer counted
        change = after - np.where(n > 0, 2 * n - 1, -4 * self.levels.sum() - 4)
        change[0] = after[0]
        return int(np.argmin(change))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; gives the windows that are complete."""
        level = self.best_level(piece.length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        filled = level + piece.length
        if filled == self.size:
            yield window
            return
        self.levels[filled] += 1
        self.open[filled].append(window)

    def close(self) -> Iterator[list[Piece]]:
        """Refill what is open from end to end, cutting pieces where a window is full.

        The rest, less than one window, goes to windows whose lengths are powers of two.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window][::-1]
        self.open.clear()
        self.levels[:] = 0
        left = sum(p.length for p in pieces)
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                window.append(piece)
                room -= piece.length
            yield window


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every whole text, encoded and followed by ``end_id``, into windows of ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens
    before it in that window). Each task packs its own documents and leaves no window partly filled:
    what remains at its end is cut into windows whose lengths are powers of two, which need no padding.
    A null or empty text is just the end token. Repeated rows are packed as often as they occur, null
    ``doc_id`` values are kept, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer))
    end = end_id.to_bytes(4, "little")

    def complete(batches) -> Iterator[list[Piece]]:
        windows = Windows(size)
        for batch in slices(batches):
            tokens, bounds = codec(shared.value).encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = tokens[bounds[row] : bounds[row + 1]].astype("<u4").tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = Piece(doc_id, start, ids[4 * start : 4 * (start + size)], total)
                    yield from [[piece]] if piece.length == size else windows.add(piece)
        yield from windows.close()

    def run(batches):
        first = TaskContext.get().partitionId() << 33
        rows = []
        for number, window in enumerate(complete(batches), first):
            offset = 0
            for p in window:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, number, offset))
                offset += p.length
            if len(rows) >= 4096:
                yield table(**dict(zip(names, map(list, zip(*rows)))))
                rows = []
        if rows:
            yield table(**dict(zip(names, map(list, zip(*rows)))))

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, schema)
