"""Byte-level BPE encoding and decoding, cut at forced boundaries.

Two bytes that stand side by side in no token of the vocabulary always end up in different tokens,
so a text can be cut between them, the fragments encoded on their own and their ids concatenated.
In practice every word becomes a fragment, and each distinct fragment of a batch is encoded once.

Of these cuts, those before white space and those between an ASCII letter or digit and punctuation
are used. The pre-tokenizer splits there as well, whatever the text around it.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.batches import ranges, slices, table

#: How byte-level tokenizers split a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files, as character to byte."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in b" \xa0\xad"]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _codes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


class Codec:
    """Encodes and decodes batches of texts as the tokenizer of ``specification`` does.

    Special tokens keep their own ids when they occur in a text.
    """

    def __init__(self, specification: str):
        self.library = Tokenizer.from_str(specification)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(specification)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte = _alphabet()
        ranks = {bytes(byte[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("fragments", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)

        tokens = [t for t, _ in sorted((ranks | {t.encode(): i for t, i in special.items()}).items(), key=lambda x: x[1])]
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

        self.fragment_ids = lru_cache(maxsize=50_000)(self._ids)  # frequent words come in every batch
        spaces, word = _codes(" \t\n\r\v\f"), _codes(string.ascii_letters + string.digits)
        self.cuts = np.zeros((256, 256), bool)  # by the bytes before and after
        self.cuts[:, spaces] = True
        self.cuts[np.ix_(spaces, spaces)] = False
        self.cuts[np.ix_(word, _codes(string.punctuation))] = True
        inside = np.setdiff1d(np.arange(len(self.bytes) - 1), self.starts[1:] - 1)
        self.cuts[self.bytes[inside], self.bytes[inside + 1]] = False

    def _ids(self, fragment: str) -> list[int]:
        # Both libraries agree on Latin letters; they may know different versions of the other scripts.
        if fragment.isascii() or max(fragment) < "ɐ":
            return self.fast.encode(fragment, allowed_special="all")
        return self.library.encode(fragment, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text in them; null counts as empty."""
        texts = pa.concat_arrays([texts.fill_null("")])  # offsets from 0
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
        text = np.frombuffer(data, np.uint8)[: bounds[-1]] if bounds[-1] else np.zeros(0, np.uint8)
        first = np.zeros(len(text) + 1, bool)  # of a fragment; the end of the last text as well
        first[1:-1] = self.cuts[text[:-1], text[1:]]
        first[bounds] = True
        starts = np.flatnonzero(first).astype(np.int32)
        fragments = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
        coded = fragments.dictionary_encode()
        own = list(map(self.fragment_ids, coded.dictionary.to_pylist()))
        codes = coded.indices.to_numpy()
        size = np.fromiter(map(len, own), np.int64, len(own))
        ids = np.fromiter((i for f in own for i in f), np.uint32, size.sum())
        lengths = size[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids[ranges((np.cumsum(size) - size)[codes], lengths)], before[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        text = self.bytes[ranges(self.starts[ids], lengths)]
        column = binary(text, np.concatenate([[0], np.cumsum(lengths)])[bounds])
        try:
            return column.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in column.to_pylist()])


def binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


@lru_cache(maxsize=2)
def codec(specification: str) -> Codec:
    """One codec for each worker process."""
    return Codec(specification)


def read_specification(path: str) -> str:
    """The tokenizer file, read once where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every whole text.

    A null or empty text has no ids. Other columns of ``docs`` are ignored; repeated rows and null
    ``doc_id`` values are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer))

    def run(batches):
        for batch in slices(batches, 3_000_000):
            ids, bounds = codec(shared.value).encode(batch["text"])
            yield table(doc_id=batch["doc_id"], ids=binary(ids.astype("<u4"), bounds))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_specification(tokenizer))

    def run(batches):
        for batch in slices(batches, 2_000_000):  # each byte of text takes some 30 while it is put together
            rows = batch["ids"].fill_null(b"").to_pylist()
            bounds = np.cumsum([0, *(len(ids) // 4 for ids in rows)])
            texts = codec(shared.value).decode(np.frombuffer(b"".join(rows), "<u4"), bounds)
            yield table(doc_id=batch["doc_id"], ids=batch["ids"], text=texts)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
