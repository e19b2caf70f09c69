"""Finding, and taking out, passages of training texts that occur in benchmarks.

Training texts are split into shards, and an FM-index of each shard's words is written to the shared folder. Every
phrase of the benchmark is searched for in every index, so the cost of a phrase doesn't depend on the texts'
length. The places found are merged to spans of words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import byte_table, coded_words, ranges, slices, table
from starloom.llm.lines import LAST_ID
from starloom.llm.phrase_index import PhraseIndex, build
from starloom.session import materialize_table

#: Words consist of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = byte_table(string.ascii_lowercase + string.digits)
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
#: Bytes of text in a shard, which bound the memory that building its index takes.
SHARD = 4_000_000
#: Characters of benchmark texts that are searched for at a time.
BLOCK = 4_000_000

INDEX = "doc binary, version binary, bounds binary, vocabulary array<string>, levels binary, first binary, sampled binary, positions binary"
FOUND = "doc bigint, version bigint, n_words bigint, spans array<struct<start: int, end: int>>, items array<string>"


class Phrases(NamedTuple):
    """Windows of the words of some benchmark items."""

    items: np.ndarray  # by item: its id as a string
    vocabulary: pa.Array
    words: np.ndarray  # of all items in turn, indexing the vocabulary
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray  # by window: its item


def phrases(ids: list[str], texts: list[str | None], window: int) -> Phrases:
    """All windows of ``window`` consecutive words; an item with fewer words, but not none, is one window."""
    bounds, words, vocabulary = coded_words(pa.array(texts, pa.string()), WORD_BYTES)
    size = np.diff(bounds)
    count = np.where(size > window, size - window + 1, (size > 0).astype(int))
    return Phrases(np.array(ids, object), vocabulary, words, ranges(bounds[:-1], count), np.minimum(np.repeat(size, count), window), np.repeat(np.arange(len(ids)), count))


def phrase_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The phrases of all items, of about ``BLOCK`` characters of text at a time, and at least one block."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        ids.append(row.id or "")
        texts.append(row.text)
        size += len(row.text or "")
        if size > BLOCK:
            yield phrases(ids, texts, window)
            ids, texts, size = [], [], 0
    yield phrases(ids, texts, window)


def index_texts(docs: DataFrame) -> DataFrame:
    """One row for each shard of ``doc``, ``version`` and ``text``, written to the shared folder."""

    def shards(batches):
        for batch in slices(batches, SHARD):
            bounds, codes, vocabulary = coded_words(batch["text"], WORD_BYTES)
            parts = {name: [part] for name, part in build(bounds, codes, len(vocabulary)).items()}
            ids = {name: [batch[name].to_numpy().tobytes()] for name in ("doc", "version")}
            yield table(**ids, bounds=[bounds.tobytes()], vocabulary=pa.ListArray.from_arrays(pa.array([0, len(vocabulary)], pa.int32()), vocabulary), **parts)

    return materialize_table(docs.mapInArrow(shards, INDEX), "phrase-index")


def _search(shard: dict, vocabulary: pa.Array, wanted: Phrases) -> pa.RecordBatch:
    """What ``FOUND`` says about every text of a shard."""
    bounds = np.frombuffer(shard["bounds"], np.int64)
    texts = len(bounds) - 1
    begins = bounds + np.arange(texts + 1)  # in the index, every text has an end after its words
    index = PhraseIndex(*(shard[part] for part in ("levels", "first", "sampled", "positions")), size=int(begins[-1]))
    codes = pc.index_in(wanted.vocabulary, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    low, high = index.find(codes[wanted.words], wanted.starts, wanted.lengths)

    # Windows with the same words have the same rows, which are located once.
    hit = np.flatnonzero(low < high)
    runs, run = np.unique(np.stack([low[hit], high[hit], wanted.lengths[hit]]), axis=1, return_inverse=True)
    count = runs[1] - runs[0]
    start = index.locate(ranges(runs[0], count))
    text = np.searchsorted(begins, start, "right") - 1
    start -= begins[text]
    end = start + np.repeat(runs[2], count)

    # A text's spans that overlap or touch become one.
    order = np.lexsort((end, start, text))
    span_text, start, end = text[order], start[order], end[order]
    reach = np.maximum.accumulate(end + begins[span_text]) - begins[span_text]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (span_text[1:] != span_text[:-1]) | (start[1:] > reach[:-1])
    last = np.append(fresh[1:], True) if len(order) else fresh
    spans = pa.StructArray.from_arrays([start[fresh].astype(np.int32), reach[last].astype(np.int32)], ["start", "end"])

    # Items by text, through the distinct windows that occur in it.
    pairs = np.unique(text * (len(count) + 1) + np.repeat(np.arange(len(count)), count))
    item_text, seen = np.divmod(pairs, len(count) + 1)
    by_run = np.argsort(run, kind="stable")
    owners = wanted.owners[hit[by_run]]
    size = np.bincount(run, minlength=len(count))
    items = owners[ranges((np.cumsum(size) - size)[seen], size[seen])]
    item_text, items = np.divmod(np.unique(np.repeat(item_text, size[seen]) * (len(wanted.items) + 1) + items), len(wanted.items) + 1)

    def by_text(of: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(texts + 1)), pa.int32()), values)

    return table(
        doc=np.frombuffer(shard["doc"], np.int64),
        version=np.frombuffer(shard["version"], np.int64),
        n_words=np.diff(bounds),
        spans=by_text(span_text[fresh], spans),
        items=by_text(item_text, pa.array(wanted.items[items], pa.string())),
    )


def search_index(index: DataFrame, wanted: Phrases) -> DataFrame:
    """Where the phrases occur in the texts of an index, one row for each text."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row].as_py() for name in batch.schema.names if name != "vocabulary"}
                yield _search(shard, batch["vocabulary"][row].values, shared.value)

    found = materialize_table(index.mapInArrow(search, FOUND), "phrases-found")
    shared.destroy()
    return found


#: ``spans`` in order, those that overlap or touch as one.
MERGED = """aggregate(array_sort(spans), cast(array() as array<struct<start: int, end: int>>), (done, next) -> if(
    size(done) > 0 and done[size(done) - 1].end >= next.start,
    concat(slice(done, 1, size(done) - 1), array(struct(done[size(done) - 1].start as start, greatest(done[size(done) - 1].end, next.end) as end))),
    concat(done, array(next))))"""


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the places where they hold ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation don't count. An item with fewer words counts
    as a whole, one without any is never found. Adds, in place of columns with these names, ``n_words``,
    ``spans`` (words from ``start`` to before ``end``, counted from 0), ``n_hit`` (words in them) and ``items``
    (ids as strings, in order; null ids as ''). A null text has no words. Rows with the same ``doc_id`` are told
    apart by their texts, equal rows are treated alike, and the ``doc_id`` may be null.
    """
    doc, version = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)), F.xxhash64("text")
    index = index_texts(docs.select(doc.alias("doc"), version.alias("version"), "text"))
    found = reduce(DataFrame.union, [search_index(index, block) for block in phrase_blocks(benchmark, window)])
    # More than one row of a text: from several blocks, or from equal rows.
    merged = found.groupBy("doc", "version").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("items")).alias("items")
    )
    merged = merged.select("doc", "version", "n_words", F.expr(MERGED).alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))
    hits = F.expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)")
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), version.alias("version"))
    added = ("n_words", "spans", "n_hit", "items")
    found = merged.select("doc", "version", F.struct("n_words", "spans", hits.alias("n_hit"), "items").alias("found"))
    return rows.join(found, ["doc", "version"]).select("row.*", F.col("found").alias("the words found")).withColumns(
        {name: F.col(f"`the words found`.{name}") for name in added}
    ).drop("the words found")


def without_spans(text: str, spans: list) -> str:
    """``text`` without its words from ``start`` to before ``end`` of each span, and what stands between these."""
    words, kept, at = list(WORD.finditer(text)), [], 0
    for span in spans:
        kept.append(text[at : words[span["start"]].start()])
        at = words[span["end"] - 1].end()
    return "".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``find_contamination`` with the spans taken out of ``text``; texts without any stay as they are."""

    @F.arrow_udf("string")
    def cleaned(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t, s) if s else t for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    return find_contamination(docs, benchmark, window).withColumn("text", cleaned("text", "spans"))
