"""How far sources of the same language differ in the words they use.

The terms that enough documents of a language hold are kept, in order, and a minimal transducer is built of them.
The texts then run through it: it recognises kept terms and gives each its number, by which the occurrences in
every source are counted and ties are broken. All shares are whole numbers, so results don't depend on how the
work is split.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import byte_table, coded_words, slices, table
from starloom.llm.transducer import Transducer, build
from starloom.operators.keys import number_rows
from starloom.session import materialize_table

#: Terms consist of ASCII letters and of all characters beyond ASCII.
LETTERS = byte_table(string.ascii_lowercase)
#: Terms in one transducer, and in all transducers that the texts run through in one pass.
PART, PASS = 1_000_000, 8_000_000
#: Terms whose shares in all sources are compared by one task at a time.
TERMS = 1024
GROUP = ["lang", "source"]


def _groups(*columns: pa.Array) -> tuple[np.ndarray, list[tuple]]:
    """Rows with equal values in all columns as codes, and the values by code."""
    known: dict[tuple, int] = {}
    codes = [known.setdefault(row, len(known)) for row in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in columns))]
    return np.array(codes, np.int64), list(known)


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.diff(starts, append=len(codes))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term`` and ``number`` of the terms in at least ``min_docs`` documents of the language.

    Numbers rise from 1 in the byte order of language and term, without gaps.
    """

    def documents(batches):
        for batch in slices(batches):
            bounds, codes, terms = coded_words(batch["text"], LETTERS)
            lang, langs = _groups(batch["lang"])
            pairs, _ = _counted(np.repeat(np.arange(batch.num_rows), np.diff(bounds)) * len(terms) + codes)
            doc, term = np.divmod(pairs, max(1, len(terms)))
            pairs, docs = _counted(lang[doc] * len(terms) + term)
            lang, term = np.divmod(pairs, max(1, len(terms)))
            yield table(lang=pa.array([x for x, in langs], pa.string()).take(pa.array(lang)), term=terms.take(pa.array(term)), docs=docs)

    counted = docs.select("lang", "text").mapInArrow(documents, "lang string, term string, docs bigint")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    return number_rows(kept.select("lang", "term"), ["lang", "term"], name="number")


def transducers(terms: DataFrame) -> Iterator[dict[str, list[tuple[int, Transducer]]]]:
    """By language, transducers of its terms, each with the number of its first one; at most ``PASS`` terms at a time."""

    def built(part: pa.Table) -> pa.Table:
        part = part.sort_by("number")
        arrays = build(s.encode() for s in part["term"].to_pylist())
        fields = {name: [array.tobytes()] for name, array in arrays._asdict().items()}
        return pa.table({"lang": part["lang"][:1], "first": part["number"][:1], "size": [len(part)], **fields})

    schema = "lang string, first bigint, size bigint, arcs binary, targets binary, skipped binary, final binary"
    parts = terms.withColumn("part", F.expr(f"number div {PART}")).groupBy("lang", "part").applyInArrow(built, schema)
    found, size = defaultdict(list), 0
    for row in materialize_table(parts, "transducers").toLocalIterator():
        if size + row.size > PASS:
            yield dict(found)
            found, size = defaultdict(list), 0
        arrays = (np.frombuffer(row[name], bool if name == "final" else np.int64) for name in Transducer._fields)
        found[row.lang].append((row.first, Transducer(*arrays)))
        size += row.size
    yield dict(found)


def recount(docs: DataFrame, by_lang: dict[str, list[tuple[int, Transducer]]]) -> DataFrame:
    """``lang``, ``source``, ``number`` and ``n``, the occurrences of each recognised term in each group."""
    shared = docs.sparkSession.sparkContext.broadcast(by_lang)

    def count(batches):
        for batch in slices(batches):
            bounds, codes, terms = coded_words(batch["text"], LETTERS)
            group, groups = _groups(batch["lang"], batch["source"])
            pairs, n = _counted(np.repeat(group, np.diff(bounds)) * len(terms) + codes)
            group, term = np.divmod(pairs, max(1, len(terms)))
            number = np.zeros(len(pairs), np.int64)
            lang = np.array([lang for lang, _ in groups], object)[group]
            for each in set(lang):
                rows = np.flatnonzero(lang == each)
                distinct, places = np.unique(term[rows], return_inverse=True)
                words = terms.take(pa.array(distinct))
                for first, transducer in shared.value.get(each, []):
                    ordinals = transducer.ordinals(words)[places]
                    number[rows] = np.where(ordinals >= 0, ordinals + first, number[rows])
            known = number > 0
            source = pa.array([source for _, source in groups], pa.string()).take(pa.array(group[known]))
            yield table(lang=pa.array(lang[known], pa.string()), source=source, number=number[known], n=n[known])

    counted = docs.select(*GROUP, "text").mapInArrow(count, "lang string, source string, number bigint, n bigint")
    counted = materialize_table(counted.groupBy(*GROUP, "number").agg(F.sum("n").alias("n")), "term-counts")
    shared.destroy()
    return counted


def share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths, from 1."""
    return F.expr(f"1 + cast(1000000000 as decimal(10,0)) * cast({n} + 2 as decimal(20,0)) div cast({total} + 2 * {terms} as decimal(20,0))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_differences(shares: pa.Table) -> pa.Table:
    """Summed differences between all sources over some terms of a language.

    Rows without a ``number`` hold a source's share of terms that it lacks.
    """
    names = sorted(set(shares["source"].to_pylist()))
    source = shares["source"].combine_chunks().dictionary_encode()
    source = np.array([names.index(x) for x in source.dictionary.to_pylist()])[source.indices.to_numpy()]
    p, held = shares["p"].to_numpy(), shares["number"].is_valid().to_numpy()
    lacking = np.zeros(len(names), np.int64)
    lacking[source[~held]] = p[~held]
    terms, place = np.unique(shares["number"].to_numpy()[held], return_inverse=True)
    by_term = np.tile(lacking, (len(terms), 1))
    by_term[place, source[held]] = p[held]
    first, second, values = [], [], []
    for i, name in enumerate(names[:-1]):
        one, others = by_term[:, i : i + 1], by_term[:, i + 1 :]
        first += [name] * others.shape[1]
        second += names[i + 1 :]
        values.append(((one - others) ** 2 // (one + others)).sum(axis=0))
    lang = pa.array([shares["lang"][0].as_py()] * len(first), pa.string())
    return pa.table({"lang": lang, "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()), "value": np.concatenate([np.zeros(0, np.int64), *values])})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source's words are from those of every other source of its language, and which stand out.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as ''. The terms of a language are the words without
    digits in at least ``min_docs`` of its documents. A source's share p of a term is a whole number of billionths,
    smoothed by 2 occurrences of each term, and two shares differ by (p - q)^2 / (p + q), rounded down. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, the highest value first and then by item:

    * ``pair``: for each other source of the language, the sum of the differences over all its terms;
    * ``term``: the ``top`` terms whose share in the source exceeds that in the whole language, by their difference.

    A source without terms has its pairs too; in a language without terms these are 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    terms = kept_terms(docs, min_docs)
    counts = None
    for part in transducers(terms):
        counted = recount(docs, part)
        counts = counts.union(counted) if counts else counted

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(sizes, "lang", "left")
    groups = materialize_table(groups.fillna(0, ["total", "terms"]), "term-groups")
    shares = counts.join(groups, GROUP).withColumn("p", share("n", "total", "terms"))

    blocks = terms.groupBy("lang", F.expr(f"number div {TERMS}").alias("block")).count().drop("count")
    lacking = groups.where("terms > 0").withColumn("p", share("0", "total", "terms")).join(blocks, "lang")
    compared = shares.select("lang", F.expr(f"number div {TERMS}").alias("block"), "source", "number", "p").unionByName(
        lacking.select("lang", "block", "source", F.lit(None).cast("bigint").alias("number"), "p")
    )
    sums = compared.groupBy("lang", "block").applyInArrow(_pair_differences, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = sums.union(sums.select("lang", "item", "source", "value"))
    pairs = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums, [*GROUP, "item"], "left").fillna(0, ["value"])
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    overall = counts.groupBy("lang", "number").agg(F.sum("n").alias("n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    overall = overall.join(totals, "lang").select("number", share("n", "total", "terms").alias("q"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "number")
    leading = shares.join(overall, "number").where("p > q").withColumn("value", difference("p", "q"))
    leading = leading.select(*GROUP, "number", "value", F.row_number().over(by_value).alias("rank")).where(F.col("rank") <= top)
    named = leading.join(terms.select("number", F.col("term").alias("item")), "number")
    return pairs.union(named.select(*GROUP, F.lit("term").alias("part"), "item", "value", "rank"))
