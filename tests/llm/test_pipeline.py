"""All stages in turn on made-up documents, and every text operator on empty tables."""

import pytest

import corpus_pipeline
from starloom.llm import bpe, language_model, licences, packing, toxicity
from starloom.llm.near_texts import near_text_groups

from .test_texts import TOKENIZER, prose

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
INSULT = " you zorgwit"  # made up, stands for toxic words
BANNER = "Sign up for our weekly letter"


@pytest.fixture
def folder(spark, tmp_path):
    def write(texts, labels):
        rows = [(i, t, "en", "made up", len(t) if t else None) for i, t in texts]
        spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, folder):
    texts = {i: prose(i, 60) + (INSULT if i % 3 == 0 else "") for i in range(120)}
    long, passage = prose(500, 300), prose(501, 60)
    texts |= {200: f"{long}\n{BANNER}", 201: f"{prose(502, 60)}\n{BANNER}", 202: long.replace(long.split()[40], "changed", 1)}
    texts |= {203: f"{prose(503, 60)} {passage}", 204: f"{prose(504, 60)} {passage}", 205: None, 206: prose(505, 60) + INSULT}
    source = folder(list(texts.items()), [(i, int(i % 3 == 0)) for i in range(120)])

    packed = corpus_pipeline.run(spark, source).collect()
    clean = {i for i in range(120) if i % 3}
    assert {r.doc_id for r in packed} == clean | {200, 201, 203, 204, 205}

    decoder, got = bpe.codec(bpe.read_specification(TOKENIZER)).library, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id] = got.get(r.doc_id, b"") + r.ids
    kept = {i: decoder.decode([int.from_bytes(b[j : j + 4], "little") for j in range(0, len(b) - 4, 4)], skip_special_tokens=False) for i, b in got.items()}
    assert {i: kept[i] for i in clean} == {i: texts[i] for i in clean}
    assert kept[200] == texts[200] and kept[201] == prose(502, 60)
    assert kept[203] == texts[203] and kept[204].strip() == prose(504, 60)
    assert kept[205] == ""


def test_pipeline_without_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_text_operators_on_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    some = spark.createDataFrame([(1, "a few words", "en", "made up", 11)], DOCS)
    assert packing.pack(none, TOKENIZER).count() == 0
    assert bpe.decode(bpe.encode(none, TOKENIZER), TOKENIZER).count() == 0
    assert licences.scan_licences(none).count() == 0
    assert near_text_groups(none).count() == 0
    assert [r.score for r in toxicity.score(some, toxicity.fit(none, labels)).collect()] == [0.5]
    unknown = language_model.score(some, language_model.fit(none)).collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in unknown] == [(4, 0, 0.0)]
