"""Text operators on small made-up rows: nulls, empty and long texts, repeats, clashing columns."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import bpe, language_model, licences, near_texts, packing, toxicity
from starloom.llm.lines import drop_repeated_lines
from starloom.llm.spans import drop_repeated_passages

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, position int, version string, n_dropped int"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of ten words."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefghiklmnorstu", k=draw.randint(3, 8))) for _ in range(words)]
    return ". ".join(" ".join(made[i : i + 10]).capitalize() for i in range(0, words, 10)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    def make(*rows):
        return spark.createDataFrame([(i, t, 1, "x", 7) for i, t in rows], SCHEMA)

    return make


def test_codec_equals_library():
    codec = bpe.Codec(bpe.read_specification(TOKENIZER))
    parts = ["don't", "'s", "  ", " ", "\n", "\n\n", "à", "é ", "x", "'re", "!!", "9", "\t", "　", "<|endoftext|>", "日本", "_a", "\x85", ".", "²", "\r\n"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(5000)] + [None, "", "a" * 20_000]
    ids, bounds = codec.encode(pa.array(texts))
    wanted = [codec.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == wanted
    assert codec.decode(ids, bounds).to_pylist() == [t or "" for t in texts]


def test_encoding_round_trip(docs):
    rows = docs((1, "One  two\n"), (1, "One  two\n"), (None, None), (2, ""))
    decoded = bpe.decode(bpe.encode(rows, TOKENIZER), TOKENIZER).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == [(0, ""), (1, "One  two\n"), (1, "One  two\n"), (2, "")]


def test_packing_keeps_every_token_without_padding(docs):
    texts = {i: prose(i, 50 * i) for i in range(40)} | {40: None, 41: ""}
    pieces = packing.pack(docs(*texts.items()).coalesce(2), TOKENIZER, size=256).collect()
    encoded = {r.doc_id: r.ids for r in bpe.encode(docs(*texts.items()), TOKENIZER).collect()}
    for i in texts:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == encoded[i] + bytes(4)
        assert {p.doc_tokens for p in own} == {len(encoded[i]) // 4 + 1}
    for number in {p.sequence_id for p in pieces}:
        window = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in window])
        assert [p.offset for p in window] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_repeated_lines(docs):
    rows = docs((3, "Shared banner\nown line three"), (1, " shared BANNER \nown\nown"), (2, "own\nshared banner\n"), (None, "shared banner"), (4, None), (2, "own\nshared banner\n"))
    found = drop_repeated_lines(rows)
    assert found.columns == ["doc_id", "text", "position", "version", "n_dropped", "n_lines"]
    got = sorted(((r.doc_id or 9, r.text, r.n_lines, r.n_dropped) for r in found.collect()))
    assert got == [(1, " shared BANNER \nown\nown", 3, 0), (2, "own\n", 3, 1), (2, "own\n", 3, 1), (3, "own line three", 2, 1), (4, "", 1, 0), (9, "", 1, 1)]
    assert drop_repeated_lines(rows.limit(0)).count() == 0


def test_repeated_passages_stay_in_the_first_document(docs):
    passage, own = prose(1, 60), {i: prose(i, 40) for i in range(2, 6)}
    rows = docs((2, f"{own[2]} {passage} {own[3]}"), (3, f"{own[4]}\n{passage}\n{own[5]}"), (4, own[2][:60]), (5, None), (6, ""))
    got = {r.doc_id: r.text for r in drop_repeated_passages(rows).collect()}
    assert got == {2: f"{own[2]} {passage} {own[3]}", 3: f"{own[4]}\n{own[5]}", 4: own[2][:60], 5: None, 6: ""}
    assert drop_repeated_passages(rows.limit(0)).count() == 0


def test_repeated_passages_in_short_lines(docs):
    words = prose(1, 60).replace(".", "").split()
    passage = "\n".join(" ".join(words[i : i + 6]) for i in range(0, 60, 6))
    rows = docs((1, f"{prose(2, 40)}\n{passage}\n{prose(3, 40)}"), (2, f"{prose(4, 40)}\n{passage}\n{prose(5, 40)}"))
    got = {r.doc_id: r.text for r in drop_repeated_passages(rows).collect()}
    assert got[2] == f"{prose(4, 40)}\n{prose(5, 40)}"


def test_repeated_passages_within_running_text(docs):
    """Made-up passages of 55 words without any mark, after different numbers of other words."""
    plain = {i: prose(i, 55).replace(".", "").lower() for i in range(300)}
    first = [(i, f"{plain[(i + 1) % 100]} {plain[100 + i]} {plain[(i + 2) % 100]}") for i in range(0, 100, 3)]
    again = [(1000 + i, f"{prose(2000 + i, 7 + i % 9)[:-1]} {plain[100 + i]} {prose(3000 + i, 9)}") for i in range(0, 100, 3)]
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs(*first, *again)).collect()}
    left = [len(set(got[1000 + i].split()) & set(plain[100 + i].split())) for i in range(0, 100, 3)]
    assert max(left) < 30 and sum(left) / len(left) < 12


def test_near_documents(docs):
    base = prose(1, 300)
    words = base.split()
    edited = " ".join(["changed" if i in (40, 200) else w for i, w in enumerate(words)])
    shuffled = " ".join(words[150:] + words[:150])
    rows = docs((5, base), (3, edited), (9, base.upper()), (4, prose(2, 300)), (6, shuffled), (7, None), (8, ""), (None, base))
    got = {r.doc_id: (r.group_id, r.kept) for r in near_texts.near_text_groups(rows).collect()}
    assert got == {3: (3, True), 5: (3, False), 9: (3, False), 4: (4, True), 6: (6, True), 7: (7, True), 8: (7, False), None: (None, True)}
    assert near_texts.near_text_groups(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block", [3, 256])
def test_near_documents_far_from_the_best_connected_one(docs, block):
    """Made-up copies of one page with edits of their own: few are near enough to any single one."""
    base, draw = prose(1, 300).split(), random.Random(4)
    texts = {i: " ".join(f"changed{i}" if j in edits else w for j, w in enumerate(base)) for i in range(40) for edits in [draw.sample(range(300), 3 + i % 5)]}
    found = [x for t in texts.values() for x in near_texts.shingles(pa.array([t]), 5)]
    bands = [near_texts.sketch_bands(x, 20, 2) for x in found]
    groups = list(texts)
    for a in texts:
        for b in range(a):
            if (bands[a] == bands[b]).any() and near_texts.aligned_similarity(found[a], found[b], 0.8) >= 0.8:
                groups = [groups[b] if g == groups[a] else g for g in groups]
    smallest = {i: groups.index(g) for i, g in enumerate(groups)}
    got = {r.doc_id: r.group_id for r in near_texts.near_text_groups(docs(*texts.items()), block=block).collect()}
    assert got == smallest


def test_licences(docs):
    mit = (licences.files("starloom.llm") / "licence_texts" / "MIT.txt").read_text().split("\n%%\n")[0]
    rows = docs((1, f"Copyright (c) 2020 Made Up\n\n{mit.upper()}"), (2, "Some text\nReleased under the MIT licence\nmore"), (3, None), (None, "MIT"))
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(rows).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), None: (None, [])}


def test_whole_licences_with_titles_and_within_documents(docs):
    texts = {f.name[:-4]: f.read_text().split("\n%%\n")[0] for f in (licences.files("starloom.llm") / "licence_texts").iterdir()}
    mit = f"MIT License\n\nCopyright (c) 2020 Made Up\n\n{texts['MIT']}"
    whole = {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0"}
    full = {i: (name, f"{licences.TITLES[name][0]}\n\n{texts[name]}") for i, name in enumerate(sorted(whole), 10)}
    half = texts["MIT"].split("\n\n")[0]
    rows = docs((1, mit), (2, f"About this tool\n\n{mit}\n\nThanks to all"), (3, f"{half}\n\nand more"), *((i, t) for i, (_, t) in full.items()))
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(rows).collect()}
    assert (got[1], got[2], got[3]) == (("MIT", ["MIT"]), (None, ["MIT"]), (None, []))
    assert {i: got[i][0] for i in full} == {i: name for i, (name, _) in full.items()}


def test_toxicity_on_held_out_texts(spark, docs):
    """Made-up insults stand for toxic words."""
    texts = {i: prose(i, 60) + (" you zorgwit" if i % 3 == 0 else "") for i in range(240)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    rows = docs(*texts.items(), (None, None))
    scores = {r.doc_id: r.score for r in toxicity.score(rows, toxicity.fit(rows, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(160, 240))
    assert 0 <= scores[None] < 0.3


def test_language_model(docs):
    rows = docs(*((i, prose(i % 7, 80)) for i in range(60)), (60, None), (60, None))
    scored = language_model.score(rows, language_model.fit(rows, frequent=20)).collect()
    exact = language_model.score(rows, language_model.fit(rows)).collect()
    assert len(scored) == 62 and all(r.n_known == r.n_tokens for r in scored)
    assert sorted(round(r.base_score, 6) for r in scored) == sorted(round(r.base_score, 6) for r in exact)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
