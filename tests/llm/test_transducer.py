"""The transducer against a plain sorted list of made-up strings."""

import random

import pyarrow as pa

from starloom.llm.transducer import build


def test_numbers():
    draw = random.Random(2)
    for size in (0, 1, 2, 50, 3000):
        kept = sorted({"".join(draw.choices("abcé\0", k=draw.randint(1, 9))).encode() for _ in range(size)})
        others = ["".join(draw.choices("abcd", k=draw.randint(0, 11))).encode() for _ in range(500)]
        numbers = {s: i for i, s in enumerate(kept)}
        found = build(kept).ordinals(pa.array([b"x", *kept, *others])[1:])
        assert found.tolist() == [numbers.get(s, -1) for s in kept + others]


def test_same_ends_are_shared():
    made = build(sorted(f"{a}{b}ing".encode() for a in "abcdefgh" for b in "klmnop"))
    assert len(made.final) == 6 and len(made.arcs) == 8 + 6 + 3
    assert made.ordinals(pa.array(["cming", "cmong", "cmin"])).tolist() == [14, -1, -1]
