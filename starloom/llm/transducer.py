"""A minimal acyclic transducer: a sorted set of byte strings as a graph that knows each one's number.

Strings share the nodes of their common beginnings and, since nodes with the same continuations are one, those of
their common ends. Each arc carries how many strings of the set come before those that take it, so the sum along
a string's way is its ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Transducer(NamedTuple):
    """Arcs in the order of their node and byte; node 0 is the root."""

    arcs: np.ndarray  # node * 256 + byte
    targets: np.ndarray
    skipped: np.ndarray  # strings from the arc's node that come before those along the arc
    final: np.ndarray  # by node: whether a string ends there

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes that the ``letters`` lead to, -1 for none, and what their arcs skip."""
        wanted = nodes * 256 + letters
        arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
        known = self.arcs[arc] == wanted
        return np.where(known, self.targets[arc], -1), np.where(known, self.skipped[arc], 0)

    def ordinals(self, strings: pa.Array) -> np.ndarray:
        """Number of each string in the set, from 0, or -1. All are followed at the same time, letter by letter."""
        found = np.full(len(strings), -1)
        if not len(self.arcs) or not len(strings):
            return found
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        alive, nodes, numbers, at = np.arange(len(strings)), np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64), 0
        while len(alive):
            ended = offsets[alive] + at == offsets[alive + 1]
            whole = ended & self.final[nodes]
            found[alive[whole]] = numbers[whole]
            alive, nodes, numbers = alive[~ended], nodes[~ended], numbers[~ended]
            nodes, skipped = self.step(nodes, data[offsets[alive] + at])
            alive, nodes, numbers, at = alive[nodes >= 0], nodes[nodes >= 0], (numbers + skipped)[nodes >= 0], at + 1
        return found


def build(strings: Iterable[bytes]) -> Transducer:
    """From strings in byte order, each once.

    A node is settled as soon as a string leaves its branch: it is then replaced by an earlier node with the same
    end and arcs, if there is one, so no more than one string's unsettled nodes are ever kept.
    """
    known: dict[tuple, int] = {}
    settled: list[tuple] = []  # by node: final, and (byte, target) of each arc
    sizes: list[int] = []  # by node: strings from there on
    path: list[list] = [[False]]  # unsettled nodes of the last string; the last arc of each still lacks its target
    last = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            node = tuple(path.pop())
            number = known.get(node)
            if number is None:
                number = known[node] = len(settled)
                settled.append(node)
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1:]))
            path[-1].append((last[len(path) - 1], number))

    for string in strings:
        shared = next((i for i, (a, b) in enumerate(zip(last, string)) if a != b), min(len(last), len(string)))
        settle(shared)
        path.extend([False] for _ in string[shared:])
        path[-1][0], last = True, string
    settle(0)
    settled.append(tuple(path[0]))

    # Numbered from the root, whose node was settled last.
    top = len(settled) - 1
    arcs, targets, skipped = [], [], []
    for number in range(top, -1, -1):
        before = int(settled[number][0])
        for letter, target in settled[number][1:]:
            arcs.append((top - number) * 256 + letter)
            targets.append(top - target)
            skipped.append(before)
            before += sizes[target]
    final = np.array([node[0] for node in reversed(settled)], bool)
    return Transducer(np.array(arcs, np.int64), np.array(targets, np.int64), np.array(skipped, np.int64), final)
