"""All ways to cut words into pieces, for many words at once.

A lattice has a node before every character of a word and one at its end; each piece
that fits is an edge. Sums over all paths run over the words side by side, one step per
character of the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablework.llm.pieces import SPACE_MARK, Vocabulary

#: Above every character code.
CODES = 0x110000
#: Characters whose lattices are built at once, which bounds a task's memory; a longer word is taken alone.
CHARS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class PieceTree:
    """The vocabulary's pieces as a tree of characters.

    ``steps`` holds node * CODES + character in order, ``to`` the node that each leads
    to, and ``piece`` the number of the piece that ends at a node, or -1. Pieces are
    numbered as in ``scores``, followed by the 256 byte pieces.
    """

    steps: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    scores: np.ndarray


def piece_tree(vocabulary: Vocabulary) -> PieceTree:
    nodes: dict[int, int] = {}
    ends: dict[int, int] = {}
    for number, piece in enumerate(vocabulary.pieces):
        at = 0
        for char in piece:
            at = nodes.setdefault(at * CODES + ord(char), len(nodes) + 1)
        ends[at] = number
    steps = np.fromiter(nodes.keys(), dtype="int64", count=len(nodes))
    to = np.fromiter(nodes.values(), dtype="int64", count=len(nodes))
    order = np.argsort(steps)
    piece = np.full(len(nodes) + 1, -1, dtype="int64")
    piece[list(ends)] = list(ends.values())
    scores = [score for _, score in [*vocabulary.pieces.values(), *vocabulary.byte_pieces]]
    return PieceTree(steps[order], to[order], piece, np.array(scores))


@dataclass(frozen=True)
class Lattices:
    """Edges ``start, end, piece`` between the nodes of some words.

    ``first`` and ``last`` are each word's outer nodes. ``spelt`` holds characters
    without a piece of their own, as bytes; their edges are numbered after all pieces.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    spelt: list[bytes]

    def edge_scores(self, scores: np.ndarray) -> np.ndarray:
        by_bytes = [scores[len(scores) - 256 + np.frombuffer(char, dtype="uint8")].sum() for char in self.spelt]
        return np.concatenate([scores, by_bytes])[self.piece]

    def _sums(self, source: np.ndarray, target: np.ndarray, origin: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all paths from the word's origin to each node."""
        sums = np.zeros(self.last[-1] + 1)
        word = np.searchsorted(self.first, target, side="right") - 1
        distance = np.abs(target - origin[word])
        order = np.lexsort((target, distance))
        source, target, distance, scores = source[order], target[order], distance[order], scores[order]
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        sizes = np.diff(np.append(heads, len(target)))
        steps = np.flatnonzero(np.append(True, np.diff(distance[heads]) > 0))
        for a, b in zip(steps, np.append(steps[1:], len(heads)), strict=True):
            low, high = heads[a], heads[b - 1] + sizes[b - 1]
            into = heads[a:b] - low
            paths = sums[source[low:high]] + scores[low:high]
            best = np.maximum.reduceat(paths, into)
            rest = np.add.reduceat(np.exp(paths - np.repeat(best, sizes[a:b])), into)
            sums[target[heads[a:b]]] = best + np.log(rest)
        return sums

    def word_scores(self, scores: np.ndarray) -> np.ndarray:
        """Log probability of each word, over all its cuts."""
        return self._sums(self.start, self.end, self.first, self.edge_scores(scores))[self.last]

    def expected_pieces(self, scores: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of every piece, byte pieces included, if each word occurs ``times``."""
        edges = self.edge_scores(scores)
        before = self._sums(self.start, self.end, self.first, edges)
        after = self._sums(self.end, self.start, self.last, edges)
        word = np.searchsorted(self.first, self.start, side="right") - 1
        share = np.exp(before[self.start] + edges + after[self.end] - before[self.last[word]])
        found = np.bincount(self.piece, share * times[word], minlength=len(scores) + len(self.spelt))
        counts = found[: len(scores)]
        for char, n in zip(self.spelt, found[len(scores) :], strict=True):
            np.add.at(counts, len(scores) - 256 + np.frombuffer(char, dtype="uint8"), n)
        return counts


def build(words: list[str], tree: PieceTree) -> Lattices:
    """The lattices of some words, each with the mark of the space before it."""
    codes = np.frombuffer("".join([SPACE_MARK + word for word in words]).encode("utf-32-le"), dtype="uint32").astype("int64")
    sizes = np.array([len(word) + 1 for word in words])
    last = np.cumsum(sizes + 1) - 1
    # a word has one node more than characters
    place = np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)
    stop = np.repeat(last, sizes)
    at, char, node = np.arange(len(codes)), np.arange(len(codes)), np.zeros(len(codes), dtype="int64")
    edges, alone = [], np.ones(len(codes), dtype=bool)
    length = 0
    while len(at):
        length += 1
        step = node * CODES + codes[char]
        found = np.minimum(np.searchsorted(tree.steps, step), len(tree.steps) - 1)
        fits = tree.steps[found] == step
        at, char, node = at[fits], char[fits], tree.to[found[fits]]
        piece = tree.piece[node]
        ends = piece >= 0
        edges.append((place[at[ends]], place[at[ends]] + length, piece[ends]))
        if length == 1:
            alone[at[ends]] = False
        more = place[at] + length < stop[at]
        at, char, node = at[more], char[more] + 1, node[more]
    unknown, which = np.unique(codes[alone], return_inverse=True)
    edges.append((place[alone], place[alone] + 1, len(tree.scores) + which))
    start, end, piece = (np.concatenate(part) for part in zip(*edges, strict=True))
    return Lattices(start, end, piece, last - sizes, last, [chr(code).encode() for code in unknown])


def in_chunks(words: list[str]) -> Iterator[slice]:
    """Slices of the words with at most CHARS_AT_ONCE characters, or a single word."""
    begin = chars = 0
    for i, word in enumerate(words):
        if chars and chars + len(word) > CHARS_AT_ONCE:
            yield slice(begin, i)
            begin, chars = i, 0
        chars += len(word) + 1
    if words:
        yield slice(begin, len(words))
