"""Which tokens of two tokenizers stand for the same bytes, and how often over a corpus.

Each text is cut by both tokenizers. Where a token of either side ends on the same byte,
a group ends; tokens of the two sides whose bytes overlap are linked. How many links hold
a pair of token ids over all texts tells which tokens correspond.

The pairs are counted as in an external sort. A task gathers the links of many texts,
counts them per pair and writes them as one run: zstd-compressed numbers, cut into parts by
the lowest digits of the id on the second side. All runs of one part meet in one task, where
a merge through a heap adds up equal pairs. A part is in order of the second side's ids, so
each id's highest count is known once its pairs are through. The counts then go back to the
runs they came from, which add them up per text. A frequent pair or id is one entry per run
and not one per text, so no task gets more than its share.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablework.llm.common import documents, in_parts, stored
from tablework.llm.pieces import SPACE_MARK

#: Links that a task gathers before it writes a run.
RUN_LINKS = 4_000_000
#: Entries of one run that a merge turns into objects at once.
ENTRIES_AT_ONCE = 4096
#: Token ids of the first side stay below this, so that a pair fits one number.
ID_RANGE = 1 << 24
#: How byte-level vocabularies split a text before its bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")
#: Bytes that byte-level vocabularies write as themselves; the others follow from 256 on.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=kind)


class ByteLevelTokens:
    """The first side: a byte-level vocabulary file of the ``tokenizers`` library, with ids in the order of its merges.

    ``tiktoken`` encodes by the same vocabulary in a third of the time, but breaks off at
    very long runs of white space. Its tokens always spell the text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        others = [b for b in range(256) if b not in set(PLAIN_BYTES)]
        spelt = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab()
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(spelt.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype="int64")
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(" " + text, add_special_tokens=False).ids, dtype="int64")
        return self.fast.encode_to_numpy(" " + text, disallowed_special=()).astype("int64")


class PieceTokens:
    """The second side: a SentencePiece model file, which puts the space before a text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode())
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> list[int]:
        """No tokens if they don't spell the text, as some models change white space or letters."""
        ids = self.model.encode(text)
        return ids if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else []


class _Side:
    """Token ids of several texts in a row, and the byte on which each token ends."""

    def __init__(self, ids: list[np.ndarray], lengths: np.ndarray):
        self.ids = np.concatenate([np.zeros(0, dtype="int64"), *ids])
        self.ends = np.cumsum(lengths[self.ids])
        self.texts = np.cumsum([0, *map(len, ids)])

    def per_text(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(places, self.ends[self.texts[1:] - 1], "right") if len(self.ids) else np.zeros(0, dtype="int64")


def _written(a: _Side, b: _Side, common: np.ndarray, words: list[str], offset: int) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text. ``words`` spells ids of a, then of b, each with both marks."""
    group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    a_to, b_to = np.searchsorted(a.ends, common, "right"), np.searchsorted(b.ends, common, "right")
    order = np.empty(len(a.ids) + len(b.ids), dtype="int64")
    last_a, last_b = a.ends == common[group_a], b.ends == common[group_b]
    order[np.arange(len(a.ids)) + np.append(0, b_to)[group_a]] = 2 * a.ids + last_a
    order[np.arange(len(b.ids)) + a_to[group_b]] = 2 * (b.ids + offset) + last_b
    spelt = list(map(words.__getitem__, order.tolist()))
    return ["".join(spelt[i:j])[:-1] for i, j in pairwise((a.texts + b.texts).tolist())]


class _Run:
    """Links of many texts, to be counted together."""

    def __init__(self, parts: int):
        self.name, self.parts = uuid.uuid4().hex, parts
        self.keys: list[np.ndarray] = []
        self.per_text: list[np.ndarray] = []
        self.size = self.texts = 0

    def add(self, keys: np.ndarray, per_text: np.ndarray) -> None:
        self.keys.append(keys)
        self.per_text.append(per_text)
        self.size += len(keys)
        self.texts += len(per_text)

    def rows(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Each part's pairs with their counts; part -1 has the pair of every link, and the links per text."""
        keys = np.concatenate([*self.keys, np.zeros(0, dtype="int64")])
        coded = pa.array(keys).dictionary_encode()
        pairs, links = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        counts = np.bincount(links, minlength=len(pairs))
        part = pairs // ID_RANGE % self.parts
        order = np.lexsort((pairs, part))
        place = np.empty(len(order), dtype="int32")
        place[order] = np.arange(len(order))
        yield -1, _pack(place[links]), _pack(np.concatenate([*self.per_text, np.zeros(0, dtype="int64")]).astype("int64"))
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        for i, (start, end) in enumerate(pairwise(cuts.tolist())):
            if start < end:
                yield i, _pack(pairs[order[start:end]]), _pack(counts[order[start:end]])


def _align(a_file: str, b_file: str, parts: int) -> Callable:
    names = ["run", "slot", "row", "n_a", "n_b", "n_groups", "n_links", "alignment", "part", "pairs", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevelTokens(a_file), PieceTokens(b_file)
        words = [f"{i}{mark}" for i in range(len(first.lengths)) for mark in ",|"] + [f"{i}{mark}" for i in range(len(second.lengths)) for mark in ",;"]
        links = _Run(parts)
        row_type = None

        def closed() -> Iterator[pa.RecordBatch]:
            for part, pairs, counts in links.rows():
                values = [links.name, None, None, None, None, None, None, None, part, pairs, counts]
                kinds = [pa.string(), pa.int64(), row_type, *[pa.int64()] * 4, pa.string(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in in_parts(batches):
            row_type = batch["row"].type
            texts = [text or "" for text in batch["text"].to_pylist()]
            b_ids = [np.array(second.encode(text) if text else [], dtype="int64") for text in texts]
            told = [i for i, ids in enumerate(b_ids) if len(ids)]
            a, b = _Side([first.encode(texts[i]) for i in told], first.lengths), _Side([b_ids[i] for i in told], second.lengths)
            both = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")  # merges the two
            repeated = both[1:] == both[:-1]
            common, ends = both[1:][repeated], both[np.append(~repeated, [True] * bool(len(both)))]
            # each stretch between two ends lies in one token of either side, and no two in the same pair
            keys = b.ids[np.searchsorted(b.ends, ends)] * ID_RANGE + a.ids[np.searchsorted(a.ends, ends)]
            counts = np.zeros((4, len(texts)), dtype="int64")
            counts[0, told], counts[1, told] = np.diff(a.texts), np.diff(b.texts)
            counts[2, told], counts[3, told] = (np.diff(a.per_text(places), prepend=0) for places in (common, ends))
            alignments = [""] * len(texts)
            for i, written in zip(told, _written(a, b, common, words, len(first.lengths)), strict=True):
                alignments[i] = written
            slots = np.arange(links.texts, links.texts + len(texts))
            nothing = [pa.nulls(len(texts), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
            columns = [pa.array([links.name] * len(texts)), pa.array(slots), batch["row"], *map(pa.array, counts), pa.array(alignments), *nothing]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            links.add(keys, counts[3])
            if links.size >= RUN_LINKS:
                yield from closed()
                links = _Run(parts)
        if links.texts:
            yield from closed()

    return run


def _entries(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    for at in range(0, len(pairs), ENTRIES_AT_ONCE):
        some = slice(at, at + ENTRIES_AT_ONCE)
        yield from zip(pairs[some].tolist(), counts[some].tolist(), strict=True)


def _merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of several sorted runs and the sums of their counts."""
    pairs, totals = array("q"), array("q")
    for pair, same in groupby(heapq.merge(*(_entries(*run) for run in runs)), itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(n for _, n in same))
    return np.frombuffer(pairs, dtype="int64"), np.frombuffer(totals, dtype="int64")


def _count_part(key: tuple, part: pa.Table) -> pa.Table:
    """Replace each run's own counts by those of all runs, negative where another pair of the id has more."""
    runs = [(_unpack(p, "int64"), _unpack(c, "int64")) for p, c in zip(part["pairs"].to_pylist(), part["counts"].to_pylist(), strict=True)]
    pairs, totals = _merged(runs)
    ids = pairs // ID_RANGE
    firsts = np.flatnonzero(np.diff(ids, prepend=-1))
    best = np.maximum.reduceat(totals, firsts).repeat(np.diff(np.append(firsts, len(ids))))
    signed = np.where(totals == best, totals, -totals)
    returned = [_pack(signed[np.searchsorted(pairs, own)]) for own, _ in runs]
    return pa.table({"run": part["run"], "part": part["part"], "totals": pa.array(returned, pa.binary())})


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """Sum the counts of each text's links; the run's links come with part -1."""
    by_part = sorted(rows.to_pylist(), key=itemgetter("part"))
    links, per_text = _unpack(by_part[0]["links"], "int32"), _unpack(by_part[0]["per_text"], "int64")
    totals = np.concatenate([np.zeros(0, dtype="int64"), *(_unpack(r["totals"], "int64") for r in by_part[1:])])[links]
    ends = np.cumsum(per_text)

    def sums(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[ends] - running[ends - per_text]

    columns = {"slot": np.arange(len(ends)), "n_best": sums((totals > 0).astype("int64")), "count_sum": sums(np.abs(totals))}
    return pa.table({"of_run": pa.array([by_part[0]["run"]] * len(ends), pa.string()), **columns})


def align_texts(
    docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text", shown: Column | None = None
) -> DataFrame:
    """Aligned tokens of every whole text: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, alignment``.

    ``alignment`` lists the groups as ``a1,a2|b1;a3|b2,b3``. Over the links of a text,
    ``count_sum`` adds up how often each pair is linked in all texts, and ``n_best`` counts
    those whose pair is the most frequent one of its b token, ties included. Alignments are
    about twice as long as the texts; ``shown``, an expression over the column ``alignment``,
    is stored in their place, such as a digest.

    Texts that are NULL or empty, or that a tokenizer doesn't give back byte by byte, have
    no tokens: zeros and an empty alignment. Rows that repeat an id, or have none, count
    like any others.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    row = texts.schema["row"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    kinds = f"run string, slot long, row {row}, {numbers}, alignment string, part int, pairs binary, counts binary"
    found = texts.mapInArrow(_align(a_file, b_file, parts), kinds)
    aligned = stored(found if shown is None else found.withColumn("alignment", shown), "aligned-tokens")
    runs = aligned.select("run", "part", "pairs", "counts")
    totals = runs.filter("part >= 0").groupBy("part").applyInArrow(_count_part, "run string, part int, totals binary")
    nothing = F.lit(None).cast("binary")
    links = runs.filter("part = -1").select("run", "part", nothing.alias("totals"), F.col("pairs").alias("links"), F.col("counts").alias("per_text"))
    returned = totals.select("*", nothing.alias("links"), nothing.alias("per_text")).unionByName(links)
    sums = returned.groupBy("run").applyInArrow(_add_up, "of_run string, slot long, n_best long, count_sum long")
    named = aligned.filter("part is null").withColumnRenamed("row", "doc_id")
    joined = named.join(sums.withColumnRenamed("slot", "of_slot"), F.expr("run = of_run and slot = of_slot"))
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "alignment")


def aligned_documents(spark: SparkSession, tables_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document correspond, with a digest of the alignment.

    The vocabularies default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_file = b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2(F.col("alignment").cast("binary"), 256))
    return align_texts(documents(spark, tables_dir), a_file, b_file, shown=digest).withColumnRenamed("alignment", "groups_sha256")
