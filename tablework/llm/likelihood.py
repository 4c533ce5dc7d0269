"""Probability of a text under a subword lattice.

A word can be cut into pieces of a vocabulary in many ways. Its probability is the
sum over all of them, found by a forward recursion in log space. The scores that
come with the vocabulary weigh the cuts of the training words; the pieces' expected
counts over these cuts then fit the scores to the corpus (one step of expectation
maximisation, the given scores acting as a prior). A text's probability is the
product over its words and its end.

Words repeat, so every distinct word is scored once. The most frequent words, a
fixed number, go to every executor; documents look up the rest by a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import documents, in_parts, spread, stored, utf8
from tablework.llm.lattice import PieceTree, build, in_chunks, piece_tree
from tablework.llm.pieces import load_vocabulary

#: Words, by frequency, that every executor holds in memory; no longer than FREQUENT_CHARS.
FREQUENT_WORDS = 200_000
FREQUENT_CHARS = 64
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000
#: Pieces' worth of training text that the vocabulary's own scores count for.
PRIOR_PIECES = 10_000.0
#: Prior probability of a text's end among the pieces.
END_PRIOR = 0.01
#: Added to every count of the plain word model.
SMOOTHING = 0.1
LOG10 = math.log(10)


def _flushed(counts: Counter, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), schema[0].type), pa.array(counts.values(), schema[1].type)], schema=schema)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their number in training texts, 0 if only others have them."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    counts: Counter = Counter()
    for batch in in_parts(batches):
        for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
            words = text.lower().split()
            counts.update(dict.fromkeys(words, 0) if held_out else words)
            if len(counts) >= COUNTED_AT_ONCE:
                yield _flushed(counts, schema)
                counts.clear()
    if counts:
        yield _flushed(counts, schema)


def _texts(words: pa.Array) -> list[str]:
    return [word.decode("utf-8", "replace") for word in words.to_pylist()]


def _count_pieces(tree: PieceTree) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(tree.scores))
        for batch in batches:
            words, times = _texts(batch["word"]), batch["n"].to_numpy()
            for part in in_chunks(words):
                expected += build(words[part], tree).expected_pieces(tree.scores, times[part])
        used = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(expected[used])], names=["piece", "n"])

    return run


def fit_pieces(words: DataFrame, texts: int, tree: PieceTree) -> tuple[np.ndarray, float]:
    """The pieces' scores fitted to the training words, and that of a text's end.

    One row per piece is collected.
    """
    found = spread(words.filter("n > 0")).mapInArrow(_count_pieces(tree), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(tree.scores))
    for row in found.collect():
        counts[row.piece] = row.n
    total = math.log(counts.sum() + texts + PRIOR_PIECES)
    fitted = np.log(counts + PRIOR_PIECES * (1 - END_PRIOR) * np.exp(tree.scores)) - total
    return fitted, math.log(texts + PRIOR_PIECES * END_PRIOR) - total


def _score_words(tree: PieceTree, fitted: np.ndarray) -> Callable:
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("fitted", pa.float64()), ("given", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _texts(batch["word"])
            found = np.empty((2, len(words)))
            for part in in_chunks(words):
                lattices = build(words[part], tree)
                found[:, part] = lattices.word_scores(fitted), lattices.word_scores(tree.scores)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *map(pa.array, found / LOG10)], schema=schema)

    return run


def _look_up(frequent) -> Callable:
    """Score each text by its frequent words; hand on its other words one by one.

    A text's own row has a key that no word can have, as it begins with a space.
    """
    names = ["key", "doc", "held_out", "times", "n_tokens", "n_known", "base", "fitted", "given"]
    kinds = [pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for batch in in_parts(batches):
            rows: list[tuple] = []
            for text, doc, held_out in zip(*(batch[c].to_pylist() for c in ("text", "doc", "held_out")), strict=True):
                words = Counter(text.lower().split())
                known, base, fitted, given = 0, 0.0, 0.0, 0.0
                for word, times in words.items():
                    scores = table.get(word)
                    if scores is None:
                        rows.append((word, doc, held_out, times, 0, 0, 0.0, 0.0, 0.0))
                    else:
                        known += times
                        base += times * scores[0]
                        fitted += times * scores[1]
                        given += times * scores[2]
                rows.append((f" {doc}".encode(), doc, held_out, 0, words.total() + 1, known, base, fitted, given))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=schema)

    return run


def text_scores(docs: DataFrame, held_out: Column, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows not held out.

    Letters A-Z count as lower case. ``score`` is the fitted lattice model's,
    ``given_score`` that of the vocabulary's own scores, ``base_score`` that of a
    smoothed word-frequency model; all include the end of the text. NULL texts
    count as empty: only their end is scored. Rows need an integer id; rows that
    repeat an id are scored together, as one text with all their words. Without training rows all words are unknown and the prior decides.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    given_score``.
    """
    tree = piece_tree(load_vocabulary(model_file))
    texts = docs.select(F.col(id_col).alias("doc"), utf8(text_col).alias("text"), held_out.alias("held_out"))
    counted = stored(
        texts.select("text", "held_out").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    ends = texts.filter(~F.col("held_out")).count()
    tokens, distinct = counted.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = tokens + ends
    mass = total + SMOOTHING * (distinct + (ends > 0) + 1)

    def base(n: Column) -> Column:
        return F.log10((n + SMOOTHING) / mass) if mass else F.lit(0.0)

    fitted, fitted_end = fit_pieces(counted, ends, tree)
    scored = stored(
        spread(counted).mapInArrow(_score_words(tree, fitted), "word binary, n long, fitted double, given double").withColumn(
            "base", base(F.col("n"))
        ),
        "word-scores",
    )
    top = scored.filter((F.col("n") > 0) & (F.length("word") <= FREQUENT_CHARS)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    words, *scores = (column.to_pylist() for column in top.select("word", "base", "fitted", "given").toArrow().columns)
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(words, zip(*scores, strict=True), strict=True)))
    partial = texts.mapInArrow(
        _look_up(frequent),
        "key binary, doc long, held_out boolean, times long, n_tokens long, n_known long, base double, fitted double, given double",
    )
    word = scored.select("word", F.col("n").alias("w_n"), *[F.col(c).alias(f"w_{c}") for c in ("base", "fitted", "given")])

    def summed(column: str) -> Column:
        return F.sum(F.col(column) + F.coalesce(F.col("times") * F.col(f"w_{column}"), F.lit(0.0)))

    end = base(F.lit(ends).cast("double")) if total else F.lit(math.log10(END_PRIOR))
    sums = partial.join(word, F.col("key") == F.col("word"), "left").groupBy("doc").agg(
        F.bool_or("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(F.col("w_n") > 0, F.col("times")).otherwise(0)) + int(ends > 0)).alias("n_known"),
        (summed("base") + end).alias("base_score"),
        (summed("fitted") + fitted_end / LOG10).alias("score"),
        (summed("given") + math.log10(END_PRIOR)).alias("given_score"),
    )
    return sums.select(
        F.col("doc").alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "given_score"
    )


def tenth(id_col: str = "doc_id") -> Column:
    """A fixed tenth of the documents, by id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0


def document_likelihood(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Score all documents by a model of nine tenths of them.

    The vocabulary defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_scores(documents(spark, tables_dir), tenth(), model_file)
