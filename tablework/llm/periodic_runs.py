"""Stretches of words that repeat with a short period, found by seed and extend.

A run with period q is a longest stretch in which words q apart are the same. Runs
of at least MIN_REPEATS periods are reported, so on the diagonal "same word, q
further on" each has at least (MIN_REPEATS - 1) * q matches. Every window of
3 * 2**j words therefore stands twice, q words apart, in each run with a period
from 2**j up to 2**(j + 1). Such windows are the seeds: the pairs of successive
places of a window in one document, at a lag of that range. A seed is extended both
ways along its diagonal, and a table of how far each lag is covered skips the other
seeds of the same run. As windows are longer than their lags, the lag of a seed is
always the run's smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import in_parts

#: A run is at least this many words long, and this many times as long as its period.
MIN_LENGTH = 6
MIN_REPEATS = 4
#: Words of a seed for lag 1; longer lags have windows longer in proportion.
SEED_WORDS = 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def _named(first: np.ndarray, second: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """One number from 0 for each distinct pair, and which pairs occur more than once."""
    _, names, sizes = np.unique(first * count + second, return_inverse=True, return_counts=True)
    return names, sizes[names] > 1


def _windows(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Windows that occur more than once: ``size, places, names``, sizes doubling from SEED_WORDS.

    A window is named by the names of its two halves, so equal names mean equal words.
    """
    size, total = SEED_WORDS, len(words)
    places = np.arange(max(0, total - size + 1))
    if not len(places):
        return
    pairs, _ = _named(words[:-2], words[1:-1], total)
    names, repeated = _named(pairs, words[2:], total)
    while True:
        places, names = places[repeated], names[repeated]
        if not len(places):
            return
        yield size, places, names
        name_at = np.full(total + size, -1)
        name_at[places] = names
        whole = name_at[places + size] >= 0
        places = places[whole]
        names, repeated = _named(name_at[places], name_at[places + size], total)
        size *= 2


def _matches(left: np.ndarray, right: np.ndarray) -> int:
    """How many words from the start on are the same in both."""
    end = min(len(left), len(right))
    at, step = 0, 16
    while at < end:
        differ = left[at : at + step][: end - at] != right[at : at + step][: end - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return end


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers below its length: rows of start, length, period."""
    found = []
    for size, places, names in _windows(words):
        low = size // SEED_WORDS
        order = np.argsort(names, kind="stable")
        here, then = places[order[:-1]], places[order[1:]]
        lags = then - here
        seeds = (names[order[:-1]] == names[order[1:]]) & (lags >= low) & (lags < 2 * low)
        here, lags = here[seeds], lags[seeds]
        order = np.lexsort((here, lags))
        here, lags = here[order], lags[order]
        at, covered, last_lag = 0, 0, 0
        while at < len(here):
            start, lag = int(here[at]), int(lags[at])
            if lag != last_lag:
                covered, last_lag = 0, lag
            end = start + size + _matches(words[start + size :], words[start + size + lag :])
            start -= _matches(words[covered:start][::-1], words[covered + lag : start + lag][::-1])
            if end + lag - start >= max(MIN_LENGTH, MIN_REPEATS * lag):
                found.append((start, end + lag - start, lag))
            # seeds of this lag up to the first difference belong to the same run
            covered = end
            at += int(np.searchsorted(here[at : np.searchsorted(lags, lag, "right")], end))
    return np.array(sorted(found), dtype="int64").reshape(-1, 3)


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        texts = [(text or b"").split() for text in batch["text"].to_pylist()]
        # texts share no word numbers, so no run passes from one to the next
        numbers, total = [], 0
        for words in texts:
            known: dict[bytes, int] = {}
            numbers.extend([known.setdefault(word, total + len(known)) for word in words])
            total += len(known)
        runs = find_runs(np.array(numbers, dtype="int64"))
        ends = np.cumsum([len(words) for words in texts])
        starts = ends - [len(words) for words in texts]
        first = np.searchsorted(runs[:, 0], starts)
        last = np.searchsorted(runs[:, 0], ends)
        collapsed = []
        for words, start, a, b in zip(texts, starts, first, last, strict=True):
            runs[a:b, 0] -= start
            if a < b:
                dropped = np.zeros(len(words), dtype=bool)
                for begin, length, period in runs[a:b]:
                    dropped[begin + period : begin + length] = True
                words = [word for word, gone in zip(words, dropped, strict=True) if not gone]
            collapsed.append(b" ".join(words))
        fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(runs)), pa.int32()), fields)
        columns = [batch["row"], pa.array([len(words) for words in texts], pa.int64()), lists, pa.array(collapsed).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text: ``doc_id, n_words, runs, collapsed``.

    ``runs`` holds start (word number from 0), length and period in words, by start
    and then period. ``collapsed`` is the text with one period left of each run, its
    words joined by single spaces. A NULL, empty or blank text has no words and no
    runs; rows that repeat an id, or have none, get their own result each.
    """
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    row = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(_runs_of_texts, f"row {row}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("row", "doc_id")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period.
    Documents without runs have NULL for the longest one.
    """
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        "n_words",
    )
