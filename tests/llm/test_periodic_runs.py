"""Periodic runs against a plain search over all periods and starts."""

import hashlib
import random

import numpy as np

from tablework.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            # the smallest period comes first
            if length >= max(6, 4 * period) and not any(a <= start and start + length <= a + n for a, n in found):
                found[start, length] = period
            start = max(end, start + 1) if end > start else start + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(words):
    known = {}
    return np.array([known.setdefault(w, len(known)) for w in words], dtype="int64")


def test_runs_match_a_plain_search():
    draw = random.Random(5)
    cases = [[], ["a"], ["a"] * 5, ["a"] * 6, list("ababababab"), list("abcabcabcabx"), list("aaaaaabbbbbbababababab")]
    for _ in range(400):
        words = []
        while len(words) < draw.randrange(1, 160):
            block = [draw.choice("abc" if draw.random() < 0.5 else "abcdefghijkl") for _ in range(draw.randrange(1, 24))]
            words += block * draw.choice([1, 1, 2, 4, 5, 9]) + block[: draw.randrange(len(block))]
        cases.append(words)
    for words in cases:
        assert [tuple(r) for r in periodic_runs.find_runs(numbered(words)).tolist()] == plain_runs(words), words


def test_texts_with_and_without_runs(spark):
    texts = ["x a b a b a b a b y", None, "", " \n", "a b a b a b a b", "ü " * 7, "one two", "z " * 50_000, "x a b a b a b a b y"]
    rows = [(i if i < 8 else None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    assert [tuple(r) for r in got[0].runs] == [(1, 8, 2)] and got[0].collapsed == got[None].collapsed == "x a b y"
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (1, 2, 3, 6)] == [(0, [], ""), (0, [], ""), (0, [], ""), (2, [], "one two")]
    assert [tuple(r) for r in got[4].runs] == [(0, 8, 2)] and got[5].collapsed == "ü" and got[7].collapsed == "z"
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d"), (2, "none here")], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(got[1])[1:6] == (2, 6, 8, 2, 4000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].runs_sha256, got[1].collapsed_sha256) == (digest("0,6,1\n6,8,2\n"), digest("a b c d"))
    assert (got[2].runs_sha256, got[2].collapsed_sha256) == (digest(""), digest("none here"))
