"""Corpus operators against plain versions on small made-up rows."""

import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablework.llm import lattice, likelihood, line_dedup, private_data, quality_rules, web_archive
from tablework.llm.pieces import Vocabulary
from tablework.session import session_settings

SPACE = r"[\x20\x09-\x0D]"
DOCS = "doc_id long, text string, source string, text_sha256 string, slot int"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark, texts):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, "x", 1) for i, t in enumerate(texts)], DOCS)


ODD = ["a b  c", "a\tb c\n", None, "", " \n", "A b c", "abc", "ünï cödé 🎉 ▁x", "x" * 3000, "one two three four five " * 300, "a b  c"]


def test_lattices_sum_all_cuts_of_random_words():
    dice = random.Random(2)
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -1.0, "ab": -3.0, "▁ab": -4.0, "bab": -2.5, "▁b": -3.5}
    byte_scores = [-6.0 - b / 100 for b in range(256)]
    vocabulary = Vocabulary({p: (i, s) for i, (p, s) in enumerate(pieces.items())}, [(0, s) for s in byte_scores], 3, {})
    words = ["ab", "é🎉", *("".join(dice.choice("aabbé🎉") for _ in range(dice.randrange(1, 9))) for _ in range(60))]
    tree = lattice.piece_tree(vocabulary)

    def cuts(text):
        """Every cut of the text, as the numbers of its pieces."""
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if text[:end] in pieces:
                yield from ([list(pieces).index(text[:end]), *rest] for rest in cuts(text[end:]))
            elif end == 1:
                yield from ([*(len(pieces) + b for b in text[0].encode()), *rest] for rest in cuts(text[1:]))

    times = [dice.randrange(5) for _ in words]
    scores, used = [], [0.0] * len(tree.scores)
    for word, n in zip(words, times, strict=True):
        ways = [(cut, math.exp(sum(tree.scores[p] for p in cut))) for cut in cuts("▁" + word)]
        total = sum(chance for _, chance in ways)
        scores.append(math.log(total))
        for cut, chance in ways:
            for piece in cut:
                used[piece] += n * chance / total
    lattices = lattice.build(words, tree)
    assert lattices.word_scores(tree.scores).tolist() == pytest.approx(scores)
    assert lattices.expected_pieces(tree.scores, np.array(times)).tolist() == pytest.approx(used)


def test_word_model_of_the_likelihood(spark, model_file):
    texts = ["A b b", "b c", None, "c d"]
    got = {r.doc_id: r for r in likelihood.text_scores(documents(spark, texts), F.col("doc_id") == 3, model_file).collect()}
    train = Counter(w for t in texts[:3] for w in [*(t or "").lower().split(), "END"])
    total, distinct = train.total(), len(train)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), "END"]
        base = sum(math.log10((train[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(tokens)
        assert (got[i].n_known, got[i].train_tokens, got[i].held_out) == (sum(w in train for w in tokens), total, i == 3)
        assert got[i].score < 0


def test_personal_data_spans(spark):
    # addresses and numbers made up for the test
    texts = ["mail a.b@c.org, d@e", "🎉 1.2.3.4 and 1.2.3.999", "4111 1111 1111 1111 or +1 (555) 123-4567", None, "a@b.c_d@e.f"]
    got = {r.doc_id: r.base for r in private_data.find_private_data(documents(spark, texts)).collect()}
    kinds = list(private_data.PATTERNS)
    assert {i: [(kinds[s.rank], s.start, s.end) for s in spans] for i, spans in got.items()} == {
        0: [("email", 5, 14)],
        1: [("ip", 2, 9)],
        2: [("card", 0, 19), ("phone", 23, 40)],
        3: [],
        4: [("email", 0, 5), ("email", 5, 11)],
    }


def test_terms_that_give_a_person_away(spark):
    # made up: the same person's address beside a nickname, in different lines
    told = [f"{w} write to zed x@y.org soon {w}" for w in ("ant", "bee", "cow", "dog")]
    docs = documents(spark, [*told, *["write to us soon"] * 40])
    found = private_data.find_private_data(docs)
    clean = {r.doc_id: r.text for r in private_data.hide_private_data(docs, found).collect()}
    assert clean[0] == "ant write to  <email> soon ant" and clean[10] == "write to us soon"


def test_terms_beside_rare_addresses_go_from_the_whole_text(spark):
    # made up: addresses that occur once each, beside a nickname that stands in another line too
    told = [f"{w} write to zed {w}@{w}.org soon\nso said zed" for w in ("ant", "bee", "cow", "dog")]
    docs = documents(spark, [*told, *["write to us soon\nso said all"] * 40])
    clean = {r.doc_id: r.text for r in private_data.hide_private_data(docs, private_data.find_private_data(docs)).collect()}
    assert clean[0] == "ant write to  <email> soon\nso said " and clean[10] == "write to us soon\nso said all"


def test_terms_count_once_per_document_and_line(spark):
    # made up: a term beside one name in two lines of a document, in one without an id and in a copied line
    lines = [(1, "name:x", "zed a"), (1, "name:x", "zed b"), (None, "name:x", "zed c"), (2, "name:x", "zed c"),
             (1, "name:y", "zed d"), (2, "name:y", "zed e"), *[(i, "name:z", "zed f") for i in range(5)]]
    docs = documents(spark, ["Zed!"] * 4 + ["other"] * 96)
    found = private_data.disclosing_terms(spark.createDataFrame(lines, "doc_id long, entity string, context string"), docs, 100)
    assert [(r.entity, r.term, round(r.disclosed, 6)) for r in found.collect()] == [("name:x", "zed", round(math.log(37.5, 50), 6))]
    # what is shuffled is lines, or counts per term, not each term of each document or line
    assert not re.search(r"hashpartitioning\(entity#\d+, term#\d+, [a-z]", found._jdf.queryExecution().executedPlan().toString())


def test_few_disclosing_terms_go_to_the_texts(spark):
    # made up: an address beside a nickname; texts that repeat an id or have none, and one without text
    told = [f"{w} write to zed x@y.org {w}" for w in ("ant", "bee", "cow", "dog")]
    docs = documents(spark, [*told, *["write to us soon"] * 40, None])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, F.greatest(F.lit(3), "doc_id")).when(F.col("doc_id") > 0, F.col("doc_id")))
    # far more than these terms take, but less than Spark expects of them before they are found
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        found = private_data.find_private_data(docs)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    hidden = sorted((str(r.doc_id), len(r.base), [s.value for s in r.spans if s.rank >= len(private_data.PATTERNS)]) for r in rows if r.base)
    assert len(rows) == 45 and hidden == [("1", 1, ["zed"]), ("3", 1, ["zed"]), ("3", 1, ["zed"]), ("None", 1, ["zed"])]


def test_shared_passages_go_once(spark):
    passage = "\n".join(f"shared line {i} of the passage" for i in range(12))
    texts = [f"own start {i}\n{passage}\nown end {i}" for i in range(3)] + [None, "", "single"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and [got[i].text for i in (3, 4, 5)] == texts[3:]
    for i in (1, 2):
        assert (got[i].n_lines, got[i].n_removed, got[i].text) == (14, 12, f"own start {i}\nown end {i}")


def test_parts_of_passages_and_long_lines_go_too(spark):
    long = " ".join(f"w{i}" for i in range(51))
    texts = ["a 1\nb 2\n\nc 3\nd 4", f"x\n{long}\ny", f"b 2\n\nc 3\n{long}\nd 4", f"{long} z\nc 3\nx", "e\ne\ne\ne\nf"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "d 4", 3: texts[3], 4: "e\ne\nf"}
    # texts that share an id, or have none, are told apart
    for same_id in (7, None):
        rows = line_dedup.remove_repeated_passages(docs.withColumn("doc_id", F.lit(same_id).cast("long"))).collect()
        assert len(rows) == len(texts) and sum(r.n_removed for r in rows) == 6


def test_rules_find_bad_texts(spark):
    good = ["plain words stand here number " + " ".join(f"w{i}x{j}" for j in range(60)) for i in range(60)]
    bad = ["### " + " ".join(f"w{i}x{j}%%%" for j in range(60)) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    got = quality_rules.judge_quality(documents(spark, [*good, *bad, None]), labels).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(60))


def test_repeated_windows():
    words = b"a b c x a b c d a b c".split()
    assert quality_rules.repeated_words(words) == 9
    assert quality_rules.repeated_words(b"a a a a".split()) == 4 and quality_rules.repeated_words([]) == 0


def test_derived_archive_records(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n"
    page = "<title>T &amp; t</title><p>caf\xe9<br>two</p><script>no()</script>".encode("latin-1")
    rows = [("<id:1>", "http://a.example/", "2024-01-01T00:00:00Z", head, page), (None, None, None, None, None)]
    got = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_header string, payload binary")).collect()
    assert len(got) == 4
    text = next(r for r in got if r.warc_type == "conversion" and r.refers_to)
    assert bytes(text.block).decode() == "T & t\ncafé\ntwo"
    assert (text.refers_to, text.source_headers["x-a"], text.source_digest) == ("<id:1>", "1, 2", web_archive.digest(page))
    assert web_archive.archive_bytes(text.asDict()).startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n")
    written = web_archive.archive_bytes(text.asDict()).decode()
    assert f"WARC-Source-Payload-Digest: {text.source_digest}\r\n" in written and "WARC-Source-Header: x-a: 1, 2\r\n" in written


@pytest.mark.parametrize("opening", ["<a ", "<p ", "<title", "<title>", "<!--", "<script>", "</"])
def test_pages_of_unclosed_tags_take_linear_time(opening):
    page = b"<p>seen</p>" + opening.encode() * (1_000_000 // len(opening))
    start = time.process_time()
    _, conversion = web_archive.derived_records("<id:1>", None, None, None, page)
    assert time.process_time() - start < 1
    assert conversion[-1].startswith(b"seen")


def test_a_tag_may_hold_a_less_than_sign_in_a_value():
    assert web_archive.plain_text('<p>one <a title="x<y">two</a> 1 < 2</p>three <b') == "one two 1 < 2\nthree"
