import datetime
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablework.functions.parsing import parse_day_month_year, parse_int_truncated, parse_number
from tablework.operators.changes import upsert_all

KEYS = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", "c", None])), max_size=12)


def _model_upsert(target, source):
    """Merge as the operator promises: matched keys take the source rows, NULL keys never match."""
    src_keys = {k for k, _ in source if k is not None}
    kept = [r for r in target if r[0] is None or r[0] not in src_keys]
    return Counter(kept + list(source))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, source=ROWS)
def test_upsert_matches_model_and_replay_is_idempotent(spark, target, source):
    schema = "k int, v string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    once = upsert_all(t, s, ["k"])
    got = Counter(tuple(r) for r in once.collect())
    assert got == _model_upsert(target, source)
    # Replaying the same batch on a table without duplicate keys changes nothing.
    src_unique = {k: v for k, v in source if k is not None}
    s1 = spark.createDataFrame(list(src_unique.items()), schema)
    first = upsert_all(t, s1, ["k"])
    again = upsert_all(spark.createDataFrame(first.collect(), schema), s1, ["k"])
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in first.collect())


NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def _number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def _date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


TEXTS = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{1,6}(\.[0-9]{1,3})? *\Z"),
    st.from_regex(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\Z"),
    st.sampled_from(["", " ", "abc", "2,50", "1e5", ".5", "5.", "31/02/2024", "2024-01-05", "29/2/2023", "29/2/2024"]),
    st.text(max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=200))
def test_lenient_parsers_match_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        "t", parse_number("t").alias("n"), parse_int_truncated("t").alias("i"), parse_day_month_year("t").alias("d")
    ).collect()
    for r in out:
        want_n = _number(r["t"])
        assert r["n"] == want_n, r
        want_i = None if want_n is None or abs(want_n) >= 2**31 else int(want_n)
        assert r["i"] == want_i, r
        assert r["d"] == _date(r["t"]), r
