"""Personal data, and the terms that give it away.

Fixed patterns find e-mail and IP addresses, card and phone numbers. Masking those
isn't enough where the words around them point to the same person. The corpus tells
which do: a term discloses a protected entity as far as seeing the term makes the
entity likely, measured as their pointwise mutual information over the entity's own
information content (1: the term only occurs with the entity). Most addresses and
numbers are too rare for that, so what they have in common counts as an entity too:
a mail name, a domain, a network, or just the kind. Disclosing terms are removed from
the whole text that holds the entity or, if they disclose less, generalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import SPACE, WORD, documents, join_groups, stored

_LOCAL = "A-Za-z0-9._%+-"
#: Patterns of each kind, in the order of their names in results. They match what the
#: plain forms below match; the possessive loops and the look-behinds (a match starts
#: where a run starts, or where the last match ended) keep the time linear on long runs.
#: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+   ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#: card [0-9]([\x20-]?[0-9])+   phone \+[0-9][\x20().0-9-]+[0-9]
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A disclosing term stands beside the entity in so many documents and different lines at least.
MIN_SEEN = 3
#: Share of the entity's information that a term must disclose to be generalised, or removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Order of kinds at one position.
KINDS = [*PATTERNS, "generalised", "removed"]
SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Doubling every second digit from the right, the digit sum is a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    n = F.length(_digits(value))
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str, rank: int) -> Column:
    """All matches with their positions in code points, counted from 0, end exclusive.

    Spark extracts matches without positions; the pieces between them give these.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """Valid matches of every kind, by start, then kind."""
    signs = {"email": "@", "ip": ".", "phone": "+"}
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(matches(text, pattern, rank), lambda s: _valid(kind, s["value"]))
        sign = text.contains(signs[kind]) if kind in signs else F.lit(True)
        kinds.append(F.when(sign, spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*kinds))


def _entities(span: Column) -> Column:
    """What a found value stands for, from itself to its kind: ``array<string>``."""
    value, kind = F.lower(span["value"]), F.array(*map(F.lit, PATTERNS))[span["rank"]]

    def named(part: str, of: Column) -> Column:
        return F.concat(F.lit(f"{part}:"), of)

    email = F.array(kind, named("address", value), named("name", F.substring_index(value, "@", 1)), named("domain", F.substring_index(value, "@", -1)))
    ip = F.array(kind, named("ip", value), named("network", F.substring_index(value, ".", 3)))
    return F.when(kind == "email", email).when(kind == "ip", ip).otherwise(F.array(kind, named("number", _digits(value))))


def _entity_lines(found: DataFrame) -> DataFrame:
    """The line around each entity, without its value: ``doc_id, entity, context``."""
    spans = found.select("doc_id", "text", F.explode("spans").alias("s"))
    before = F.substring_index(F.substring("text", F.lit(1), F.col("s.start")), "\n", -1)
    after = F.substring_index(F.substring("text", F.col("s.end") + 1, F.length("text")), "\n", 1)
    return spans.select(
        "doc_id",
        F.explode(_entities(F.col("s"))).alias("entity"),
        F.concat(before, F.lit(" "), after).alias("context"),
    )


def _terms(text: Column) -> Column:
    """Distinct words in lower case, without punctuation around them."""
    return F.array_distinct(F.transform(F.split(F.lower(text), f"{SPACE}+"), _bare))


def _bare(word: Column) -> Column:
    return F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _with_terms(lines: DataFrame, *columns: str) -> DataFrame:
    """The terms beside each entity, a row for each: the given columns, ``entity, term``."""
    return lines.select(*columns, "entity", F.explode(_terms(F.col("context"))).alias("term")).filter("term != ''")


def _term_spans(text: Column, ranks: Column) -> Column:
    """Spans of the words that ``ranks``, a map from terms to ranks, holds."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    gaps = F.transform(F.split(text, WORD, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, word: Column) -> Column:
        begin = state["at"] + word["gap"]
        end = begin + F.length(word["value"])
        span = F.struct(begin.alias("start"), word["rank"].alias("rank"), end.alias("end"), word["value"].alias("value"))
        spans = F.when(word["rank"].isNotNull(), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    ranked = F.zip_with(
        words,
        F.slice(gaps, 1, F.size(words)),
        lambda v, g: F.struct(v.alias("value"), g.alias("gap"), F.try_element_at(ranks, _bare(F.lower(v))).alias("rank")),
    )
    return F.aggregate(ranked, start, step, lambda state: state["spans"])


def disclosing_terms(lines: DataFrame, docs: DataFrame, total: int) -> DataFrame:
    """Terms that give an entity away: ``entity, term, disclosed``.

    Documents are what is counted, so a group of copies weighs on both sides alike;
    the least number of different lines keeps a single copied line from counting.
    """
    # few entities have as many lines as a term must share with them; only theirs are cut into terms
    entities = stored(
        lines.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"), F.count(F.lit(1)).alias("lines")).filter(F.col("lines") >= MIN_SEEN),
        "private-entities",
    )
    often = join_groups(lines, entities, "entity", "lines", lines.count())
    # lines are shuffled before they are cut, which takes far less than to shuffle each of their terms
    lines_of = _with_terms(often.select("entity", "context").distinct()).groupBy("entity", "term").count()
    docs_of = _with_terms(often.repartition("doc_id"), "doc_id").distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"))
    pairs = lines_of.filter(F.col("count") >= MIN_SEEN).join(docs_of.filter(F.col("both") >= MIN_SEEN), ["entity", "term"])
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    information = -F.log2(F.col("with_entity") / total)
    mutual = F.log2(F.col("both") * float(total) / (F.col("with_entity") * F.col("with_term")))
    return (
        pairs.join(entities.select("entity", "with_entity"), "entity")
        .join(words, "term")
        .select("entity", "term", F.coalesce(F.try_divide(mutual, information), F.lit(0.0)).alias("disclosed"))
        .filter(F.col("disclosed") >= GENERALISE_FROM)
    )


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and of disclosing terms in every whole text.

    Returns ``doc_id, base, spans``: arrays of (start, rank, end, value), rank being
    the kind's place in KINDS, in code points, end exclusive. NULL texts have none.
    Rows that repeat an id get the disclosing terms of all of them, so ids should be
    unique. Terms are looked for in the whole texts that hold what they disclose.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = stored(
        texts.withColumn("spans", pattern_spans(F.col("text"))).withColumn("text", F.when(F.size("spans") > 0, F.col("text"))),
        "private-spans",
    )
    lines = stored(_entity_lines(found.filter("text is not null")), "private-lines")
    terms = stored(disclosing_terms(lines, texts, found.count()), "private-terms")
    holding = found.filter("text is not null").select(
        "doc_id", "text", F.explode(F.array_distinct(F.flatten(F.transform("spans", _entities)))).alias("entity")
    )
    told = holding.join(terms.select("entity").distinct(), "entity", "left_semi").select("doc_id", "entity", F.explode(_terms(F.col("text"))).alias("term"))
    rank = F.when(F.max("disclosed") >= REMOVE_FROM, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    # stored, so that its size is known: as long as few documents are concerned, the texts aren't shuffled
    hidden = stored(
        told.join(terms, ["entity", "term"])
        .groupBy("doc_id", "term")
        .agg(rank.alias("rank"))
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "rank"))).alias("ranks")),
        "private-hidden",
    )
    joined = found.join(hidden, F.col("doc_id").eqNullSafe(F.col("of")), "left").withColumn(
        "more", F.when(F.col("ranks").isNotNull(), _term_spans(F.col("text"), F.col("ranks")))
    )
    # a term is a whole word outside the entities themselves
    outside = F.filter(
        F.coalesce("more", F.array().cast(f"array<{SPAN}>")),
        lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])),
    )
    return joined.select(
        "doc_id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", outside)).alias("spans")
    )


def hide_private_data(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace found spans in the texts: entities and generalised terms by their kind
    in angle brackets, removed terms by nothing. Where spans overlap, the first counts."""
    spans = found.select(F.col("doc_id").alias("of"), "spans")
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    names = F.array(*[F.lit("" if kind == "removed" else f"<{kind}>") for kind in KINDS])

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        replaced = F.struct(span["end"].alias("at"), F.concat(state["out"], between, names[span["rank"]]).alias("out"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(state)

    hidden = F.aggregate("spans", start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return docs.join(spans, docs[id_col] == F.col("of"), "left").withColumn(text_col, F.coalesce(hidden, text)).drop("of", "spans")


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_private_data(documents(spark, tables_dir))
    counts = [
        F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(PATTERNS)
    ]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
