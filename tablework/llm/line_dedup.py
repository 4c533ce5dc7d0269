"""Remove passages that repeat across documents, line by line.

A rolling hash goes over every two successive lines with words. Where it has been
seen before, the lines belong to a passage that stands elsewhere; where it is new,
the text is cut. So a passage is found from its first line to its last, whatever
stands around it. A long line is a passage by itself. Bytes are compared before
anything is removed; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import SPACE, documents, join_groups, stored

#: A line of more words than this is a passage by itself.
LONG_LINE_WORDS = 50
HAS_WORDS = f"[^{SPACE[1:]}"
IS_LONG = f"^(?:{SPACE}*+{HAS_WORDS}++){{{LONG_LINE_WORDS + 1}}}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although lambdas in it refer to it often."""
    return F.transform(F.array(value), use)[0]


def _windows(text: Column) -> Column:
    """Every two successive lines with words, and every long line: ``array<struct<place,last,code>>``.

    Places are line numbers from 0. Lines without words are passed over.
    """

    def window(first: Column, last: Column, lines: Column) -> Column:
        return F.struct(first["place"].alias("place"), last["place"].alias("last"), F.xxhash64(lines).alias("code"))

    def windows(lines: Column) -> Column:
        after = F.slice(lines, 2, F.size(lines))
        pairs = F.zip_with(after, lines, lambda b, a: F.when(b.isNotNull(), window(a, b, F.concat_ws("\n", a["line"], b["line"]))))
        long = F.transform(F.filter(lines, lambda a: a["line"].rlike(IS_LONG)), lambda a: window(a, a, a["line"]))
        return F.concat(F.array_compact(pairs), long)

    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    return _with(F.filter(lines, lambda a: a["line"].rlike(HAS_WORDS)), windows)


def _window_texts(text: Column, windows: Column) -> Column:
    """The windows with their lines: ``array<struct<place,last,code,lines>>``."""

    def read(lines: Column) -> Column:
        def one(w: Column) -> Column:
            second = F.when(w["last"] > w["place"], F.get(lines, w["last"]))
            return F.struct(w["place"].alias("place"), w["last"].alias("last"), w["code"].alias("code"), F.concat_ws("\n", F.get(lines, w["place"]), second).alias("lines"))

        return F.transform(windows, one)

    return _with(F.split(text, "\n"), read)


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines to remove: ``row, places``, the lines' numbers from 0.

    ``texts`` holds ``row`` (an identifier that can be sorted) and ``text``. Hashes
    find what may repeat; only those lines are gathered, and their bytes compared.
    """
    found = stored(texts.select("row", F.inline(_windows(F.col("text")))), "line-codes")
    repeated = stored(found.groupBy("code").agg(F.count(F.lit(1)).alias("times")).filter("times > 1"), "line-repeats")
    total = found.count()
    members = stored(join_groups(found, repeated, "code", "times", total).select("row", "place", "last", "code"), "line-members")
    by_row = members.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("place", "last", "code")).alias("windows"))
    same = (
        texts.join(by_row, F.col("row") == F.col("of"))
        .select("row", F.inline(_window_texts(F.col("text"), F.col("windows"))))
        .groupBy("code")
        .agg(F.min("lines").alias("low"), F.max("lines").alias("high"), F.min(F.struct("row", "place", "last")).alias("first"))
        .filter("low = high")
        .select("code", "first")
    )
    groups = stored(repeated.join(same, "code"), "line-groups")
    # the first occurrence stays whole, also where the next one begins inside it
    later = join_groups(members, groups, "code", "times", total).filter((F.col("row") != F.col("first.row")) | (F.col("place") > F.col("first.last")))
    return later.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("place", "last")))).alias("places"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without passages that stand elsewhere: ``doc_id, n_lines, n_removed, text``.

    The first occurrence, by id and place, stays. A passage is two or more successive
    lines with words, or one line of more than 50 words; lines without words between
    them do not count and go with them. Where lines of one hash differ in bytes, all
    stay. NULL texts stay NULL. Rows that are alike in id and text count as one document.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    texts = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    removed = repeated_lines(texts).withColumnRenamed("row", "of")
    left = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains("places", place))
    return texts.join(removed, F.col("row") == F.col("of"), "left").select(
        F.col("row.id").alias("doc_id"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
        F.when(F.col("places").isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text")).alias("text"),
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that they share with earlier ones."""
    return remove_repeated_passages(documents(spark, tables_dir))
