"""Quality rules learned as a decision list.

Sequential covering finds one rule after another that picks out bad texts: a
conjunction of thresholds on text statistics is grown on some of the labelled
texts, pruned on the others, and kept if it is precise there. The texts that it
covers are set aside before the next rule is sought. The list reads as plain
conditions and runs as one Spark CASE expression.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import documents, in_parts, stored, table, utf8

#: Most labelled texts that the rules are learned from; a fixed pseudo-random choice.
LABELLED_ROWS = 20_000
#: A rule must be this often right on texts it was not grown on, and cover so many of them.
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_RULES = 12
MAX_CONDITIONS = 4
#: Cut points that are tried for each statistic.
CUTS = 48

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct"]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def _deleted(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    joined = b"".join(words)
    seen: set[bytes] = set()
    repeated = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        _deleted(joined, SYMBOLS),
        repeated,
        repeated_words(words),
        _deleted(joined, CAPITALS),
        _deleted(joined, MARKS),
        len(set(words)),
    )


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        counts = np.array([_count(text) for text in batch["text"].to_pylist()], dtype="int64").reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in counts.T)], names=["doc_id", *COUNTS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text, none for NULL: words, characters in words,
    symbols, repeated lines, words in repeated three-word windows, capitals,
    punctuation marks and distinct words."""
    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    kinds = {"doc_id": texts.schema["doc_id"].dataType.simpleString()} | dict.fromkeys(COUNTS, "long")
    return texts.mapInArrow(_count_texts, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


#: What the rules look at: shares, so that they suit texts of any length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: _ratio(*parts) for name, parts in FEATURES.items()})


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (c.holds(values) for c in rule))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad texts are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MAX_CONDITIONS and inside.any() and not bad[inside].all():
        before = math.log2(max(bad[inside].mean(), 1e-9))
        best: tuple[float, Condition | None] = (1e-9, None)
        for feature, column in values.items():
            for cut in np.unique(np.quantile(column[inside], np.linspace(0, 1, CUTS))):
                for above in (True, False):
                    condition = Condition(feature, above, float(cut))
                    covered = inside & condition.holds(values)
                    hits = int(bad[covered].sum())
                    if hits:
                        gain = hits * (math.log2(hits / covered.sum()) - before)
                        best = max(best, (gain, condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The prefix of the rule that separates best on other texts, its precision and cover."""

    def worth(part: Rule) -> tuple[float, float, int]:
        covered = _covers(part, values)
        n, hits = int(covered.sum()), int(bad[covered].sum())
        return (2 * hits - n) / max(n, 1), hits / max(n, 1), n

    best = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda part: worth(part)[0])
    return best, *worth(best)[1:]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules that pick out bad texts, in order. Every third row is used for pruning."""
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    test = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and bad[left & ~test].any():
        grown = _grow({k: v[left & ~test] for k, v in values.items()}, bad[left & ~test])
        if not grown:
            break
        rule, precision, covered = _prune(grown, {k: v[left & test] for k, v in values.items()}, bad[left & test])
        if precision < MIN_PRECISION or covered < MIN_COVERED:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, counted from 1; NULL if none does."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(and_, (c.column() for c in rule)), i).otherwise(found)
    return found


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Judge every text by fixed limits, then by rules learned from labels (0 is bad).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept`` is false then, or if a learned rule holds; ``rule``
    says which. NULL and empty texts have no words and fail. Rows with a NULL label
    or id teach nothing; without labels there are no learned rules.
    """
    statistics = stored(with_features(text_statistics(docs, id_col, text_col)), "text-statistics")
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(F.min(label_col).alias("label"))
    sample = (
        known.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
        .join(statistics.select("doc_id", *FEATURES), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .toPandas()
    )
    rules = learn_rules({f: sample[f].to_numpy() for f in FEATURES}, sample["label"].to_numpy() == 0)
    few_words = F.col("n_words") < 50
    base_failed = few_words | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id",
        *COUNTS[:5],
        base_failed.alias("base_failed"),
        (~base_failed & rule_number(rules).isNull()).alias("kept"),
        rule_number(rules).alias("rule"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the rules learned from the labels."""
    return judge_quality(documents(spark, tables_dir), table(spark, tables_dir, "labels"))
