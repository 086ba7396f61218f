"""Quality rules as a short-circuit cascade of built-in column expressions.

Every rule is timed on a stored sample and its share of rejected texts is noted there; the
rules then run in the order of rejections per second, and a text that one rule rejects is
spared the others. The order changes the cost, never the verdict. Measures of a text are
array functions over its own words, so a row is judged where it is read, without a shuffle.

Defined results: NULL and empty texts have no words, no symbols and no lines, and fail; a text
counts whole; repeated rows are judged alike; measures replace columns of the same name.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import unused_name

from quayside.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text is rejected; NULL counts as not rejected."""

    name: str
    rejects: Column


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more, the first time included.

    Runs are compared by a 64-bit hash. Only a text that has equal ones sorts them with their
    places, which makes equal runs neighbours whatever the text's length.
    """

    def runs(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def repeated_places(by_run: Column) -> Column:
        again = F.filter(
            by_run,
            lambda r, i: (r["run"] == F.get(by_run, i - 1)["run"]) | (r["run"] == F.get(by_run, i + 1)["run"]),
        )
        return F.sort_array(F.transform(again, lambda r: r["at"]))

    def covered(hashes: Column) -> Column:
        by_run = F.sort_array(F.transform(hashes, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        count = F.aggregate(
            _bind(by_run, repeated_places),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda seen, at: F.struct(
                (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")
            ),
            lambda seen: seen["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)

    return _bind(_bind(words, runs), covered).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES``; words are what white space separates."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words, lines = unused_name(docs, "words"), unused_name(docs, "lines")
    split = docs.withColumns({
        words: F.array_remove(F.split(whole, SPACE), ""),
        lines: F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    return split.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(F.col(words)),
        }
    ).drop(words, lines)


def too_short_or_repetitive(least_words: int = 50, most_repeated: int = 50) -> Column:
    """Fewer words than asked for, or more than this percentage of them in repeated runs."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def prose_rules(text: str = "text") -> list[Rule]:
    """Signs that a measured text isn't prose. The limits are loose: plain prose of any language passes."""
    n_words = F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n_words),
        Rule("word length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 20 * n_words)),
        Rule("repeated lines", F.col("n_dup_lines") > 0.3 * F.regexp_count(F.col(text), F.lit(r"\n"))),
        Rule("capitals", F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.5 * F.col("word_chars")),
        Rule("no letters", F.regexp_count(F.col(text), F.lit(r"(?<!\S)[^\p{L}\s]+(?!\S)")) > 0.3 * n_words),
    ]


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule], fraction: float, most_rows: int) -> list[Rule]:
    """The rules in the order of rejected texts per second, tried on a stored sample.

    A rule is charged for the measures that it reads: Spark computes no others.
    """
    sample = measured(stored(docs.sample(fraction, seed=0).limit(most_rows), "rule-sample"))
    rates: dict[str, float] = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
        rates[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def cascade(
    docs: DataFrame, rules: Sequence[Rule], to: str = "kept", fraction: float = 0.05, most_rows: int = 1000
) -> DataFrame:
    """Add the measures and ``to``: whether no rule rejects the row.

    Rules that come after a rejection aren't run.
    """
    passed = F.lit(True)
    for rule in reversed(by_rejection_per_cost(docs, rules, fraction, most_rows)):
        passed = F.when(rule.rejects, False).otherwise(passed)
    return measured(docs).withColumn(to, passed)
