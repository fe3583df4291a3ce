"""Quality rules, applied as a short-circuit cascade.

Every rule rejects a text by one condition. The conditions sit in one CASE expression, so a
text is tested only until the first rule rejects it. Which rule comes first matters for the
cost only, never for the verdict: the order is chosen by rejections per second, both measured
on a sample.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.llm.common import let, read, text_of, words

Rule = Callable[[Column], Column]

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def _count(text: Column, kept: str) -> Column:
    """Characters of ``text`` that match the character class body ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def _word_count(text: Column) -> Column:
    return F.size(words(text))


# Each condition holds for a text that should go.
RULES: dict[str, Rule] = {
    "symbols": lambda t: 10 * _count(t, SYMBOLS) > _word_count(t),
    "exclamations": lambda t: 5 * _count(t, "!?") > _word_count(t),
    "capitals": lambda t: 2 * _count(t, r"\p{Lu}") > _count(t, r"\p{L}"),
    "few_letters": lambda t: 2 * _count(t, r"\p{L}") < F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")),
    "word_length": lambda t: ~F.length(t).between(3 * _word_count(t), 25 * _word_count(t)),
    "repeated_lines": lambda t: 10 * repeated_lines(t) > 3 * F.size(_lines(t)),
}


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = _lines(text)
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(found: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text, from its array of words.

    The windows' hashes are sorted with their positions, so equal windows are neighbours; the
    covered words are then counted in one pass over the repeated windows' positions.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.struct(
        F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("h"), i.alias("p")))
    again = let(F.sort_array(windows), lambda s: F.filter(
        s, lambda w, i: (F.get(s, i - 1)["h"] == w["h"]) | (F.get(s, i + 1)["h"] == w["h"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(again, lambda w: w["p"])), start, lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return F.when(F.size(found) >= 3, covered).otherwise(0)


def _base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words.cast("long") > 50 * n_words)


def rule_order(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 500) -> list[str]:
    """Rule names, most rejections per second first.

    Each rule is timed on the first ``sample_rows`` rows, of which only its verdicts reach the
    driver. A bare read of the same rows is timed first and subtracted.
    """
    text = docs.select(text_of("text").alias("text"))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = text.select(condition.cast("int").alias("x")).take(sample_rows)
        return time.perf_counter() - began, sum(r["x"] or 0 for r in found)

    floor, _ = timed(F.length("text") < 0)
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = timed(rule(F.col("text")))
        gain[name] = rejected / max(seconds - floor, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def first_failure(text: Column, rules: Mapping[str, Rule], order: Sequence[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the text; null if none does."""
    cases = F
    for name in order:
        cases = cases.when(rules[name](text), F.lit(name))
    return cases if order else F.lit(None).cast("string")


def measure_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """Word statistics and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or more than half of the words in repeated 3-word windows) and kept. The
    cascade runs only for texts that pass the base test. Null and empty texts have no words
    and fail it. Every input row gives one row, repeated rows included.
    """
    order = rule_order(docs, rules, sample_rows)
    df = docs.select("doc_id", text_of("text").alias("text"))
    df = df.select("doc_id", "text", let(words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("found"))
    df = df.select("doc_id", "text", "found.*", _base_failed(F.col("found.n_words"), F.col("found.n_repeat_words"))
                   .alias("base_failed"))
    return df.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(first_failure(F.col("text"), rules, order).isNull())
        .alias("kept"),
    )


def keep_good(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """The documents that pass the base test and every rule, with all their columns."""
    order = rule_order(docs, rules, sample_rows)
    text = text_of("text")
    good = let(words(text), lambda w: ~_base_failed(F.size(w), repeated_words(w)))
    return docs.filter(good).filter(let(text, lambda t: first_failure(t, rules, order).isNull()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return measure_quality(read(spark, tables_dir, "documents"))
