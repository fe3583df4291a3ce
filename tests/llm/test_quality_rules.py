"""Quality measures against a plain Python count, and the verdicts of the cascade."""

from __future__ import annotations

import os
import re

from evidence_graph.llm import quality_rules as Q
from evidence_graph.llm.common import read

PROSE = "\n".join(" ".join(f"word{i}x{j} Alpha" for j in range(6)) for i in range(8))


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 400 else None
    if often is None:
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        often = {w for w, n in seen.items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_match_plain_count(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n\t "), (-4, "a b a b a b"), (-5, "x\x1cy é\x0b𝒳 z"),
                                 (-6, "a b c " * 400), (-7, "one\n one\none\n\n"), (-7, "one\n one\none\n\n")], "doc_id long, text string")
    docs = docs.union(odd)
    expected = sorted((d, *counted(t)) for d, t in docs.collect())
    got = Q.measure_quality(docs)
    assert got.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = got.collect()
    assert sorted(tuple(r)[:7] for r in rows) == expected
    assert not any(r.kept for r in rows if r.base_failed)


def test_rules_reject_junk_and_keep_prose(spark):
    texts = {"prose": PROSE, "symbols": PROSE.replace(" ", "### "), "capitals": PROSE.upper().replace("X", "Y"),
             "exclamations": PROSE.replace(" ", "!! "), "few_letters": "12345 6789 3.14 " * 30,
             "repeated_lines": PROSE + "\nthe same footer" * 9, "word_length": "a b c d e f g h i j " * 9}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    from pyspark.sql import functions as F
    for order in (list(Q.RULES), list(Q.RULES)[::-1]):
        verdicts = dict(df.select("name", Q.first_failure(F.col("text"), Q.RULES, order)).collect())
        assert verdicts.pop("prose") is None
        assert all(verdicts.values())
    for name, text in texts.items():
        if name != "prose":
            assert df.filter(df.name == name).select(Q.RULES[name](F.col("text"))).head()[0], name


def test_order_puts_rejecting_rules_first(spark):
    docs = spark.createDataFrame([(i, PROSE.replace(" ", "!! ")) for i in range(50)], "doc_id long, text string")
    rules = {"never": lambda t: t.isNull(), "exclamations": Q.RULES["exclamations"]}
    assert Q.rule_order(docs, rules) == ["exclamations", "never"]


def test_filter_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, PROSE, "a"), (2, None, None), (3, "short", "b")], "doc_id long, text string, words string")
    assert [tuple(r) for r in Q.keep_good(docs).collect()] == [(1, PROSE, "a")]
    assert Q.keep_good(docs.limit(0)).columns == docs.columns
    assert Q.measure_quality(docs.filter("false")).count() == 0
