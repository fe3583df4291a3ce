"""Secret spans against Python's regular expressions, entropy against its definition, and masking.

All credentials in these tests are made up.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

from pyspark.sql import functions as F

from evidence_graph.llm import secrets as S
from evidence_graph.llm.common import read

RANDOM = "aG7kQ2zX9pLm4RtV8wYc3BnD6fHs"


def base_spans(text):
    kinds = {"assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, g, n)) in enumerate(kinds.items())
             for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return [(kind, s, e) for s, _, kind, e in sorted(found)]


def entropy(s, width=S.WINDOW):
    def h(w):
        return -sum(n / width * math.log2(n / width) for n in collections.Counter(w).values())
    return max(h(s[i:i + width]) for i in range(len(s) - width + 1))


ODD = [(-1, None), (-2, ""), (-3, "secret: token: abcdef password=é token='x1y2z3'"), (-4, "𝒳𝒳 API_KEY = \"abc-123\" AKIA" + "Z9" * 10),
       (-5, "token=" + "0123456789abcdef" * 3 + " " + "ab12" * 9), (-6, ("token=abcdefg " * 3000)), (-7, "AKIAAKIA short AKIA"),
       (-8, "ſecret=abcdefgh toKen:abcdefgh"), (-8, "ſecret=abcdefgh toKen:abcdefgh")]


def test_base_spans_match_plain_search(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(ODD, "doc_id long, text string"))
    expected = sorted((d, ",".join(f"{k}:{s}:{e}" for k, s, e in base_spans(t))) for d, t in docs.collect())
    found = S.find_secrets(docs)
    got = sorted(map(tuple, found.select("doc_id", S.written(F.col("base"))).collect()))
    assert got == expected
    assert found.filter(F.size(F.array_except("base", "spans")) > 0).count() == 0


def test_query_digest(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = dict(read(spark, folder, "documents").select("doc_id", "text").collect())
    for r in S.secret_spans(spark, folder).collect():
        spans = base_spans(texts[r.doc_id])
        text = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for k, _, _ in spans) for kind in S.PATTERNS]


def test_window_entropy_is_exact(spark):
    strings = [RANDOM, "a" * 40, "ab12" * 30, RANDOM + "a" * 50 + RANDOM[::-1], "0123456789abcdef" * 2]
    got = spark.createDataFrame([(s,) for s in strings], "s string").select("s", S.window_entropy(F.col("s"))).collect()
    assert all(abs(h - entropy(s)) < 1e-9 for s, h in got)


def test_entropy_adds_random_strings_only(spark):
    harmless = ["Donaudampfschifffahrtsgesellschaft", "123e4567-e89b-12d3-a456-426614174000",
                "2024-01-02-2024-01-03-2024-01-04", "docs/guide/install/linux/page-12", "EXAMPLE" + RANDOM]
    df = spark.createDataFrame([(f"see {RANDOM} here",), *[(f"see {h} here",) for h in harmless]], "text string")
    got = [r[0] for r in S.find_secrets(df).select(S.written(F.col("spans"))).collect()]
    assert got == [f"entropy:4:{4 + len(RANDOM)}"] + [""] * len(harmless)


def test_masking(spark):
    docs = spark.createDataFrame(
        [(1, f"é token = \"{'0a' * 20}\" and {RANDOM}.", 9, "x"), (2, "nothing", 5, None), (3, None, None, None)],
        "doc_id long, text string, n_chars int, spans string")
    out = S.mask_secrets(docs)
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert [tuple(r) for r in out.collect()] == [(1, "é [SECRET]\" and [SECRET].", 25, "x"), (2, "nothing", 5, None), (3, None, None, None)]
    assert S.mask_secrets(docs.limit(0)).count() == 0


def test_random_strings_of_one_case(spark):
    import random
    import string

    from evidence_graph.llm.secrets import find_secrets

    # Made-up keys, drawn at random for this test.
    rng = random.Random(12)
    for characters in (string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"):
        keys = [("".join(rng.choices(characters, k=24)),) for _ in range(400)]
        keys = [k for k in keys if not k[0].isalpha()]
        found = find_secrets(spark.createDataFrame(keys, "text string")).filter("size(spans) > 0").count()
        assert found >= 0.97 * len(keys)


def test_long_strings_take_seconds(spark):
    import base64
    import random
    import time

    # Made up: a megabyte of random bytes as base64, and a slug of very many parts.
    embedded = base64.b64encode(random.Random(5).randbytes(750_000)).decode()
    docs = spark.createDataFrame([(embedded,), ("a" + "-b1" * 100_000,)], "text string")
    start = time.monotonic()
    spans = [r[0] for r in S.find_secrets(docs).select(S.written(F.col("spans"))).collect()]
    assert time.monotonic() - start < 60
    assert spans[0].endswith(f":{len(embedded)}") and spans[1] == ""


def test_random_strings_around_a_base_span_are_found(spark):
    # Made-up keys: one with a hexadecimal middle, one of letters alone, and names as programs use them.
    key = RANDOM + "0a1b" * 8 + RANDOM[::-1]
    letters = "aGkQzXpLmRtVwYcBnDfHsUjEiOqWeRtYxCvZbNmK"
    texts = [f"see {key} here", f"see {letters} here", "see getElementsByClassNameFromDocument here", "access_token=" + "a1b2c3d4" * 5]
    out = [r[0] for r in S.mask_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert re.fullmatch(r"see (\[SECRET\])+ here", out[0]) and out[1] == "see [SECRET] here"
    assert out[2:] == [texts[2], "access_[SECRET]"]
