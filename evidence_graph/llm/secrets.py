"""Secret scan: known credential shapes, plus strings too random to be words.

The known shapes are found by pattern. Other candidate strings are judged by Shannon entropy
in a sliding window, whose character counts are updated as one character enters and one
leaves. A string has 16 possible characters if it is hexadecimal, 32 in base32, 36 with letters
of one case and digits, and 64 in general, so each class has its own limit. Strings that are random
by design but public (UUIDs, sample keys) and words are on an allow-list. Letters of one case alone
count as words, however random.

All of it is built from SQL expressions over one row, so a scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.llm.common import let, read, text_of

# kind: (pattern, group whose length counts, least length), in the order used for ties.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Texts without a match of these have no span of the kind; a cheap test before the search.
_PRESENT = {"hex": r"[0-9a-f]{24}"}
KINDS = (*PATTERNS, "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
# Bits per character that some window must reach, by class; the first that fits counts. A random
# window of 24 has about 3.5, 4.0, 4.0 and 4.2, and 99 % of those of one case reach their limit.
CLASSES = (("^([0-9a-f]+|[0-9A-F]+)$", 3.0), ("^([a-z2-7]+|[A-Z2-7]+)=*$", 3.5), ("^([a-z0-9]+|[A-Z0-9]+)=*$", 3.6))
OTHER_BITS = 3.9
# No pattern here repeats a group, which would take a stack frame a repetition.
ALLOWED = "|".join((
    r"^[0-9+/_=-]+$",                                                           # numbers and dates
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",      # UUID
    # Made up for manuals; a long random string may hold such letters by chance.
    r"(?i)^(?=.{0,128}$).*(example|sample|dummy|placeholder|xxxx|0123456789|abcdefgh)",
))
# Slugs and paths are words with up to four digits after some of them; these do not fit in.
NO_SLUG = r"^[A-Za-z]*[0-9]|[0-9][A-Za-z]|[0-9]{5}"

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running result of ``join`` (a sum, a maximum) over an array of positive numbers.

    By doubling: in pass k every number takes in the one 2^k places before it, so n numbers
    need log2(n) passes.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int"))
    return F.aggregate(passes, numbers, lambda done, k: F.transform(
        done, lambda x, i: join(x, F.coalesce(F.get(done, (i - F.pow(F.lit(2.0), k)).cast("int")), F.lit(0)))))


def _matches(text: Column, kind: int, pattern: str, group: int, least: int, present: str) -> Column:
    """Spans of the matches of ``pattern``, from left to right, in code points.

    A match starts after all gaps and matches before it; those lengths are summed up.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.length(m) + F.length(g))
    spans = F.zip_with(F.zip_with(found, running(steps, lambda a, b: a + b), lambda m, e: F.struct(
        (e - F.length(m)).alias("start"), F.lit(kind).alias("kind"), e.alias("end"))),
        counted, lambda s, c: F.struct(s["start"], s["kind"], s["end"], F.length(c).alias("n")))
    kept = F.transform(F.filter(spans, lambda s: s["n"] >= least), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.when(text.rlike(present), kept.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``width`` characters of an ASCII string.

    With counts c of the characters in the window, the entropy is log2(width) minus the sum of
    c * log2(c) over width. As the window moves on, one character leaves and one enters; the sum
    changes by their two counts among the characters that stay.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def gain(stay: Column, code: Column) -> Column:
        return let(F.size(F.filter(stay, lambda c: c == code)), lambda n: weight(n + 1) - weight(n))

    def lowest(codes: Column) -> Column:
        changes = F.transform(codes, lambda code, i: let(
            F.slice(codes, F.greatest(i - width + 2, F.lit(1)), F.least(i, F.lit(width - 1))),
            lambda stay: gain(stay, code) - F.when(i >= width, gain(stay, F.get(codes, i - width))).otherwise(0.0)))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(1e9).alias("least"))
        return F.aggregate(changes, start, lambda s, change: F.struct(
            (s["sum"] + change).alias("sum"), (s["seen"] + 1).alias("seen"),
            F.when(s["seen"] + 1 >= width, F.least(s["least"], s["sum"] + change)).otherwise(s["least"]).alias("least")),
            lambda s: s["least"])

    return F.log2(F.lit(float(width))) - let(F.transform(F.split(string, ""), lambda c: F.ascii(c)), lowest) / width


def _worded(string: Column) -> Column:
    """True for words, slugs and what else is allowed; in words of both cases, capitals are five letters apart or more."""
    capitals = F.size(F.regexp_extract_all(string, F.lit("[a-z][A-Z]"), F.lit(0)))
    words = ~string.rlike("[0-9]") & (5 * capitals < F.length(string))
    slug = string.rlike("[-_/=+]") & string.rlike("[0-9]") & ~string.rlike(NO_SLUG)
    return words | slug | string.rlike(ALLOWED)


def _outside(span: Column, base: Column) -> Column:
    """The parts of a span that no base span covers, as (start, end)."""
    def parts(inside: Column) -> Column:
        starts = F.concat(F.array(span["start"]), running(F.transform(inside, lambda b: b["end"]), F.greatest))
        ends = F.concat(F.transform(inside, lambda b: b["start"]), F.array(span["end"]))
        return F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda p: p["start"] < p["end"])

    return let(F.filter(base, lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"])), parts)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to the given rows, which need a ``text`` column.

    Both are arrays of (start, kind, end), sorted, with kind a position in KINDS and the end
    exclusive. ``base`` has the matches of PATTERNS, ``spans`` also the high-entropy strings, or
    what base spans leave of them. Null and empty texts have none.
    """
    text = F.col("text")
    df = docs.withColumn("text", text_of("text"))
    found = [_matches(text, k, p, g, n, _PRESENT.get(kind, p)) for k, (kind, (p, g, n)) in enumerate(PATTERNS.items())]
    df = df.withColumn("base", F.sort_array(F.concat(*found)))
    df = df.withColumn("candidates", F.zip_with(
        _matches(text, len(PATTERNS), CANDIDATE, 0, WINDOW, CANDIDATE), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
        lambda s, string: F.struct(s["start"], s["kind"], s["end"], string.alias("string"))))

    def random(span: Column) -> Column:
        string = span["string"]
        limit = F.coalesce(*[F.when(string.rlike(pattern), bits) for pattern, bits in CLASSES], F.lit(OTHER_BITS))
        return ~_worded(string) & (window_entropy(string) >= limit)

    def left(span: Column) -> Column:
        def text_at(part: Column) -> Column:
            return F.substring(span["string"], part["start"] - span["start"] + 1, part["end"] - part["start"])

        parts = F.filter(_outside(span, F.col("base")), lambda p: ~_worded(text_at(p)))
        return F.transform(parts, lambda p: F.struct(p["start"], span["kind"].alias("kind"), p["end"]))

    df = df.withColumn("extra", F.flatten(F.transform(F.filter("candidates", random), left)).cast(_SPANS))
    return df.withColumn("spans", F.sort_array(F.concat("base", "extra"))).drop("candidates", "extra")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; texts without one stay as they are.

    Where ``n_chars`` exists, it is counted again for changed texts.
    """
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    df = find_secrets(row)
    # Each span is preceded by the text since the furthest end so far; a span that starts before
    # that end adds no second mask.
    df = df.withColumn("reach", running(F.transform("spans", lambda s: s["end"]), F.greatest))
    at = lambda i: F.coalesce(F.get("reach", i - 1), F.lit(0))
    parts = F.transform("spans", lambda s, i: F.when(s["start"] < at(i), "").otherwise(
        F.concat(F.substring(F.col("text"), at(i) + 1, s["start"] - at(i)), F.lit(mask))))
    cut = F.concat(F.array_join(parts, ""), F.substring(F.col("text"), at(F.size("spans")) + 1, F.length("text")))
    df = df.withColumn("clean", F.when(F.size("spans") > 0, cut))
    columns = []
    for name in docs.columns:
        old = F.col("row")[name]
        new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema[name].dataType)}.get(name)
        columns.append((old if new is None else F.when(F.col("clean").isNotNull(), new).otherwise(old)).alias(name))
    return df.select(*columns)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every row of ``documents``."""
    df = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == list(PATTERNS).index(kind))).cast("long")
    return df.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                     count("hex").alias("n_hex"), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                     written(F.col("spans")).alias("spans"))
