"""Column expressions agree with plain Python on generated text, checked in one Spark job."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evidence_graph.functions import evidence as E
from evidence_graph.functions import text as X

NA = set(X.NA_TOKENS)

# Made-up cells: letters, digits, pipes, carets and every kind of Unicode whitespace.
cells = st.one_of(
    st.sampled_from(sorted(NA) + ["na", " ", "-", "", "21| 22||21", " Inhibits ^x"]),
    st.text(alphabet=st.sampled_from(list("aZ09|^ -İ") + list(X.WHITESPACE)), max_size=12),
    st.text(max_size=8),
)


def py_present(v):
    return None if v is None or v == "" or v in NA else v


def py_ids(v):
    v = py_present(v)
    return [] if v is None else [x.strip() for x in v.split("|") if x.strip()]


def py_action(v):
    v = py_present(v)
    if v is None:
        return "ASSOCIATED_WITH"
    first = v.split("^", 1)[0].strip().lower()
    return {"increases": "INCREASES", "decreases": "DECREASES", "inhibits": "DECREASES",
            "causes": "CAUSES"}.get(first, "ASSOCIATED_WITH")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(cells, min_size=20, max_size=60))
def test_expressions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(
        "i", X.present("v").alias("p"), X.strip("v").alias("s"), X.norm("v").alias("n"),
        E.parse_pubmed_ids("v").alias("ids"), E.classify_action(X.present("v")).alias("a"),
    ).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["p"] == py_present(v)
        assert r["s"] == v.strip()
        assert r["n"] == v.strip().lower()
        assert r["ids"] == py_ids(v)
        assert r["a"] == py_action(v)


def test_null_cells(spark):
    df = spark.createDataFrame([(None,)], "v string")
    r = df.select(X.present("v").alias("p"), E.parse_pubmed_ids("v").alias("ids"),
                  E.classify_outcome(F.col("v")).alias("o")).first()
    assert (r["p"], r["ids"], r["o"]) == (None, [], "LINKED_TO")


# Made-up field text: commas, quotes, hashes, pipes, carets and padding.
fields = st.text(alphabet=st.sampled_from(list('ab, "#|^') + ["\xa0"]), max_size=6)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(fields, min_size=1, max_size=16), min_size=10, max_size=40))
def test_csv_lines_round_trip(spark, rows):
    import csv
    import io

    from evidence_graph.sources.feeds import PHENO_TERM_COLUMNS, parse_csv_lines

    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_csv_lines(df, PHENO_TERM_COLUMNS).collect()}
    for i, (row, line) in enumerate(zip(rows, lines)):
        if line == "" or line.startswith("#"):
            assert i not in got
            continue
        padded = (row + [None] * 14)[:14]
        parsed = [got[i][c] for c in PHENO_TERM_COLUMNS]
        assert [None if v in ("", None) else v for v in parsed] == [None if v in ("", None) else v for v in padded]
