"""Cell cleaning, classification, CSV parsing and completion cleaning on single values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evidence_graph.functions import evidence as E
from evidence_graph.functions import text as X
from evidence_graph.operators import qa as Q
from evidence_graph.sources.feeds import PHENO_TERM_COLUMNS, parse_csv_lines


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("NA", None), ("None", None), ("", None), (None, None), ("#N/A", None), ("nan", None),
    ("na", "na"), ("Na", "Na"), (" ", " "), ("-", "-"), (" NA", " NA"),
])
def test_missing_values(spark, value, expected):
    assert one(spark, X.present, value) == expected


def test_strip_removes_unicode_whitespace(spark):
    assert one(spark, X.strip, "\t 　 Lead  \n") == "Lead"
    assert one(spark, X.strip, "   ") == ""


def test_whitespace_set_matches_python():
    python_ws = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(X.WHITESPACE) == python_ws


@pytest.mark.parametrize("value,expected", [
    ("21| 22||21", ["21", "22", "21"]), (None, []), ("NA", []), ("7", ["7"]), ("|", []),
])
def test_parse_pubmed_ids(spark, value, expected):
    assert one(spark, E.parse_pubmed_ids, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("marker/mechanism", "MARKER_MECHANISM"), (" Therapeutic ", "TREATS"),
    ("marker/mechanism|therapeutic", "ASSOCIATED_WITH"), (None, "ASSOCIATED_WITH"),
])
def test_classify_direct_evidence(spark, value, expected):
    assert one(spark, E.classify_direct_evidence, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("associated cause", "CAUSES"), ("because", "CAUSES"), ("no correlation", "LINKED_TO"), (None, "LINKED_TO"),
    ("not associated", "ASSOCIATED_WITH"), ("Association", "ASSOCIATED_WITH"), ("linked", "LINKED_TO"),
])
def test_classify_outcome(spark, value, expected):
    assert one(spark, E.classify_outcome, value) == expected


@pytest.mark.parametrize("value,expected", [
    (" Inhibits ^x", "DECREASES"), ("increases", "INCREASES"), ("^x", "ASSOCIATED_WITH"),
    ("increases^phenotype|decreases^activity", "INCREASES"), ("causes^phenotype", "CAUSES"),
    ("affects^cotreatment|increases^phenotype", "ASSOCIATED_WITH"), (None, "ASSOCIATED_WITH"),
])
def test_classify_action(spark, value, expected):
    assert one(spark, E.classify_action, value) == expected


def test_node_key_falls_back_to_name(spark):
    df = spark.createDataFrame([("", "Lead"), (None, "Lead"), ("C1", "Lead")], "i string, n string")
    assert [r[0] for r in df.select(E.node_key("i", "n")).collect()] == ["Lead", "Lead", "C1"]


def test_csv_lines(spark):
    lines = ['"a ""b"", c",x', "NA,None,na, ", "y#z,q", "# comment", "", ",".join(str(i) for i in range(16)),
             "short,row"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in parse_csv_lines(df, PHENO_TERM_COLUMNS).collect()}
    assert sorted(rows) == [0, 1, 2, 5, 6]
    assert rows[0]["chemicalname"] == 'a "b", c'
    assert (rows[1]["chemicalname"], rows[1]["casrn"], rows[1]["phenotypename"]) == ("NA", "na", " ")
    assert rows[2]["chemicalname"] == "y#z"
    assert rows[5]["extra"] == "13"
    assert rows[6]["casrn"] is None and rows[6]["extra"] is None


@pytest.mark.parametrize("completion,body", [
    ('{"head_contains": "lead"}', '{"head_contains": "lead"}'),
    ('```json\n{"a": 1}\n```', '{"a": 1}'),
    ('```cypher\n{"a": 1}', '{"a": 1}'),
    ('```json\n{"a": 1}\n```\nor\n```json\n{"b": 2}\n```', '{"a": 1}'),
    ('```JSON\n{"a": 1}\n```', 'JSON\n{"a": 1}'),
    ('  \n```\n{"a": 1}\n```  ', '{"a": 1}'),
    ("I cannot answer that.", "I cannot answer that."),
])
def test_completion_body(spark, completion, body):
    assert one(spark, Q.completion_body, completion) == body


def test_extract_patterns(spark):
    import datetime as dt

    # Made-up model completions covering usable, empty, refused and malformed patterns.
    rows = [
        (1, '{"tail_contains": "alopecia", "predicate": "CAUSES"}'),
        (2, "{}"),
        (3, "I cannot answer that."),
        (4, '```json\n{"head_contains": "lead", "max_rows": 25}\n```'),
        (5, '{"head_contains": "", "tail_contains": ""}'),
        (6, '{"predicate": "TREATS", "max_rows": "many"}'),
        (7, '{"head_contains": 5, "tail_contains": "x", "max_rows": 2.5}'),
        (8, "MATCH (h) RETURN h"),
        (9, '{"head_contains": "a"} trailing text'),
    ]
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(q, 1, t, "m", c) for q, c in rows],
                               "question_id bigint, attempt int, created_at timestamp, model string, completion string")
    got = {r["question_id"]: r for r in Q.extract_patterns(df).collect()}
    assert got[1]["valid"] and got[1]["tail_contains"] == "alopecia" and got[1]["max_rows"] == 10
    assert not got[2]["valid"] and got[2]["max_rows"] is None
    assert not got[3]["valid"]
    assert got[4]["valid"] and got[4]["head_contains"] == "lead" and got[4]["max_rows"] == 25
    assert not got[5]["valid"]
    assert got[6]["valid"] and got[6]["max_rows"] == 10
    assert got[7]["valid"] and got[7]["head_contains"] is None and got[7]["max_rows"] == 10
    assert not got[8]["valid"]
    assert not got[9]["valid"]


def test_latest_attempt_wins(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(1, 1, t, "m", "{}"), (1, 2, t, "m", '{"predicate": "CAUSES"}'),
                                (1, 2, t, "m", '{"predicate": "CAUSES"}')],
                               "question_id bigint, attempt int, created_at timestamp, model string, completion string")
    got = Q.extract_patterns(df).collect()
    assert len(got) == 1 and got[0]["valid"] and got[0]["predicate"] == "CAUSES"
