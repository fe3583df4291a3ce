"""Question answering: batch retrieval, the answer prompt, and model calls made once."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pandas as pd

from conftest import chem_disease_rows, write_tables
from evidence_graph.operators import qa as Q
from evidence_graph.plans import jobs

T = dt.datetime(2026, 1, 1)


def qa_folder(spark, folder, completions):
    # 25 made-up chemicals that treat one made-up disease, and one that causes it.
    rows = [(f"Chem{i:02d}", f"C{i:02d}", "Alopecia Areata", "MESH:D1", "therapeutic", str(100 + i)) for i in range(25)]
    rows.append(("Lead", "C99", "Alopecia Areata", "MESH:D1", None, "7"))
    questions = [(q, T, f"question {q}") for q in range(1, len(completions) + 2)]
    return write_tables(
        spark, folder, chem=chem_disease_rows(rows), exposure=[], pheno=[],
        questions=questions,
        completions=[(q, 1, T, "m", c) for q, c in enumerate(completions, start=1)],
    )


# Made-up model completions, one per question.
COMPLETIONS = [
    '{"tail_contains": "ALOPECIA", "predicate": "TREATS", "max_rows": 25}',
    "garbage",
    "{}",
    '{"tail_contains": "no such disease"}',
    '{"predicate": "TREATS", "max_rows": 0}',
    '{"head_contains": "lead", "tail_contains": "areata"}',
    '{"head_contains": "chem0", "predicate": "TREATS", "max_rows": 3}',
]


def test_retrieve_evidence(spark, workdir):
    folder = qa_folder(spark, workdir, COMPLETIONS)
    got = {r["question_id"]: r for r in jobs.retrieve_evidence(spark, folder).collect()}
    assert len(got[1]["results"]) == 25 and got[1]["n_matches"] == 25
    assert [r["head"] for r in got[1]["results"]] == sorted(f"Chem{i:02d}" for i in range(25))
    assert got[2]["results"] == [] and got[2]["n_matches"] == 0
    assert got[3]["results"] == [] and got[3]["n_matches"] == 0
    assert got[4]["results"] == [] and got[4]["n_matches"] == 0
    assert got[5]["results"] == [] and got[5]["n_matches"] == 25
    assert [(r["head"], r["relationship"]) for r in got[6]["results"]] == [("Lead", "ASSOCIATED_WITH")]
    assert [r["head"] for r in got[7]["results"]] == ["Chem00", "Chem01", "Chem02"] and got[7]["n_matches"] == 10


def test_one_huge_row_limit(spark, workdir):
    # Made-up completions: a pattern that asks for billions of rows beside one that wants two.
    folder = qa_folder(spark, workdir, ['{"tail_contains": "alopecia", "max_rows": 3000000000}', '{"predicate": "TREATS", "max_rows": 2}'])
    got = {r["question_id"]: (len(r["results"]), r["n_matches"]) for r in jobs.retrieve_evidence(spark, folder).collect()}
    assert got == {1: (26, 26), 2: (2, 25)}


def test_first_matches_over_many_tails(spark):
    # Made-up graph: 40 diseases, some with many edges, and patterns of several lengths over them.
    rng = random.Random(3)
    nodes = [(f"c{i}", f"Chem{rng.randrange(90):02d}", "Chemical") for i in range(120)] + [(f"d{i}", f"Pain {i % 7} of {i}", "Disease") for i in range(40)]
    edges = {(f"c{rng.randrange(120)}", f"d{int(40 * rng.random() ** 2)}", rng.choice(["TREATS", "CAUSES"]), "feed") for _ in range(1500)}
    asked = [("pain", None, 1), ("pain", "TREATS", 7), ("pain 3", None, 60), ("of 39", "CAUSES", 50), ("pain", "CAUSES", 900), ("of 1", "TREATS", 2000)]
    patterns = spark.createDataFrame([(i, True, None, t, p, k) for i, (t, p, k) in enumerate(asked)],
                                     "question_id long, valid boolean, head_contains string, tail_contains string, predicate string, max_rows int")
    got = Q.retrieve_evidence(patterns, spark.createDataFrame(nodes, "ontology_id string, name string, node_type string"),
                              spark.createDataFrame([(*e, []) for e in edges], "src string, dst string, predicate string, source string, pubmed_ids array<string>"))
    names = {i: n for i, n, _ in nodes}
    for r in got.collect():
        term, predicate, k = asked[r.question_id]
        found = sorted((names[s], names[d], p, f, s, d) for s, d, p, f in edges if term in names[d].lower() and predicate in (None, p))
        assert r.n_matches == len(found) > 0
        assert [(x.head, x.tail, x.relationship) for x in r.results] == [f[:3] for f in found[:k]]
    # Edges that cannot be among the first are left out where they are joined to the patterns.
    joins = [x for x in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
    assert any("_nth" in x and "head" in x for x in joins)


def test_counting_matches_lists_none(spark, workdir):
    folder = qa_folder(spark, workdir, COMPLETIONS)
    retrieved = jobs.retrieve_evidence(spark, folder)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan(retrieved) and "collect_list" not in plan(retrieved.select("question_id", "n_matches"))
    assert "collect_list" not in plan(jobs.pattern_outcomes(spark, folder))


def test_pattern_outcomes(spark, workdir):
    folder = qa_folder(spark, workdir, COMPLETIONS)
    got = {r["outcome"]: r["questions"] for r in jobs.pattern_outcomes(spark, folder).collect()}
    assert got == {"matched": 4, "invalid": 2, "no_match": 1, "no_completion": 1}


class CountingModel:
    """A stand-in model that records every prompt it is sent."""

    def __init__(self, log_path):
        self.__name__ = "counting_model"
        self.log_path = log_path

    def __call__(self, prompts: pd.Series) -> pd.Series:
        with open(self.log_path, "a") as f:
            for p in prompts:
                f.write(json.dumps(p) + "\n")
        return prompts.map(lambda p: f"answer of {len(p)} chars")


def test_answer_questions_calls_model_once(spark, workdir):
    folder = qa_folder(spark, os.path.join(workdir, "in"), COMPLETIONS)
    log = os.path.join(workdir, "calls.jsonl")
    model = CountingModel(log)
    store = os.path.join(workdir, "answers")
    first = {r["question_id"]: r for r in jobs.answer_questions(spark, folder, model, store).collect()}
    assert len(first) == len(COMPLETIONS) + 1
    assert first[8]["query"] is None and first[8]["results"] == []
    assert len(first[1]["results"]) == 25
    prompts = [json.loads(x) for x in open(log)]
    assert len(prompts) == len(first)
    shown = [p for p in prompts if "question 1\n" in p][0]
    assert len(json.loads(shown.rsplit("Relations (JSON): ", 1)[1])) == 20
    # A rerun reuses the stored answers and sends nothing.
    again = jobs.answer_questions(spark, folder, model, store).collect()
    assert len(again) == len(first)
    assert len(open(log).readlines()) == len(prompts)


def test_results_are_stored_once_for_the_model_and_the_answers(spark, workdir):
    # A made-up question with one made-up result.
    questions = spark.createDataFrame([(1, "question 1")], "question_id long, question string")
    patterns = spark.createDataFrame([(1, "{}")], "question_id long, body string")
    retrieved = spark.createDataFrame([(1, [("Lead", "CAUSES", "Alopecia", "feed", ["7"])])], f"question_id long, results {Q.RESULT_TYPE}")
    out = Q.answer_questions(spark, questions, patterns, retrieved, Q.template_answer_model, os.path.join(workdir, "answers"))
    assert "ExistingRDD" not in out._jdf.queryExecution().executedPlan().toString()
    assert [r.answer for r in out.collect()] == ["According to the graph: Lead causes Alopecia [PMID 7]."]


def test_generate_query_patterns(spark, workdir):
    # Made-up questions.
    questions = [(1, T, "Which chemicals cause alopecia?"), (2, T, "What diseases are associated with lead?"),
                 (3, T, "Tell me something.")]
    folder = write_tables(spark, workdir, questions=questions)
    out = jobs.generate_query_patterns(spark, folder, store_dir=os.path.join(workdir, "c")).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r["question_id"], []).append(r["attempt"])
    assert sorted(by_q[1]) == [1] and sorted(by_q[2]) == [1]
    assert sorted(by_q[3]) == [1, 2, 3]
    patterns = {r["question_id"]: r for r in Q.extract_patterns(spark.createDataFrame(out)).collect()}
    assert patterns[1]["tail_contains"] == "alopecia" and patterns[1]["predicate"] == "CAUSES"
    assert patterns[2]["head_contains"] == "lead"


def test_repeated_questions(spark, workdir):
    questions = [(1, T, "  Which  chemicals\tcause alopecia? "), (2, T + dt.timedelta(1), "which chemicals cause ALOPECIA?"),
                 (3, T - dt.timedelta(1), "WHICH chemicals cause alopecia?"), (4, T, None), (5, T, "   "), (6, T, "   ")]
    folder = write_tables(spark, workdir, questions=questions)
    got = jobs.repeated_questions(spark, folder).collect()
    assert len(got) == 1
    assert (got[0]["text"], got[0]["questions"], got[0]["first_id"]) == ("which chemicals cause alopecia?", 3, 3)
