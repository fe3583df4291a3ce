"""Refreshing the stored graph, naming nodes in questions, drug candidates and resumed model calls."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pandas as pd
import pytest
from conftest import chem_disease_rows, write_tables

from evidence_graph.operators import discovery as D
from evidence_graph.plans import jobs

NODE = "ontology_id string, name string, node_type string"
EDGE = "src string, dst string, predicate string, source string, pubmed_ids array<string>"
FEED = "CTD_chemicals_diseases"
T = dt.datetime(2026, 1, 1)


def test_refresh_stored_graph(spark, workdir):
    lines = [("Lead", "C1", "Asthma", "D1", None, "2|1"), ("Lead", "C1", "Asthma", "D1", None, "3"), ("Tin", "C2", "Asthma", "D1", None, None),
             ("Zinc", "C3", "Asthma", "D1", None, "5")]
    edge = lambda src, ids: (src, "D1", "ASSOCIATED_WITH", FEED, ids)
    folder = write_tables(spark, os.path.join(workdir, "in"), chem=chem_disease_rows(lines), exposure=[], pheno=[],
                          nodes=[("C1", "Plumbum", "Chemical")], edges=[edge("C1", ["9", "1", None]), edge("C3", ["5", "6"]), edge("C4", None)])
    out = os.path.join(workdir, "out")
    got = {r.src: (r.pubmed_ids, r.change) for r in jobs.refresh_stored_graph(spark, folder, out).collect()}
    assert got == {"C1": (["1", "2", "3", "9"], "extended"), "C2": ([], "added"), "C3": (["5", "6"], "unchanged"), "C4": ([], "unsupported")}
    nodes = spark.read.parquet(os.path.join(out, "nodes")).select("ontology_id", "name").collect()
    assert sorted(map(tuple, nodes)) == [("C1", "Plumbum"), ("C2", "Tin"), ("C3", "Zinc"), ("D1", "Asthma")]
    # Refreshing the refreshed graph adds and extends nothing.
    again = write_tables(spark, os.path.join(workdir, "again"), chem=chem_disease_rows(lines), exposure=[], pheno=[])
    for table in ("nodes", "edges"):
        spark.read.parquet(os.path.join(out, table)).write.mode("overwrite").parquet(os.path.join(again, f"graph_{table}.parquet"))
    assert {r.change for r in jobs.refresh_stored_graph(spark, again).collect()} == {"unchanged", "unsupported"}


def test_question_entities(spark):
    names = ["Alopecia", "scarring  ALOPECIA", "lead", "vitamin b", "b 12", "+", "", None, " Lead ", "acid (x)", "é"]
    nodes = spark.createDataFrame([(str(i), n, "t") for i, n in enumerate(names)], NODE)
    asked = ["Does lead cause Scarring alopecia?", "scarring alopecia or alopecia", "leaded misleading lead2", "vitamin b 12", "a + b, acid (x)", None, "", "É!"]
    questions = spark.createDataFrame([*enumerate(asked), (0, asked[0])], "question_id long, question string")
    got = {}
    for r in D.question_entities(questions, nodes).collect():
        got.setdefault(r.question_id, []).append(int(r.ontology_id))
    assert {q: sorted(n) for q, n in got.items()} == {0: [1, 2, 8], 1: [0, 1], 3: [3, 4], 4: [5, 9], 7: [10]}


def test_evidence_paths(spark):
    """Against every simple path of made-up graphs: a ring with chords, a long chain, and a part of its own."""
    ring = [(f"n{i}", f"n{(i + 1) % 9}") for i in range(9)] + [("n0", "n4"), ("n5", "n0"), ("n2", "n7"), ("n3", "n3")]
    chain = [(f"x{i}", f"x{i + 1}") for i in range(7)]
    pairs = ring + chain + [("n1", "gone"), ("gone", "x3"), ("n4", "n0")]
    edges = [(a, b, "CAUSES", f"s{i % 2}", None if i % 4 == 0 else [str(i % 5), None, "9"][:i % 4]) for i, (a, b) in enumerate(pairs)]
    names = sorted({n for p in ring + chain for n in p} | {"alone"})
    asked = [(1, n) for n in names] + [(2, "n1"), (2, "n6"), (2, "n6"), (3, "n1"), (4, "alone"), (4, "x0")]
    got = D.evidence_paths(spark.createDataFrame(asked, "question_id long, ontology_id string"),
                           spark.createDataFrame([(n, n, "t") for n in names], NODE), spark.createDataFrame(edges, EDGE)).collect()

    near = {n: {b for p in ring + chain for a, b in (p, p[::-1]) if a == n} for n in names}

    def first_path(a, b):
        paths, seen = [[a]], {a}
        while paths:
            ends = [p for p in paths if p[-1] == b]
            if ends:
                return min(ends)
            paths = [[*p, n] for p in paths for n in near[p[-1]] - seen]
            seen |= {p[-1] for p in paths}

    cited = lambda a, b: sorted({i for x, y, _, _, ids in edges if {x, y} == {a, b} for i in ids or [] if i})
    expected = {}
    for q in (1, 2, 3, 4):
        for a, b in itertools.combinations(sorted({n for k, n in asked if k == q}), 2):
            path = first_path(a, b)
            expected[q, a, b] = (len(path) - 1, path, [cited(*s) for s in zip(path, path[1:])]) if path else (None, None, None)
    assert len(got) == len(expected)
    assert {(r.question_id, r.from_id, r.to_id): (r.hops, r.path, r.evidence) for r in got} == expected
    assert expected[1, "x0", "x7"][0] == 7 and expected[4, "alone", "x0"][0] is None


def test_repurposing_candidates(spark):
    kinds = {**{f"c{i}": "Chemical" for i in range(16)}, **{f"d{i}": "Disease" for i in range(3)}, **{f"p{i}": "Phenotype" for i in range(4)}}
    effects = {(f"c{i}", p, f"p{j}") for i, j, p in itertools.product(range(16), range(4), ("INCREASES", "DECREASES")) if (i * 7 + j * 3 + len(p)) % 5 < 2}
    links = {("c0", "TREATS", "d0"), ("c1", "TREATS", "d0"), ("c2", "CAUSES", "d0"), ("c3", "TREATS", "d1"), ("gone", "TREATS", "d1")}
    rows = [(a, b, p, s, []) for a, p, b in effects | links for s in ("s", "t")]
    got = D.repurposing_candidates(spark.createDataFrame(list((k, k, t) for k, t in kinds.items()), NODE), spark.createDataFrame(rows, EDGE)).collect()
    expected = []
    of = lambda c: {(p, b) for a, p, b in effects if a == c}
    for d in ("d0", "d1", "d2"):
        profile = set().union(*[of(a) for a, p, b in links if b == d and p == "TREATS"])
        scores = [(-len(of(c) & profile) / len(of(c) | profile), -len(of(c) & profile), c) for c in kinds if c[0] == "c"
                  and of(c) & profile and not any(a == c and b == d for a, _, b in links)]
        expected += [(d, i, c, -n, -s) for i, (s, n, c) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, got)) == expected != []


class FailingModel:
    """A stand-in model that records its prompts and fails at one of them while a file exists."""

    def __init__(self, log: str, trap: str):
        self.log, self.trap = log, trap

    def __call__(self, prompts: pd.Series) -> pd.Series:
        if os.path.exists(self.trap) and prompts.str.contains("question 7\n").any():
            raise ValueError("model stopped")
        with open(self.log, "a") as f:
            f.writelines(p.split("Question: ")[1].split("\n")[0] + "\n" for p in prompts)
        return prompts.str.len().astype(str)


def test_ask_stored_graph(spark, workdir):
    # Made-up questions.
    asked = [" Which chemicals treat ASTHMA ? ", "what diseases are associated with lead?", "which chemicals cause", None]
    questions = [(i, T, q) for i, q in enumerate(asked)]
    folder = write_tables(spark, workdir, questions=questions, nodes=[("C1", "Lead", "Chemical"), ("D1", "Severe asthma", "Disease")],
                          edges=[("C1", "D1", "TREATS", FEED, ["1"])])
    got = {r.question_id: r for r in jobs.ask_stored_graph(spark, folder).collect()}
    assert [len(got[i].results) for i in range(4)] == [1, 1, 0, 0] and all(r.answer for r in got.values())
    assert got[0].query == '{"tail_contains": "asthma", "predicate": "TREATS"}' and got[2].query == got[3].query == "{}"


def test_replies_outlive_a_failure(spark, workdir):
    folder = write_tables(spark, os.path.join(workdir, "in"), questions=[(i, T, f"question {i}") for i in range(40)])
    log, trap, store = (os.path.join(workdir, n) for n in ("log", "trap", "store"))
    open(trap, "w").close()
    model = FailingModel(log, trap)
    with pytest.raises(Exception):
        jobs.ask_stored_graph(spark, folder, answer_model=model, store_dir=store).count()
    answers = os.path.join(store, "answers")
    kept = {f"question {r.question_id}" for r in spark.read.parquet(answers).collect()} if os.path.exists(os.path.join(answers, "_SUCCESS")) else set()
    os.rename(trap, trap + "-off")
    before = len(open(log).readlines())
    assert jobs.ask_stored_graph(spark, folder, answer_model=model, store_dir=store).count() == 40
    later = {line.strip() for line in open(log).readlines()[before:]}
    assert kept and not kept & later and len(kept | later) == 40
