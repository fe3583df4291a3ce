"""From a folder of feed files to the exports, and graph files for a bulk import."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from conftest import write_tables

from evidence_graph.plans import jobs
from evidence_graph.sources.feeds import CHEM_DISEASE, EXPOSURE, PHENO_TERM


def feed_files(folder: str) -> None:
    """Three small made-up feeds: a folder of two files, a gzipped file and a plain one."""
    os.makedirs(os.path.join(folder, CHEM_DISEASE.source))
    first = '# comment\n\n"Lead","C1",,"Alo\npecia","D1",,,,,"1|2"\n"#9 ""x"", y",C2,,"Asthma",D2,"therapeutic",,,,"3"\n'
    second = '"LEAD","C1",,"Alo\npecia","D1",,,,,"9"\nZinc,C3,,Asthma,D2,,,,,4\n'
    for name, text in (("a.csv", first), ("b.csv", second)):
        with open(os.path.join(folder, CHEM_DISEASE.source, name), "w") as f:
            f.write(text)
    values = dict.fromkeys(EXPOSURE.columns, "") | {"exposurestressorname": "Tin", "outcomerelationship": "causes", "diseasename": "Asthma"}
    with gzip.open(os.path.join(folder, EXPOSURE.source + ".csv.gz"), "wt") as f:
        f.write(",".join(values.values()) + "\n")
    with open(os.path.join(folder, PHENO_TERM.source + ".csv"), "w") as f:
        f.write("# comment\nTin,C4,,pain,GO:1,,,,,increases^phenotype,,,7,\n")


def test_triplets_from_feed_files(spark, workdir):
    source, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    feed_files(source)
    got = {(r.head, r.predicate, r.tail): r.pubmed_ids for r in jobs.triplets_from_feed_files(spark, source, out).collect()}
    assert got == {("Lead", "ASSOCIATED_WITH", "Alo\npecia"): ["1", "2"], ('#9 "x", y', "TREATS", "Asthma"): ["3"], ("Zinc", "ASSOCIATED_WITH", "Asthma"): ["4"],
                   ("Tin", "CAUSES", "Asthma"): [], ("Tin", "INCREASES", "pain"): ["7"]}
    assert len(glob.glob(os.path.join(out, "*", "typed", "*.parquet"))) == 3
    exported = spark.read.json(glob.glob(os.path.join(out, "*", "export", "triplets_unified_json", "*")))
    assert exported.count() == 5


def test_missing_and_broken_feed_files(spark, workdir):
    assert jobs.triplets_from_feed_files(spark, workdir).count() == 0
    with open(os.path.join(workdir, CHEM_DISEASE.source + ".csv.gz"), "wb") as f:
        f.write(gzip.compress(b"Lead,C1,,Asthma,D1,,,,,1\n" * 5000)[:60])
    with pytest.raises(Exception):
        jobs.triplets_from_feed_files(spark, workdir).count()


def test_import_files_read_back_exactly(spark, workdir):
    odd = ["plain", " outer spaces ", 'quo"te', '"quoted"', "comma, here", "back\\slash", 'both\\"', "line\nbreak", "carriage\rreturn", "dos\r\nbreak", "\\", '"', "", "#x", "\ttab", "é", "NA", "null"]
    edges = [(v, w, v, "s", ids) for v, w, ids in zip(odd, odd[1:] + odd[:1], [["2", "1", "2"], [], None, ["", None, "3"]] * 5)]
    lost = [("plain", "no node", "p", "s", ["1"]), (None, "plain", "p", "s", [])]
    folder = write_tables(spark, os.path.join(workdir, "in"), nodes=[(v, v, "t") for v in odd], edges=[*edges, ("plain", "#x", None, "s", ["1"]), *lost])
    out = os.path.join(workdir, "out")
    got = jobs.export_graph_for_import(spark, folder, out).collect()
    expected = [(a, b, "RELATES_TO", p, s, [i for i in ids or [] if i]) for a, b, p, s, ids in [*edges, ("plain", "#x", None, "s", ["1"])]]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert spark.read.parquet(glob.glob(os.path.join(out, "*", "set_aside"))[0]).count() == 2
    headers = {open(f).readline() for f in glob.glob(os.path.join(out, "*", "nodes", "*.csv"))}
    assert headers == {"ontology_id,name,node_type\n"}
