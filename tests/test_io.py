"""Raw CSV feed files in, JSON Lines and CSV exports out."""

from __future__ import annotations

import csv
import glob
import gzip
import json
import os

from conftest import CHEM_DISEASE_GOLDEN, EXPOSURE_GOLDEN, PHENO_GOLDEN
from evidence_graph.operators.triplets import ANNOTATORS, feed_triplets
from evidence_graph.plans import jobs
from evidence_graph.session import latest_version
from evidence_graph.sources.feeds import CHEM_DISEASE_COLUMNS, EXPOSURE_COLUMNS, land_feed_directory


def csv_text(rows, columns, fields):
    out = ["# Made-up feed for the tests", ""]
    for row in rows:
        values = dict.fromkeys(columns, "")
        values.update({k: ("" if v is None else v) for k, v in zip(fields, row)})
        cells = []
        for v in values.values():
            cells.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v or v != v.strip()) else v)
        out.append(",".join(cells))
    return "\n".join(out) + "\n"


def test_feed_directory_plain_and_gzip(spark, workdir):
    chem = csv_text(CHEM_DISEASE_GOLDEN, CHEM_DISEASE_COLUMNS,
                    ["chemicalname", "chemicalid", "diseasename", "diseaseid", "directevidence", "pubmedids"])
    expo = csv_text(EXPOSURE_GOLDEN, EXPOSURE_COLUMNS,
                    ["exposurestressorname", "exposurestressorid", "outcomerelationship", "diseasename", "diseaseid",
                     "phenotypename", "phenotypeid", "reference"])
    with gzip.open(os.path.join(workdir, "CTD_chemicals_diseases.csv.gz"), "wt") as f:
        f.write(chem)
    with open(os.path.join(workdir, "CTD_exposure_events.csv"), "w") as f:
        f.write(expo)
    with open(os.path.join(workdir, "CTD_pheno_term_ixns.csv"), "w") as f:
        f.write("\n".join(PHENO_GOLDEN) + "\n")
    landed = land_feed_directory(spark, workdir)
    assert list(landed) == ["CTD_chemicals_diseases", "CTD_exposure_events", "CTD_pheno_term_ixns"]
    counts = {s: feed_triplets(ANNOTATORS[s](df)).count() for s, df in landed.items()}
    assert counts == {"CTD_chemicals_diseases": 5, "CTD_exposure_events": 4, "CTD_pheno_term_ixns": 3}
    heads = sorted(r["head"] for r in feed_triplets(ANNOTATORS["CTD_chemicals_diseases"](
        landed["CTD_chemicals_diseases"])).collect())
    assert heads == ["Arsenic", "LEAD", "Lead", "Lead", "Metformin"]


def test_missing_feeds_are_skipped(spark, workdir):
    with open(os.path.join(workdir, "CTD_pheno_term_ixns.csv"), "w") as f:
        f.write("# comments only\n\n")
    landed = land_feed_directory(spark, workdir)
    assert list(landed) == ["CTD_pheno_term_ixns"]
    assert feed_triplets(ANNOTATORS["CTD_pheno_term_ixns"](landed["CTD_pheno_term_ixns"])).count() == 0


def test_export_round_trip(spark, golden_dir, workdir):
    out = os.path.join(workdir, "export")
    for _ in range(2):
        triplets = jobs.unify_and_export(spark, golden_dir, out).collect()
    assert len(triplets) == 9
    # Each run publishes a new version; the earlier one is kept.
    assert len(glob.glob(os.path.join(out, "triplets_unified_json", "version=*"))) == 2
    json_dir = latest_version(spark, os.path.join(out, "triplets_unified_json"))
    csv_dir = latest_version(spark, os.path.join(out, "triplets_unified_csv"))
    records = [json.loads(line) for p in glob.glob(os.path.join(json_dir, "*.json")) for line in open(p)]
    assert len(records) == 9
    assert all(len(r) == 10 for r in records)
    metformin = [r for r in records if r["head"] == "Metformin"][0]
    assert metformin["pubmed_ids"] == ["21", "22", "21"] and metformin["direct_evidence"] == " Therapeutic "
    arsenic = [r for r in records if r["head"] == "Arsenic" and r["source"] == "CTD_chemicals_diseases"][0]
    assert arsenic["head_id"] is None and arsenic["pubmed_ids"] == []
    rows = []
    for p in glob.glob(os.path.join(csv_dir, "*.csv")):
        with open(p, newline="") as f:
            rows.extend(csv.reader(f))
    header = ["head", "head_id", "head_type", "predicate", "tail", "tail_id", "tail_type", "source", "pubmed_ids"]
    data = [r for r in rows if r != header]
    assert header in rows and len(data) == 9
    assert ["Metformin", "C2", "Chemical", "TREATS", "Diabetes Mellitus", "MESH:D2", "Disease",
            "CTD_chemicals_diseases", "21|22|21"] in data
    assert ["Arsenic", "", "Chemical", "ASSOCIATED_WITH", "Asthma", "MESH:D3", "Disease",
            "CTD_chemicals_diseases", ""] in data


def test_line_numbers_survive_file_splits(spark, workdir):
    for name, n in (("a.csv", 5000), ("b.csv", 300)):
        with open(os.path.join(workdir, name), "w") as f:
            f.writelines(f"line {i},x\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from evidence_graph.sources.feeds import land_csv_files

        rows = land_csv_files(spark, workdir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5300
    assert all(r["line"].split(",")[0] == f"line {r['line_no']}" for r in rows)
