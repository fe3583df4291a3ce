"""Triplets and their line counts from one run."""

from __future__ import annotations

import os

from pyspark.sql import Observation

from evidence_graph.plans import jobs


def test_one_run_gives_triplets_and_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    funnel = {r.source: r for r in jobs.etl_funnel(spark, folder).collect()}
    for source, job in (("CTD_chemicals_diseases", jobs.chem_disease_triplets), ("CTD_exposure_events", jobs.exposure_triplets),
                        ("CTD_pheno_term_ixns", jobs.pheno_term_triplets)):
        counts = Observation()
        rows = job(spark, folder, counts).collect()
        assert sorted(map(str, rows)) == sorted(map(str, job(spark, folder).collect()))
        assert counts.get == {c: funnel[source][c] for c in ("loaded", "cleaned", "produced", "skipped")}
        assert counts.get["produced"] == len(rows) > 0
