"""The pipeline end to end: what each stage keeps and changes."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as P
from evidence_graph.llm.common import read


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    kept = docs
    for name, stage in P.STAGES[:-1]:
        before = kept
        kept = stage(spark, before, folder).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < kept.count() <= before.count(), name
    final = P.run(spark, folder)
    assert final.columns == [*docs.columns, "taken_words"]
    assert 0 < final.count() <= kept.count()
    assert final.join(kept, ["doc_id", "text"], "left_anti").count() == 0


@pytest.mark.parametrize("name,stage", P.STAGES, ids=[s[0] for s in P.STAGES])
def test_stages_take_empty_and_odd_tables(spark, data_root, name, stage):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.createDataFrame([(1, None, None, None, None, "a"), (1, None, None, None, None, "a"), (None, "", "en", "s", 0, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, n_words string")
    out = stage(spark, docs, folder)
    assert out.columns[:6] == docs.columns
    assert out.count() <= 3
    assert stage(spark, docs.filter("false"), folder).count() == 0
