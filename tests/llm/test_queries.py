"""The registered text queries over small tables: held-out rows, the cut of the quality score, and every pipeline stage."""

import zlib

import pytest

import corpus_pipeline
from martforge.llm import queries


def _remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good prose, junk, near copies and a benchmark passage, with labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    prose = lambda i: " ".join(f"{w}{(i * 7 + j * j) % 97}" for j, w in enumerate(["river", "stone", "garden", "letter", "window"] * 14))
    junk = lambda i: " ".join(["click", "here", "now", f"deal{i % 5}"] * 20)
    passage = " ".join(f"question{i}" for i in range(40))
    rows = [(i, prose(i) if i % 2 else junk(i), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(1001, prose(1) + " end", "en", "s0", 1), (1003, prose(3) + " " + passage, "en", "s1", 1), (1005, None, None, None, None), (1007, "", "", "", 0)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, (values, kind) in tables.items():
        spark.createDataFrame(values, kind).write.parquet(f"{path}/{name}.parquet")
    return path


def test_quality_flags_and_cut(spark, folder):
    rows = queries.document_quality(spark, folder).collect()
    assert len(rows) == 204
    assert all(row["held_out"] == (_remainder(row["doc_id"], 5) == 0) and row["predicted"] == (row["score"] >= 0.3) for row in rows)
    right = [row["predicted"] == row["doc_id"] % 2 for row in rows if row["held_out"] and row["doc_id"] < 200]
    assert sum(right) >= 0.9 * len(right) > 20


def test_language_scores_hold_out_documents(spark, folder):
    rows = queries.language_scores(spark, folder).collect()
    assert len(rows) == 204 and all(row["held_out"] == (_remainder(row["doc_id"], 7) == 2) for row in rows)


def test_every_stage_takes_effect(spark, folder):
    docs = queries.table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).persist()
        assert docs.columns[:5] == before.columns[:5]
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    junk = set(range(0, 200, 2))
    assert not kept["quality classifier"] & junk and 1003 in kept["quality classifier"]
    assert len(kept["near duplicates"] & {1, 1001}) == 1
    assert 1003 in kept["near duplicates"] and 1003 not in kept["benchmark decontamination"]
    assert kept["benchmark decontamination"] >= kept["source mixture"] != set()
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()} == kept["source mixture"]
