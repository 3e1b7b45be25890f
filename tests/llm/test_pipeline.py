"""Every stage of the corpus pipeline, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline

needs_vocabularies = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of vocabularies")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts with copies, a repeated row, an id that stands for two texts, and texts that have to go."""
    rnd = random.Random(7)
    folder = str(tmp_path_factory.mktemp("tables"))
    words = ["".join(rnd.choices("abcdefghijklm", k=4)) for _ in range(40)]
    clean = lambda: " ".join(rnd.choices(words, k=80))
    texts = [clean() for _ in range(60)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s1"), (101, texts[1] + " more", "en", "s1"), (5, texts[5], None, "s2"), (7, clean(), "en", "s2")]
    rows += [(200, None, "en", "s1"), (201, "", "en", "s1"), (202, "12 34 -- 🙂", None, None), (203, "too short", "en", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


@needs_vocabularies
def test_stages_keep_clean_texts_once(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, tables)
    assert known.columns == docs.columns
    assert sorted(r.doc_id for r in docs.select("doc_id").exceptAll(known.select("doc_id")).collect()) == [200, 201, 202]
    assert known.where("lang is null").count() == 0
    good = stages["quality"](spark, known, tables)
    assert sorted(r.doc_id for r in known.select("doc_id").exceptAll(good.select("doc_id")).collect()) == [203]
    once = stages["near_duplicates"](spark, good, tables)
    left = sorted(r.doc_id for r in once.collect())
    # One of each group stays; the id with two texts keeps both.
    assert left == sorted([*range(60), 7]) and once.columns == docs.columns
    mixed = stages["mix"](spark, once, tables)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= set(left)
    encoded = stages["encode"](spark, mixed, tables).collect()
    assert all(r.same_text and len(r.ids) for r in encoded)


@needs_vocabularies
def test_no_documents(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
