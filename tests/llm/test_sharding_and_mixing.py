"""Shards of equal bytes and mixes to target weights, against plain counting."""

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from genoframe.llm.mixing import mix_sources, mixed_documents, permuted, targets_for, words_taken
from genoframe.llm.sharding import assign_shards, write_shards


def test_shards_are_even_and_keep_copies_together(spark, tmp_path):
    texts = [f"text {i} " * (1 + i % 7) for i in range(3000)] + ["a copy"] * 40 + [None, "", "é" * 900]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(6)
    rows = assign_shards(docs, 10).collect()
    assert len(rows) == len(texts)
    by_shard = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        by_shard[r.shard].append(r)
    ideal = sum(r.size for r in rows) / 10
    assert len(by_shard) == 10
    assert all(abs(sum(r.size for r in s) - ideal) < 0.03 * ideal for s in by_shard.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == "a copy"}) == 1
    write_shards(docs.drop("shard"), str(tmp_path / "out"), 10)
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 10


def test_a_group_larger_than_a_shard_is_divided(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in assign_shards(docs, 8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 6


def test_shards_of_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert assign_shards(docs, 40).count() == 2
    assert assign_shards(docs.limit(0), 40).count() == 0


def test_permutation_hits_every_index_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_targets_share_the_excess():
    assert targets_for({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 200) == {"a": 20, "b": 120, "c": 60}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 300), None if i % 11 == 0 else f"s{i % 4}" if i % 3 else "s0") for i in range(2000)] + [(5, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    weight = lambda i: (5, 2, 1)[i % 3]
    sized, mix = mix_sources(docs, weight, 1.5)
    taken = words_taken(sized, mix).collect()
    assert len(taken) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in taken)
    total = defaultdict(int)
    for r in taken:
        total[r.source] += r.taken
    assert all(abs(total[r.source] - r.target) <= 64 for r in taken)
    again = words_taken(*mix_sources(docs, weight, 1.5))
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in taken)


def test_mixed_documents_keep_words_and_columns(spark):
    rows = [(i, f" a{i}\n b  c{i} " * 30, f"s{i % 2}", 1) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    out = mixed_documents(docs, lambda i: 1, 2.0, block_words=16)
    assert out.columns == docs.columns
    got = out.collect()
    # Twice the words is every document twice, whole but for the white space in front.
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, t.lstrip()) for i, t, *_ in rows for _ in range(2))
    assert mixed_documents(docs.limit(0), lambda i: 1, 1.5).count() == 0


def test_the_mix_does_not_depend_on_partitions(spark):
    rows = [(i % 700, f"w{i % 5} " * (i % 200), f"s{i % 4}") for i in range(1400)] + [(1, "same words", "s1")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    splits = [docs.coalesce(1), docs.repartition(3, "source"), docs.orderBy(F.desc("text")).repartition(7)]
    taken = [sorted((r.doc_id, r.size, r.taken) for r in words_taken(*mix_sources(d, lambda i: (5, 2, 1)[i % 3], 1.5)).collect()) for d in splits]
    assert taken[0] == taken[1] == taken[2]
