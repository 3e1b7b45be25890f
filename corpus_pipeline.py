"""From raw documents to encoded training text, in five stages.

Texts without a recognisable language go first, then those that fail the quality
rules, then all but one of each group of near duplicates. What is left is mixed
to the sources' weights and encoded. Each stage is a function of the session,
the documents and the folder of tables; ``run`` writes what a stage returns and
reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm.jobs import MIX_SHARE, source_weight, tokenizer_file, trusted_documents
from genoframe.llm.language import UNDETERMINED, identify_languages
from genoframe.llm.mixing import mixed_documents
from genoframe.llm.near_duplicates import near_duplicate_groups, sized_hint
from genoframe.llm.pieces import encode_documents
from genoframe.llm.quality import judge_quality
from genoframe.llm.text import written
from genoframe.sources.tables import load_table

MIX_BLOCK_WORDS = 256


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language, which fills a missing ``lang``; null texts and texts without a letter go."""
    found = identify_languages(docs, training=F.lit(True)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, trusted_documents(spark, tables_dir), lang="lang").where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated.

    Rows are told apart by a hash of id and text, so an id that stands for several texts loses none of them.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), n_words=5, percent=80, doc_id="row")
    linked = written(groups.where("n_links > 0").select("row", "component_id"), "groups")
    ids = docs.select(row.alias("row"), "doc_id").join(sized_hint(linked.select("row").distinct()), "row")
    members = written(linked.distinct().join(ids, "row").groupBy("row", "component_id").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "row"))["row"].alias("first"))
    kept = members.join(first, "component_id").select("row", "n", (F.col("row") == F.col("first")).alias("kept"))
    marked = written(kept.where("not kept or n > 1"), "copies")
    numbered = docs.withColumn("_row", row)
    once = numbered.join(sized_hint(marked.select(F.col("row").alias("_row"))), "_row", "left_anti")
    repeated = marked.where("kept").select(F.col("row").alias("_row"))
    if not repeated.isEmpty():
        once = once.unionByName(numbered.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return once.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, or parts of them, once or twice each, so that sources take their share of the words."""
    return mixed_documents(docs, source_weight, MIX_SHARE, block_words=MIX_BLOCK_WORDS)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The subword ids of every text, and whether they decode to the same text."""
    made = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return made.select("doc_id", "lang", "source", "ids", (F.col("decoded") == F.col("text")).alias("same_text"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
