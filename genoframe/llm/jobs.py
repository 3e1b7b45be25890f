"""The operations applied to the tables of a folder, with the settings used in production.

Each job is a function of the session and the folder and returns one row per
document (or page, pair or section) of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm.language import identify_languages
from genoframe.llm.mixing import mix_sources, words_taken
from genoframe.llm.near_duplicates import near_duplicate_groups
from genoframe.llm.pieces import digest_encodings
from genoframe.llm.preferences import preference_records
from genoframe.llm.quality import judge_quality
from genoframe.llm.sharding import assign_shards
from genoframe.llm.token_counts import count_section_tokens
from genoframe.llm.toxicity import score_toxicity
from genoframe.llm.url_filters import UNWANTED_PHRASES, judge_urls, phrase_rule, read_rules, site_rule
from genoframe.sources.tables import load_table

SHARDS = 40
# Weights of the sources in the order of their names, repeating, and the mix's share of all words.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weight(i: int) -> int:
    return SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)]


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return load_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths or more."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"), n_words=3, percent=90)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = assign_shards(load_table(spark, tables_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded with the merge-type vocabulary and decoded again."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return digest_encodings(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents, scored against those labelled as good."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs, trusted_documents(spark, tables_dir), lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of all documents, each document encoded whole."""
    return count_section_tokens(load_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs, training=~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, load_table(spark, tables_dir, "labels"), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a mix of half again all words takes from each document, by the sources' weights."""
    sized, mix = mix_sources(load_table(spark, tables_dir, "documents"), source_weight, MIX_SHARE)
    return words_taken(sized, mix).select("doc_id", "size", "source_size", "target", "taken")


def conversation_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rated pairs of conversations share, how the preferred one goes on and how the rejected one does."""
    return preference_records(load_table(spark, tables_dir, "preferences"))


def page_verdicts(spark: SparkSession, tables_dir: str, filter_list: str | None = None) -> DataFrame:
    """Allow or block every page by its address, also by the rules of the file ``filter_list`` if one is given."""
    rules = [site_rule(*r) for r in SITE_RULES] + [phrase_rule(p) for p in UNWANTED_PHRASES]
    rules += read_rules(spark, filter_list) if filter_list else []
    return judge_urls(load_table(spark, tables_dir, "pages"), rules)
