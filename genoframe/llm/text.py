"""Column expressions on whole texts that several operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.sources.fs import delete_own, scratch_dir

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A word is a run of anything but these ASCII characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order; empty for a text without words."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared:
            spark.sparkContext.setCheckpointDir(shared)
        else:
            scratch_dir(spark, "text")
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so that Spark knows its size.

    The shuffle files of the write go when it ends, not when the session does.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, name)}/table"
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def dropped(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made and that nothing reads any more."""
    for table in tables:
        for file in table.inputFiles()[:1]:
            delete_own(table.sparkSession, file.rsplit("/", 2)[0])
