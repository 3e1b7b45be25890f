"""Loading the Parquet tables that hold the raw inputs.

Each text input (BED, FASTA, FASTQ) is stored one row per line, with the file
it came from and the line's position, so jobs treat it exactly as a text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names of the raw inputs.
GENOME_FASTA = "genome_fasta"
PANEL_BED = "panel_bed"
SAMPLE_BED = "sample_bed"
DEEP_BED = "deep_bed"
SAMPLE_MANIFEST = "sample_manifest"
SAMPLE_READS = "sample_reads"
DOCUMENTS = "documents"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
