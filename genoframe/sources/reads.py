"""Sample read files: one sequence file ``<sample_id>.fa`` per sample.

Files hold FASTQ records (``@`` name, bases, ``+``, qualities) or FASTA records
(``>`` name, bases). Jobs classify lines by their first characters only (see
:func:`genoframe.functions.text.is_marker`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.text import is_marker, strip_suffix

READS_SUFFIX = ".fa"


def sample_lines(reads: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Read lines labelled with their sample: ``(sample_id, line_no, line, *extra)``."""
    return reads.select(
        strip_suffix(F.col("file_name"), READS_SUFFIX).alias("sample_id"), "line_no", "line", *extra
    )


def read_sample_lines(reads: DataFrame, samples: Sequence[str] | None = None) -> DataFrame:
    """Lines of the listed samples (all samples when no list is given).

    A listed sample without a file is an error, so a job never silently
    returns fewer samples than asked for. The check collects at most one row
    per listed id.
    """
    lines = sample_lines(reads)
    if samples is None:
        return lines
    wanted = list(dict.fromkeys(samples))
    found = {
        r["sample_id"]
        for r in lines.where(F.col("sample_id").isin(wanted)).select("sample_id").distinct().collect()
    }
    missing = [s for s in wanted if s not in found]
    if missing:
        raise FileNotFoundError(f"no read file for samples: {missing[:10]}")
    return lines.where(F.col("sample_id").isin(wanted))


def sequence_lines(lines: DataFrame) -> DataFrame:
    """Drop marker lines, keep sequence lines (empty ones included)."""
    return lines.where(~is_marker(F.col("line")))


def read_sample_files(spark: SparkSession, reads_dir: str, samples: Sequence[str]) -> DataFrame:
    """Read ``<reads_dir>/<id>.fa`` files (or ``uuid=<id>/`` folders) as sample lines.

    A listed sample with neither layout is an error.
    """
    from genoframe.sources.fs import exists
    from genoframe.sources.text import read_text_files

    base = reads_dir.rstrip("/")
    paths, ids = [], []
    for s in dict.fromkeys(samples):
        flat, folder = f"{base}/{s}{READS_SUFFIX}", f"{base}/uuid={s}"
        if exists(spark, flat):
            paths.append(flat)
        elif exists(spark, folder):
            paths.append(folder)
        else:
            raise FileNotFoundError(f"no read file for sample {s!r} under {reads_dir}")
        ids.append(s)
    lines = read_text_files(spark, paths)
    sample = F.regexp_extract("path", r"(?:uuid=([^/]+)/[^/]*|([^/]+)\.fa)$", 1)
    flat_name = F.regexp_extract("path", r"([^/]+)\.fa$", 1)
    return lines.select(
        F.when(sample != "", sample).otherwise(flat_name).alias("sample_id"), "line_no", "line"
    )
