"""Interval jobs over sample fragments and panel targets.

Fragments are the valid BED6 lines of the sample BED files, targets those of
the panel BED files. Coordinates are 1-based and closed; strand is ignored; an
inverted interval overlaps nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.bed import tuple_line
from genoframe.operators import intervals as iv
from genoframe.operators.ordering import global_rank
from genoframe.plans.ingest import fragments, sample_bed_lines, targets
from genoframe.plans.sql_common import BED6_RECORDS_SQL, REGION_RECORDS_SQL
from genoframe.sources import bed
from genoframe.sources.fs import checkpointed

FRAGMENTS_AND_TARGETS_SQL = f"""
a AS ({BED6_RECORDS_SQL.format(table="sample_bed")}),
b AS ({BED6_RECORDS_SQL.format(table="panel_bed")})
"""


def interval_intersect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fragments that overlap at least one panel target."""
    return iv.intersect(fragments(spark, tables_dir), targets(spark, tables_dir))


FRAGMENTS_OVERLAPPING_TARGETS_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL}
SELECT DISTINCT chrom, start_pos, end_pos, name, score, strand FROM a
WHERE EXISTS (SELECT 1 FROM b WHERE a.chrom = b.chrom
              AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos))
"""


def intersection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intersection as tuple-form text lines with their 1-based written rank."""
    hits = interval_intersect(spark, tables_dir)
    lines = hits.select(
        "chrom",
        "start_pos",
        tuple_line(*[F.col(c) for c in ("chrom", "start_pos", "end_pos", "name", "score", "strand")]).alias("line"),
    )
    return global_rank(lines, ["chrom", "start_pos", "line"]).select(
        F.col("rank").cast("long").alias("rank"), "line"
    )


INTERSECTION_LINES_SQL = f"""
WITH r AS ({FRAGMENTS_OVERLAPPING_TARGETS_SQL}),
l AS (SELECT chrom, start_pos, '(' || chrom || ',' || start_pos || ',' || end_pos || ',' || name || ','
             || score || ',' || strand || ')' AS line FROM r)
SELECT (row_number() OVER (ORDER BY chrom COLLATE "C", start_pos, line COLLATE "C"))::BIGINT AS rank, line FROM l
"""


def overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlapping (fragment line, target line) pair with the shared span."""
    pairs = iv.overlap_pairs(fragments(spark, tables_dir), targets(spark, tables_dir))
    return pairs.select(
        F.col("bed_path").alias("a_path"),
        F.col("line_no").alias("a_line_no"),
        F.col("b_bed_path").alias("b_path"),
        F.col("b_line_no").alias("b_line_no"),
        "chrom",
        F.greatest("start_pos", "b_start_pos").alias("overlap_start"),
        F.least("end_pos", "b_end_pos").alias("overlap_end"),
    )


FRAGMENT_TARGET_PAIRS_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL}
SELECT a.bed_path AS a_path, a.line_no AS a_line_no, b.bed_path AS b_path, b.line_no AS b_line_no, a.chrom,
       greatest(a.start_pos, b.start_pos) AS overlap_start, least(a.end_pos, b.end_pos) AS overlap_end
FROM a JOIN b ON a.chrom = b.chrom AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos)
"""


def bin_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fragment in every 100-base grid cell it touches."""
    return iv.bin_intervals(fragments(spark, tables_dir), 100).select("bed_path", "line_no", "chrom", "bin")


FRAGMENT_GRID_CELLS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")})
SELECT bed_path, line_no, chrom, unnest(generate_series(floor(start_pos / 100)::BIGINT, floor(end_pos / 100)::BIGINT)) AS bin
FROM a WHERE start_pos <= end_pos
"""


def sorted_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every region line by chromosome, start, end and source position."""
    regions = bed.region_records(sample_bed_lines(spark, tables_dir))
    return global_rank(regions, ["chrom", "start_pos", "end_pos", "bed_path", "line_no"]).select(
        "bed_path", "line_no", F.col("rank").cast("long").alias("rank")
    )


REGION_RANKS_SQL = f"""
SELECT bed_path, line_no,
       (row_number() OVER (ORDER BY chrom COLLATE "C", start_pos, end_pos, bed_path COLLATE "C", line_no))::BIGINT AS rank
FROM ({REGION_RECORDS_SQL.format(table="sample_bed")})
"""


def target_fragment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each panel target and sample BED file, the number of overlapping fragments."""
    pairs = iv.overlap_pairs(fragments(spark, tables_dir), targets(spark, tables_dir))
    return pairs.groupBy(
        F.col("b_bed_path").alias("target_path"), F.col("b_line_no").alias("target_line_no"), "bed_path"
    ).agg(F.count(F.lit(1)).alias("n_fragments"))


TARGET_FRAGMENT_COUNTS_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL}
SELECT b.bed_path AS target_path, b.line_no AS target_line_no, a.bed_path, count(*)::BIGINT AS n_fragments
FROM a JOIN b ON a.chrom = b.chrom AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos)
GROUP BY 1, 2, 3
"""


def uncovered_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel targets that no sample fragment overlaps (inverted targets included).

    Only the ids of covered targets leave the join, de-duplicated on the map
    side, so the fragments are never shuffled.
    """
    t = targets(spark, tables_dir)
    covered = (
        iv.overlap_pairs(fragments(spark, tables_dir).select("chrom", "start_pos", "end_pos"), t)
        .select(F.col("b_bed_path").alias("bed_path"), F.col("b_line_no").alias("line_no"))
        .distinct()
    )
    return t.join(covered, ["bed_path", "line_no"], "left_anti").select(
        "bed_path", "line_no", "chrom", "start_pos", "end_pos", "name"
    )


UNCOVERED_TARGETS_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL}
SELECT bed_path, line_no, chrom, start_pos, end_pos, name FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.chrom = b.chrom
                  AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos))
"""


def on_target_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file, the share of fragments overlapping any panel target."""
    a = fragments(spark, tables_dir)
    hit = iv.overlapping(a.select("bed_path", "line_no", "chrom", "start_pos", "end_pos"), targets(spark, tables_dir))
    on = hit.select("bed_path", "line_no").distinct().groupBy("bed_path").agg(F.count(F.lit(1)).alias("n_on_target"))
    total = a.groupBy("bed_path").agg(F.count(F.lit(1)).alias("n_fragments"))
    return total.join(on, "bed_path", "left").select(
        "bed_path",
        "n_fragments",
        F.coalesce("n_on_target", F.lit(0)).alias("n_on_target"),
        (F.coalesce("n_on_target", F.lit(0)) / F.col("n_fragments")).alias("fraction"),
    )


ON_TARGET_RATE_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL},
f AS (SELECT bed_path, EXISTS (SELECT 1 FROM b WHERE a.chrom = b.chrom
              AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos)) AS hit FROM a)
SELECT bed_path, count(*)::BIGINT AS n_fragments, (count(*) FILTER (hit))::BIGINT AS n_on_target,
       (count(*) FILTER (hit)) / count(*) AS fraction
FROM f GROUP BY bed_path
"""


def fragment_target_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fragment with the sorted distinct names of the targets it overlaps."""
    a = fragments(spark, tables_dir).select("bed_path", "line_no", "chrom", "start_pos", "end_pos")
    t = targets(spark, tables_dir).select("chrom", "start_pos", "end_pos", "name")
    pairs = iv.overlap_pairs(a, t, how="left")
    return pairs.groupBy("bed_path", "line_no").agg(F.array_sort(F.collect_set("b_name")).alias("target_names"))


FRAGMENT_TARGET_NAMES_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL}
SELECT a.bed_path, a.line_no,
       coalesce(list_sort(list_distinct(list(b.name) FILTER (b.name IS NOT NULL))), []::VARCHAR[]) AS target_names
FROM a LEFT JOIN b ON a.chrom = b.chrom AND greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos)
GROUP BY a.bed_path, a.line_no
"""


def window_fragment_counts(spark: SparkSession, tables_dir: str, window: int = 10_000) -> DataFrame:
    """Per sample BED file, fragments per fixed 10,000-base window of their first base."""
    from genoframe.functions.bed import floor_div

    a = fragments(spark, tables_dir).where(F.col("start_pos") <= F.col("end_pos"))
    s = F.greatest(F.col("start_pos"), F.lit(1))
    return a.groupBy("bed_path", "chrom", (floor_div(s - 1, window) * window + 1).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


WINDOW_FRAGMENT_COUNTS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")})
SELECT bed_path, chrom, (floor((greatest(start_pos, 1) - 1) / 10000) * 10000 + 1)::BIGINT AS window_start,
       count(*)::BIGINT AS n
FROM a WHERE start_pos <= end_pos GROUP BY 1, 2, 3
"""


def hotspot_bins(spark: SparkSession, tables_dir: str, top: int = 100, bin_size: int = 1000) -> DataFrame:
    """The 100 most crowded 1,000-base bins over all fragments, ranked."""
    from pyspark.sql import Window

    from genoframe.functions.bed import floor_div

    a = fragments(spark, tables_dir).where(F.col("start_pos") <= F.col("end_pos"))
    counts = a.groupBy("chrom", floor_div(F.greatest("start_pos", F.lit(1)), bin_size).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("n").desc(), F.col("chrom"), F.col("bin")]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


HOTSPOT_BINS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")}),
c AS (SELECT chrom, floor(greatest(start_pos, 1) / 1000)::BIGINT AS bin, count(*)::BIGINT AS n
      FROM a WHERE start_pos <= end_pos GROUP BY 1, 2)
SELECT * FROM (SELECT chrom, bin, n, (row_number() OVER (ORDER BY n DESC, chrom COLLATE "C", bin))::BIGINT AS rank FROM c)
WHERE rank <= 100
"""


def convert_to_standard_bed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments as standard zero-based, half-open BED6 lines."""
    a = fragments(spark, tables_dir).where((F.col("start_pos") >= 1) & (F.col("start_pos") <= F.col("end_pos")))
    line = F.concat_ws(
        "\t",
        "chrom",
        (F.col("start_pos") - 1).cast("string"),
        F.col("end_pos").cast("string"),
        "name",
        F.col("score").cast("string"),
        "strand",
    )
    return a.select("bed_path", "line_no", line.alias("line"))


STANDARD_BED_LINES_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")})
SELECT bed_path, line_no, concat_ws(chr(9), chrom, (start_pos - 1)::VARCHAR, end_pos::VARCHAR, name,
                                    score::VARCHAR, strand) AS line
FROM a WHERE start_pos >= 1 AND start_pos <= end_pos
"""


def fragment_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file, how many fragments have each closed length."""
    a = fragments(spark, tables_dir).where(F.col("start_pos") <= F.col("end_pos"))
    return a.groupBy("bed_path", (F.col("end_pos") - F.col("start_pos") + 1).alias("length")).agg(
        F.count(F.lit(1)).alias("n")
    )


FRAGMENT_LENGTHS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")})
SELECT bed_path, end_pos - start_pos + 1 AS length, count(*)::BIGINT AS n FROM a
WHERE start_pos <= end_pos GROUP BY 1, 2
"""


def duplicate_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file, fragments repeating an earlier fragment's position and strand."""
    a = fragments(spark, tables_dir)
    per_position = a.groupBy("bed_path", "chrom", "start_pos", "end_pos", "strand").agg(F.count(F.lit(1)).alias("_n"))
    return per_position.groupBy("bed_path").agg(
        F.sum("_n").cast("long").alias("n_fragments"), F.count(F.lit(1)).alias("n_distinct")
    ).withColumn("n_duplicates", F.col("n_fragments") - F.col("n_distinct"))


DUPLICATE_FRAGMENTS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")})
SELECT bed_path, count(*)::BIGINT AS n_fragments,
       count(DISTINCT (chrom, start_pos, end_pos, strand))::BIGINT AS n_distinct,
       (count(*) - count(DISTINCT (chrom, start_pos, end_pos, strand)))::BIGINT AS n_duplicates
FROM a GROUP BY bed_path
"""


def chromosome_fragment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file and chromosome, the number of fragments."""
    return fragments(spark, tables_dir).groupBy("bed_path", "chrom").agg(F.count(F.lit(1)).alias("n"))


CHROMOSOME_FRAGMENT_COUNTS_SQL = f"""
SELECT bed_path, chrom, count(*)::BIGINT AS n FROM ({BED6_RECORDS_SQL.format(table="sample_bed")}) GROUP BY 1, 2
"""

# Accuracy of the approximate percentiles: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_fragment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file, approximate median, 90th and 99th percentile of fragment length."""
    a = fragments(spark, tables_dir).where(F.col("start_pos") <= F.col("end_pos"))
    q = F.percentile_approx(F.col("end_pos") - F.col("start_pos") + 1, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return a.groupBy("bed_path").agg(q.alias("_q")).select(
        "bed_path",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def merge_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample BED file and chromosome, overlapping fragments merged into disjoint intervals."""
    merged = iv.merge_intervals(fragments(spark, tables_dir), ["bed_path", "chrom"])
    return merged.select("bed_path", "chrom", "start_pos", "end_pos", "n_fragments")


def depth_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage depth over all samples' fragments, as runs of constant depth."""
    return iv.depth_segments(fragments(spark, tables_dir), ["chrom"])


MERGED_FRAGMENTS_SQL = f"""
WITH a AS (SELECT * FROM ({BED6_RECORDS_SQL.format(table="sample_bed")}) WHERE start_pos <= end_pos),
o AS (SELECT bed_path, chrom, start_pos, end_pos,
             max(end_pos) OVER (PARTITION BY bed_path, chrom ORDER BY start_pos, end_pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM a),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_pos > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY bed_path, chrom ORDER BY start_pos, end_pos ROWS UNBOUNDED PRECEDING) AS grp
      FROM o)
SELECT bed_path, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*)::BIGINT AS n_fragments
FROM g GROUP BY bed_path, chrom, grp
"""

DEPTH_RUNS_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")}),
e AS (SELECT chrom, greatest(start_pos, 1) AS pos, 1 AS d FROM a WHERE greatest(start_pos, 1) <= end_pos
      UNION ALL
      SELECT chrom, end_pos + 1 AS pos, -1 AS d FROM a WHERE greatest(start_pos, 1) <= end_pos),
p AS (SELECT chrom, pos, sum(d) AS d FROM e GROUP BY 1, 2 HAVING sum(d) <> 0),
c AS (SELECT chrom, pos, sum(d) OVER (PARTITION BY chrom ORDER BY pos) AS depth,
             lead(pos) OVER (PARTITION BY chrom ORDER BY pos) AS nxt FROM p)
SELECT chrom, pos AS seg_start, nxt - 1 AS seg_end, depth::BIGINT AS depth FROM c WHERE depth > 0
"""


def closest_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fragment, the distance to the nearest panel target on its chromosome and the ties."""
    return iv.closest(fragments(spark, tables_dir), targets(spark, tables_dir), ["bed_path", "line_no"])


CLOSEST_TARGET_SQL = f"""
WITH {FRAGMENTS_AND_TARGETS_SQL},
d AS (SELECT a.bed_path, a.line_no,
             CASE WHEN greatest(a.start_pos, b.start_pos) <= least(a.end_pos, b.end_pos) THEN 0
                  WHEN b.start_pos > a.end_pos THEN b.start_pos - a.end_pos
                  ELSE a.start_pos - b.end_pos END AS dist
      FROM a JOIN b ON a.chrom = b.chrom
      WHERE a.start_pos <= a.end_pos AND b.start_pos <= b.end_pos)
SELECT bed_path, line_no, min(dist)::BIGINT AS distance, count(*) FILTER (dist = m)::BIGINT AS n_tied
FROM (SELECT *, min(dist) OVER (PARTITION BY bed_path, line_no) AS m FROM d)
GROUP BY bed_path, line_no
"""


def closest_target_strand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`closest_target`, among the targets on the fragment's strand; ``.`` is no strand."""
    # A chromosome's two strands are two sequences of their own.
    stranded = lambda df: df.where(F.col("strand").isin("+", "-")).withColumn("chrom", F.concat("strand", "chrom"))
    a, b = fragments(spark, tables_dir), targets(spark, tables_dir)
    return iv.closest(stranded(a), stranded(b), ["bed_path", "line_no"])


CLOSEST_TARGET_STRAND_SQL = CLOSEST_TARGET_SQL.replace(
    "a.chrom = b.chrom", "a.chrom = b.chrom AND a.strand = b.strand AND a.strand IN ('+', '-')"
)


def sample_overlap_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard similarity of every pair of sample BED files by the genome positions they cover.

    The genome is cut at every end of a covered run, and the segments that two
    files both cover are added up. A run that would be cut into more segments than there
    are files, such as a whole chromosome, is compared with each file's running
    coverage instead.
    """
    from genoframe.operators import similarity as sim

    covered = checkpointed(iv.coverage_runs(fragments(spark, tables_dir), ["bed_path", "chrom"]))
    files = checkpointed(sim.sample_index(covered, "bed_path"))
    n_files = files.count()
    # A run has two ends, and every end makes a segment.
    segments, span = (
        covered.groupBy("chrom").agg(F.count(F.lit(1)).alias("n"), F.max("end_pos").alias("e")).agg(2 * F.sum("n"), F.sum(F.col("e").cast("double"))).first()
    )
    longest = n_files * (span or 0) / (segments or 1)
    runs = covered.join(F.broadcast(files), "bed_path").select(
        "_idx", "chrom", "start_pos", "end_pos", (F.col("end_pos") - F.col("start_pos") >= longest).alias("_long")
    )
    items = iv.covered_segments(runs.where("not _long"), "_idx")
    short = sim.pairwise_intersections(items, "_idx", ["chrom", "seg_start"], weight="w", samples=files)
    shared = short.toDF("_a", "_b", "_n").unionByName(sim.long_run_intersections(runs, n_files))
    pairs = shared.groupBy(F.col("_a").alias("sample_a"), F.col("_b").alias("sample_b")).agg(F.sum("_n").alias("intersection"))
    sizes = runs.groupBy("_idx").agg(F.sum(F.col("end_pos") - F.col("start_pos") + 1).alias("size"))
    scored = sim.jaccard_from_sizes(pairs, sizes, "_idx")
    name_a = files.select(F.col("_idx").alias("sample_a"), F.col("bed_path").alias("bed_path_a"))
    name_b = files.select(F.col("_idx").alias("sample_b"), F.col("bed_path").alias("bed_path_b"))
    return scored.join(F.broadcast(name_a), "sample_a").join(F.broadcast(name_b), "sample_b").select(
        "bed_path_a", "bed_path_b", "intersection", "union_size", "jaccard"
    )


COVERED_POSITION_JACCARD_SQL = f"""
WITH a AS ({BED6_RECORDS_SQL.format(table="sample_bed")}),
p AS (SELECT DISTINCT bed_path, chrom, unnest(generate_series(greatest(start_pos, 1), end_pos)) AS pos
      FROM a WHERE greatest(start_pos, 1) <= end_pos),
z AS (SELECT bed_path, count(*) AS size FROM p GROUP BY 1),
i AS (SELECT x.bed_path AS pa, y.bed_path AS pb, count(*) AS inter
      FROM p x JOIN p y ON x.chrom = y.chrom AND x.pos = y.pos AND x.bed_path < y.bed_path GROUP BY 1, 2)
SELECT pa AS bed_path_a, pb AS bed_path_b, inter::BIGINT AS intersection,
       (za.size + zb.size - inter)::BIGINT AS union_size, inter / (za.size + zb.size - inter) AS jaccard
FROM i JOIN z za ON za.bed_path = pa JOIN z zb ON zb.bed_path = pb
"""
