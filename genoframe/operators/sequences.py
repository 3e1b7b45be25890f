"""Sequence extraction: the genome bases under each region.

The genome is first checked for uniform wrapping (every line but a
chromosome's last has ``line_width`` bases) and the job fails inside the plan
when it is not, because positions are computed from line numbers.

The genome lines are then grouped into chunks of ``chunk_lines`` lines, each
chunk also carrying the following chunk's bases. A region no longer than a
chunk therefore lies inside the chunk that holds its first base, and its bases
are one ``substring`` after one equi-join on ``(chrom, chunk)``, with no
aggregation. Longer regions are cut in the same way from larger blocks, 16, 256,
... chunks long. Only blocks that a region starts in are put together, so what
is shuffled is a bounded multiple of the genome and not the regions' bases.

Coordinates are 1-based and closed. A region yields the bases from
``max(start, 1)`` to ``min(end, chromosome length)``. It yields no row when
start > end, when its chromosome has no genome, or when ``max(start, 1)`` lies
past the chromosome's end; when only the end is below 1, the bases are empty.
Strand is ignored: minus-strand regions are not reverse-complemented.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.bed import floor_div
from genoframe.operators.ordering import running_sums
from genoframe.sources.fs import checkpointed
from genoframe.sources.genome import LINE_WIDTH, genome_line_check

# Lines per chunk; a chunk of 200 lines of 50 holds 10,000 bases.
CHUNK_LINES = 200

# Blocks for longer regions grow by this factor, so many times at most.
BLOCK_GROWTH = 16
MAX_GROWTHS = 6


def checked_lengths(genome: DataFrame, line_width: int = LINE_WIDTH) -> DataFrame:
    """``(chrom, chrom_length)``, raising an error in the plan for a badly wrapped chromosome."""
    check = genome_line_check(genome, line_width)
    message = F.concat(
        F.lit(f"genome file is not wrapped at {line_width} bases per line: "), F.col("chrom")
    )
    return check.select(
        "chrom", F.when(F.col("valid"), F.col("length")).otherwise(F.raise_error(message)).alias("chrom_length")
    )


def genome_chunks(genome: DataFrame, line_width: int = LINE_WIDTH, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(chrom, chunk, seq)``: chunk ``c`` holds bases ``c*C+1 .. (c+2)*C`` of its chromosome.

    ``C = chunk_lines * line_width``. Each line goes to its own chunk and to the
    previous one, so a chunk's group has at most ``2 * chunk_lines`` lines.
    """
    own = floor_div(F.col("line_no"), chunk_lines)
    copies = genome.select(
        "chrom",
        "line_no",
        "bases",
        F.explode(F.array_distinct(F.array(own, F.greatest(own - 1, F.lit(0))))).alias("chunk"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "bases")))
    return copies.groupBy("chrom", "chunk").agg(
        F.array_join(F.transform(pieces, lambda p: p["bases"]), "").alias("seq")
    )


def _bounds(regions: DataFrame, lengths: DataFrame) -> DataFrame:
    """Regions joined to their chromosome's length, with clipped bounds ``_s``, ``_e``."""
    joined = regions.where(F.col("start_pos") <= F.col("end_pos")).join(F.broadcast(lengths), "chrom")
    s = F.greatest(F.col("start_pos"), F.lit(1))
    e = F.least(F.col("end_pos"), F.col("chrom_length"))
    return joined.withColumn("_s", s).withColumn("_e", e).where(F.col("_s") <= F.col("chrom_length"))


def _genome_blocks(regions: DataFrame, chunks: DataFrame, size: int) -> DataFrame:
    """``(chrom, _span, _block, _seq)``: the blocks of ``_span`` bases that the regions start in, each with the next one."""
    first = F.call_function("div", F.col("_block") * F.col("_span"), F.lit(size))
    end = F.least((F.col("_block") + 2) * F.col("_span"), F.col("chrom_length"))
    parts = regions.select("chrom", "_span", "_block", "chrom_length").distinct().select(
        "chrom", "_span", "_block", F.explode(F.sequence(first, floor_div(end - 1, size))).alias("chunk")
    )
    own = chunks.select("chrom", "chunk", F.col("seq").substr(1, size).alias("_piece"))
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "_piece")))
    return parts.join(own, ["chrom", "chunk"]).groupBy("chrom", "_span", "_block").agg(
        F.array_join(F.transform(ordered, lambda p: p["_piece"]), "").alias("_seq")
    )


def extract_sequences(
    regions: DataFrame,
    genome: DataFrame,
    line_width: int = LINE_WIDTH,
    chunk_lines: int = CHUNK_LINES,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Regions with a ``bases`` column, lower case as in the genome.

    ``regions`` carries ``chrom, start_pos, end_pos`` and any key columns,
    which are kept; a region's identity is its key, so repeated regions stay
    separate rows. ``genome`` is ``(chrom, line_no, bases)`` from
    :func:`genoframe.sources.genome.read_genome`. The chromosome-length table
    is bounded by the number of chromosomes and is broadcast.
    """
    size = chunk_lines * line_width
    lengths = checked_lengths(genome, line_width)
    if chunks is None:
        chunks = genome_chunks(genome, line_width, chunk_lines)
    located = _bounds(regions, lengths)
    cols = [c for c in regions.columns]

    empty = located.where(F.col("_e") < F.col("_s")).select(*cols, F.lit("").alias("bases"))

    fits = located.where((F.col("_e") >= F.col("_s")) & (F.col("_e") - F.col("_s") < size))
    first = floor_div(F.col("_s") - 1, size)
    short = (
        fits.withColumn("chunk", first)
        .join(chunks, ["chrom", "chunk"])
        .select(
            *cols,
            F.col("seq")
            .substr(F.col("_s") - F.col("chunk") * size, F.col("_e") - F.col("_s") + 1)
            .alias("bases"),
        )
    )

    width = F.col("_e") - F.col("_s") + 1
    span = F.lit(size * BLOCK_GROWTH**MAX_GROWTHS)
    for power in range(MAX_GROWTHS - 1, 0, -1):
        span = F.when(width <= size * BLOCK_GROWTH**power, size * BLOCK_GROWTH**power).otherwise(span)
    long = located.where(width > size).withColumn("_span", span.cast("long"))
    long = long.withColumn("_block", floor_div(F.col("_s") - 1, F.col("_span")))
    assembled = long.join(_genome_blocks(long, chunks, size), ["chrom", "_span", "_block"]).select(
        *cols, F.col("_seq").substr(F.col("_s") - F.col("_block") * F.col("_span"), width).alias("bases")
    )
    return short.unionByName(assembled).unionByName(empty)


def base_composition(df: DataFrame, bases: str = "bases") -> DataFrame:
    """Add ``length``, ``gc`` (g or c in either case) and ``n_count`` (n in either case)."""
    s = F.col(bases)
    return df.withColumn("length", F.length(s).cast("long")).withColumn(
        "gc", (F.length(s) - F.length(F.translate(s, "gcGC", ""))).cast("long")
    ).withColumn("n_count", (F.length(s) - F.length(F.translate(s, "nN", ""))).cast("long"))


def region_composition(regions: DataFrame, genome: DataFrame, line_width: int = LINE_WIDTH) -> DataFrame:
    """Regions with the :func:`base_composition` of their bases, without cutting them out.

    Every genome line carries the counts of all lines up to it. What lies under
    a region is the count up to its last base less that before its first one,
    so a region costs two lookups however long it is.
    """
    cols = regions.columns
    located = _bounds(regions, checked_lengths(genome, line_width))
    lines = base_composition(genome).select("chrom", "line_no", "bases", "gc", "n_count")
    sums = running_sums(lines, ["chrom"], "line_no", ["gc", "n_count"])
    for name, place in (("_to", F.greatest("_e", F.col("_s") - 1)), ("_before", F.col("_s") - 1)):
        line = floor_div(place - 1, line_width)
        looked_up = sums.select("chrom", F.col("line_no").alias("_line"), F.struct("bases", "gc", "n_count", "gc_cum", "n_count_cum").alias(name))
        located = located.withColumn("_line", line).withColumn(f"{name}_n", place - line * line_width)
        located = located.join(looked_up, ["chrom", "_line"], "left").drop("_line")

    def up_to(name: str, count: str, letters: str):
        # The line's letters after the place don't count.
        rest = F.col(name)["bases"].substr(F.col(f"{name}_n") + 1, F.lit(line_width))
        after = F.length(rest) - F.length(F.translate(rest, letters, ""))
        return F.coalesce(F.col(name)[f"{count}_cum"] - after, F.lit(0))

    return located.select(
        *cols,
        F.greatest(F.col("_e") - F.col("_s") + 1, F.lit(0)).cast("long").alias("length"),
        *[
            (up_to("_to", count, letters) - up_to("_before", count, letters)).cast("long").alias(count)
            for count, letters in (("gc", "gcGC"), ("n_count", "nN"))
        ],
    )


def restore_input_order(df: DataFrame, order: Sequence[str] = ("bed_path", "line_no")) -> DataFrame:
    """Order extracted sequences as their regions appear in the BED files."""
    return df.orderBy(*order)


def region_kmer_counts(
    regions: DataFrame,
    genome: DataFrame,
    k: int,
    by: Sequence[str],
    line_width: int = LINE_WIDTH,
) -> DataFrame:
    """``(*by, kmer, n)``: k-mers of the bases under each group's regions, windows never crossing regions.

    Rather than cutting every region's sequence, the start positions of full
    windows (``s .. e-k+1`` of each clipped region) are turned into runs of
    constant depth per group; each run's bases are extracted once and its
    windows counted with the depth as weight. Stacked fragments therefore cost
    one window per genome position instead of one per fragment. Regions
    shorter than ``k`` (after clipping) count as one short k-mer each.
    """
    from genoframe.operators.intervals import depth_segments
    from genoframe.operators.windows import weighted_window_counts

    by = list(by)
    lengths = checked_lengths(genome, line_width)
    located = _bounds(regions.select(*by, "chrom", "start_pos", "end_pos"), lengths)
    width = F.col("_e") - F.col("_s") + 1
    starts = located.where(width >= k).select(
        *by, "chrom", F.col("_s").alias("start_pos"), (F.col("_e") - k + 1).alias("end_pos")
    )
    runs = depth_segments(starts, by + ["chrom"]).select(
        *by, "chrom", F.col("seg_start").alias("start_pos"), (F.col("seg_end") + k - 1).alias("end_pos"), "depth"
    )
    # Pieces no longer than a chunk, each with its own window starts.
    step = CHUNK_LINES * line_width - k + 1
    piece = runs.withColumn("_i", F.explode(F.sequence(F.lit(0), F.call_function("div", F.col("end_pos") - k + 1 - F.col("start_pos"), F.lit(step)))))
    begin = F.col("start_pos") + F.col("_i") * step
    pieces = checkpointed(
        piece.select(*by, "chrom", begin.alias("start_pos"), F.least("end_pos", begin + step + k - 2).alias("end_pos"), "depth")
    )
    full = weighted_window_counts(extract_sequences(pieces, genome, line_width), k, by, "bases", "depth")
    short_regions = located.where((width >= 1) & (width < k)).select(
        *by, "chrom", F.col("_s").alias("start_pos"), F.col("_e").alias("end_pos")
    )
    short = (
        extract_sequences(short_regions, genome, line_width)
        .groupBy(*by, F.upper("bases").alias("kmer"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A short k-mer never equals a full one, so both counts are final.
    return full.unionByName(short)
