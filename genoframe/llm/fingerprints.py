"""Document fingerprints that subtract: invertible Bloom lookup sketches of paragraphs.

A paragraph is a sentence or a line. Its digest is added to one cell in each of
a sketch's three tables; a cell keeps a count, the XOR of its digests and the XOR
of their check hashes. The cells of two versions subtract, which leaves only the
paragraphs that differ. A cell that holds a single digest gives it away; taking
that digest out of its other cells frees more, until all are recovered.

A document's written fingerprint has 48 cells. To compare two versions, sketches
get as many cells as their paragraphs could fill; where some digests can't be
recovered, the pair is tried again with twice the cells and other places.

Cells are rows, filled by one aggregation over the digests and dealt to tasks by
document, so the work grows with the number of paragraphs and no text is too long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.text import text_or_empty, written

# Paragraphs end with a line or a sentence, so that an edit of a text in one line leaves most of them as they were.
LINE_OR_SENTENCE_END = r"[\n ](?<=\n|[.!?] )"
# Sentences end without a space after these marks. They are looked for first, as few texts have them.
UNSPACED_MARKS = "。！？।؟"
TABLES, FINGERPRINT_CELLS = 3, 16
# Peelings of one table after the other; enough for nearly all pairs, the others are tried again.
PEELINGS = 6
DIGESTS_PER_TASK = 1 << 18


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs that are not empty."""
    marked = reduce(Column.__or__, [F.contains(text, F.lit(m)) for m in UNSPACED_MARKS])
    unspaced = F.split(text, f"{LINE_OR_SENTENCE_END}|(?<=[{UNSPACED_MARKS}]) ?")
    parts = F.array_remove(F.array_distinct(F.when(marked, unspaced).otherwise(F.split(text, LINE_OR_SENTENCE_END))), "")
    return F.transform(parts, lambda p: F.xxhash64(p))


def place(digest: Column, table: Column, cells: Column, attempt: int) -> Column:
    """The cell of a digest: each table has ``cells`` of its own."""
    return table * cells + F.pmod(F.xxhash64(digest, table, F.lit(attempt)), cells)


def filled_cells(entries: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """``n, digests, checks`` of every cell of the sketches of ``entries`` (``keys, cells, digest, sign``)."""
    tables = F.explode(F.array(*[F.lit(t).cast("long") for t in range(TABLES)]))
    placed = entries.select("*", tables.alias("_t")).withColumn("cell", place(F.col("digest"), F.col("_t"), F.col("cells"), attempt))
    return placed.groupBy(*keys, "cells", "cell").agg(
        F.sum("sign").alias("n"), F.bit_xor("digest").alias("digests"), F.bit_xor(F.xxhash64("digest")).alias("checks")
    )


def peeled(cells: DataFrame, table: int, attempt: int) -> DataFrame:
    """Take every digest that is alone in its cell of ``table`` out of the sketch and count it in cell -1."""
    own = F.floor(F.col("cell") / F.col("cells")) == table
    alone = own & (F.abs("n") == 1) & (F.col("checks") == F.xxhash64("digests"))
    change = lambda cell, n, digests, checks: F.struct(
        cell.cast("long").alias("cell"), n.cast("long").alias("n"), digests.cast("long").alias("digests"), checks.cast("long").alias("checks")
    )
    zero = F.lit(0)
    taken = [
        change(place(F.col("digests"), F.lit(t).cast("long"), F.col("cells"), attempt), -F.col("n"), F.col("digests"), F.col("checks"))
        for t in range(TABLES)
        if t != table
    ]
    rest = change(*[F.col(c) for c in ("cell", "n", "digests", "checks")])
    moved = F.when(alone, F.array(change(F.lit(-1), F.lit(1), zero, zero), *taken)).otherwise(F.array(rest))
    left = cells.select("row", "pair", "cells", F.inline(moved)).groupBy("row", "pair", "cells", "cell")
    sums = left.agg(F.sum("n").alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks"))
    return sums.where("n != 0 or digests != 0")


def differing(pairs: DataFrame) -> DataFrame:
    """``row, pair, differing``: how many digests only one of the lists ``a`` and ``b`` of each pair has.

    Pairs without a difference have no row. Each list holds a digest once.
    """
    found, attempt, left = None, 0, pairs
    while attempt == 0 or not left.isEmpty():
        signed = lambda side, sign: F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(sign).cast("long").alias("sign")))
        cells = (F.size("a") + F.size("b") + 4).cast("long") * (1 << attempt)
        entries = left.select("row", "pair", cells.alias("cells"), F.inline(F.concat(signed(F.col("a"), 1), signed(F.col("b"), -1))))
        state = filled_cells(entries, ["row", "pair"], attempt).where("n != 0 or digests != 0")
        for i in range(PEELINGS * (1 + attempt)):
            state = peeled(state, i % TABLES, attempt)
        n = F.sum(F.when(F.col("cell") == -1, F.col("n")).otherwise(0))
        done = written(state.groupBy("row", "pair").agg(n.alias("differing"), F.count_if(F.col("cell") >= 0).alias("stuck")), "differing")
        whole = done.where("stuck = 0").drop("stuck")
        found = whole if found is None else found.unionAll(whole)
        left = left.join(done.where("stuck > 0").select("row", "pair"), ["row", "pair"], "left_semi")
        attempt += 1
    return found


def sketches(digests: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` and a map from the number of a column to its sketch as text: count and digests of each filled cell."""
    of_column = lambda i: lambda d: F.struct(F.lit(i).alias("column"), d.alias("digest"))
    numbered = [F.transform(c, of_column(i)) for i, c in enumerate(columns)]
    sized = [F.lit(FINGERPRINT_CELLS).cast("long").alias("cells"), F.lit(1).cast("long").alias("sign")]
    cells = filled_cells(digests.select("row", F.inline(F.concat(*numbered))).select("*", *sized), ["row", "column"])
    text = F.format_string("%d.%d.%x", "cell", "n", "digests")
    lines = cells.groupBy("row", "column").agg(F.array_join(F.sort_array(F.collect_list(text)), " ").alias("sketch"))
    return lines.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("column", "sketch"))).alias("sketches"))


def compare_versions(
    versions: DataFrame, text: str = "text", others: tuple[str, ...] = ("edited",), fingerprints: tuple[str, ...] = ("text",)
) -> DataFrame:
    """``versions`` without its texts, with a fingerprint of each and how like ``text`` is to the others.

    Each row holds a text and other versions of it. ``<name>_fingerprint`` is
    added for the columns in ``fingerprints`` and ``near_<name>`` for those in
    ``others``: shared paragraphs over all paragraphs of the two texts, 0 to 1.
    A null text counts as empty; equal texts have equal fingerprints, and texts
    without a paragraph are alike. Repeated rows are compared each. Texts of any
    length are taken whole.
    """
    texts = list(dict.fromkeys([text, *others, *fingerprints]))
    kept = [c for c in versions.columns if c not in texts and c != "row"]
    listed = [paragraphs(text_or_empty(c)).alias(f"_d{i}") for i, c in enumerate(texts)]
    digests = written(versions.select(F.monotonically_increasing_id().alias("row"), *kept, *listed), "digests")
    at = {c: f"_d{i}" for i, c in enumerate(texts)}
    total = digests.agg(F.sum(sum((F.size(c) for c in at.values()), F.lit(0)))).first()[0] or 0
    dealt = digests.repartition(total // DIGESTS_PER_TASK + 1, "row")
    pairs = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(at[text]).alias("a"), F.col(at[o]).alias("b")) for i, o in enumerate(others)])
    found = differing(dealt.select("row", F.inline(pairs)))
    counts = found.groupBy("row").agg(*[F.max(F.when(F.col("pair") == i, F.col("differing"))).alias(f"_n{i}") for i in range(len(others))])
    drawn = sketches(dealt, [at[c] for c in fingerprints])
    both = lambda o: F.size(at[text]) + F.size(at[o])
    differ = lambda i: F.coalesce(F.col(f"_n{i}"), F.lit(0))
    near = [
        F.when(both(o) == 0, 1.0).otherwise((both(o) - differ(i)) / (both(o) + differ(i))).alias(f"near_{o}") for i, o in enumerate(others)
    ]
    prints = [F.coalesce(F.col("sketches")[i], F.lit("")).alias(f"{c}_fingerprint") for i, c in enumerate(fingerprints)]
    return dealt.join(drawn, "row", "left").join(counts, "row", "left").select(*kept, *prints, *near)
