"""Dealing documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by one 63-bit key: 31 bits of the text's hash, then 32
bits of the id's hash. The cuts between shards are found without sorting: every
round counts the exact bytes in the cells around each cut that is still open
and narrows them, until each cut lies within the tolerance of its ideal place.
Only these counts reach Spark's driver. One exchange then orders the rows.

Equal texts share the high bits, and cells are first narrowed to whole texts.
So copies of a text stay in one shard, and a group is divided only when it is
larger than the tolerance allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.text import checkpointed, text_or_empty

KEY_BITS, ID_BITS = 63, 32
FIRST_BITS, ROUND_BITS = 13, 8
ROW_BYTES = 16


def sort_key(doc_id: str, text: str) -> Column:
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_or_empty(text)), 33), ID_BITS)
    return by_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 32))


def find_cuts(rows: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """The first key of shards 1 to ``n_shards - 1``, for rows of ``key`` and ``size``.

    ``tolerance`` is the share of a shard's ideal bytes by which a cut may be
    off. A single document can be larger than that; the cut is then the nearer
    edge of the document.
    """
    shift = KEY_BITS - FIRST_BITS
    counted = rows.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
    cells = {None: sorted((r["cell"], r["bytes"]) for r in counted)}
    total = sum(b for _, b in cells[None])
    ideal = [total * i / n_shards for i in range(1, n_shards)]
    # For each cut: the cell that it lies in, and the bytes in front of that cell.
    inside: dict[int, tuple[int | None, int]] = {i: (None, 0) for i in range(len(ideal))}
    cuts = [1 << KEY_BITS] * len(ideal)
    while inside and total:
        still_open = {}
        for i, (parent, below) in inside.items():
            for cell, size in cells[parent]:
                if below + size >= ideal[i]:
                    break
                below += size
            near_end = below + size - ideal[i] < ideal[i] - below
            off = min(below + size - ideal[i], ideal[i] - below)
            cuts[i] = (cell + near_end) << shift
            if off > tolerance * total / n_shards and shift:
                still_open[i] = (cell, below)
        inside = still_open
        if inside:
            # Stop once at the width of one text before dividing a group of copies.
            finer = max(shift - ROUND_BITS, ID_BITS if shift > ID_BITS else 0)
            counted = (
                rows.where(F.shiftright("key", shift).isin([cell for cell, _ in inside.values()]))
                .groupBy(F.shiftright("key", finer).alias("cell"))
                .agg(F.sum("size").alias("bytes"))
                .collect()
            )
            cells = {cell: [] for cell, _ in inside.values()}
            for r in sorted(counted):
                cells[r["cell"] >> (shift - finer)].append((r["cell"], r["bytes"]))
            shift = finer
    return [min(c, (1 << KEY_BITS) - 1) for c in cuts]


def shard_of(key: Column, cuts: list[int]) -> Column:
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    return F.size(F.filter(bounds, lambda cut: cut <= key)).cast("int")


def assign_shards(
    docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.01
) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 16, and a null text has no bytes
    (its ``text_crc32`` is 0, as for an empty one). ``slot`` counts from 0
    without gaps inside each shard. Repeated rows are dealt like any others; an
    empty table gives an empty result. Other columns are not read.
    """
    raw = F.encode(text_or_empty(text), "UTF-8")
    rows = checkpointed(
        docs.select(
            F.col(doc_id),
            (F.octet_length(text_or_empty(text)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            sort_key(doc_id, text).alias("key"),
        )
    )
    cuts = find_cuts(rows, n_shards, tolerance)
    # Written once, so that the counts below describe the very partitions that the rows are in.
    ordered = checkpointed(
        rows.withColumn("shard", shard_of(F.col("key"), cuts))
        .repartitionByRange("key", doc_id)
        .sortWithinPartitions("key", doc_id)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33))
    )
    runs = ordered.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ordered.join(runs, ["shard", "part"]).select(
        doc_id, "size", "text_crc32", "shard", (F.col("before") + F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.01) -> None:
    """Write whole documents, all columns, in folders ``shard=0`` and so on, with one exchange of the texts."""
    keyed = docs.withColumn("_key", sort_key(doc_id, text))
    sizes = checkpointed(keyed.select(F.col("_key").alias("key"), (F.octet_length(text_or_empty(text)) + F.lit(ROW_BYTES)).alias("size")))
    cuts = find_cuts(sizes, n_shards, tolerance)
    (
        keyed.withColumn("shard", shard_of(F.col("_key"), cuts))
        .repartitionByRange("shard", "_key")
        .drop("_key")
        .write.partitionBy("shard")
        .parquet(path)
    )
