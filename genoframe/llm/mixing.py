"""Mixing sources to target weights in blocks of a fixed number of words.

The documents of a source form one stream, in the order of a hash, that is cut
into blocks. Every slot of the mix draws a source without replacement from the
slots that the targets give each source: the counts of the sources in an output
shard are multinomial draws given the totals, which meet the targets exactly. The
draw is a pseudorandom permutation of the slots, so a slot's source and its
place among that source's slots follow by arithmetic, with no state to share. A
second permutation, one per source and pass, maps that place to a block, and
blocks are joined by their index. The stream is ordered by a hash of id and
text, so the same rows give the same mix, however Spark has split them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.text import checkpointed, let, text_or_empty, words_of, written

ORDER_BITS = 12


def targets_for(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is shared again by weight."""
    fixed: dict = {}
    while True:
        free = {s: weights[s] for s in sizes if s not in fixed}
        rest = total - sum(fixed.values())
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s, share in shares.items() if share > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def permuted(index: Column, n: Column, *seed: Column, rounds: int = 8) -> Column:
    """A pseudorandom permutation of 0 to ``n - 1``, applied to ``index``.

    Each round pairs up all indices by a reflection and swaps a pair or leaves
    it by one hashed bit, which is a permutation for any ``n``.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *seed), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, other), r, *seed).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(rounds)]), index, swap)


def source_pieces(sized: DataFrame, source: str, block_words: int) -> DataFrame:
    """The part of each document in each block: ``source, block, row, first_word, n_words``."""
    keyed = sized.where("size > 0").withColumn("_b", F.shiftright("_o", 64 - ORDER_BITS))
    before = Window.partitionBy(source).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(source, "_b")
        .agg(F.sum("size").alias("_s"))
        .select(F.col(source).alias("_src"), F.col("_b").alias("_bb"), F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(source, "_b").orderBy("_o", "row").rowsBetween(Window.unboundedPreceding, 0)
    ends = keyed.withColumn("_end", F.sum("size").over(inside))
    same = F.col(source).eqNullSafe(F.col("_src")) & (F.col("_b") == F.col("_bb"))
    placed = ends.join(offsets, same).withColumn("_start", F.col("_offset") + F.col("_end") - F.col("size"))
    last = F.col("_start") + F.col("size") - 1
    whole = F.lit(block_words).cast("long")
    blocks = placed.select(
        F.col(source),
        "row",
        "size",
        "_start",
        F.explode(F.sequence(F.floor(F.col("_start") / whole), F.floor(last / whole))).alias("block"),
    )
    first = F.greatest(F.col("block") * whole, F.col("_start"))
    end = F.least((F.col("block") + 1) * whole, F.col("_start") + F.col("size"))
    return blocks.select(source, "block", "row", (first - F.col("_start")).alias("first_word"), (end - first).alias("n_words"))


def mix_sources(
    docs: DataFrame,
    weights,
    share: float,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = 64,
    shard_blocks: int = 16384,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the mix as pieces of them.

    ``weights(i)`` is the weight of the i-th source, sources ordered by code
    point and null last; ``share`` is the words of the mix as a share of all
    words, at most 2. The first result has ``row`` (a number of its own for
    every row, so repeated ids stay apart), the id, the source, ``size`` in
    words, ``source_size`` and ``target``. The second has a row for each piece
    of a document in the mix: ``shard, slot, row, pass, first_word, n_words``.
    No block is taken more than twice. A document without words takes no part.
    The sources are listed on Spark's driver: they are names, not documents.
    """
    spark = docs.sparkSession
    sized = checkpointed(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id),
            F.col(source),
            F.size(words_of(text_or_empty(text))).cast("long").alias("size"),
            F.xxhash64(doc_id, text).alias("_o"),
        )
    )
    found = {r[0]: r[1] for r in sized.groupBy(source).agg(F.sum("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    wanted = targets_for(found, {s: weights(i) for i, s in enumerate(names)}, share * sum(found.values())) if names else {}
    rows, start = [], 0
    for s in names:
        n_blocks = -(-found[s] // block_words)
        slots = min(2 * n_blocks, round(wanted[s] * n_blocks / found[s])) if found[s] else 0
        rows.append((s, found[s], float(wanted[s]), n_blocks, start, start + slots))
        start += slots
    plan = spark.createDataFrame(
        rows, f"_src {sized.schema[source].dataType.simpleString()}, source_size long, target double, n_blocks long, first_slot long, end_slot long"
    )
    sized_with = sized.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_src"))).select(
        "row", doc_id, source, "size", "source_size", "target"
    )
    with_slots = sorted((r[4], r[3]) for r in rows if r[5] > r[4])
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    firsts, counts = longs(f for f, _ in with_slots), longs(n for _, n in with_slots)

    def block_of(rank: Column) -> Column:
        """The source, named by its first slot, the pass and the block that a rank stands for."""
        source_at = F.size(F.filter(firsts, lambda f: f <= rank)) - 1

        def place(at: Column) -> Column:
            nth, n = rank - F.get(firsts, at), F.get(counts, at)
            mapped = lambda x: permuted(x["within"], x["n"], x["key"])
            within = F.struct(F.pmod(nth, n).alias("within"), n.alias("n"), (F.lit(seed) + 2 * at + (nth >= n).cast("int")).alias("key"))
            return F.struct(F.get(firsts, at).alias("_key"), (nth >= n).cast("int").alias("pass"), let(within, mapped).alias("block"))

        return let(source_at, place)

    drawn = spark.range(start).select("id", let(permuted(F.col("id"), F.lit(max(start, 1)), F.lit(-1 - seed)), block_of).alias("_d"))
    slots = written(
        drawn.select(F.floor(F.col("id") / shard_blocks).alias("shard"), F.pmod("id", F.lit(shard_blocks)).alias("slot"), "_d.*"), "slots"
    )
    pieces = source_pieces(sized, source, block_words)
    keyed = pieces.join(F.broadcast(plan.where("end_slot > first_slot")), F.col(source).eqNullSafe(F.col("_src"))).select(
        F.col("first_slot").alias("_key"), "block", "row", "first_word", "n_words"
    )
    return sized_with, slots.join(keyed, ["_key", "block"]).select("shard", "slot", "row", "pass", "first_word", "n_words")


def words_taken(sized: DataFrame, mix: DataFrame) -> DataFrame:
    """The sized documents with ``taken``: their words in the mix, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, weights, share: float, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Each pass over a document gives one row with the words that the mix takes
    in that pass, in their order and with the white space behind them; the
    other columns are the document's own, ``n_chars`` counted anew.
    """
    text = options.get("text", "text")
    kept = checkpointed(docs)
    sized, mix = mix_sources(kept, weights, share, **options)
    runs = mix.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_runs"))
    spaced = F.regexp_extract_all(F.col(text), F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    numbered = kept.withColumn("row", F.monotonically_increasing_id())
    cut = numbered.join(runs, "row").withColumn("_words", spaced)
    taken = F.flatten(F.transform("_runs", lambda r: F.slice("_words", (r["first_word"] + 1).cast("int"), r["n_words"].cast("int"))))
    out = cut.withColumn(text, F.array_join(taken, ""))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
