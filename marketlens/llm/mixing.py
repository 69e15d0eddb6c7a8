"""Mix sources of text to target weights, in blocks of equal length.

Documents are packed, source by source, into blocks of a fixed number of
words. The mix is a row of output slots, one block each, grouped into shards.
The sources' shares of a shard are a multinomial draw under the condition that
each source's total over all shards meets its target: the slots of all sources
are put in a seeded random order, and each shard takes the next ones. A
permutation per source maps its slots to its blocks, so that each block is
used once before any is used again, and slots and blocks meet in a join on
the block's index.

Everything is built from DataFrame functions. A source of any size is packed
in buckets of bounded length, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
_PRIME = "2305843009213693951"  # 2 ** 61 - 1
_BUCKETS = 1 << 16


def _scattered(index: Column, size: Column, shift: Column) -> Column:
    """A permutation of 0 .. size - 1: multiplication by a prime larger than any size, and a shift."""
    product = index.cast("decimal(18,0)") * F.lit(_PRIME).cast("decimal(19,0)")
    return F.pmod(F.pmod(product, size.cast("decimal(18,0)")).cast("long") + F.pmod(shift, size), size)


def drawn_slots(counts: DataFrame, slots_per_task: int = _BUCKETS) -> DataFrame:
    """The slots of the mix (source_no, block, slot) in random order, for sources with ``slots`` and ``blocks``.

    Slots are ordered by a hash. Ranges of the hash are numbered one by one, each after those before it, so
    that no task sorts more than about ``slots_per_task``. The same counts give the same order.
    """
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.withColumn("ranges", F.ceil(F.sum("slots").over(Window.partitionBy()) / slots_per_task))
    runs = counts.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / slots_per_task))))
    last = F.least((F.col("run") + 1) * slots_per_task, F.col("slots")) - 1
    # With a stated number of partitions, the few runs stay apart and their slots are made by many tasks.
    slots = runs.repartition(tasks, "source_no", "run").withColumn("index", F.explode(F.sequence(F.col("run") * slots_per_task, last)))
    drawn = F.xxhash64("index", "source_no")
    slots = slots.withColumn("drawn", drawn).withColumn(
        "range", F.least(F.floor((F.col("drawn") / 2.0**64 + 0.5) * F.col("ranges")), F.col("ranges") - 1)
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slots.groupBy("range").agg(F.count("*").alias("n"))
    sizes = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("drawn", "source_no", "index")) - 1
    block = _scattered(F.pmod("index", "blocks"), F.col("blocks"), F.xxhash64("source_no"))
    slots = slots.select("source_no", block.alias("block"), "range", place.alias("place"))
    # Spark would judge the slots by the few rows that they are made from, and broadcast them.
    return slots.hint("merge").join(sizes, "range").select("source_no", "block", (F.col("offset") + F.col("place")).alias("slot"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """The words to take from each source (source, source_size), one row each.

    ``weights`` are given in order of the sources' names, null last, and
    repeat. All sources together give ``share`` times their words; none gives
    more than ``repeats`` times its own, and what exceeds that is shared anew by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    w = sizes.withColumn("source_no", F.row_number().over(named) - 1)
    w = w.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
    w = w.withColumn("most", repeats * F.col("source_size"))
    # In this order, a source is filled up if the level reached without it exceeds what it can give.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    w = w.withColumn("level", left / weight).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(level["level"] * F.col("weight"))
    return w.select("source", "source_no", "source_size", target.alias("target"))


class Mix:
    """A mix of ``docs`` (doc_id, text, source and any other columns).

    ``docs`` has each row's number, ``size`` (words; 0 for a null text), ``source_size``
    and ``target``; ``pieces`` has which words of which row fill which slot.
    Empty texts and sources take no part. Reruns on the same rows agree.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = (5, 2, 1),
        share: float = 1.5,
        repeats: float = 2.0,
        block_words: int = 128,
        shard_blocks: int = 1024,
        bucket_words: int = 1 << 20,
    ):
        self.columns = docs.columns
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
        rows = materialize(
            docs.select(F.monotonically_increasing_id().alias("_row"), size.alias("_size"), F.struct("*").alias("_doc")),
            "mix-rows",
        )
        rows = rows.withColumn("source", F.col("_doc.source"))
        totals = rows.groupBy("source").agg(F.sum("_size").alias("source_size"))
        targets = source_targets(totals, weights, share, repeats)
        # One row per source; adaptive execution broadcasts it if it is small.
        rows = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])

        # Each bucket of a source is packed on its own; bucket sizes don't grow with the source.
        buckets = F.greatest(F.lit(1), F.ceil(F.col("source_size") / bucket_words))
        spread = F.pmod(F.xxhash64(F.col("_doc.doc_id"), F.lit(1)), buckets)
        filled = rows.where("_size > 0").withColumn("bucket", spread)
        order = Window.partitionBy("source_no", "bucket").orderBy("_doc.doc_id", "_size", "_row")
        start = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
        filled = filled.select("_row", "_size", "source_no", "bucket", start.alias("start"))
        blocks = filled.groupBy("source_no", "bucket").agg(F.ceil(F.sum("_size") / block_words).alias("blocks"))
        earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
        touched = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("_size") - 1) / block_words))
        packed = filled.join(blocks, ["source_no", "bucket"]).withColumn("local", F.explode(touched))
        low = F.greatest(F.col("local") * block_words, F.col("start"))
        high = F.least((F.col("local") + 1) * block_words, F.col("start") + F.col("_size"))
        packed = packed.select(
            "source_no",
            (F.col("first") + F.col("local")).alias("block"),
            "_row",
            (low - F.col("start")).alias("first_word"),
            (high - low).alias("words"),
        )

        # Slots: as many per source as meet its target at the mean length of its blocks.
        counts = blocks.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).join(targets, "source_no")
        counts = counts.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
        slots = drawn_slots(counts.where("slots > 0").select("source_no", "blocks", "slots"))
        self.docs = rows.withColumnRenamed("_size", "size")
        self.pieces = slots.hint("merge").join(packed, ["source_no", "block"]).select(
            F.floor(F.col("slot") / shard_blocks).alias("shard"), "slot", "_row", "first_word", "words"
        )

    def taken(self) -> DataFrame:
        """One row per document: doc_id, size, source_size, target and ``taken``, its words in the mix."""
        words = self.pieces.groupBy("_row").agg(F.sum("words").alias("taken"))
        return self.docs.join(words, "_row", "left").select(
            F.col("_doc.doc_id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
        )

    def texts(self) -> DataFrame:
        """The mix itself: shard, slot and the columns of the documents, whose ``text`` is the piece taken."""
        used = self.pieces.groupBy("_row").agg(F.collect_list(F.struct("shard", "slot", "first_word", "words")).alias("_pieces"))
        words = F.regexp_extract_all("_doc.text", F.lit(WORD_PATTERN), F.lit(0))
        cut = self.docs.join(used, "_row").select("_doc", words.alias("_words"), "_pieces")
        piece = F.transform(
            "_pieces",
            lambda p: F.struct(
                p["shard"].alias("shard"), p["slot"].alias("slot"),
                F.array_join(F.slice("_words", (p["first_word"] + 1).cast("int"), p["words"].cast("int")), " ").alias("text"),
            ),
        )
        kept = [c for c in self.columns if c.lower() not in ("shard", "slot")]
        return cut.select("_doc", F.explode(piece).alias("_piece")).select(
            "_piece.shard", "_piece.slot", *[F.col("_piece.text") if c.lower() == "text" else F.col(f"_doc.`{c}`") for c in kept]
        )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with weights 5, 2 and 1 in turn over the sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return Mix(docs).taken()
