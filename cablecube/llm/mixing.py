"""Mixing the sources of a corpus to target weights.

Each source's words form one stream, packed into blocks of fixed length. The
source's target says how many block slots the mix has for it. Slots run through
a pseudorandom permutation of the block numbers, a new one for every pass over
the source, and each slot draws its output shard; the source counts of the
shards are thus multinomial draws whose totals meet the targets. Slots and
blocks are joined by block number, which spreads a large source evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import WORD, join_lookup, read_table, running_total, settled

WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
BLOCK_WORDS, SHARDS = 64, 256
#: Primes above any step needed; one that does not divide the block count permutes the blocks.
PRIMES = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033, 1_000_000_087)
NO_SOURCE = ""
_SPAN = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size of each source, from (source_key, size) rows.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total of all sizes. No target exceeds ``max_repeats`` times its source;
    what is above goes to the others by weight. With the sources sorted by the
    level at which they fill up, that level has a closed form. Returns source_key,
    source_no, source_size and target: one row per source.
    """
    by_name = Window.orderBy(F.col("source_key") == NO_SOURCE, "source_key")
    every = Window.partitionBy()
    fills = Window.orderBy("full_at", "source_no")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(every)
    prior = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (total("source_size") - prior("most")) / (total("weight") - prior("weight")))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(every)["level"])
    )
    return sources.select("source_key", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _slots(sources: DataFrame, shards: int) -> DataFrame:
    """Every slot of the mix with the block it takes and the shard it goes to."""
    blocks, slot = F.col("blocks"), F.col("slot")
    steps = F.filter(F.array(*(F.lit(p).cast("long") for p in PRIMES)), lambda p: blocks % p != 0)
    key = F.xxhash64("source_no", "pass")
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # slot * step overflows for large sources, so it is reduced in two halves.
    high = F.pmod(F.expr(f"(in_pass div {1 << 20})") * F.col("step"), blocks) * F.lit(1 << 20)
    return (
        sources.withColumn("slots", F.round(F.col("target") / F.col("source_size") * blocks).cast("long"))
        .where("slots > 0")
        .withColumn("span", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_SPAN}"))))
        .repartition(tasks, "source_no", "span")  # a fixed number: the few rows here make many slots each
        .withColumn("slot", F.explode(F.sequence(F.col("span") * _SPAN, F.least(F.col("span") * _SPAN + _SPAN, F.col("slots")) - 1)))
        .withColumn("pass", F.expr("slot div blocks"))
        .withColumn("in_pass", slot % blocks)
        .withColumn("step", F.element_at(steps, F.pmod(key, F.size(steps)).cast("int") + 1))
        .withColumn("block", F.pmod(high + (F.col("in_pass") % (1 << 20)) * F.col("step") + F.pmod(key, blocks), blocks))
        .select("source_no", "slot", "pass", "block", F.pmod(F.xxhash64("source_no", "slot"), F.lit(shards)).cast("int").alias("shard"))
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source_key and size (words of the text) of every document; the key of a null source is ``NO_SOURCE``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(NO_SOURCE))
    return settled(documents.select("doc_id", key.alias("source_key"), size.alias("size")))


def draw_mix(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """The mix: which words of which document each block slot of each shard takes.

    Returns shard, source_no, slot, pass, block, doc_id, first_word (from 0) and
    n_words. A block may hold parts of several documents, and a document may
    span blocks. Each pass over a source takes a block at most once, so with
    targets of at most three times a source no document is taken more often.
    Documents without words are never taken. Depends only on the rows given.
    """
    blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    numbered = join_lookup(sizes, targets.select("source_key", "source_no"), "source_key").drop("source_key")
    placed = running_total(numbered.where("size > 0"), "source_no", ["doc_id", "size"], F.col("size"), "start")
    pieces = (
        placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - F.col("first_word"))
        .select("source_no", "block", "doc_id", "first_word", "n_words")
    )
    slots = _slots(targets.where("source_size > 0").withColumn("blocks", blocks), shards)
    # The planner takes the slots for as few as the sources they come from, and would broadcast them.
    return slots.join(pieces.hint("merge"), ["source_no", "block"]).select("shard", "source_no", "slot", "pass", "block", "doc_id", "first_word", "n_words")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with their own columns.

    A document comes once for each pass that takes any of it, with the text of
    the words taken, in order and with the white space after them, and a line break
    where words are left out; a pass that takes all of it leaves the text unchanged. ``n_chars``, where there is one,
    follows the text. Documents that the mix leaves out are gone. Rows that
    repeat a doc_id share its draws.
    """
    sizes = document_sizes(documents)
    targets = settled(source_targets(sizes))
    taken = (
        draw_mix(sizes, targets)
        .groupBy("doc_id", "pass")
        .agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"), F.sum("n_words").alias("_taken"))
        .drop("pass")
    )
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = lambda p: F.array_join(F.slice(F.col("_words"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "")
    before = lambda i: F.element_at("_parts", i.cast("int"))  # counts from 1, so this is the part before the i-th from 0
    gap = lambda p, i: F.when(i == 0, "").when(before(F.greatest(i, F.lit(1)))["first_word"] + before(F.greatest(i, F.lit(1)))["n_words"] < p["first_word"], "\n").otherwise("")
    pieces = F.transform("_parts", lambda p, i: F.concat(gap(p, i), part(p)))
    text = F.when(F.size("_words") == F.col("_taken"), F.col("text")).otherwise(F.array_join(pieces, ""))
    mixed = documents.join(taken, "doc_id").withColumn("_words", words).withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(documents.columns)


def mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document the mix of a source folder takes, beside its source's size and target.

    ``shards`` lists the output shards that its words go to, with the words in each.
    """
    sizes = document_sizes(read_table(spark, source_dir, "documents"))
    targets = settled(source_targets(sizes))
    by_shard = draw_mix(sizes, targets).groupBy("doc_id", "shard").agg(F.sum("n_words").alias("n_words"))
    taken = by_shard.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.array_sort(F.collect_list(F.struct("shard", "n_words"))).alias("shards"))
    return join_lookup(sizes, targets, "source_key").join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "shards")
