"""Dealing documents to shards so that linked ones meet and sizes stay even.

Documents are linked if their texts are equal or share a line, however short, that is
not blank. Labels spread along the links: in every round a document takes the label
that most of its neighbours have, as long as that label has room, until no fewer links
are cut. Documents of one label then stand together in a line that fills the shards one
after the other, so labels are cut only where shards meet and every shard has an exact
share of the rows.

Large groups of equal texts are few; they are placed before the line, largest first,
each in the fullest shard that has room for all of it. A group that no shard has
room for fills several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, running_total, settled, settled_narrowed

SHARDS = 24
#: A group above this part of a shard is placed by itself; there are at most shards * _PART of them.
_PART = 64
#: A label may have this part of a shard's rows.
_LABELS = 8
#: Parts that a group is cut into wherever its rows must be put in order.
_SALTS = 64


def line_links(text: Column) -> Column:
    """Hashes of all lines of a text that are not blank, an array without repeats."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def spread_labels(links: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """group and label: groups that share anchors get one label where its ``most`` rows allow.

    ``links`` has group and anchor without repeats, ``sizes`` group and members. A
    round asks every anchor for the commonest label around it and every group for
    the commonest of its anchors. Rounds end when the number of cut links, those
    between a group and an anchor of another label, stops falling.
    """
    linked = links.join(sizes, "group")
    # An anchor with more rows than one label may have is several anchors.
    crowds = linked.groupBy("anchor").agg(F.sum("members").alias("rows"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    part = F.pmod(F.xxhash64("group"), F.expr(f"rows div {most} + 1"))
    linked = settled(linked.join(crowds, "anchor").select("group", "members", F.xxhash64("anchor", part).alias("anchor")))
    count = linked.count()
    linked = settled_narrowed(linked, count)
    labels = settled_narrowed(linked.select("group", "members", F.col("group").alias("label")).distinct(), count)
    best, least = labels, None
    while True:
        held = linked.join(labels.select("group", "label"), "group").groupBy("anchor", "label").agg(F.sum("members").alias("rows"), F.count(F.lit(1)).alias("links"))
        centres = held.groupBy("anchor").agg(F.max(F.struct("rows", "label", "links")).alias("top"), F.sum("links").alias("links"))
        centres = settled_narrowed(centres.select("anchor", "top.label", (F.col("links") - F.col("top.links")).alias("cut")), count)
        cut = centres.agg(F.sum("cut")).first()[0] or 0
        if least is not None and cut >= least:
            return best.select("group", "label")
        best, least = labels, cut
        if not cut:
            return best.select("group", "label")
        asked = linked.join(centres.select("anchor", "label"), "anchor").groupBy("group", F.col("label").alias("wish")).count().groupBy("group").agg(F.max(F.struct("count", "wish")).alias("top"))
        wishes = settled_narrowed(labels.join(asked.select("group", "top.wish"), "group").select("group", "members", "label", "wish"), count)
        stays = F.col("wish") == F.col("label")
        taken = wishes.groupBy("label").agg(F.sum("members").alias("taken"))
        movers = running_total(wishes.where(~stays), "wish", ["group"], F.col("members"), "before").join(taken.withColumnRenamed("label", "wish"), "wish", "left")
        fits = F.coalesce("taken", F.lit(0)) + F.col("before") + F.col("members") <= most
        moved = movers.select("group", "members", F.when(fits, F.col("wish")).otherwise(F.col("label")).alias("label"))
        labels = settled_narrowed(wishes.where(stays).select("group", "members", "label").unionByName(moved), count)


def _pieces(large: list[tuple[int, int]], total: int, shards: int) -> list[tuple[bool, int, int, int, int, int]]:
    """Where rows go: large, line, first and end position in the line, shard, and slot of the first.

    ``large`` lists group and rows of the large groups. The others share line 0.
    """
    share = [total // shards + (s < total % shards) for s in range(shards)]
    free, pieces = list(share), []

    def put(is_large: bool, line: int, first: int, rows: int, shard: int) -> None:
        pieces.append((is_large, line, first, first + rows, shard, share[shard] - free[shard]))
        free[shard] -= rows

    for group, rows in sorted(large, key=lambda x: (-x[1], x[0])):
        first = 0
        while first < rows:
            fitting = [s for s in range(shards) if free[s] >= rows - first]
            shard = min(fitting, key=lambda s: free[s]) if fitting else max(range(shards), key=lambda s: free[s])
            taken = min(free[shard], rows - first)
            put(True, group, first, taken, shard)
            first += taken
    first = 0
    for shard in range(shards):
        if rows := free[shard]:
            put(False, 0, first, rows, shard)
            first += rows
    return pieces


def place_groups(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard and slot to rows of doc_id, group and links (an array of anchors).

    Counts of the shards differ by at most one; slots run from 0 without gaps.
    Members of a group share a shard where row counts allow. A group larger than
    a shard fills several. Groups that share links stand together. Null or repeated
    doc_ids are rows like any other.
    """
    salted = settled(rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))))
    cells = settled(salted.groupBy("group", "salt").agg(F.count(F.lit(1)).alias("n")))
    groups = settled(cells.groupBy("group").agg(F.sum("n").alias("members")))
    total = groups.agg(F.sum("members")).first()[0] or 0
    cells, groups = settled_narrowed(cells, total), settled_narrowed(groups, total)
    is_large = F.col("members") * shards * _PART > total
    # A tiny table has only groups that count as large, at most shards * _PART of them.
    large = [(r["group"], r["members"]) for r in groups.where(is_large).collect()]
    small = groups.where(~is_large)
    links = salted.select("group", F.explode("links").alias("anchor")).distinct()
    labels = spread_labels(links, small, max(1, total // (shards * _LABELS)))
    named = settled(small.join(labels, "group", "left").withColumn("label", F.coalesce("label", "group")))
    begins = running_total(named.groupBy("label").agg(F.sum("members").alias("rows")).withColumn("line", F.lit(0).cast("long")), "line", ["label"], F.col("rows"), "begin")
    lined = running_total(named, "label", ["group"], F.col("members"), "before").join(begins.select("label", "line", "begin"), "label").withColumn("start", F.col("begin") + F.col("before"))
    starts = lined.select("group", F.lit(False).alias("large"), "line", "start").unionByName(
        groups.where(is_large).select("group", F.lit(True).alias("large"), F.col("group").alias("line"), F.lit(0).cast("long").alias("start"))
    )
    # A group has at most _SALTS cells.
    earlier = Window.partitionBy("group").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(starts, "group").select("group", "salt", "large", "line", (F.col("start") + F.col("inside")).alias("offset"))
    numbered = salted.withColumn("nth", F.row_number().over(Window.partitionBy("group", "salt").orderBy("doc_id"))).join(offsets, ["group", "salt"])
    pieces = rows.sparkSession.createDataFrame(_pieces(large, total, shards), "large boolean, line long, first long, end long, shard int, slot long")
    position = F.col("offset") + F.col("nth") - 1
    placed = numbered.withColumn("position", position).join(F.broadcast(pieces), ["large", "line"]).where("position >= first and position < end")
    return placed.select(*rows.columns, "shard", (F.col("slot") + F.col("position") - F.col("first")).alias("slot"))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _group() -> Column:
    return F.xxhash64(_text(), F.length(_text()))


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, linked ones together where row counts allow.

    Returns doc_id, size (UTF-8 bytes of the text and 8), text_crc32, law
    (``rows``: counts at most one apart), shard, slot and grown_shard (null: the
    law does not fix where rows go with one more shard). A null text counts as
    empty. Other columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select(
        "doc_id",
        (F.octet_length(_text()) + 8).cast("long").alias("size"),
        F.crc32(F.encode(_text(), "UTF-8")).alias("text_crc32"),
        _group().alias("group"),
        line_links(_text()).alias("links"),
    )
    placed = place_groups(rows, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns, and the shard and slot of each.

    Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = documents.drop("shard", "slot")
    rows = kept.select("doc_id", _group().alias("group"), line_links(_text()).alias("links"), F.struct(*kept.columns).alias("document"))
    return place_groups(rows, shards).select("document.*", "shard", "slot")


def shard_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of all documents of a source folder."""
    return document_shards(read_table(spark, source_dir, "documents"))
