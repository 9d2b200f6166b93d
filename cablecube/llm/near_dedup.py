"""Near-duplicate groups by an LSH forest and full comparison of shingle sets.

Every document gets a min-hash signature. Several orders of the signature's
values are sorted, and in each a document is compared with the neighbours that
share the longest prefix with it; in crowded regions those are deeper matches
than in sparse ones. The best candidates are confirmed on the full sets, and
confirmed links are joined to groups. Documents that have more neighbours than
the forest looks at are crowded; those of different groups are then compared
whenever they share one of their rarest shingles, which every link does.
Documents with equal sets are one item throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled
from cablecube.llm.components import connected_components
from cablecube.llm.shingles import shingle_set

#: Signature values; sorted orders; values in an order; values that make a region.
VALUES, ORDERS, DEPTH, REGION = 64, 16, 6, 2
#: Neighbours looked at on either side, and those proposed for each document and order.
NEIGHBOURS, PROPOSED = 32, 3
#: How far a signature's estimate may lie below the similarity asked for (four standard deviations).
ESTIMATE_SLACK = 0.2

_random = np.random.default_rng(20240611)
_FACTORS = _random.integers(0, 1 << 31, VALUES, dtype=np.uint32) * 2 + 1
_SHIFTS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_POSITIONS = np.array([_random.permutation(VALUES)[:DEPTH] for _ in range(ORDERS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Min-hash values of a set, as 32-bit integers."""
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    items = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(items), 4096):
        low = np.minimum(low, (items[i : i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            keys = [int(np.bitwise_xor.reduce(s * np.uint64(0xC2B2AE3D27D4EB4F) ^ (s >> np.uint64(31))).astype(np.int64)) for s in sets]
            sums = [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            signatures = [signature(s).tobytes() if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()), pa.array(sums, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key", "sum", "signature"])

    return run


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item once for every order: sort key, and the lowest byte of all values for estimates."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, VALUES)
        brief = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
        for order, positions in enumerate(_POSITIONS):
            keys = np.ascontiguousarray(values[:, positions]).astype(">u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), order, np.int32)), pa.array([k.tobytes() for k in keys], pa.binary()), batch.column(0), batch.column(1), brief],
                names=["order", "sort_key", "doc_id", "n_shingles", "brief"],
            )


def _neighbours(least_percent: int):
    """Propose links among rows sorted by order and key; a link to itself marks a crowded row."""
    needed = VALUES * (least_percent / 100 - ESTIMATE_SLACK)
    beyond = NEIGHBOURS + 1

    def marks(doc_id) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(doc_id), pa.array(np.zeros(len(doc_id), np.int32))], names=["a", "b", "alike"])

    def propose(region, doc_id, size, brief) -> Iterator[pa.RecordBatch]:
        n = len(doc_id)
        alike = np.zeros((n, 2 * NEIGHBOURS), np.uint8)
        for k in range(1, min(NEIGHBOURS, n - 1) + 1):
            i = np.flatnonzero(region[k:] == region[:-k])
            if not len(i):
                break  # regions are runs, so no wider pair shares one either
            near = 100 * np.minimum(size[i], size[i + k]) >= least_percent * np.maximum(size[i], size[i + k])
            i = i[near]
            equal = (brief[i] == brief[i + k]).sum(axis=1, dtype=np.uint8)
            alike[i, k - 1] = equal
            alike[i + k, NEIGHBOURS + k - 1] = equal
        best = np.argsort(-alike.astype(np.int16), axis=1, kind="stable")[:, :PROPOSED]
        crowded = (alike >= needed).sum(axis=1) > PROPOSED
        far = region[beyond:] == region[:-beyond]
        crowded[:-beyond] |= far
        crowded[beyond:] |= far
        yield marks(doc_id[crowded])
        row, pick = np.nonzero(np.take_along_axis(alike, best, 1) >= needed)
        step = best[row, pick]
        other = np.where(step < NEIGHBOURS, row + step + 1, row - (step - NEIGHBOURS) - 1)
        a, b = doc_id[row], doc_id[other]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(alike[row, step].astype(np.int32))], names=["a", "b", "alike"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = b"".join(order.to_bytes(4, "big") + key[: 4 * REGION] for order, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            rows = [
                np.frombuffer(prefix, f"V{4 + 4 * REGION}"),
                batch.column(2).to_numpy(),
                batch.column(3).to_numpy(),
                np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, VALUES),
            ]
            if held:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            else:  # the first region may begin in another task
                yield marks(rows[1][:NEIGHBOURS][rows[0][:NEIGHBOURS] == rows[0][0]])
            yield from propose(*rows)
            held = [column[-beyond:] for column in rows]  # the next batch's first rows have neighbours here
        if held:  # and the last one may go on in another
            yield marks(held[1][held[0] == held[0][-1]])

    return run


def _full_sets(documents: DataFrame, proposed: DataFrame, width: int) -> DataFrame:
    """doc_id and full shingle set of the documents that any link was proposed for.

    Every round of confirmation reads these, so the texts are not shuffled again for it.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, width).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    wanted = proposed.select(F.col("a").alias("doc_id")).union(proposed.select("b")).distinct()
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return settled(texts.mapInArrow(sets, "doc_id long, shingles binary"))


def _confirmed(known: DataFrame, candidates: DataFrame, least_percent: int) -> DataFrame:
    """The candidate links whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= least_percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = candidates.join(known.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    pairs = first.join(known.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return settled(pairs.mapInArrow(compare, "a long, b long"))


def _crowded_candidates(documents: DataFrame, crowded: DataFrame, width: int, least_percent: int) -> DataFrame:
    """Pairs of crowded documents of different groups that can be similar enough.

    Shingles are ordered by how many crowded documents have them. Sets that share
    ``least_percent`` percent of their union share a shingle among the first of
    each, so only those are joined. Within the largest group that has a shingle
    no pairs are made.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, group, text in zip(*(column.to_pylist() for column in batch.columns)):
                items = shingle_set(text, width).astype(np.int64)
                for i in range(0, len(items), 65536):
                    part = items[i : i + 65536]
                    ids = [pa.array(np.full(len(part), value, np.int64)) for value in (doc_id, group, len(items))]
                    yield pa.RecordBatch.from_arrays([*ids, pa.array(part)], names=["doc_id", "group", "size", "shingle"])

    texts = documents.select("doc_id", "text").join(crowded, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "group", "text")
    rows = settled(texts.mapInArrow(shingles, "doc_id long, group long, size long, shingle long"))
    # A shingle that all its documents of one group share, or one document alone has, links nothing.
    holders = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = rows.join(holders, "shingle")
    order = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    # Counted from the most common one: how many shingles of the set, this one included, are still to come.
    first = settled(shared.withColumn("left", F.row_number().over(order)).where(F.col("left") * 100 >= F.col("size") * least_percent).drop("holders"))
    by_group = first.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = by_group.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    ends = first.join(mixed.select("shingle", F.col("most.group").alias("largest")), "shingle")
    one = ends.where("group != largest").select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("doc_id", "group", "size", "left")))
    pairs = one.join(ends, "shingle").where(F.col("a_group") != F.col("group"))
    most_shared = F.least("left", "a_left")
    possible = pairs.where(most_shared * (100 + least_percent) >= (F.col("size") + F.col("a_size")) * least_percent)
    return possible.select(F.least("a_doc_id", "doc_id").alias("a"), F.greatest("a_doc_id", "doc_id").alias("b")).distinct()


def _contracted(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between groups in place of links between their members; links within a group go."""
    for end in ("a", "b"):
        named = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        links = links.join(named, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    return links.where("a_group != b_group")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups, joined where links connect them."""
    between = connected_components(_contracted(links, groups).select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    nodes = groups.unionByName(between.join(groups, "node", "left_anti"))
    roots = between.select(F.col("node").alias("component"), F.col("component").alias("root"))
    return settled(nodes.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component")))


def near_duplicate_groups(documents: DataFrame, width: int = 5, least_percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``least_percent`` percent of their union. ``component_id`` is the smallest
    doc_id reachable by links, ``kept`` marks that document. A text that is null
    or has no word has no shingles and is alone. Rows that repeat a doc_id should
    be removed before; here they are compared by one of their texts. A null
    doc_id gets a null component and is not kept. Other columns are ignored.
    """
    sketches = settled(documents.select("doc_id", "text").mapInArrow(_sketch(width), "doc_id long, n_shingles long, key long, sum long, signature binary"))
    items = settled(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key", "sum", "n_shingles").agg(F.min("doc_id").alias("item")))
    distinct = sketches.join(items.select(F.col("item").alias("doc_id"), "key", "sum"), ["doc_id", "key", "sum"], "left_semi")
    forest = distinct.select("doc_id", "n_shingles", "signature").mapInArrow(_orders, "order int, sort_key binary, doc_id long, n_shingles long, brief binary")
    # Equal keys are told apart by doc_id, so a crowded region spans several tasks.
    ranged = forest.repartitionByRange("order", "sort_key", "doc_id").sortWithinPartitions("order", "sort_key", "doc_id")
    proposed = settled(ranged.mapInArrow(_neighbours(least_percent), "a long, b long, alike int").groupBy("a", "b").agg(F.max("alike").alias("alike")))
    candidates = proposed.where("a != b")
    known = _full_sets(documents, proposed, width)

    # First each document's best candidate, which joins most groups; then only what still connects different groups.
    ends = candidates.select("a", "b", "alike", F.explode(F.array("a", "b")).alias("end"))
    best = settled(ends.groupBy("end").agg(F.max(F.struct("alike", "a", "b")).alias("best")).select("best.a", "best.b").distinct())
    groups = connected_components(_confirmed(known, best, least_percent))
    open_links = settled(_contracted(candidates.join(best, ["a", "b"], "left_anti"), groups).select("a", "b"))
    groups = _merged(groups, _confirmed(known, open_links, least_percent))
    crowded = proposed.where("a = b").select(F.col("a").alias("node")).join(groups, "node", "left")
    crowded = crowded.select(F.col("node").alias("doc_id"), F.coalesce("component", "node").alias("group"))
    rest = settled(_crowded_candidates(documents, crowded, width, least_percent))
    final = _merged(groups, _confirmed(known, rest, least_percent)).select(F.col("node").alias("item"), F.col("component").alias("root"))
    named = items.join(final, "item", "left").select("key", "sum", "n_shingles", F.coalesce("root", "item").alias("root"))
    found = sketches.drop("signature").join(named, ["key", "sum", "n_shingles"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a source folder, on four-word shingles."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), width=4)
