"""Token ids of a corpus in bit-packed files.

Every id takes as many bits as the vocabulary needs. A file row is one block:
whole documents in ascending doc_id order, their ids as one packed run of bytes,
and the offsets that give access to any document or position without reading the
rest. Files are written by Spark, so they can lie in any store it reaches, and a
repeated task never leaves a half-written or double block.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table
from cablecube.sources.store import fresh_folder

END_ID = 1
#: Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 16
#: Words whose ids an encoder remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
_MARKS = string.punctuation.encode()
_BLOCKS = "part int, block int, first long, bits int, doc_ids array<long>, offsets array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, lowest bit first, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end`` of a packed run."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", end - start, start * bits // 8).astype(np.uint32)
    skip = start * bits % 8
    raw = np.frombuffer(packed, np.uint8, (end * bits + 7) // 8 - start * bits // 8, start * bits // 8)
    planes = np.unpackbits(raw, bitorder="little")[skip : skip + (end - start) * bits].reshape(-1, bits)
    return planes.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class WordIds(dict):
    """Ids of words as bytes of 32-bit integers, encoded when a word is first asked for.

    For tokenizers that drop white space and never merge across it, so that the ids
    of a text are those of its words. Case is folded first if the tokenizer does so
    itself, except in texts that may name special tokens.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.folds = self._encoded("A") == self._encoded("a")
        self.parts_marks = self._encoded("a1,.") == self._encoded("a1") + self._encoded(",.")

        # Letters a to z need neither normalising nor splitting: the model alone is four times as fast.
        self.model = self.tokenizer.model
        self.plain = all(self._merged(word) == self._encoded(word) for word in ("a", "word", "tokenizers", string.ascii_lowercase))

    def _merged(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if self.plain and word.isalpha() and word.islower():
            ids = self[word] = self._merged(word.decode())
            return ids
        stem = word.rstrip(_MARKS)
        # Marks after a letter or digit are encoded apart from it. The dotted capital I
        # is in lower case a letter and a combining dot, which joins the marks instead.
        end = stem.decode()[-1:].lower()[-1:]
        if self.parts_marks and len(stem) < len(word) and end.isalnum() and b"<|" not in word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._encoded(word.decode())
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        raw = text.encode()
        return b"".join(map(self.__getitem__, (raw.lower() if self.folds and b"<|" not in raw else raw).split()))


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text and write the packed blocks to a new ``folder``.

    Documents follow each other in ascending doc_id order, null first; rows that
    repeat a doc_id are all written, in no fixed order among themselves. A null
    text counts as empty and has the end id alone.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        # One vocabulary file. A worker keeps the words it has met beside it, for its later tasks.
        model = spark.sparkContext.broadcast({"tokenizer": f.read()})
    vocabulary = max(tokenizers.Tokenizer.from_str(model.value["tokenizer"]).get_vocab_size(), end_id + 1)
    bits, end = (vocabulary - 1).bit_length(), array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "words" not in model.value:
            model.value["words"] = WordIds(model.value["tokenizer"])
        encode, part = model.value["words"].encode, TaskContext.get().partitionId()
        block, first = 0, 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        offsets = [0]

        def close() -> pa.RecordBatch:
            row = [part, block, first, bits, doc_ids, offsets, pack(np.concatenate(held), bits)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=re.findall(r"(\w+) [\w<>]+", _BLOCKS))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py()) + end, np.uint32)
                doc_ids.append(doc_id)
                held.append(ids)
                offsets.append(offsets[-1] + len(ids))
                if offsets[-1] >= block_ids:
                    yield close()
                    block, first = block + 1, first + offsets[-1]
                    doc_ids, held, offsets = [], [], [0]
        if doc_ids:
            yield close()

    ordered = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum is that of
    the unpacked ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                offsets = np.array(r["offsets"])
                ids = unpack(r["packed"], r["bits"], 0, int(offsets[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["part"]] * len(sums), pa.int32()),
                        pa.array(r["doc_ids"], pa.int64()),
                        pa.array(r["first"] + offsets[:-1], pa.int64()),
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "doc_id", "in_part", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    documents = blocks.mapInArrow(run, "part int, doc_id long, in_part long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part written, found without reading the packed ids.
    parts = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("offsets", -1)).alias("ids"))
    starts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return documents.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32")


def token_index(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents of a source folder as token files and list them from there.

    The tokenizer defaults to ``word_bpe_49k.json`` of the folder in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), tokenizer_file, folder)
    return read_token_index(spark, folder)
