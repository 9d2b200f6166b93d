"""SentencePiece ids of whole texts, and texts from ids.

A merging tokenizer gives every prefix of a text exactly one last token: of the
tokens that end there, the one whose neighbour to the left, the last token of the
shorter prefix, would not have merged with it. An automaton finds the tokens that
end at each place, a test of two neighbours picks the right one, and the ids are
read from the table backwards. The work grows with the length of the text alone.

No token crosses from a letter to a following space, so texts are cut into words
with their spaces before them, and a worker remembers the ids of short ones.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm.common import read_table

SPACE = "▁"
#: Words and neighbours an encoder remembers before it starts afresh; longer words are not remembered.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with the same model.

    For byte-fallback BPE models without text normalisation whose only pieces of
    equal score, and only ones with a space after their first character, are runs
    of spaces.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        if library.encode(f"a{SPACE} Åﬁ") != library.encode(f"a  Åﬁ") or not any(map(library.is_byte, range(size))):
            raise ValueError("the model normalises texts or has no byte pieces")
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        pieces = {library.id_to_piece(i): i for i in range(size) if not special(i)}
        self.bytes = np.array([library.piece_to_id(f"<0x{i:02X}>") for i in range(256)], np.int32)
        self.characters = {p for p in pieces if len(p) == 1}
        self.space = pieces[SPACE]
        runs = {len(p): i for p, i in pieces.items() if len(p) > 1 and not p.strip(SPACE)}
        self.merges = {p: -library.get_score(i) for p, i in pieces.items() if len(p) > 1 and p.strip(SPACE)}
        if len(set(self.merges.values())) < len(self.merges) or any(SPACE in p[1:] for p in self.merges):
            raise ValueError("the model has pieces that this encoder cannot place")
        self.longest_run = max(runs, default=1)
        self.runs = [self._run(n, {1: self.space, **runs}) for n in range(self.longest_run + 1)]

        self.pieces = [""] * size
        self.tokens = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(pieces, key=lambda p: self.merges.get(p, 0)):
            if len(piece) == 1 or piece in self.merges and self._halve(piece):
                self.tokens.add_word(piece, (pieces[piece], len(piece)))
                self.pieces[pieces[piece]] = piece
        self.tokens.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.words = re.compile(" *[^ \n]+| +|\n" if "\n" not in "".join(pieces) else " *[^ ]+| +")

    @staticmethod
    def _run(n: int, runs: dict[int, int]) -> list[int]:
        """Ids of ``n`` spaces, whose pieces share one score: the leftmost pair that can merge does."""
        parts = [1] * n
        while (at := next((i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in runs), None)) is not None:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [runs[p] for p in parts]

    def _halve(self, piece: str) -> bool:
        """Note the two tokens whose merge makes the piece; False if merging never leads to it."""
        for i in range(1, len(piece)):
            one, other = piece[:i], piece[i:]
            if all(len(p) == 1 and p in self.characters or p in self.halves for p in (one, other)) and self._stay_apart(one, other, self.merges[piece]):
                self.halves[piece] = one, other
                return True
        return False

    def _stay_apart(self, one: str, other: str, until: float = float("inf")) -> bool:
        """Whether two neighbouring tokens come about without a merge across their border before ``until``.

        The tokens at the border at any time are a right end of ``one`` and a left
        end of ``other``, each until its own next merge. Of equal merges the left
        one comes first.
        """
        left_ends, end = [], until
        while other:
            left_ends.append((other, end))
            end, other = self.merges.get(other), self.halves.get(other, ("",))[0]
        end = until
        while one:
            for left_end, its_end in left_ends:
                across = self.merges.get(one + left_end)
                if across is not None and across < end and across <= its_end:
                    return False
            end, one = self.merges.get(one), self.halves.get(one, ("", ""))[1]
        return True

    def _merged(self, text: str) -> list[int]:
        """Ids of a text of known characters, by the table of last tokens."""
        last = [0] * (len(text) + 1)  # by the place of a token's last character; the empty prefix is at -1
        apart, pieces = self.apart, self.pieces
        for end, (token, size) in self.tokens.iter(text):
            if last[end]:
                continue  # the last token is unique
            pair = last[end - size], token
            fits = apart.get(pair)
            if fits is None:
                fits = apart[pair] = self._stay_apart(pieces[pair[0]], pieces[token])
            if fits:
                last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(pieces[last[end]])
        ids.reverse()
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word and the spaces before it, as 32-bit integers."""
        text = word.lstrip(" ")
        spaces, ids = len(word) - len(text), []
        if text and spaces:
            text, spaces = SPACE + text, spaces - 1
        if self.characters.issuperset(text):
            ids = self._merged(text)
        else:
            for known, part in groupby(text, self.characters.__contains__):
                part = "".join(part)
                ids += self._merged(part) if known else self.bytes[np.frombuffer(part.encode(), np.uint8)].tolist()
        if spaces and ids and ids[0] == self.space:  # not part of the word after all
            spaces, ids = spaces + 1, ids[1:]
        if spaces:
            full, rest = divmod(spaces, self.longest_run)
            ids = self.runs[-1] * full + self.runs[rest] + ids
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        if not text:
            return b""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        words = self.words.findall(" " + text.replace(SPACE, " "))
        known = self.known
        new = {word: self._word(word) for word in set(words).difference(known)}
        known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            return b"".join([known[w] if w in known else new[w] for w in words])


def _model(spark: SparkSession, model_file: str):
    """The model for all workers. What a worker builds from it is kept beside it for the worker's later tasks."""
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast({"model": f.read()})  # one vocabulary file


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text, in rows as they come.

    The ids are those of the sentencepiece library without begin and end ids. A
    null or empty text has none. Rows that repeat a doc_id and rows without one are
    kept; other columns are ignored, and an empty table gives an empty table.
    """
    model = _model(documents.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = model.value
        if "encoder" not in held:
            held["encoder"] = PieceEncoder(held["model"])
        encode = held["encoder"].encode
        for batch in batches:
            found = [encode(text.as_py() or "") for text in batch.column(1)]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and the text that the sentencepiece library decodes from them; null ids give an empty text."""
    model = _model(encoded.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = model.value
        if "decoder" not in held:
            held["decoder"] = sentencepiece.SentencePieceProcessor(model_proto=held["model"])
        for batch in batches:
            texts = [held["decoder"].decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids.values) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_digests(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents of a source folder, decode them again, and give the digests of ids and texts.

    The model defaults to ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, source_dir, "documents"), model_file), model_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
