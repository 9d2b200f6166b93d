"""Language identification by compression.

A text is compressed once per language, with that language's sample text as a
raw-content dictionary; the language whose dictionary saves most is chosen.
How far the runner-up is behind tells how sure the choice is, and texts with a
narrow margin can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm.common import read_table

UNKNOWN = "und"
#: Bounds of the training sample: excerpts for each language, and characters of each excerpt.
EXCERPTS, EXCERPT_CHARS = 1024, 300
#: Share of the runner-up's size by which the chosen language must be smaller to be accepted.
MIN_MARGIN = 0.002
LEVEL = 3
#: Bytes compressed at once. A dictionary helps at the start of what is compressed, so long texts are cut.
PIECE = 1 << 14
#: ASCII digits and signs tell nothing about the language.
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def language_samples(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> dict[str, str]:
    """Sample text of each language, from rows of doc_id, text and lang.

    At most ``excerpts`` documents a language, the lowest by hash in as many hash
    buckets, and the first ``chars`` characters of each. That bounds what the
    driver gets; classification reads whole texts. Rows with a null are ignored.
    Languages come by falling number of documents.
    """
    hashed = labelled.select("lang", "text", F.xxhash64("doc_id", "lang").alias("_hash")).dropna()
    chosen = hashed.groupBy("lang", F.pmod("_hash", F.lit(excerpts)).alias("_bucket")).agg(F.min("_hash").alias("_hash")).select("lang", "_hash")
    rows = hashed.join(F.broadcast(chosen), ["lang", "_hash"]).select("lang", F.substring("text", 1, chars).alias("text"), "_hash")
    common = labelled.groupBy("lang").count().dropna().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {r["lang"]: [] for r in common}
    for r in sorted(rows.collect(), key=lambda r: (r["lang"], r["_hash"], r["text"])):
        samples.setdefault(r["lang"], []).append(r["text"])
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def _letters(text: str) -> bytes:
    """The text in lower case without digits and signs."""
    return text.lower().encode().translate(None, _SIGNS)


def _classify(samples: dict[str, str]):
    """A function from a text to (language, margin)."""
    compressors = []
    letters = {lang: _letters(sample) for lang, sample in samples.items()}
    # Left to itself, the library would work harder for a language with a larger sample.
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=PIECE, dict_size=max(map(len, letters.values()), default=0), write_content_size=False)
    for lang, sample in letters.items():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        compressors.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)))

    def classify(text: str | None) -> tuple[str, float]:
        if not compressors or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = _letters(text)
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = sorted(((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors), key=lambda x: x[0])
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    return classify


def identify_languages(documents: DataFrame, samples: dict[str, str], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The documents with lang_pred, score (0 to 1) and accepted.

    ``und`` marks texts that are null or have no letter. ``score`` is the margin
    to the runner-up: 1 - smallest size / second smallest; equal sizes give 0 and
    the language that ``samples`` has first. ``accepted`` is false below ``min_margin``
    and for ``und``. Only the text decides. All columns and rows are kept;
    columns named like the new ones are replaced.
    """
    rest = documents.drop("lang_pred", "score", "accepted")
    kept = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classify(samples)
        for batch in batches:
            found = [classify(text) for text in batch.column(kept.index("text")).to_pylist()]
            new = [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[0] != UNKNOWN and f[1] >= min_margin for f in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*kept, "lang_pred", "score", "accepted"])

    schema = rest.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    for field in schema:
        field.nullable = True
    return rest.mapInArrow(run, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents of a source folder.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of training.
    """
    documents = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language_samples(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), samples)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
