"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is compressed once with each
dictionary, and the language whose dictionary leaves the fewest bytes wins: shared words and
letter sequences become references. Long texts are compressed in pieces, so that the dictionary
counts as much at the end of a text as at its start.

The dictionaries come from a bounded sample: per language at most ``sample_documents`` documents
chosen by hash, of each a piece from a place in its text that the hash picks too, and at most
``DICTIONARY_BYTES`` in all. Every whole text is classified.

Defined cases: a null text or one without letters is ``und`` with score 0; of equally small
languages the alphabetically first wins, with score 0; rows without a language teach nothing;
without any language to learn everything is ``und``; repeated rows are each classified, and count
once as a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.storage import row_and
from questlog.llm.words import pieces

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 256_000
LEVEL = 3
PIECE_BYTES = 1024
#: A text is rejected when the second-best language needs less than this share more bytes.
MIN_MARGIN = 0.002
#: Texts of fewer letters and blanks compress alike in any language; they are not rejected for it.
TELLING_BYTES = 64

#: ASCII letters and all bytes of longer characters stay; anything else becomes a blank.
_LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def normalised(text: str | None) -> bytes:
    """Lower-case words, one blank apart, without ASCII digits and punctuation."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def has_letter(text: bytes) -> bool:
    return any(97 <= c <= 122 for c in text[:64]) or any(c.isalpha() for c in text.decode())


class CompressionClassifier:
    def __init__(self, samples: dict[str, bytes]):
        self.compressors = {}
        for language, sample in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(
                sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[language] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, by which share the next one is worse (0 to 1), and whether to accept."""
        data = normalised(text)
        if not self.compressors or not has_letter(data):
            return UNKNOWN, 0.0, False
        cuts = range(0, len(data), PIECE_BYTES)
        sizes = sorted((sum(len(c.compress(data[i:i + PIECE_BYTES])) for i in cuts), language)
                       for language, c in self.compressors.items())
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin >= MIN_MARGIN or len(data) < TELLING_BYTES


def sample_languages(docs: DataFrame, learn: Column | None = None,
                     sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """Dictionary text of every language in ``lang``, from rows for which ``learn`` holds."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    if learn is not None:
        known = known.where(learn)
    # The ids alone decide; then only the chosen documents give a piece from anywhere in their text.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").distinct()
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_documents))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("doc_id", "lang"), room) + 1).cast("int"),
                        F.lit(SAMPLE_CHARS))
    rows = (known.select("lang", "doc_id", piece.alias("sample"))
            .join(F.broadcast(chosen.withColumnsRenamed({"lang": "of", "doc_id": "id"})),
                  F.expr("lang = of AND doc_id <=> id"))
            .groupBy("lang", "n").agg(F.min("sample").alias("sample")).collect())
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        samples.setdefault(row["lang"], []).append(normalised(row["sample"]))
    return {lang: b"\n".join(texts)[:DICTIONARY_BYTES] for lang, texts in samples.items()
            if any(texts)}


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` rows as ``row`` with ``lang_pred``, ``score`` and whether it was ``accepted``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(samples)
        for batch in pieces(batches):
            found = [classifier.classify(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.bool_())],
                names=["row", "lang_pred", "score", "accepted"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, row_and(docs, "lang_pred string, score double, accepted boolean"))


def keep_identified(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` without the rows whose language could not be told."""
    return identify_languages(docs, samples).where("accepted").select("row.*")
