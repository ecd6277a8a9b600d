"""Token-id files: documents encoded once, packed word-aligned, in ascending ``doc_id`` order.

Ids are packed with Simple-8b: the top four bits of every 64-bit word are a selector that says
how many ids share the other 60 bits. An id of more than 60 bits is an escape: its word points
into a list of raw values. Packing restarts every ``BLOCK_IDS`` ids and the word offset of each
block is kept, so blocks are packed side by side and any block can be decoded alone.

A dataset is a Parquet table whose rows are records of whole documents. ``part`` and ``record``
order the records; ``first`` counts the ids before a record within its part, so positions in the
whole corpus follow from one total per part and no task needs to see all documents.

Defined cases: a null text is empty and encodes to the end id alone; rows without ``doc_id``
come first; rows that share a ``doc_id`` are kept, ordered by text; an empty table gives an empty
dataset.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.words import NOT_SPACE, pieces, texts_of, word_values, words_of

BLOCK_IDS = 1024
#: Text per record, about; bounds a worker's memory.
RECORD_BYTES = 1 << 20
#: Selector: ids per word and bits per id. Selector 0 is an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
#: Distinct words whose ids a worker remembers at least, most recently used ones first.
REMEMBERED_WORDS = 160_000
#: Texts or words handed to the tokenizer at once; its result objects are large.
ENCODED_AT_ONCE = 4_096
#: Marks that a tokenizer with ``words_apart`` must keep separate from letters before them.
MARKS = ".,;:!?|*$%&#"

RECORDS = ("part int, record int, first long, doc_ids array<long>, n_tokens array<long>, "
           "words binary, blocks binary, escapes binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words, the word offset of every block, and escaped values of unsigned ids."""
    ids = ids.astype(np.uint64)
    n, wide = len(ids), ids >> np.uint64(60) > 0
    # Best selector at every position: the first whose ids all fit and stay inside the block.
    left = BLOCK_IDS - np.arange(n) % BLOCK_IDS
    left = np.minimum(left, n - np.arange(n))
    best = np.full(n, len(COUNTS) - 1, np.int8)
    # Most ids are short, so they are compared as 32-bit numbers; longer ones only fit alone.
    short = np.minimum(ids, np.uint64(0xFFFFFFFF)).astype(np.uint32)
    for selector in range(len(COUNTS) - 2, 0, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        fitting = short < np.uint32(1 << width)
        starts = np.flatnonzero(fitting[:max(n - count + 1, 0)] & fitting[count - 1:])
        starts = starts[left[starts] >= count]
        for i in range(1, count - 1):
            starts = starts[fitting[starts + i]]
        best[starts] = selector
    best[wide] = 0
    # Walk all blocks at once: each step emits one word of every unfinished block.
    at = np.arange(0, n, BLOCK_IDS)
    end = np.minimum(at + BLOCK_IDS, n)
    starts = []
    while len(at):
        starts.append(at)
        at = at + COUNTS[best[at]]
        going = at < end
        at, end = at[going], end[going]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selectors = best[start].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors > 0]):
        rows = np.flatnonzero(selectors == selector)
        for i in range(COUNTS[selector]):
            words[rows] |= ids[start[rows] + i] << np.uint64(i * WIDTHS[selector])
    escaped = np.flatnonzero(selectors == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(start, np.arange(0, n, BLOCK_IDS)), ids[start[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of any run of whole words, in order."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        begin, width = ends[rows] - counts[rows], int(WIDTHS[selector])
        for i in range(COUNTS[selector]):
            out[begin + i] = (words[rows] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    escaped = np.flatnonzero(selectors == 0)
    out[ends[escaped] - 1] = escapes[words[escaped].astype(np.int64)]
    return out


class _LetterForms(dict):
    """What a tokenizer's normaliser and byte mapping make of a letter, looked up once each."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[code]


class Encoder:
    """Encodes batches of texts with a tokenizer file.

    With ``words_apart`` the tokenizer must drop white space, treat letters one by one before
    it merges them, and keep each run of letters, and of ``MARKS`` after it, as one unit. Then each distinct blank-separated
    word is encoded once, and words of letters go straight to the tokenizer's merge model.
    """

    def __init__(self, tokenizer_file: str, words_apart: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words_apart = words_apart
        self.letters = _LetterForms(self.tokenizer) if words_apart else None
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for start in range(0, len(texts), ENCODED_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[start:start + ENCODED_AT_ONCE],
                                                          add_special_tokens=False)]

    def _encoded_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        merge, out, rest, split = self.tokenizer.model.tokenize, {}, [], []
        for word in words:
            text = word.decode()
            if not text.isalpha():
                letters = text.rstrip(MARKS)
                # A letter that normalises to a letter and a mark shares the mark's unit.
                if letters.isalpha() and (letters.isascii() or is_normalized("NFC", letters)
                                          and letters.lower().isalpha()):
                    split.append((word, letters.encode(), word[len(letters.encode()):]))
                else:
                    rest.append(word)
            elif text.isascii():
                out[word] = array("I", [t.id for t in merge(text.lower())]).tobytes()
            elif is_normalized("NFC", text) and text.lower().isalpha():
                out[word] = array("I", [t.id for t in
                                        merge(text.translate(self.letters))]).tobytes()
            else:
                rest.append(word)
        out.update(zip(rest, self._encoded([w.decode() for w in rest]), strict=True))
        if split:
            parts = {p for _, letters, marks in split for p in (letters, marks)}
            known = {p: self.known.get(p) or self.older.get(p) or out.get(p) for p in parts}
            known.update(self._encoded_words([p for p in parts if known[p] is None]))
            out.update(known)
            out.update((word, known[letters] + known[marks]) for word, letters, marks in split)
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        if not self.words_apart:
            parts = self._encoded([t or "" for t in column.to_pylist()])
            return (np.frombuffer(b"".join(parts), np.uint32),
                    np.array([len(p) // 4 for p in parts], np.int64))
        texts = texts_of(column)
        words = words_of(texts, NOT_SPACE)
        found = word_values(texts, words, lower=False).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older, new = self.known, self.older, []
        for word in distinct:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        known.update(self._encoded_words(new))
        parts = [known[w] for w in distinct]
        ids = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        index = found.indices.to_numpy()
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1],
                                                lengths)
        return ids[place], np.diff(ends[words.first])


_ENCODERS: dict[tuple[str, bool], Encoder] = {}


def _encoder(tokenizer_file: str, words_apart: bool) -> Encoder:
    key = (tokenizer_file, words_apart)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(*key)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      words_apart: bool = False) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them by ascending ``doc_id``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, words_apart)
        part, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(pieces(batches, max_bytes=RECORD_BYTES)):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            words, blocks, escapes = pack(ids)
            row = {"part": part, "record": number, "first": first,
                   "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": counts + 1,
                   "words": words.astype("<u8").tobytes(),
                   "blocks": blocks.astype("<u4").tobytes(),
                   "escapes": escapes.astype("<u8").tobytes()}
            first += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=_RECORD_TYPE)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(records, RECORDS).write.option("compression", "zstd").parquet(path))


_RECORD_TYPE = pa.schema([
    ("part", pa.int32()), ("record", pa.int32()), ("first", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("words", pa.binary()), ("blocks", pa.binary()), ("escapes", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset with its position, length and a checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                record = batch.slice(row, 1).to_pylist()[0]
                ids = unpack(np.frombuffer(record["words"], "<u8"),
                             np.frombuffer(record["escapes"], "<u8")).astype("<u4")
                counts = np.array(record["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in
                        zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), record["part"], np.int32)),
                     pa.array(record["doc_ids"], pa.int64()),
                     pa.array(record["first"] + ends - counts), pa.array(counts),
                     pa.array(sums, pa.int64())],
                    names=["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    records = spark.read.schema(RECORDS).parquet(path)
    totals = records.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                           .alias("before"))
    found = records.mapInArrow(documents, "part int, doc_id long, within long, n_tokens long, "
                                          "ids_crc32 long")
    return (found.join(before, "part")
            .selectExpr("doc_id", "before + within AS start", "n_tokens", "ids_crc32"))
