"""SentencePiece encoding and decoding for vocabularies made by merging pairs.

A text is a row of symbols, first its characters. The agenda holds every adjacent pair that is a
piece of the vocabulary; the pair with the best score is joined first, the leftmost among equals,
and the joined symbol's pairs with its neighbours enter the agenda. When it is empty, characters
outside the vocabulary become one id per UTF-8 byte.

No piece continues past the end of a word into the next blank, so words never influence each
other: each distinct word of a batch is merged once. Short words are merged side by side, one
pair of each per step; longer ones, such as a file without blanks, keep their agenda in a heap.
Every distinct word is also encoded by the sentencepiece library, and a difference is an error,
so a vocabulary that follows other rules cannot give wrong ids unnoticed.

Defined cases: a null or empty text has no ids; rows that repeat or share a ``doc_id`` are each
encoded; an empty table gives an empty result; columns other than those named are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.words import pieces

BLANK = "▁"
#: Words of more symbols are merged one by one, with a heap.
SIDE_BY_SIDE = 40
#: Text encoded at once; bounds a worker's memory.
BATCH_BYTES = 4 << 20
#: Distinct words whose ids a worker keeps at least, most recently used ones first.
REMEMBERED_WORDS = 250_000
NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Ids of texts under one merge vocabulary.

    Symbols are piece ids; a character that is no piece is its code point below zero.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.library = library = SentencePieceProcessor(model_file=model_file)
        size = library.get_piece_size()
        usable = [i for i in range(size) if not (
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        piece = {library.id_to_piece(i): i for i in usable}
        self.first_byte = library.piece_to_id("<0x00>")
        if not library.is_byte(self.first_byte):
            raise ValueError("the vocabulary must spell unknown characters as bytes")
        if any(BLANK in p.lstrip(BLANK) for p in piece):
            raise ValueError("a piece of the vocabulary spans two words")
        self.symbol = -1 - np.arange(0x110000, dtype=np.int64)
        for text, i in piece.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        self.symbol[ord(" ")] = self.symbol[ord(BLANK)]
        # Equal scores rank equal, so that the leftmost pair wins.
        scores = np.array([library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        def as_symbol(part: str) -> int | None:
            return piece.get(part, -1 - ord(part) if len(part) == 1 else None)

        joined = {(left, right): i for text, i in piece.items() for cut in range(1, len(text))
                  if (left := as_symbol(text[:cut])) is not None
                  and (right := as_symbol(text[cut:])) is not None}
        self.joined = joined
        keys = self._key(*np.array(list(joined), np.int64).reshape(-1, 2).T)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.results = np.append(np.array(list(joined.values()), np.int32)[order], 0)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) + right

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair makes and its rank, ``NEVER`` where it makes none."""
        keys = self._key(left, right)
        at = np.searchsorted(self.keys, keys)
        return self.results[at], np.where(self.keys[at] == keys, self.rank[self.results[at]],
                                          NEVER)

    def _merged_word(self, symbols: list[int]) -> list[int]:
        """One word's symbols after all merges, with the agenda as a heap."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else end
            if right < end:
                pair = symbols[left], symbols[right]
                if (made := self.joined.get(pair)) is not None:
                    agenda.append((int(self.rank[made]), left, right, pair, made))

        for i in range(end - 1):
            offer(i)
        heapify(agenda)
        while agenda:
            _, left, right, pair, made = heappop(agenda)
            if after[left] != right or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = made, None
            after[left] = after[right]
            if after[right] < end:
                before[after[right]] = left
            waiting = len(agenda)
            offer(before[left])
            offer(left)
            new = agenda[waiting:]
            del agenda[waiting:]
            for entry in new:
                heappush(agenda, entry)
        return [s for s in symbols if s is not None]

    def _merged(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' symbols after all merges, and how many each word has left."""
        starts, left = np.cumsum(sizes) - sizes, sizes.copy()
        done = []
        for word in np.flatnonzero(sizes > SIDE_BY_SIDE):
            merged = self._merged_word(symbols[starts[word]:starts[word] + sizes[word]].tolist())
            done.append((np.array([word]), np.array([merged], np.int64)))
        # From wide to narrow: a step shortens every unfinished word by one symbol.
        rows = np.zeros(0, np.int64)
        word = np.zeros((0, SIDE_BY_SIDE), np.int64)
        made = rank = np.zeros((0, SIDE_BY_SIDE - 1), np.int32)
        for width in range(SIDE_BY_SIDE, 0, -1):
            new = np.flatnonzero(sizes == width)
            fresh = symbols[starts[new][:, None] + np.arange(width)]
            fresh_made, fresh_rank = self._pairs(fresh[:, :-1], fresh[:, 1:])
            rows, word = np.concatenate([rows, new]), np.concatenate([word, fresh])
            made = np.concatenate([made, fresh_made])
            rank = np.concatenate([rank, fresh_rank])
            if width == 1:
                done.append((rows, word))
                break
            best = rank.argmin(1)
            going = rank[np.arange(len(rows)), best] < NEVER
            done.append((rows[~going], word[~going]))
            rows, word, best = rows[going], word[going], best[going]
            made, rank, row = made[going], rank[going], np.arange(len(rows))
            word[row, best] = made[row, best]
            keep = np.ones(word.shape, bool)
            keep[row, best + 1] = False
            word = word[keep].reshape(len(row), width - 1)
            keep = np.arange(width - 1) != best[:, None]
            made = made[keep].reshape(len(row), width - 2)
            rank = rank[keep].reshape(len(row), width - 2)
            for shift in (-1, 0):
                at = best + shift
                inside = np.flatnonzero((at >= 0) & (at < width - 2))
                at = at[inside]
                made[inside, at], rank[inside, at] = self._pairs(word[inside, at],
                                                                 word[inside, at + 1])
        for rows, word in done:
            left[rows] = word.shape[1]
        place, out = np.cumsum(left) - left, np.zeros(left.sum(), np.int64)
        for rows, word in done:
            out[place[rows][:, None] + np.arange(word.shape[1])] = word
        return out, left

    def _remembered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has; only new ones are merged."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known.update((w, older[w]) for w in words if w not in known and w in older)
        if new := [w for w in words if w not in known]:
            ids, sizes = self._encoded_words(new)
            self._check(new, ids, sizes)
            data, ends = ids.tobytes(), (np.cumsum(sizes) * 4).tolist()
            known.update((w, data[a:b]) for w, a, b in zip(new, [0, *ends], ends, strict=False))
        found = [known[w] for w in words]
        return (np.frombuffer(b"".join(found), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)) // 4)

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has."""
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        symbols, left = self._merged(symbols, np.fromiter(map(len, words), np.int64, len(words)))
        code = -1 - symbols
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(symbols, size)
        spelled = code[code >= 0].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.first_byte + np.frombuffer(spelled, np.uint8).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(left)])]
        return ids.astype(np.int32), np.diff(ends)

    def _check(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Compare with the library, which puts a blank of its own before what it is given."""
        texts = [w[1:] for w in words]
        expected = self.library.encode(texts, num_threads=1)
        if " " in words:
            expected[words.index(" ")] = [int(self.symbol[32])]
        same = np.array_equal(np.fromiter(map(len, expected), np.int64, len(expected)), sizes)
        flat = np.fromiter(chain.from_iterable(expected), np.int32)
        if not same or not np.array_equal(flat, ids):
            raise ValueError("the sentencepiece library encodes some words differently; "
                             "this vocabulary follows rules that are not supported")

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), BLANK, " ")
        blank = pc.if_else(pc.equal(column, ""), "", " ").cast(pa.large_string())
        column = pc.binary_join_element_wise(blank, column, pa.scalar("", pa.large_string()))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(column) + 1]
        is_blank = np.frombuffer(data, np.uint8)[:offsets[-1]] == 32 if data else np.zeros(0, bool)
        begins = is_blank.copy()
        begins[1:] &= ~is_blank[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        found = pa.Array.from_buffers(
            pa.large_string(), len(starts),
            [None, pa.py_buffer(np.append(starts, offsets[-1])), data]).dictionary_encode()
        ids, sizes = self._remembered(found.dictionary.to_pylist())
        index = found.indices.to_numpy()
        first, lengths = (np.cumsum(sizes) - sizes)[index], sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)]
        ends = ends[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the piece ids of each whole text; ``model_file`` is on every machine."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), encoder.encode(batch.column("text"))],
                names=["doc_id", "ids"])

    ids = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_id = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(encoded, f"doc_id {doc_id}, ids array<int>")


def _id_lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each row as numbers, made for all rows at once; a null row has none."""
    ids = column.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy()).tolist()
    return (ids[start:end] for start, end in zip([0, *ends], ends, strict=False))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` rows (``doc_id``, ``ids``) with the ``text`` that the library reads from them."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model_file).library
        for batch in batches:
            ids = batch.column("ids")
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
            ends, start = np.cumsum(sizes), 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_BYTES // 4, "right")))
                rows = batch.slice(start, stop - start)
                texts = [library.decode(i) if i else "" for i in _id_lists(rows.column("ids"))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "text"])
                start = stop

    encoded = encoded.select("doc_id", "ids")
    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decoded, f"doc_id {doc_id}, ids array<int>, text string")
