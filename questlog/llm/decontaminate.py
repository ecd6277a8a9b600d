"""Benchmark decontamination: find and cut passages of test items out of training documents.

All test items go into one generalised suffix automaton over word ids. Documents are streamed
through it word by word; the automaton always knows the longest run of words ending here that
also occurs in some item, so one pass finds every shared window whatever item it comes from.

Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters. A window is
``window_words`` consecutive words of an item; an item of fewer words is one window as a whole.

Defined cases: a null text has no words and no hits; items without words match nothing; a null
``item_id`` still marks words but is not listed; repeated items count once; repeated documents
are judged row by row; an empty item table leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import row_and
from questlog.llm.words import ALPHANUMERIC, pieces, texts_of, word_values, words_of

WINDOW_WORDS = 10
#: Items are matched in blocks of about so many characters, so that one automaton stays small
#: enough for every task however large the test sets grow; documents pass once per block.
BLOCK_CHARS = 8_000_000

_FOUND = "spans array<struct<first:int,last:int>>, items array<string>, n_words int"


class WindowAutomaton:
    """Generalised suffix automaton of word-id sequences that reports item windows."""

    def __init__(self, window: int):
        self.window, self.shortest = window, window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole: dict[int, dict[int, set]] = {}
        self.owners: dict[int, set] = {}
        self._seen: dict[tuple[int, int], tuple[int, frozenset]] = {}

    def add(self, ids: list[int]) -> None:
        if not ids:
            return
        last = 0
        for word in ids:
            last = self._extend(last, word)
        if len(ids) < self.window:
            self.shortest = min(self.shortest, len(ids))

    def own(self, ids: list[int], item: str | None) -> None:
        """Note which item the windows belong to; call after every item was added."""
        window = min(self.window, len(ids))
        state = length = 0
        for word in ids:
            state, length = self.step(state, length, word)
            if length >= window > 0:
                holder = self._holder(state, window)
                self.whole.setdefault(holder, {}).setdefault(window, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else \
                self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else \
                self._split(last, word, known)
        return state

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        clone = self._new(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = clone
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Longest suffix of what was read so far, plus ``word``, that occurs in an item."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        follow = self.next[state].get(word)
        return (0, 0) if follow is None else (follow, length + 1)

    def _holder(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def windows(self, state: int, length: int) -> tuple[int, frozenset]:
        """Longest window that ends here (0: none) and the items of all that do."""
        key = (state, min(length, self.window))
        if key not in self._seen:
            longest, items, at = 0, set(), state
            while at > 0:
                for size, owners in self.whole.get(at, {}).items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= owners
                at = self.link[at]
            self._seen[key] = longest, frozenset(items)
        return self._seen[key]


def _scanner(block: list[tuple[str | None, str | None]], window: int):
    """Function over record batches that adds the matches of one block of items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = texts_of(pa.array([text for _, text in block], pa.string()))
        words = words_of(texts, ALPHANUMERIC)
        encoded = word_values(texts, words).dictionary_encode()
        vocabulary = encoded.dictionary
        ids = encoded.indices.to_pylist()
        automaton = WindowAutomaton(window)
        spans = [(item, ids[a:b]) for (item, _), a, b
                 in zip(block, words.first[:-1], words.first[1:], strict=True)]
        for _, sequence in spans:
            automaton.add(sequence)
        for item, sequence in spans:
            automaton.own(sequence, item)
        for batch in pieces(batches):
            yield _match(batch, vocabulary, automaton)

    return scan


def _match(batch: pa.RecordBatch, vocabulary: pa.Array, automaton: WindowAutomaton
           ) -> pa.RecordBatch:
    texts = texts_of(batch.column("text"))
    words = words_of(texts, ALPHANUMERIC)
    found = pc.index_in(word_values(texts, words), value_set=vocabulary)
    ids = found.fill_null(-1).to_numpy(zero_copy_only=False)
    spans = batch.column("spans").to_pylist()
    items = batch.column("items").to_pylist()
    # Only stretches of known words that are long enough for some window need the automaton.
    known = ids >= 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    cuts = words.first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(ids))]
    begins[cuts] |= known[cuts]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(np.append(~known[1:] | begins[1:], True)[:len(known)] & known) + 1
    long = stops - starts >= automaton.shortest
    rows = np.searchsorted(words.first, starts[long], "right") - 1
    for row, start, stop in zip(rows.tolist(), starts[long].tolist(), stops[long].tolist(),
                                strict=True):
        state = length = 0
        base = int(words.first[row])
        for at, word in enumerate(ids[start:stop].tolist(), start - base):
            state, length = automaton.step(state, length, word)
            if length >= automaton.shortest:
                size, owners = automaton.windows(state, length)
                if size:
                    items[row] = owners.union(items[row])
                    spans[row].append({"first": at - size + 1, "last": at})
    columns = {name: batch.column(name) for name in ("row", "text")}
    return pa.RecordBatch.from_arrays(
        [*columns.values(),
         pa.array([_merged(s) for s in spans], pa.list_(pa.struct(
             [("first", pa.int32()), ("last", pa.int32())]))),
         pa.array([sorted(x for x in i if x is not None) for i in items], pa.list_(pa.string())),
         pa.array(np.diff(words.first), pa.int32())],
        names=[*columns, "spans", "items", "n_words"])


def _merged(spans: list[dict]) -> list[dict]:
    """Overlapping and adjoining word spans joined, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def _with_matches(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, its text, matched word spans, item ids and word count."""
    out = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"),
                      F.expr("CAST(array() AS array<struct<first:int,last:int>>)").alias("spans"),
                      F.expr("CAST(array() AS array<string>)").alias("items"),
                      F.lit(0).alias("n_words"))
    schema = row_and(docs, f"text string, {_FOUND}")
    for block in _blocks(items):
        out = out.mapInArrow(_scanner(block, window), schema)
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The distinct items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for row in rows.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside an item's window, and the items they come from."""
    found = _with_matches(docs.select("doc_id", "text"), items, window)
    hits = F.aggregate("spans", F.lit(0).cast("long"),
                       lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        F.col("row.doc_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                              max_coverage: float = 0.5) -> DataFrame:
    """Documents with every matched span cut out of the text.

    A document of which more than ``max_coverage`` of the words match is dropped as a whole.
    Clean rows are returned unchanged, nulls included.
    """
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, ALPHANUMERIC)
            out, keep = batch.column("text").to_pylist(), []
            for row, (spans, total) in enumerate(zip(batch.column("spans").to_pylist(),
                                                     batch.column("n_words").to_pylist(),
                                                     strict=True)):
                hit = sum(s["last"] - s["first"] + 1 for s in spans)
                keep.append(not spans or hit <= max_coverage * total)
                if spans and keep[-1]:
                    base, left, rest = int(words.first[row]), int(texts.offsets[row]), []
                    for s in spans:
                        rest.append(texts.data[left:words.start[base + s["first"]]])
                        left = int(words.end[base + s["last"]])
                    rest.append(texts.data[left:texts.offsets[row + 1]])
                    out[row] = np.concatenate(rest).tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(out, pa.string())],
                names=["row", "clean_text"]).filter(pa.array(keep, pa.bool_()))

    found = _with_matches(docs, items, window)
    cleaned = found.mapInArrow(cut, row_and(docs, "clean_text string"))
    return cleaned.select(*[F.col("clean_text").alias(c) if c == "text" else
                            F.col("row").getField(c).alias(c) for c in columns])
