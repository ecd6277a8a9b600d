"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it. Equal fingerprints are one entry. Entries within ``max_bits`` differing bits agree
exactly on at least one of ``max_bits + 1`` blocks of bits, so each entry is filed once per
block, with that block as its leading bits, and only entries with equal leading bits meet. There
a binary trie is joined with itself: pairs of trie nodes are followed downwards together, their
differing bits add up, and a pair is dropped as soon as the budget is exceeded.

Defined cases: a null or blank text has fingerprint zero and links like any other; a text of
fewer words than a shingle is one shingle; rows without ``doc_id`` are fingerprinted but never
removed; rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.components import connected_components
from questlog.llm.storage import stored
from questlog.llm.words import LOWER, NOT_SPACE, Texts, Words, pieces, texts_of, words_of

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Entries with equal leading bits beyond this number are split over several tasks.
GROUP_ROWS = 50_000
#: Node pairs followed at once, and pairs of entries compared at once.
FRONTIER = 500_000


def _shingle_hashes(texts: Texts, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, and where each text's shingles begin."""
    spaced = NOT_SPACE[texts.data]
    spaced[words.end[words.end < len(spaced)]] = True
    data = np.where(NOT_SPACE[texts.data], LOWER[texts.data], 32)[spaced].tobytes()
    place = np.concatenate([[0], np.cumsum(spaced)])
    start = place[words.start]
    end = start + (words.end - words.start)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    head = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    tail = head + np.repeat(np.minimum(counts, length) - 1, shingles)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in
                          zip(start[head].tolist(), end[tail].tolist(), strict=True)),
                         np.uint64, len(head))
    return hashes, first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the 64 bits that are set in more than half of its hashes."""
    out = np.zeros(len(first) - 1, np.uint64)
    rows = np.flatnonzero(np.diff(first))
    if not len(rows):
        return out
    # Eight one-byte counters per word hold up to 255 hashes, so sum in runs of 255 first.
    sizes = np.diff(first)[rows]
    runs = -(-sizes // 255)
    run_first = np.concatenate([[0], np.cumsum(runs)])
    begin = (np.arange(run_first[-1]) - np.repeat(run_first[:-1], runs)) * 255
    begin += np.repeat(first[rows], runs)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, begin).view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts = np.add.reduceat(counts, run_first[:-1], axis=0)
        for lane in range(8):
            most = (2 * counts[:, lane] > sizes).astype(np.uint64)
            out[rows] |= most << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``bits`` (the 64-bit fingerprint as a signed long)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            hashes, first = _shingle_hashes(texts, words_of(texts, NOT_SPACE), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(majority_bits(hashes, first).view(np.int64))],
                names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, bits long")


def _split(keys: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           cache: dict[int, np.ndarray]) -> np.ndarray:
    """Where the one-branch of each trie node [low, high) of sorted keys begins."""
    if depth not in cache:
        ones = (keys >> np.uint64(63 - depth)) & np.uint64(1)
        cache[depth] = np.concatenate([[0], np.cumsum(ones.astype(np.int64))])
    return high - (cache[depth][high] - cache[depth][low])


def trie_links(keys: np.ndarray, groups: np.ndarray, max_bits: int, depth: int = 0) -> np.ndarray:
    """For each sorted, distinct key the index of a key it is connected with, itself if none.

    ``groups`` holds the bounds of runs of keys that share their first ``depth`` bits; only keys
    of one run are compared. Following the indices connects exactly those keys that a chain of
    pairs within ``max_bits`` differing bits connects.
    """
    parent = np.arange(len(keys))
    ones: dict[int, np.ndarray] = {}
    low, high = groups[:-1], groups[1:]
    work = [(depth, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        a0, a1, b0, b1, used = pairs
        small = ((a1 - a0) * (b1 - b0) <= 64) | (depth == 64)
        _compare(keys, pairs[:, small], max_bits, parent)
        a0, a1, b0, b1, used = pairs[:, ~small]
        if not len(a0):
            continue
        am, bm = _split(keys, a0, a1, depth, ones), _split(keys, b0, b1, depth, ones)
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, used]), np.stack([am, a1, bm, b1, used]),
            np.stack([a0, am, bm, b1, used + 1]),
            np.stack([am, a1, b0, bm, used + 1])[:, ~same]], axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        work.append((depth + 1, below[:, alive]))
    return parent


def _compare(keys: np.ndarray, pairs: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Compare all entries below small node pairs and connect those close enough."""
    a0, a1, b0, b1, _ = pairs
    sizes = (a1 - a0) * (b1 - b0)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + 4 * FRONTIER, "right")))
        part = slice(start, stop)
        offset = np.arange(ends[stop - 1] - done) - np.repeat(ends[part] - sizes[part] - done,
                                                              sizes[part])
        width = np.repeat((b1 - b0)[part], sizes[part])
        a = np.repeat(a0[part], sizes[part]) + offset // width
        b = np.repeat(b0[part], sizes[part]) + offset % width
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        _connect(parent, a[near], b[near])
        start = stop


def _connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        parent[np.maximum(ra, rb)] = np.minimum(ra, rb)


def file_by_blocks(entries: DataFrame, max_bits: int) -> DataFrame:
    """``entries`` once per block of their ``bits``, so that close ones share a ``GROUP``.

    ``bits`` come rotated, with the block of ``width`` bits in front; other columns are kept.
    """
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(a).alias("from"),
                                F.lit(b - a).alias("width"))
                       for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
    others = [c for c in entries.columns if c != "bits"]
    filed = (entries.select("*", F.explode(blocks).alias("at"))
             .selectExpr(*others, "at.block AS block", "at.width AS width",
                         "shiftleft(bits, at.from) | CASE WHEN at.from = 0 THEN 0L ELSE "
                         "shiftrightunsigned(bits, 64 - at.from) END AS bits")
             .withColumn("leading", F.expr("shiftrightunsigned(bits, 64 - width)")))
    # A crowded group is cut into parts, and each task gets two of them.
    crowded = (filed.groupBy("block", "leading").count().where(F.col("count") > GROUP_ROWS)
               .selectExpr("block", "leading", "CAST(ceil(count / %d) AS int) AS parts"
                           % (GROUP_ROWS // 2)))
    filed = (filed.join(crowded, ["block", "leading"], "left")
             .withColumn("part", F.expr("pmod(xxhash64(bits), coalesce(parts, 1))"))
             .withColumn("other", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
             .withColumn("cell", F.expr("least(part, other) * 1000003L + greatest(part, other)")))
    return (filed.select(*GROUP, "bits", "width", *others).repartition(*GROUP)
            .sortWithinPartitions(*GROUP, "bits"))


GROUP = ["block", "leading", "cell"]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted record batches cut so that no ``GROUP`` is split; the last one waits for its rest."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[batch.num_rows - 1].as_py() for c in GROUP]
        cut = int(np.argmax(np.all([batch.column(c).to_numpy() == v
                                    for c, v in zip(GROUP, last, strict=True)], 0)))
        if held and (cut or last != key):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        key = last
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table) -> np.ndarray:
    """Where each group of a table of whole groups begins, and the end of the last."""
    new = np.ones(table.num_rows, bool)
    new[1:] = np.any([np.diff(table[c].to_numpy()) != 0 for c in GROUP], 0)
    return np.append(np.flatnonzero(new), table.num_rows)


def fingerprint_links(entries: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between ``id`` of entries with ``bits`` at most ``max_bits`` apart.

    ``bits`` are distinct. Not every close pair is returned, but enough to connect all of them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids = table["id"].to_numpy()
            parent = trie_links(table["bits"].to_numpy().view(np.uint64), group_bounds(table),
                                max_bits, int(table["width"].to_numpy().min()))
            linked = np.flatnonzero(parent != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[parent[linked]])], names=["a", "b"])

    return file_by_blocks(entries.select("id", "bits"), max_bits).mapInArrow(
        join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, itself included.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    entries = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "entries")
    found = connected_components(fingerprint_links(entries.where("id IS NOT NULL"), max_bits))
    groups = (entries.join(found, entries["id"] == found["node"], "left")
              .select("bits", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(groups, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every group of near duplicates."""
    surplus = (near_duplicates(docs, shingle_words, max_bits)
               .where("doc_id <> component_id").select("doc_id"))
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
