"""Exact substring de-duplication with a distributed, sparse suffix array.

Every byte that belongs to a string of ``SPAN`` bytes seen earlier is removed, where earlier
means a smaller ``doc_id`` or, in the same document, an earlier start. A full suffix array of a
corpus is many times its size, so only suffixes that can matter are ever moved:

1. Each window of ``SPAN`` bytes is filed under one of its ``GRAM``-byte substrings, the one with
   the smallest hash. Neighbouring windows mostly share it and form a run; equal windows always
   share it. Runs that equal an earlier run as a whole are repeats, and runs whose substring
   occurs nowhere else are not. Both are settled from 128-bit fingerprints alone.
2. The suffixes of the remaining runs, at the edges of repeated passages, are range-partitioned
   by their leading bytes with sampled splitters. Every bucket is sorted by multikey quicksort,
   eight bytes at a time, and each suffix is compared with its neighbour. Ranges are cut between
   different keys, and keys of crowded substrings are whole windows, so suffixes on two sides of
   a boundary always differ; only batches inside a bucket need the comparison carried over.

Defined cases: a null text is empty; texts shorter than ``SPAN`` are never cut; rows that share
``doc_id`` and text count as one occurrence; a null ``doc_id`` counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import stored
from questlog.llm.words import Texts, pieces, sums_within, texts_of

SPAN = 100
GRAM = 48
#: Runs under one substring beyond which their windows are sorted one by one, over all tasks. Text
#: that repeats one pattern makes runs of any length, so as many windows as such runs have count too.
CROWDED = 1_000
#: Windows whose bytes are laid out at once, about.
STEP_WINDOWS = 65_536
#: Runs sorted together, at least.
SORTED_RUNS = 2_000
_NO_ID = -(1 << 63)
REPEATED, OPEN = 0, 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position, built up by doubling."""
    base, length = 0x9E3779B97F4A7C15, 1
    power, out, covered = data.astype(np.uint64) + np.uint64(1), None, 0
    while True:
        if GRAM & length:
            if out is None:
                out, covered = power, length
            else:
                count = max(len(data) - covered - length + 1, 0)
                out = (out[:count] * np.uint64(pow(base, length, 1 << 64))
                       + power[covered:covered + count])
                covered += length
        if 2 * length > GRAM:
            return _mixed(out)
        count = max(len(power) - length, 0)
        power = power[:count] * np.uint64(pow(base, length, 1 << 64)) + power[length:]
        length *= 2


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from every position."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = width - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share their least-hashed substring.

    ``row`` and ``start`` place a run, ``windows`` counts it, ``gram`` hashes the substring and
    ``anchor`` is where it lies in the run; ``string`` hashes everything the windows cover.
    ``tied`` runs hold their substring twice, so their windows may repeat one another.
    """
    width = SPAN - GRAM + 1
    if len(texts.data) < SPAN:
        return {name: np.zeros(0, np.int64) for name in
                ("row", "start", "windows", "gram", "string", "anchor", "tied")}
    hashes = _gram_hashes(texts.data)
    least = _least_within(hashes, width)
    row = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[:len(least)]
    whole = np.arange(SPAN, SPAN + len(least)) <= texts.offsets[row + 1]
    change = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(whole & np.append(True, change))
    last = np.flatnonzero(whole & np.append(change, True))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes))])
    inside = np.arange(width)
    head = (hashes[first[:, None] + inside] == least[first][:, None]).argmax(1)
    tail = width - 1 - (hashes[last[:, None] + inside] == least[first][:, None])[:, ::-1].argmax(1)
    return {"row": row[first], "start": first - texts.offsets[row[first]],
            "windows": last - first + 1, "gram": least[first].view(np.int64),
            # The sum alone would not tell the order of the substrings.
            "string": (sums[last + width] - sums[first] + (last - first).astype(np.uint64)
                       + _mixed(hashes[first] + head.astype(np.uint64))).view(np.int64),
            "anchor": head, "tied": (first + head != last + tail).astype(np.int64)}


def _scan_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of each batch; those that repeat inside the batch are settled at once."""
    for batch in pieces(batches):
        runs = window_runs(texts_of(batch.column("text")))
        runs["doc_id"] = batch.column("doc_id").to_numpy()[runs.pop("row")]
        order = np.lexsort([runs[c] for c in ("start", "doc_id", "string", "gram")])
        runs = {name: values[order] for name, values in runs.items()}
        again = _follows(runs, "gram", "string")
        runs["state"] = np.where(again & ~_same_place(runs, again), REPEATED, OPEN)
        # Settled runs only pass through the next step, so they are dealt out evenly.
        runs["gram"] = np.where(runs["state"] == REPEATED, runs["start"] * 7919 + runs["doc_id"],
                                runs["gram"])
        yield _run_batch(runs)


_RUN = {"gram": "long", "string": "long", "doc_id": "long", "start": "int", "windows": "int",
        "anchor": "int", "tied": "int", "state": "int"}
_RUN_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in _RUN.items())


def _run_batch(runs: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(runs[name].astype(np.int64 if kind == "long" else np.int32))
         for name, kind in _RUN.items()], names=list(_RUN))


def _follows(rows: dict[str, np.ndarray], *names: str) -> np.ndarray:
    """Whether each sorted row equals the one before in the named columns."""
    out = np.zeros(len(rows[names[0]]), bool)
    out[1:] = np.all([rows[n][1:] == rows[n][:-1] for n in names], 0)
    return out


def _same_place(rows: dict[str, np.ndarray], again: np.ndarray) -> np.ndarray:
    """Whether a row is the same place in the same document as the first of its equals."""
    lead = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
    return (rows["doc_id"] == rows["doc_id"][lead]) & (rows["start"] == rows["start"][lead])


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs in; out come repeats and the runs that need their suffixes compared.

    Only the first of the last equal runs is carried to the next batch, however many share a
    substring. What follows a batch is not known yet, so its last string is always compared.
    """
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: batch.column(name).to_numpy() for name in _RUN}
        if before is not None:
            rows = {name: np.concatenate([before[name], rows[name]]) for name in _RUN}
        settled = rows["state"] == REPEATED
        again = _follows(rows, "gram", "string") & ~settled
        heads = np.flatnonzero(~again & ~settled)
        shared = _follows({"gram": rows["gram"][heads]}, "gram")
        compare = np.zeros(len(again), bool)
        compare[heads] = shared | np.append(shared[1:], True)[:len(heads)] | (
            rows["tied"][heads] > 0)
        keep = compare | settled | again & ~_same_place(rows, again)
        keep[:0 if before is None else 1] = False
        out = {name: values[keep] for name, values in rows.items()}
        out["state"] = np.where(compare[keep], OPEN, REPEATED)
        yield _run_batch(out)
        lead = len(again) - 1 - int(np.argmax(~again[::-1]))
        before = {name: values[lead:lead + 1] for name, values in rows.items()}


def repeated_in_order(windows: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each window (a row of bytes) equals one that comes earlier.

    Multikey quicksort with eight-byte characters: rows are sorted by one character, and only
    groups that tie go on to the next.
    """
    count, width = windows.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = windows
    characters = padded.view(">u8").astype(np.uint64)
    rows, group = np.arange(count), np.zeros(count, np.int64)
    for character in range(characters.shape[1]):
        value = characters[rows, character]
        order = np.lexsort([value, group])
        rows, group, value = rows[order], group[order], value[order]
        new = np.ones(len(rows), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(new) - 1
        tied = np.bincount(group, minlength=1)[group] > 1
        rows, group = rows[tied], group[tied]
    order = np.lexsort([start[rows], doc_id[rows], group])
    rows, group = rows[order], group[order]
    place = {"group": group, "doc_id": doc_id[rows], "start": start[rows]}
    again = _follows(place, "group")
    out = np.zeros(count, bool)
    out[rows] = again & ~_same_place(place, again)
    return out


def _windows(data: np.ndarray, begin: np.ndarray, counts: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of runs that begin at ``begin``: its bytes, its run and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(run):
        return np.zeros((0, SPAN), np.uint8), run, offset
    return np.lib.stride_tricks.sliding_window_view(data, SPAN)[begin[run] + offset], run, offset


def _steps(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of ``counts`` windows in steps of bounded size, long ones cut: run, skipped, windows."""
    cuts = -(-counts // STEP_WINDOWS)
    run = np.repeat(np.arange(len(counts)), cuts)
    skipped = (np.arange(len(run)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * STEP_WINDOWS
    size = np.minimum(counts[run] - skipped, STEP_WINDOWS)
    step = np.cumsum(size) // STEP_WINDOWS
    for part in np.split(np.arange(len(run)), np.flatnonzero(np.diff(step)) + 1):
        yield run[part], skipped[part], size[part]


_SUFFIX_SCHEMA = "lead binary, doc_id long, start int, windows int, text binary"


def _suffix_batch(lead: list, doc_id, start, windows, text: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(lead, pa.binary()), pa.array(doc_id, pa.int64()), pa.array(start, pa.int32()),
         pa.array(windows, pa.int32()), pa.array(text, pa.binary())],
        names=["lead", "doc_id", "start", "windows", "text"])


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the runs to compare, led by their common substring.

    Under a crowded substring every window goes out alone, led by itself; windows that repeat
    inside the batch are settled here and go out as whole stretches without text.
    """
    for batch in pieces(batches):
        texts = texts_of(batch.column("text"))
        lists = batch.column("runs")
        runs = lists.flatten()
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
        state, start, count, anchor, crowded = (
            runs.field(c).to_numpy() for c in ("state", "start", "windows", "anchor", "crowded"))
        ids = batch.column("doc_id").to_numpy()[owner]
        begin = texts.offsets[owner] + start
        # Rows that share an id may have shorter texts than the one a run was found in.
        is_open = (state == OPEN) & (begin + count - 1 + SPAN <= texts.offsets[owner + 1])
        data = texts.data.tobytes()
        few = np.flatnonzero(is_open & (crowded == 0))
        where = list(zip(begin[few].tolist(), count[few].tolist(), anchor[few].tolist(),
                         strict=True))
        yield _suffix_batch([data[b + a:b + a + GRAM] for b, _, a in where], ids[few], start[few],
                            count[few], [data[b:b + n - 1 + SPAN] for b, n, _ in where])
        many = np.flatnonzero(is_open & (crowded == 1))
        for part, skipped, size in _steps(count[many].astype(np.int64)):
            part = many[part]
            windows, run, offset = _windows(texts.data, begin[part] + skipped, size)
            doc_id, places = ids[part][run], (start[part] + skipped)[run] + offset
            again = repeated_in_order(windows, doc_id, places)
            inner = np.append(False, again[1:] & again[:-1] & (run[1:] == run[:-1]))[:len(run)]
            first = np.flatnonzero(~inner)
            length = np.diff(np.append(first, len(run)))
            doc_id, places = doc_id[first], places[first]
            alone = [None if again[i] else windows[i].tobytes() for i in first.tolist()]
            yield _suffix_batch([w or b"%d %d" % (d, p) for w, d, p in
                                 zip(alone, doc_id.tolist(), places.tolist(), strict=True)],
                                doc_id, places, length, alone)


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in a bucket whose rows come ordered by their leading bytes."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        lead = table["lead"].combine_chunks()
        first = np.flatnonzero(np.append(True, pc.not_equal(lead[1:], lead[:-1]).to_numpy(
            zero_copy_only=False)))
        # A common substring waits for all its runs; single windows are compared right away.
        cut = int(first[-1]) if len(lead[-1].as_py()) == GRAM else len(lead)
        held = table.slice(cut) if cut < len(lead) else None
        ends = np.append(first[first < cut][1:], cut) if cut else []
        size = pc.binary_length(lead).to_numpy()
        start = 0
        for end in ends:
            if end - start >= SORTED_RUNS or end == cut:
                yield _repeated_windows(table.slice(start, end - start).filter(
                    pa.array(size[start:end] == GRAM)))
                start = int(end)
        rows = {c: table[c].to_numpy() for c in ("doc_id", "start")}
        owner = np.repeat(first, np.diff(np.append(first, len(lead))))
        origin = {c: values[owner] for c, values in rows.items()}
        if before is not None and before[0] == lead[0].as_py():
            for c, value in zip(("doc_id", "start"), before[1:], strict=True):
                origin[c] = np.where(owner == 0, value, origin[c])
        moved = (rows["doc_id"] != origin["doc_id"]) | (rows["start"] != origin["start"])
        settled = table["text"].is_null().to_numpy()
        found = settled | (size == SPAN) & moved
        last = rows["start"][found] + table["windows"].to_numpy()[found] - 1
        yield _span_batch(rows["doc_id"][found], rows["start"][found], last + SPAN)
        before = (lead[-1].as_py(), origin["doc_id"][-1], origin["start"][-1])
    if held is not None:
        yield _repeated_windows(held)


def _span_batch(doc_id: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(first, pa.int32()), pa.array(end, pa.int32())],
        names=["doc_id", "first", "end"])


def _repeated_windows(runs: pa.Table) -> pa.RecordBatch:
    """Spans of the windows of these runs that equal an earlier window among them."""
    texts = texts_of(runs["text"])
    counts = runs["windows"].to_numpy().astype(np.int64)
    windows, run, offset = _windows(texts.data, texts.offsets[:-1], counts)
    doc_id, start = runs["doc_id"].to_numpy()[run], runs["start"].to_numpy()[run] + offset
    found = repeated_in_order(windows, doc_id, start)
    inner = np.append(False, found[1:] & found[:-1] & (run[1:] == run[:-1]))[:len(found)]
    first = np.flatnonzero(found & ~inner)
    last = np.flatnonzero(found & ~np.append(inner[1:], False)[:len(found)])
    return _span_batch(doc_id[first], start[first], start[last] + SPAN)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take all repeated spans out of each text."""
    for batch in pieces(batches):
        texts = texts_of(batch.column("text"))
        depth = np.zeros(len(texts.data) + 1, np.int32)
        for column, width in (("runs", None), ("spans", 0)):
            lists = batch.column(column)
            items = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows),
                              lists.value_lengths().fill_null(0).to_numpy())
            first = items.field("start" if width is None else "first").to_numpy().astype(np.int64)
            if width is None:
                end = first + items.field("windows").to_numpy() - 1 + SPAN
                gone = items.field("state").to_numpy() == REPEATED
                owner, first, end = owner[gone], first[gone], end[gone]
            else:
                end = items.field("end").to_numpy()
            end = np.minimum(end + texts.offsets[owner], texts.offsets[owner + 1])
            first = np.minimum(first + texts.offsets[owner], end)
            np.add.at(depth, first, 1)
            np.add.at(depth, end, -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        cuts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[cuts] = gone[cuts]
        removed = sums_within(gone.astype(np.int64), texts.offsets)
        lengths = np.diff(texts.offsets)
        offsets = np.concatenate([[0], np.cumsum(lengths - removed)])
        kept = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths), pa.array(removed),
             pa.array(sums_within(begins.astype(np.int64), texts.offsets)),
             kept.cast(pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per document its length, the bytes and spans removed, and the ``kept`` bytes.

    A cut may fall inside a character; decode ``kept`` leniently where text is wanted.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    order = ["gram", "string", "doc_id", "start"]
    runs = stored(texts.mapInArrow(_scan_runs, _RUN_SCHEMA).repartition("gram")
                  .sortWithinPartitions(*order).mapInArrow(_settle_runs, _RUN_SCHEMA)
                  .select("gram", "doc_id", "start", "windows", "anchor", "state"), "runs")
    ordinary = CROWDED * (SPAN - GRAM + 1)
    crowded = (runs.where(f"state = {OPEN}").groupBy("gram")
               .agg(F.count("*").alias("runs"), F.sum("windows").alias("all_windows"))
               .where((F.col("runs") > CROWDED) | (F.col("all_windows") > ordinary))
               .select("gram", F.lit(1).alias("crowded")))
    runs = (runs.join(crowded, "gram", "left").groupBy("doc_id").agg(F.collect_list(F.struct(
        "state", "start", "windows", "anchor", F.coalesce("crowded", F.lit(0)).alias("crowded")))
        .alias("runs")))
    # Used twice below with the same columns, so the documents are shuffled once.
    known = texts.repartition("doc_id").join(runs, "doc_id", "left")
    spans = (known.mapInArrow(_open_suffixes, _SUFFIX_SCHEMA)
             .repartitionByRange("lead").sortWithinPartitions("lead", "doc_id", "start")
             .mapInArrow(_sort_bucket, "doc_id long, first int, end int")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    cut = known.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.expr(f"nullif(doc_id, {_NO_ID + 1}L - 1L)"))
