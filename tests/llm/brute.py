"""Slow, direct versions of the corpus operators, for comparison on small rows."""

import hashlib
import re

import numpy as np
import xxhash

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def repeated_passages(docs, span=100):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - span + 1):
            window = data[i:i + span]
            if window in seen:
                gone[i:i + span] = True
            seen.add(window)
        spans = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[doc_id] = (len(data), int(gone.sum()), spans, sha(kept))
    return out


def fingerprint(text):
    words = SPACED.findall((text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42)
              for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """Smallest id reachable from each id, where ``linked(i, j)`` says whether two are linked."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def benchmark_overlap(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(item)
    out = {}
    for doc_id, text in docs:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        names = sorted(str(i) for i in found if i is not None)
        out[doc_id] = (len(words), len(hit), len(names), sha(",".join(names)), bool(hit))
    return out


def source_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated resharing; ``sizes`` maps each source to its words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    free, left, out = set(order), sum(sizes.values()), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: share * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        free -= over
    return out
