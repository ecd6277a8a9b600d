"""Whitening, clustering and piece encoding against direct versions, on rows made up for the tests."""

import hashlib
import os
import random
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
from questlog.llm import clustering, piece_encoding, whitening, words

SCHEMA = "vec_id long, embedding array<float>, label int, n string, cluster string, x int"


def vectors(spark, rows):
    table = [(i, v, 1, "clash", "clash", 7) for i, v in rows]
    return spark.createDataFrame(table, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 64)) @ np.diag(np.linspace(0.2, 2, 64))
    found = [(i, [float(c) for c in np.float32(v)]) for i, v in enumerate(mixed)]
    odd = [(400, None), (401, [None] * 64), (402, [float("nan")] * 64), (403, []),
           (404, [float("inf")] + [0.0] * 63), (405, [1.0, 2.0]), (None, [0.5] * 64),
           (406, [-0.0] * 64)]
    return found + odd + [(500 + i, found[0][1]) for i in range(40)] + [found[1]]


def usable(rows, length=64):
    return [(i, v) for i, v in rows
            if v and len(v) == length and all(c is not None and np.isfinite(c) for c in v)]


def test_whitened_coordinates_equal_a_direct_eigendecomposition(spark, rows):
    kept = usable(rows)
    x = np.floor(256 * np.array([v for _, v in kept])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    found = whitening.whiten(vectors(spark, rows)).toPandas()
    assert len(found) == 4 * len(kept) and (found.n == n).all()
    assert found.identity_error.max() < 1e-9
    deviation = {}
    for (i, _), row in zip(kept, x, strict=True):
        deviation[i] = sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, sums, strict=True))
    ids = found.vec_id.astype(object).where(found.vec_id.notna(), None)
    assert {(i, d) for i, d in zip(ids, found.deviation, strict=True)} == set(deviation.items())
    for component in range(1, 5):
        part = found[found.component == component]
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
        got = dict(zip(part.vec_id, part.whitened, strict=True))
        ours = np.array([got[i] for i, _ in kept if i is not None])
        theirs = expected[[i is not None for i, _ in kept], component - 1]
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8


@pytest.mark.parametrize("values", [
    [3.0, 2.0, 1.0], [1.0] * 6, [5.0, 5.0, 5.0, 1.0], [1.0] + [0.0] * 9, [4.0, 1e-9, 0.0],
    list(range(1, 31))])
def test_components_of_matrices_with_known_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    found, directions = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-11)


def test_vectors_without_variance_and_empty_tables(spark):
    same = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, None)] * 4
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0
    assert clustering.cluster_vectors(vectors(spark, [(1, None)])).count() == 0


def direct_clusters(rows, clusters=8, rounds=10):
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda r: (hashlib.sha256(
        f"3:{'' if rows[r][0] is None else rows[r][0]}".encode()).hexdigest(), x[r].tolist()))
    centroids = x[order[:clusters]]
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        if turn < rounds:
            centroids = np.array([x[nearest == c].sum(0) // max((nearest == c).sum(), 1)
                                  if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    distance = distance.min(1)
    return sorted((i or -1, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                  for (i, _), c, d in zip(rows, nearest, distance, strict=True))


@pytest.mark.parametrize("count", [400, 5, 1])
def test_clusters_equal_comparing_all_vectors_each_round(spark, rows, count):
    rows = rows[:count] if count < 400 else rows
    found = clustering.cluster_vectors(vectors(spark, rows)).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in found) == direct_clusters(usable(rows))


def test_large_whole_numbers_keep_exact_distances():
    x = np.array([[2**27] * 64, [-2**27] * 64])
    assert clustering.squared_distances(x, x).tolist() == [[0, 64 * 2**56], [64 * 2**56, 0]]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library_for_whole_texts(spark, model):
    from sentencepiece import SentencePieceProcessor

    library, rng = SentencePieceProcessor(model_file=model), random.Random(3)
    texts = [None, "", " ", "  a  b ", "\r\n", "x\x00y", "<s> </s> <0x41>", "▁a ▁", "é ﬁ ½ \xa0",
             "日本語 🤗\U0001f469‍", "a" * 100_000, "ab" * 50, "  " * 300, " ⁇ "]
    texts += ["".join(rng.choices("ab ▁\nthein.é", k=rng.randint(1, 90))) for _ in range(2_000)]
    table = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)],
                                  "doc_id long, text string, ids string")
    found = piece_encoding.decode_ids(piece_encoding.encode_texts(table, model), model).collect()
    expected = [(i // 2, library.encode(t or "")) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.ids) for r in found) == sorted(expected)
    assert all(r.text == library.decode(r.ids) for r in found if r.ids)
    assert piece_encoding.encode_texts(table.limit(0), model).count() == 0


def test_short_and_long_words_merge_alike(model, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("ethoinsra.", k=rng.randint(1, 39))) for _ in range(500)]
    column = pa.array(words)
    side_by_side = piece_encoding.PieceEncoder(model).encode(column)
    monkeypatch.setattr(piece_encoding, "SIDE_BY_SIDE", 1)
    assert piece_encoding.PieceEncoder(model).encode(column).equals(side_by_side)


def test_other_rules_than_the_library_are_an_error(model):
    encoder = piece_encoding.PieceEncoder(model)
    encoder.rank = encoder.rank[::-1].copy()
    with pytest.raises(ValueError, match="differently"):
        encoder.encode(pa.array(["the weather there"]))


def test_id_lists_are_made_at_once():
    # Made-up ids: a long row, a null one, an empty one, and a slice that starts inside.
    column = pa.array([[9], list(range(1_000_000)), None, [], [7, 8]], pa.list_(pa.int32())).slice(1)
    start = time.process_time()
    found = list(piece_encoding._id_lists(column))
    at_once = time.process_time() - start
    start = time.process_time()
    expected = [ids or [] for ids in column.to_pylist()]
    assert found == expected and at_once < (time.process_time() - start) / 2


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_memory_is_returned_after_the_last_piece():
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    batch = pa.record_batch({"text": ["some text"]})
    blocks = [bytes(range(256)) * 16 for _ in range(50_000)]
    last = blocks[-1]
    del blocks
    before = resident()
    assert len(list(words.pieces([batch]))) == 1 and len(last) == 4096
    assert before - resident() > 100 << 20
