"""Corpus operators against direct versions, on small rows made up for the tests."""

import os
import random
import zlib

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from questlog.llm import (chat_format, decontaminate, language_id, simhash_dedup,
                          source_mix, suffix_dedup, token_files, toxicity, vector_search)
from questlog.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdeé") for _ in range(RANDOM.randint(1, 7))) for _ in range(80)]


def prose(words):
    return " ".join(RANDOM.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(60)
    near = prose(300)
    odd = [None, "", " \n\t", "a", "a" * 500, "ab" * 300, "Zwei\nZeilen\n\nZwei", "é" * 120,
           "<s> </s>", "12 12 12", "\x00\x1f|", shared, shared, near, near + " end", near + " fin"]
    return odd + [prose(20) + " " + shared + " " + prose(20) for _ in range(12)] + [prose(5_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "", "c"][i % 5], 1, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def by_id(df, *columns, key="doc_id"):
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("crowded", [1_000, 3])
def test_repeated_passages(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    found = suffix_dedup.cut_repeats(docs).withColumn("sha", F.sha2("kept", 256))
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "sha") == brute.repeated_passages(
        [(3 * i, t) for i, t in enumerate(texts)])


def test_turned_periodic_texts_are_not_repeats(spark):
    period = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=53))
    rows = [(1, (period * 2)[:100]), (2, (period * 2)[1:101])]
    found = suffix_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "n_removed") == {1: (0,), 2: (0,)}


def test_rows_sharing_an_id_do_not_remove_each_other(spark):
    twice = spark.createDataFrame([(1, "x" * 50 + prose(40))] * 2, "doc_id long, text string")
    assert {r.n_removed for r in suffix_dedup.cut_repeats(twice.limit(2)).collect()} <= {0}


def test_simhash_groups(docs, texts):
    prints = {3 * i: brute.fingerprint(t) for i, t in enumerate(texts)}
    groups = brute.components(list(prints),
                              lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    found = by_id(simhash_dedup.near_duplicates(docs), "fingerprint", "component_id")
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


@pytest.mark.parametrize("group_rows", [50_000, 20])
def test_fingerprint_links_connect_all_close_entries(spark, group_rows, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(2)
    bits = set()
    for center in rng.integers(-2**63, 2**63, 12).tolist():
        for _ in range(25):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
            bits.add((center & (2**64 - 1)) ^ flips)
    bits = sorted(bits)
    rows = [(i, b - 2**64 if b >= 2**63 else b) for i, b in enumerate(bits)]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(rows, "id long, bits long"))
    pairs = {tuple(sorted(r)) for r in links.collect()}
    assert all((bits[a] ^ bits[b]).bit_count() <= 64 for a, b in pairs)
    expected = brute.components(range(len(bits)),
                                lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    assert brute.components(range(len(bits)), lambda i, j: (i, j) in pairs) == expected


def test_benchmark_overlap_and_removal(spark, docs, texts):
    words = texts[20].split()
    items = [(1, " ".join(words[5:25])), (2, " ".join(words[30:34]).upper()), (2, "12"),
             (3, None), (4, ""), (None, " ".join(words[5:16])), (1, " ".join(words[5:25]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, table)
    expected = brute.benchmark_overlap([(3 * i, t) for i, t in enumerate(texts)], items)
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    kept = decontaminate.remove_benchmark_passages(docs, table)
    assert kept.columns == docs.columns
    after = by_id(kept, "text")
    clean = {i for i, e in expected.items() if not e[4]}
    assert all(after[i] == (texts[i // 3],) for i in clean)
    assert " ".join(words[5:25]) not in " ".join(t or "" for t, in after.values())
    assert decontaminate.benchmark_overlap(docs, table.limit(0)).where("contaminated").count() == 0


def test_items_in_blocks_match_like_all_at_once(spark, docs, texts, monkeypatch):
    items = [(i, " ".join(texts[16 + i].split()[2:30])) for i in range(8)]
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 200)
    found = by_id(decontaminate.benchmark_overlap(docs, table), "n_words", "n_hit", "n_items",
                  "items_sha256", "contaminated")
    assert found == brute.benchmark_overlap([(3 * i, t) for i, t in enumerate(texts)], items)


def test_mix_meets_targets_and_repeats(docs, texts):
    rows = {r.doc_id: r for r in source_mix.mix(docs).collect()}
    size = {3 * i: len(brute.SPACED.findall(t or "")) for i, t in enumerate(texts)}
    assert {i: r["size"] for i, r in rows.items()} == size
    sources, taken = {}, {}
    for r in rows.values():
        sources[r.source] = sources.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = brute.source_targets(sources)
    assert all(abs(rows[i].target - targets[rows[i].source]) < 1e-6 for i in rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert all(r.taken <= 3 * r["size"] for r in rows.values())
    assert {r.doc_id: r for r in source_mix.mix(docs.repartition(3)).collect()} == rows
    made = {}
    for r in source_mix.mixed_documents(docs).collect():
        made[r.doc_id] = made.get(r.doc_id, 0) + len(brute.SPACED.findall(r.text))
    assert made == {i: r.taken for i, r in rows.items() if r.taken}


def test_packed_ids_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 1025, 20_000):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        ids[n // 2:n // 2 + 1] = 2**64 - 1
        words, blocks, escapes = token_files.pack(ids)
        assert np.array_equal(token_files.unpack(words, escapes), ids)
        for number, start in enumerate(blocks):
            part = token_files.unpack(words[start:], escapes)
            assert part[0] == ids[number * token_files.BLOCK_IDS]


def test_token_files_equal_direct_encoding(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    extra = ["Don't, ''s! İΣ Σ é ,̸= x…! <|endoftext|>a 3½ ²,", "Ｗide　blank\x85x"]
    texts = [*texts, *extra]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for apart in (True, False):
        path = str(tmp_path / f"ids-{apart}")
        token_files.write_token_files(rows, path, file, 1, words_apart=apart)
        found = by_id(token_files.read_token_files(spark, path), "start", "n_tokens", "ids_crc32")
        start, expected = 0, {}
        for i, text in enumerate(texts):
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)
        assert found == expected


def test_languages_held_out(spark):
    letters = {"en": ["the", "and", "ing", "th", "er"], "fr": ["eau", "é", "que", "ou", "ai"]}

    def sentence(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters[lang], k=3)) for _ in range(40))

    rows = [(i, sentence(lang, i), lang) for i in range(60) for lang in [["en", "fr"][i % 2]]]
    learn = spark.createDataFrame(rows[:40], "doc_id long, text string, lang string")
    samples = language_id.sample_languages(learn)
    test = spark.createDataFrame([*rows[40:], (100, None, "en"), (101, "12 !", None)], learn.schema)
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in
             language_id.identify_languages(test, samples).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows[40:])
    assert found[100] == found[101] == ("und", 0.0)
    assert language_id.keep_identified(test, samples).count() == 20
    nothing = language_id.sample_languages(learn.limit(0))
    assert language_id.keep_identified(test, nothing).count() == 0


def test_toxicity_finds_misspellings():
    # Made-up insults; the held-out texts use spellings that training never shows.
    rng = random.Random(3)
    plain = [prose(30) for _ in range(400)]
    rude = [f"{t} {rng.choice(['gromblat', 'gromblats', 'zgromblat'])}" for t in plain[:200]]
    model = toxicity.train(toxicity.texts_of(pa.array(rude[:150] + plain[200:350])),
                           np.array([1] * 150 + [0] * 150))
    unseen = [t.replace("gromblat", "gromblatt") for t in rude[150:]]
    scores = model.score(toxicity.texts_of(pa.array([*unseen, *plain[350:], "", None])))
    assert (scores[:50] >= toxicity.THRESHOLD).mean() > 0.9
    assert (scores[50:100] < toxicity.THRESHOLD).mean() > 0.9
    assert np.all((scores >= 0) & (scores <= 1))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1_500, 16)).astype(np.float32)
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_001, [0.0] * 16), (5_002, [float("nan")] * 16),
           (5_003, [None] * 16), (5_020, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 1_500, 20):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(1_500), -scores)) if i != query][:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(order))
    assert hits / (75 * 20) > 0.95
    assert {r.query_id for r in found} == set(range(0, 1_500, 20))


def test_chat_round_trip_and_shared_beginnings(spark):
    # Made-up turns, some of them built to look like the template's own marks.
    said = [("system", "be kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "a\\<s>\n\\n"),
            ("us\ner", "x"), ("assistant", ""), (None, None), ("assistant", "\\\\</s>")]
    rows = [(c, t, *said[t if t < 3 else (t + c) % 7]) for c in range(30) for t in range(3 + c % 4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packs = chat_format.pack_conversations(table.coalesce(1), tokenizer).cache()
    back = {r.conv_id: r for r in chat_format.read_conversations(packs, tokenizer).collect()}
    for c in range(30):
        turns = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        assert [tuple(t) for t in back[c].turns] == turns
        assert back[c].learned == "".join(t for r, t in turns if r == "assistant")
    for pack in packs.collect():
        assert sum(not t.path for t in pack.turns) == 1
        for turn in pack.turns:
            above = sum(i.end - i.first for i in turn.ancestors)
            assert pack.position_ids[turn.first:turn.end] == list(
                range(above, above + turn.end - turn.first))


def test_very_large_rows_are_stored_in_files_of_a_few(spark):
    files = stored(spark.range(10).coalesce(1), "few", rows_per_file=4).select(
        "_metadata.file_path").groupBy("file_path").count().collect()
    assert sorted(r["count"] for r in files) == [2, 4, 4]


def test_long_shared_beginnings_do_not_fill_packs():
    # Made-up turns: one longer than a pack, and short answers to it.
    start, answers = ("user", "long"), [("assistant", str(i)) for i in range(20)]
    ids = {start: ([1], [2] * chat_format.PACK_TOKENS, [3])} | {a: ([1], [2], [3]) for a in answers}
    pack = chat_format._Pack([start, ("assistant", "before")])
    for i, answer in enumerate(answers):
        pack.add(i, [start, answer], ids)
        assert not pack.full()
    assert len(pack.tokens) == chat_format.PACK_TOKENS + 2 + 3 * len(answers)


def test_every_letter_before_a_mark_encodes_like_the_plain_tokenizer():
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]) if c.isalpha()]
    texts = pa.array([c + "," for c in letters] + ["KADİ,\nx", "হয়,\tñ.", "don't\r\n's"])
    ids, counts = token_files.Encoder(tokenizer, words_apart=True).encode(texts)
    plain, plain_counts = token_files.Encoder(tokenizer, words_apart=False).encode(texts)
    assert np.array_equal(ids, plain) and np.array_equal(counts, plain_counts)
