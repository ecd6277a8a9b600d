"""Corpus steps on awkward tables: repeated ids, clashing and spaced column names, no languages,
long texts of one pattern. All rows are made up for the tests."""

import tracemalloc

import brute
import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from questlog.llm import  source_mix, suffix_dedup

CLASHING = ("doc_id long, text string, lang string, source string, n_chars long, taken int, size int, "
            "removed_lines string, `two words` string, row string, left int")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7, f"number {i} of many words", None, "a", 1, 2, 3, "x", "y", "z", 4) for i in range(6)]
    rows += [(None, "no id here", None, "b", 1, 2, 3, "x", "y", "z", 4)] * 2
    return spark.createDataFrame(rows, CLASHING)


def test_rows_sharing_an_id_are_mixed_one_by_one(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    planned = source_mix.mix(docs).agg(F.sum("taken")).first()[0]
    words = sum(len(brute.SPACED.findall(r.text)) for r in mixed.collect())
    assert words == planned


def test_without_known_languages_all_documents_stay(spark, docs):
    assert corpus_pipeline.known_language(spark, docs, "").count() == 8


def test_a_long_text_of_one_pattern_needs_bounded_memory():
    size = 5_000_000
    run = [{"state": suffix_dedup.OPEN, "start": 0, "windows": size - suffix_dedup.SPAN + 1,
            "anchor": 0, "crowded": 1}]
    kind = pa.list_(pa.struct([(k, pa.int32()) for k in run[0]]))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1]), pa.array(["-" * size]), pa.array([run], kind)],
        names=["doc_id", "text", "runs"])
    tracemalloc.start()
    windows = sum(sum(b.column("windows").to_pylist())
                  for b in suffix_dedup._open_suffixes([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert windows == run[0]["windows"] and peak < 100 << 20


def test_one_pattern_repeats_itself_and_others(spark):
    texts = ["-" * 70_000, "ab" * 300, "-" * 150, "x" * 120 + "-" * 100]
    found = suffix_dedup.cut_repeats(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"))
    ours = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()}
    assert ours == {i: v[:3] for i, v in brute.repeated_passages(list(enumerate(texts))).items()}


def test_the_pipeline_turns_documents_into_token_files(spark, tmp_path):
    english = "the cat sat on the mat and looked at the small bird in the old tree number "
    german = "der hund lief schnell durch den wald und suchte nach einem alten knochen nummer "
    rows = [(i, (german if i % 2 else english) * 3 + " ".join(f"w{i}x{j}" for j in range(40)),
             "de" if i % 2 else "en", "ab"[i % 3 > 0], 1) for i in range(30)]
    rows += [(100, rows[0][1], "en", "a", 1), (101, "12 34", None, "a", 1), (102, None, None, "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(f"w4x{j}" for j in range(12)))], "item_id long, text string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert ids <= set(range(30)) and len(ids) > 10
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(o.n_tokens for o in ordered[:i])
                                          for i in range(len(ordered))]


@pytest.mark.parametrize(("before", "after"), [("10000", 1_000), ("0", 1_000), ("3", 3)])
def test_steps_hand_few_documents_to_a_worker_at_once(spark, before, after):
    usual = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
    try:
        for _, step in corpus_pipeline.STAGES:
            assert step.__wrapped__
        seen = corpus_pipeline.in_small_batches(
            lambda spark, docs, data_dir: int(spark.conf.get(corpus_pipeline.BATCH_ROWS)))
        assert seen(spark, None, "") == after
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, usual)
