"""From raw documents to token files in five steps, each written to shared storage in between.

1. drop documents whose language cannot be told,
2. keep one document of every group of near duplicates,
3. cut benchmark passages out of the texts,
4. mix the sources to their target weights,
5. encode the mix into packed token files and return their index.

A step takes ``(spark, docs, data_dir)``; all but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import decontaminate, jobs, language_id, simhash_dedup, source_mix
from questlog.llm.storage import stored

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents that Spark hands to a Python worker at once, at most.
BATCH_DOCUMENTS = 1_000

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(step: Step) -> Step:
    """``step`` with whole documents going to Python workers a few at a time.

    Spark's usual 10,000 rows are meant for narrow rows; of documents they take tens of megabytes,
    several times over in the executor and in each worker. The setting stays, since a step's
    result is computed when it is written.
    """

    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        rows = int(spark.conf.get(BATCH_ROWS))
        if not 0 < rows <= BATCH_DOCUMENTS:
            spark.conf.set(BATCH_ROWS, str(BATCH_DOCUMENTS))
        return step(spark, docs, data_dir)

    return run_step


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    samples = language_id.sample_languages(docs)
    # Where no document states its language there is nothing to tell languages by.
    return language_id.keep_identified(docs, samples) if samples else docs


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _recounted(decontaminate.remove_benchmark_passages(docs, items))


@in_small_batches
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _recounted(source_mix.mixed_documents(docs))


@in_small_batches
def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jobs.encode_documents(spark, docs)


def _recounted(docs: DataFrame) -> DataFrame:
    """Texts may have been cut, so their stated length is taken anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every step to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
