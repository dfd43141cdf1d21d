"""From raw documents to training windows, in five stages.

Each stage works on what the one before kept. Results are written as Parquet and
read again, so a lost executor costs at most one stage's work.

    spark-submit corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, jobs, language, packing, quality, simhash
from reelrank.sources.tables import table_path
from reelrank.store import Store

#: Documents whose likeliest language has a smaller share than this are in none.
LEAST_LANGUAGE_SHARE = 0.34


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier finds poor."""
    return quality.keep_good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language the labelled ones have."""
    model = language.fit_language_model(language.labelled_sample(docs, "doc_id", "text", "lang"))
    if model is None:
        return docs
    found = language.text_language(model, F.col("text"))
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SHARE))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_into_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training windows with the documents left, similar ones together."""
    return packing.pack_documents(docs, jobs.tokenizer_path(jobs.PACKING_TOKENIZER), jobs.PACKING_END_ID)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents in ``data_dir``; returns the packed pieces."""
    store = Store.for_run(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(stage(spark, docs, data_dir), f"stage-{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("windows"), F.sum("length").alias("tokens")
    ).show()
