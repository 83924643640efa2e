"""From raw documents to a training mix, in stages.

Each stage takes what the one before it kept, written as Parquet, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.decontamination import drop_contaminated
from martforge.llm.mixture import take_mixture
from martforge.llm.quality_classifier import keep_good
from martforge.llm.queries import GOOD_SCORE, MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, quality_model, table
from martforge.llm.repetition import keep_varied
from martforge.llm.similarity_join import keep_one_of_each
from martforge.sources.workspace import new_run_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones among them, accepts."""
    return keep_good(docs, quality_model(spark, docs, folder), GOOD_SCORE)


def little_repetition(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return keep_varied(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mix, with how much of each it reads."""
    return take_mixture(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", little_repetition),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``, with the tables beside it for labels and benchmarks."""
    docs = table(spark, folder, "documents")
    written = new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
