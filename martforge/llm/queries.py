"""Each operator applied to whole tables: functions of (spark, folder), where the folder holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.context_tree import score_documents
from martforge.llm.decontamination import find_contamination
from martforge.llm.html_wrapper import main_texts
from martforge.llm.licences import known_licences, licence_matches
from martforge.llm.mixture import mixed_documents
from martforge.llm.quality_classifier import QualityModel, fit_quality, quality_scores
from martforge.llm.repetition import repetition_report
from martforge.llm.similarity_join import near_duplicates
from martforge.llm.token_lengths import encoded_lengths, length_histogram
from martforge.llm.token_shards import read_token_shards, write_token_shards
from martforge.sources.workspace import new_run_folder

#: Weights of the sources in turn, the mix's share of all words, and how often a source may be read.
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = (3, 1, 2), 1.5, 2.0
#: One in so many labelled documents is held out from learning, and the least score of a good document.
HELD_OUT, GOOD_SCORE = 5, 0.3
#: One in so many documents is held out from the language model.
LANGUAGE_HELD_OUT = 7
#: The id that ends each document in token shards.
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices among its lines."""
    return licence_matches(table(spark, folder, "documents"), known_licences(spark))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, and whether it is kept."""
    return repetition_report(table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of the corpus for every context limit."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(encoded_lengths(table(spark, folder, "documents"), ranks))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixed_documents(table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def _id_remainder(divisor: int) -> Column:
    """CRC-32 of the document's id, written as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """The classifier learned from the labelled documents that are not held out."""
    labels = table(spark, folder, "labels").where(_id_remainder(HELD_OUT) != 0)
    return fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and whether it counts as good."""
    docs = table(spark, folder, "documents")
    scores = quality_scores(docs, quality_model(spark, docs, folder))
    held_out = F.coalesce(_id_remainder(HELD_OUT) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold copies of, whole or edited."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: the class of each document and its number of links."""
    return near_duplicates(table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is to a model of the others, and by its word counts alone."""
    docs = table(spark, folder, "documents")
    held_out = _id_remainder(LANGUAGE_HELD_OUT) == 2
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_texts(table(spark, folder, "pages"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards of token ids, read them back, and give each document's place, length and checksum."""
    path = new_run_folder(spark, "token-shards")
    write_token_shards(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    stored = read_token_shards(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
