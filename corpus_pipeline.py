"""From raw documents to training tokens: filter, deduplicate, mix and tokenise.

Each stage takes the documents that the stage before it kept and returns those it
keeps, with all their columns; the last returns tokens.  ``run`` writes every
stage's result as Parquet beside the checkpoints and reads it back, so that a lost
executor costs one stage's work at most.  An empty table passes through all stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import checkpoint_dir
from llm import bpe, language, mixing, simhash, toxicity
from llm.common import read_table
from llm.queries import default_tokenizer

#: A document whose likeliest language is less likely than this is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; those without a letter go."""
    network = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    marked = docs.withColumn("_language", language.language(F.col("text"), network))
    kept = (F.col("_language.lang_pred") != language.UNKNOWN) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)
    return marked.where(kept).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model of the labelled ones."""
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    marked = docs.withColumn("_toxicity", toxicity.toxicity(F.col("text"), model))
    return marked.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, whether or not it has an id of its own."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their sources' shares of the mix take them."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encode_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the tokens."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
