"""The operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import checkpoint_dir
from llm import bpe, inner_product, jaccard, language, mixing, neighbours, phrases, scoring, sharding, simhash, toxicity, warc
from llm.common import read_table


def default_tokenizer() -> str:
    """The tokenizer file with marked word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, for comparison with another tokenizer."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector, by cosine."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    return inner_product.highest(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints and list what the archives hold."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid4()}"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.place_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    return language.identify_documents(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word model of four fifths of them."""
    return scoring.score_documents(read_table(spark, data_dir, "documents"))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in the documents of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def documents_with_similar_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by nine tenths or more."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))
