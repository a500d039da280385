"""The operators applied to the tables of a data folder.

Each function takes the session and the folder, and reads whole tables.
Tokenizer files come from the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm import (licences, near_duplicates, neighbours, packing, private_data, quality_rules, signature_trees,
                           toxicity, word_pieces)
from workforce.sources.tables import read_table


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, for checks of an index
    against exact search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest(vectors, vectors.where("vec_id % 100 = 0"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: counts and places."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, "")) - F.size(F.array_remove(kinds, x)) for x in private_data.KINDS]
    counts = [count.cast("long").alias(f"n_{kind}") for kind, count in zip(private_data.KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(private_data.joined_spans("base"), 256).alias("base_sha256"),
                        private_data.joined_spans(private_data.all_spans("base", "found")).alias("spans"),
                        F.size("found").cast("long").alias("n_discovered"))


def toxic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probably each document is toxic, given its predicted quality."""
    documents = read_table(spark, data_dir, "documents")
    chain = toxicity.train_chain(documents, read_table(spark, data_dir, "labels"), ["quality", "toxic"])
    return toxicity.score_documents(documents, chain).withColumn("is_toxic", F.col("p_toxic") >= 0.5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of which document fills each place of the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that are nearly word for word the same."""
    return signature_trees.group_similar(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document and whether it is worth keeping."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents")).withColumn(
        "removed_lines", F.size("removed_lines").cast("long"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as the pieces of a model, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return word_pieces.decode_documents(
        word_pieces.encode_documents(read_table(spark, data_dir, "documents"), model), model)


def document_licences(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Which documents are, as a whole, the text of a known licence."""
    return licences.scan_licences(documents, licences.known_licences(spark))
