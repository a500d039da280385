"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. Its result is written as Parquet, and the next
stage reads it from there. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from workforce.llm import near_duplicates, packing, private_data, quality_rules, toxicity
from workforce.llm.storage import written
from workforce.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and lines that many documents of a host share."""
    return quality_rules.clean_documents(docs)


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    chain = toxicity.train_chain(docs, read_table(spark, sf_dir, "labels"), ["quality", "toxic"])
    return toxicity.drop_toxic(docs, chain, "toxic")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select("doc_id", "text", "lang", "source", "n_chars")


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private_data.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of one length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("toxicity", toxic), ("near_dedup", near_dedup), ("pii", pii), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
