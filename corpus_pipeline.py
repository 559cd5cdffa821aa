"""Prepares a document table for training: keeps texts in a known language, one of each group of near
duplicates, and none that repeats benchmark items; masks personal data; and encodes what is left.

The stages take documents with any further columns, whatever their names, and pass them on up to the last.
An empty table stays empty through all of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.byte_bpe import read_ranks, tokenize
from banklens.llm.decontamination import benchmark_hits
from banklens.llm.language import UNDETERMINED, identify_languages, train_languages
from banklens.llm.near_duplicates import keep_one_of_each_group
from banklens.llm.personal_data import find_personal_data, train_field
from banklens.llm.tables import broadcast_if_small, documents, free_name, materialize, row_key


def _free_of(docs: DataFrame, names: list[str]) -> tuple[DataFrame, list]:
    """``docs`` with other names for the columns that an operator would add again, and the columns as they were."""
    renamed = docs
    for name in names:
        renamed = renamed.withColumnsRenamed({c: free_name(renamed, c) for c in renamed.columns if c.lower() == name})
    return renamed, [F.col(f"`{new}`").alias(old) for new, old in zip(renamed.columns, docs.columns)]


def set_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language; ``lang`` becomes the predicted one.  Null texts and texts without a letter go."""
    renamed, columns = _free_of(docs, ["lang_pred", "score"])
    found = identify_languages(renamed, train_languages(docs), renamed.columns).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, once if it is repeated."""
    return keep_one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item; all others stay as they are."""
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, row_key())
    hits = benchmark_hits(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    dirty = materialize(hits.where("contaminated").select(F.col("doc_id").alias(key)).distinct(), "corpus")
    return keyed.join(broadcast_if_small(dirty), key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each piece of personal data; ``n_chars`` follows the new text.  No document goes."""
    renamed, columns = _free_of(docs, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "redacted"])
    found = find_personal_data(renamed, train_field(docs), renamed.columns)
    return found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}).select(*columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and digests of the ids and of the decoded bytes.  A null text has no tokens."""
    return tokenize(docs, read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", set_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written to the
    shared folder and read back by the next."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
