"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, base_dir) and works on all that the stage before
it kept. All but the last return the columns of ``documents``; the last returns
token sequences. The result of each is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geopulse.llm import exact_dedup, jaccard, mixing, packing, toxicity
from geopulse.llm.common import read, written


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic; those without text stay."""
    labels, every = read(spark, base_dir, "labels"), read(spark, base_dir, "documents")
    return toxicity.drop_toxic(docs, toxicity.train(every, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each distinct text, the one with the largest id."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word n-grams."""
    return jaccard.drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix of sources by weight, in its order; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, laid out in sequences of 4096.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_texts(docs, path, end_id=2)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", keep_one_copy),
    ("near-duplicate dedup", keep_one_near_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
