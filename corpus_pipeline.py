"""From raw documents to token ids: the steps in order, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.mixing import mix_documents
from farebox.llm.pieces import PieceModel, with_pieces
from farebox.llm.privacy import secret_key, without_personal_data
from farebox.llm.simhash import without_near_copies
from farebox.llm.toxicity import train_on, without_toxic
from farebox.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones rejects go."""
    return without_toxic(docs, train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays, by fingerprints of 3-word sequences at most 3 bits apart."""
    return without_near_copies(docs, shingle=3, most_bits=3)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and secrets get surrogates."""
    return without_personal_data(docs, secret_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources weigh 1, 2 and 3 in turn; documents of scarce sources repeat up to 3 times."""
    return mix_documents(docs, [1, 2, 3])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, with the text decoded from them."""
    return with_pieces(docs, PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents; each result is a Parquet table in the session's shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
