"""The text pipeline: documents in, tokenised training text out.

Each stage takes (spark, docs, folder) and works on all rows that the stage
before it kept.  ``run`` writes every stage's result to the cluster's shared
folder and reads it again, so that a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adresreg.llm import language_id, near_duplicates, secret_scan, sentencepiece_transducer, source_mixing
from adresreg.llm.tables import read_table, store_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; set ``lang`` for the others."""
    return language_id.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's text as often as its weight asks for."""
    return source_mixing.mixed_documents(docs, source_mixing.LONG_BLOCK)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with a SentencePiece model."""
    return sentencepiece_transducer.encode_and_decode(docs, sentencepiece_transducer.read_model())


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
