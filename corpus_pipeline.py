"""From raw documents to token ids: quality, shared lines, near duplicates, source mix, encoding.

Each stage takes (spark, docs, data folder) and works on all that the one before
kept.  ``run`` writes each stage's result to the shared folder and goes on from
there, so a lost executor costs no more than the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, line_dedup, mixing, quality, simhash
from starloom.llm.jobs import table, tokenizer_file
from starloom.runtime import staged


def keep_good_pages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops pages that are more likely bad than good."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return quality.score(docs, model).where("quality_score >= 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that three or more documents share out of all but one."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    definition = bpe.read_definition(tokenizer_file("word_bpe_49k.json"))
    return bpe.round_trip(docs.select("doc_id", "source", "text"), definition).drop("text")


STAGES = [
    ("quality", keep_good_pages),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
