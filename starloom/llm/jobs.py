"""The operators of this package, each applied to a whole table of a data folder.

Every job takes a session and the folder that holds ``<table>.parquet``.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    bpe, embedding_dedup, fill_in_middle, language, lexical_search, line_dedup, mixing, neighbours, quality, simhash,
    token_counts, token_files, toxicity,
)
from starloom.runtime import new_run_dir

#: Every so many ids one is a search query.
QUERY_STEP = 50
#: One in so many labelled documents is held out of training.
FOLDS = 5
#: Written after each document in token files.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document has and loses to shared-line removal, and a digest of what stays."""
    out = line_dedup.drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the near-duplicate group it belongs to."""
    out = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                      "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, and its worst sentence; a fifth of the labels stays out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labelled = docs.join(table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id").where(~held_out)
    out = toxicity.score(docs, *toxicity.train(labelled))
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                      "worst")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and say where each document's ids lie."""
    path = new_run_dir(spark, "token-files")
    definition = bpe.read_definition(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_tokens(table(spark, data_dir, "documents"), path, definition, END_ID)
    return token_files.token_checksums(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    rows = table(spark, data_dir, "embeddings")
    return neighbours.search(neighbours.build_index(rows), rows.where(F.col("vec_id") % QUERY_STEP == 0))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document, for budgets that need counts but no ids."""
    pieces = token_counts.piece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, data_dir, "documents").select("doc_id", "text"), pieces)\
        .select("doc_id", "n_words", "n_tokens")


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    out = quality.score(docs, quality.train(docs, table(spark, data_dir, "labels")))
    return out.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding at cosine 0.9 or more, its group, and whether it stands for the group."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    out = mixing.mix(table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "size", "source_size", "target", mixing.words_taken().alias("taken"),
                      "source")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    definition = bpe.read_definition(tokenizer_file("word_bpe_49k.json"))
    return bpe.round_trip(table(spark, data_dir, "documents").select("doc_id", "text"), definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to find leaked test questions."""
    out = lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return out.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and reordered for fill-in-the-middle training, and digests of it and of the way back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle.restore(fill_in_middle.rearrange(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by profiles of the labelled ones; a fifth of the documents stays out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    out = language.identify(docs.select("doc_id", "text"), language.train(docs.where(~held_out)))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
