"""Turn raw documents into token ids for training: filter, deduplicate, mix, encode.

Each stage is ``(spark, docs, tables_dir) -> DataFrame``.  ``run`` writes every stage's result to the shared work
folder and reads it back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import read_table
from jobprep.llm import lines, mixing, quality, queries, rows, simhash, word_bpe


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranker, learned from the labelled ones among them, rejects."""
    ranker = queries.quality_ranker(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(ranker, F.col("text")) >= queries.GOOD_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that repeat earlier text.  A document that had nothing else goes."""
    spans = rows.fresh(docs, "_cut")
    cut = lines.without_repeated_lines(docs, min_words=queries.REPEATED_WORDS, spans=spans, edges=True)
    kept = cut.where((F.size(spans) == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target share of all words needs."""
    return mixing.mixed(docs, queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = word_bpe.token_ids(F.col("text"), queries.tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = rows.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
