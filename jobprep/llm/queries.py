"""Jobs over a folder of tables, one per operator: ``(spark, tables_dir) -> DataFrame``.

Tokenizer files are taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import read_table
from jobprep.llm import (
    collocations, lines, mixing, multi_index, packing, quality, repeats, simhash, token_counts, token_store, word_bpe,
)

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]  # taken in turn by the sources in order of their names
GOOD_SCORE = 0.3
REPEATED_WORDS = 5  # a shorter run of lines goes only as a header or footer
TOKEN_LIMIT = 4096
STORE_END_ID = 2
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that sources reach target shares of all words; ``taken`` counts repeats."""
    mix = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = multi_index.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def quality_ranker(docs: DataFrame, labels: DataFrame) -> quality.PairwiseRanker:
    """A ranker for the ``quality`` labels, learned without the fifth of the ids that is held out."""
    seen = labels.where(~held_out(F.col("doc_id")))
    return quality.train(docs, seen, F.col("quality") == 1, at_cut=GOOD_SCORE)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good."""
    docs = read_table(spark, tables_dir, "documents")
    ranker = quality_ranker(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(ranker, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits a context of ``TOKEN_LIMIT`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_budget(F.col("text"), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT).alias("t"),
    )
    return counted.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "t.fitting_chars")


def token_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to indexed binary shards and read every document back."""
    store = token_store.write_store(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), STORE_END_ID)
    return token_store.read_documents(store).withColumnRenamed("id", "doc_id")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur more than once."""
    cut = repeats.cut_repeats(read_table(spark, tables_dir, "documents"), length=200)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = word_bpe.encoded_digests(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, tables_dir, "documents").select("doc_id", encoded.alias("e")).select("doc_id", "e.*")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier text, and which lines went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs, min_words=REPEATED_WORDS, spans="removed_lines", edges=True)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of ``SEQUENCE_TOKENS`` tokens; only longer ones are cut."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return packing.packed(pieces, SEQUENCE_TOKENS).select(
        F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most rather than apart."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=30, covered=80, top=2000)
