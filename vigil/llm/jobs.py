"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.chat import speaker_views
from vigil.llm.collocations import collocations
from vigil.llm.contamination import benchmark_hits
from vigil.llm.mixing import mix_sources
from vigil.llm.packing import pack
from vigil.llm.language_model import score_texts
from vigil.llm.near_duplicates import near_duplicate_groups
from vigil.llm.pages import main_text
from vigil.llm.passages import remove_repeated_passages
from vigil.llm.quality import quality_rules, words
from vigil.llm.token_counts import token_count


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    documents = read(spark, data_dir, "documents")
    counts = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(documents, "text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of test items, and of which items."""
    hits = benchmark_hits(read(spark, data_dir, "benchmark"), F.col("text"))
    found = read(spark, data_dir, "documents").select("doc_id", hits.alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    pieces = pack(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    judged = quality_rules(read(spark, data_dir, "documents"))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def chat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training chat from the view of each of its speakers."""
    return speaker_views(read(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in an earlier one, and the digest of the rest."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    rest = remove_repeated_passages(documents).select("doc_id", "unique.*")
    kept = words(F.coalesce("text", F.lit("")))
    return rest.select(
        "doc_id",
        (F.size(kept) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model that has not seen a tenth of them."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    documents = read(spark, data_dir, "documents")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = documents.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, (5, 2, 1))), turn % 3))
    taken = F.aggregate("places", F.lit(0).cast("long"), lambda n, place: n + place["n_words"])
    return mix_sources(documents, weights).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read(spark, data_dir, "documents"))
