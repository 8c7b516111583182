"""The text jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.byte_pairs import decode_tokens, encode_texts
from tallybook.llm.decontaminate import find_contamination
from tallybook.llm.exact_duplicates import exact_duplicates
from tallybook.llm.main_text import extract_main_text
from tallybook.llm.mixing import mix_sources
from tallybook.llm.near_duplicates import near_duplicates
from tallybook.llm.quality import GOOD, POOR, GradeModel, combined_grade, fit_grades, grade_documents
from tallybook.llm.repeated_passages import repeated_passages
from tallybook.llm.sharding import assign_shards
from tallybook.llm.web_archive import archive_folder, read_archives, write_archives
from tallybook.plans.storage import materialize
from tallybook.session import ensure_checkpoint_dir

# A document is kept unless the model is fairly sure that it isn't good.
LEAST_GOOD = 0.15


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among all documents, and the one of each group that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"), weights=(1, 2, 3), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of nearly equal bytes."""
    shards = assign_shards(_table(spark, folder, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and list one row per record."""
    target = archive_folder(ensure_checkpoint_dir(spark))
    chunks = read_archives(write_archives(_table(spark, folder, "pages"), target))
    return chunks.filter("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window_words=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 13 or more words of an earlier one."""
    return repeated_passages(_table(spark, folder, "documents"), window_words=13).drop("spans")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    return keep_good(grade_documents(docs, rated_model(docs, _table(spark, folder, "labels"))))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of ids and decoded bytes.

    ``vocabulary`` is a file of ranks; by default the one for many languages in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = materialize(encode_texts(_table(spark, folder, "documents"), vocabulary), "token-ids")
    texts = decode_tokens(encoded, vocabulary)
    return texts.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rated_model(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Model of harmful, poor and good documents from the ratings ``quality`` and ``toxic``."""
    ratings = labels.select("doc_id", combined_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return fit_grades(docs, ratings, levels=GOOD + 1)


def keep_good(grades: DataFrame) -> DataFrame:
    """Mark the documents whose probability of being good reaches ``LEAST_GOOD``."""
    good = F.col("at_least")[GOOD - 1]
    return grades.select("doc_id", "expected_grade", F.col("at_least")[POOR - 1].alias("p_not_harmful"), good.alias("p_good"), (good >= LEAST_GOOD).alias("kept"))
