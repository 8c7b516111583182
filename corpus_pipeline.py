"""From raw documents to shards of training text: the stages in order, each on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.decontaminate import find_contamination
from tallybook.llm.jobs import LEAST_GOOD, rated_model
from tallybook.llm.mixing import repeat_to_weights
from tallybook.llm.near_duplicates import near_duplicates
from tallybook.llm.quality import GOOD, keep_graded
from tallybook.llm.sharding import assign_shards
from tallybook.plans.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the ratings in ``labels``, rejects.

    Documents without text or without letters get the model's grade for no features.
    """
    model = rated_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_graded(docs, model, GOOD, LEAST_GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles of five words.

    Documents without words are linked with nothing and stay, as do all rows with a null id.  Rows
    that repeat an id are told apart by their texts; of those that repeat both, one stays.
    """
    counts = docs.filter("doc_id is not null").groupBy("doc_id").count()
    repeated = materialize(counts.filter("count > 1").select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    keyed = docs.join(repeated, F.col("doc_id") == F.col("repeated_id"), "left")
    # Above all usual ids, so that a document with an id of its own is kept first.
    version = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(1 << 62))
    keyed = keyed.withColumn("row_id", F.when(F.col("repeated_id").isNull(), F.col("doc_id")).otherwise(version))
    found = near_duplicates(keyed.select(F.col("row_id").alias("doc_id"), "text"), shingle_words=5, percent=80)
    copies = materialize(found.filter("not kept").select(F.col("doc_id").alias("row_id")).distinct(), "near-duplicates")
    rest = keyed.join(copies, "row_id", "left_anti")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.filter("repeated_id is not null").dropDuplicates(["row_id"])
    return rest.filter("repeated_id is null").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of an item in ``benchmark``.

    Null texts have no words and stay.  Repeated rows share one fate, and rows of one id are told apart by their texts.
    """
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window_words=10)
    hit = materialize(found.filter("n_hit > 0").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"])
    return docs.join(hit, same, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have weights 1, 2, 3 in turn.

    A null source is a source like any other.  Null and blank texts have no words and aren't drawn.  Rows that repeat id
    and text are drawn together; an empty table stays empty.
    """
    return repeat_to_weights(docs, weights=(1, 2, 3), most=3)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their texts, and the shard and slot of each, in 24 shards of nearly equal bytes.

    Copies of one document, rows with a null or repeated id and null texts each have a slot of their own.  An empty table
    gives no rows.
    """
    return assign_shards(docs, shards=24, whole=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_to_weights),
    ("shards", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
