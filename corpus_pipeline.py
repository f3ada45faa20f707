"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` that takes what its predecessor
kept and, but for the last, returns documents with the same columns. :func:`run` writes each result
as Parquet to the shared checkpoint folder before the next stage reads it, so a stage starts from
files and a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, secret_scan, shingle_join, toxicity
from quarry.llm.jobs import table, tokenizer
from quarry.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, learnt from the labels."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(model.score("text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 5-word shingles at a similarity of 0.8 or more.

    The document with the smallest doc_id stays. Texts without words all stay.
    """
    folder = scratch_path(spark, "near-duplicates")
    first = Window.partitionBy("component").orderBy("doc_id", "set")
    # Groups are told apart by component; most have one document and need no further look.
    (shingle_join.link(docs, "doc_id", "text", size=5, percent=80)
     .where("set is not null and component is not null")
     .withColumn("nth", F.row_number().over(first)).withColumn("last", F.max("nth").over(
         Window.partitionBy("component")))
     .where("last > 1").select(F.col("doc_id").alias("_id"), F.col("set").alias("_set"), "nth")
     .write.parquet(folder))
    grouped = spark.read.parquet(folder)
    ids = grouped.select("_id").distinct()
    alone = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
    # Rows can share a doc_id, so a row is known by its set of shingles as well.
    found = (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
             .withColumn("_content", shingle_join.digests("text", 5)["set"]))
    chosen = found.join(grouped.where("nth = 1"), F.col("doc_id").eqNullSafe(F.col("_id"))
                        & (F.col("_content") == F.col("_set")), "left_semi")
    # The same row may be there several times.
    kept = chosen.dropDuplicates(["doc_id", "_content"]).select(*alone.columns)
    other = found.join(grouped, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & F.col("_content").eqNullSafe(F.col("_set")), "left_anti")
    return alone.unionByName(kept).unionByName(other.select(*alone.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    A stock phrase is no passage: a document goes if it has half of an item with six words in
    common, which is more than slots leave of one phrase, or any 13 words in common at one place.
    """
    folder = scratch_path(spark, "leaks")
    (decontamination.contaminated(docs, table(spark, data_dir, "benchmark"), "doc_id", "text",
                                  "item_id", "text")
     .where("n_same >= 13 or n_same >= 6 and share >= 0.5")
     .select(F.col("doc").alias("_id")).distinct().write.parquet(folder))
    return docs.join(spark.read.parquet(folder), F.col("doc_id").eqNullSafe(F.col("_id")),
                     "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and n_chars counted anew."""
    findings = secret_scan.scan(docs, "text", scratch_path(spark, "secret-ledger"))
    masked = secret_scan.join_back(docs, "text", findings, "_spans").withColumn(
        "text", secret_scan.redact("text", "_spans"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    file = tokenizer("byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", "lang", "source", text.alias("text"),
                        bpe.round_trip("text", file).alias("both"))
            .select("doc_id", "lang", "source", F.col("both.ids").alias("token_ids"),
                    F.size("both.ids").alias("n_tokens"),
                    (F.col("both.text") == F.col("text")).alias("exact")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result of the last one."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
