"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

Tables are read from ``<data_dir>/<name>.parquet``. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, collocations, decontamination, neighbours, page_text, piece_counts, repeats,
                        secret_scan, shingle_join, token_alignment, token_files, toxicity, url_rules)
from quarry.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again, as digests.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256.
    A null text counts as empty.
    """
    file = tokenizer("byte_bpe_50k.json")
    both = table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip("text", file).alias("both"))
    return both.select(
        "doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("both.ids", ","), 256).alias("ids_sha256"),
        F.sha2("both.text", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    return table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        piece_counts.count_tokens("text", tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records in doc_id order, and read them back.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id 1),
    ids_crc32 (of the ids as 32-bit little-endian integers).
    """
    files = token_files.write(table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id",
                              "text", token_files.encoder(tokenizer("word_bpe_49k.json"), end_id=1),
                              scratch_path(spark, "token-ids"), width=2)
    return token_files.read(files).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("data").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, found through a new ledger.

    Columns: doc_id, counts by kind, the spans written kind:start:end and joined by commas, and
    the SHA-256 of that.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    findings = secret_scan.scan(docs, "text", scratch_path(spark, "secret-ledger"))
    found = secret_scan.join_back(docs, "text", findings, "found").drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5), and the nearest
    labelled examples as evidence.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    # A null id belongs to no fold and counts as not held out.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out), "doc_id", "text",
                         "toxic")
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: doc_id, item_id, at, n_windows."""
    return decontamination.contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"),
        "doc_id", "text", "item_id", "text",
    ).select("doc", "item", "at", "n_windows").withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, "url", "html", "text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 4-word shingles at a Jaccard similarity of 0.85 or more.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).
    """
    return shingle_join.link(table(spark, data_dir, "documents"), "doc_id", "text", size=4,
                             percent=85).select("doc_id", "n_shingles",
                                             F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows, by inner product, of every row whose vec_id is divisible by 20.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    return neighbours.search(
        table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0,
    ).withColumnsRenamed({"query": "query_id", "key": "vec_id"})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that other documents have too: doc_id, start, n_words."""
    return repeats.passages(table(spark, data_dir, "documents"), "doc_id", "text",
                            ).withColumnRenamed("doc", "doc_id")


# Allow and block rules by host and beginning of the path.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the rules above: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, "url", rules).select("page_id", "judged.*")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers over the same text, for every document.

    Columns: doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping tokens), n_best (links that
    are the most frequent of their b id), count_sum (how often the links' id pairs occur in the whole
    corpus) and groups_sha256.
    """
    folder = scratch_path(spark, "token-alignment")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    (token_alignment.align(docs, "text", tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
     # Documents can share an id, so each gets a number that stays once it is written.
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
             F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
             "links").write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    token_alignment.link_counts(aligned).write.parquet(f"{folder}/counts")
    agreed = token_alignment.agreement(aligned, spark.read.parquet(f"{folder}/counts"), "row")
    return aligned.join(agreed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(
        table(spark, data_dir, "documents"), "text", "lang", scratch_path(spark, "collocations"),
    ).withColumnRenamed("grp", "lang")
