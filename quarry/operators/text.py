"""Text statistics and indexes: word counts, field counts, term indexes, co-occurrence.

Every operator is a lazy plan of built-in expressions: tokens come from
``regexp_extract_all`` inside the scan stage, counts use partial (map-side)
aggregation, and posting lists are built with ``collect_list`` after the
per-document counts are reduced. Only line offsets need a per-row Arrow function,
because a prefix sum inside one row has no built-in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import (
    STOP_WORDS, base_name, fields_of_lines, index_terms, lines_lf, whitespace_tokens)
from quarry.operators.sizing import broadcast_if_small
from quarry.session import checkpoint_root


def word_count(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """Count whitespace tokens kept exactly as written -> ``word, n``."""
    return (docs.select(F.explode(whitespace_tokens(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def field_count(docs: DataFrame, text_col: str = "body", sep: str = ",") -> DataFrame:
    """Count delimited fields over all lines of all texts -> ``field, n``.

    Lines end at LF, CRLF or a lone CR; fields are neither trimmed nor unquoted,
    and empty fields count.
    """
    return (docs.select(F.explode(fields_of_lines(text_col, sep)).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("n")))


def file_lines(docs: DataFrame, id_col: str = "file_id", path_col: str = "path",
               text_col: str = "body") -> DataFrame:
    """One row per line, tagged with the file's base name -> ``file_id, file_name, line_no, line``."""
    return (docs.select(F.col(id_col).alias("file_id"),
                        base_name(path_col).alias("file_name"),
                        F.posexplode(lines_lf(text_col)).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("bigint")))


_OFFSET_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())])


def _offset_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rb in batches:
        ids = rb.column(0)
        lists = pc.split_pattern(rb.column(1), "\n")
        flat = pc.list_flatten(lists)
        if len(flat) == 0:
            continue
        parent = pc.list_parent_indices(lists).to_numpy()
        starts = lists.offsets.to_numpy()[parent]
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()[parent]
        index = np.arange(len(flat)) - starts
        is_last = index == sizes - 1
        nbytes = pc.binary_length(flat).to_numpy().astype(np.int64) + 1
        before = np.cumsum(nbytes) - nbytes
        offsets = before - before[starts]
        # A CR right before an LF belongs to the line end, not to the line.
        stripped = pc.replace_substring_regex(flat, "\r$", "")
        text = pc.if_else(pa.array(~is_last), stripped, flat)
        # The piece after a final LF (or of an empty text) is not a line.
        keep = ~(is_last & (pc.binary_length(flat).to_numpy() == 0))
        yield pa.RecordBatch.from_arrays(
            [pc.take(ids, pa.array(parent)).filter(pa.array(keep)),
             pa.array(index[keep], pa.int64()),
             pa.array(offsets[keep], pa.int64()),
             text.filter(pa.array(keep))],
            schema=pa.schema([("doc_id", pa.int64()), ("line_no", pa.int64()),
                              ("offset", pa.int64()), ("line", pa.string())]))


def line_offsets(docs: DataFrame, id_col: str = "file_id", text_col: str = "body") -> DataFrame:
    """Each line with the UTF-8 byte offset of its first character -> ``doc_id, line_no, offset, line``.

    Lines split at LF; a CR before the LF is dropped from the text but counted
    in later offsets. The prefix sum runs per row in Arrow, so no shuffle or
    window over the lines is needed.
    """
    src = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                      F.col(text_col).alias("text"))
    return src.mapInArrow(_offset_batches, _OFFSET_SCHEMA)


def terms(docs: DataFrame, id_col: str = "file_id", text_col: str = "body",
          stop_words: Iterable[str] | DataFrame | None = None,
          pattern: str | None = None) -> DataFrame:
    """Lower-cased index terms numbered by position, stop words removed -> ``<id_col>, pos, term``.

    Positions count every run before stop words are dropped, so gaps show them.
    ``stop_words`` is a list (filtered inline) or a one-column table of words
    (joined, broadcast when small).
    """
    tok = index_terms(text_col) if pattern is None else index_terms(text_col, pattern)
    out = (docs.select(F.col(id_col), F.posexplode(tok).alias("pos", "term"))
           .withColumn("pos", F.col("pos").cast("bigint")))
    return drop_stop_words(out, "term", STOP_WORDS if stop_words is None else stop_words)


def drop_stop_words(df: DataFrame, col: str, stop_words: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(stop_words, DataFrame):
        words = stop_words.select(F.col(stop_words.columns[0]).alias(col)).distinct()
        return df.join(broadcast_if_small(words), on=col, how="left_anti")
    words = list(stop_words)
    return df.filter(~F.col(col).isin(words)) if words else df


def term_frequencies(docs: DataFrame, id_col: str = "file_id", text_col: str = "body",
                     stop_words: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Occurrences of each index term in each document -> ``term, <id_col>, tf``."""
    return (terms(docs, id_col, text_col, stop_words)
            .groupBy("term", id_col).agg(F.count(F.lit(1)).alias("tf")))


def inverted_index(docs: DataFrame, id_col: str = "file_id", text_col: str = "body",
                   stop_words: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Per term, document-ordered ``(doc, tf)`` postings and the corpus total -> ``term, postings, total``."""
    tf = term_frequencies(docs, id_col, text_col, stop_words)
    return postings_from_tf(tf, id_col)


def postings_from_tf(tf: DataFrame, id_col: str = "file_id") -> DataFrame:
    return (tf.groupBy("term")
            .agg(F.sort_array(F.collect_list(
                F.struct(F.col(id_col).alias("doc"), F.col("tf").alias("tf")))).alias("postings"),
                 F.sum("tf").alias("total")))


def posting_lines(index: DataFrame) -> DataFrame:
    """Render an index as ``term<TAB><doc,tf>;...<total,n>.`` lines -> ``term, line``."""
    entries = F.transform("postings", lambda p: F.format_string("<%d,%d>;", p["doc"], p["tf"]))
    line = F.concat(F.col("term"), F.lit("\t"), F.array_join(entries, ""),
                    F.lit("<total,"), F.col("total").cast("string"), F.lit(">."))
    return index.select("term", line.alias("line"))


def positional_index(docs: DataFrame, id_col: str = "file_id", text_col: str = "body") -> DataFrame:
    """Every whitespace token with ``(doc, offset of its line)`` postings -> ``word, postings``.

    Repeats on one line stay as separate entries; postings are sorted by doc, then offset.
    """
    occ = (line_offsets(docs, id_col, text_col)
           .select("doc_id", "offset", F.explode(whitespace_tokens("line")).alias("word")))
    return (occ.groupBy("word")
            .agg(F.sort_array(F.collect_list(
                F.struct(F.col("doc_id").alias("doc"), F.col("offset").alias("offset"))))
                .alias("postings")))


def cooccurrence(docs: DataFrame, window: int = 3, text_col: str = "body") -> DataFrame:
    """Unordered word pairs within ``window`` tokens of each other in one text -> ``a, b, n``.

    Each position pair ``i < j`` with ``j - i < window`` counts once; the pairs
    are formed inside each row from shifted slices of its token array, so only
    the pair counts are shuffled.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    toks = docs.select(whitespace_tokens(text_col).alias("tok")).filter(F.size("tok") > 1)
    shifted = [F.arrays_zip(F.col("tok").alias("x"),
                            F.slice("tok", d + 1, F.greatest(F.size("tok") - d, F.lit(1)))
                            .alias("y"))
               for d in range(1, window)]
    pairs = toks.select(F.explode(F.flatten(F.array(*[
        F.filter(z, lambda e: e["y"].isNotNull()) for z in shifted]))).alias("p"))
    return (pairs.select(F.least(F.col("p.x"), F.col("p.y")).alias("a"),
                         F.greatest(F.col("p.x"), F.col("p.y")).alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def latest_versions(df: DataFrame, key: str, order_cols: list[str],
                    value_cols: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_cols`` (lexicographic).

    ``max_by`` is a partial aggregate, so a key with many versions is reduced
    on the map side before the shuffle. The result does not depend on row order,
    which makes merging the same rows again a no-op.
    """
    vals = F.struct(*[F.col(c) for c in value_cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    return (df.groupBy(key).agg(F.max_by(vals, order).alias("_v"))
            .select(key, *[F.col("_v")[c].alias(c) for c in value_cols]))


def folder_of(path_col: str = "path", root: str = "corpus/") -> F.Column:
    """Folder of a path: the path without a leading ``root`` and without its last component."""
    p = F.regexp_replace(F.col(path_col), "^" + root.replace("/", r"\/"), "")
    return F.regexp_replace(p, r"/[^/]*\z", "")


def approx_distinct_terms(docs: DataFrame, group: F.Column, text_col: str = "body",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct index terms per group -> ``group, distinct_terms``.

    Groups whose rows have no terms report exactly 0; one HLL buffer per group
    is merged across tasks, so skewed groups cost no more than small ones.
    """
    g = docs.select(group.alias("group"), F.explode_outer(index_terms(text_col)).alias("term"))
    return (g.groupBy("group")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))


def top_words(docs: DataFrame, k: int = 100, text_col: str = "body",
              min_share: float = 0.0) -> DataFrame:
    """The ``k`` most frequent whitespace tokens holding at least ``min_share`` of all tokens.

    -> ``word, n, rank``. Counts come from a partial aggregate (exact, so
    within any error bound); the total is one more aggregate over the counts,
    and the top-k is a bounded ``TakeOrderedAndProject``, never a global sort.
    """
    counts = word_count(docs, text_col)
    if min_share > 0:
        checkpoint_root(docs.sparkSession)
        counts = counts.checkpoint(eager=True)
        total = counts.agg(F.sum("n")).first()[0] or 0
        counts = counts.filter(F.col("n") >= F.lit(min_share * total))
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    return top.select("word", F.col("n").cast("double").alias("n"),
                      F.row_number().over(w).alias("rank"))
