"""Text jobs over ``text_files``: counts, lines, term indexes, co-occurrence, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS
from quarry.operators import text as ops
from quarry.sources.files import write_lines
from quarry.sources.store import RoundStore, upsert_latest
from quarry.sources.tables import SCHEMAS, read_table

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts over every file version and copy."""
    return ops.word_count(_files(spark, data_dir))


WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files)
GROUP BY word
"""


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: read text files (fixed schema) and write ``word<TAB>n`` lines, replacing old output."""
    docs = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    counts = ops.word_count(docs)
    write_lines(counts.select(F.concat_ws("\t", "word", F.col("n").cast("string"))), output_path)


def field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated field counts over all lines of all files."""
    return ops.field_count(_files(spark, data_dir))


FIELD_COUNT_SQL = r"""
WITH b AS (SELECT regexp_replace(body, '(\r\n|\r|\n)$', '') AS s FROM text_files
           WHERE body IS NOT NULL AND body <> '')
SELECT field, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_split_to_array(s, '\r\n|\r|\n|,')) AS field FROM b)
GROUP BY field
"""


def run_field_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``field<TAB>n`` lines for the files at ``input_path``."""
    docs = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    out = ops.field_count(docs)
    write_lines(out.select(F.concat_ws("\t", "field", F.col("n").cast("string"))), output_path)


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every file tagged with its base name and 0-based line number."""
    return ops.file_lines(_files(spark, data_dir))


FILE_LINES_SQL = r"""
WITH p AS (
  SELECT file_id, regexp_replace(path, '^.*/', '') AS file_name,
         string_split_regex(body, '\r?\n') AS parts
  FROM text_files WHERE body IS NOT NULL),
q AS (
  SELECT file_id, file_name,
         CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM p)
SELECT file_id, file_name, CAST(generate_subscripts(lines, 1) - 1 AS BIGINT) AS line_no,
       unnest(lines) AS line
FROM q
"""


def line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of each file with its starting UTF-8 byte offset."""
    return ops.line_offsets(_files(spark, data_dir)).select("doc_id", "offset", "line")


LINE_OFFSETS_SQL = r"""
WITH p AS (SELECT file_id, string_split(body, chr(10)) AS parts FROM text_files
           WHERE body IS NOT NULL),
x AS (SELECT file_id, len(parts) AS k, generate_subscripts(parts, 1) AS idx,
             unnest(parts) AS piece FROM p),
y AS (SELECT file_id, k, idx, piece,
             coalesce(sum(strlen(piece) + 1) OVER (
               PARTITION BY file_id ORDER BY idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
      FROM x)
SELECT file_id AS doc_id, CAST(off AS BIGINT) AS "offset",
       CASE WHEN idx < k THEN regexp_replace(piece, '\r$', '') ELSE piece END AS line
FROM y
WHERE NOT (idx = k AND piece = '')
"""


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lower-cased index terms of every file, stop words removed, positions kept."""
    return ops.terms(_files(spark, data_dir))


DOCUMENT_TERMS_SQL = rf"""
WITH t AS (SELECT file_id, regexp_extract_all(lower(body), '[a-z0-9_]+') AS ts
           FROM text_files WHERE body IS NOT NULL),
u AS (SELECT file_id, CAST(generate_subscripts(ts, 1) - 1 AS BIGINT) AS pos,
             unnest(ts) AS term FROM t)
SELECT file_id, pos, term FROM u WHERE term NOT IN ({_STOP_SQL})
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each index term in each file."""
    return ops.term_frequencies(_files(spark, data_dir))


TERM_FREQUENCIES_SQL = rf"""
SELECT term, file_id, CAST(count(*) AS BIGINT) AS tf
FROM (SELECT file_id, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS term
      FROM text_files)
WHERE term NOT IN ({_STOP_SQL})
GROUP BY term, file_id
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, ``(file_id, tf)`` postings in file order and the corpus total."""
    return ops.inverted_index(_files(spark, data_dir))


INVERTED_INDEX_SQL = rf"""
WITH tf AS ({TERM_FREQUENCIES_SQL})
SELECT term, list({{'doc': file_id, 'tf': tf}} ORDER BY file_id) AS postings,
       CAST(sum(tf) AS BIGINT) AS total
FROM tf GROUP BY term
"""


def inverted_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term index rendered as one ``term<TAB><doc,tf>;...<total,n>.`` line per term."""
    return ops.posting_lines(ops.inverted_index(_files(spark, data_dir)))


INVERTED_INDEX_EXPORT_SQL = rf"""
WITH tf AS ({TERM_FREQUENCIES_SQL})
SELECT term,
       term || chr(9) || string_agg('<' || file_id || ',' || tf || '>;', '' ORDER BY file_id)
            || '<total,' || sum(tf) || '>.' AS line
FROM tf GROUP BY term
"""


def run_inverted_index(spark: SparkSession, input_path: str, output_path: str,
                       stop_words_path: str | None = None) -> None:
    """Entry point: index the files at ``input_path`` and write posting lines.

    ``stop_words_path`` names a text file (or folder) with one stop word per
    line; without it the default stop words are used.
    """
    docs = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    stop = (spark.read.text(stop_words_path).select(F.trim("value").alias("word"))
            .filter(F.col("word") != "") if stop_words_path else None)
    index = ops.inverted_index(docs, stop_words=stop)
    write_lines(ops.posting_lines(index).select("line"), output_path)


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token with (file_id, line byte offset) postings."""
    return ops.positional_index(_files(spark, data_dir))


POSITIONAL_INDEX_SQL = rf"""
WITH lo AS ({LINE_OFFSETS_SQL}),
w AS (SELECT doc_id, "offset", unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lo)
SELECT word, list({{'doc': doc_id, 'offset': "offset"}} ORDER BY doc_id, "offset") AS postings
FROM w GROUP BY word
"""


def run_positional_index(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Entry point: write ``word<TAB>doc#offset;...`` lines."""
    docs = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    idx = ops.positional_index(docs)
    entries = F.transform("postings", lambda p: F.format_string("%d#%d", p["doc"], p["offset"]))
    write_lines(idx.select(F.concat(F.col("word"), F.lit("\t"), F.array_join(entries, ";"))),
                output_path)


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered word pairs within three tokens of each other in one file."""
    return ops.cooccurrence(_files(spark, data_dir), window=3)


WORD_COOCCURRENCE_SQL = r"""
WITH t AS (SELECT regexp_extract_all(body, '[^ \t\n\r\f]+') AS tok FROM text_files
           WHERE body IS NOT NULL),
p AS (SELECT tok, unnest(range(1, len(tok) + 1)) AS i FROM t),
q AS (SELECT tok[i] AS x, tok[i + d] AS y FROM p, (VALUES (1), (2)) AS dd(d)
      WHERE i + d <= len(tok))
SELECT least(x, y) AS a, greatest(x, y) AS b, CAST(count(*) AS BIGINT) AS n
FROM q GROUP BY 1, 2
"""


def run_word_cooccurrence(spark: SparkSession, input_path: str, output_path: str,
                          window: int = 3) -> None:
    """Entry point: write ``a, b<TAB>n`` lines for pairs within ``window`` tokens."""
    docs = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    pairs = ops.cooccurrence(docs, window=window)
    write_lines(pairs.select(F.format_string("%s, %s\t%d", "a", "b", "n")), output_path)


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each path (greatest modified_at, then file_id)."""
    return ops.latest_versions(_files(spark, data_dir), "path", ["modified_at", "file_id"],
                               ["file_id", "body", "modified_at"])


LATEST_FILE_VERSIONS_SQL = r"""
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id,
       arg_max(body, (modified_at, file_id)) AS body, max(modified_at) AS modified_at
FROM text_files GROUP BY path
"""


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct index terms per corpus folder."""
    out = ops.approx_distinct_terms(_files(spark, data_dir), ops.folder_of("path"))
    return out.withColumnRenamed("group", "folder")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent whitespace tokens (each at least 0.1% of all tokens), counts and ranks."""
    return ops.top_words(_files(spark, data_dir), k=100, min_share=0.001)


def run_latest_file_versions(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Entry point: upsert the file versions at ``input_path`` into the path-keyed table at ``table_path``."""
    rows = spark.read.schema(SCHEMAS["text_files"]).parquet(input_path)
    return upsert_latest(RoundStore(spark, table_path), rows, "path", ["modified_at", "file_id"],
                         ["file_id", "body", "modified_at"])
