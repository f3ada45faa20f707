"""Wiki dumps: page parsing, link extraction and the link graph.

All parsing is built-in string and higher-order array functions, evaluated
inside the scan stage: a line's links are extracted, filtered and normalised
as one array expression and then exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escaped page markers (the dump drops the semicolons of the entities).
TITLE_OPEN = "&lttitle&gt"
TITLE_CLOSE = "&lt/title&gt"
TEXT_OPEN = "&lttext xml:space"
TEXT_CLOSE = "&lt/text&gt"

# A link candidate: the shortest text from '[' to the next ']' with at least
# one character (not LF) between.
LINK_CANDIDATE = r"\[[^\n]+?\]"
# Characters that may not start a link target, and characters a link may not contain.
BAD_FIRST = ["#", ",", ".", "&", "'", "-", "{"]
BAD_ANY = [":", ",", "&"]
MAX_LINK_LENGTH = 100


def parse_pages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``well_formed, title, body`` to raw dump lines.

    A line is well formed when it holds the title markers in order and the
    text markers in order. The title lies between the first two markers with
    commas turned to ``_``; the body runs from the end of the text-open marker
    to the next text-close marker.
    """
    line = F.col(line_col)
    t1 = F.instr(line, TITLE_OPEN)
    t2 = F.call_function("locate", F.lit(TITLE_CLOSE), line, t1 + len(TITLE_OPEN))
    x1 = F.instr(line, TEXT_OPEN)
    x2 = F.call_function("locate", F.lit(TEXT_CLOSE), line, x1 + len(TEXT_OPEN))
    ok = (t1 > 0) & (t2 > 0) & (x1 > 0) & (x2 > 0)
    start_t = t1 + len(TITLE_OPEN)
    start_x = x1 + len(TEXT_OPEN)
    title = F.translate(F.substring(line, start_t, t2 - start_t), ",", "_")
    body = F.substring(line, start_x, x2 - start_x)
    return lines.select("*", F.coalesce(ok, F.lit(False)).alias("well_formed"),
                        F.when(ok, title).alias("title"), F.when(ok, body).alias("body"))


def link_targets(body: Column) -> Column:
    """Array of kept, normalised link targets of a page body, in text order."""
    cands = F.regexp_extract_all(body, F.lit(LINK_CANDIDATE), 0)

    def target(c: Column) -> Column:
        s = F.when(c.startswith("[["), F.lit(2)).otherwise(F.lit(1))
        n = F.length(c)
        first = F.substring(c, s + 1, 1)
        bad = ((n < s + 2) | (n > MAX_LINK_LENGTH) | first.isin(BAD_FIRST)
               | F.exists(F.array(*[F.lit(x) for x in BAD_ANY]),
                          lambda x: F.instr(c, x) > 0))
        inner = F.substring(c, s + 1, n - s - 1)
        cut = (F.when(F.instr(inner, "#") > 0, F.substring_index(inner, "#", 1))
               .when(F.instr(inner, "|") > 0, F.substring_index(inner, "|", 1))
               .otherwise(inner))
        norm = F.regexp_replace(cut, r"[ \t\n\x0B\f\r]", "_")
        return F.when(~bad, norm)

    return F.filter(F.transform(cands, target),
                    lambda t: t.isNotNull() & (t != F.lit("")))


def links(pages: DataFrame, id_col: str = "dump_line_id") -> DataFrame:
    """Kept links of well-formed pages -> ``<id_col>, pos, src, dst``."""
    return (pages.filter("well_formed")
            .select(id_col, F.col("title").alias("src"),
                    F.posexplode(link_targets(F.col("body"))).alias("pos", "dst"))
            .select(id_col, F.col("pos").cast("int"), "src", "dst"))


def link_graph(pages: DataFrame, id_col: str = "dump_line_id") -> DataFrame:
    """Adjacency list of every distinct title with rank 1.0 -> ``page, rank, links``.

    One pass: each well-formed line contributes its link array, and the
    arrays of a title's lines are joined in line order. Repeats and
    self-links stay; pages without links get an empty list.
    """
    per_line = pages.filter("well_formed").select(
        F.col("title").alias("page"), F.struct(F.col(id_col).alias("id"),
                                               link_targets(F.col("body")).alias("l")).alias("x"))
    return (per_line.groupBy("page").agg(F.sort_array(F.collect_list("x")).alias("_x"))
            .select("page", F.lit(1.0).alias("rank"),
                    F.flatten(F.transform("_x", lambda x: x["l"])).alias("links")))


def dangling(pages: DataFrame) -> DataFrame:
    """Link targets without a page of their own -> ``dst, links, pages``.

    One pass over the pages: every well-formed page contributes a marker row
    for its own title next to its link rows, and one aggregation per target
    keeps the targets that never got a marker.
    """
    good = pages.filter("well_formed")
    own = F.array(F.struct(F.lit(True).alias("own"), F.col("title").alias("dst")))
    linked = F.transform(link_targets(F.col("body")),
                         lambda t: F.struct(F.lit(False).alias("own"), t.alias("dst")))
    rows = good.select(F.col("title").alias("src"), F.explode(F.concat(own, linked)).alias("r"))
    return (rows.groupBy(F.col("r.dst").alias("dst"))
            .agg(F.max("r.own").alias("_own"),
                 F.count(F.when(~F.col("r.own"), F.lit(1))).alias("links"),
                 F.count_distinct(F.when(~F.col("r.own"), F.col("src"))).alias("pages"))
            .filter(~F.col("_own")).drop("_own"))
