"""Secret scans with a ledger of what has been scanned.

Every version of a text is addressed by its content (SHA-256). The ledger holds one row for each
pair of a content and a version of a rule that has been scanned, with what was found. A scan
therefore reads only unseen pairs: new contents with all rules, known ones with new rule versions.
Findings are joined back to every path that holds or held the content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"content binary, rule string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters.

    ``hints`` are lower-case strings of which a text must hold one to match at all.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Changes whenever the rule finds something else."""
        said = repr((self.pattern, self.least, self.group, self.any_case))
        return f"{self.kind}-{sha256(said.encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 6, 2, True,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]+", 24),
)
# A run of hexadecimal digits long enough to count holds one of these many in a row.
_HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")


def find(text: str, rules: list[Rule]) -> list[list[dict]]:
    """For each rule, its leftmost matches that do not overlap, in code points, end exclusive."""
    lower = text.lower()
    found = []
    for rule in rules:
        if rule.hints and not any(h in lower for h in rule.hints):
            found.append([])
            continue
        # The same runs, without a match object for each short one.
        pattern = _HEX_RUN if rule.pattern == "[0-9a-f]+" and rule.least == 24 else re.compile(
            rule.pattern, re.ASCII | re.IGNORECASE * rule.any_case)
        found.append([{"kind": rule.kind, "start": m.start(), "end": m.end()}
                      for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least])
    return found


def scan(docs: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, add it there, and return the findings of all contents.

    ``ledger`` is a folder on shared storage; it is made by the first scan. Result: ``content``
    (SHA-256 of the text, a null text counting as empty) and ``spans``, one row for each content
    of ``docs`` and of earlier scans, with the spans of all rules by start, then rule order.
    """
    spark = docs.sparkSession
    by_version = {r.version: r for r in rules}
    try:
        known = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], LEDGER)

    @F.arrow_udf(f"array<struct<rule:string,spans:{SPANS}>>")
    def scanned(texts: pa.Array, todo: pa.Array) -> pa.Array:
        return pa.array([
            [{"rule": v, "spans": s}
             for v, s in zip(versions, find(t, [by_version[v] for v in versions]))]
            for t, versions in zip(texts.to_pylist(), todo.to_pylist())],
            pa.list_(pa.struct([("rule", pa.string()), ("spans", pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])))

    every = F.array(*map(F.lit, by_version))
    seen = known.where(F.col("rule").isin(*by_version)).groupBy("content").agg(
        F.collect_set("rule").alias("seen"))
    # One text for each content: copies are dropped before the shuffle where they meet.
    unseen = (docs.select(address(text).alias("content"), F.coalesce(text, F.lit("")).alias("text"))
              .groupBy("content").agg(F.first("text").alias("text"))
              .join(seen, "content", "left")
              .withColumn("todo", F.array_except(every, F.coalesce("seen", F.array())))
              .where(F.size("todo") > 0))
    (unseen.select("content", F.explode(scanned("text", "todo")).alias("found"))
     .select("content", "found.rule", "found.spans").write.mode("append").parquet(ledger))
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    keyed = F.transform(F.flatten(F.collect_list("spans")), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("nth"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return (spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule").isin(*by_version))
            .dropDuplicates(["content", "rule"])  # a scan that was run twice adds rows twice
            .groupBy("content").agg(F.array_sort(keyed).alias("spans"))
            .select("content", F.transform("spans", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
                .alias("spans")))


def address(text: str) -> Column:
    """The content address of a text column."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def join_back(docs: DataFrame, text: str, findings: DataFrame, name: str) -> DataFrame:
    """``docs`` with the spans of each row's text in the new column ``name``."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    key = f"{name}_of"
    return (docs.select(*kept, address(text).alias(key))
            .join(findings.select(F.col("content").alias(key), F.col("spans").alias(name)),
                  key, "left").drop(key))


def redact(text: Column | str, spans: Column | str, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; spans that overlap give one mask."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for s in found or ():
                if s["start"] >= at:
                    parts += t[at:s["start"]], mask
                at = max(at, s["end"])
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return redacted(text, spans)
