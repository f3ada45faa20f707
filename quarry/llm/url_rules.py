"""Allow and block rules for web addresses, matched by the hashes of address expressions.

A rule names a host and the beginning of a path, as ``example.org/ads/``. Every address is expanded
into the expressions that could name it: each suffix of its host that begins after a dot, with each
beginning of its path that is as long as some rule's. Expressions meet rules in an equi-join on the
first digits of a SHA-256 digest, so the join key stays small however long rules are. The full
digest then confirms a match, and the longest rule decides. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small

SHORT = 8  # hexadecimal digits of a digest that make the join key
ALLOW, BLOCK = "allow", "block"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column | str) -> Column:
    """``host`` (A-Z in lower case) and ``path`` of an address, without query and fragment.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``. Both are empty for a
    null address and for one without ``://``.
    """
    url = F.col(url) if isinstance(url, str) else url
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    address = F.regexp_extract(rest, r"\A[^?#]*", 0)
    host = F.substring_index(address, "/", 1)
    return F.struct(lower_ascii(host).alias("host"),
                    F.substring(address, F.length(host) + 1, F.length(address)).alias("path"))


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Each host suffix with each beginning of ``path`` whose length is in ``lengths``."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        fitting, lambda n: F.struct(h.alias("host"), F.substring(path, F.lit(1), n).alias("path")))))


def digest(host: Column | str, path: Column | str) -> Column:
    # A line end keeps a host and a path from being read as another host and path.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(df: DataFrame, url: str, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``df`` with a column ``judged``: ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains, in either case, if the address's path begins with the rule's. Of
    several the longest wins, of equally long ones that with the longer host, and of equal ones the
    blocking one. Rules without a host or with a null in any column fit nothing. Where no rule fits,
    ``rule`` is null and the verdict is ``default``. Rows stay one for one, repeated ones too.

    Equal addresses are judged once. A list of rules beyond the size that may be broadcast is joined
    by shuffle instead, with the same result.
    """
    rules = (rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
             .where("host != '' and path is not null and verdict is not null"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    # In alphabetical order "block" comes last.
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        digest("host", "path").alias("listed"), "verdict",
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
    ).withColumn("short", F.substring("listed", 1, SHORT))

    place = host_and_path(F.col("url"))
    asked = (df.select(F.col(url).alias("url")).where("url is not null").distinct()
             .select("url", F.explode(expressions(place["host"], place["path"], lengths)).alias("e"))
             .select("url", digest("e.host", "e.path").alias("digest"))
             .withColumn("short", F.substring("digest", 1, SHORT)))
    longest = F.struct(F.length("rule"), "host_length")
    found = (asked.join(broadcast_if_small(listed), "short").where("digest = listed")
             .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best")))
    place, best = host_and_path(df[url]), found["best"]
    judged = F.struct(place["host"].alias("host"), place["path"].alias("path"), best["rule"].alias("rule"),
                      F.coalesce(best["verdict"], F.lit(default)).alias("verdict"))
    kept = [df[c] for c in df.columns if c != "judged"]
    return df.join(found, df[url] == found["url"], "left").select(*kept, judged.alias("judged"))
