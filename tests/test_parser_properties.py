"""Wiki-link and friend-line parsing against plain-Python versions of their rules, on random input."""

import random
import re

from pyspark.sql import functions as F

from quarry.operators import wiki

LINK_CHARS = ["[", "[", "]", "]", "a", "B", " ", "\t", "\n", "#", "|", ":", ",", "&", "'", "-", "{", ".", "é"]


def py_links(body):
    out = []
    for m in re.finditer(r"\[[^\n]+?\]", body):
        c = m.group(0)
        s = 2 if c.startswith("[[") else 1
        n = len(c)
        if n < s + 2 or n > 100 or c[s] in "#,.&'-{" or any(x in c for x in ":,&"):
            continue
        inner = c[s:n - 1]
        t = inner.split("#")[0] if "#" in inner else (inner.split("|")[0] if "|" in inner else inner)
        t = re.sub(r"[ \t\n\x0b\f\r]", "_", t)
        if t:
            out.append(t)
    return out


def test_link_targets_match_python(spark):
    rng = random.Random(3)
    bodies = ["".join(rng.choice(LINK_CHARS) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    bodies.append("[" + "x" * 120 + "]")
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    got = {r["id"]: list(r["t"]) for r in df.select("id", wiki.link_targets(F.col("body")).alias("t")).collect()}
    assert got == {i: py_links(b) for i, b in enumerate(bodies)}


def py_friend_line(line):
    if line.endswith("\r"):
        line = line[:-1]
    if "," not in line:
        return None
    user, rest = line.split(",", 1)
    user = user.strip(" ")
    fs = [x for x in re.split(" +", rest.strip(" ")) if x != ""]
    ok = re.fullmatch(r"[+-]?[0-9]+", user) is not None and all(re.fullmatch(r"[+-]?[0-9]+", x) for x in fs)
    if not ok or not (-2**63 <= int(user) < 2**63) or not all(-2**63 <= int(x) < 2**63 for x in fs):
        return None
    return int(user), [int(x) for x in fs]


def py_items(s):
    if s is None:
        return []
    return sorted({p.strip(" ") for p in s.split(",")} - {""})


def test_basket_items_match_python(spark):
    from quarry.operators import itemsets
    rng = random.Random(21)
    chars = ["sku-1", "SKU-1", "sku-22", ",", ", ", " ", "\t", "\r", ",,"]
    raw = [None, ""] + ["".join(rng.choice(chars) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(raw)), "basket_id long, items string")
    got = {r["basket_id"]: list(r["i"]) for r in df.select("basket_id", itemsets.parse_items("items").alias("i")).collect()}
    assert got == {i: py_items(s) for i, s in enumerate(raw)}


def py_page(line):
    t1 = line.find("&lttitle&gt")
    if t1 < 0:
        return None
    t2 = line.find("&lt/title&gt", t1 + 11)
    x1 = line.find("&lttext xml:space")
    if t2 < 0 or x1 < 0:
        return None
    x2 = line.find("&lt/text&gt", x1 + 17)
    if x2 < 0:
        return None
    return line[t1 + 11:t2].replace(",", "_"), line[x1 + 17:x2]


def test_wiki_pages_match_python(spark):
    # Dump lines made up for the test from shuffled marker pieces, most of them malformed.
    rng = random.Random(13)
    parts = ["&lttitle&gt", "&lt/title&gt", "&lttext xml:space", "&lt/text&gt", "a", "B,c", " ", "=\"p\"&gt", "[[x]]"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(lines)), "dump_line_id long, line string")
    got = {r["dump_line_id"]: (r["title"], r["body"]) if r["well_formed"] else None
           for r in wiki.parse_pages(df).collect()}
    assert got == {i: py_page(l) for i, l in enumerate(lines)}
