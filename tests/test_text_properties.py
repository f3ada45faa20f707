"""Text operators against plain-Python implementations on random texts with awkward characters."""

import random
import re
from collections import Counter

from quarry.operators import text as T

ALPHABET = ["a", "B", "é", "中", "ß", " ", "\t", "\n", "\r", "\f", "\x0b", ",", ".", "_", "1", "Ö"]


def random_texts(n=300, seed=17):
    rng = random.Random(seed)
    out = [None, "", "\n", "\r\n", ",", "a\r"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))))
    return out


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "file_id long, body string")


def py_lines(text):
    parts = text.split("\n")
    out = []
    for k, p in enumerate(parts):
        last = k == len(parts) - 1
        if last and p == "":
            break
        out.append(p if last else (p[:-1] if p.endswith("\r") else p))
    return out


def py_offsets(text):
    parts = text.split("\n")
    out, off = [], 0
    for k, p in enumerate(parts):
        last = k == len(parts) - 1
        if last and p == "":
            break
        out.append((off, p if last else (p[:-1] if p.endswith("\r") else p)))
        off += len(p.encode("utf-8")) + 1
    return out


def py_fields(text):
    if text == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n|,", body)


def test_counts_lines_and_offsets_match_python(spark):
    texts = random_texts()
    df = frame(spark, texts)
    words = Counter(w for t in texts if t for w in re.findall(r"[^ \t\n\r\f]+", t))
    assert {r["word"]: r["n"] for r in T.word_count(df).collect()} == dict(words)
    fields = Counter(f for t in texts if t is not None for f in py_fields(t))
    assert {r["field"]: r["n"] for r in T.field_count(df).collect()} == dict(fields)
    lines = sorted((i, k, line) for i, t in enumerate(texts, start=1) if t is not None
                   for k, line in enumerate(py_lines(t)))
    got = sorted((r["file_id"], r["line_no"], r["line"])
                 for r in T.file_lines(df.withColumn("path", df.body)).collect())
    assert got == lines
    offs = sorted((i, o, line) for i, t in enumerate(texts, start=1) if t is not None
                  for o, line in py_offsets(t))
    assert sorted((r["doc_id"], r["offset"], r["line"]) for r in T.line_offsets(df).collect()) == offs


def test_terms_and_pairs_match_python(spark):
    texts = random_texts(seed=5)
    df = frame(spark, texts)
    want = sorted((i, k, w) for i, t in enumerate(texts, start=1) if t
                  for k, w in enumerate(re.findall(r"[a-z0-9_]+", t.lower())) if w not in T.STOP_WORDS)
    assert sorted(tuple(r) for r in T.terms(df).collect()) == want
    pairs = Counter()
    for t in texts:
        tok = re.findall(r"[^ \t\n\r\f]+", t or "")
        for i in range(len(tok)):
            for j in range(i + 1, min(i + 3, len(tok))):
                pairs[tuple(sorted((tok[i], tok[j])))] += 1
    assert {(r["a"], r["b"]): r["n"] for r in T.cooccurrence(df, 3).collect()} == dict(pairs)
