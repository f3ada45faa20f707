"""Address rules, collocations and token alignment against plain versions of their rules.

All texts and addresses are made up for these tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import collocations, token_alignment, url_rules
from quarry.llm.jobs import tokenizer
from quarry.session import scratch_path

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("example.org", "/en/1", "allow"), ("a.example.org", "", "allow"), (None, "/", "block"),
         ("", "/", "block"), ("net", None, "block")]
URLS = [None, "", "example.org/es/x", "http://example.org", "http://example.org/es/x?y=/en/1",
        "HTTPS://WWW.Example.ORG/es/", "http://example.org/ES/", "http://example.org/en/123#top",
        "http://badexample.org/es/", "http://org/", "http://x.net/es/", "http://a.example.org?x",
        "http://a.example.org/es/1", "a://b://c/d", "http://example.org:80/es/", "http://.org./x",
        "http://" + "a." * 200 + "example.org/es/" + "x" * 5000, "http://example.org/es/x?y=/en/1"]


def judged(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = host.lower()
    fits = [(len(h + p), len(h), verdict, h.lower() + p) for h, p, verdict in RULES
            if h and p is not None and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_addresses_follow_the_longest_rule(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    df = spark.createDataFrame([(i, u, "kept", u) for i, u in enumerate(URLS)],
                               "id int, url string, host string, best string")
    rows = url_rules.judge(df, "url", rules).select("id", "host", "judged.*").collect()
    assert Counter((r[0], *r[2:]) for r in rows) == Counter((i, *judged(u)) for i, u in enumerate(URLS))
    assert {r[1] for r in rows} == {"kept"}
    assert url_rules.judge(df.limit(0), "url", rules).count() == 0
    nothing = url_rules.judge(df, "url", rules.limit(0), default="block").select("judged.*")
    assert {(r["rule"], r["verdict"]) for r in nothing.collect()} == {(None, "block")}


def test_address_rules_need_no_python_worker(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    df = url_rules.judge(spark.createDataFrame([("a",)], "url string"), "url", rules)
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in found.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000 * found[p] * total[lang] // (c[p[:k]] * c[p[k:]]), k)
                           for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return Counter(out)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["New", "york", "new", "is", "a", "É", "état", "a\x1cb", "x\x00", "it's", "york."]
    rows = [(rng.choice(["en", "fr", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"])
                     for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "to be or not to be that is the question " * 30)] * 4  # one text, several times
    rows += [("en", None), ("en", ""), ("fr", " .;. "), ("en", "same " * 5000), ("de", "one")]
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("grp", F.lit(1))
    for top in (2000, 5):
        got = collocations.collocations(df, "text", "lang", scratch_path(spark, "test"), least=4, top=top)
        assert Counter(map(tuple, got.collect())) == plain_collocations(rows, 4, top)


def test_collocations_of_nothing(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(df, "text", "lang", scratch_path(spark, "test")).count() == 0


TEXTS = ["", None, "Hello world", "  two  spaces ", "tab\tand\n\nlines\n", "<|endoftext|> <s> </s>", "▁ mark",
         "naïve café 東京 🎉🎉", "a" * 3000, "it's 12,345.67!", "\x00\x1c odd", " ", "e\u0301", "Hello world",
         "x" + " " * 50 + "y", "https://example.org/a?b=c&d=e"]


@pytest.fixture(scope="module")
def tokens():
    """Ids and byte ranges of both tokenizers' tokens for a text, straight from the libraries."""
    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    names, letters = {i: t for t, i in a.get_vocab().items()}, token_alignment.byte_letters()

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(
            "▁", " ").encode()

    def spans(ids, spell):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(spell(i))))
        return out, b"".join(map(spell, ids))

    def both(text):
        left, spelled = spans(a.encode(" " + text, add_special_tokens=False).ids,
                              lambda i: bytes(letters[c] for c in names[i]))
        right, also = spans(b.encode(text), piece)
        return (left, right) if text and spelled == also == (" " + text).encode() else ([], [])

    return both


def test_alignment_equals_overlaps_of_the_libraries_tokens(spark, tokens):
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "id int, text string, n_a string")
    folder = scratch_path(spark, "test")
    token_alignment.align(df, "text", tokenizer("byte_bpe_50k.json"),
                          tokenizer("piece_bpe_32k.model")).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    got = {r["id"]: r for r in aligned.collect()}
    links, corpus = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = tokens(text or "")
        links[i] = Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
        corpus += links[i]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(x) for x, s, e in side if start <= s and e <= end)
                                   for side in (a, b)) for start, end in zip([0, *cuts], cuts))
        row = got[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"]) == (
            len(a), len(b), len(cuts), links[i].total(), groups), text
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == links[i]
    highest = defaultdict(int)
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    agreed = token_alignment.agreement(aligned, token_alignment.link_counts(aligned), "id").collect()
    assert {r["id"]: (r["n_best"], r["count_sum"]) for r in agreed} == {
        i: (sum(n for p, n in c.items() if corpus[p] == highest[p[1]]), sum(n * corpus[p] for p, n in c.items()))
        for i, c in links.items() if c}


def test_alignment_of_nothing(spark):
    df = spark.createDataFrame([], "id int, text string")
    assert token_alignment.align(df, "text", tokenizer("byte_bpe_50k.json"),
                                 tokenizer("piece_bpe_32k.model")).count() == 0
