"""Operators that compare documents, against brute force on small corpora made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontamination, neighbours, repeats, shingle_join, toxicity
from quarry.llm.components import connected_components


def corpus(n=120):
    """Random texts, copies of them, near copies, shared passages, and rows without words."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [rng.choices(words, k=rng.choice((2, 6, 60, 200))) for _ in range(n)]
    for _ in range(n):
        text = list(rng.choice(texts[:20]))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = "changed"
        texts.append(text)
    passage = rng.choices(words, k=55)
    texts += [rng.choices(words, k=30) + passage + rng.choices(words, k=30) for _ in range(5)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(len(rows), None), (len(rows) + 1, " \n"), (None, "a b c"), rows[0]]


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_similar_documents_lose_no_link(spark):
    rows = corpus()
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    parent = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parent[find(parent, i)] = find(parent, j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            root = find(parent, i)
            least[root] = min(key, least.get(root, key))
    expected = [(key, len(sets[i]), least.get(find(parent, i))) for i, (key, _) in enumerate(rows)]
    got = shingle_join.link(spark.createDataFrame(rows, "id long, text string"), "id", "text", 4, 85)
    assert sorted(map(repr, expected)) == sorted(
        repr((r["id"], r["n_shingles"], r["component"])) for r in got.collect())


def test_similar_documents_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert shingle_join.link(empty, "id", "text").count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rows = [r for r in corpus() if None not in r]
    seen = {}
    for key, text in rows:
        w = text.split()
        for i in range(len(w) - 49):
            seen.setdefault(tuple(w[i:i + 50]), set()).add(key)
    expected = {(key, k) for key, text in rows for i in range(len(text.split()) - 49)
                if len(seen[tuple(text.split()[i:i + 50])]) > 1 for k in range(i, i + 50)}
    df = spark.createDataFrame(corpus(), "id long, text string")
    got = {(r["doc"], k) for r in repeats.passages(df, "id", "text").collect()
           for k in range(r["start"], r["start"] + r["n_words"])}
    assert got == expected and expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 40)] + [(50, 50)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(21)] + [(i, 30) for i in range(30, 40)]


def test_leaks_with_other_values_need_consistent_slots(spark):
    asked = "a train leaves Oslo at 60 km per hour and then Maria walks 3.5 miles back to Oslo"
    docs = [(1, "well. " + asked.replace("Oslo", "Paris").replace("60", "75")), (2, asked),
            (3, asked.replace("Oslo", "Paris", 1)), (4, None), (5, ""), (6, "something else " * 9)]
    got = decontamination.contaminated(
        spark.createDataFrame(docs, "id long, text string"),
        spark.createDataFrame([(1, asked), (2, "too short"), (3, None)], "item long, text string"),
        "id", "text", "item", "text")
    # The two mentions of Oslo are further apart than a window, so document 3 has the question too.
    assert sorted((r["doc"], r["item"]) for r in got.collect()) == [(1, 1), (2, 1), (3, 1)]


def leaks(spark, asked, *texts):
    """The numbers of the texts that hold a passage of ``asked``."""
    got = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        spark.createDataFrame([(1, asked)], "item long, text string"), "id", "text", "item", "text")
    return sorted(r["doc"] for r in got.collect())


def test_leaks_after_names_and_units_with_marks(spark):
    asked = "A train travels 60 km in 3 hours and then stops for 20 minutes."
    before = ("He visited Anna's farm. ", "He met Anna.\nThe end. ", "It went at 90 km/h. ", "Well. ")
    assert leaks(spark, asked, *(b + asked for b in before), *before) == [0, 1, 2, 3]


def test_leaks_with_other_names_at_sentence_starts(spark):
    asked = "Tom buys 3 pens. Tom sells 2 pens. Tom eats 4 pies."
    ann = asked.replace("Tom", "Ann")
    assert leaks(spark, asked, asked, ann, "So " + asked.lower(),
                 ann.replace("Ann sells", "Bob sells"), ann.replace("Ann eats", "Bob eats"),
                 ) == [0, 1, 2, 4]  # in the last, only the windows with Bob clash


def test_leaks_with_one_of_two_equal_numbers_changed(spark):
    asked = ("every morning the baker at the corner takes 12 loaves and 12 rolls out of the oven and "
             "then carries all of them over the bridge to the market where people wait in a long "
             "line for fresh bread before they go to work")
    assert leaks(spark, asked, asked, asked.replace("12 rolls", "15 rolls"),
                 asked.replace("12 loaves", "20 loaves").replace("12 rolls", "30 rolls")) == [0, 1, 2]


def test_leaks_in_two_rows_of_one_key(spark):
    asked = "she buys 4 pens and then sells 9 of the 30 books she has at home"
    rows = [(1, asked), (1, asked.replace("4", "5").replace("30", "50"))]
    got = decontamination.contaminated(
        spark.createDataFrame(rows, "id long, text string"),
        spark.createDataFrame([(1, asked)], "item long, text string"), "id", "text", "item", "text")
    assert [(r["doc"], r["n_windows"], r["share"]) for r in got.collect()] == [(1, 9, 1.0)]


def test_leaks_equal_brute_force_on_changed_numbers(spark):
    rng = random.Random(8)

    def plain_windows(text):
        words = text.split()
        for i in range(len(words) - 7):
            window = words[i:i + 8]
            slots = [w for w in window if w.isdigit()]
            yield tuple("#" if w.isdigit() else w for w in window), slots

    def holds(text, question):
        return any(a == b and 2 * len(asked) <= 8 and len(set(zip(asked, slots))) == len(set(asked))
                   for a, slots in plain_windows(text) for b, asked in plain_windows(question))

    def changed(text, share):
        return " ".join(str(rng.randint(2, 5)) if w.isdigit() and rng.random() < share else w
                        for w in text.split())

    words = [a + b for a in "bdfgjk" for b in ("ack", "elt", "orn", "ump")]
    questions = [" ".join(str(rng.randint(2, 5)) if rng.random() < 0.4 else rng.choice(words)
                          for _ in range(rng.randint(7, 14))) for _ in range(60)]
    texts = [" ".join((rng.choice(words), changed(q, share), rng.choice(words)))
             for q in questions for share in (0, 0.3, 1)]
    got = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        spark.createDataFrame(list(enumerate(questions)), "item long, text string"),
        "id", "text", "item", "text")
    expected = {(i, j) for i, t in enumerate(texts) for j, q in enumerate(questions) if holds(t, q)}
    assert {(r["doc"], r["item"]) for r in got.collect()} == expected
    assert 60 < len(expected) < 170


def test_stock_phrases_are_no_leaks(spark, tmp_path):
    asked = ("A runner covers 5 km in 20 minutes and then he rests on a bench near the old river "
             "until his friend arrives with water and fruit")
    docs = [(1, "We drove 3 miles in 30 minutes and then he slept"), (2, "So. " + asked),
            (3, asked.replace("5 km in 20", "7 km in 40")), (4, asked[asked.index("rests"):])]
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    points[900:1000] = points[900]  # copies, of which the smallest ids win
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd,
                               "id long, v array<double>")
    got = {}
    for r in neighbours.search(df, "id", "v", F.col("id") % 20 == 0, k=10, least_shards=2).collect():
        got.setdefault(r["query"], {})[r["rank"]] = (r["key"], r["score"])
    assert len(got) == 75
    hits = 0
    for query, found in got.items():
        scores = points @ points[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        hits += len({k for k, _ in found.values()} & set(order))
        assert all(abs(scores[k] - s) < 1e-9 for k, s in found.values())
    assert hits >= 0.9 * 10 * len(got)


def test_toxicity_on_held_out_texts(spark):
    # Texts and insults made up for the test.
    rng = random.Random(4)
    words = [a + b for a in "abcdefghij" for b in "klmnop"]
    rows = [(i, " ".join(rng.choices(words, k=30) + ["grumblewort"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)],
                                 "id long, text string, toxic int")
    model = toxicity.fit(docs.select("id", "text"), docs.where("id < 400").select("id", "toxic"),
                         "id", "text", "toxic")
    scores = {r["id"]: r["s"]["score"] for r in docs.select("id", model.score("text").alias("s"))
              .collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows)
    assert 0 <= scores[900] == scores[901] < 0.5
    unlearnt = toxicity.fit(docs.select("id", "text"), docs.limit(0), "id", "text", "toxic")
    assert docs.select(unlearnt.score("text")["score"]).first()[0] == 0.5


def test_toxicity_of_texts_with_rarer_insults(spark):
    # Texts and insults made up for the test: 200 insults, each in three toxic examples.
    rng = random.Random(6)
    words = [a + b for a in "abcdefghij" for b in "klmnop"]
    insults = [f"grumble{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghij"]
    rows = [(i, " ".join(rng.choices(words, k=30) + ([insults[i // 5 % 200]] if i % 5 == 0 else [])),
             int(i % 5 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("id < 3000"), "id", "text", "toxic")
    scores = dict(docs.where("id >= 3000").select("id", model.score("text")["score"]).collect())
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[3000:]]
    assert sum(right) >= 0.99 * len(right)
