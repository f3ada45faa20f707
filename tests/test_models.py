"""Naive Bayes, decision trees and hidden Markov models against hand-worked and brute-force answers."""

import itertools
import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import bayes, hmm, tree
from quarry.plans import responses, sequences
from quarry.session import scratch_path
from quarry.sources.store import RoundStore

NB_TRAIN = ["cl1 5 6 7", "cl2 3 8 4", "cl1 2 5 2", "cl3 7 8 7", "cl4 3 8 2", "cl4 9 2 7",
            "cl2 1 8 5", "cl5 2 9 4", "cl3 10 3 4", "cl1 4 5 6", "cl3 4 6 7"]
NB_TEST = ["1 5 6 7", "2 1 8 5", "3 2 9 4", "4 10 3 4", "5 4 5 6", "6 3 8 4", "7 2 5 2",
           "8 7 8 7", "9 3 8 2", "10 9 2 7", "11 4 6 7"]


def test_count_bayes_sample(spark):
    rows = [line.split() for line in NB_TRAIN]
    train = spark.createDataFrame(rows, "label string, p1 string, p2 string, p3 string")
    test = spark.createDataFrame([line.split() for line in NB_TEST],
                                 "id string, p1 string, p2 string, p3 string")
    model = bayes.bayes_fit(train, "label", ["p1", "p2", "p3"])
    scores = bayes.bayes_scores(test, model, ["p1", "p2", "p3"], ["cl1", "cl2", "cl3", "cl4"], "id")
    pred = {r["id"]: (r["label"], r["score"]) for r in bayes.bayes_predict(
        test, model, ["p1", "p2", "p3"], ["cl1", "cl2", "cl3", "cl4"], "id").collect()}
    want_cls = "cl1 cl2 cl1 cl3 cl1 cl2 cl1 cl3 cl4 cl4 cl3".split()
    want_score = [3, 4, 0, 3, 6, 4, 6, 6, 2, 2, 6]
    assert pred == {str(i + 1): (c, float(s)) for i, (c, s) in enumerate(zip(want_cls, want_score))}


BUY = ["youth,high,no,fair,no", "youth,high,no,excellent,no", "middle,high,no,fair,yes",
       "senior,medium,no,fair,yes", "senior,low,yes,fair,yes"]
BUY_ATTRS = ["age", "income", "student", "credit"]


def test_tree_sample_golden(spark):
    df = spark.createDataFrame([r.split(",") for r in BUY], "age string, income string, student string, "
                                                            "credit string, buy string")
    data = df.withColumnRenamed("buy", "label").withColumn("node", F.lit(0))
    scores = {r["attr"]: r for r in tree.split_scores(tree.node_statistics(data, BUY_ATTRS), BUY_ATTRS).collect()}
    assert scores["age"]["entropy"] == pytest.approx(0.971, abs=1e-3)
    got = {a: round(scores[a]["ratio"], 3) for a in BUY_ATTRS}
    assert got == {"age": 0.638, "income": 0.306, "student": 0.237, "credit": 0.446}
    assert [a for a in BUY_ATTRS if scores[a]["best"]] == ["age"]
    rules = tree.tree_fit(df, "buy", BUY_ATTRS, RoundStore(spark, scratch_path(spark, "tree-test")),
                          domains={"age": ["youth", "middle", "senior"], "income": ["high", "medium", "low"],
                                   "student": ["yes", "no"], "credit": ["fair", "excellent"]})
    got_rules = {tuple((c["attr"], c["value"]) for c in r["conditions"]): r["label"] for r in rules.collect()}
    assert got_rules == {(("age", "youth"),): "no", (("age", "middle"),): "yes", (("age", "senior"),): "yes"}


def _entropy(counts):
    n = sum(counts.values())
    return -sum(c / n * math.log2(c / n) for c in counts.values() if c)


def _majority(counts):
    return min(counts, key=lambda k: (-counts[k], k))


def brute_tree(rows, attrs, domains):
    rules = []

    def grow(rs, used, conds):
        labels = Counter(r["label"] for r in rs)
        best, best_key = None, None
        h = _entropy(labels)
        for pos, a in enumerate(attrs):
            if a in used:
                continue
            groups = {}
            for r in rs:
                groups.setdefault(r[a], []).append(r)
            n = len(rs)
            split = -sum(len(g) / n * math.log2(len(g) / n) for g in groups.values())
            if split == 0:
                continue
            gain = h - sum(len(g) / n * _entropy(Counter(x["label"] for x in g)) for g in groups.values())
            key = (-round(gain / split, 12), pos)
            if best_key is None or key < best_key:
                best, best_key = a, key
        if best is None or -best_key[0] <= 0:
            rules.append((tuple(conds), _majority(labels)))
            return
        for v in domains[best]:
            sub = [r for r in rs if r[best] == v]
            path = conds + [(best, v)]
            sub_labels = Counter(r["label"] for r in sub)
            if not sub:
                rules.append((tuple(path), _majority(labels)))
            elif len(sub_labels) == 1:
                rules.append((tuple(path), next(iter(sub_labels))))
            elif len(used) + 1 == len(attrs):
                rules.append((tuple(path), _majority(sub_labels)))
            else:
                grow(sub, used | {best}, path)

    grow(rows, set(), [])
    return dict(rules)


def test_tree_fit_and_apply_match_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = responses._responses(spark, data_dir)
    rows = [r.asDict() for r in df.filter(F.col("answer").isNotNull()).withColumnRenamed("answer", "label").collect()]
    attrs = responses.ATTRS
    domains = {a: sorted({r[a] for r in rows}, key=lambda v: (v is not None, v)) for a in attrs}
    want = brute_tree(rows, attrs, domains)
    rules = responses.decision_tree_fit(spark, data_dir)
    got = {tuple((c["attr"], c["value"]) for c in r["conditions"]): r["label"] for r in rules.collect()}
    assert got == want
    pred = {r["response_id"]: r["prediction"] for r in responses.tree_apply_rules(spark, data_dir).collect()}
    for r in df.filter(F.col("answer").isNull()).collect():
        match = [lab for conds, lab in want.items() if all(r[a] == v for a, v in conds)]
        assert pred[r["response_id"]] == (match[0] if match else None)


# ------------------------------------------------------------------ HMM

FIX = hmm.HmmModel(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.4, 0.6]]),
                   np.array([[0.5, 0.4, 0.1], [0.1, 0.3, 0.6]]))


def parts(spark, seqs, m, piece_len=4096, states=None):
    """Pieces of made-up symbol sequences (given as lists), optionally with state lists."""
    rows = []
    for i, s in enumerate(seqs):
        for t, o in enumerate(s):
            rows.append((i, t * 2 + 1, int(o), None if states is None else int(states[i][t])))
    steps = spark.createDataFrame(rows, "seq_id long, t int, symbol int, state int")
    return hmm.pieces(steps, m.states, m.symbols, piece_len=piece_len,
                      labelled_only=states is not None)


def brute(m, obs):
    S, T = m.states, len(obs)
    paths = {}
    for p in itertools.product(range(S), repeat=T):
        pr = m.pi[p[0]] * m.B[p[0], obs[0]]
        for t in range(1, T):
            pr *= m.A[p[t - 1], p[t]] * m.B[p[t], obs[t]]
        paths[p] = pr
    total = sum(paths.values())
    best = max(paths.values())
    viterbi = min(p for p, v in paths.items() if math.isclose(v, best, rel_tol=1e-12))
    alpha = np.zeros((T, S))
    beta = np.zeros((T, S))
    gamma = np.zeros((T, S))
    xi = np.zeros((max(T - 1, 0), S, S))
    for p, v in paths.items():
        for t in range(T):
            gamma[t, p[t]] += v / total
        for t in range(T - 1):
            xi[t, p[t], p[t + 1]] += v / total
    a = m.pi * m.B[:, obs[0]]
    alpha[0] = a
    for t in range(1, T):
        a = (a @ m.A) * m.B[:, obs[t]]
        alpha[t] = a
    b = np.ones(S)
    beta[T - 1] = b
    for t in range(T - 2, -1, -1):
        b = m.A @ (m.B[:, obs[t + 1]] * b)
        beta[t] = b
    return total, viterbi, alpha, beta, gamma, xi


def test_hmm_sample_likelihood_and_path(spark):
    s = parts(spark, [[0, 1, 2]], FIX)
    ll = hmm.log_likelihood(s, FIX).first()["log_likelihood"]
    assert math.exp(ll) == pytest.approx(0.03628, abs=1e-5)
    assert [r["state"] for r in hmm.decode(s, FIX).orderBy("t").collect()] == [0, 0, 1]


@pytest.mark.parametrize("piece_len", [2, 3, 4096])
def test_hmm_matches_enumeration(spark, piece_len):
    rng = np.random.default_rng(11)
    m = sequences.model_m0()
    seqs = [rng.integers(0, 6, size=n).tolist() for n in [1, 2, 3, 5, 6, 4, 7]]
    s = parts(spark, seqs, m, piece_len)
    fw = {(r["seq_id"], r["t"], r["state"]): r["log_alpha"] for r in hmm.forward(s, m).collect()}
    bw = {(r["seq_id"], r["t"], r["state"]): r["log_beta"] for r in hmm.backward(s, m).collect()}
    ga = {(r["seq_id"], r["t"], r["state"]): r["p"] for r in hmm.state_posteriors(s, m).collect()}
    xi = {(r["seq_id"], r["t"], r["i"], r["j"]): r["p"] for r in hmm.transition_posteriors(s, m).collect()}
    ll = {r["seq_id"]: r["log_likelihood"] for r in hmm.log_likelihood(s, m).collect()}
    vt = {(r["seq_id"], r["t"]): r["state"] for r in hmm.decode(s, m).collect()}
    for k, o in enumerate(seqs):
        total, path, alpha, beta, gamma, x = brute(m, o)
        assert ll[k] == pytest.approx(math.log(total))
        assert tuple(vt[(k, t)] for t in range(len(o))) == path
        for t in range(len(o)):
            for i in range(3):
                assert fw[(k, t, i)] == pytest.approx(math.log(alpha[t, i]))
                assert bw[(k, t, i)] == pytest.approx(math.log(beta[t, i]))
                assert ga[(k, t, i)] == pytest.approx(gamma[t, i])
        for t in range(len(o) - 1):
            for i in range(3):
                for j in range(3):
                    assert xi[(k, t, i, j)] == pytest.approx(x[t, i, j])
    assert not any(key[0] == 0 for key in xi)


def test_hmm_long_sequence_stays_finite_and_pieces_agree(spark):
    m = sequences.model_m0()
    seq = [[(t * 7 + t // 5) % 6 for t in range(3000)], [1, 2]]
    whole, split = parts(spark, seq, m), parts(spark, seq, m, piece_len=256)
    assert split.filter("seq_id = 0").count() == 12
    for fn, col in [(hmm.forward, "log_alpha"), (hmm.backward, "log_beta"), (hmm.state_posteriors, "p")]:
        a = {(r[0], r[1], r[2]): r[3] for r in fn(whole, m).collect()}
        b = {(r[0], r[1], r[2]): r[3] for r in fn(split, m).collect()}
        assert a.keys() == b.keys() and all(math.isfinite(v) for v in a.values())
        assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9) for k in a)
    la = {r[0]: r[1] for r in hmm.log_likelihood(whole, m).collect()}
    lb = {r[0]: r[1] for r in hmm.log_likelihood(split, m).collect()}
    lc = {r[0]: r[1] for r in hmm.log_likelihood(split, m, via="beta").collect()}
    assert la == pytest.approx(lb) and la == pytest.approx(lc)
    pa = sorted(tuple(r) for r in hmm.decode(whole, m).collect())
    pb = sorted(tuple(r) for r in hmm.decode(split, m).collect())
    assert pa == pb
    xa = {tuple(r[:4]): r[4] for r in hmm.transition_posteriors(whole, m).collect()}
    xb = {tuple(r[:4]): r[4] for r in hmm.transition_posteriors(split, m).collect()}
    assert xa.keys() == xb.keys() and all(xa[k] == pytest.approx(xb[k], abs=1e-9) for k in xa)


def test_em_variants(spark):
    rng = np.random.default_rng(2)
    m0 = sequences.model_m0()
    one = parts(spark, [rng.integers(0, 6, size=40).tolist()], m0)
    bw = hmm.baum_welch_round(one, m0)
    avg = hmm.averaged_em_round(one, m0)
    assert np.allclose(bw.A, avg.A) and np.allclose(bw.B, avg.B) and np.allclose(bw.pi, avg.pi)
    data = [rng.integers(0, 6, size=n).tolist() for n in [30, 12, 50, 1, 7]]
    many = parts(spark, data, m0)
    split = parts(spark, data, m0, piece_len=4)
    for step in (hmm.baum_welch_round, hmm.averaged_em_round, hmm.viterbi_round):
        x, y = step(many, m0), step(split, m0)
        assert np.allclose(x.A, y.A) and np.allclose(x.B, y.B) and np.allclose(x.pi, y.pi)
    m, prev = m0, None
    for _ in range(4):
        total = hmm.log_likelihood(many, m).agg(F.sum("log_likelihood")).first()[0]
        assert prev is None or total >= prev - 1e-9
        prev = total
        m = hmm.baum_welch_round(many, m)
    store = RoundStore(spark, scratch_path(spark, "hmm-test"))
    hmm.train(many, m0, 2, hmm.viterbi_round, store)
    resumed = hmm.train(many, m0, 4, hmm.viterbi_round, RoundStore(spark, store.base))
    fresh = hmm.train(many, m0, 4, hmm.viterbi_round, RoundStore(spark, scratch_path(spark, "hmm-test")))
    assert np.allclose(resumed.A, fresh.A) and np.allclose(resumed.B, fresh.B)


def test_tree_resumes_from_saved_levels(spark, tmp_path):
    import shutil
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = responses._responses(spark, data_dir)
    full = RoundStore(spark, str(tmp_path / "full"))
    want = {tuple((c["attr"], c["value"]) for c in r["conditions"]): r["label"]
            for r in tree.tree_fit(df, "answer", responses.ATTRS, full).collect()}
    part = tmp_path / "part"
    (part / "state").mkdir(parents=True)
    (part / "_progress").mkdir(parents=True)
    for lv in (1, 2):
        shutil.copy(tmp_path / "full" / "state" / f"round={lv:05d}.json", part / "state" / f"round={lv:05d}.json")
        (part / "_progress" / f"round={lv:05d}").touch()
    shutil.copytree(tmp_path / "full" / "job", part / "job")
    got = {tuple((c["attr"], c["value"]) for c in r["conditions"]): r["label"]
           for r in tree.tree_fit(df, "answer", responses.ATTRS, RoundStore(spark, str(part))).collect()}
    assert got == want


def test_steps_from_events_and_text(spark):
    ev = spark.createDataFrame([(1, 10, "view"), (1, 5, "cart"), (2, 1, "view"), (2, 2, None)],
                               "user long, ts long, kind string")
    steps, vocab = hmm.to_steps(ev, "user", "ts", "kind")
    assert {r["value"]: r["code"] for r in vocab.collect()} == {"cart": 0, "view": 1}
    assert sorted(tuple(r[:3]) for r in steps.collect()) == [(1, 5, 0), (1, 10, 1), (2, 1, 1)]
    txt = spark.createDataFrame([(7, "ab")], "id long, line string")
    assert [tuple(r[:3]) for r in hmm.char_steps(txt, "id", "line").orderBy("t").collect()] == [(7, 0, 97), (7, 1, 98)]


def test_hmm_two_level_scan_matches_whole_sequences(spark, monkeypatch):
    m = sequences.model_m0()
    rng = np.random.default_rng(4)
    seq = [rng.integers(0, 6, size=n).tolist() for n in (57, 23, 9)]
    whole = parts(spark, seq, m)
    monkeypatch.setattr(hmm, "SCAN_GROUP", 3)
    split = parts(spark, seq, m, piece_len=4)
    a = {(r[0], r[1], r[2]): r[3] for r in hmm.forward(whole, m).collect()}
    b = {(r[0], r[1], r[2]): r[3] for r in hmm.forward(split, m).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)
    c = {(r[0], r[1], r[2]): r[3] for r in hmm.backward(whole, m).collect()}
    d = {(r[0], r[1], r[2]): r[3] for r in hmm.backward(split, m).collect()}
    assert all(c[k] == pytest.approx(d[k], rel=1e-9) for k in c)
    la = {r[0]: r[1] for r in hmm.log_likelihood(whole, m).collect()}
    lb = {r[0]: r[1] for r in hmm.log_likelihood(split, m).collect()}
    assert la == pytest.approx(lb)
    assert sorted(map(tuple, hmm.decode(whole, m).collect())) == sorted(map(tuple, hmm.decode(split, m).collect()))
    x, y = hmm.viterbi_round(whole, m), hmm.viterbi_round(split, m)
    assert np.allclose(x.A, y.A) and np.allclose(x.B, y.B)


def test_tree_on_no_training_rows_is_one_empty_rule(spark, tmp_path):
    df = spark.createDataFrame([("x", "y", None)], "a string, b string, label string")
    rules = tree.tree_fit(df, "label", ["a", "b"], RoundStore(spark, str(tmp_path / "t"))).collect()
    assert [(list(r["conditions"]), r["label"]) for r in rules] == [([], None)]


def test_saved_tree_levels_belong_to_their_rows_and_attributes(spark, tmp_path):
    rows = [("x", "y", "1"), ("x", "z", "2"), ("w", "z", "2")]
    df = spark.createDataFrame(rows, "a string, b string, label string")
    fit = lambda rows, attrs: tree.tree_fit(rows, "label", attrs, RoundStore(spark, str(tmp_path / "t"))).collect()
    assert fit(df, ["a", "b"]) == fit(df.orderBy("b"), ["a", "b"])
    for other, attrs in ((df.limit(2), ["a", "b"]), (df, ["a"])):
        with pytest.raises(ValueError):
            fit(other, attrs)


def test_trees_grown_together_equal_trees_grown_alone(spark):
    rng = np.random.default_rng(8)
    rows = [(int(t), *(f"v{x}" for x in v[:3]), f"l{v[3] if v[3] < 2 else v[0]}", int(v[4]) + 1)
            for t, v in zip(rng.integers(0, 3, 200), rng.integers(0, 4, (200, 5)))]
    df = spark.createDataFrame(rows, "t int, a string, b string, c string, label string, n int")
    store = lambda: RoundStore(spark, scratch_path(spark, "forest-test"), fresh=True)
    rules = lambda df: {(tuple(map(tuple, r["conditions"])), r["label"]) for r in df.collect()}
    together = rules(tree.tree_fit(df, "label", ["a", "b", "c"], store(), tree="t", weight="n"))
    alone = set()
    for t in range(3):
        repeated = df.where(F.col("t") == t).withColumn("_", F.explode(F.sequence(F.lit(1), "n")))
        alone |= {((("t", str(t)), *c), lab) for c, lab in rules(tree.tree_fit(repeated, "label", ["a", "b", "c"], store()))}
    assert together == alone


def test_hmm_statistics_are_added_up_where_they_arise(spark, monkeypatch):
    m, rng, made = sequences.model_m0(), np.random.default_rng(5), []
    many = parts(spark, [rng.integers(0, 6, size=9).tolist() for _ in range(300)], m).coalesce(2)
    run = hmm._run_pieces
    monkeypatch.setattr(hmm, "_run_pieces", lambda *a: made.append(run(*a)) or made[-1])
    for step in (hmm.averaged_em_round, hmm.baum_welch_round, hmm.viterbi_round):
        made.clear()
        step(many, m)
        assert sum(df.count() for df in made) < 300  # fewer rows than sequences


def test_hmm_best_path_equals_trying_all_paths():
    m, rng = sequences.model_m0(), np.random.default_rng(6)
    obs, lengths = rng.integers(0, 6, size=(20, 5)), rng.integers(1, 6, size=20)
    psi, delta = hmm._viterbi_inside(m, obs, lengths, np.ones(20, bool), np.tile(np.log(m.pi), (20, 1)))
    assert psi.itemsize <= 2  # one for every step and state
    paths, _ = hmm._backtrack(psi, lengths, hmm._argmax_low(delta, 1))
    for o, n, path in zip(obs, lengths, paths):
        def p(states):
            steps = [m.A[a, b] for a, b in zip(states, states[1:])]
            return m.pi[states[0]] * np.prod(steps) * np.prod([m.B[s, x] for s, x in zip(states, o)])
        assert p(path[:n]) == pytest.approx(max(p(s) for s in itertools.product(range(3), repeat=int(n))))


def test_hmm_accuracy_compares_each_step_once(spark):
    m = sequences.model_m0()
    steps = spark.createDataFrame([(s, t, (s + t) % 6, t % 3) for s in range(4) for t in range(3 * s + 1)],
                                  "seq_id long, t int, symbol int, state int")
    cut = hmm.pieces(steps, 3, 6, piece_len=4)
    path = {(r[0], r[1]): r[2] for r in hmm.decode(cut, m).collect()}
    for seq, n, matches, _ in hmm.decoding_accuracy(cut, m).collect():
        assert n == 3 * seq + 1 and matches == sum(path[seq, t] == t % 3 for t in range(n))
