"""Hidden Markov models over a table of symbol steps, parallel within sequences too.

Steps are numbered within their sequence (a range-partitioned global order,
so no sequence is gathered by a window) and cut into pieces of at most
``piece_len`` consecutive steps. A piece is the unit of work, so a sequence
holding a third of all steps is spread over many tasks like any other data.

The recurrences are products of small matrices, which compose across pieces:

* forward: alpha at a piece's end = alpha before it x F, F = prod of A diag(B(o_t));
* backward: beta before a piece = F x beta at its end;
* Viterbi: the same product in the (max, +) semiring.

For sequences longer than one piece, a first pass computes every piece's F
(scaled, with its log scale) and max-plus V in parallel; a per-sequence scan
over these few small matrices gives each piece its incoming forward vector,
backward vector and Viterbi scores; a second parallel pass produces the
per-step values. Viterbi paths need one more hop: the second pass reports,
for each possible end state of a piece, the state it came from before the
piece; a backward scan fixes every piece's end state, and a third pass writes
the path. Sequences that fit in one piece skip the scans. Inside a task,
pieces of similar length are stacked into blocks and advanced one step at a
time with NumPy, with every step normalised so logs stay finite at any length.
Training rounds emit per-piece partial sums that Spark adds up; only the
summed statistics (a few dozen numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position
from quarry.operators.sizing import broadcast_built
from quarry.session import checkpoint_root
from quarry.sources.store import RoundStore

MODEL_SCHEMA = "kind string, i int, j int, p double"
PIECE_LEN = 4096
_BLOCK_CELLS = 50_000  # padded steps advanced together; a step can give S * S rows of output


@dataclass
class HmmModel:
    """Initial probabilities ``pi`` (S), transitions ``A`` (S x S), emissions ``B`` (S x K)."""

    pi: np.ndarray
    A: np.ndarray
    B: np.ndarray

    @property
    def states(self) -> int:
        return len(self.pi)

    @property
    def symbols(self) -> int:
        return self.B.shape[1]

    def rows(self) -> list[tuple]:
        out = [("pi", i, None, float(p)) for i, p in enumerate(self.pi)]
        out += [("A", i, j, float(self.A[i, j])) for i in range(self.states) for j in range(self.states)]
        out += [("B", i, k, float(self.B[i, k])) for i in range(self.states) for k in range(self.symbols)]
        return out

    def to_df(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows(), MODEL_SCHEMA)

    @staticmethod
    def from_df(df: DataFrame) -> "HmmModel":
        return HmmModel.from_rows([r.asDict() for r in df.collect()])

    @staticmethod
    def from_rows(rows: list[dict]) -> "HmmModel":
        s = 1 + max(r["i"] for r in rows)
        k = 1 + max(r["j"] for r in rows if r["kind"] == "B")
        pi, A, B = np.zeros(s), np.zeros((s, s)), np.zeros((s, k))
        for r in rows:
            if r["kind"] == "pi":
                pi[r["i"]] = r["p"]
            elif r["kind"] == "A":
                A[r["i"], r["j"]] = r["p"]
            else:
                B[r["i"], r["j"]] = r["p"]
        return HmmModel(pi, A, B)


# ---------------------------------------------------------------- steps, sequences, pieces

def sequences(steps: DataFrame) -> DataFrame:
    """Ordered ``obs`` per sequence, and ``states`` when every step has one -> ``seq_id, obs, states``.

    Identical repeated step rows count once. This is the array layout of a
    sequence, so one sequence is one row.
    """
    d = steps.select("seq_id", "t", "symbol", "state").distinct()
    g = d.groupBy("seq_id").agg(
        F.sort_array(F.collect_list(F.struct("t", "symbol", "state"))).alias("_s"))
    states = F.when(F.forall("_s", lambda s: s["state"].isNotNull()),
                    F.transform("_s", lambda s: s["state"]))
    return g.select("seq_id", F.transform("_s", lambda s: s["symbol"]).alias("obs"),
                    states.alias("states"))


def to_steps(df: DataFrame, key: str, order: str, symbol: str,
             state: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Turn any table of ordered events into HMM steps with integer symbols.

    -> (steps ``seq_id, t, symbol, state``, vocabulary ``value, code``). Each
    distinct ``symbol`` value gets a code 0, 1, ... in its sort order; codes
    come from a range-partitioned global order over the distinct values, so
    a large vocabulary is never numbered in one task.
    """
    vocab = with_global_position(df.select(F.col(symbol).alias("value")).distinct()
                                 .filter(F.col("value").isNotNull()), [F.col("value")], "_k")
    vocab = vocab.select("value", (F.col("_k") - 1).cast("int").alias("code"))
    steps = (df.join(vocab, df[symbol] == vocab["value"])
             .select(F.col(key).alias("seq_id"), F.col(order).alias("t"), F.col("code").alias("symbol"),
                     (F.col(state).cast("int") if state else F.lit(None).cast("int")).alias("state")))
    return steps, vocab


def char_steps(lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """HMM steps from text: one sequence per row, the character codes of its text in order."""
    chars = lines.select(F.col(id_col).alias("seq_id"),
                         F.posexplode(F.split(F.col(text_col), "")).alias("t", "ch"))
    return chars.filter(F.col("ch") != "").select(
        "seq_id", F.col("t").cast("int").alias("t"), F.ascii("ch").alias("symbol"),
        F.lit(None).cast("int").alias("state"))


def positioned(steps: DataFrame) -> DataFrame:
    """Distinct steps with ``pos``, their 0-based place in their sequence by ``t``.

    Where a sequence's ``t`` values are exactly 0..n-1 (checked by one
    aggregation), ``pos`` is ``t``. Other sequences are numbered from one
    global order over ``(seq_id, t)`` minus each sequence's first position,
    so even a long sequence is numbered by many tasks, never by a window.
    """
    d = steps.select("seq_id", "t", "symbol", "state").distinct()
    shape = d.groupBy("seq_id").agg(F.min("t").alias("_t0"), F.max("t").alias("_t1"),
                                    F.count(F.lit(1)).alias("_n"))
    gappy = shape.filter((F.col("_t0") != 0) | (F.col("_t1") != F.col("_n") - 1)).select("seq_id")
    if gappy.limit(1).count() == 0:
        return d.select("seq_id", F.col("t").cast("long").alias("pos"), "symbol", "state")
    gap = gappy
    dense = d.join(gap, "seq_id", "left_anti").select(
        "seq_id", F.col("t").cast("long").alias("pos"), "symbol", "state")
    g = with_global_position(d.join(gap, "seq_id", "left_semi"), [F.col("seq_id"), F.col("t")], "_g")
    first = g.groupBy("seq_id").agg(F.min("_g").alias("_g0"))
    renum = (g.join(first, "seq_id")
             .select("seq_id", (F.col("_g") - F.col("_g0")).alias("pos"), "symbol", "state"))
    return dense.unionByName(renum)


def pieces(steps: DataFrame, states: int, symbols: int, piece_len: int = PIECE_LEN,
           labelled_only: bool = False) -> DataFrame:
    """Cut sequences into pieces of at most ``piece_len`` steps.

    -> ``seq_id, piece, start, obs, states, n_pieces, seq_len``. Sequences
    with a symbol outside 0..symbols-1 are skipped; with ``labelled_only``,
    so are sequences where some step lacks a state in 0..states-1. Callers
    that run several passes should persist the result.
    """
    pos = positioned(steps)
    ok_sym = (F.col("symbol") >= 0) & (F.col("symbol") < symbols)
    ok_state = F.col("state").isNotNull() & (F.col("state") >= 0) & (F.col("state") < states)
    info = pos.groupBy("seq_id").agg(
        F.max("pos").alias("_last"),
        F.min(F.when(ok_sym, 1).otherwise(0)).alias("_ok"),
        F.min(F.when(ok_state, 1).otherwise(0)).alias("_lab"))
    keep = info.filter(F.col("_ok") == 1)
    if labelled_only:
        keep = keep.filter(F.col("_lab") == 1)
    grp = (pos.withColumn("piece", (F.col("pos") / F.lit(piece_len)).cast("long"))
           .groupBy("seq_id", "piece")
           .agg(F.sort_array(F.collect_list(F.struct("pos", "symbol", "state"))).alias("_s")))
    return (grp.join(keep, "seq_id")
            .select("seq_id", "piece", F.col("_s")[0]["pos"].alias("start"),
                    F.transform("_s", lambda s: s["symbol"]).alias("obs"),
                    F.transform("_s", lambda s: s["state"]).alias("states"),
                    (F.floor(F.col("_last") / F.lit(piece_len)) + 1).cast("long").alias("n_pieces"),
                    (F.col("_last") + 1).alias("seq_len")))


# ---------------------------------------------------------------- NumPy kernels

def _norm(x: np.ndarray, axes) -> tuple[np.ndarray, np.ndarray]:
    """x / sum(x over axes) and log of the sum; an all-zero slice stays zero with log -inf."""
    s = x.sum(axis=axes, keepdims=True)
    ok = s > 0
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(ok, x / np.where(ok, s, 1.0), 0.0)
        logs = np.where(ok, np.log(np.where(ok, s, 1.0)), -np.inf)
    return out, np.squeeze(logs, axis=axes)


def _argmax_low(x: np.ndarray, axis: int) -> np.ndarray:
    """Index of the maximum, taking values within 1e-9 (relative) of it as ties won by the lowest index.

    Equal path probabilities reached through differently ordered sums differ
    in the last bits; the tolerance keeps "lowest state wins ties" stable.
    """
    best = x.max(axis=axis, keepdims=True)
    with np.errstate(invalid="ignore"):
        near = x >= best - 1e-9 * (np.abs(best) + 1.0)
    near = near | np.isneginf(best)
    return np.argmax(near, axis=axis)


def _logs(m: HmmModel):
    with np.errstate(divide="ignore"):
        return np.log(m.A), np.log(m.B.T), np.log(m.pi)


def _first_mats(m: HmmModel, O: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Matrix of a piece's first step: diag(B(o)) for a sequence start, else A diag(B(o))."""
    S = m.states
    b0 = m.B.T[O[:, 0]]
    diag = np.eye(S)[None] * b0[:, None, :]
    trans = m.A[None] * b0[:, None, :]
    return np.where(first[:, None, None], diag, trans)


def _first_logmats(m: HmmModel, O: np.ndarray, first: np.ndarray) -> np.ndarray:
    n, S = O.shape[0], m.states
    lA, lB, _ = _logs(m)
    lb0 = lB[O[:, 0]]
    diag = np.full((n, S, S), -np.inf)
    diag[:, np.arange(S), np.arange(S)] = lb0
    return np.where(first[:, None, None], diag, lA[None] + lb0[:, None, :])


def _operators(m: HmmModel, O, Lr, first):
    """Per piece: scaled product F (n,S,S) with its log scale, and the max-plus product V."""
    n, T = O.shape
    Bt = m.B.T
    lA, lB, _ = _logs(m)
    P, logP = _norm(_first_mats(m, O, first), (1, 2))
    V = _first_logmats(m, O, first)
    for t in range(1, T):
        act = t < Lr
        Pn, ls = _norm(P @ (m.A[None] * Bt[O[:, t]][:, None, :]), (1, 2))
        P = np.where(act[:, None, None], Pn, P)
        logP = logP + np.where(act, ls, 0.0)
        Vn = (V[:, :, :, None] + lA[None, None]).max(axis=2) + lB[O[:, t]][:, None, :]
        V = np.where(act[:, None, None], Vn, V)
    return P, logP, V


def _alpha(m: HmmModel, O, Lr, first, u_in, L_in):
    """Scaled forward values (n,T,S) and cumulative log scales (n,T) from incoming vectors."""
    n, T = O.shape
    Bt = m.B.T
    ahat = np.zeros((n, T, m.states))
    cum = np.zeros((n, T))
    v = np.einsum("ns,nsj->nj", u_in, _first_mats(m, O, first))
    a, ls = _norm(v, 1)
    ahat[:, 0], cum[:, 0] = a, L_in + ls
    for t in range(1, T):
        a, ls = _norm((ahat[:, t - 1] @ m.A) * Bt[O[:, t]], 1)
        ahat[:, t], cum[:, t] = a, cum[:, t - 1] + ls
    return ahat, cum


def _beta(m: HmmModel, O, Lr, w_in, M_in):
    """Scaled backward values (n,T,S) and log scales (n,T), starting from each piece's last step."""
    n, T = O.shape
    Bt = m.B.T
    bhat = np.zeros((n, T, m.states))
    cum = np.zeros((n, T))
    for t in range(T - 1, -1, -1):
        last = (Lr - 1) == t
        active = t < (Lr - 1)
        if t < T - 1:
            nb, ls = _norm((bhat[:, t + 1] * Bt[O[:, t + 1]]) @ m.A.T, 1)
            nc = cum[:, t + 1] + ls
        else:
            nb, nc = np.zeros((n, m.states)), np.zeros(n)
        bhat[:, t] = np.where(last[:, None], w_in, np.where(active[:, None], nb, 0.0))
        cum[:, t] = np.where(last, M_in, np.where(active, nc, 0.0))
    return bhat, cum


def _viterbi_inside(m: HmmModel, O, Lr, first, d_in):
    """Stepwise Viterbi inside pieces from incoming scores -> (psi (n,T,S), final scores (n,S)).

    psi[:, 0, j] is the best state before the piece for state j at its first
    step (lowest state on ties); for a sequence start it is unused.
    """
    n, T = O.shape
    S = m.states
    lA, lB, _ = _logs(m)
    # The pieces are the last axis, so that each of the few states is one run of memory.
    cand = np.ascontiguousarray((d_in[:, :, None] + _first_logmats(m, O, first)).transpose(1, 2, 0))
    lA, lB, steps = lA[:, :, None], np.ascontiguousarray(lB.T), np.ascontiguousarray(O.T)
    psi = np.full((T, S, n), S - 1, dtype=np.int16)
    delta = best = cand.max(axis=0)
    for t in range(T):
        if t:
            cand = delta[:, None] + lA
            best = cand.max(axis=0)
            delta = np.where(t < Lr, best + lB.take(steps[t], axis=1), delta)
        # The same tolerance for ties as in _argmax_low.
        near = cand >= best - 1e-9 * (np.abs(best) + 1.0)
        for i in range(S - 2, -1, -1):
            np.copyto(psi[t], i, where=near[i])
    return psi.transpose(2, 0, 1), delta.T


def _backtrack(psi, Lr, end):
    """Path (n,T) ending in ``end`` at each piece's last step, and the state before the piece."""
    n, T, _ = psi.shape
    rows = np.arange(n)
    path = np.zeros((n, T), dtype=np.int64)
    state = np.zeros(n, dtype=np.int64)
    for t in range(T - 1, -1, -1):
        state = np.where(t == Lr - 1, end, state)
        path[:, t] = state
        if t > 0:
            state = np.where(t <= Lr - 1, psi[rows, t, state], state)
    before = psi[rows, 0, path[:, 0]]
    return path, before


def _blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Row indices in blocks of similar length, at most about _BLOCK_CELLS padded steps each."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end - start + 1) * max(1, int(lengths[order[end]])) <= _BLOCK_CELLS:
            end += 1
        yield order[start:end]
        start = end


def _pad(arrs, idx, T) -> np.ndarray:
    out = np.zeros((len(idx), T), dtype=np.int64)
    for r, i in enumerate(idx):
        a = arrs[i]
        out[r, :len(a)] = a
    return out


def _stack(pdf: pd.DataFrame, col: str, idx, default: np.ndarray) -> np.ndarray:
    """Rows ``idx`` of an array column as an (n, S) matrix; missing or null rows take ``default``."""
    if col not in pdf:
        return np.tile(default, (len(idx), 1))
    vals = pdf[col].to_numpy()[idx]
    return np.stack([default if v is None else np.asarray(v, dtype=float) for v in vals])


# ---------------------------------------------------------------- per-piece passes

_SCAN_SCHEMA = ("seq_id long, piece long, u_in array<double>, L_in double, w_in array<double>, "
                "M_in double, d_in array<double>, loglik double, final int")
_OPS_SCHEMA = "seq_id long, grp long, piece long, F array<double>, logF double, V array<double>"
# Pieces per scan group: a sequence's piece summaries are scanned in groups of
# this many, and the groups' own summaries are scanned once per sequence, so
# no task holds more than this many rows of one sequence (for sequences of up
# to 4096 * 4096 * 4096 steps).
SCAN_GROUP = 4096


def _maxplus(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x[:, :, None] + y[None, :, :]).max(axis=1)


def _scan_run(Fm, logF, Vm, u, Lc, w, Mc, d):
    """Sequential scan over consecutive elements (pieces, or groups of pieces).

    Forward: the vector before each element and its log scale; backward: the
    vector at each element's end (element 0 never passes one further back);
    Viterbi: the scores before each element. Also returns the final forward
    log scale and Viterbi scores.
    """
    n, S = len(Fm), Fm.shape[1]
    u_in, L_in = np.zeros((n, S)), np.zeros(n)
    for p in range(n):
        u_in[p], L_in[p] = u, Lc
        v, ls = _norm(u @ Fm[p], 0)
        u, Lc = v, Lc + float(ls) + logF[p]
    w_in, M_in = np.zeros((n, S)), np.zeros(n)
    for p in range(n - 1, -1, -1):
        w_in[p], M_in[p] = w, Mc
        if p > 0:
            v, ls = _norm(Fm[p] @ w, 0)
            w, Mc = v, Mc + float(ls) + logF[p]
    d_in = np.zeros((n, S))
    for p in range(n):
        d_in[p] = d
        d = (d[:, None] + Vm[p]).max(axis=0)
    return u_in, L_in, w_in, M_in, d_in, Lc, d


def _scan_inputs(m: HmmModel, parts: DataFrame) -> DataFrame:
    """Incoming forward, backward and Viterbi vectors for the pieces of multi-piece sequences.

    Per-piece operators are computed in parallel; groups of SCAN_GROUP pieces
    are reduced to one product each; one scan per sequence over the group
    products gives every group its incoming vectors; each group then scans its
    own pieces from there.
    """
    S = m.states
    pi = m.pi.astype(float)
    with np.errstate(divide="ignore"):
        log_pi = np.log(pi)
    group = SCAN_GROUP

    def ops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            obs = [np.asarray(o, dtype=np.int64) for o in pdf["obs"]]
            lengths = np.array([len(o) for o in obs])
            first = (pdf["piece"].to_numpy() == 0)
            for idx in _blocks(lengths):
                O = _pad(obs, idx, max(1, int(lengths[idx].max())))
                P, logP, V = _operators(m, O, lengths[idx], first[idx])
                piece = pdf["piece"].to_numpy()[idx]
                yield pd.DataFrame({"seq_id": pdf["seq_id"].to_numpy()[idx], "grp": piece // group,
                                    "piece": piece, "F": list(P.reshape(len(idx), S * S)),
                                    "logF": logP, "V": list(V.reshape(len(idx), S * S))})

    def matrices(pdf):
        n = len(pdf)
        return (np.stack(pdf["F"].to_numpy()).reshape(n, S, S), pdf["logF"].to_numpy(),
                np.stack(pdf["V"].to_numpy()).reshape(n, S, S))

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        Fm, logF, Vm = matrices(pdf)
        P, logP, V = Fm[0], float(logF[0]), Vm[0]
        for k in range(1, len(pdf)):
            P, ls = _norm(P @ Fm[k], (0, 1))
            logP += float(ls) + logF[k]
            V = _maxplus(V, Vm[k])
        return pd.DataFrame({"seq_id": [pdf["seq_id"].iloc[0]], "grp": [pdf["grp"].iloc[0]],
                             "F": [P.reshape(-1)], "logF": [logP], "V": [V.reshape(-1)]})

    def scan_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("grp")
        Fm, logF, Vm = matrices(pdf)
        u_in, L_in, w_in, M_in, d_in, Lc, d = _scan_run(
            Fm, logF, Vm, pi, 0.0, np.full(S, 1.0 / S), float(np.log(S)), log_pi)
        return pd.DataFrame({"seq_id": pdf["seq_id"].to_numpy(), "grp": pdf["grp"].to_numpy(),
                             "u0": list(u_in), "L0": L_in, "wN": list(w_in), "MN": M_in,
                             "d0": list(d_in), "loglik": Lc, "final": int(_argmax_low(d, 0))})

    def scan_pieces(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        Fm, logF, Vm = matrices(pdf)
        top = pdf.iloc[0]
        u_in, L_in, w_in, M_in, d_in, _, _ = _scan_run(
            Fm, logF, Vm, np.asarray(top["u0"], dtype=float), float(top["L0"]),
            np.asarray(top["wN"], dtype=float), float(top["MN"]), np.asarray(top["d0"], dtype=float))
        return pd.DataFrame({"seq_id": pdf["seq_id"].to_numpy(), "piece": pdf["piece"].to_numpy(),
                             "u_in": list(u_in), "L_in": L_in, "w_in": list(w_in), "M_in": M_in,
                             "d_in": list(d_in), "loglik": float(top["loglik"]),
                             "final": int(top["final"])})

    checkpoint_root(parts.sparkSession)
    multi = parts.filter(F.col("n_pieces") > 1).select("seq_id", "piece", "obs")
    op_rows = multi.mapInPandas(ops, _OPS_SCHEMA).checkpoint(eager=True)
    sums = op_rows.groupBy("seq_id", "grp").applyInPandas(summarize, _OPS_SCHEMA.replace("piece long, ", ""))
    starts = sums.groupBy("seq_id").applyInPandas(
        scan_groups, "seq_id long, grp long, u0 array<double>, L0 double, wN array<double>, "
                     "MN double, d0 array<double>, loglik double, final int")
    return (op_rows.join(starts, ["seq_id", "grp"])
            .groupBy("seq_id", "grp").applyInPandas(scan_pieces, _SCAN_SCHEMA))


def _with_inputs(m: HmmModel, parts: DataFrame) -> DataFrame:
    """Pieces with their incoming vectors (null for single-piece sequences, meaning the defaults)."""
    if parts.filter(F.col("n_pieces") > 1).limit(1).count() == 0:
        return parts
    multi = _scan_inputs(m, parts)
    return parts.join(multi, ["seq_id", "piece"], "left")


def _run_pieces(parts: DataFrame, schema: str, m: HmmModel,
                fn: Callable[..., pd.DataFrame | None]) -> DataFrame:
    """Apply ``fn(block)`` to blocks of pieces; a block is a dict of stacked arrays."""
    S = m.states
    pi = m.pi.astype(float)
    with np.errstate(divide="ignore"):
        log_pi = np.log(pi)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            obs = [np.asarray(o, dtype=np.int64) for o in pdf["obs"]]
            lengths = np.array([len(o) for o in obs])
            for idx in _blocks(lengths):
                T = max(1, int(lengths[idx].max()))
                blk = {
                    "seq_id": pdf["seq_id"].to_numpy()[idx],
                    "piece": pdf["piece"].to_numpy()[idx],
                    "start": pdf["start"].to_numpy()[idx],
                    "seq_len": pdf["seq_len"].to_numpy()[idx],
                    "O": _pad(obs, idx, T), "Lr": lengths[idx],
                    "first": pdf["piece"].to_numpy()[idx] == 0,
                    # Incoming vectors; single-piece sequences (null) start from the defaults.
                    "u_in": _stack(pdf, "u_in", idx, pi),
                    "L_in": _fill(pdf, "L_in", idx, 0.0),
                    "w_in": _stack(pdf, "w_in", idx, np.full(S, 1.0 / S)),
                    "M_in": _fill(pdf, "M_in", idx, float(np.log(S))),
                    "d_in": _stack(pdf, "d_in", idx, log_pi),
                }
                for extra in ("states", "end", "before_end"):
                    if extra in pdf:
                        blk[extra] = pdf[extra].to_numpy()[idx]
                out = fn(blk)
                if out is not None and len(out):
                    yield out

    return parts.mapInPandas(run, schema)


def _fill(pdf, col, idx, default):
    if col not in pdf:
        return np.full(len(idx), default)
    v = pdf[col].to_numpy()[idx].astype(float)
    return np.where(np.isnan(v), default, v)


def _long(blk, values: np.ndarray, lengths: np.ndarray | None = None):
    """Flatten per-step (n,T,S) values of valid steps -> seq_id, t, state, value arrays."""
    n, T, S = values.shape
    Lr = blk["Lr"] if lengths is None else lengths
    tt = np.arange(T)
    mask = tt[None, :] < Lr[:, None]
    seq = np.repeat(blk["seq_id"][:, None], T, axis=1)[mask]
    t = (blk["start"][:, None] + tt[None, :])[mask]
    v = values[mask]
    return (np.repeat(seq, S), np.repeat(t, S).astype(np.int32),
            np.tile(np.arange(S, dtype=np.int32), len(seq)), v.reshape(-1))


# ---------------------------------------------------------------- inference

def forward(parts: DataFrame, m: HmmModel) -> DataFrame:
    """ln alpha_t(state) of every step -> ``seq_id, t, state, log_alpha``."""
    def fn(b):
        ahat, cum = _alpha(m, b["O"], b["Lr"], b["first"], b["u_in"], b["L_in"])
        with np.errstate(divide="ignore"):
            la = np.log(ahat) + cum[:, :, None]
        s, t, st, v = _long(b, la)
        return pd.DataFrame({"seq_id": s, "t": t, "state": st, "log_alpha": v})
    return _run_pieces(_with_inputs(m, parts), "seq_id long, t int, state int, log_alpha double", m, fn)


def backward(parts: DataFrame, m: HmmModel) -> DataFrame:
    """ln beta_t(state) of every step (beta = 1 at the last step) -> ``seq_id, t, state, log_beta``."""
    def fn(b):
        bhat, cum = _beta(m, b["O"], b["Lr"], b["w_in"], b["M_in"])
        with np.errstate(divide="ignore"):
            lb = np.log(bhat) + cum[:, :, None]
        s, t, st, v = _long(b, lb)
        return pd.DataFrame({"seq_id": s, "t": t, "state": st, "log_beta": v})
    return _run_pieces(_with_inputs(m, parts), "seq_id long, t int, state int, log_beta double", m, fn)


def log_likelihood(parts: DataFrame, m: HmmModel, via: str = "alpha") -> DataFrame:
    """ln P(obs | model) of every sequence -> ``seq_id, log_likelihood``.

    ``via="alpha"`` sums the forward values at the last step; ``via="beta"``
    computes ln sum_i pi_i B_i(o_0) beta_0(i) from the backward pass. Both give
    the same value up to rounding.
    """
    if via == "beta":
        return _likelihood_from_beta(parts, m)

    def fn(b):
        one = b["piece"] == 0
        if not one.any():
            return None
        _, cum = _alpha(m, b["O"], b["Lr"], b["first"], b["u_in"], b["L_in"])
        return pd.DataFrame({"seq_id": b["seq_id"][one],
                             "log_likelihood": cum[np.arange(len(b["Lr"])), b["Lr"] - 1][one]})
    single = _run_pieces(parts.filter(F.col("n_pieces") == 1), "seq_id long, log_likelihood double", m, fn)
    if parts.filter(F.col("n_pieces") > 1).limit(1).count() == 0:
        return single
    multi = (_scan_inputs(m, parts).filter(F.col("piece") == 0)
             .select("seq_id", F.col("loglik").alias("log_likelihood")))
    return single.unionByName(multi)


def _likelihood_from_beta(parts: DataFrame, m: HmmModel) -> DataFrame:
    def fn(b):
        bhat, cum = _beta(m, b["O"], b["Lr"], b["w_in"], b["M_in"])
        start = m.pi[None, :] * m.B.T[b["O"][:, 0]] * bhat[:, 0]
        with np.errstate(divide="ignore"):
            ll = np.log(start.sum(axis=1)) + cum[:, 0]
        return pd.DataFrame({"seq_id": b["seq_id"], "log_likelihood": ll})
    return _run_pieces(_with_inputs(m, parts).filter(F.col("piece") == 0),
                       "seq_id long, log_likelihood double", m, fn)


def _posterior_parts(m: HmmModel, b):
    ahat, _ = _alpha(m, b["O"], b["Lr"], b["first"], b["u_in"], b["L_in"])
    bhat, _ = _beta(m, b["O"], b["Lr"], b["w_in"], b["M_in"])
    gamma, _ = _norm(ahat * bhat, 2)
    Bt = m.B.T
    O = b["O"]
    xi_in, _ = _norm(ahat[:, :-1, :, None] * m.A[None, None]
                     * (Bt[O[:, 1:]] * bhat[:, 1:])[:, :, None, :], (2, 3))
    xi_edge, _ = _norm(b["u_in"][:, :, None] * m.A[None] * (Bt[O[:, 0]] * bhat[:, 0])[:, None, :], (1, 2))
    return gamma, xi_in, xi_edge


def state_posteriors(parts: DataFrame, m: HmmModel) -> DataFrame:
    """gamma_t(state) of every step -> ``seq_id, t, state, p``."""
    def fn(b):
        ahat, _ = _alpha(m, b["O"], b["Lr"], b["first"], b["u_in"], b["L_in"])
        bhat, _ = _beta(m, b["O"], b["Lr"], b["w_in"], b["M_in"])
        gamma, _ = _norm(ahat * bhat, 2)
        s, t, st, v = _long(b, gamma)
        return pd.DataFrame({"seq_id": s, "t": t, "state": st, "p": v})
    return _run_pieces(_with_inputs(m, parts), "seq_id long, t int, state int, p double", m, fn)


def transition_posteriors(parts: DataFrame, m: HmmModel) -> DataFrame:
    """xi_t(i, j) for t = 0..T-2 -> ``seq_id, t, i, j, p``; a piece also reports the step before it."""
    S = m.states

    def fn(b):
        n, T = b["O"].shape
        _, xi_in, xi_edge = _posterior_parts(m, b)
        frames = []
        if T > 1:
            s, t, ij, v = _long(b, xi_in.reshape(n, T - 1, S * S), lengths=b["Lr"] - 1)
            frames.append(pd.DataFrame({"seq_id": s, "t": t, "i": ij // S, "j": ij % S, "p": v}))
        edge = ~b["first"]
        if edge.any():
            k = int(edge.sum())
            frames.append(pd.DataFrame({
                "seq_id": np.repeat(b["seq_id"][edge], S * S),
                "t": np.repeat(b["start"][edge] - 1, S * S).astype(np.int32),
                "i": np.tile(np.repeat(np.arange(S, dtype=np.int32), S), k),
                "j": np.tile(np.tile(np.arange(S, dtype=np.int32), S), k),
                "p": xi_edge[edge].reshape(-1)}))
        return pd.concat(frames, ignore_index=True) if frames else None
    return _run_pieces(_with_inputs(m, parts), "seq_id long, t int, i int, j int, p double", m, fn)


def _paths(parts: DataFrame, m: HmmModel) -> DataFrame:
    """Pieces with ``end`` (their last step's state on the best path) and ``before_end``.

    Each piece reports, for every possible end state, the path's state just
    before the piece. These small maps compose, so the chain from a
    sequence's last piece back to its first runs in two levels like the
    forward scan: maps of SCAN_GROUP pieces are composed in parallel, one
    chain per sequence runs over the groups, and each group then walks its
    own pieces. ``before_end`` is null-like (-1) for a sequence start.
    """
    S = m.states
    group = SCAN_GROUP
    inp = _with_inputs(m, parts)

    def pred(b):
        psi, delta = _viterbi_inside(m, b["O"], b["Lr"], b["first"], b["d_in"])
        befores = np.stack([_backtrack(psi, b["Lr"], np.full(len(b["Lr"]), j))[1] for j in range(S)], 1)
        return pd.DataFrame({"seq_id": b["seq_id"], "grp": b["piece"] // group, "piece": b["piece"],
                             "pred": list(befores.astype(np.int32)),
                             "best_end": _argmax_low(delta, 1).astype(np.int32)})

    checkpoint_root(parts.sparkSession)
    preds = _run_pieces(inp, "seq_id long, grp long, piece long, pred array<int>, best_end int",
                        m, pred).checkpoint(eager=True)

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        maps = np.stack(pdf["pred"].to_numpy())
        c = np.arange(S)
        for k in range(len(pdf) - 1, -1, -1):
            c = maps[k][c]
        return pd.DataFrame({"seq_id": [pdf["seq_id"].iloc[0]], "grp": [pdf["grp"].iloc[0]],
                             "map": [c.astype(np.int32)],
                             "best_end": [int(pdf["best_end"].iloc[-1])]})

    def chain_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("grp")
        n = len(pdf)
        maps = np.stack(pdf["map"].to_numpy())
        ends = np.zeros(n, dtype=np.int64)
        ends[n - 1] = int(pdf["best_end"].iloc[-1])
        for k in range(n - 1, 0, -1):
            ends[k - 1] = maps[k][ends[k]]
        return pd.DataFrame({"seq_id": pdf["seq_id"].to_numpy(), "grp": pdf["grp"].to_numpy(),
                             "grp_end": ends.astype(np.int32)})

    def chain_pieces(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        n = len(pdf)
        maps = np.stack(pdf["pred"].to_numpy())
        end = np.zeros(n, dtype=np.int64)
        end[n - 1] = int(pdf["grp_end"].iloc[0])
        for p in range(n - 1, 0, -1):
            end[p - 1] = maps[p][end[p]]
        pieces_ = pdf["piece"].to_numpy()
        before = np.concatenate([[maps[0][end[0]]], end[:-1]])
        before = np.where(pieces_ == 0, -1, before)
        return pd.DataFrame({"seq_id": pdf["seq_id"].to_numpy(), "piece": pieces_,
                             "end": end.astype(np.int32), "before_end": before.astype(np.int32)})

    group_ends = (preds.groupBy("seq_id", "grp")
                  .applyInPandas(compose, "seq_id long, grp long, map array<int>, best_end int")
                  .groupBy("seq_id").applyInPandas(chain_groups, "seq_id long, grp long, grp_end int"))
    ends = (preds.join(group_ends, ["seq_id", "grp"]).groupBy("seq_id", "grp")
            .applyInPandas(chain_pieces, "seq_id long, piece long, end int, before_end int"))
    return inp.join(ends, ["seq_id", "piece"])


def _decoded(parts: DataFrame, m: HmmModel, fn, schema: str) -> DataFrame:
    """Run ``fn(block, path)`` on every piece with its best path fixed.

    A sequence of one piece ends in its own best state, so it is decoded in a single pass.
    """
    def whole(b):
        psi, delta = _viterbi_inside(m, b["O"], b["Lr"], b["first"], b["d_in"])
        path, _ = _backtrack(psi, b["Lr"], _argmax_low(delta, 1))
        return fn({**b, "before_end": np.full(len(path), -1)}, path)

    def piece(b):
        psi, _ = _viterbi_inside(m, b["O"], b["Lr"], b["first"], b["d_in"])
        path, _ = _backtrack(psi, b["Lr"], b["end"].astype(np.int64))
        return fn(b, path)

    single = _run_pieces(parts.filter(F.col("n_pieces") == 1), schema, m, whole)
    multi = parts.filter(F.col("n_pieces") > 1)
    if multi.limit(1).count() == 0:
        return single
    return single.unionByName(_run_pieces(_paths(multi, m), schema, m, piece))


def decode(parts: DataFrame, m: HmmModel) -> DataFrame:
    """Viterbi path of every sequence -> ``seq_id, t, state``; ties go to the lowest state."""
    def fn(b, path):
        s, t, _st, v = _long(b, path[:, :, None])
        return pd.DataFrame({"seq_id": s, "t": t, "state": v.astype(np.int32)})
    return _decoded(parts, m, fn, "seq_id long, t int, state int")


def decoding_accuracy(parts: DataFrame, m: HmmModel) -> DataFrame:
    """Viterbi paths against the given states -> ``seq_id, steps, matches, accuracy``."""
    def fn(b, path):
        given = _pad(b["states"], range(len(path)), path.shape[1])
        matches = ((path == given) & (np.arange(path.shape[1]) < b["Lr"][:, None])).sum(axis=1)
        return pd.DataFrame({"seq_id": b["seq_id"], "matches": matches, "steps": b["Lr"].astype(np.int64)})
    per_piece = _decoded(parts, m, fn, "seq_id long, matches long, steps long")
    return (per_piece.groupBy("seq_id").agg(F.sum("steps").alias("steps"), F.sum("matches").alias("matches"))
            .select("seq_id", "steps", "matches", (F.col("matches") / F.col("steps")).alias("accuracy")))


# ---------------------------------------------------------------- training statistics

_STATS_SCHEMA = "kind string, i int, j int, v double"


def _stat_rows(parts: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per cell of the matrices in ``parts``; a vector is a matrix of one column."""
    frames = []
    for kind, arr in parts.items():
        a = arr.reshape(len(arr), -1)
        i, j = np.indices(a.shape, dtype=np.int32)
        frames.append(pd.DataFrame({"kind": kind, "i": i.reshape(-1), "j": j.reshape(-1), "v": a.reshape(-1)}))
    return pd.concat(frames, ignore_index=True)


def _expected_counts(m: HmmModel, b: dict) -> dict[str, np.ndarray]:
    """Expected counts of every piece in a block, by kind: pi, An, Ad, Bn and Bd."""
    n, T = b["O"].shape
    gamma, xi_in, xi_edge = _posterior_parts(m, b)
    tt = np.arange(T)
    valid = (tt[None, :] < b["Lr"][:, None]).astype(float)
    glob_t = b["start"][:, None] + tt[None, :]
    not_final = valid * (glob_t < (b["seq_len"] - 1)[:, None])
    # Transitions (t, t+1) inside the piece, plus the one entering it; the
    # step before the piece is counted in A's denominator by its own piece.
    a_num = ((xi_in * valid[:, 1:, None, None]).sum(axis=1) if T > 1
             else np.zeros((n, m.states, m.states)))
    a_num = a_num + xi_edge * (~b["first"])[:, None, None]
    a_den = (gamma * not_final[:, :, None]).sum(axis=1)
    onehot = np.eye(m.symbols)[b["O"]] * valid[:, :, None]
    b_num = np.einsum("nts,ntk->nsk", gamma, onehot)
    b_den = (gamma * valid[:, :, None]).sum(axis=1)
    g0 = gamma[:, 0] * b["first"][:, None]
    return {"pi": g0, "An": a_num, "Ad": a_den, "Bn": b_num, "Bd": b_den}


def _pooled(rows: DataFrame) -> dict[str, np.ndarray]:
    """The sums of all blocks' statistics; only these few numbers reach the driver."""
    return _collect_matrix(rows.groupBy("kind", "i", "j").agg(F.sum("v").alias("v")))


def _collect_matrix(df: DataFrame) -> dict[str, np.ndarray]:
    out: dict[str, dict] = {}
    for r in df.collect():
        out.setdefault(r["kind"], {})[(r["i"], r["j"])] = r["v"]
    res = {}
    for kind, cells in out.items():
        a = np.zeros((1 + max(i for i, _ in cells), 1 + max(j for _, j in cells)))
        for (i, j), v in cells.items():
            a[i, j] = v
        res[kind] = a
    return res


def _safe_div(num, den):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(den > 0, num / np.where(den > 0, den, 1.0), 0.0)


def baum_welch_round(parts: DataFrame, m: HmmModel) -> HmmModel:
    """One soft-EM round pooling expected counts over all sequences; 0/0 keeps the old value."""
    def fn(b):
        counts = {kind: c.sum(axis=0) for kind, c in _expected_counts(m, b).items()}
        return _stat_rows({**counts, "n": np.array([b["first"].sum()], dtype=float)})

    st = _pooled(_run_pieces(_with_inputs(m, parts), _STATS_SCHEMA, m, fn))
    n = st.get("n", np.zeros((1, 1)))[0, 0]
    if n == 0:
        return m
    S, K = m.states, m.symbols
    pi = _pad2(st["pi"], S, 1)[:, 0] / n
    an, ad = _pad2(st["An"], S, S), _pad2(st["Ad"], S, 1)[:, 0]
    bn, bd = _pad2(st["Bn"], S, K), _pad2(st["Bd"], S, 1)[:, 0]
    A = np.where(ad[:, None] > 0, _safe_div(an, ad[:, None]), m.A)
    B = np.where(bd[:, None] > 0, _safe_div(bn, bd[:, None]), m.B)
    return HmmModel(pi, A, B)


def _pad2(a: np.ndarray, r: int, c: int) -> np.ndarray:
    out = np.zeros((r, c))
    out[:a.shape[0], :a.shape[1]] = a[:r, :c]
    return out


def averaged_em_round(parts: DataFrame, m: HmmModel) -> HmmModel:
    """One round of per-sequence re-estimates, summed over sequences and renormalised per row."""
    S, K = m.states, m.symbols
    widths = {"pi": (S,), "An": (S, S), "Ad": (S,), "Bn": (S, K), "Bd": (S,)}
    ends = np.cumsum([int(np.prod(w)) for w in widths.values()])

    def estimated(c: dict[str, np.ndarray]) -> pd.DataFrame:
        """The estimates of whole sequences, added up."""
        return _stat_rows({"pi": c["pi"].sum(axis=0),
                           "A": _safe_div(c["An"], c["Ad"][:, :, None]).sum(axis=0),
                           "B": _safe_div(c["Bn"], c["Bd"][:, :, None]).sum(axis=0)})

    def cells(b):
        """All counts of a piece in one row, to be added to those of its sequence's other pieces."""
        counts = np.concatenate([c.reshape(len(c), -1) for c in _expected_counts(m, b).values()], axis=1)
        return pd.DataFrame({"seq_id": b["seq_id"], "c": list(counts)})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                split = np.split(pdf.drop(columns="seq_id").to_numpy(), ends[:-1], axis=1)
                yield estimated({k: x.reshape(-1, *w) for (k, w), x in zip(widths.items(), split)})

    # A sequence of one piece is estimated where its counts arise.
    rows = _run_pieces(parts.filter(F.col("n_pieces") == 1), _STATS_SCHEMA, m,
                       lambda b: estimated(_expected_counts(m, b)))
    multi = parts.filter(F.col("n_pieces") > 1)
    if multi.limit(1).count():
        counts = _run_pieces(_with_inputs(m, multi), "seq_id long, c array<double>", m, cells)
        sums = counts.groupBy("seq_id").agg(*[F.sum(F.get("c", i)).alias(f"c{i}") for i in range(ends[-1])])
        rows = rows.unionByName(sums.mapInPandas(whole, _STATS_SCHEMA))
    st = _pooled(rows)
    if "pi" not in st:
        return m
    pi_s = _pad2(st["pi"], S, 1)[:, 0]
    pi = pi_s / pi_s.sum() if pi_s.sum() > 0 else m.pi
    a, b = _pad2(st["A"], S, S), _pad2(st["B"], S, K)
    ra, rb = a.sum(1), b.sum(1)
    A = np.where(ra[:, None] > 0, _safe_div(a, ra[:, None]), m.A)
    B = np.where(rb[:, None] > 0, _safe_div(b, rb[:, None]), m.B)
    return HmmModel(pi, A, B)


def viterbi_round(parts: DataFrame, m: HmmModel, pseudo: float = 1.0) -> HmmModel:
    """One hard-EM round: decode, then recount transitions and emissions (pi unchanged)."""
    S, K = m.states, m.symbols

    def fn(b, path):
        valid = np.arange(path.shape[1]) < b["Lr"][:, None]
        inner, edge = valid[:, 1:], ~b["first"]
        a = np.bincount((path[:, :-1] * S + path[:, 1:])[inner], minlength=S * S)
        a += np.bincount(b["before_end"][edge].astype(np.int64) * S + path[edge, 0], minlength=S * S)
        e = np.bincount((path * K + b["O"])[valid], minlength=S * K)
        return _stat_rows({"A": a.reshape(S, S).astype(float), "B": e.reshape(S, K).astype(float)})

    st = _pooled(_decoded(parts, m, fn, _STATS_SCHEMA))
    a = _pad2(st.get("A", np.zeros((S, S))), S, S)
    b = _pad2(st.get("B", np.zeros((S, K))), S, K)
    A = (a + pseudo) / (a.sum(1, keepdims=True) + S * pseudo)
    B = (b + pseudo) / (b.sum(1, keepdims=True) + K * pseudo)
    return HmmModel(m.pi.copy(), A, B)


def train(parts: DataFrame, start: HmmModel, rounds: int, step, store: RoundStore,
          tol: float | None = None) -> HmmModel:
    """Run ``step`` for up to ``rounds`` rounds, saving the model after each one.

    With ``tol``, stop once the Frobenius norms of the changes in A and B sum
    below it. A rerun with the same store resumes after the last saved round.
    """
    m = start
    store.bind({"job": "hmm", "step": getattr(step, "__qualname__", ""), "start": start.rows()})
    last = store.last_round()
    last = None if last is None else min(last, rounds)
    done = 0
    if last is not None:
        m = HmmModel.from_rows(store.load_rows(last))
        done = last
    cached = parts.persist(StorageLevel.MEMORY_AND_DISK)
    for r in range(done + 1, rounds + 1):
        new = step(cached, m)
        store.save_rows(r, [dict(zip(("kind", "i", "j", "p"), row)) for row in new.rows()])
        store.commit(r)
        delta = np.linalg.norm(new.A - m.A) + np.linalg.norm(new.B - m.B)
        m = new
        if tol is not None and delta < tol:
            break
    cached.unpersist()
    return m


# ---------------------------------------------------------------- supervised counting (pure Spark)

def _labelled_steps(parts: DataFrame) -> DataFrame:
    """Long form ``seq_id, pos, symbol, state`` of the steps in ``parts``."""
    z = parts.select("seq_id", "start", F.posexplode(F.arrays_zip(
        F.col("obs").alias("symbol"), F.col("states").alias("state"))).alias("k", "z"))
    return z.select("seq_id", (F.col("start") + F.col("k")).alias("pos"),
                    F.col("z.symbol").alias("symbol"), F.col("z.state").alias("state"))


def _counts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """First states, transitions and emissions -> ``<keys>, kind, i, j, c``.

    Transitions pair each step with the next position of its sequence through
    an equi-join on ``(seq_id, pos)``, a key that is unique per step, so no
    sequence is gathered in one task.
    """
    st = _labelled_steps(parts)
    first = st.filter(F.col("pos") == 0).select(
        *keys, F.lit("pi").alias("kind"), F.col("state").alias("i"), F.lit(None).cast("int").alias("j"))
    nxt = st.select("seq_id", (F.col("pos") - 1).alias("pos"), F.col("state").alias("_next"))
    trans = st.join(nxt, ["seq_id", "pos"]).select(
        *keys, F.lit("A").alias("kind"), F.col("state").alias("i"), F.col("_next").alias("j"))
    emis = st.select(*keys, F.lit("B").alias("kind"), F.col("state").alias("i"),
                     F.col("symbol").alias("j"))
    return (first.unionByName(trans).unionByName(emis)
            .groupBy(*keys, "kind", "i", "j").agg(F.count(F.lit(1)).alias("c")))


def fit_supervised(parts: DataFrame, S: int, K: int, pseudo: float = 1.0) -> DataFrame:
    """pi, A and B from labelled sequences: (count + pseudo) / (row total + width * pseudo)."""
    spark = parts.sparkSession
    counts = _counts(parts, [])
    cells = ([("pi", i, None, S) for i in range(S)]
             + [("A", i, j, S) for i in range(S) for j in range(S)]
             + [("B", i, k, K) for i in range(S) for k in range(K)])
    grid = spark.createDataFrame(cells, "kind string, i int, j int, width int")
    cond = ((grid["kind"] == counts["kind"]) & (grid["i"] == counts["i"])
            & grid["j"].eqNullSafe(counts["j"]))
    # counts has at most one row per model cell (states and symbols are checked ranges).
    j = grid.join(broadcast_built(counts, len(cells)), cond, "left").select(
        grid["kind"], grid["i"], grid["j"], "width", F.coalesce(counts["c"], F.lit(0)).alias("c"))
    row = Window.partitionBy(F.when(F.col("kind") == "pi", F.lit(-1)).otherwise(F.col("i")), "kind")
    p = (F.col("c") + F.lit(pseudo)) / (F.sum("c").over(row) + F.col("width") * F.lit(pseudo))
    return j.select("kind", "i", "j", p.alias("p"))


def fit_per_sequence(parts: DataFrame, S: int, K: int, pseudo: float = 1.0) -> DataFrame:
    """A and B per labelled sequence with a uniform pi -> ``seq_id, kind, i, j, p``.

    Each sequence's model cells (a fixed grid of S*S + S*K) are generated in
    its row and joined with its counts on (seq_id, cell).
    """
    counts = _counts(parts, ["seq_id"]).filter(F.col("kind") != "pi")
    seqs = parts.select("seq_id").distinct()
    cells = ([F.struct(F.lit("A").alias("kind"), F.lit(i).alias("i"), F.lit(j).alias("j"),
                       F.lit(S).alias("width")) for i in range(S) for j in range(S)]
             + [F.struct(F.lit("B").alias("kind"), F.lit(i).alias("i"), F.lit(k).alias("j"),
                         F.lit(K).alias("width")) for i in range(S) for k in range(K)])
    grid = seqs.select("seq_id", F.explode(F.array(*cells)).alias("g")).select(
        "seq_id", "g.kind", "g.i", "g.j", "g.width")
    j = grid.join(counts, ["seq_id", "kind", "i", "j"], "left").fillna(0, subset=["c"])
    row = Window.partitionBy("seq_id", "kind", "i")
    p = (F.col("c") + F.lit(pseudo)) / (F.sum("c").over(row) + F.col("width") * F.lit(pseudo))
    ab = j.select("seq_id", "kind", "i", "j", p.alias("p"))
    pi = seqs.select("seq_id", F.lit("pi").alias("kind"),
                     F.explode(F.array(*[F.lit(i) for i in range(S)])).alias("i"),
                     F.lit(None).cast("int").alias("j"), F.lit(1.0 / S).alias("p"))
    return ab.unionByName(pi)
