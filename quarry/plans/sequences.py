"""Hidden Markov model jobs over ``symbol_steps`` sequences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import hmm
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.store import RoundStore
from quarry.sources.tables import SCHEMAS, read_table

# The fixed starting model: 3 hidden states, 6 symbols.
M0_PI = [0.6, 0.3, 0.1]
M0_A = [[0.7, 0.2, 0.1],
        [0.2, 0.6, 0.2],
        [0.1, 0.3, 0.6]]
M0_B = [[0.3, 0.3, 0.2, 0.1, 0.05, 0.05],
        [0.1, 0.2, 0.3, 0.2, 0.1, 0.1],
        [0.05, 0.05, 0.1, 0.2, 0.3, 0.3]]
STATES, SYMBOLS = 3, 6


def model_m0() -> hmm.HmmModel:
    return hmm.HmmModel(np.array(M0_PI), np.array(M0_A), np.array(M0_B))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_steps")


def _valid(spark: SparkSession, data_dir: str, labelled: bool = False) -> DataFrame:
    """Pieces of the sequences whose symbols are all in range (and fully labelled, if asked).

    The pieces are checkpointed: inference makes two or three passes over them.
    """
    checkpoint_root(spark)
    return hmm.pieces(_steps(spark, data_dir), STATES, SYMBOLS, labelled_only=labelled).checkpoint(eager=True)


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sequence's symbols, and its states when every step has one, ordered by step."""
    return hmm.sequences(_steps(spark, data_dir))


EVENT_SEQUENCES_SQL = """
WITH d AS (SELECT DISTINCT seq_id, t, symbol, state FROM symbol_steps)
SELECT seq_id, list(symbol ORDER BY t) AS obs,
       CASE WHEN count(state) = count(*) THEN list(state ORDER BY t) END AS states
FROM d GROUP BY seq_id
"""


def hmm_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln alpha of every step and state under the fixed model."""
    return hmm.forward(_valid(spark, data_dir), model_m0())


def hmm_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln beta of every step and state under the fixed model."""
    return hmm.backward(_valid(spark, data_dir), model_m0())


def hmm_sequence_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln P(obs) of every sequence under the fixed model."""
    return hmm.log_likelihood(_valid(spark, data_dir), model_m0())


def hmm_viterbi_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable state path of every sequence under the fixed model."""
    return hmm.decode(_valid(spark, data_dir), model_m0())


def hmm_state_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of each state at each step under the fixed model."""
    return hmm.state_posteriors(_valid(spark, data_dir), model_m0())


def hmm_transition_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of each transition between consecutive steps under the fixed model."""
    return hmm.transition_posteriors(_valid(spark, data_dir), model_m0())


def hmm_decoding_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of steps where the decoded state equals the given one, per fully labelled sequence."""
    labelled = _valid(spark, data_dir).join(_fully_labelled(spark, data_dir), "seq_id", "left_semi")
    return hmm.decoding_accuracy(labelled, model_m0())


def _fully_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences in which every step has a state (any value)."""
    steps = _steps(spark, data_dir).select("seq_id", "t", "state").distinct()
    return (steps.groupBy("seq_id").agg(F.min(F.when(F.col("state").isNull(), 0).otherwise(1)).alias("_a"))
            .filter(F.col("_a") == 1).select("seq_id"))


def hmm_supervised_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """pi, A and B counted over the fully labelled sequences, pseudo-count 1; saved as a table."""
    labelled = _valid(spark, data_dir, labelled=True)
    model = hmm.fit_supervised(labelled, STATES, SYMBOLS, 1.0)
    path = model_path or scratch_path(spark, "hmm-supervised")
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LABELLED_SQL = """
d AS (SELECT DISTINCT seq_id, t, symbol, state FROM symbol_steps),
ok AS (SELECT seq_id FROM d GROUP BY seq_id
       HAVING bool_and(symbol BETWEEN 0 AND 5) AND count(state) = count(*)
          AND bool_and(state BETWEEN 0 AND 2)),
s AS (SELECT d.*, row_number() OVER (PARTITION BY d.seq_id ORDER BY t) AS k FROM d JOIN ok USING (seq_id)),
tr AS (SELECT a.seq_id, a.state AS i, b.state AS j FROM s a JOIN s b ON a.seq_id = b.seq_id AND b.k = a.k + 1),
grid AS (SELECT 'pi' AS kind, i, NULL::INTEGER AS j, 3 AS width FROM range(3) r(i)
         UNION ALL SELECT 'A', i, j, 3 FROM range(3) r(i), range(3) q(j)
         UNION ALL SELECT 'B', i, j, 6 FROM range(3) r(i), range(6) q(j)),
cnt AS (SELECT 'pi' AS kind, state AS i, NULL::INTEGER AS j, count(*) AS c FROM s WHERE k = 1 GROUP BY state
        UNION ALL SELECT 'A', i, j, count(*) FROM tr GROUP BY i, j
        UNION ALL SELECT 'B', state, symbol, count(*) FROM s GROUP BY state, symbol)
"""

HMM_SUPERVISED_FIT_SQL = "WITH " + _LABELLED_SQL + """,
g AS (SELECT grid.kind, CAST(grid.i AS INTEGER) AS i, CAST(grid.j AS INTEGER) AS j, width,
             coalesce(cnt.c, 0) AS c
      FROM grid LEFT JOIN cnt ON grid.kind = cnt.kind AND grid.i = cnt.i AND grid.j IS NOT DISTINCT FROM cnt.j)
SELECT kind, i, j, (c + 1.0) / (sum(c) OVER (PARTITION BY kind, CASE WHEN kind = 'pi' THEN -1 ELSE i END) + width) AS p
FROM g
"""


def hmm_per_sequence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A and B per fully labelled sequence (pseudo-count 1) with a uniform pi."""
    labelled = _valid(spark, data_dir, labelled=True)
    return hmm.fit_per_sequence(labelled, STATES, SYMBOLS, 1.0)


HMM_PER_SEQUENCE_FIT_SQL = "WITH " + _LABELLED_SQL + """,
pc AS (SELECT 'A' AS kind, seq_id, i, j, count(*) AS c FROM tr GROUP BY seq_id, i, j
       UNION ALL SELECT 'B', seq_id, state, symbol, count(*) FROM s GROUP BY seq_id, state, symbol),
g AS (SELECT ok.seq_id, grid.kind, CAST(grid.i AS INTEGER) AS i, CAST(grid.j AS INTEGER) AS j, width,
             coalesce(pc.c, 0) AS c
      FROM ok, grid LEFT JOIN pc ON pc.seq_id = ok.seq_id AND pc.kind = grid.kind AND pc.i = grid.i AND pc.j = grid.j
      WHERE grid.kind <> 'pi')
SELECT seq_id, kind, i, j, (c + 1.0) / (sum(c) OVER (PARTITION BY seq_id, kind, i) + width) AS p FROM g
UNION ALL
SELECT seq_id, 'pi', CAST(r.i AS INTEGER), NULL::INTEGER, 1.0 / 3 FROM ok, range(3) r(i)
"""


def _train(spark: SparkSession, data_dir: str, rounds: int, step, name: str,
           store_path: str | None, tol: float | None = None) -> DataFrame:
    store = RoundStore(spark, store_path or scratch_path(spark, name), fresh=store_path is None)
    m = hmm.train(_valid(spark, data_dir), model_m0(), rounds, step, store, tol)
    return m.to_df(spark)


def hmm_baum_welch(spark: SparkSession, data_dir: str, rounds: int = 5,
                   store_path: str | None = None) -> DataFrame:
    """Five Baum-Welch rounds from the fixed model, pooling expected counts over all sequences."""
    return _train(spark, data_dir, rounds, hmm.baum_welch_round, "hmm-bw", store_path)


def hmm_viterbi_training(spark: SparkSession, data_dir: str, rounds: int = 5,
                         store_path: str | None = None) -> DataFrame:
    """Up to five hard-EM rounds (decode, recount A and B with pseudo-count 1; pi fixed)."""
    return _train(spark, data_dir, rounds, hmm.viterbi_round, "hmm-viterbi", store_path, tol=1e-9)


def hmm_parallel_em(spark: SparkSession, data_dir: str, rounds: int = 5,
                    store_path: str | None = None) -> DataFrame:
    """Five rounds of per-sequence re-estimates, summed over sequences and renormalised."""
    return _train(spark, data_dir, rounds, hmm.averaged_em_round, "hmm-avg", store_path)


def run_parallel_em(spark: SparkSession, input_path: str, output_path: str, rounds: int,
                    store_path: str) -> None:
    """Entry point: read step rows with a fixed schema, train, save each round, write the model."""
    steps = spark.read.schema(SCHEMAS["symbol_steps"]).parquet(input_path)
    parts = hmm.pieces(steps, STATES, SYMBOLS)
    m = hmm.train(parts, model_m0(), rounds, hmm.averaged_em_round, RoundStore(spark, store_path))
    m.to_df(spark).write.mode("overwrite").parquet(output_path)


def _run_training(spark: SparkSession, input_path: str, output_path: str, rounds: int,
                  store_path: str, step, tol: float | None = None) -> None:
    steps = spark.read.schema(SCHEMAS["symbol_steps"]).parquet(input_path)
    parts = hmm.pieces(steps, STATES, SYMBOLS)
    m = hmm.train(parts, model_m0(), rounds, step, RoundStore(spark, store_path), tol)
    m.to_df(spark).write.mode("overwrite").parquet(output_path)


def run_baum_welch(spark: SparkSession, input_path: str, output_path: str, rounds: int,
                   store_path: str) -> None:
    """Entry point: Baum-Welch from the fixed starting model, saving each round; resumable."""
    _run_training(spark, input_path, output_path, rounds, store_path, hmm.baum_welch_round)


def run_viterbi_training(spark: SparkSession, input_path: str, output_path: str, rounds: int,
                         store_path: str) -> None:
    """Entry point: hard-EM (Viterbi) training, saving each round; stops early once converged."""
    _run_training(spark, input_path, output_path, rounds, store_path, hmm.viterbi_round, tol=1e-9)
