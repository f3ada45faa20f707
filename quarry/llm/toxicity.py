"""Toxicity by the nearest labelled examples, with the examples as evidence.

Texts become TF-IDF vectors over all words of the examples, in which a word weighs more the more
surely it tells the classes apart. A text's nearest labelled examples by cosine are found exactly in
a block-max inverted index, and their labels vote with a weight that falls with distance. A text
with none of the words is scored by the share of toxic examples without words.

The labelled examples are a sample of bounded size; document frequencies cover all documents.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import Memo

WORDS = re.compile(r"[^\W\d_]+")
BLOCK = 64  # examples in a block of the index
COMMON = 8  # a term in at least one of this many places has a row with its weights in all places
AT_ONCE = 64  # queries whose products with all examples are held at once
READ_FIRST = 0.95  # share of a query's largest possible product whose terms are read for all examples


def words(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


class Postings:
    """The weights of terms in ``n`` places, which are examples or blocks of them."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, n: int, n_terms: int):
        """Entries come in order of their terms."""
        self.places, self.weights, self.n = places, weights, n
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON >= max(n, 1))
        self.row = np.full(n_terms, -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        row = self.row[terms]
        self.rows[row[row >= 0], places[row >= 0]] = weights[row >= 0]

    def products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The inner product of these terms with every place."""
        row = self.row[terms]
        common = row >= 0
        return (self.rare_products(terms[~common], weights[~common])
                + weights[common].astype(np.float32) @ self.rows[row[common]])

    def rare_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The same for terms without a row."""
        size = self.starts[terms + 1] - self.starts[terms]
        at = ranges(self.starts[terms], size)
        return np.bincount(self.places[at], self.weights[at] * np.repeat(weights, size), self.n)


class BlockMaxIndex:
    """Exact top-k by inner product over sparse non-negative vectors.

    Common terms are read for all examples and many queries in one matrix product, then the rare terms
    that can add most. What the others can still add is bounded by their largest weights in each block of
    examples, and only examples that can reach the top k with that are scored in full. Memory grows with
    the entries of the vectors alone.
    """

    def __init__(self, vectors: Iterable[dict[int, float]], n_terms: int):
        sizes, terms, weights = array("i"), array("i"), array("f")
        for vector in vectors:
            sizes.append(len(vector))
            terms.extend(vector.keys())
            weights.extend(vector.values())
        self.__setstate__((np.array(sizes, np.int32), np.array(terms, np.int32),
                           np.array(weights, np.float32), n_terms))

    def __getstate__(self) -> tuple:
        """The vectors alone, as everything else follows from them: less to send to executors."""
        return self.sizes, self.terms, self.weights, self.n_terms

    def __setstate__(self, state: tuple) -> None:
        self.sizes, self.terms, self.weights, n_terms = state
        self.n, self.n_terms = len(self.sizes), n_terms
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        order = np.argsort(self.terms, kind="stable")
        terms, weights = self.terms[order], self.weights[order]
        examples = np.repeat(np.arange(self.n, dtype=np.int32), self.sizes)[order]
        self.of_examples = Postings(terms, examples, weights, self.n, n_terms)
        blocks = max(-(-self.n // BLOCK), 1)
        cells, first = np.unique(terms.astype(np.int64) * blocks + examples // BLOCK, return_index=True)
        maxima = np.maximum.reduceat(weights, first) if len(first) else np.zeros(0)
        self.of_blocks = Postings(cells // blocks, (cells % blocks).astype(np.int32), maxima, blocks, n_terms)
        self.largest = np.zeros(n_terms)
        np.maximum.at(self.largest, self.terms, self.weights)
        self.query = np.zeros(n_terms)  # all zero between searches

    def search(self, query: dict[int, float], k: int) -> list[tuple[int, float]]:
        """The ``k`` largest positive products, largest first, ties to the earlier example."""
        terms = np.fromiter(query.keys(), np.int64, len(query))
        weights = np.fromiter(query.values(), float, len(query))
        near, products = next(self.search_all([(terms, weights)], k))
        return list(zip(near.tolist(), products.tolist()))

    def search_all(self, queries: list[tuple[np.ndarray, np.ndarray]],
                   k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What :meth:`search` finds for each query of terms and weights, as examples and products."""
        for at in range(0, len(queries), AT_ONCE):
            some = queries[at:at + AT_ONCE]
            common = np.zeros((len(some), len(self.of_examples.rows)), np.float32)
            for i, (terms, weights) in enumerate(some):
                row = self.of_examples.row[terms]
                common[i, row[row >= 0]] = weights[row >= 0]
            for query, scores in zip(some, common @ self.of_examples.rows):
                yield self._best(*query, scores, k)

    def _best(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
        """The search for one query, whose products over common terms are ``scores``."""
        if not len(terms) or not self.n:
            return np.zeros(0, np.int64), np.zeros(0)
        most = weights * self.largest[terms]
        rare = np.flatnonzero(self.of_examples.row[terms] < 0)
        rare = rare[np.argsort(-most[rare], kind="stable")]
        total = most.sum()
        left = np.cumsum(most[rare][::-1])[::-1]  # what each rare term and those after it can add
        cut = int(np.searchsorted(-left, (READ_FIRST - 1) * total))
        first, rest = rare[:cut], rare[cut:]
        scores = scores + self.of_examples.rare_products(terms[first], weights[first])
        least = np.partition(scores, -k)[-k] if k < self.n else 0.0
        bounds = scores + np.repeat(self.of_blocks.products(terms[rest], weights[rest]), BLOCK)[:self.n]
        # A little slack, as these sums round differently from the exact ones.
        slack = 1e-5 * total
        near = np.flatnonzero((bounds > -slack) & (bounds >= least - slack))
        self.query[terms] = weights
        at = ranges(self.starts[near], self.sizes[near])
        exact = np.bincount(np.repeat(np.arange(len(near)), self.sizes[near]),
                            self.query[self.terms[at]] * self.weights[at], len(near))
        self.query[terms] = 0
        top = np.lexsort((near, -exact))[:k]
        top = top[exact[top] > 0]
        return near[top], exact[top]


class ToxicityModel:
    """Labelled examples over ``terms``; sized by the sample, whatever the corpus."""

    def __init__(self, terms: dict[str, int], weights: np.ndarray,
                 examples: list[tuple[int, int, np.ndarray, np.ndarray]], k: int = 25):
        """Examples are id, label, terms and how often each occurs."""
        self.terms, self.weights, self.k = terms, weights, k
        labels = [e[1] for e in examples if not len(e[2])]
        self.prior = (sum(e[1] for e in examples) + 0.5) / (len(examples) + 1)
        self.without = (sum(labels) + self.prior) / (len(labels) + 1)
        examples = [e for e in examples if len(e[2])]
        self.examples = [e[:2] for e in examples]
        self.index = BlockMaxIndex((dict(zip(e[2].tolist(), self.vector(e[2], e[3]).tolist())) for e in examples),
                                   len(terms))

    def vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The TF-IDF vector, of length 1, of a text with these terms (at least one)."""
        weights = (1 + np.log(times)) * self.weights[terms]
        return weights / math.sqrt(weights @ weights)

    def found(self, text: str | None) -> bytes:
        """The known terms of a text in order and how often each occurs, as 32-bit integers."""
        counts = Counter(words(text))
        terms = np.fromiter(map(self.terms.get, counts, repeat(-1)), np.int32, len(counts))
        known = np.flatnonzero(terms >= 0)
        known = known[np.argsort(terms[known])]
        return np.stack([terms[known], np.fromiter(counts.values(), np.int32, len(counts))[known]]).tobytes()

    def score_all(self, texts: list[bytes]) -> list[dict]:
        """Score and evidence of texts given as :meth:`found` gives them."""
        pairs = [np.frombuffer(t, np.int32).reshape(2, -1) for t in texts]
        near = self.index.search_all([(p[0], self.vector(*p)) if p.size else (p[0], p[1].astype(float))
                                      for p in pairs], self.k)
        return [self._vote(*n) if p.size else {"score": self.without, "evidence": []}
                for p, n in zip(pairs, near)]

    def _vote(self, near: np.ndarray, cosines: np.ndarray) -> dict:
        # One neighbour's worth of the prior keeps a few votes from giving certainty.
        near, cosines = near.tolist(), cosines.tolist()
        votes = [(1 / (1.1 - cosine), self.examples[i][1]) for i, cosine in zip(near, cosines)]
        return {"score": (sum(w * y for w, y in votes) + self.prior) / (sum(w for w, _ in votes) + 1),
                "evidence": [{"example": self.examples[i][0], "cosine": min(cosine, 1.0)}
                             for i, cosine in zip(near[:5], cosines[:5])]}

    def score(self, text: Column | str) -> Column:
        """``struct<score, evidence>`` of a text column.

        The score is between 0 and 1, higher for texts more like toxic examples; evidence holds
        the ids and cosines of up to five nearest examples. Null and empty texts have no words.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        scores = None

        @F.arrow_udf("struct<score:double,evidence:array<struct<example:long,cosine:double>>>")
        def scored(texts: pa.Array) -> pa.Array:
            nonlocal scores
            if scores is None:  # once a task
                scores = Memo(lambda found: model.value.score_all([found])[0], 5_000)
            rows = []
            for at in range(0, len(texts), AT_ONCE):
                found = [model.value.found(t) for t in texts[at:at + AT_ONCE].to_pylist()]
                scores.learn(set(found), model.value.score_all)
                rows += map(scores.__getitem__, found)
            return pa.array(
                rows,
                pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(
                    [("example", pa.int64()), ("cosine", pa.float64())])))]))

        return scored(text)


def word_weights(in_toxic: np.ndarray, in_any: np.ndarray, toxic: int, n: int) -> np.ndarray:
    """How surely words tell the classes apart, from the examples that have them.

    This is the cube of the z score of the difference between the classes, so that many chance
    words do not outweigh an insult. No word is left without a weight.
    """
    clean, both = n - toxic, in_any / max(n, 1)
    apart = np.abs(in_toxic / max(toxic, 1) - (in_any - in_toxic) / max(clean, 1))
    spread = np.sqrt(both * (1 - both) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    z = np.divide(apart, spread, out=np.zeros(len(in_any)), where=spread > 0)
    return np.maximum(z if toxic and clean else 0.0 * z, 0.1) ** 3


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
        max_examples: int = 10_000) -> ToxicityModel:
    """Learn from at most ``max_examples`` rows of ``labels`` (``key``, ``label`` 0 or 1).

    The sample is drawn by a hash of the key, so it is the same on every run. Rows without a key,
    a label or a text are no examples; a key with both labels counts as toxic. Document
    frequencies are counted over all of ``docs``. Without examples every score is 0.5.
    """
    picked = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_examples))
    # At most max_examples rows of two numbers: safe to send to every executor.
    sample = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
              .where(F.col("_text").isNotNull()).join(F.broadcast(picked), "_key")
              .dropDuplicates(["_key"]).select("_key", "_label", "_text"))
    terms: dict[str, int] = {}
    examples = []
    for example, toxic, said in sample.toLocalIterator():
        counts = Counter(words(said))
        examples.append((example, int(toxic),
                         np.array([terms.setdefault(w, len(terms)) for w in counts], np.int32),
                         np.array(list(counts.values()), np.int32)))
    in_any, in_toxic, frequency = (np.zeros(len(terms)) for _ in range(3))
    for _, toxic, found, _ in examples:
        in_any[found] += 1
        in_toxic[found] += toxic

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)  # the last place counts unknown words
        for batch in batches:
            for said in batch.column(0).to_pylist():
                found = set(words(said))
                counts[np.fromiter(map(terms.get, found, repeat(-1)), np.int64, len(found))] += 1
        there = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(counts[there])], ["term", "n"])

    total = docs.count()
    if terms:
        counted = (docs.select(F.col(text)).mapInArrow(frequencies, "term int, n long")
                   .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
        frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.log(1 + total / (1 + frequency)) * word_weights(
        in_toxic, in_any, sum(e[1] for e in examples), len(examples))
    return ToxicityModel(terms, weights, examples)
