"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut a text at many of the same places. :func:`shared_cuts` looks for such a cut near
the middle by bisection and goes on with the two halves; what has no shared cut inside is a group,
the smallest stretch that both tokenizers spell with whole tokens. The halves of all texts of a
block are searched together, array by array.

:func:`link_counts` then says how often each pair of token ids overlaps in the whole corpus, and
:func:`agreement` how usual the links of each text are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quarry.llm.bpe import byte_letters
from quarry.operators.sizing import broadcast_if_small

# White space with what follows it, up to a space after something else. Neither tokenizer has a
# token that goes on past such a space, so these words are encoded one by one and remembered.
WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
BLOCK = 1_000_000  # bytes of text that are aligned at a time
REMEMBERED = 250_000  # words
RESULT = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a: int, b: int, n: int>>")


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def shared_cuts(left: np.ndarray, right: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The places where both sides have a token end, in order.

    ``left`` and ``right`` hold the ends of the tokens of all texts, counted through, and ``texts``
    the ends of the texts, which both sides share.
    """
    cuts = [texts]
    # Each stretch still to be searched: its first and last token on the left and on the right, and
    # how many ends around its middle have been looked up.
    last, end = np.searchsorted(left, texts), np.searchsorted(right, texts)
    first, start = np.append(0, last[:-1] + 1), np.append(0, end[:-1] + 1)
    tried = np.zeros(len(texts), np.int64)
    while True:
        middle = (first + last) // 2
        # A stretch that is one token on either side, or has no more ends to look up, is a group.
        going = (last > first) & (end > start) & ((tried + 1) // 2 <= last - middle)
        if not going.any():
            return np.sort(np.concatenate(cuts))
        first, last, start, end, tried, middle = (
            x[going] for x in (first, last, start, end, tried, middle))
        at = middle + np.where(tried % 2, (tried + 1) // 2, -(tried // 2))
        inside = (at >= first) & (at < last)
        place = left[np.where(inside, at, last)]
        other = np.searchsorted(right, place)
        found = inside & (right[other] == place)
        missed = ~found
        at, other = at[found], other[found]
        cuts.append(place[found])
        first, last, start, end, tried = (
            np.concatenate((first[missed], first[found], at + 1)),
            np.concatenate((last[missed], at, last[found])),
            np.concatenate((start[missed], start[found], other + 1)),
            np.concatenate((end[missed], other, end[found])),
            np.concatenate((tried[missed] + 1, np.zeros(2 * len(at), np.int64))))


class Side:
    """The words that one tokenizer has encoded: ids of each word and bytes of each id."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.lengths = np.array([len(s) for s in spelled])
        # An id with each sign that can follow it in a written group.
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(len(spelled))])
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = array("i"), array("q", [0])

    def split(self, ids: list[int], text: bytes, ends: np.ndarray) -> np.ndarray | None:
        """Where the tokens of each word end, or None if they don't spell the words of ``text``."""
        if b"".join([self.spelled[i] for i in ids]) != text:
            return None
        token_ends = np.cumsum(self.lengths[ids])
        last = np.searchsorted(token_ends, ends)
        return last + 1 if (token_ends[last] == ends).all() else None

    def add(self, ids: list[int], ends: np.ndarray) -> None:
        self.ends.extend((ends + len(self.ids)).tolist())
        self.ids.extend(ids)

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, one after the other, and how many each word has."""
        ends = np.array(self.ends)
        sizes = ends[words + 1] - ends[words]
        return np.array(self.ids)[runs(ends[words], sizes)], sizes


class Aligner:
    """Aligns texts by two tokenizer files."""

    def __init__(self, bytes_file: str, pieces_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.encoder = Tokenizer.from_file(bytes_file)
        self.encoder.encode_special_tokens = True  # their strings in a text are plain text
        with open(bytes_file, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        letters = byte_letters()
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes([letters[c] for c in token if c in letters])
        self.a = Side(spelled)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        pieces = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.b = Side([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)])
        if any(b" " in p.lstrip(b" ") for p in self.b.spelled):
            raise ValueError(f"{pieces_file} has a token that spans words")
        self.known: dict[str, int] = {}
        self.faithful = bytearray()  # whether the tokens spell the word, for each known word

    def learn(self, words: set[str]) -> None:
        """Encode new words, each of which begins with the space that the second tokenizer adds."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
            self.faithful.clear()
            self.a.forget()
            self.b.forget()
        new = words - self.known.keys()
        # White space at the end of a text would join that of the next word.
        open_ = {w for w in new if w[-1].isspace()}
        for some in chain(batched(new - open_, 512), ((w,) for w in open_)):
            self._encode(some)

    def _encode(self, words: tuple[str, ...]) -> None:
        """Encode words as one text; words that tokens don't spell are found by halving."""
        text = "".join(words)
        a = self.encoder.encode(text, add_special_tokens=False).ids
        # The second tokenizer adds no space to an empty text.
        b = self.pieces.encode(text[1:]) if text != " " else [self.pieces.piece_to_id("▁")]
        ends = np.cumsum([len(w.encode()) for w in words])
        a_ends, b_ends = self.a.split(a, text.encode(), ends), self.b.split(b, text.encode(), ends)
        faithful = a_ends is not None and b_ends is not None
        if not faithful and len(words) > 1:
            self._encode(words[:len(words) // 2])
            self._encode(words[len(words) // 2:])
            return
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.faithful.extend([faithful] * len(words))
        self.a.add(*(a, a_ends) if faithful else ([], np.zeros(1, int)))
        self.b.add(*(b, b_ends) if faithful else ([], np.zeros(1, int)))

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        split = [WORDS.findall(" " + t) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(split)))
        faithful = np.array(self.faithful, bool)
        words = [np.fromiter(map(self.known.__getitem__, text), np.int64, len(text)) for text in split]
        words = [w if faithful[w].all() else w[:0] for w in words]
        n_words = np.array([len(w) for w in words])
        text = np.repeat(np.arange(len(words)), n_words)  # of each word
        words = np.concatenate(words)

        a, a_sizes = self.a.tokens(words)
        b, b_sizes = self.b.tokens(words)
        a_text, b_text = np.repeat(text, a_sizes), np.repeat(text, b_sizes)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        n_a, n_b = (np.bincount(t, minlength=len(split)) for t in (a_text, b_text))
        cuts = shared_cuts(a_ends, b_ends, a_ends[np.cumsum(n_a)[n_a > 0] - 1])
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        group_text = a_text[np.searchsorted(a_ends, cuts)]

        # Between two neighbouring ends of either side lies one token of each: a link.
        ends = np.union1d(a_ends, b_ends)
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        pair = (a_text[i] * len(self.a.spelled) + a[i]) * len(self.b.spelled) + b[j]
        pair, times = np.unique(pair, return_counts=True)
        rest, pair_b = np.divmod(pair, len(self.b.spelled))
        pair_text, pair_a = np.divmod(rest, len(self.a.spelled))
        pairs = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (pair_a, pair_b, times)], ["a", "b", "n"])
        counts = [np.bincount(t, minlength=len(split)) for t in (a_text, b_text, group_text, a_text[i])]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, counts), self._written(a, a_group, b, b_group, n_a + n_b),
             pa.ListArray.from_arrays(_offsets(np.bincount(pair_text, minlength=len(split))), pairs)],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _written(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray,
                 n_tokens: np.ndarray) -> pa.Array:
        """Groups as text: ids of side a, a bar, ids of side b; a semicolon between groups."""
        def signs(group: np.ndarray, last: int) -> np.ndarray:
            return np.where(np.append(group[1:] != group[:-1], [True] * (len(group) > 0)), last, 0)

        tokens = pa.chunked_array([
            self.a.written.take(pa.array(signs(a_group, 1) * len(self.a.spelled) + a)),
            self.b.written.take(pa.array(signs(b_group, 2) * len(self.b.spelled) + b))])
        order = np.argsort(np.concatenate((a_group * 2, b_group * 2 + 1)), kind="stable")
        lists = pa.ListArray.from_arrays(_offsets(n_tokens), tokens.combine_chunks().take(pa.array(order)))
        return pc.utf8_rtrim(pc.binary_join(lists, ""), ";")


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))


@lru_cache(maxsize=1)
def load(bytes_file: str, pieces_file: str) -> Aligner:
    return Aligner(bytes_file, pieces_file)


def blocks(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def align(df: DataFrame, text: str, bytes_file: str, pieces_file: str) -> DataFrame:
    """``df`` without ``text``, and how two tokenizers' tokens of it lie over each other.

    ``bytes_file`` is a byte-level BPE file of the tokenizers library (side a, which gets a space
    before the text) and ``pieces_file`` a SentencePiece BPE model with byte tokens (side b, which
    adds that space itself). Added columns: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens that overlap), ``groups`` as ``a1,a2|b1;a3|b2,b3`` and ``links``, the distinct
    id pairs with their number. Null and empty texts, and those that the tokens of either side do
    not spell byte for byte, have no tokens: zeros, an empty string and an empty list. Columns of
    ``df`` named like an added one are replaced. Every row gives one row; there is no shuffle.
    """
    added = T.StructType.fromDDL(RESULT)
    kept = [c for c in df.columns if c != text and c not in added.names]
    schema = T.StructType(df.select(*kept).schema.fields + added.fields)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(bytes_file, pieces_file)
        for batch in batches:
            for block in blocks(batch, text, BLOCK):
                found = aligner.align(block[text].to_pylist())
                yield pa.RecordBatch.from_arrays([block[c] for c in kept] + found.columns,
                                                 kept + found.schema.names)

    return df.select(*kept, text).mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``pair`` (both ids in one number), ``count``, and
    ``best``, whether no pair with the same b id is more frequent."""
    counts = (aligned.select(F.explode("links").alias("l"))
              .groupBy("l.a", "l.b").agg(F.sum("l.n").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select(
        _pair("a", "b").alias("pair"), "count", (F.col("count") == F.col("highest")).alias("best"))


def _pair(a: str, b: str) -> Column:
    return F.shiftleft(F.col(a).cast("long"), 32) + F.col(b)


def agreement(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """For each row of ``aligned``, known by ``key``: ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links whose pair is the most frequent of its b id, ties included,
    and ``count_sum`` the sum of the pairs' counts over all links. Rows without links are left out.
    Both tables should be read from files, as they are used twice.
    """
    links = aligned.select(key, F.explode("links").alias("l")).select(
        key, _pair("l.a", "l.b").alias("pair"), "l.n")
    return links.join(broadcast_if_small(counts), "pair").groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
