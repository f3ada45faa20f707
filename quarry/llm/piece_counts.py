"""Token counts of a SentencePiece BPE model, with a shortcut for whole tokens.

Most words of a text are vocabulary entries that the model leaves whole. :func:`whole_tokens`
proves once, before any text is read, which vocabulary strings encode alone as one token; such
words count as one, and only the others go through the model's merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.memo import Memo

SPACE = "▁"  # stands for a space inside the model
# Words with the spaces before them; no vocabulary entry goes on past such a word.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceModel:
    """Merge scores of a model file whose words can be encoded one by one."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if not any(model.is_byte(i) for i in range(model.get_piece_size())):
            raise ValueError(f"{path} has no byte tokens for characters outside its vocabulary")
        for piece in self.scores:
            if "\n" in piece or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"{path} has a token that spans words: {piece!r}")

    def merged(self, word: str) -> int:
        """How many tokens the merges leave of ``word``.

        The pair with the best score is joined first, the leftmost of equals. A character
        outside the vocabulary counts one token for each of its UTF-8 bytes.
        """
        scores = self.scores
        parts: list[str] = list(word)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(scores[p], i, p) for i, p in enumerate(map("".join, zip(parts, parts[1:])))
                 if p in scores]
        heapify(pairs)
        while pairs:
            _, i, joined = heappop(pairs)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != joined:
                continue  # one of the two has been joined with another part since
            parts[i], parts[j] = joined, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (p := joined + parts[k]) in scores:
                    heappush(pairs, (scores[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + joined) in scores:
                heappush(pairs, (scores[p], h, p))
        return sum(1 if p in scores else len(p.encode()) for p in parts if p)


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def whole_tokens(model_file: str) -> frozenset[str]:
    """The vocabulary strings that the model encodes, alone, as one token."""
    model = load(model_file)
    return frozenset(piece for piece in model.scores if model.merged(piece) == 1)


def count_tokens(text: Column | str, model_file: str) -> Column:
    """Tokens of each whole text, without begin and end tokens; 0 for a null or empty text.

    ``model_file`` is a path that the driver and every executor can open. There is no shuffle.
    """
    whole = whole_tokens(model_file)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        model = load(model_file)
        counts = Memo(lambda word: 1 if word in whole else model.merged(word))
        return pa.array([sum(map(counts.__getitem__,
                                 WORDS.findall(SPACE + t.replace(" ", SPACE)))) if t else 0
                         for t in texts.to_pylist()], pa.int64())

    return counted(text)
