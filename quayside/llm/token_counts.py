"""Token counts under a unigram vocabulary, with shared prefixes of words scored once.

A text is cut at white space and every word gets a leading mark. The best segmentation of a word
is the one with the highest sum of piece scores; the forward score of a prefix is the best of its
own segmentations, so words that begin alike share it. The new words of a chunk are put in a trie
and walked depth-first: each node is scored once from its ancestors, and the node where a word
ends gives its count, which the task remembers.

Defined results: NULL, empty and blank texts have no tokens; a character that no piece covers
counts as its UTF-8 bytes; of equally good segmentations the one with fewer tokens counts; a text
counts whole; repeated rows get equal counts; a column named as the result is replaced.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD_MARK = "▁"
CHUNK_CHARS = 2_000_000
REMEMBERED_WORDS = 400_000


def read_pieces(path: str) -> dict[str, float]:
    """Scores of a sentencepiece vocabulary's pieces: log-probabilities by Zipf's law of their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(plain, 2)}


class WordCounter:
    """Counts the tokens of words."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def count(self, words: list[str]) -> dict[str, int]:
        """Tokens of each distinct word. Sorted words are the trie's leaves in depth-first order:
        what a word shares with the one before is the path down to their common node."""
        get, longest = self.scores.get, self.longest
        best: list[tuple[float, int]] = [(0.0, 0)]  # forward score and minus the token count, by depth
        counts, before = {}, ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                score, tokens = best[end - 1]
                top = (score + size * self.unknown, tokens - size)
                for start in range(max(0, end - longest), end):
                    piece = get(word[start:end])
                    if piece is not None:
                        score, tokens = best[start]
                        top = max(top, (score + piece, tokens - 1))
                best.append(top)
            counts[word] = -best[-1][1]
            before = word
        return counts


def add_counts(docs: DataFrame, scores: dict[str, float], text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add ``to``: tokens of each whole text. ``scores`` is a vocabulary of fixed size, sent to each executor."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, known = WordCounter(shared.value), {}
        for batch in batches:
            counts: list[int] = []
            size = batch.str.len().cumsum() // CHUNK_CHARS
            for _, chunk in batch.groupby(size):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                split = [[WORD_MARK + word for word in text.split()] for text in chunk]
                known.update(counter.count(list(set(itertools.chain.from_iterable(split)) - known.keys())))
                counts += [sum(map(known.__getitem__, words)) for words in split]
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn(to, counted(F.coalesce(F.col(text), F.lit(""))))
