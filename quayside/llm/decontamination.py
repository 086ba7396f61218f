"""Benchmark passages in documents, found through a distributed positional inverted index.

One pass over the documents stores the postings (document, position, term) of benchmark terms.
An item is then looked up from its rarest terms: in every window of consecutive item words the two
rarest are taken, their posting lists are shifted by their places in the item, and only where both
agree on where the item would start in a document are the lists of its other terms
intersected. A stretch of consecutive words that agree is a match.

Items are handled in blocks, so the vocabulary that a task holds stays bounded however long the
benchmark is. A posting is left out only if no phrase could contain it: the unbroken stretch of
benchmark terms around it is shorter than every window with that term.

Edited passages are found by proximity: most terms of an item, in any order, within a span not much
longer than the item. Every such span holds one of the item's rarest terms, so only the words
around those are looked at.

Defined results: NULL and empty texts have no words and match nothing, as document or item; an
item shorter than a window is a window by itself; repeated documents are judged each by itself,
and repeated items count once for each id; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.storage import stored

POSTINGS = "struct<n_words:long,at:array<int>,term:array<int>>"
BLOCK_CHARS = 20_000_000

# Lower-cases A-Z and blanks every other ASCII character but digits and a-z.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: letters, digits and everything beyond ASCII."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Vocabulary:
    """Terms of a block of items, and the shortest window that each occurs in."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.number: dict[bytes, int] = {}
        shortest: list[int] = []
        for item in items:
            for word in item:
                term = self.number.setdefault(word, len(self.number))
                if term == len(shortest):
                    shortest.append(window)
                shortest[term] = min(shortest[term], len(item))
        self.shortest = np.array([*shortest, 0], dtype=np.int64)

    def postings(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Word count, and the positions and terms that a phrase could contain."""
        found = words(text)
        get = self.number.get
        term = np.array([get(word, -1) for word in found], dtype=np.int32)
        known = term >= 0
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        stretch = np.zeros(len(term), dtype=np.int64)
        stretch[known] = np.repeat(edges[1::2] - edges[::2], edges[1::2] - edges[::2])
        at = np.flatnonzero(known & (stretch >= self.shortest[term]))
        return len(found), at.astype(np.int32), term[at]


def build_index(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Store one row per document: row, doc_id, n_words and its postings (at, term)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @pandas_udf(POSTINGS)
    def indexed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.postings(text) for text in batch], columns=["n_words", "at", "term"])

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", indexed(F.coalesce("text", F.lit(""))).alias("found")
    )
    return stored(rows.select("row", "doc_id", "found.*"), "posting-index")


def rarest_pairs(items: list[list[int]], frequency: Counter, window: int) -> set[tuple[int, int, int, int, int]]:
    """(item, place, term, other place, other term): the two rarest terms of every window."""
    pairs = set()
    for number, terms in enumerate(items):
        for start in range(max(1, len(terms) - window + 1)):
            places = sorted(range(start, min(start + window, len(terms))), key=lambda p: (frequency[terms[p]], p))
            first, second = places[0], places[min(1, len(places) - 1)]
            pairs.add((number, first, terms[first], second, terms[second]))
    return pairs


def _matches(docs: DataFrame, block: list, window: int) -> tuple[DataFrame, DataFrame]:
    """The stored index, and the matches (row, item_id, first, last) of a block of (item_id, words)."""
    spark = docs.sparkSession
    vocabulary = Vocabulary([item for _, item in block], window)
    index = build_index(docs, vocabulary)
    posting = index.select("row", F.explode(F.arrays_zip("at", "term")).alias("p")).select("row", "p.at", "p.term")
    frequency = Counter({r["term"]: r["count"] for r in posting.groupBy("term").count().collect()})
    items = [[vocabulary.number[word] for word in item] for _, item in block]

    pairs = spark.createDataFrame(
        sorted(rarest_pairs(items, frequency, window)), "item int, place int, term int, place2 int, term2 int"
    )
    places = spark.createDataFrame(
        [(i, place, term) for i, terms in enumerate(items) for place, term in enumerate(terms)],
        "item int, place int, term int",
    )
    sizes = spark.createDataFrame(
        [(i, item_id, min(window, len(item))) for i, (item_id, item) in enumerate(block)],
        "item int, item_id string, least int",
    )
    other = posting.select("row", F.col("at").alias("at2"), F.col("term").alias("term2"))
    starts = (
        posting.join(pairs, "term")
        .select("row", "item", (F.col("at") - F.col("place")).alias("start"), "place2", "term2")
        .withColumn("at2", F.col("start") + F.col("place2"))
        .join(other, ["row", "at2", "term2"], "left_semi")
        .select("row", "item", "start")
        .distinct()
    )
    agreed = (
        starts.join(places, "item")
        .select("row", "item", "start", "place", "term", (F.col("start") + F.col("place")).alias("at"))
        .join(posting, ["row", "at", "term"], "left_semi")
    )
    in_order = Window.partitionBy("row", "item", "start").orderBy("place")
    stretches = (
        agreed.withColumn("stretch", F.col("place") - F.row_number().over(in_order))
        .groupBy("row", "item", "start", "stretch")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    found = stretches.join(sizes, "item").where("last - first + 1 >= least")
    return index, found.select("row", "item_id", "first", "last")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """(item_id, words) of all items that have words, in lists of bounded size; one empty list if there are none."""
    block, chars, given = [], 0, False
    for item in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        if found := words(item["text"]):
            block.append((item["item_id"], found))
            chars += len(item["text"])
            if chars >= BLOCK_CHARS:
                yield block
                block, chars, given = [], 0, True
    if block or not given:
        yield block


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a match) and items (ids, sorted as text).

    ``items`` has the columns item_id and text. The test set passes through the memory of the
    submitting process, a block at a time.
    """
    totals, matches = None, []
    for block in _blocks(items):
        index, found = _matches(docs, block, window)
        totals = totals or index.select("row", "doc_id", "n_words")
        matches.append(found)
    return _per_document(totals, matches)


def _per_document(totals: DataFrame, matches: list[DataFrame]) -> DataFrame:
    found = matches[0]
    for more in matches[1:]:
        found = found.union(more)
    found = stored(found, "phrase-matches")
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.select("row", "first", "last")
        .distinct()
        .withColumn("reached", F.coalesce(F.max("last").over(before), F.lit(-1)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.col("reached") + 1) + 1)).alias("n_hit"))
    )
    items = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        totals.join(covered.join(items, "row"), "row", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .drop("row")
    )


class NearbyTerms:
    """Items to be found by proximity; ``by_key`` lists under each key term the items that it leads to.

    An item may lack ``missing`` of its distinct terms, so one of its ``missing + 1`` rarest is in every match.
    """

    def __init__(self, block: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], share: float, stretch: float):
        self.items = []
        self.by_key: dict[bytes, list[int]] = {}
        for number, (item_id, item) in enumerate(block):
            terms = frozenset(item)
            least = math.ceil(share * len(terms))
            self.items.append((item_id, terms, least, math.ceil(stretch * len(item))))
            for key in sorted(terms, key=lambda term: (frequency.get(term, 0), term))[: len(terms) - least + 1]:
                self.by_key.setdefault(key, []).append(number)

    def find(self, text: str) -> list[str]:
        """Ids of the items whose terms stand near each other in the text."""
        doc, found = words(text), set()
        for at in [at for at, word in enumerate(doc) if word in self.by_key]:
            for number in self.by_key[doc[at]]:
                item_id, terms, least, span = self.items[number]
                if item_id not in found:
                    around = doc[max(0, at - span + 1) : at + span]
                    if len(terms.intersection(around)) >= least and most_within(around, terms, span) >= least:
                        found.add(item_id)
        return sorted(found)


def most_within(doc: list[bytes], terms: frozenset[bytes], span: int) -> int:
    """The most distinct terms that any ``span`` consecutive words hold."""
    held, most = Counter(), 0
    for at, word in enumerate(doc):
        if word in terms:
            held[word] += 1
        if at >= span and (gone := doc[at - span]) in terms:
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
        most = max(most, len(held))
    return most


def _frequency(docs: DataFrame, block: list[tuple[str, list[bytes]]]) -> dict[bytes, int]:
    """How often each term of the block occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(word for _, item in block for word in item))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(filter(shared.value.__contains__, words(text)))
        yield pd.DataFrame({"term": list(held.keys()), "n": list(held.values())})

    counts = docs.select("text").mapInPandas(counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(row["term"]): row["n"] for row in counts.toLocalIterator()}


def add_nearby_items(
    docs: DataFrame, items: DataFrame, to: str = "nearby", share: float = 0.8, stretch: float = 1.25, least_words: int = 10
) -> DataFrame:
    """Add ``to``: ids of the items of which a ``share`` of the distinct terms stands within ``stretch`` item lengths.

    Items with fewer than ``least_words`` distinct words are left to the phrase search, as so few stand
    together by chance.
    """
    out = docs.withColumn(to, F.array().cast("array<string>"))
    for block in _blocks(items):
        if block := [(item_id, item) for item_id, item in block if len(set(item)) >= least_words]:
            nearby = NearbyTerms(block, _frequency(docs, block), share, stretch)
            out = out.withColumn(to, F.array_union(to, _finder(docs, nearby)(F.coalesce("text", F.lit("")))))
    return out


def _finder(docs: DataFrame, nearby: NearbyTerms):
    shared = docs.sparkSession.sparkContext.broadcast(nearby)

    @pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.find)

    return found
