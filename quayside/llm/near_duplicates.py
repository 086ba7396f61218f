"""Groups of near-duplicate documents by circulant MinHash.

A document is its set of distinct word shingles. Two fixed permutations give all coordinates of
its signature: the first scatters the shingles, the second, shifted by one place for each
coordinate, ranks them, and the lowest rank counts. Bands of coordinates propose links, and a
link stands only if the full sets are similar enough.

Copies of one set count as one. In each band bucket the others are first compared with one member
only, its hub, so a group of thousands costs thousands of comparisons. The hub is the member that
shares buckets with most others, which in a group of edited copies is one close to their original.
Sets that are still apart get new hubs as long as those join many of them. Then the few that are left are
compared with each other and with the rest of their buckets, where parity bits of the full sets
don't rule a link out.

The chance to miss a link at exactly the least similarity of 0.8 is 6 in 100,000 (32 bands of 6
coordinates), and less above it. Shingles are compared as 64-bit hashes.

Defined results: NULL, empty and blank texts have no shingles and are linked with nothing; a text
of fewer words than a shingle is one shingle; a text counts whole; rows that repeat an id and a
text are one document; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.components import components
from quayside.llm.storage import stored, unused_name

UNIVERSE = 1 << 20
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
PARITY_BITS = 1024
# New hubs are tried as long as they link this share of the sets they are compared with.
WORTHWHILE_SHARE = 0.05
# Keys that may be sent to every executor: 8 bytes each.
BROADCAST_KEYS = 1_000_000

SIGNATURE = "struct<n_shingles:long,shingle_set:long,bands:array<long>>"


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z lower-cased."""
    found = text.encode().lower().split()  # bytes split at ASCII white space only
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.array([xxhash.xxh3_64_intdigest(word) for word in found], dtype=np.uint64)
    width = min(words, len(hashed))
    runs = np.full(len(hashed) - width + 1, width, dtype=np.uint64)
    for offset in range(width):
        runs = (runs ^ hashed[offset : offset + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all shifts of the ranking one as overlapping rows."""
    rng = np.random.default_rng(20)
    scatter, rank = (rng.permutation(UNIVERSE).astype(np.int32) for _ in range(2))
    circular = np.concatenate((rank, rank[:COORDINATES]))
    return scatter, np.lib.stride_tricks.sliding_window_view(circular, COORDINATES)


@cache
def _mixers() -> np.ndarray:
    return np.random.default_rng(21).integers(0, 2**63, size=(BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Lowest rank of the set under each shift."""
    scatter, shifts = _permutations()
    places = scatter[(hashes % np.uint64(UNIVERSE)).astype(np.int64)]
    lowest = np.full(COORDINATES, UNIVERSE, dtype=np.int32)
    for start in range(0, len(places), 2048):
        lowest = np.minimum(lowest, shifts[places[start : start + 2048]].min(axis=0))
    return lowest


def signed(text: str, words: int) -> tuple:
    """A row of ``SIGNATURE``."""
    hashes = shingles(text, words)
    if not len(hashes):
        return 0, None, []
    lowest = signature(hashes)
    mixed = (lowest.reshape(BANDS, ROWS).astype(np.uint64) * _mixers()).sum(axis=1, dtype=np.uint64)
    bands = (mixed ^ (mixed >> np.uint64(32))) * _mixers()[:, 0]
    return len(hashes), xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63, bands.view(np.int64)


def sign(docs: DataFrame, words: int) -> DataFrame:
    """Store doc_id, text_key (a hash of the text) and the signature of every document."""

    @pandas_udf(SIGNATURE)
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([signed(text, words) for text in batch], columns=["n_shingles", "shingle_set", "bands"])
            yield rows.astype({"shingle_set": "Int64"})

    whole = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(whole).alias("text_key"), signatures(whole).alias("s"))
    return stored(rows.select("doc_id", "text_key", "s.*"), "signatures")


def parity(hashes: np.ndarray) -> np.ndarray:
    """Which of ``PARITY_BITS`` remainders an odd number of the set's shingles has, as packed bits.

    Combining the bits of two sets by exclusive or leaves those of the shingles that only one of the
    two has. So the bits that differ are never more than these shingles.
    """
    odd = np.bincount((hashes % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Store the shingles (full), their number (size) and parity bits (odd) of the wanted shingle sets.

    ``sets`` names a text for every shingle set; the shingles are made anew from those texts.
    """
    keys = wanted.join(sets.select("shingle_set", "text_key"), "shingle_set").checkpoint()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)

    @pandas_udf("struct<full:array<long>,odd:array<long>>")
    def made(texts: pd.Series) -> pd.DataFrame:
        full = [shingles(text, words) for text in texts]
        return pd.DataFrame({"full": [x.view(np.int64) for x in full], "odd": [parity(x) for x in full]})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    full = texts.join(keys, "text_key").select("shingle_set", made("text").alias("made"))
    return stored(full.select("shingle_set", "made.*", F.size("made.full").alias("size")).dropDuplicates(["shingle_set"]), "shingle-sets")


def possible(percent: int) -> Column:
    """Whether the sets a and b (structs with size and odd) can be ``percent`` similar, by a bound that is exact.

    With d shingles on one side only, sets of x and y shingles are (x + y - d) / (x + y + d) similar.
    """
    differing = sum(F.bit_count(F.col("a.odd")[i].bitwiseXOR(F.col("b.odd")[i])) for i in range(PARITY_BITS // 64))
    return (100 + percent) * differing <= (100 - percent) * (F.col("a.size") + F.col("b.size"))


def similar(full: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of shingle sets whose full sets are at least ``percent`` similar."""

    left = full.select(F.col("shingle_set").alias("a"), F.col("full").alias("full_a"))
    right = full.select(F.col("shingle_set").alias("b"), F.col("full").alias("full_b"))
    both = F.size(F.array_intersect("full_a", "full_b"))
    linked = 100 * both >= percent * (F.size("full_a") + F.size("full_b") - both)
    return pairs.join(left, "a").join(right, "b").where(linked).select("a", "b")


def members_apart(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Store the members of buckets that still hold several components, each with its own as size and id (in)."""
    if found is None:
        grouped = members.withColumn("in", F.struct(F.lit(1).cast("long").alias("size"), F.col("shingle_set").alias("id")))
    else:
        sizes = found.groupBy("component").agg(F.count("*").alias("size"))
        component = F.struct(
            F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "shingle_set").alias("id")
        )
        grouped = (
            members.join(found.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
            .join(sizes, "component", "left")
            .select(*members.columns, component.alias("in"))
        )
    split = grouped.groupBy("bucket").agg(F.max("in").alias("main"), F.min("in").alias("other")).where("main <> other")
    return stored(grouped.join(split.drop("other"), "bucket"), "open-buckets")


def compared_sets(full: DataFrame, name: str) -> DataFrame:
    """Column ``name`` with what ``possible`` asks of a set, and its id as ``<name>_id``."""
    return full.select(F.col("shingle_set").alias(f"{name}_id"), F.struct("size", "odd").alias(name))


def hub_pairs(apart: DataFrame, hubs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The sets (a) of each bucket that could be similar to its hub (b), which is in another component."""
    hub = hubs.select("bucket", F.col("shingle_set").alias("b_id"), F.col("in").alias("hub_in"))
    met = apart.join(hub, "bucket").where("in <> hub_in").select(F.col("shingle_set").alias("a_id"), "b_id").distinct()
    known = met.join(compared_sets(full, "a"), "a_id").join(compared_sets(full, "b"), "b_id")
    return known.where(possible(percent)).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def pairs_apart(apart: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no component yet, and that could be similar enough.

    In a bucket the members of its largest component are never paired with each other. A pair that
    shares several buckets is named in the first of them.
    """
    shared = apart.groupBy("shingle_set").agg(F.collect_set("bucket").alias("buckets"))  # at most one for each band
    known = stored(full.select("shingle_set", "size", "odd").join(shared, "shingle_set"), "sets-apart")
    members = apart.join(known, "shingle_set").select(
        "bucket", "main", F.struct("in", F.col("shingle_set").alias("id"), "size", "odd", "buckets").alias("a")
    )
    left = members.where("a.in <> main").drop("main")
    right = members.select(F.col("bucket").alias("_bucket"), F.col("a").alias("b"))
    first = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("bucket")
    same_bucket = F.col("bucket") == F.col("_bucket")
    met = left.join(right, same_bucket & (F.col("a.in") < F.col("b.in")) & possible(percent) & first)
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def linked_sets(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Node and component of every shingle set that is linked with another.

    ``members`` has the columns bucket, shingle_set and reach (how many others the set meets in its buckets).
    """
    links = found = used = None
    while True:
        apart = members_apart(members, found)
        fresh = apart if used is None else apart.join(used, ["bucket", "shingle_set"], "left_anti")
        central = F.struct("in.size", "reach", "shingle_set")
        hubs = fresh.groupBy("bucket").agg(F.max_by(F.struct("shingle_set", "in"), central).alias("hub"))
        hubs = hubs.select("bucket", "hub.*").checkpoint()
        new = similar(full, hub_pairs(apart, hubs, full, percent), percent).checkpoint()
        links = new if links is None else links.union(new)
        found = components(links).checkpoint()
        used = hubs.select("bucket", "shingle_set") if used is None else used.union(hubs.select("bucket", "shingle_set"))
        if new.count() <= WORTHWHILE_SHARE * apart.select("shingle_set").distinct().count():
            break
    pairs = pairs_apart(members_apart(members, found), full, percent).checkpoint()
    return components(links.union(similar(full, pairs, percent)))


def groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id (smallest id of its group) and kept."""
    signed_docs = sign(docs, words)
    sets = stored(
        signed_docs.where("n_shingles > 0").dropDuplicates(["shingle_set"]).select("shingle_set", "text_key", "bands"),
        "distinct-sets",
    )
    banded = sets.select(F.explode("bands").alias("bucket"), "shingle_set")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "bucket").checkpoint()
    reach = members.groupBy("shingle_set").agg(F.sum("n").alias("reach"))
    members = stored(members.drop("n").join(reach, "shingle_set"), "shared-buckets")
    full = full_sets(docs, sets, reach.select("shingle_set"), words)
    found = linked_sets(members, full, percent)

    grouped = signed_docs.select("doc_id", "text_key", "n_shingles", "shingle_set").join(
        found.withColumnRenamed("node", "shingle_set"), "shingle_set", "left"
    )
    # Documents without shingles each get a key of their own.
    key = F.coalesce("component", "shingle_set", F.xxhash64("doc_id", F.lit("alone")))
    grouped = grouped.select("doc_id", "text_key", "n_shingles", key.alias("component"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        grouped.join(first, "component")
        .drop("component")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps the document with its smallest id."""
    key = unused_name(docs, "row_key")
    found = groups(docs, words, percent).select(F.xxhash64("doc_id", "text_key").alias(key), "kept")
    # Rows that repeat an id and a text share a key; one of them stays.
    keys = stored(found.groupBy(key).agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "kept-keys")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    single = keyed.join(keys.where("NOT kept OR rows > 1").select(key), key, "left_anti")
    repeated = keyed.join(keys.where("kept AND rows > 1").select(key), key, "left_semi").dropDuplicates([key])
    return single.union(repeated).select(docs.columns)
