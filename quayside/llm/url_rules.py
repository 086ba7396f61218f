"""Allow and block rules for page addresses, looked up in a sorted array of digests.

A rule names a host and the beginning of a path; it fits the host, its subdomains and every path
that begins so. The 64-bit xxHash of each rule is kept in one sorted file that every task maps
into memory. A batch of addresses is cut into all host endings and path beginnings that a rule
could have, and these are probed together by binary search; a hit counts only if the stored rule
is the same text. The longest rule that fits decides, the longer host on ties. A block list can
stand behind the rules: it is asked only about addresses that no rule fits, however long its entries.

Defined results: an address that is NULL or has no ``://`` has an empty host and path, fits no
rule and gets the default verdict; repeated rows are judged alike; result columns replace columns
of the same name. Without rules everything gets the default verdict.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.storage import unused_name

VERDICT = "struct<host:string,path:string,rule:string,verdict:string>"


class Rule(NamedTuple):
    """``reported`` rules are named in the result and decide first.

    The others only give their verdict, and only where no reported rule fits.
    """

    verdict: str
    host: str
    path: str = "/"
    reported: bool = True

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def rank(self) -> tuple[bool, int, int]:
        """Of the rules that fit an address, the one with the highest rank decides."""
        return self.reported, len(self.text), len(self.host)


class DigestIndex:
    """Rules sorted by digest. The digests are mapped from a file, the rules' texts confirm them."""

    def __init__(self, file_name: str, rules: Sequence[Rule]):
        self.file_name = file_name
        self.rules = rules
        self.path_lengths = sorted({len(rule.path) for rule in rules})

    @classmethod
    def build(cls, spark: SparkSession, rules: Sequence[Rule]) -> DigestIndex:
        """Write the sorted digests and let Spark hand the file to every executor, also later ones."""
        first = {(rule.host, rule.path): rule for rule in sorted(reversed(rules), key=lambda rule: rule.reported)}
        ordered = sorted(first.values(), key=lambda rule: xxhash.xxh64_intdigest(rule.text))
        digests = np.array([xxhash.xxh64_intdigest(rule.text) for rule in ordered], dtype=np.uint64)
        name = f"url-rules-{uuid.uuid4().hex}.npy"
        path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
        np.save(path, digests)
        spark.sparkContext.addFile(path)
        return cls(name, ordered)

    def open(self) -> np.ndarray:
        return np.load(SparkFiles.get(self.file_name), mmap_mode="r")


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both end before a query or fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def candidates(host: str, path: str, path_lengths: Sequence[int]) -> list[tuple[str, str]]:
    """Every (host ending, path beginning) that a rule fitting the address could have."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [(h, path[:n]) for h in hosts for n in path_lengths if n <= len(path)]


def decide(addresses: Sequence[str | None], index: DigestIndex, digests: np.ndarray, default: str) -> list[tuple]:
    """(host, path, rule, verdict) of each address."""
    split = [split_address(url) for url in addresses]
    asked = [(i, *pair) for i, parts in enumerate(split) for pair in candidates(*parts, index.path_lengths)]
    best: dict[int, Rule] = {}
    if asked and len(digests):
        keys = np.array([xxhash.xxh64_intdigest(host + path) for _, host, path in asked], dtype=np.uint64)
        at = np.searchsorted(digests, keys)
        for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == keys).tolist():
            i, host, path = asked[k]
            place = int(at[k])
            while place < len(digests) and digests[place] == keys[k]:  # rules may share a digest
                rule = index.rules[place]
                if (rule.host, rule.path) == (host, path) and (i not in best or rule.rank > best[i].rank):
                    best[i] = rule
                place += 1
    out = []
    for i, (host, path) in enumerate(split):
        rule = best.get(i)
        out.append((host, path, rule.text if rule and rule.reported else None, rule.verdict if rule else default))
    return out


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``. The rule list must fit in a task's memory."""
    index = DigestIndex.build(pages.sparkSession, rules)

    @pandas_udf(VERDICT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        digests = index.open()
        for batch in batches:
            yield pd.DataFrame(decide(batch.tolist(), index, digests, default), columns=["host", "path", "rule", "verdict"])

    result = unused_name(pages, "judged")
    marked = pages.withColumn(result, judged(F.col(url)))
    return marked.withColumns({c: F.col(f"{result}.{c}") for c in ("host", "path", "rule", "verdict")}).drop(result)
