"""Secrets in texts: a keyword automaton finds where to look, anchored patterns what is there.

One pass of an Aho-Corasick automaton over the lower-cased text finds keywords, key prefixes
and the first digits of hexadecimal runs. Only there is a pattern tried, anchored at the hit, so
plain prose never meets a regular expression. Tokens that carry a checksum are reported only if
it holds.

Kinds: ``assign`` (a value assigned to a name such as password or api_key), ``access`` (cloud
access key ids), ``hex`` (long lower-case hexadecimal runs), and ``github`` and ``npm`` (tokens
that end in a base-62 CRC-32 of their body). Spans of one kind don't overlap; those of different
kinds may.

Defined results: NULL and empty texts hold no secrets; a text is searched whole; offsets count
code points; repeated rows get equal spans; a column named as the result is replaced.
"""

from __future__ import annotations

import itertools
import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
# Fewest characters of the captured part.
LEAST = {"assign": 6, "access": 20, "hex": 24, "github": 36, "npm": 36}

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "hex": ["".join(digits) for digits in itertools.product("0123456789abcdef", repeat=4)],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}

SPANS = "array<struct<kind:string,start:int,end:int>>"
_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        value, digit = divmod(value, 62)
        digits = _BASE_62[digit] + digits
    return digits


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by the order of ``KINDS``."""
    lowered = text.encode().lower().decode()  # A-Z only, so that offsets stay
    done = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, length) in _automaton().iter(lowered):
        start = last - length + 1
        if start < done[kind]:
            continue
        match = PATTERNS[kind].match(text, start)
        if not match:
            continue
        done[kind] = match.end()
        value = match[1]
        if len(value) < LEAST[kind] or kind in CHECKED_KINDS and value[-6:] != checksum(value[:-6]):
            continue
        spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, to: str = "secrets") -> DataFrame:
    """Add ``to``: the spans (kind, start, end) of the secrets in each whole text."""

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), span)) for span in find(text)])

    return docs.withColumn(to, spans(F.coalesce(docs["text"], F.lit(""))))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; spans that overlap become one mark."""

    def cleaned(text: str | None) -> str | None:
        spans = find(text) if text else []
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if spans else text

    @pandas_udf("string")
    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(cleaned)

    return docs.withColumn("text", redacted("text"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
