"""WARC archives in which a payload that was captured more than once is stored once.

Only headers are gathered by payload digest to find the originals. Each later step then knows
whether a capture is a ``response`` with its payload or a ``revisit`` that refers to the original,
and writes it with fresh headers. The archives are ordinary WARC/1.1 files, gzipped as a whole.

Defined results: a NULL payload counts as empty; payloads below the size limit are always stored;
of equal payloads the capture with the largest id is the original, and rows that repeat that
capture are stored like it; a NULL id never is an original while another capture has an id;
line breaks in an address are dropped; other columns aren't archived.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
RECORDS = (
    "id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"
)


def resolved(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Columns id, url, payload, digest and original: the id of the capture to refer to, or NULL.

    ``pages`` has the columns id, url and payload.
    """
    captures = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", F.sha1("payload"))
    originals = (
        captures.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1 AND original IS NOT NULL")
        .drop("captures")
    )
    is_original = F.col("id").eqNullSafe(F.col("original"))
    return captures.join(originals, "digest", "left").withColumn(
        "original", F.when(~is_original, F.col("original"))
    )


def _lines(*lines: tuple[str, Column | str]) -> Column:
    """Header lines and the empty line that ends them; a line whose value is NULL is left out."""
    parts = [
        F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))
        for name, value in lines
    ]
    return F.concat(*parts, F.lit("\r\n"))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def record(captures: DataFrame) -> Column:
    """A capture as the text of one WARC record, without the line breaks that end it."""
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(
            ("Content-Type", "text/html; charset=utf-8"),
            ("Content-Length", F.octet_length("payload").cast("string")),
        ),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.col("id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _urn(F.col("original")))),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(F.lit("WARC/1.1\r\n"), head, block)


def write(pages: DataFrame, folder: str, least_bytes: int = 1000) -> None:
    """Write the pages (id, url, payload) to new archives in ``folder``."""
    captures = resolved(pages, least_bytes)
    captures.select(record(captures).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", "gzip").text(folder)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _head(archive: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(archive.readline, b"\r\n")
    pairs = (line.decode().rstrip("\r\n").partition(": ") for line in lines)
    return {name: value for name, _, value in pairs}


def parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive as rows of ``RECORDS``. A revisit has no payload of its own."""
    while archive.readline().startswith(b"WARC/"):
        head = _head(archive)
        block = io.BytesIO(archive.read(int(head["Content-Length"])))
        archive.read(4)
        block.readline()
        http = _head(block)
        yield (
            _page(head["WARC-Record-ID"]),
            head["WARC-Type"],
            _page(head.get("WARC-Refers-To")),
            head.get("WARC-Target-URI"),
            head["WARC-Payload-Digest"].removeprefix("sha1:"),
            int(http["Content-Length"]),
            block.read() if head["WARC-Type"] == "response" else None,
        )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, in the columns of ``RECORDS``."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                held = 0
                with gzip.open(io.BytesIO(content)) as archive:
                    for row in parse(archive):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > 1 << 24:
                            yield _frame(rows, names)
                            rows, held = [], 0
                yield _frame(rows, names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
