"""Write pages as WARC archives, read them back, and merge their indexes into capture histories.

Spark's text writer ends each record with the two line breaks that the format
asks for, so archives land on any file system Spark knows, under its commit
protocol. Archives are cut by bytes and read back record by record. Each is a run
sorted by URL key, time and id; the runs of all archives are merged range by
range with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.store import broadcast_if_small, stored

CAPTURED_AT = "2026-01-01T00:00:00Z"
#: Uncompressed bytes that an archive holds on average.
ARCHIVE_BYTES = 64 << 20
ROWS_PER_RANGE = 50_000
_INDEX = (
    "archive string, place long, page_id long, url string, url_key string, captured_at string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long, merge_key string"
)


def _base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1, from 40-bit groups of its hex digits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    captured_at: str = CAPTURED_AT, revisit_from_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """One WARC record per page, in gzipped archives of about ``archive_bytes`` under ``path``.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, that
    with the largest key is a response and the others are revisits of it. A null
    page is an empty one; line breaks in a URL are percent-encoded.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload"), _base32_sha1(payload.cast("binary")).alias("digest"),
    )
    total = rows.agg(F.sum(F.octet_length("payload") + F.octet_length("url") + 500)).first()[0] or 0
    kept = (
        rows.where(F.octet_length("payload") >= revisit_from_bytes)
        .groupBy(F.col("digest").alias("same")).agg(F.max("id").alias("response"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    rows = rows.join(broadcast_if_small(stored(kept, "warc")), F.col("digest") == F.col("same"), "left")
    revisit = F.coalesce(F.col("id") < F.col("response"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Refers-To: <urn:page:"), "response",
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("http"), F.lit("\r\n\r\n"), "http",
    )
    # Pages are dealt by hash, so that large ones do not gather in one archive and a lost task repeats its own rows.
    dealt = rows.repartition(math.ceil(total / archive_bytes) or 1, F.xxhash64("id", "url"))
    dealt.withColumn("http", http).select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def url_key(url: str) -> str:
    """Host labels from the top level down, then the rest, so that a site's pages sort together."""
    _, found, rest = url.partition("://")
    cut = next((k for k, c in enumerate(rest) if c in "/?#"), len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:] if found else url


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an uncompressed archive, one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().removesuffix("\r\n").partition(": ")
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index rows of each archive, sorted: a run."""
    number = lambda name: int(name[len("<urn:page:") : -1]) if name[len("<urn:page:") : -1] else None
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            run = []
            for headers, content in records(gzip.open(pa.BufferReader(content.as_buffer()))):
                http, _, payload = content.partition(b"\r\n\r\n")
                kind, page, url = headers["WARC-Type"], number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"]
                if kind == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                refers = number(headers["WARC-Refers-To"]) if kind == "revisit" else None
                own, date = url_key(url), headers["WARC-Date"]
                run.append((own, date, kind, size, digest, refers, page, url, f"{own} {date} {0 if page is None else page + (1 << 63):020d}"))
            run.sort(key=lambda row: row[-1])
            own, date, kind, size, digest, refers, page, url, order = zip(*run) if run else [()] * 9
            columns = [[path.as_py()] * len(run), range(len(run)), page, url, own, date, kind, size, digest, refers, order]
            types = [pa.int64() if field.endswith(" long") else pa.string() for field in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)], [field.split(" ")[0] for field in _INDEX.split(", ")]
            )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Index rows of all records under ``path``, with sizes and digests taken from the payloads read."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return archives.select("path", "content").mapInArrow(_read_runs, _INDEX)


def merge_runs(runs: Sequence[Sequence[str]]) -> Iterator[tuple[int, int]]:
    """Places (run, position) of all keys of sorted runs in global order, by a loser tree.

    Each inner node holds the run that lost there, so taking the next key costs
    one comparison per level. Equal keys come by run.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * leaves
    head = lambda run: (0, runs[run][at[run]], run) if run < len(runs) and at[run] < len(runs[run]) else (1, "", run)
    losers, level = [0] * leaves, [head(run) for run in range(leaves)]
    width = leaves
    while width > 1:
        width //= 2
        for k in range(width):
            left, right = level[2 * k], level[2 * k + 1]
            level[k], losers[width + k] = (left, right) if left < right else (right, left)
    best = level[0]
    while not best[0]:
        run = best[2]
        yield run, at[run]
        at[run] += 1
        best, node = head(run), (run + leaves) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one range in order, with their places."""
    if parts := [batch for batch in batches if len(batch)]:
        rows = pd.concat(parts).sort_values(["archive", "place"], ignore_index=True)
        starts = rows.groupby("archive", sort=True).indices.values()
        runs = [rows["merge_key"].to_numpy()[own] for own in starts]
        first = [own[0] for own in starts]
        merged = rows.iloc[[first[run] + at for run, at in merge_runs(runs)]].reset_index(drop=True)
        merged["range_place"] = merged.index
        yield merged


def capture_histories(index: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All index rows in one global order of URL key, time and id: by ``range``, then ``range_place``.

    The runs are cut at common keys into ranges of about ``rows_per_range``
    rows, and each range merges its piece of every run. A URL captured very often
    spans several ranges. Records that agree in all three come by archive. An
    empty index gives no rows.
    """
    index = stored(index, "warc")
    ranges = index.repartitionByRange(math.ceil(index.count() / rows_per_range) or 1, "merge_key")
    return ranges.withColumn("range", F.spark_partition_id()).mapInPandas(_merged, f"{_INDEX}, range int, range_place long")
