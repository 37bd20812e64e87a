"""Web archives: write captures as WARC files, read them back, and merge their indexes.

Each archive file yields a run of index entries sorted by URL key and time. Runs
are dealt out by ranges of that order, and each range merges its share of every
run with a loser tree, so the whole index comes out in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.tables import settled

# Captures in one archive file: a file is read whole by one task.
FILE_CAPTURES = 20_000
INDEX = "run string, place long, url_key string, captured_at string, record_id long, url string, offset long, payload_bytes long, payload_digest string"
_schema = pa.schema(
    [("run", pa.string()), ("place", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()), ("record_id", pa.int64()), ("url", pa.string())]
    + [("offset", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write ``(record_id, url, captured_at, payload)`` rows as gzipped WARC files, one record a row.

    ``payload`` is text and stored as UTF-8; null becomes an empty payload. Line
    breaks in a URL are percent-encoded; a null URL leaves its header out. Repeated
    rows give repeated records.
    """
    payload = F.coalesce("payload", F.lit(""))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.col("record_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.col("captured_at")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2(payload.cast("binary"), 256)),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload)),
        F.concat(F.lit("\r\n"), payload),
        F.lit("\r"),
    ]
    # A record ends with two line breaks; the writer adds the last character of the second.
    record = F.concat_ws("\r\n", *lines)
    options = {"compression": "gzip", "lineSep": "\n", "maxRecordsPerFile": FILE_CAPTURES}
    captures.select(record.alias("value")).write.options(**options).text(folder)


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, headers, payload)`` of each record in one gzipped archive; offsets count unpacked bytes."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while True:
            offset = stream.tell()
            if not stream.readline():
                return
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            payload = stream.read(int(headers["Content-Length"]))
            if len(payload) != int(headers["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"the record at {offset} is cut short")
            yield offset, headers, payload


def url_key(url: str) -> str:
    """A sort key that puts the pages of a site together: host parts from the right, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL: sorted by its text
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted run of index entries per archive file; payload digests are computed and checked."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                run = []
                for offset, headers, payload in read_records(content.as_py()):
                    digest = hashlib.sha256(payload).hexdigest()
                    if headers["WARC-Payload-Digest"] != f"sha256:{digest}":
                        raise ValueError(f"{path.as_py()}: the payload at {offset} doesn't match its digest")
                    url = headers.get("WARC-Target-URI")
                    number = int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2])
                    run.append((url_key(url or ""), headers.get("WARC-Date") or "", number, url, offset, len(payload), digest))
                run.sort(key=lambda entry: entry[:3])
                columns = [[path.as_py()] * len(run), range(len(run)), *(zip(*run, strict=True) if run else [()] * 7)]
                yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, _schema, strict=True)], schema=_schema)

    # One file at a time in each Arrow batch keeps memory at one archive.
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(index, INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree: ``(run, position)`` in order, earlier runs first on ties.

    Every inner node keeps the loser of the match below it, so the next entry costs
    one comparison per level.
    """
    k = len(runs)
    at = [0] * k

    def before(a: int, b: int) -> bool:
        if a < 0 or b < 0 or at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return b < 0 or (a >= 0 and at[a] < len(runs[a]))
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    winners = [-1] * k + list(range(k))
    losers = [-1] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield best, at[best]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All index entries in the order of URL key, time and record id, across and within partitions.

    Ranges are cut by the full order, so the captures of one busy URL spread over
    several tasks. Further columns of ``runs``, such as those of :func:`with_revisits`,
    are carried along.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        _, run = np.unique(np.array(table["run"].to_pylist(), object), return_inverse=True)
        order = np.lexsort((table["place"].to_numpy(), run))
        table, run = table.take(pa.array(order)), run[order]
        keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured_at", "record_id")), strict=True))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(run)]]).tolist()
        shares = [keys[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        merged = [cuts[r] + i for r, i in merge_runs(shares)]
        yield from table.take(pa.array(merged, pa.int64())).combine_chunks().to_batches(10_000)

    return runs.repartitionByRange("url_key", "captured_at", "record_id").mapInArrow(merge, runs.schema)


def with_revisits(index: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Mark which captures repeat an earlier payload.

    Works on merged and unmerged entries, but the merge must come last to keep its order.
    Adds ``record_type`` and ``refers_to``. Of the entries with one payload of at
    least ``least_bytes`` the smallest record id is the response and the others
    revisit it; shorter payloads are always responses. Repeated record ids count as
    one record.
    """
    index = settled(index)
    firsts = index.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    firsts = settled(firsts.where("n > 1").select("payload_digest", "first"))
    again = F.col("first") < F.col("record_id")
    return index.join(firsts, "payload_digest", "left").select(
        *index.columns, F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to")
    )
