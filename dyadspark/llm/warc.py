"""Web captures as WARC archives, and their history across archives.

Archives are written in parallel, each record as a gzip member of its own. A payload that another capture
holds already is not written again: its record only points there.

The history comes from the archives alone. Each one is read back and gives a run of index entries, sorted by
URL key and time. Split points drawn from the runs cut them into slices, and one task for each range merges
its slices with a loser tree. The ranges follow each other, so together they are one global order, and a URL
captured very often spreads over many ranges.
"""

from __future__ import annotations

import hashlib
import re
import struct
import urllib.parse
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.llm.staging import stage
from dyadspark.sinks.files import STEP_BYTES, atomic_write_parts, open_source
from dyadspark.sinks.staging import default_output_root

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
RANGE_ENTRIES = 200_000
MAX_SPLIT_SAMPLE = 20_000
LEVEL = 3

ENTRY = ("sort_key binary, page_id long, url string, captured_at timestamp, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, position long")
_FIELDS = [f.rsplit(" ", 1)[0] for f in ENTRY.split(", ")]
_UNSAFE = re.compile("[\x00-\x20\x7f]")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, captured_at: datetime, payload: bytes, digest: str,
           refers_to: int | None = None) -> bytes:
    """One capture as a gzip member. With ``refers_to`` the payload is left out."""
    safe = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(page_id)),
              ("WARC-Date", captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")), ("WARC-Target-URI", safe),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", _SAME_PAYLOAD)]
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields)
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _id(urn: str) -> int | None:
    text = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def members(archive: str) -> Iterator[tuple[int, bytes]]:
    """Place and content of every gzip member; one of them is in memory at a time."""
    with open_source(archive) as source:
        position, rest = 0, source.read(STEP_BYTES)
        while rest:
            reader, size, out = zlib.decompressobj(wbits=31), 0, []
            while not reader.eof:
                if not rest and not (rest := source.read(STEP_BYTES)):
                    raise EOFError(f"{archive} ends inside the record at {position}")
                out.append(reader.decompress(rest))
                size += len(rest) - len(reader.unused_data)
                rest = reader.unused_data
            yield position, b"".join(out)
            position += size
            rest = rest or source.read(STEP_BYTES)


def parse(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's fields, the fields of the web answer in it, and the payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(answer), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def url_key(url: str) -> str:
    """A URL with its host turned round, so that a site's pages sort together; scheme, ``www`` and fragment
    don't count."""
    try:
        parts = urllib.parse.urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    names = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(names))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def write_archives(df: DataFrame, out_root: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   time_col: str | None = None, min_shared_bytes: int = MIN_SHARED_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record for each row; returns ``(archive, records)``, one row for each file.

    Of captures with the same payload of at least ``min_shared_bytes``, those with the largest id are
    responses and the others revisits of it; smaller payloads are written each time. A null payload or URL
    counts as empty, and a null id as smaller than any other. Without ``time_col``, or where it is null, the
    time of the call counts. An empty table writes nothing.
    """
    now = datetime.now(UTC)
    payload = F.coalesce(F.col(f"`{html_col}`").cast("binary"), F.lit(b""))
    time = F.lit(now) if time_col is None else F.coalesce(F.col(f"`{time_col}`"), F.lit(now))
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), time.cast("timestamp").alias("time"),
                     payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = stage(rows.where(F.octet_length("payload") >= min_shared_bytes).groupBy("digest")
                   .agg(F.max("id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_payloads")
    refers = F.when(F.col("id").isNull() | (F.col("id") < F.col("owner")), F.col("owner"))
    rows = rows.join(shared, "digest", "left").select("id", "url", "time", "payload", "digest", refers.alias("refers_to"))

    def run(batches):
        captures = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for first in captures:
            counted = 0

            def records(row):
                nonlocal counted
                size = 0
                while row is not None:
                    data = record(*row)
                    counted, size = counted + 1, size + len(data)
                    yield data
                    row = next(captures, None) if size < archive_bytes else None

            archive = f"{out_root.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            atomic_write_parts(archive, records(first))
            yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([counted], pa.int64())], ["archive", "records"])

    return stage(rows.mapInArrow(run, "archive string, records long"), "archives")


def read_archive(archive: str) -> list[tuple]:
    """The archive's run: an index entry for each record, sorted by URL key, time and id.

    A payload that doesn't match its digest is an error.
    """
    run, mark = [], zlib.crc32(archive.encode())
    for position, content in members(archive):
        fields, answer, payload = parse(content)
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response":
            if hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{archive}: the payload at {position} doesn't match its digest")
            size = len(payload)
        else:
            size = int(answer["Content-Length"])
        page, url = _id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"]
        time = datetime.fromisoformat(fields["WARC-Date"])
        micros = (time - datetime(1970, 1, 1, tzinfo=UTC)) // (time.resolution)
        # Keys compare as bytes do. The place at the end tells repeated captures apart.
        key = url_key(url).encode() + b"\0" + struct.pack(">QQIQ", micros + (1 << 63), (page if page is not None else -(1 << 63)) + (1 << 63), mark, position)
        run.append((key, page, url, time, kind, _id(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None, size, digest, archive, position))
    return sorted(run, key=lambda entry: entry[0])


def merge_runs(runs: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Run and place of every key, in the order of the keys. Each run is sorted; equal keys come by run.

    A loser tree: each inner node keeps the loser of the match played there, so the next winner is found on
    the one path from the last winner's leaf to the root.
    """
    k, at = len(runs), [0] * len(runs)

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a]) or (at[b] == len(runs[b]) and a < b)
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    # Node n has the children 2n and 2n + 1; run r is leaf k + r.
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and at[best] < len(runs[best]):
        yield best, at[best]
        at[best] += 1
        node = (k + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(archives: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Every capture in the archives named in ``archive``, in the global order of URL key, time and id.

    ``range`` and ``place`` give that order; the other columns come from the records: ``page_id``, ``url``
    (odd characters escaped), ``captured_at``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and where the record is. No archives give no rows.
    """
    spark = archives.sparkSession
    count = max(1, archives.count())

    def index(batches):
        for b in batches:
            for archive in b.column(0).to_pylist():
                run = read_archive(archive)
                for start in range(0, len(run), range_entries):
                    yield _entries(run[start:start + range_entries])

    # Read again, a batch holds runs, or parts of them, one after another. A smaller key begins the next.
    runs = stage(archives.select("archive").repartition(count, "archive").mapInArrow(index, ENTRY), "runs")
    total = runs.count()
    chance = min(1.0, MAX_SPLIT_SAMPLE / max(total, 1))
    drawn = sorted(bytes(r[0]) for r in runs.select("sort_key").where(F.rand(11) < chance).collect())
    ranges = min(-(-total // range_entries), len(drawn) + 1)
    splits = [drawn[i * len(drawn) // ranges] for i in range(1, ranges)]

    def cut(batches):
        for b in batches:
            keys = b.column(0).to_pylist()
            starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
            for low, end in pairwise(starts):
                for part, split in enumerate([*splits, None]):
                    high = end if split is None else bisect_left(keys, split, low, end)
                    if high > low:
                        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([_packed(b.slice(low, high - low))], pa.binary())], ["range", "run"])
                    low = high

    def merge(slices: pa.Table) -> pa.Table:
        tables = [pa.ipc.open_stream(s).read_all() for s in slices["run"].to_pylist()]
        starts, total = [], 0
        for t in tables:
            starts.append(total)
            total += len(t)
        order = [starts[run] + place for run, place in merge_runs([t["sort_key"].to_pylist() for t in tables])]
        merged = pa.concat_tables(tables).take(pa.array(order, pa.int64())).drop_columns("sort_key")
        part = pa.array([slices["range"][0].as_py()] * total, pa.int32())
        return merged.add_column(0, "place", pa.array(range(total), pa.int64())).add_column(0, "range", part)

    return (spark.createDataFrame([], f"range int, place long, {ENTRY.split(', ', 1)[1]}") if not total else
            runs.mapInArrow(cut, "range int, run binary").groupBy("range").applyInArrow(merge, f"range int, place long, {ENTRY.split(', ', 1)[1]}"))


def _entries(run: Iterable[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int64(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*run, strict=True), kinds, strict=True)], _FIELDS)


def _packed(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def page_archives(spark, data_dir: str) -> DataFrame:
    """Write all pages to archives in a new folder, and read their capture history back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return capture_history(write_archives(pages, default_output_root(spark, "warc"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured_at", "range", "place")
