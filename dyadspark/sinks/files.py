"""Files named by path or URI, read and written inside Arrow-batched tasks.

A plain path or ``file:`` URI is storage mounted on every machine; other schemes (``s3://``, ``hdfs://``,
``gs://`` ...) go through pyarrow's file systems, and ``http(s)://`` can be read. Each file is written to a
temporary name beside its target and then moved into place, so a retried or speculative task never leaves a
half-written file, and a rerun replaces the old file. The writers for whole tables return one status row per
input row instead of raising, so one bad row does not fail the job.
"""

from __future__ import annotations

import errno
import hashlib
import io
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

WRITE_STATUS_SCHEMA = "path string, ok boolean, bytes long, error string"
COPY_STATUS_SCHEMA = "source string, path string, ok boolean, absent boolean, bytes long, error string"
STEP_BYTES = 1 << 20
PIECE_BYTES = 64 << 20
TIMEOUT_SECONDS = 60
# Names that Spark's readers use for a store, and pyarrow's names for it.
SAME_STORE = {"s3a": "s3", "s3n": "s3"}


def local_path(uri: str) -> str:
    """A ``file:`` URI or plain path as a path on storage mounted on every machine.

    Other schemes fail: the caller needs a mounted folder.
    """
    scheme = urllib.parse.urlparse(uri).scheme
    if scheme == "file":
        return urllib.parse.unquote(urllib.parse.urlparse(uri).path)
    if scheme and "://" in uri:
        raise ValueError(f"this needs mounted storage, not {scheme}://")
    return uri


def _is_web(uri: str) -> bool:
    return uri.startswith(("http://", "https://"))


@lru_cache(64)
def _connect(store: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path there."""
    if _is_web(uri):
        raise ValueError("web addresses can be read only")
    if "://" not in uri or uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(local_path(uri))
    parts = urllib.parse.urlparse(uri)
    found, root = _connect(f"{SAME_STORE.get(parts.scheme, parts.scheme)}://{parts.netloc}")
    return found, root.rstrip("/") + urllib.parse.unquote(parts.path)


def open_source(uri: str, start: int = 0, stop: int | None = None) -> BinaryIO:
    """A stream of the bytes of ``uri`` from ``start``.

    From the web only the bytes before ``stop`` are asked for, but a server may send more.
    """
    if not _is_web(uri):
        found, path = file_system(uri)
        source = found.open_input_file(path)
        source.seek(start)
        return source
    wanted = urllib.request.Request(uri)
    if start or stop is not None:
        wanted.add_header("Range", f"bytes={start}-{'' if stop is None else stop - 1}")
    answer = urllib.request.urlopen(wanted, timeout=TIMEOUT_SECONDS)
    if start and answer.status != 206:  # this server always sends the whole object
        for _ in _read(answer, start):
            pass
    return answer


class _WebFile(io.RawIOBase):
    """A web object that can seek: each read asks for a range."""

    def __init__(self, uri: str):
        self.uri, self.place = uri, 0
        self.size = version_of(uri)[0]

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.place

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END and self.size is None:
            raise OSError(f"the server doesn't tell the size of {self.uri}")
        self.place = offset + (0 if whence == io.SEEK_SET else self.place if whence == io.SEEK_CUR else self.size)
        return self.place

    def readinto(self, buffer) -> int:
        if self.size is not None and self.place >= self.size:
            return 0
        with open_source(self.uri, self.place, self.place + len(buffer)) as source:
            data = b"".join(_read(source, len(buffer)))
        buffer[:len(data)] = data
        self.place += len(data)
        return len(data)


def open_seekable(uri: str) -> BinaryIO:
    """``uri`` as an open file that can seek, so what is not wanted need not be read."""
    return io.BufferedReader(_WebFile(uri), STEP_BYTES) if _is_web(uri) else open_source(uri)


def _read(source: BinaryIO, size: int | None = None) -> Iterator[bytes]:
    """The next ``size`` bytes of a stream, or all, in steps."""
    while size is None or size > 0:
        part = source.read(STEP_BYTES if size is None else min(STEP_BYTES, size))
        if not part:
            return
        size = None if size is None else size - len(part)
        yield part


def version_of(uri: str) -> tuple[int | None, str]:
    """Size of an object (None if its server doesn't tell) and a mark that changes with its content."""
    if _is_web(uri):
        with urllib.request.urlopen(urllib.request.Request(uri, method="HEAD"), timeout=TIMEOUT_SECONDS) as answer:
            size = answer.headers.get("Content-Length")
            return int(size) if size else None, answer.headers.get("ETag") or answer.headers.get("Last-Modified") or ""
    found, path = file_system(uri)
    info = found.get_file_info(path)
    if info.type != fs.FileType.File:
        raise FileNotFoundError(errno.ENOENT, os.strerror(errno.ENOENT), uri)
    return info.size, str(info.mtime_ns)


def atomic_write(path: str, data: bytes) -> int:
    """Write bytes to ``path`` through a temporary file in the same folder; returns the size."""
    return atomic_write_parts(path, [data])


def atomic_write_parts(path: str, parts: Iterable[bytes]) -> int:
    """``atomic_write`` for content that arrives in parts."""
    found, target = file_system(path)
    folder, _, name = target.rpartition("/")
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    try:
        try:
            out = found.open_output_stream(tmp, compression=None)
        except FileNotFoundError:
            found.create_dir(folder, recursive=True)
            out = found.open_output_stream(tmp, compression=None)
        with out:
            size = sum(out.write(part) for part in parts)
        found.move(tmp, target)
    except BaseException:
        if found.get_file_info(tmp).type == fs.FileType.File:
            found.delete_file(tmp)
        raise
    return size


def download(source: str, target: str, piece_bytes: int = PIECE_BYTES) -> int:
    """Copy ``source`` to ``target``; a copy that was stopped goes on where it stopped. Returns the size.

    A large source comes in ranges of ``piece_bytes``. Each is stored when complete, under a name that holds
    for this version of the source, and the next attempt finds it there. Afterwards the pieces are joined, and
    those that this call stored are removed; pieces of an earlier attempt stay in ``<target>.pieces``.
    """
    size, version = version_of(source)
    if size is None or size <= piece_bytes or not version:
        with open_source(source) as stream:
            return _complete(atomic_write_parts(target, _read(stream)), size, source)
    mark = hashlib.sha1(f"{source} {size} {version} {piece_bytes}".encode()).hexdigest()[:16]
    pieces, stored = [f"{target}.pieces/{mark}-{start}" for start in range(0, size, piece_bytes)], []
    for start, piece in zip(range(0, size, piece_bytes), pieces, strict=True):
        length = min(piece_bytes, size - start)
        found, path = file_system(piece)
        if found.get_file_info(path).size != length:
            with open_source(source, start, start + length) as stream:
                _complete(atomic_write_parts(piece, _read(stream, length)), length, source)
            stored.append((found, path))

    def joined():
        for piece in pieces:
            with open_source(piece) as stream:
                yield from _read(stream)

    atomic_write_parts(target, joined())
    for found, path in stored:
        found.delete_file(path)
    return size


def _complete(got: int, size: int | None, source: str) -> int:
    if size is not None and got != size:
        raise EOFError(f"{source} ended after {got} of {size} bytes")
    return got


def _write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"path": [], "ok": [], "bytes": [], "error": []}
        for path, data in zip(pdf["path"], pdf["data"]):
            out["path"].append(path)
            try:
                n = atomic_write(path, bytes(data) if data is not None else b"")
                out["ok"].append(True)
                out["bytes"].append(n)
                out["error"].append(None)
            except Exception as exc:  # a bad row becomes a status row
                out["ok"].append(False)
                out["bytes"].append(None)
                out["error"].append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame(out)


def write_files(df: DataFrame) -> DataFrame:
    """Write each row's ``data`` (binary or text) to its ``path``; returns one status row per file."""
    return df.select("path", df["data"].cast("binary").alias("data")).mapInPandas(
        _write_batches, WRITE_STATUS_SCHEMA)


def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for source, path in zip(pdf["source"], pdf["path"]):
            try:
                rows.append((source, path, True, False, download(source, path), None))
            except urllib.error.HTTPError as exc:  # 403 marks an optional object that is not there
                rows.append((source, path, False, exc.code == 403, None, f"HTTP {exc.code}: {exc.reason}"))
            except Exception as exc:  # a failed copy becomes a status row
                rows.append((source, path, False, False, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["source", "path", "ok", "absent", "bytes", "error"])


def copy_objects(df: DataFrame) -> DataFrame:
    """Copy each ``source`` URI to ``path`` as ``download`` does; one status row each.

    An HTTP 403 answer sets ``absent`` (the store's way of saying an optional object is missing);
    every other error is a failed copy with its message.
    """
    return df.select("source", "path").mapInPandas(_copy_batches, COPY_STATUS_SCHEMA)
