"""Tar shards as samples: members that share a basename form one recording's row.

A shard may come as the content of a table row, or from a path or URI of any kind that
``sinks.files.open_seekable`` reads. First the shard's member list is read, without their data; of a member
stored more than once the last copy counts. Then one sample at a time is read, and of it only the requested
kinds. A damaged shard yields the samples whose members are complete, and one row with ``error`` set.

``shard_samples`` takes a table of shards. For a short list of paths there is a data source::

    from dyadspark.sources.shards import register
    register(spark)
    samples = (spark.read.format("tarshards")
               .option("paths", ",".join(shard_uris))
               .option("modalities", "wav,json")
               .load())
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dyadspark.sinks.files import open_seekable

MODALITIES = ["wav", "mp4", "json", "npz"]
SCHEMA = ("file_id string, shard string, wav binary, mp4 binary, json string, npz binary, "
          "n_members int, error string")
BATCH_BYTES = 16 << 20
BATCH_ROWS = 500


def _is_whole(shard: BinaryIO, member: tarfile.TarInfo) -> bool:
    shard.seek(member.offset_data + max(member.size - 1, 0))
    return not member.size or len(shard.read(1)) == 1


def read_samples(shard: BinaryIO, name: str, wanted: Iterable[str] = MODALITIES) -> Iterator[tuple]:
    """The rows of one shard, read from an open file that can seek."""
    found: dict[str, dict[str, tarfile.TarInfo]] = {}
    error = None
    try:
        with tarfile.open(fileobj=shard, mode="r:") as tar:
            try:
                for member in tar:
                    base, _, kind = member.name.rpartition("/")[2].partition(".")
                    if member.isfile() and kind in MODALITIES and _is_whole(shard, member):
                        found.setdefault(base, {})[kind] = member
            except (tarfile.TarError, OSError, EOFError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            for base, members in found.items():
                parts = {kind: tar.extractfile(members[kind]).read() for kind in wanted if kind in members}
                text = parts["json"].decode("utf-8", "replace") if "json" in parts else None
                yield base, name, parts.get("wav"), parts.get("mp4"), text, parts.get("npz"), len(members), None
    except (tarfile.TarError, OSError, EOFError) as exc:
        error = f"{type(exc).__name__}: {exc}"
    if error:
        yield None, name, None, None, None, None, None, error


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string(), pa.binary(), pa.int32(), pa.string()]
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def batch(held):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(part) for part in row[2:6] if part is not None)
        if size > BATCH_BYTES or len(held) == BATCH_ROWS:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def shard_samples(shards: DataFrame, modalities: list[str] | None = None, root: str | None = None) -> DataFrame:
    """The samples of every shard of a table, under the columns of ``SCHEMA``; ``shard`` is its ``object_key``.

    The shards' bytes come from the column ``content``, or, with ``root``, from the file ``root/object_key``
    at any place that ``sinks.files`` reads; shards are then dealt out one by one. Shard names never pass
    through the driver. A null content is a damaged shard. No shards give no rows.
    """
    wanted = [m for m in MODALITIES if modalities is None or m in modalities]

    def run(batches):
        def rows():
            for b in batches:
                for i in range(b.num_rows):
                    name = b.column(0)[i].as_py()
                    if root is None:
                        yield from read_samples(io.BytesIO(b.column(1)[i].as_py() or b""), name, wanted)
                        continue
                    try:
                        shard = open_seekable(f"{root.rstrip('/')}/{name}")
                    except OSError as exc:
                        yield None, name, None, None, None, None, None, f"{type(exc).__name__}: {exc}"
                        continue
                    with shard:
                        yield from read_samples(shard, name, wanted)
        yield from _batches(rows())

    if root is None:
        return shards.select("object_key", "content").mapInArrow(run, SCHEMA)
    parallel = shards.sparkSession.sparkContext.defaultParallelism
    return shards.select("object_key").repartition(4 * parallel, F.xxhash64("object_key")).mapInArrow(run, SCHEMA)


class _Shard(InputPartition):
    def __init__(self, uri: str):
        super().__init__(uri)
        self.uri = uri


class TarShardReader(DataSourceReader):
    def __init__(self, options: dict):
        self.paths = [p for p in options.get("paths", "").split(",") if p]
        asked = {m.strip() for m in options.get("modalities", ",".join(MODALITIES)).split(",")}
        self.modalities = [m for m in MODALITIES if m in asked]

    def partitions(self):
        return [_Shard(p) for p in self.paths]

    def read(self, partition):
        with open_seekable(partition.uri) as shard:
            yield from read_samples(shard, partition.uri, self.modalities)


class TarShardSource(DataSource):
    """``spark.read.format("tarshards")``: options ``paths`` (comma-separated) and ``modalities``."""

    @classmethod
    def name(cls):
        return "tarshards"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return TarShardReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TarShardSource)


def read_shard_samples(spark: SparkSession, shard_uris: list[str], modalities: list[str] | None = None):
    """Samples of a few shards named by path or URI, one task each."""
    register(spark)
    reader = spark.read.format("tarshards").option("paths", ",".join(shard_uris))
    if modalities:
        reader = reader.option("modalities", ",".join(modalities))
    return reader.load()
