"""Pack whole documents into as few fixed-length training sequences as possible.

Each partition packs its pieces best-fit decreasing and compares its number of sequences with a
lower bound from dual feasible functions. A partition that meets its bound is certified: it keeps
its sequences but for the emptiest. The others give up every sequence that is not full. Pieces given
up are dealt anew to fewer partitions and packed again, until one partition has packed the last. If
many are still open in the last round, each partition finishes its own.
"""

from __future__ import annotations

import os
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.llm.bpe import encoder, share_vocabulary, steps
from dyadspark.llm.staging import stage

CAPACITY = 4096
PIECES_PER_PARTITION = 16_384
MAX_ROUNDS = 12


def tokenized_pieces(df: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32)``: every text's ids and ``end_id``, cut only
    where they exceed ``capacity``.

    A null or blank text is the single token ``end_id``. Repeated rows give repeated pieces.
    """
    shared = share_vocabulary(df, vocabulary_path)
    kind = df.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def run(batches):
        enc = encoder(shared)
        for b in steps(batches):
            ids, ends = enc.encode(b.column(1))
            tail = np.array([end_id], np.int32).tobytes()
            rows, out = [], []
            for row, (a, z) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                data, total = ids[a:z].tobytes() + tail, z - a + 1
                for piece, start in enumerate(range(0, total, capacity)):
                    length = min(capacity, total - start)
                    rows.append(row)
                    out.append((piece, start, length, zlib.crc32(data[4 * start:4 * (start + length)])))
            cut = np.array(out, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows, pa.int64())), pa.array(cut[:, 0].astype(np.int32)),
                 *(pa.array(cut[:, i].copy()) for i in (1, 2, 3))], names)

    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def sequence_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """No packing of ``lengths`` uses fewer sequences than this.

    A dual feasible function maps lengths so that whatever fits one sequence still does; the sum of
    mapped lengths then bounds the count. Tried are the plain sum, rounding to multiples of
    capacity/k, and dropping short pieces while counting their large counterparts as full.
    """
    if not len(lengths):
        return 0
    size, count = np.unique(lengths, return_counts=True)
    best = -(-int((size * count).sum()) // capacity)
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * count).sum()) // (capacity * k)))
    number, total = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(size * count)])
    low = np.unique(np.minimum(size, capacity // 2))
    first, large = np.searchsorted(size, low), np.searchsorted(size, capacity - low, side="right")
    value = (number[-1] - number[large]) * capacity + total[large] - total[first]
    return max(best, int((-(-value // capacity)).max()))


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and place, and every sequence's used length."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some sequence has room for exactly r tokens
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = sizes[i]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += n
        left = room - n
        if left:
            by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, np.array(used, np.int64)


def _packer(number: int, last: bool, capacity: int):
    """Packs one partition in round ``number`` and marks the sequences it gives up."""
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset, used = best_fit(lengths, capacity)
        if last:
            given_up = np.zeros(len(used), bool)
        elif len(used) == sequence_bound(lengths, capacity):
            given_up = (np.arange(len(used)) == used.argmin()) & (used < capacity)
        else:
            given_up = used < capacity
        return rows.drop(columns="_part").assign(
            sequence_id=(number << 58) + (int(key[0]) << 28) + sequence, offset=offset, _open=given_up[sequence])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY,
         pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    Pieces need a ``length`` from 1 to ``capacity``; other columns pass through. An empty table
    stays empty. At most ``pieces_per_partition`` pieces, on average, meet in one task.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"{fields}, sequence_id long, offset long, _open boolean"
    done, left = [], stage(pieces, "pieces")
    for number in range(MAX_ROUNDS):
        count = left.count()
        parts = -(-count // pieces_per_partition)
        last = parts <= 1 or number == MAX_ROUNDS - 1
        if parts <= 1 and number == 0 and not count:
            break

        dealt = left.withColumn("_part", F.floor(F.rand(number) * parts).cast("int"))
        packed = stage(dealt.groupBy("_part").applyInPandas(_packer(number, last, capacity), schema), "packed")
        done.append(packed.where("not _open").drop("_open"))
        if last:
            break
        left = packed.where("_open").drop("sequence_id", "offset", "_open")
    if not done:
        return left.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return reduce(DataFrame.union, done)


def pack_documents(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The packing plan of all documents: each piece's sequence and its place there."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path))
