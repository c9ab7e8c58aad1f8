"""NPY and NPZ helpers used inside Arrow-batched tasks (NumPy only, no pickled objects)."""

from __future__ import annotations

import io
import zipfile

import numpy as np


def load_npy(data: bytes) -> np.ndarray:
    """One ``.npy`` payload; object arrays are refused."""
    return np.load(io.BytesIO(data), allow_pickle=False)


def downcast(arr: np.ndarray) -> np.ndarray:
    """float64 becomes float32; every other dtype is kept."""
    return arr.astype(np.float32) if arr.dtype == np.float64 else arr


def npz_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """An uncompressed NPZ archive with members in ascending name order."""
    buf = io.BytesIO()
    np.savez(buf, **{k: arrays[k] for k in sorted(arrays)})
    return buf.getvalue()


def read_npz(data: bytes) -> list[tuple[str, np.ndarray]]:
    """Members of an NPZ archive as (name without ``.npy``, array), in archive order.

    Raises on a damaged archive or an object array.
    """
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for name in zf.namelist():
            with zf.open(name) as fh:
                arr = np.load(io.BytesIO(fh.read()), allow_pickle=False)
            out.append((name[:-4] if name.endswith(".npy") else name, arr))
    return out


def dtype_name(arr: np.ndarray) -> str:
    return str(arr.dtype)


def value_sum(arr: np.ndarray) -> float:
    """Sum of all elements as a double; booleans count 1 for true."""
    if arr.dtype == np.bool_:
        return float(np.count_nonzero(arr))
    return float(np.sum(arr, dtype=np.float64))


def narrowed_type(data_type):
    """The Spark type with every array of doubles, at any depth, turned into an array of floats.

    Double scalars are kept: only arrays (tensors) are narrowed.
    """
    from pyspark.sql import types as T
    if isinstance(data_type, T.ArrayType):
        if isinstance(data_type.elementType, T.DoubleType):
            return T.ArrayType(T.FloatType(), data_type.containsNull)
        return T.ArrayType(narrowed_type(data_type.elementType), data_type.containsNull)
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, narrowed_type(f.dataType), f.nullable, f.metadata)
                             for f in data_type.fields])
    if isinstance(data_type, T.MapType):
        return T.MapType(data_type.keyType, narrowed_type(data_type.valueType), data_type.valueContainsNull)
    return data_type


def downcast_columns(df):
    """Cast every column holding arrays of doubles (also inside structs, arrays and maps) to floats."""
    from pyspark.sql import functions as F
    cols = []
    for field in df.schema.fields:
        target = narrowed_type(field.dataType)
        cols.append(F.col(field.name).cast(target).alias(field.name) if target != field.dataType
                    else F.col(field.name))
    return df.select(*cols)
