"""Parsing requested session and interaction keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import ids


def parse_partial_keys(keys: DataFrame) -> DataFrame:
    """Kind and digit parts of each key; missing or invalid parts are null."""
    kind = ids.key_kind("key")
    k = F.col("key")

    def part(i: int, kinds: tuple[str, ...]):
        inter = F.regexp_extract(k, ids.INTERACTION_KEY, i)
        sess = F.regexp_extract(k, ids.SESSION_KEY, i) if i <= 2 else F.lit(None)
        return (F.when(kind == "interaction", inter)
                .when((kind == "session") & F.lit("session" in kinds), sess))

    return keys.select(
        F.col("pos").cast("int"), "key", kind.alias("kind"),
        part(1, ("session", "interaction")).alias("vendor"),
        part(2, ("session", "interaction")).alias("session"),
        part(3, ("interaction",)).alias("interaction"),
    )


def check_file_ids(df: DataFrame, column: str = "file_id", grammar: str = "digits") -> DataFrame:
    """Fail on the first id that does not follow ``grammar``; otherwise return ``df`` unchanged.

    This is the strict counterpart of ``ids.id_parts``, which gives nulls for such ids. The check is
    one bounded action (at most one offending id reaches the driver).
    """
    bad = df.where(~ids.id_matches(column, grammar)).select(column).limit(1).collect()
    if bad:
        raise ValueError(f"not a recording id under the {grammar} grammar: {bad[0][0]!r}")
    return df
