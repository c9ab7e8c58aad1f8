"""Documents of the source store: timed metadata (JSONL) and annotations (JSON).

The store's text objects arrive as ``object_key, body`` rows. Keys name the document:
``label/split/metadata/<kind>/<file_id>.jsonl`` and ``label/split/annotations/<type>/<file_id>.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import jsontext

TIMED_KEY = r"^[^/]+/[^/]+/metadata/([^/]+)/([^/]+)\.jsonl$"
ANNOTATION_KEY = r"^[^/]+/[^/]+/annotations/([^/]+)/([^/]+)\.json$"


def scan_timed_metadata(metadata_docs: DataFrame) -> DataFrame:
    """One row per non-blank line of each VAD or transcript document, in line order.

    ``valid`` is false when a line is not a JSON object or lacks ``start`` or ``end``; its value
    columns are then null. An empty body gives no rows.
    """
    docs = metadata_docs.where(F.col("object_key").rlike(TIMED_KEY)).select(
        F.regexp_extract("object_key", TIMED_KEY, 2).alias("file_id"),
        F.regexp_extract("object_key", TIMED_KEY, 1).alias("kind"),
        jsontext.jsonl_lines("body").alias("_lines"))
    lines = docs.select("file_id", "kind", F.posexplode("_lines").alias("line_no", "_line"))
    # The parsed value is a column of its own, so that Spark parses each line once for all fields.
    lines = lines.withColumn("_value", jsontext.json_value("_line"))
    v = F.col("_value")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    start = F.try_variant_get(v, "$.start", "double")
    end = F.try_variant_get(v, "$.end", "double")
    valid = is_object & start.isNotNull() & end.isNotNull()
    return lines.select(
        "file_id", "kind", F.col("line_no").cast("int"),
        F.when(valid, start).alias("start"), F.when(valid, end).alias("end"),
        F.when(valid & (F.col("kind") == "vad"), F.try_variant_get(v, "$.is_speech", "boolean"))
        .alias("is_speech"),
        F.when(valid & (F.col("kind") != "vad"), F.try_variant_get(v, "$.text", "string")).alias("text"),
        valid.alias("valid"))


def scan_annotations(metadata_docs: DataFrame) -> DataFrame:
    """One row per annotation document with its type, raw text and whether it is one JSON value."""
    return metadata_docs.where(F.col("object_key").rlike(ANNOTATION_KEY)).select(
        F.regexp_extract("object_key", ANNOTATION_KEY, 2).alias("file_id"),
        F.regexp_extract("object_key", ANNOTATION_KEY, 1).alias("type"),
        F.col("body").alias("raw"),
        jsontext.is_json("body").alias("valid"))
