"""Catalog, dimension tables and key lists.

Tables are read from a data folder that holds one ``<name>.parquet`` per table, or from CSV files.
The catalog keeps its file order in ``row_ord``; "first" always means smallest ``row_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dyadspark.functions import ids, jsontext
from dyadspark.functions.ordinals import scan_ordinal

CATALOG_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch_idx", T.IntegerType()),
    T.StructField("archive_idx", T.IntegerType()),
    T.StructField("has_annotation_1p", T.IntegerType()),
    T.StructField("has_annotation_3p", T.IntegerType()),
    T.StructField("has_imitator_movement", T.IntegerType()),
    T.StructField("row_ord", T.LongType()),
])

CATALOG_COLUMNS = ["file_id", "label", "split", "batch_idx", "archive_idx", "row_ord"]

# The key columns of each dimension table, in the order the dimension scan reports them.
DIMENSION_KEYS = {
    "relationships": ("vendor_id", "session_id"),
    "prompts": ("prompt_hash", None),
    "participants": ("vendor_id", "participant_id"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV file with a header, read as text (or with ``schema``); quoted line breaks stay in values."""
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def conform_catalog(filelist: DataFrame) -> DataFrame:
    """The catalog with its declared column types; optional flag columns are added as null."""
    cols = []
    for field in CATALOG_SCHEMA.fields:
        if field.name in filelist.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return filelist.select(*cols)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from its CSV file; ``row_ord`` is the line position when the file has none."""
    raw = read_csv_table(spark, path)
    if "row_ord" not in raw.columns:
        raw = scan_ordinal(raw, "row_ord")
    return conform_catalog(raw)


def scan_catalog(filelist: DataFrame) -> DataFrame:
    """The catalog with its declared schema plus parsed id parts and a ``valid`` flag.

    An id parses when it follows the digits grammar from its start; otherwise the parts are null and
    ``valid`` is false. Ids are kept exactly as written.
    """
    cat = conform_catalog(filelist)
    return cat.select("*", *ids.id_parts("file_id", "digits"),
                      ids.id_matches("file_id", "digits").alias("valid"))


def write_catalog(scanned: DataFrame, out_dir: str) -> None:
    """Store a scanned catalog as Parquet partitioned by label and split, and its invalid lines apart."""
    out = out_dir.rstrip("/")
    (scanned.where("valid").drop("valid").write.mode("errorifexists")
     .partitionBy("label", "split").parquet(f"{out}/catalog"))
    # Without partitions, as these would leave no file to tell the columns where all lines are valid.
    scanned.where("NOT valid").write.mode("errorifexists").parquet(f"{out}/catalog_quarantine")


def read_stored_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines of a catalog that ``write_catalog`` stored. A filter on label and split reads only their
    folders."""
    valid, invalid = (spark.read.schema(CATALOG_SCHEMA).parquet(f"{out_dir.rstrip('/')}/{name}") for name in ("catalog", "catalog_quarantine"))
    return valid.unionByName(invalid)


def catalog_locations(filelist: DataFrame) -> DataFrame:
    """One row per distinct file_id: the label, split, batch, archive and row_ord of its first line."""
    first = F.min_by(
        F.struct("label", "split", "batch_idx", "archive_idx", "row_ord"), F.col("row_ord")
    )
    return (filelist.groupBy("file_id").agg(first.alias("_f"))
            .select("file_id", "_f.label", "_f.split", "_f.batch_idx", "_f.archive_idx", "_f.row_ord"))


def scan_dimensions(relationships: DataFrame, prompts: DataFrame, participants: DataFrame,
                    null_values: list[str] | None = None) -> DataFrame:
    """The three dimension tables as one tagged listing: source, row_no, key texts, null cell count.

    ``n_null_cells`` counts cells that are null or whose whole text is a null spelling.
    """
    frames = {"relationships": relationships, "prompts": prompts, "participants": participants}
    out = None
    for source, frame in frames.items():
        k1, k2 = DIMENSION_KEYS[source]
        columns = list(frame.columns)
        numbered = scan_ordinal(frame, "row_no")
        text = numbered.select("row_no", *[F.col(c).cast("string").alias(c) for c in columns])
        spelled = ids.NULL_SPELLINGS if null_values is None else null_values
        n_null = sum(
            (F.col(c).isNull() | F.col(c).isin(spelled)).cast("int") for c in columns
        )
        part = text.select(
            F.lit(source).alias("source"),
            F.col("row_no").cast("long").alias("row_no"),
            F.col(k1).alias("key_1"),
            (F.col(k2) if k2 else F.lit(None).cast("string")).alias("key_2"),
            n_null.cast("int").alias("n_null_cells"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def dimension_as_text(frame: DataFrame, null_values: list[str] | None = None) -> DataFrame:
    """A dimension table with every column as text and null spellings turned into nulls."""
    return frame.select(*[
        ids.null_spellings_to_null(F.col(c).cast("string"), null_values).alias(c)
        for c in frame.columns
    ])


def scan_key_list(key_lists: DataFrame, list_name: str, validate: bool = True) -> DataFrame:
    """Elements of one named JSON key list as ``pos, key`` rows, in array order, repeats kept.

    With ``validate`` a list that is not a JSON array of strings fails the job. An unknown name gives
    no rows.
    """
    chosen = key_lists.where(F.col("list_name") == F.lit(list_name))
    text = F.col("keys_json")
    kind = F.call_function("schema_of_variant", jsontext.json_value("keys_json"))
    parsed = F.from_json(text, "array<string>")
    ok = (kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
          & F.forall(parsed, lambda x: x.isNotNull()))
    if validate:
        checked = F.when(F.coalesce(ok, F.lit(False)), parsed).otherwise(
            F.raise_error(F.concat(F.lit("key list is not a JSON array of strings: "),
                                   F.col("list_name"))).cast("array<string>"))
    else:
        checked = F.when(F.coalesce(ok, F.lit(False)), parsed)
    return chosen.select(F.posexplode(checked).alias("pos", "key")).select(
        F.col("pos").cast("int"), "key")


def require_keys(keys: DataFrame, pattern: str, what: str) -> DataFrame:
    """Fail on the first key that is not wholly of ``pattern``; otherwise return the keys unchanged.

    Key lists are small, so the check runs at once as a bounded action (at most one offending row
    reaches the driver). Checking eagerly also keeps the condition out of the optimized plan, where it
    could be inferred onto the catalog side of a join.
    """
    bad = keys.where(~F.coalesce(F.col("key").rlike(pattern), F.lit(False))).select("key").limit(1).collect()
    if bad:
        raise ValueError(f"malformed {what} key: {bad[0]['key']!r}")
    return keys
