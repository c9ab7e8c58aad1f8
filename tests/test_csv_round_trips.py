"""CSV sources and sinks: catalog and dimension CSVs read back exactly, exports and stored catalogs."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dyadspark.operators import curation
from dyadspark.sources import tables

from compare import rows_of, same_rows


def write_csv(path, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(columns)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in columns])


def test_dimension_csv_keeps_line_breaks_and_text(spark, sf01, scratch):
    prompts = pq.read_table(os.path.join(sf01, "prompts.parquet")).to_pylist()
    path = os.path.join(scratch, "interactions.csv")
    cols = list(prompts[0])
    write_csv(path, prompts, cols)
    back = tables.read_csv_table(spark, path)
    assert back.count() == len(prompts)
    by_row = sorted(r.prompt_text or "" for r in back.collect())
    assert by_row == sorted((r["prompt_text"] or "") for r in prompts)
    assert any("\n" in t for t in by_row)


def test_catalog_csv_order_and_types(spark, sf01, scratch):
    rows = sorted(pq.read_table(os.path.join(sf01, "filelist.parquet")).to_pylist(), key=lambda r: r["row_ord"])
    path = os.path.join(scratch, "filelist.csv")
    cols = ["file_id", "label", "split", "batch_idx", "archive_idx"]
    write_csv(path, rows, cols)
    cat = tables.read_catalog_csv(spark, path)
    got = [(r.file_id, r.batch_idx) for r in cat.orderBy("row_ord").collect()]
    assert got == [(r["file_id"], r["batch_idx"]) for r in rows]
    assert dict(cat.dtypes)["batch_idx"] == "int"


def test_stored_catalog_and_quarantine(spark, odd, scratch):
    scanned = tables.scan_catalog(spark.read.parquet(os.path.join(odd, "filelist.parquet")))
    tables.write_catalog(scanned, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "catalog"))
    quarantine = spark.read.parquet(os.path.join(scratch, "catalog_quarantine"))
    assert stored.count() + quarantine.count() == scanned.count()
    assert quarantine.where("valid").count() == 0
    assert {"label", "split"} <= set(stored.columns)


def test_interaction_table_csv_export(spark, sf01, scratch):
    def read(n):
        return spark.read.parquet(os.path.join(sf01, f"{n}.parquet"))

    table = curation.build_interaction_table(read("filelist"), read("relationships"), read("prompts"),
                                             read("participants"))
    out = os.path.join(scratch, "table")
    curation.write_interaction_table(table, out, fmt="csv")
    back = tables.read_csv_table(spark, out)
    assert back.count() == table.count()
    expected = table.withColumn("participant_ids", F.array_join("participant_ids", "|"))
    key = ["vendor_id", "session_id", "interaction_id", "participant_ids", "prompt_text"]
    def norm(df):
        return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in key])

    assert same_rows(rows_of(norm(back)), rows_of(norm(expected)))
    first = [r.vendor_id + r.session_id + r.interaction_id for r in back.limit(50).collect()]
    assert first == sorted(first)
