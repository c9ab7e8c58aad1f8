"""Interaction table and cohort on hand-made dimension rows: null keys, repeats, spellings, empties."""

from __future__ import annotations

import json
import os

from dyadspark.operators import curation

CATALOG = "file_id string, label string, split string, batch_idx int, archive_idx int, row_ord long"
REL = "vendor_id string, session_id string, relationship string, relationship_detail string"
PROMPTS = "prompt_hash string, ipc_a string, ipc_b string, interaction_type string, cgst string, prompt_text string"
PEOPLE = ("vendor_id string, participant_id string, extraversion_raw string, agreeableness_raw string, "
          "conscientiousness_raw string, neuroticism_raw string, openness_raw string")


def tables(spark):
    cat = spark.createDataFrame([
        ("V03_S0001_I00000001_P0001", "naturalistic", "dev", 0, 0, 0),
        ("V03_S0001_I00000001_P0002", "naturalistic", "dev", 0, 0, 1),
        ("V03_S0001_I00000002_P0001", "NA", "dev", 0, 0, 2),
        ("V03_S0001_I00000002_P0003", "improvised", "dev", 0, 0, 3),
        ("V03_S0002_I00000003_P0004", "naturalistic", "dev", 0, 0, 4),
        ("bad id", "naturalistic", "dev", 0, 0, 5),
    ], CATALOG)
    rel = spark.createDataFrame([("V03", "0001", "familiar", "friends"), ("03", "0002", "Undisclosed", "x"),
                                 ("03", "0002", "stranger", "strangers")], REL)
    prompts = spark.createDataFrame([("00000001", "A", "B", "ipc_conversation", None, "text\nwith break"),
                                     ("00000003", None, None, "ipc_conversation", None, ""),
                                     ("00000002", None, None, "NA", None, None)], PROMPTS)
    people = spark.createDataFrame([("03", "0001", "1.0", "2.0", "3.0", "4.0", " 5.0"),
                                    ("V03", "0002", "1.0", "2.0", "3.0", "4.0", "5.0"),
                                    ("03", "0004", "Undisclosed", "2.0", "3.0", "4.0", "5.0"),
                                    (None, None, "1", "1", "1", "1", "1")], PEOPLE)
    return cat, rel, prompts, people


def test_interaction_table(spark):
    table = curation.build_interaction_table(*tables(spark))
    rows = {}
    for r in table.collect():
        rows.setdefault(r.interaction_id, []).append(r)
    one = rows["00000001"][0]
    assert one.participant_ids == ["0001", "0002"] and one.participant_2_id == "0002"
    assert one.relationship == "familiar" and one.prompt_text == "text\nwith break"
    assert one.participant_1_openness_raw == " 5.0" and one.participant_2_extraversion_raw == "1.0"
    two = rows["00000002"][0]
    assert two.label == "improvised" and two.interaction_type is None
    assert len(rows["00000003"]) == 2
    assert rows["00000003"][0].participant_2_id is None
    assert set(rows) == {"00000001", "00000002", "00000003"}


def test_cohort_funnel_and_counts(spark):
    clean = curation.sentinels_to_null(curation.build_interaction_table(*tables(spark)))
    cohort = {(r.interaction_id, r.relationship_detail): r for r in curation.cohort_interactions(clean).collect()}
    assert set(cohort) == {("00000001", "friends"), ("00000003", "strangers")}
    assert cohort[("00000001", "friends")].n_traits_known == 10
    funnel = curation.cohort_funnel(clean).first()
    assert (funnel.total, funnel.cohort, funnel.complete) == (4, 2, 1)
    assert funnel.complete_of_cohort == 0.5
    counts = sorted((r.rank, r.relationship_detail, r.n) for r in curation.relationship_counts(clean).collect())
    assert counts == [(1, "friends", 1), (2, "strangers", 1)]
    keys = sorted(r.session_key for r in curation.cohort_session_keys(clean).collect())
    assert keys == ["V03_S0001"]
    assert len(curation.cohort_session_keys(clean, "all").collect()) == 2


def test_empty_cohort_gives_null_ratios(spark):
    cat, rel, prompts, people = tables(spark)
    clean = curation.sentinels_to_null(curation.build_interaction_table(cat.limit(0), rel, prompts, people))
    f = curation.cohort_funnel(clean).first()
    assert f.total == 0 and f.cohort_of_total is None and f.complete_of_total is None


def test_report_and_key_array(spark, scratch):
    clean = curation.sentinels_to_null(curation.build_interaction_table(*tables(spark)))
    report = json.loads(curation.cohort_report(clean).first().report)
    assert report["naturalisticSamples_RelTotal"] == "50.00%"
    assert report["relationship_detail_counts"] == {"friends": 1, "strangers": 1}
    out = os.path.join(scratch, "keys")
    curation.write_key_array(curation.cohort_session_keys(clean, "all"), "session_key", out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert json.loads(text) == ["V03_S0001", "V03_S0002"]
    empty = os.path.join(scratch, "empty")
    curation.write_key_array(curation.cohort_session_keys(clean).limit(0), "session_key", empty)
    text = "".join(open(os.path.join(empty, f)).read() for f in os.listdir(empty) if f.startswith("part-"))
    assert json.loads(text) == []


def test_cohort_subset_writes_report_and_keys(spark, sf01, scratch):
    from dyadspark.plans import jobs
    rows = jobs.cohort_subset(spark, sf01, scratch)
    clean = jobs.clean_interaction_table(spark, sf01)
    expected = [tuple(r) for r in clean.collect() if (r.label, r.interaction_type) == ("naturalistic", "ipc_conversation")
                and r.relationship is not None and all(v is not None for c, v in r.asDict().items() if c.endswith("_raw"))]
    assert rows.columns == clean.columns and expected
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, expected))
    assert jobs.cohort_subset(spark, sf01).count() == len(expected)
    funnel = jobs.cohort_funnel(spark, sf01).first()
    report_dir = os.path.join(scratch, "report")
    text = "".join(open(os.path.join(report_dir, f)).read() for f in os.listdir(report_dir) if f.startswith("part-"))
    report = json.loads(text)
    assert report["naturalisticSamples_RelTotal"] == f"{100 * funnel.cohort_of_total:.2f}%"
    keys_dir = os.path.join(scratch, "session_keys")
    keys = json.loads("".join(open(os.path.join(keys_dir, f)).read()
                              for f in sorted(os.listdir(keys_dir)) if f.startswith("part-")))
    assert keys == sorted(keys) and all(k.startswith("V") for k in keys)
