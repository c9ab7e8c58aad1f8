"""How people talk to each other: speaking time, turns and transcripts of whole conversations.

All figures come from the store's voice-activity and transcript documents, one JSON object a line. A
conversation is one label, split and interaction key. Only its own lines meet in one task, sorted and read as
a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadspark.functions import ids, jsontext

DOCUMENT = r"^([^/]+)/([^/]+)/metadata/{kind}/((V[0-9]+_S[0-9]+_I[0-9]+)_P[0-9]+)\.jsonl\z"
NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
CONVERSATION = ["label", "split", "interaction_key"]
TRAITS = ["extraversion", "agreeableness", "conscientiousness", "neuroticism", "openness"]


def _documents(metadata_docs: DataFrame, kind: str) -> DataFrame:
    """Documents of one kind whose name is exactly a recording id."""
    name = DOCUMENT.format(kind=kind)
    part = [F.regexp_extract("object_key", name, i) for i in (1, 2, 4, 3)]
    return metadata_docs.where(F.col("object_key").rlike(name)).select(
        *(p.alias(c) for p, c in zip(part, [*CONVERSATION, "file_id"], strict=True)), "body")


def _field(name: str, kind: str, pattern: str) -> Column:
    """A field of the object ``_value`` if it has the JSON type ``pattern``, else null."""
    found = F.schema_of_variant(F.try_variant_get("_value", f"$.{name}", "variant"))
    return F.when(found.rlike(pattern), F.try_variant_get("_value", f"$.{name}", kind))


def _lines(documents: DataFrame) -> DataFrame:
    """``start``, ``end``, ``is_speech`` and ``text`` of every line that is a JSON object with two times."""
    lines = documents.select(*CONVERSATION, "file_id", F.posexplode(jsontext.jsonl_lines("body")).alias("line_no", "_line"))
    lines = lines.withColumn("_value", jsontext.json_value("_line")).where(F.schema_of_variant("_value").startswith("OBJECT"))
    return lines.select(*CONVERSATION, "file_id", "line_no", _field("start", "double", NUMBER).alias("start"), _field("end", "double", NUMBER).alias("end"),
                        _field("is_speech", "boolean", "^BOOLEAN$").alias("is_speech"), _field("text", "string", "^STRING$").alias("text")
                        ).where("start is not null and end is not null")


def speech_stretches(metadata_docs: DataFrame) -> DataFrame:
    """When each person speaks, in whole milliseconds; speech that overlaps or touches is one stretch."""
    ms = [F.round(F.col(c) * 1000).cast("long").alias(c) for c in ("start", "end")]
    speech = _lines(_documents(metadata_docs, "vad")).where("is_speech").select(*CONVERSATION, "file_id", *ms).where("start < end")
    person = Window.partitionBy(*CONVERSATION, "file_id").orderBy("start", "end")
    before = F.max("end").over(person.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > before).cast("int"), F.lit(1))
    return (speech.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(person.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*CONVERSATION, "file_id", "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stretch"))


def turn_taking(metadata_docs: DataFrame) -> DataFrame:
    """Speaking time, overlap, speaker changes and response gaps of every conversation of two people.

    A conversation needs exactly two voice-activity documents; side 0 has the smaller recording id. Silent
    sides count 0. A gap is negative where the next speaker begins early, and ``mean_gap_ms`` is null where
    nobody takes over.
    """
    pairs = (_documents(metadata_docs, "vad").groupBy(*CONVERSATION)
             .agg(F.count("*").alias("_n"), F.min("file_id").alias("file_id_0"), F.max("file_id").alias("file_id_1")).where("_n = 2").drop("_n"))
    sides = speech_stretches(metadata_docs).join(pairs, CONVERSATION).withColumn("side", (F.col("file_id") == F.col("file_id_1")).cast("int"))
    order = Window.partitionBy(*CONVERSATION).orderBy("start", "end", "side")
    spoken = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("start")
    changes = F.lag("side").over(order) != F.col("side")
    measured = sides.select(
        *CONVERSATION, "side", length.alias("ms"),
        # Each side's stretches are apart, so what was spoken before can only be the other side's.
        F.greatest(F.lit(0), F.least("end", F.coalesce(spoken, "start")) - F.col("start")).alias("overlap"),
        F.when(changes, F.col("start") - F.lag("end").over(order)).alias("gap"))
    totals = measured.groupBy(*CONVERSATION).agg(
        *(F.sum(F.when(F.col("side") == s, F.col("ms"))).alias(f"speech_{s}_ms") for s in (0, 1)),
        F.sum("overlap").alias("overlap_ms"), F.count("gap").alias("n_changes"), F.avg("gap").alias("mean_gap_ms"))
    counted = ["speech_0_ms", "speech_1_ms", "overlap_ms", "n_changes"]
    return pairs.join(totals, CONVERSATION, "left").select(
        *CONVERSATION, "file_id_0", "file_id_1", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted), "mean_gap_ms")


def dialogue_transcripts(metadata_docs: DataFrame) -> DataFrame:
    """All speakers' transcript lines of a conversation as one dialogue, one row for each turn.

    Lines follow each other by start, end, recording id and place in the document. Neighbouring lines of one
    speaker are a turn, whose texts are joined by one space.
    """
    lines = _lines(_documents(metadata_docs, "transcript")).where("text is not null").drop("is_speech")
    order = Window.partitionBy(*CONVERSATION).orderBy("start", "end", "file_id", "line_no")
    begins = F.coalesce((F.lag("file_id").over(order) != F.col("file_id")).cast("int"), F.lit(0))
    turns = (lines.withColumn("_begins", begins)
             .withColumn("turn_no", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
             .groupBy(*CONVERSATION, "turn_no", "file_id")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").cast("int").alias("n_lines"),
                  F.array_sort(F.collect_list(F.struct("start", "end", "line_no", "text"))).alias("_lines")))
    return turns.select(*CONVERSATION, "turn_no", "file_id", "start", "end", "n_lines", F.array_join("_lines.text", " ").alias("text"))


def personality_and_talk(metadata_docs: DataFrame, participants: DataFrame) -> DataFrame:
    """How each personality score goes with people's share of the speaking time, one row for each trait.

    A person's share is the mean over all their conversations in which anyone speaks, and their score the
    mean of their rows that have one.
    """
    talk = turn_taking(metadata_docs).withColumn("_all", F.col("speech_0_ms") + F.col("speech_1_ms")).where("_all > 0")
    side = [F.struct(F.col(f"file_id_{s}").alias("id"), (F.col(f"speech_{s}_ms") / F.col("_all")).alias("share")) for s in (0, 1)]
    shares = talk.select(F.explode(F.array(*side)).alias("_")).select(
        ids.id_part("_.id", "vendor").alias("vendor"), ids.id_part("_.id", "participant").alias("participant"), "_.share"
    ).groupBy("vendor", "participant").agg(F.avg("share").alias("share"))
    given = [F.struct(F.lit(t).alias("trait"), jsontext.strip_ws(f"{t}_raw").alias("score")) for t in TRAITS]
    scores = participants.select(ids.strip_vendor_v("vendor_id").alias("vendor"), F.col("participant_id").alias("participant"),
                                 F.explode(F.array(*given)).alias("_")).select("vendor", "participant", "_.trait", "_.score")
    scores = (scores.where(F.col("score").rlike(r"^[0-9]+(\.[0-9]+)?\z")).groupBy("vendor", "participant", "trait")
              .agg(F.avg(F.col("score").cast("double")).alias("score")))
    correlation = F.try_divide(F.covar_pop("score", "share"), F.stddev_pop("score") * F.stddev_pop("share"))
    known = scores.join(shares, ["vendor", "participant"]).groupBy("trait").agg(
        F.count("*").alias("n_people"), F.avg("score").alias("mean_score"), F.avg("share").alias("mean_talk_share"),
        F.when((F.min("score") < F.max("score")) & (F.min("share") < F.max("share")), correlation).alias("correlation"))
    traits = participants.sparkSession.createDataFrame([(t,) for t in TRAITS], "trait string")
    return traits.join(known, "trait", "left").select(
        "trait", F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people"), "mean_score", "mean_talk_share", "correlation")


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower))


def prompt_mismatch(metadata_docs: DataFrame, filelist: DataFrame, prompts: DataFrame) -> DataFrame:
    """Whether what was said fits another prompt of the session better than the conversation's own.

    A word weighs more the fewer prompts have it. The score of a conversation and a prompt is the cosine of
    their weighted words. Ties go to the own prompt. ``own_score`` and ``suspect`` are null where the own
    prompt is unknown or has no words.
    """
    asked = prompts.select(F.col("prompt_hash").alias("prompt"), F.explode(_distinct_words(F.col("prompt_text"))).alias("word")).distinct()
    total = asked.agg(F.count_distinct("prompt").alias("_total"))
    weights = asked.groupBy("word").count().join(F.broadcast(total)).select("word", F.pow(F.log(F.col("_total") / F.col("count")), 2).alias("weight"))
    asked = asked.join(weights, "word")
    said = _lines(_documents(metadata_docs, "transcript")).where("text is not null").select(
        "interaction_key", F.explode(_distinct_words(F.col("text"))).alias("word")).distinct().join(weights, "word", "left")
    said_norm = said.groupBy("interaction_key").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("said_sum"))
    asked_norm = asked.groupBy("prompt").agg(F.sum("weight").alias("asked_sum"))
    sessions = filelist.where(F.col("file_id").rlike(ids.WHOLE_ID)).select(
        ids.session_key_of("file_id").alias("session"), ids.id_part("file_id", "interaction").alias("prompt")).distinct()
    pairs = said_norm.withColumn("session", F.substring_index("interaction_key", "_", 2)).join(sessions, "session").join(asked_norm, "prompt")
    shared = (said.where("weight > 0").select("interaction_key", "word").join(pairs.select("interaction_key", "prompt"), "interaction_key")
              .join(asked, ["prompt", "word"]).groupBy("interaction_key", "prompt").agg(F.sum("weight").alias("shared")))
    score = F.coalesce(F.round(F.try_divide(F.coalesce("shared", F.lit(0.0)), F.sqrt(F.col("said_sum") * F.col("asked_sum"))), 6), F.lit(0.0))
    own = F.col("prompt") == F.regexp_extract("interaction_key", "_I([0-9]+)$", 1)
    scored = pairs.join(shared, ["interaction_key", "prompt"], "left").select("interaction_key", "prompt", score.alias("score"), own.alias("own"))
    found = scored.groupBy("interaction_key").agg(
        F.max(F.when(F.col("own"), F.col("score"))).alias("own_score"),
        F.min(F.struct((-F.col("score")).alias("rank"), (~F.col("own")).alias("other"), "prompt", "score")).alias("best"))
    return found.select("interaction_key", "own_score", F.col("best.prompt").alias("best_prompt"), F.col("best.score").alias("best_score"),
                        F.when(F.col("own_score").isNotNull(), F.col("best.other")).alias("suspect"))
