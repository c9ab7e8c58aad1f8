"""Recording ids, keys and storage paths as Spark column expressions.

A recording id reads ``V<vendor>_S<session>_I<prompt>_P<participant>``. Its parts are digit strings
whose leading zeros matter, so they stay strings and stored ids are never rebuilt from parts.
Three grammars are in use:

* ``digits``: ``V(d+)_S(d+)_I(d+)_P(d+)`` from the start of the id; text after it is allowed.
* ``word``: the same, but the participant is one or more letters, digits or ``_``.
* ``search``: the first occurrence anywhere; the participant keeps its ``P``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the three id grammars, and of whole session and interaction keys.
DIGITS_ID = r"^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)"
WORD_ID = r"^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\p{L}\p{N}_]+)"
SEARCH_ID = r"V([0-9]+)_S([0-9]+)_I([0-9]+)_(P[0-9]+)"
WHOLE_ID = r"^V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+\z"
SESSION_KEY = r"^V([0-9]+)_S([0-9]+)\z"
INTERACTION_KEY = r"^V([0-9]+)_S([0-9]+)_I([0-9]+)\z"

GRAMMARS = {"digits": DIGITS_ID, "word": WORD_ID, "search": SEARCH_ID}
PARTS = ("vendor", "session", "interaction", "participant")

# Cell texts that pandas' CSV reader treats as missing, and that the curation jobs turn into nulls.
NULL_SPELLINGS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Sentinels the cohort step reads as "not disclosed".
COHORT_SENTINELS = ["Undisclosed", ""]

# Vendors that random sampling prefers by default.
PREFERRED_VENDORS = ["V00", "V01"]

DEFAULT_LABEL = "improvised"
DEFAULT_SPLIT = "dev"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_matches(file_id: str | Column, grammar: str = "digits") -> Column:
    """True where the id follows ``grammar``; null ids give false."""
    c = _col(file_id)
    return F.coalesce(c.rlike(GRAMMARS[grammar]), F.lit(False))


def id_part(file_id: str | Column, part: str, grammar: str = "digits") -> Column:
    """One captured part of an id (``vendor``, ``session``, ``interaction``, ``participant``), or null."""
    c = _col(file_id)
    pattern = GRAMMARS[grammar]
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, PARTS.index(part) + 1))


def id_parts(file_id: str | Column, grammar: str = "digits", prefix: str = "") -> list[Column]:
    """The four parts of an id as named columns; all null when the grammar does not match."""
    return [id_part(file_id, p, grammar).alias(prefix + p) for p in PARTS]


def session_key_of(file_id: str | Column) -> Column:
    """``V<vendor>_S<session>`` of an id that follows the digits grammar, else null."""
    c = _col(file_id)
    return F.when(c.rlike(DIGITS_ID), F.regexp_extract(c, r"^(V[0-9]+_S[0-9]+)_", 1))


def interaction_key_of(file_id: str | Column) -> Column:
    """``V<vendor>_S<session>_I<prompt>`` of an id that follows the digits grammar, else null."""
    c = _col(file_id)
    return F.when(c.rlike(DIGITS_ID), F.regexp_extract(c, r"^(V[0-9]+_S[0-9]+_I[0-9]+)_", 1))


def session_key(vendor: str | Column, session: str | Column) -> Column:
    """Key from parts; a null part gives null."""
    return F.concat(F.lit("V"), _col(vendor), F.lit("_S"), _col(session))


def interaction_key(vendor, session, interaction) -> Column:
    return F.concat(session_key(vendor, session), F.lit("_I"), _col(interaction))


def file_key(vendor, session, interaction, participant) -> Column:
    return F.concat(interaction_key(vendor, session, interaction), F.lit("_P"), _col(participant))


def key_kind(key: str | Column) -> Column:
    """``interaction`` or ``session`` for a whole well-formed key, else null."""
    c = _col(key)
    return (F.when(c.rlike(INTERACTION_KEY), F.lit("interaction"))
            .when(c.rlike(SESSION_KEY), F.lit("session")))


def zero_pad(n: str | Column, width: int) -> Column:
    """Decimal text of an integer, zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"%0{width}d", _col(n))


def pad_text(s: str | Column, width: int) -> Column:
    """Left-pad text with zeros to at least ``width`` characters; longer text is unchanged."""
    c = _col(s)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def archive_folder(label, split, batch_idx, archive_idx) -> Column:
    """``label/split/BBBB/AAAA`` of one shard; null if any part is null."""
    parts = [_col(label), _col(split), _col(batch_idx), _col(archive_idx)]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull() & parts[3].isNotNull()
    return F.when(known, F.concat_ws("/", parts[0], parts[1], zero_pad(parts[2], 4), zero_pad(parts[3], 4)))


def strip_vendor_v(vendor_id: str | Column) -> Column:
    """Vendor id without one leading ``V`` (``V03`` and ``03`` both give ``03``)."""
    return F.regexp_replace(_col(vendor_id), r"^V", "")


def null_spellings_to_null(c: str | Column, spellings=None) -> Column:
    """Null where the whole cell text is one of ``spellings`` (case and spaces as written)."""
    col = _col(c)
    values = NULL_SPELLINGS if spellings is None else spellings
    return F.when(~col.isin(values), col)
