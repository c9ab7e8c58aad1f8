"""JSON text checks as column expressions.

Documents are kept as raw text; validity is checked with Spark's JSON parser, so no Python runs per
row. JSONL bodies are split on newlines and lines that are blank after trimming are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Text without leading and trailing white space (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def is_json(c) -> Column:
    """True if the text is one JSON value and nothing else; null text gives false.

    Spark's parser stops after the first value, so the text is read as the first of two elements. The second
    is a digest of the text, which the text itself cannot contain.
    Repeated keys are valid where ``spark.sql.variant.allowDuplicateKeys`` is on.
    """
    mark = F.md5(_c(c).cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), _c(c), F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(pair, "$[1]", "string") == mark, F.lit(False))


def json_value(c) -> Column:
    """The parsed value of a text that is one JSON value and nothing else, or null."""
    return F.when(is_json(c), F.try_parse_json(_c(c)))


def jsonl_lines(c) -> Column:
    """The non-blank lines of a JSONL body, trimmed, in order."""
    return F.filter(F.transform(F.split(_c(c), "\n"), strip_ws), lambda line: line != F.lit(""))


def is_jsonl(c) -> Column:
    """True if every non-blank line of the body is one JSON value (an empty body is valid)."""
    return F.coalesce(
        F.forall(jsonl_lines(c), is_json), F.lit(False))


def json_array_of_lines(c) -> Column:
    """A JSON array text built from the non-blank lines of a JSONL body, in order."""
    return F.concat(F.lit("["), F.array_join(jsonl_lines(c), ","), F.lit("]"))


def json_string(c) -> Column:
    """A text value as a JSON string literal (quoted and escaped)."""
    quoted = F.to_json(F.array(_c(c)))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)
