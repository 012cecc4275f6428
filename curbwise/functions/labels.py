"""Parsing of violation label lists and label severity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted label, in single or double quotes.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
# A bracketed list of one or more quoted labels, commas with optional spaces,
# an optional trailing comma.
LIST_PATTERN = r"^\[\s*" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*\s*(?:,\s*)?\]$"
# A single quoted label on its own.
SCALAR_PATTERN = "^" + _QUOTED + "$"
QUOTED_PATTERN = r"""'[^']*'|"[^"]*\""""


def parse_labels(text: Column) -> Column:
    """List text to an array of labels; anything that is not a quoted list or
    a single quoted label gives an empty array (never null)."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    quoted = F.regexp_extract_all(trimmed, F.lit(QUOTED_PATTERN), 0)
    unquoted = F.transform(quoted, lambda q: q.substr(F.lit(2), F.length(q) - 2))
    ok = trimmed.rlike(LIST_PATTERN) | trimmed.rlike(SCALAR_PATTERN)
    return F.when(ok, unquoted).otherwise(F.array().cast("array<string>"))


def severity_map(severity: Mapping[str, int]) -> Column:
    """The label → severity table as a literal map column."""
    items = sorted(severity.items())
    return F.create_map(*[F.lit(x) for kv in items for x in kv])


def label_severity(labels: Column, severity: Mapping[str, int]) -> Column:
    """Highest severity among the labels; unknown labels and empty lists give 0."""
    table = severity_map(severity)
    weights = F.transform(labels, lambda x: F.coalesce(F.try_element_at(table, x), F.lit(0)))
    return F.coalesce(F.array_max(weights), F.lit(0)).cast("int")
