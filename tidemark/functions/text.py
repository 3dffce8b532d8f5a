"""Text helpers shared by the jobs: snake-case names, usable values, identity normalization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An underscore goes before an upper-case letter preceded by a lower-case letter or digit,
# and before an upper-case letter that starts a capitalised word after other capitals.
SNAKE_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"

# Whole values, compared case-insensitively after trimming spaces, that mean "no value".
PLACEHOLDER_PATTERN = r"(?i)^(null|na|unknown|currently\s+unavailable|not\s+applicable)$"


def snake_case(name: str) -> str:
    """'ZIPCode2Value' -> 'zip_code2_value', 'PolicyId' -> 'policy_id', 'AB_PRENOM' -> 'ab_prenom'."""
    return re.sub(SNAKE_BOUNDARY, "_", name).lower()


def snake_case_col(name: Column) -> Column:
    """The same rule as :func:`snake_case` for names held as data."""
    return F.lower(F.regexp_replace(name, SNAKE_BOUNDARY, "_"))


def snake_case_columns(df):
    """Rename every column of ``df`` to snake case."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (other whitespace is kept)."""
    return F.btrim(c, F.lit(" "))


def usable_value(c: Column) -> Column:
    """True when a value is present and is not blank or a known placeholder ('N/A' counts as usable)."""
    t = trim_spaces(c.cast("string"))
    return c.isNotNull() & (t != F.lit("")) & ~t.rlike(PLACEHOLDER_PATTERN)


def norm(c: Column) -> Column:
    """Identity normalization: trim spaces, lower-case, collapse each whitespace run to one space."""
    return F.regexp_replace(F.lower(trim_spaces(c)), r"\s+", " ")
