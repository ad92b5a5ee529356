"""Text helpers: literal patterns and folded forms of labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def like_literal(needle: str, escape: str = "\\") -> str:
    """A LIKE pattern matching ``needle`` anywhere, with ``%`` and ``_`` taken literally."""
    body = needle.replace(escape, escape + escape).replace("%", escape + "%").replace("_", escape + "_")
    return f"%{body}%"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _strip_accents(s: str | None) -> str | None:
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Drop combining marks after canonical decomposition ('Bogotá' -> 'Bogota')."""
    return values.map(_strip_accents, na_action="ignore")


def fold_label(col: Column) -> Column:
    """Folded form of a label: trimmed, lower-cased, accents removed."""
    return strip_accents(F.lower(trim_space(col)))


def email_key(col: Column) -> Column:
    """An inbox key: trimmed and lower-cased, accents and inner characters kept."""
    return F.lower(trim_space(col))
