"""Text helpers: Python-compatible stripping and Unicode case folding.

Stripping runs in the JVM with ``btrim``; case folding needs Python's
``str.casefold`` (full Unicode folding: ``ß`` -> ``ss``, ``ﬁ`` -> ``fi``,
final sigma -> ``σ``), which Spark has no built-in for, so it is an
Arrow-batched pandas UDF.  Folding is per character, so folding a joined
string equals joining the folded parts; callers fold once per row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip() removes by default (str.isspace()):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator between the parts of a content key.
KEY_SEPARATOR = "\x1f"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL or the empty string, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


@F.pandas_udf(T.StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Unicode full case folding of each string; NULL stays NULL."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


@F.pandas_udf(T.ArrayType(T.StringType()))
def casefold_each(s: pd.Series) -> pd.Series:
    """Case-fold every element of an array of strings."""
    def fold(values):
        if values is None:
            return None
        return [v.casefold() if isinstance(v, str) else None for v in values]

    return s.map(fold)


@F.pandas_udf(T.BooleanType())
def equal_when_folded(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two strings are equal under full case folding; NULL if either is."""
    return pd.Series(
        [a.casefold() == b.casefold() if isinstance(a, str) and isinstance(b, str) else None
         for a, b in zip(left, right)],
        dtype="object",
    )
