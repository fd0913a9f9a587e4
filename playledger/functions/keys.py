"""Content keys: SHA-256 over parts joined by U+001F.

Some parts are case-folded (Unicode full folding), others used as written.
The parts are joined by one Arrow-batched pandas UDF per row batch (folding
needs Python's ``str.casefold``); hashing stays in the JVM with ``sha2``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.functions.text import KEY_SEPARATOR

_FOLD = "fold_"


@F.pandas_udf(T.StringType())
def _join_parts(parts: pd.DataFrame) -> pd.Series:
    """Join the struct's fields by U+001F; fields named fold_* are case-folded."""
    joined = None
    for name in parts.columns:
        s = parts[name].fillna("").astype(str)
        if name.startswith(_FOLD):
            s = s.str.casefold()
        joined = s if joined is None else joined + KEY_SEPARATOR + s
    return joined


def key_text(parts: Sequence[tuple[Column, bool]]) -> Column:
    """The joined key text of ``(column, fold)`` parts; NULL parts count as ''."""
    fields = [
        col.alias(f"{_FOLD if fold else 'raw_'}{i}") for i, (col, fold) in enumerate(parts)
    ]
    return _join_parts(F.struct(*fields))


def content_key(parts: Sequence[tuple[Column, bool]]) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 key text."""
    return F.sha2(key_text(parts), 256)
