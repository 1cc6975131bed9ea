"""Branch text keys.

Branch names arrive as free text with case, spacing and Unicode-composition
variants. The canonical key is the name in Unicode NFC form, with runs of white
space collapsed to one space, trimmed and lower-cased. Spark has no NFC
function, so the key is computed by a vectorised pandas UDF; callers apply it to
distinct branch values, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_branch(value: str | None) -> str | None:
    """Canonical key of one branch spelling (None stays None)."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    return " ".join(text.split()).lower()


@F.pandas_udf(T.StringType())
def branch_key_udf(values: pd.Series) -> pd.Series:
    """Vectorised ``normalize_branch`` over an Arrow batch."""
    return values.map(lambda v: None if v is None or v is pd.NA else normalize_branch(v))
