"""Id normalisation for data-quality reports.

Spark has no Unicode normalisation function, so this one step runs as an
Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_id_value(s: str | None) -> str | None:
    """NFC form, White_Space stripped at both ends, then lower-cased by the
    Unicode default rules."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower()


@F.pandas_udf(T.StringType())
def normalize_id(ids: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_id_value` over a batch of ids."""
    return ids.map(normalize_id_value)
