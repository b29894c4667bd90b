"""Title text forms.

The normal form used to find near-duplicate titles: Unicode NFC, then full
case folding, then removal of zero-width spaces, then every run of Unicode
white space collapsed to one space and the ends trimmed.  Spark has neither
NFC nor full case folding, so the form is computed by an Arrow-batched
pandas UDF; it runs once per distinct title, never per rating.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ZERO_WIDTH_SPACE = "\u200b"

_SPACE_RUN = re.compile("[" + re.escape(UNICODE_WHITE_SPACE) + "]+")


def normal_title(title: str | None) -> str | None:
    """The normal form of one title (None stays None)."""
    if title is None:
        return None
    text = unicodedata.normalize("NFC", title).casefold().replace(ZERO_WIDTH_SPACE, "")
    return _SPACE_RUN.sub(" ", text).strip(" ")


@F.pandas_udf(StringType())
def _normal_title_udf(titles: pd.Series) -> pd.Series:
    return titles.map(normal_title, na_action="ignore")


def title_normal_form(col) -> Column:
    """Column expression for :func:`normal_title`."""
    return _normal_title_udf(F.col(col) if isinstance(col, str) else col)
