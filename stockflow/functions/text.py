"""Text normalisation for matching names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalise_name_text(text: str | None) -> str | None:
    """NFKC form, Unicode case folding, trimmed, inner white space collapsed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@pandas_udf(StringType())
def _normalise_batch(names: pd.Series) -> pd.Series:
    return names.map(normalise_name_text, na_action="ignore")


def normalised_name(c) -> Column:
    """Name as compared for duplicates: case, blanks and Unicode forms ignored.

    Spark has no built-in Unicode normalisation, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _normalise_batch(F.col(c) if isinstance(c, str) else c)
