"""Text normalisation for catalogue names.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised
pandas UDF (Arrow batches, no per-row JVM round trip); the rest stays in
built-in expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    import unicodedata

    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


@pandas_udf(T.StringType())
def _normalised(names: pd.Series) -> pd.Series:
    import unicodedata

    def norm(s):
        if not isinstance(s, str):
            return None
        return " ".join(unicodedata.normalize("NFC", s).split()).lower()

    return names.map(norm)


@pandas_udf(T.StringType())
def _tidy(names: pd.Series) -> pd.Series:
    import unicodedata

    return names.map(lambda s: " ".join(unicodedata.normalize("NFC", s).split()) if isinstance(s, str) else None)


def tidy_name(name: Column) -> Column:
    """NFC, trimmed, inner runs of white space made one space; case stays."""
    return _tidy(name)


def nfc(name: Column) -> Column:
    """The text in Unicode normalisation form C."""
    return _nfc(name)


def normalised_name(name: Column) -> Column:
    """NFC, trimmed, inner runs of white space made one space, lower-cased."""
    return _normalised(name)


def normalised_code(code: Column) -> Column:
    """A country code trimmed and upper-cased."""
    return F.upper(F.trim(code))


def is_padded(name: Column) -> Column:
    """Leading or trailing white space."""
    return name.rlike(r"^\s|\s$")
