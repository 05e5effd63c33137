"""Names of persons and cards in a form in which equal names compare equal.

Spark has no Unicode normalisation, so these are small Arrow-batched pandas
UDFs. Call them on distinct names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsmith.config import ship_by_value


def _normalize(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).casefold().strip(),
        na_action="ignore",
    )


def _without_marks(s: pd.Series) -> pd.Series:
    plain = lambda v: "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.category(c).startswith("M"))
    return s.map(lambda v: plain(v).replace("\u2018", "'").replace("\u2019", "'").casefold(), na_action="ignore")


def folded_name(c: Column) -> Column:
    """The name without accents, case and white space, and with plain
    apostrophes: equal for all spellings of one name (NULL stays NULL)."""
    ship_by_value(__name__)
    return F.regexp_replace(F.pandas_udf(_without_marks, T.StringType())(c), r"(?U)\s+", "")


def normalized_name(c: Column) -> Column:
    """NFC-normalised, case-folded, stripped text (NULL stays NULL)."""
    ship_by_value(__name__)
    udf = F.pandas_udf(_normalize, T.StringType())
    return udf(c)
