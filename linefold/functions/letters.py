"""Reducing letters and digits to their plain forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linefold.functions.lines import col_

#: Text that is its own plain form.
ASCII = r"^[\x00-\x7F]*\z"


def _plain(text: str) -> str:
    return "".join(x for x in unicodedata.normalize("NFKD", text) if unicodedata.category(x) != "Mn")


@F.pandas_udf(StringType())
def _plain_forms(texts: pd.Series) -> pd.Series:
    return texts.map(_plain, na_action="ignore")


def plain_form(text: Column | str) -> Column:
    """The compatibility decomposition (NFKD) without combining marks.

    Full-width letters become ASCII ones, and accents go.  Spark has no built-in
    for this, so texts outside ASCII pass through Python; the others don't.
    """
    text = col_(text)
    return F.coalesce(_plain_forms(F.when(~text.rlike(ASCII), text)), text)
