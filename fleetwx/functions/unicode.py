"""Unicode normalisation of city names (NFC), for match diagnostics.

Spark has no built-in Unicode normaliser, so this is an Arrow-batched pandas
UDF over the standard library's ``unicodedata``: a per-value helper applied
only to the few rows of a diagnostic, never in the join itself.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(value: str) -> str:
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(_nfc, na_action="ignore")


def nfc(col: Column) -> Column:
    """The text in Unicode normalisation form C (composed); null stays null."""
    return _nfc_batch(col)
