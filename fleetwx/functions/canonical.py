"""Content digest of a JSON payload that ignores key order and white space.

The canonical text sorts object keys at every level, separates items with
', ' and keys from values with ': ', escapes non-ASCII as \\uXXXX, writes
integers as digits and other numbers as the shortest round-trip decimal that
keeps a fraction (12.0).  So 5 and 5.0 are different payloads.  The digest is
the SHA-256 of the canonical text's UTF-8 bytes in lower-case hex.

Spark has no built-in JSON writer with these rules (its variant type folds 12.0
into 12), so the digest runs in an Arrow-batched pandas UDF: a small per-value
helper over whole column batches, with no shuffle and no driver round trip.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str) -> float:
    raise ValueError(f"{name} is not JSON")


def codec() -> tuple[Callable[[str], object], Callable[[object], str]]:
    """Reads JSON and writes it canonically; making these takes a good part of the time of a small payload."""
    # What was just decoded has no cycles to check for.
    return json.JSONDecoder(parse_constant=_reject_constant).decode, json.JSONEncoder(sort_keys=True, check_circular=False).encode


def canonical_text(body: str | None, using: tuple | None = None) -> str | None:
    """Canonical JSON text of ``body``; None when it is not valid JSON.  ``using``: a ``codec()`` for many bodies."""
    if body is None:
        return None
    decode, encode = using or codec()
    try:
        value = decode(body)
    except (ValueError, RecursionError):
        return None
    return encode(value)


def digest(body: str | None, using: tuple | None = None) -> str | None:
    """SHA-256 hex digest of the canonical text; None when ``body`` is not valid JSON."""
    text = canonical_text(body, using)
    if text is None:
        return None
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@F.pandas_udf(T.StringType())
def _digest_batch(bodies: pd.Series) -> pd.Series:
    using = codec()
    return bodies.map(lambda body: digest(body, using), na_action="ignore")


def payload_hash(body: Column) -> Column:
    """Column of canonical-content digests of JSON text (null when not valid JSON)."""
    return _digest_batch(body)
