"""Fetching current weather for every configured location over HTTP, in parallel.

The location list is cleaned and spread over tasks; each task calls the
transport for its queries and returns the raw response text with its query and
fetch time.  The transport is injected, so tests replay bodies without a
network.  A failed request becomes an API-style error envelope instead of
failing the whole run, so every good response is still landed; the envelope
never carries the request URL, which holds the access key.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fleetwx.sources.landing import clean_locations

# Ship this module's code with the fetch tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = "location_query string, body string, fetched_at timestamp"
DEFAULT_TIMEOUT_SECONDS = 30


class HttpTransport:
    """GET ``<endpoint>?access_key=<key>&query=<location>`` and return the body text."""

    def __init__(self, endpoint: str, access_key: str, timeout: float = DEFAULT_TIMEOUT_SECONDS):
        if not access_key.strip():
            raise ValueError("the weather API needs an access key")
        self.endpoint = endpoint
        self.access_key = access_key
        self.timeout = timeout

    def __call__(self, query: str) -> str:
        url = f"{self.endpoint}?{urllib.parse.urlencode({'access_key': self.access_key, 'query': query})}"
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


def failure_envelope(error: Exception) -> str:
    """An error envelope for a request that failed before returning a body."""
    code = error.code if isinstance(error, urllib.error.HTTPError) else 0
    return json.dumps(
        {"success": False, "error": {"code": code, "type": "request_failed", "info": type(error).__name__}}
    )


def fetch_weather(locations: DataFrame, transport: Callable[[str], str], tasks: int | None = None) -> DataFrame:
    """One fetched response per distinct cleaned location query: (location_query, body, fetched_at).

    Evaluating the result repeats the requests, so land it once.
    """
    queries = clean_locations(locations).select("location_query")
    if tasks:
        queries = queries.repartition(tasks)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, times = [], []
            for query in batch["location_query"]:
                try:
                    body = transport(query)
                except Exception as error:  # any failed request is landed as an envelope
                    body = failure_envelope(error)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {"location_query": batch["location_query"], "body": bodies, "fetched_at": pd.to_datetime(times, utc=True)}
            )

    return queries.mapInPandas(fetch, FETCHED_SCHEMA)
