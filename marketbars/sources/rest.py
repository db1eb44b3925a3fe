"""Fetch aggregate bars from a REST endpoint on the executors.

Requests are a DataFrame (one row per ticker and window, e.g. from
``plans.ingest.request_plan``); ``fetch_responses`` repartitions it so each
task sends its own share of requests, and returns rows shaped like the landed
``api_responses`` table, so the same classification and normalisation apply.

A 429 answer is retried up to ``max_retries`` times with a pause between
attempts; zero retries reproduces a single-attempt fetch.  Every other
failure drops only its own request.  The API key never appears in a column
and is removed from error text.

``HttpTransport`` calls ``{base_url}/v2/aggs/ticker/{t}/range/1/{span}/{from}/{to}``
with the key read from an environment variable on the executor.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("response_id BIGINT, ticker STRING, timespan STRING, multiplier INT, "
                "range_from DATE, range_to DATE, requested_at TIMESTAMP_NTZ, "
                "http_status INT, body STRING, error STRING, attempts INT")
REQUEST_COLUMNS = ("ticker", "timespan", "multiplier", "range_from", "range_to")


def request_path(ticker: str, timespan: str, multiplier: int, start, end) -> str:
    return (f"/v2/aggs/ticker/{ticker}/range/{multiplier}/{timespan}/"
            f"{pd.Timestamp(start):%Y-%m-%d}/{pd.Timestamp(end):%Y-%m-%d}")


def redact(text: str | None, secret: str | None) -> str | None:
    if text is None or not secret:
        return text
    return text.replace(secret, "***")


class HttpTransport:
    """Live calls with a timeout; the key comes from ``key_env`` on the executor."""

    def __init__(self, base_url: str, key_env: str = "MARKET_API_KEY", timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.key_env = key_env
        self.timeout = timeout

    def call(self, request: dict, attempt: int):
        key = os.environ.get(self.key_env, "")
        path = request_path(request["ticker"], request["timespan"], request["multiplier"],
                            request["range_from"], request["range_to"])
        url = f"{self.base_url}{path}?adjusted=true&sort=asc&apiKey={key}"
        requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return None, requested_at, resp.status, body, None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return None, requested_at, exc.code, body, redact(str(exc), key)
        except Exception as exc:  # connection failures drop only this request
            return None, requested_at, None, None, redact(repr(exc), key)


def _fetch_partition(transport, max_retries: int, pause_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                attempt = 0
                while True:
                    rid, at, status, body, err = transport.call(request, attempt)
                    if status == 429 and attempt < max_retries:
                        attempt += 1
                        if pause_seconds:
                            time.sleep(pause_seconds)
                        continue
                    break
                out.append({"response_id": rid, "ticker": request["ticker"],
                            "timespan": request["timespan"],
                            "multiplier": request["multiplier"],
                            "range_from": request["range_from"],
                            "range_to": request["range_to"], "requested_at": at,
                            "http_status": status, "body": body, "error": err,
                            "attempts": attempt + 1})
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
            yield frame.astype({"http_status": "Int32", "multiplier": "Int32",
                                "attempts": "Int32", "response_id": "Int64"})
    return run


def fetch_responses(requests: DataFrame, transport, max_retries: int = 0,
                    pause_seconds: float = 60.0, partitions: int = 8) -> DataFrame:
    """Send every request of ``requests`` from the executors.

    ``partitions`` bounds how many requests are in flight at once (one per
    task), which is how the endpoint's rate limit is respected.  A request
    without a multiplier, as the request plan lists them, asks for single periods.
    """
    if "multiplier" not in requests.columns:
        requests = requests.withColumn("multiplier", F.lit(1))
    spread = requests.select(*REQUEST_COLUMNS).repartition(partitions, "ticker")
    fetched = spread.mapInPandas(_fetch_partition(transport, max_retries, pause_seconds),
                                 FETCH_SCHEMA)
    key = F.xxhash64(*[F.col(c) for c in REQUEST_COLUMNS], F.col("requested_at"))
    return fetched.withColumn("response_id", F.coalesce("response_id", key))
