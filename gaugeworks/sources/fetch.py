"""Fetch planned export URLs on executors and land the responses.

``export_scan`` spreads the requests over ``partitions`` tasks (which also
caps how many requests hit the export service at once) and fetches them in
Arrow batches with ``mapInPandas``.  Each request gives exactly one row:
status and body on a response, or a null status and the error text when the
transport fails, so a broken station never fails the job.

Fetching is a side effect: every Spark action would fetch again.  Land the
result (``land_responses``) before branching into readings and failures.
Credentials and headers are captured in the task closure, never written to
a column.
"""

from __future__ import annotations

import base64
import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str], tuple]

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def http_transport(
    user: str | None = None,
    password: str | None = None,
    headers: dict[str, str] | None = None,
    timeout: float = 30.0,
    encoding: str = "utf-8",
) -> Transport:
    """A transport doing HTTP GET with optional basic auth and headers.

    Returns ``(status, body, error)``; HTTP error statuses are responses,
    not errors.
    """
    sent = dict(headers or {})
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode("ascii")
        sent["Authorization"] = f"Basic {token}"

    def get(url: str) -> tuple:
        request = urllib.request.Request(url, headers=sent)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode(encoding, errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(encoding, errors="replace"), None
        except Exception as exc:  # any transport failure becomes an error row
            return None, None, f"{type(exc).__name__}: {exc}"

    return get


def export_scan(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Fetch each request's ``url``; keep the request columns, add the response.

    ``partitions`` bounds the parallelism (and the load on the source);
    by default the requests keep their current partitioning.
    """
    if partitions:
        requests = requests.repartition(partitions)
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, times = [], [], [], []
            for url in batch["url"]:
                try:
                    status, body, error = transport(url)
                except Exception as exc:  # a transport that raises fails only its request
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                times.append(dt.datetime.now(dt.timezone.utc))
            out = batch.copy()
            out["status"] = pd.Series(statuses, dtype="Int32")
            out["body"] = pd.Series(bodies, dtype="object")
            out["error"] = pd.Series(errors, dtype="object")
            out["fetched_at"] = pd.Series(times)
            yield out

    return requests.mapInPandas(run, schema)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and return them read back from storage."""
    responses.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.schema(responses.schema).parquet(path)
