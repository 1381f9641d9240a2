"""Fetching API documents on the executors.

A request table (one row per URL) is fetched with ``mapInPandas``: each task
calls the injected ``fetch(url) -> (http_status, body)`` for its rows, with an
optional pause between calls, so the request rate is bounded per task and
the number of tasks bounds the total rate.  Credentials belong inside
``fetch``; they never enter a column.

Fetching is a side effect and Spark may recompute a partition, so callers
write the fetched documents once and parse them from what was written.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Fetch = Callable[[str], tuple[int, str]]


def fetch_documents(
    requests: DataFrame,
    fetch: Fetch,
    url_col: str = "url",
    pause_seconds: float = 0.0,
    tasks: int | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Add ``http_status``, ``body``, ``fetched_at`` and ``error`` to every request row.

    With ``fail_on_error`` a request error, or a status other than 200,
    fails the job (the rates load); otherwise it is returned as a row with
    ``error`` set (the indicator load skips such pairs).  ``tasks`` spreads
    the requests over that many tasks first.
    """
    schema = T.StructType(
        list(requests.schema.fields)
        + [
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, stamps, errors = [], [], [], []
            for url in pdf[url_col]:
                if pause_seconds:
                    time.sleep(pause_seconds)
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(url)
                    error = None if status == 200 else f"http {status}"
                except Exception as err:
                    if fail_on_error:
                        raise
                    status, body, error = None, None, f"{type(err).__name__}: {err}"
                if fail_on_error and error is not None:
                    raise RuntimeError(f"request failed: {url}: {error}")
                statuses.append(status)
                bodies.append(body)
                stamps.append(stamp)
                errors.append(error)
            yield pdf.assign(
                http_status=pd.array(statuses, dtype="Int32"),
                body=bodies,
                fetched_at=pd.to_datetime(stamps),
                error=errors,
            )

    src = requests.repartition(tasks) if tasks else requests
    return src.mapInPandas(run, schema)
