"""Executor-side HTTP client: GET each URL and return failures as values instead of raising."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from email.message import Message
from http.client import HTTPException
from io import BytesIO
from itertools import repeat
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {"status": pa.int32(), "body": pa.string(), "error": pa.string()}
)
# Tasks yield responses in batches of this size to limit the number of bodies held in memory.
_RESPONSES_PER_BATCH = 128


def get(url: str, opener: Callable, timeout: float) -> dict:
    """GET ``url`` and return ``status`` and ``body`` for any HTTP status, or ``error`` on a transport failure."""
    try:
        try:
            response = opener(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return {
                "status": response.status,
                "body": response.read().decode("utf-8-sig", "replace"),
            }
    except (OSError, HTTPException, ValueError) as exc:
        cause = exc.reason if isinstance(exc, URLError) else exc
        if isinstance(cause, TimeoutError):
            return {"error": f"timeout: no answer within {timeout:g} s"}
        return {"error": f"connection: {cause}"}


def playing(recording: dict | None) -> Callable:
    """Return an opener that replays a recorded ``status`` and ``body``, or times out immediately if given None."""

    def open_recorded(url: str, timeout: float) -> addinfourl:
        if recording is None:
            raise TimeoutError
        body = BytesIO((recording["body"] or "").encode("utf-8-sig"))
        return addinfourl(body, Message(), url, recording["status"])

    return open_recorded


def get_all(
    batches: Iterator[pa.RecordBatch], opener: Callable, timeout: float, threads: int
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url``, replacing it and any ``recording`` column with ``status``, ``body`` and ``error``."""
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                openers = repeat(opener)
                if "recording" in chunk.column_names:
                    openers, chunk = map(
                        playing, chunk["recording"].to_pylist()
                    ), chunk.drop_columns("recording")
                responses = list(
                    pool.map(get, chunk["url"].to_pylist(), openers, repeat(timeout))
                )
                for field in _RESPONSE_ARROW_SCHEMA:
                    values = [response.get(field.name) for response in responses]
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk.drop_columns("url")
