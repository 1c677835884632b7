"""Movie lookup clients that call the live service or replay recorded responses."""

import json
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.payloads import FAILED_RESPONSE, RATE_LIMIT_KEYWORD
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.operators.ranking import with_position
from reelmart.session import create_empty_df

logger = logging.getLogger(__name__)

_RESPONSE_SCHEMA = (
    StructType().add("requested_title", "string").add("payload", "string")
)


class LookupService(Protocol):
    """Interface for looking up a DataFrame of movie titles."""

    def ask(self, titles_df: DataFrame, stop_on_rate_limit: bool) -> DataFrame:
        """Return ``(requested_title, payload)`` for each distinct ``title`` requested.

        A failed request has a null payload. With ``stop_on_rate_limit`` the service may skip
        titles that sort after a rate-limited one. The caller evaluates the result only once.
        """


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest logged ``payload`` for each ``requested_title``."""
    valid_df = responses_df.where(F.isnotnull("requested_title"))
    order_cols = ["requested_at", "response_id"]
    return deduplicate_by_key(
        valid_df, "requested_title", order_cols, columns=["payload"]
    )


@dataclass(frozen=True)
class RecordedLookup:
    """Replays logged responses through a join, so it needs no API key or rate limiting."""

    responses: DataFrame

    def ask(self, titles_df: DataFrame, stop_on_rate_limit: bool) -> DataFrame:
        requests_df = titles_df.select(F.col("title").alias("requested_title"))
        return requests_df.join(
            get_latest_responses(self.responses), "requested_title", "left"
        )


def http_get(url: str, timeout: float) -> str:
    """Return the response body, even on an HTTP error, since it holds the rejection reason."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.read().decode(errors="replace")


def _is_rate_limited(payload: str | None) -> bool:
    try:
        response = json.loads(payload)
        return (
            response["Response"] == FAILED_RESPONSE
            and RATE_LIMIT_KEYWORD in str(response["Error"]).lower()
        )
    except (TypeError, ValueError, KeyError):
        return False


@dataclass(frozen=True)
class HttpLookup:
    """Calls the live service from ``workers`` tasks that share a ``requests_per_second`` limit.

    Titles are distributed round-robin, so the workers collectively process them in ascending order.
    No requests are sent without an API key. A retried task repeats its requests, which are read-only.
    """

    url: str
    key: str | None = field(repr=False)
    requests_per_second: float = 4.0
    workers: int = 4
    timeout: float = 10.0
    transport: Callable[[str, float], str] = http_get

    def __post_init__(self) -> None:
        if self.requests_per_second <= 0 or self.workers < 1:
            raise ValueError(
                "the request rate and the number of workers must be positive"
            )

    def ask(self, titles_df: DataFrame, stop_on_rate_limit: bool) -> DataFrame:
        if not self.key:
            logger.warning("no key for %s: nothing is looked up", self.url)
            return create_empty_df(titles_df.sparkSession, _RESPONSE_SCHEMA)
        partition_id = F.pmod("position", F.lit(self.workers)).cast("int")
        return (
            with_position(titles_df.select("title"), "title")
            .repartitionById(self.workers, partition_id)
            .sortWithinPartitions("position")
            .mapInPandas(
                lambda batches: self._work(batches, stop_on_rate_limit),
                _RESPONSE_SCHEMA,
            )
        )

    def _work(
        self, batches: Iterator[pd.DataFrame], stop_on_rate_limit: bool
    ) -> Iterator[pd.DataFrame]:
        interval = self.workers / self.requests_per_second
        next_request_at = time.monotonic() + interval
        for batch in batches:
            for title in batch["title"]:
                time.sleep(max(0.0, next_request_at - time.monotonic()))
                next_request_at = time.monotonic() + interval
                payload = self._request(title)
                yield pd.DataFrame({"requested_title": [title], "payload": [payload]})
                if stop_on_rate_limit and _is_rate_limited(payload):
                    return

    def _request(self, title: str) -> str | None:
        # The service's query parameters for the API key, exact title and media type.
        query = urlencode({"apikey": self.key, "t": title, "type": "movie"})
        try:
            return self.transport(f"{self.url}?{query}", self.timeout)
        except (OSError, HTTPException):
            return None
