"""Test the HTTP lookup client with a stub transport."""

import json
import time
from urllib.parse import parse_qs, urlparse

import pytest

from reelmart.enrichment.backlog import (
    look_up,
    get_lookup_outcomes,
    build_lookup_schedule,
)
from reelmart.schemas import LOOKUP_RESPONSES
from reelmart.sources.lookup import HttpLookup
from tests.compare import assert_rows, collect_sorted


# The API key and responses are fake test data.
def transport(url: str, timeout: float) -> str:
    query = {name: values[0] for name, values in parse_qs(urlparse(url).query).items()}
    assert (query["apikey"], query["type"]) == ("made-up-key", "movie")
    title = query["t"]
    if "slow" in title:
        raise TimeoutError(timeout)
    if "unknown" in title:
        return '{"Response":"False","Error":"No such film."}'
    if "refused" in title:
        return '{"Response":"False","Error":"Daily Limit used up."}'
    return json.dumps({"Title": title.upper(), "imdbID": "zz1", "sent_at": time.time()})


def make_lookup_service(key="made-up-key", requests_per_second=1_000, workers=2):
    return HttpLookup(
        "https://lookup.invalid/", key, requests_per_second, workers, 1.0, transport
    )


def make_titles_df(spark, *titles):
    return spark.createDataFrame(zip(titles), "title string")


def test_lookup_continues_after_misses_and_errors_and_stops_when_rate_limited(spark):
    titles_df = make_titles_df(
        spark, "f", "e refused", "d refused", "c unknown", "b slow", "a & é"
    )
    responses_df = look_up(titles_df, make_lookup_service(), stop_at_refusal=True)
    assert_rows(
        get_lookup_outcomes(titles_df, responses_df),
        [
            ("a & é", "found", "A & É", "zz1"),
            ("b slow", "error", None, None),
            ("c unknown", "not_found", None, None),
            ("d refused", "rate_limited", None, None),
            ("e refused", "deferred", None, None),
            ("f", "deferred", None, None),
        ],
    )


@pytest.mark.parametrize(("stop", "requests"), [(True, 2), (False, 30)])
def test_rate_limited_workers_stop_unless_configured_to_continue(spark, stop, requests):
    titles_df = make_titles_df(spark, *(f"refused {n}" for n in range(30)))
    assert make_lookup_service().ask(titles_df, stop).count() == requests


def test_request_rate_is_throttled_across_workers(spark):
    rate, workers, count = 20, 3, 30
    titles_df = make_titles_df(spark, *map(str, range(count)))
    responses = collect_sorted(
        make_lookup_service(requests_per_second=rate, workers=workers).ask(
            titles_df, True
        )
    )
    request_times = sorted(json.loads(payload)["sent_at"] for _, payload in responses)
    assert len(request_times) == count
    assert request_times[-1] - request_times[0] >= (count - workers) / rate * 0.98


def test_lookup_is_skipped_without_api_key_and_repr_hides_key(spark):
    assert (
        look_up(
            make_titles_df(spark, "a"),
            make_lookup_service(key=None),
            stop_at_refusal=True,
        ).count()
        == 0
    )
    assert "made-up-key" not in repr(make_lookup_service())


def test_schedule_fills_quota_per_run_and_excludes_known_misses(spark):
    not_found_payload = '{"Response":"False"}'
    response_log = [
        (1, "b", 1, not_found_payload),
        (2, "c", 1, not_found_payload),
        (3, "c", 1, ""),
    ]
    responses_df = spark.createDataFrame(response_log, LOOKUP_RESPONSES)
    schedule_df = build_lookup_schedule(
        make_titles_df(spark, *"dcba"), responses_df, quota=2
    )
    assert_rows(schedule_df, [("a", 1, 1), ("c", 2, 1), ("d", 3, 2)])
