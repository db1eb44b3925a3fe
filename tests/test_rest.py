"""Executor-side fetching: retries on 429, failures isolated, key never leaked."""

import datetime as dt

from marketbars.sources import rest
from marketbars.sources.responses import final_answers

def test_retries_until_success_or_limit(spark):
    class Limited:
        """Made-up answers: AAA is rate limited twice, BBB refuses the connection."""

        def call(self, request, attempt):
            at = dt.datetime(2024, 1, 10, 0, attempt)
            if request["ticker"] == "BBB":
                return None, at, None, None, "connection refused"
            return None, at, 429 if attempt < 2 else 200, '{"results":[]}', None

    day = dt.date(2024, 1, 9)
    requests = spark.createDataFrame([(t, "day", day, day) for t in ("AAA", "BBB")],
                                     "ticker string, timespan string, range_from date, range_to date")
    for retries, status, attempts in ((0, 429, 1), (1, 429, 2), (2, 200, 3), (5, 200, 3)):
        out = {r.ticker: r for r in rest.fetch_responses(requests, Limited(), retries, pause_seconds=0, partitions=2).collect()}
        assert (out["AAA"].http_status, out["AAA"].attempts) == (status, attempts)
        assert out["BBB"].http_status is None and out["BBB"].error == "connection refused"


def test_recorded_attempts_end_at_an_answer_or_the_limit(spark):
    day, limited = dt.date(2024, 1, 9), {"AAA": (429, 429, 200, 200), "BBB": (429, 429), "CCC": (None, 200)}
    rows = [(10 * i + k, t, "day", 1, day, day, dt.datetime(2024, 1, 10, 0, k), status, "{}", None)
            for i, (t, answers) in enumerate(limited.items()) for k, status in enumerate(answers)]
    responses = spark.createDataFrame(
        rows + rows[:2], "response_id bigint, ticker string, timespan string, multiplier int, range_from date, "
        "range_to date, requested_at timestamp_ntz, http_status int, body string, error string")
    for most, expected in ((None, {"AAA": (3, 200), "BBB": (2, 429), "CCC": (1, None)}),
                           (2, {"AAA": (2, 429), "BBB": (2, 429), "CCC": (1, None)})):
        assert {r.ticker: (r.attempts, r.http_status) for r in final_answers(responses, most).collect()} == expected


def test_key_is_redacted(monkeypatch):
    # a made-up key for the test; the local file URL fails without any network
    monkeypatch.setenv("MARKET_API_KEY", "made-up-secret-123")
    transport = rest.HttpTransport("file:///nonexistent-endpoint")
    request = dict(ticker="AAA", timespan="day", multiplier=1,
                   range_from=dt.date(2024, 1, 1), range_to=dt.date(2024, 1, 9))
    _, _, status, _, error = transport.call(request, 0)
    assert status is None and error and "made-up-secret-123" not in error
    assert rest.redact("x made-up-secret-123 y", "made-up-secret-123") == "x *** y"


def test_the_request_plan_can_be_fetched(spark, small):
    from marketbars.plans.ingest import request_plan
    plan = request_plan(spark, small)
    fetched = rest.fetch_responses(plan, rest.HttpTransport("file:///nonexistent-endpoint"), pause_seconds=0).collect()
    assert {r.ticker for r in fetched} == {r.ticker for r in plan.collect()} and {r.multiplier for r in fetched} == {1}
