"""Recorded REST aggregate responses: outcome per request and bars per response.

A response row holds the request (ticker, timespan, multiplier, window), the
HTTP status and the raw body text.  Bodies are parsed once into Spark's
VARIANT type; the ``results`` array is then read with a declared element
schema.  ``v`` (volume) is read as DOUBLE because feeds print it in exponent
form, and rounded half away from zero into BIGINT.  Copies of one response
(same ``response_id``) count once; the de-duplication runs on the compact
parsed rows, not on the raw bodies, so large bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.jsontext import is_json_object, parse_json_text
from marketbars.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp
from marketbars.functions.values import round_half_away_to_long

REQUEST_KEY = ("ticker", "timespan", "multiplier", "range_from", "range_to")
RESULT_ITEM = ("array<struct<v:double, vw:double, o:double, c:double, h:double, "
               "l:double, t:bigint, n:bigint>>")

# Outcome labels of a recorded request.
OK, EMPTY, RATE_LIMITED, HTTP_ERROR, REQUEST_ERROR = (
    "ok", "empty", "rate_limited", "http_error", "request_error")


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (VARIANT or null when the body is not JSON), the results
    array as a variant list, and whether the body is a JSON object."""
    parsed = parse_json_text(F.col("body"))
    return (responses.withColumn("parsed", parsed)
            .withColumn("is_object", is_json_object(F.col("body"), F.col("parsed")))
            .withColumn("results_list",
                        F.try_variant_get(F.col("parsed"), "$.results", "array<variant>")))


def outcome_column() -> Column:
    status = F.col("http_status")
    n = F.size(F.col("results_list"))
    return (F.when(status == 429, F.lit(RATE_LIMITED))
            .when(status.isNotNull() & (status != 200), F.lit(HTTP_ERROR))
            .when(status.isNull() | F.col("parsed").isNull(), F.lit(REQUEST_ERROR))
            .when(F.col("results_list").isNull() | (n == 0), F.lit(EMPTY))
            .otherwise(F.lit(OK)))


def classify(responses: DataFrame) -> DataFrame:
    """One row per distinct response with its outcome and bar count."""
    parsed = with_parsed_body(responses)
    out = parsed.select(
        "response_id", "ticker", "timespan", "multiplier", "range_from", "range_to",
        "requested_at", "http_status", "is_object",
        outcome_column().alias("outcome"),
        F.when(outcome_column() == OK, F.size("results_list")).otherwise(0)
        .cast("int").alias("bar_count"))
    return out.dropDuplicates(["response_id"])


def usable() -> Column:
    """Status 200 and a JSON object body with a ``results`` array."""
    return ((F.col("http_status") == 200) & F.col("is_object")
            & F.col("results_list").isNotNull())


def usable_results(responses: DataFrame) -> DataFrame:
    """Usable responses with their typed ``results`` array (raw body dropped)."""
    parsed = with_parsed_body(responses).where(usable())
    items = F.try_variant_get(F.col("parsed"), "$.results", RESULT_ITEM)
    return parsed.withColumn("items", items).drop("body", "parsed", "results_list")


def latest_usable_responses(responses: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per ``key``, the usable response with the greatest ``requested_at``,
    then ``response_id``, with its parsed results.

    A ``max`` over a struct led by the ordering columns picks it; the
    aggregate combines map-side, so any number of copies or retries of one
    request collapse before the shuffle instead of meeting in one task.
    """
    latest = F.max(F.struct("requested_at", "response_id", "items"))
    picked = usable_results(responses).groupBy(*key).agg(latest.alias("x"))
    return picked.select(*key, "x.requested_at", "x.response_id", "x.items")


def explode_bars(results: DataFrame, intraday: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One canonical bar per element of ``items``; ``aud_ins_dttm`` must be a column."""
    exploded = results.select("aud_ins_dttm", "response_id", "ticker", *carry,
                              F.posexplode("items").alias("result_index", "r"))
    key = (epoch_ms_to_timestamp(F.col("r.t")).alias("event_datetime") if intraday
           else epoch_ms_to_date(F.col("r.t")).alias("event_date"))
    return exploded.select(
        "aud_ins_dttm",
        F.col("ticker").alias("exchange_symbol"),
        key,
        round_half_away_to_long(F.col("r.v")).alias("trading_volume"),
        F.col("r.vw").alias("volume_weighted_average_price"),
        F.col("r.o").alias("open_price"),
        F.col("r.c").alias("close_price"),
        F.col("r.h").alias("highest_price"),
        F.col("r.l").alias("lowest_price"),
        F.col("r.n").alias("number_of_transactions"),
        F.col("response_id"),
        F.col("result_index").cast("int"),
        *carry)


def response_bars(responses: DataFrame, load_time: str, intraday: bool = False) -> DataFrame:
    """One bar per ``results`` element of every usable response.

    Daily bars are keyed by the UTC date of ``t``; intraday bars by the
    zone-less instant of ``t``.  Each bar keeps ``response_id`` and its 0-based
    ``result_index``.
    """
    results = usable_results(responses).withColumn(
        "aud_ins_dttm", F.lit(load_time).cast("timestamp_ntz"))
    bars = explode_bars(results, intraday)
    return bars.dropDuplicates(["response_id", "result_index"])


def latest_usable_per_request(responses: DataFrame,
                              key: tuple[str, ...] = REQUEST_KEY) -> DataFrame:
    """For each request with a usable answer, the latest one (greatest
    ``requested_at``, then ``response_id``)."""
    parsed = with_parsed_body(responses).where(usable())
    order = F.struct("requested_at", "response_id")
    return (parsed.groupBy(*key)
            .agg(F.max(order).alias("latest"))
            .select(*key, F.col("latest.response_id").alias("response_id"),
                    F.col("latest.requested_at").alias("requested_at")))


def final_answers(responses: DataFrame, most: int | None = None) -> DataFrame:
    """The answer that ends each request, with the number of ``attempts`` up to it.

    Answers are taken by time, then id, until one is not a 429, none is left or ``most``
    are taken.  Only ids, times and status codes are grouped; bodies join back by id."""
    order = F.struct("requested_at", "response_id")
    answers = responses.select(*REQUEST_KEY, order.alias("at"), "http_status").distinct()
    if most is not None:  # each task keeps its first few answers of a request before the shuffle
        nth = F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("at"))
        answers = answers.withColumn("nth", nth).where(F.col("nth") <= most).drop("nth")
    ended = F.when(~F.col("http_status").eqNullSafe(F.lit(429)), F.col("at"))
    last = answers.groupBy(*REQUEST_KEY).agg(F.coalesce(F.min(ended), F.max("at")).alias("end"))
    taken = (answers.join(last, list(REQUEST_KEY)).where(F.col("at") <= F.col("end"))
             .groupBy("end").agg(F.count_distinct("at").cast("int").alias("attempts"))
             .select(F.col("end.response_id").alias("response_id"), "attempts"))
    return responses.join(taken, "response_id").dropDuplicates(["response_id"])


def retry_candidates(responses: DataFrame) -> DataFrame:
    """Requests none of whose attempts came back 200 with a JSON object body."""
    parsed = with_parsed_body(responses)
    success = F.coalesce((F.col("http_status") == 200) & F.col("is_object"), F.lit(False))
    last = F.max(F.struct("requested_at", "response_id", "http_status"))
    return (parsed.groupBy(*REQUEST_KEY)
            .agg(F.count_distinct("response_id").alias("attempts"),
                 F.max(success).alias("any_success"),
                 last.alias("last"))
            .where(~F.col("any_success"))
            .select(*REQUEST_KEY, "attempts", F.col("last.http_status").alias("last_status")))


def run_summary(classified: DataFrame) -> DataFrame:
    """Per daily run (``range_to``): request and outcome counts and run status."""
    def count_of(label):
        return F.count_if(F.col("outcome") == label).alias(label)
    out = (classified.where(F.col("timespan") == "day")
           .groupBy("range_to")
           .agg(F.count_distinct("ticker").alias("requests"),
                *[count_of(x) for x in (OK, EMPTY, RATE_LIMITED, HTTP_ERROR, REQUEST_ERROR)],
                F.sum(F.when(F.col("outcome") == OK, F.col("bar_count")).otherwise(0))
                .cast("bigint").alias("bars")))
    return out.withColumn("status", F.when(F.col(OK) + F.col(EMPTY) == 0, F.lit("failed"))
                          .otherwise(F.lit("success")))
