"""Ingest jobs over recorded API responses and request planning.

A daily load asks the aggregates endpoint once per watched symbol for the
nine dates ending on the run date; these jobs classify what came back, turn
usable bodies into canonical bars and say which requests to send again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.time import run_window_columns
from marketbars.operators import bars as B
from marketbars.plans.defaults import LOAD_TIME, LOOKBACK_DAYS, RUN_DATE
from marketbars.schema import BAR_COLUMNS
from marketbars.session import scratch_path
from marketbars.sinks.tables import overwrite_table
from marketbars.sources import configs as C
from marketbars.sources import responses as R
from marketbars.sources.tables import read_table

BAR_OUTPUT = ("aud_ins_dttm", "exchange_symbol", "event_date", "trading_volume",
              "volume_weighted_average_price", "open_price", "close_price", "highest_price",
              "lowest_price", "number_of_transactions", "response_id", "result_index")
INTRADAY_OUTPUT = tuple("event_datetime" if c == "event_date" else c for c in BAR_OUTPUT)


def _responses(spark: SparkSession, folder: str, timespans=None) -> DataFrame:
    df = read_table(spark, folder, "api_responses")
    if timespans:
        df = df.where(F.col("timespan").isin(*timespans))
    return df


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct recorded request classified by what came back."""
    return R.classify(_responses(spark, folder)).select(
        "response_id", "ticker", "timespan", "range_from", "range_to", "http_status",
        "outcome", "bar_count")


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run: outcome counts, bars received and whether the run failed."""
    return R.run_summary(R.classify(_responses(spark, folder, ("day",)))).select(
        "range_to", "requests", "ok", "empty", "rate_limited", "http_error",
        "request_error", "bars", "status")


def normalize_bars(spark: SparkSession, folder: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Usable daily responses as canonical bars tagged with their response."""
    bars = R.response_bars(_responses(spark, folder, ("day",)), load_time)
    return bars.select(*BAR_OUTPUT)


def normalize_intraday_bars(spark: SparkSession, folder: str,
                            load_time: str = LOAD_TIME) -> DataFrame:
    """Usable hour and minute responses as timestamp-keyed bars."""
    bars = R.response_bars(_responses(spark, folder, ("hour", "minute")), load_time,
                           intraday=True)
    return bars.select(*INTRADAY_OUTPUT)


def ingest_recorded_responses(spark: SparkSession, folder: str, load_time: str = LOAD_TIME,
                              bars_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Write the daily bars of every usable response to a bar table and the
    unusable responses, with their outcome, to a quarantine table."""
    responses = _responses(spark, folder, ("day",))
    bars_path = bars_path or scratch_path(spark, "ingested-bars")
    quarantine_path = quarantine_path or scratch_path(spark, "response-quarantine")
    overwrite_table(R.response_bars(responses, load_time).select(*BAR_OUTPUT), bars_path)
    rejected = (R.classify(responses)
                .join(R.with_parsed_body(responses).where(R.usable())
                      .select("response_id"), "response_id", "left_anti"))
    overwrite_table(rejected.select("response_id", "ticker", "timespan", "range_from",
                                    "range_to", "http_status", "outcome"), quarantine_path)
    return spark.read.parquet(bars_path).select(*BAR_OUTPUT)


def latest_response_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """The one usable answer per request that a load should use."""
    return R.latest_usable_per_request(_responses(spark, folder)).select(
        "ticker", "timespan", "multiplier", "range_from", "range_to", "response_id",
        "requested_at")


def retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose every attempt failed, to send again on restart."""
    return R.retry_candidates(_responses(spark, folder))


def request_plan(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                 lookback_days: int = LOOKBACK_DAYS, timespan: str = "day") -> DataFrame:
    """One aggregates request path per watched symbol for the run window.

    The API key is added by the fetcher at request time and never stored.
    """
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    symbols = (C.watchlist_entries(C.latest_parsed(parsed))
               .where(F.col("exchange_symbol").isNotNull())
               .select(F.col("exchange_symbol").alias("ticker")).distinct())
    window = run_window_columns(F.lit(run_date).cast("date"), lookback_days)
    path = F.format_string("/v2/aggs/ticker/%s/range/1/%s/%s/%s", F.col("ticker"),
                           F.lit(timespan), window["from_text"], window["to_text"])
    return symbols.select("ticker", F.lit(timespan).alias("timespan"),
                          window["window_from"].alias("range_from"),
                          window["window_to"].alias("range_to"), path.alias("path"))


def lookback_filter(spark: SparkSession, folder: str, run_date: str = "2024-06-20",
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored bars of watched symbols on the dates that a run asks for."""
    watched = request_plan(spark, folder).select(F.col("ticker").alias("exchange_symbol"))
    bars = read_table(spark, folder, "bar_history").select(*BAR_COLUMNS)
    return B.lookback_filter(bars, watched, run_date, lookback_days).select(*BAR_COLUMNS)


def run_window(spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each landed run date with its inclusive request window."""
    runs = read_table(spark, folder, "bar_batches").select("run_date").distinct()
    w = run_window_columns("run_date", lookback_days)
    return runs.select("run_date", *[w[k].alias(k) for k in
                                     ("window_from", "window_to", "from_text", "to_text")])


def bars_api_scan(spark: SparkSession, folder: str, max_retries: int = 3) -> DataFrame:
    """What each recorded daily request finally got, and after how many attempts, if a
    rate-limited one is sent again up to ``max_retries`` times."""
    answers = R.final_answers(_responses(spark, folder, ("day",)), most=max_retries + 1)
    outcomes = R.classify(answers).select("response_id", "outcome", "bar_count")
    return (answers.join(outcomes, "response_id")
            .select("ticker", "timespan", "range_from", "range_to", "attempts",
                    "http_status", "outcome", "bar_count"))


def fetch_retry_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run: requests whose first attempt was rate limited, and how
    many of them a later attempt recovered (status 200 with a JSON object)."""
    parsed = R.with_parsed_body(_responses(spark, folder, ("day",)))
    success = F.coalesce((F.col("http_status") == 200) & F.col("is_object"), F.lit(False))
    per_request = (parsed.groupBy(*R.REQUEST_KEY)
                   .agg(F.min(F.struct("requested_at", "response_id", "http_status"))
                        .alias("first"),
                        F.max(success).alias("any_success")))
    limited = F.coalesce(F.col("first.http_status") == 429, F.lit(False))
    return (per_request.groupBy("range_to")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(limited).alias("first_rate_limited"),
                 F.count_if(limited & F.col("any_success")).alias("recovered"))
            .withColumn("unrecovered", F.col("first_rate_limited") - F.col("recovered")))
