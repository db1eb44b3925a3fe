"""Canonical column names and types of the bar tables and landed inputs."""

from __future__ import annotations

from pyspark.sql import types as T

KEY_DAILY = ("exchange_symbol", "event_date")
KEY_INTRADAY = ("exchange_symbol", "event_datetime")

# The seven measures of a bar, in canonical order.
MEASURES = (
    "trading_volume",
    "volume_weighted_average_price",
    "open_price",
    "close_price",
    "highest_price",
    "lowest_price",
    "number_of_transactions",
)
PRICE_MEASURES = ("volume_weighted_average_price", "open_price", "close_price",
                  "highest_price", "lowest_price")

# Ten canonical columns: load stamp, key, measures.
BAR_COLUMNS = ("aud_ins_dttm", "exchange_symbol", "event_date") + MEASURES
INTRADAY_COLUMNS = ("aud_ins_dttm", "exchange_symbol", "event_datetime") + MEASURES
BATCH_COLUMNS = BAR_COLUMNS + ("run_date",)

_MEASURE_TYPES = {
    "trading_volume": T.LongType(),
    "volume_weighted_average_price": T.DoubleType(),
    "open_price": T.DoubleType(),
    "close_price": T.DoubleType(),
    "highest_price": T.DoubleType(),
    "lowest_price": T.DoubleType(),
    "number_of_transactions": T.LongType(),
}


def _fields(names, extra=None):
    types = {
        "aud_ins_dttm": T.TimestampNTZType(),
        "exchange_symbol": T.StringType(),
        "event_date": T.DateType(),
        "event_datetime": T.TimestampNTZType(),
        "run_date": T.DateType(),
        **_MEASURE_TYPES,
        **(extra or {}),
    }
    return T.StructType([T.StructField(n, types[n], True) for n in names])


BAR_SCHEMA = _fields(BAR_COLUMNS)
INTRADAY_SCHEMA = _fields(INTRADAY_COLUMNS)
# The stored hourly target is partitioned by the date of the bar's start.
HOURLY_TARGET_COLUMNS = INTRADAY_COLUMNS + ("event_date",)
HOURLY_TARGET_SCHEMA = _fields(HOURLY_TARGET_COLUMNS)
BATCH_SCHEMA = _fields(BATCH_COLUMNS)

# Landed input tables, declared so nothing is inferred at read time.
TABLE_SCHEMAS = {
    "trade_prints": (
        "trade_id BIGINT, exchange_symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, "
        "size BIGINT, venue STRING, conditions ARRAY<STRING>, received_at TIMESTAMP_NTZ"),
    "api_responses": (
        "response_id BIGINT, ticker STRING, timespan STRING, multiplier INT, "
        "range_from DATE, range_to DATE, requested_at TIMESTAMP_NTZ, http_status INT, "
        "body STRING, error STRING"),
    "bar_history": (
        "aud_ins_dttm TIMESTAMP_NTZ, exchange_symbol STRING, event_date DATE, "
        "trading_volume BIGINT, volume_weighted_average_price DOUBLE, open_price DOUBLE, "
        "close_price DOUBLE, highest_price DOUBLE, lowest_price DOUBLE, "
        "number_of_transactions BIGINT"),
    "bar_batches": (
        "run_date DATE, aud_ins_dttm TIMESTAMP_NTZ, exchange_symbol STRING, event_date DATE, "
        "trading_volume BIGINT, volume_weighted_average_price DOUBLE, open_price DOUBLE, "
        "close_price DOUBLE, highest_price DOUBLE, lowest_price DOUBLE, "
        "number_of_transactions BIGINT"),
    "intraday_batches": (
        "run_date DATE, aud_ins_dttm TIMESTAMP_NTZ, exchange_symbol STRING, "
        "event_datetime TIMESTAMP_NTZ, trading_volume BIGINT, "
        "volume_weighted_average_price DOUBLE, open_price DOUBLE, close_price DOUBLE, "
        "highest_price DOUBLE, lowest_price DOUBLE, number_of_transactions BIGINT"),
    "intraday_history": (
        "aud_ins_dttm TIMESTAMP_NTZ, exchange_symbol STRING, event_datetime TIMESTAMP_NTZ, "
        "trading_volume BIGINT, volume_weighted_average_price DOUBLE, open_price DOUBLE, "
        "close_price DOUBLE, highest_price DOUBLE, lowest_price DOUBLE, "
        "number_of_transactions BIGINT"),
    "watch_configs": (
        "config_id BIGINT, config_name STRING, updated_at TIMESTAMP_NTZ, doc STRING"),
}

# Columns of the alert result, as the digest lists them.
ALERT_COLUMNS = ("config_id", "event_date", "exchange_symbol", "close_price", "status")
