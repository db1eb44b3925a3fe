"""How closely the prices of two symbols move together, for every pair of symbols.

Two symbols share only some dates, so each pair has its own returns.  Joining all symbols by
date would shuffle a row for each pair and date.  Here symbols are dealt into blocks, each
pair of blocks is one task that holds two small tables of closes, and only one row for each
pair of symbols ever leaves it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRELATIONS = "symbol_a string, symbol_b string, returns bigint, correlation double"


def unique_closes(bars: DataFrame) -> DataFrame:
    """Finite closes above 0 of the symbols and dates that are stored once."""
    close = F.col("close_price")
    return (bars.where(F.col("exchange_symbol").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("exchange_symbol", "event_date").agg(F.count(F.lit(1)).alias("n"), F.first("close_price").alias("close_price"))
            .where((F.col("n") == 1) & (close > 0) & (close < float("inf"))).drop("n"))


def correlate(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of returns and their correlation between one symbol's closes by day and each
    row of ``others``; NaN marks days without a close, and a correlation that is not defined."""
    common = ~np.isnan(one) & ~np.isnan(others)
    latest = np.maximum.accumulate(np.where(common, np.arange(len(one)), -1), axis=1)[:, :-1]
    step = common[:, 1:] & (latest >= 0)
    n = step.sum(axis=1)
    moves, constant = [], np.zeros(len(others), bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for now, before in ((one[1:], one[latest]), (others[:, 1:], np.take_along_axis(others, latest, axis=1))):
            returns = np.log(now / before)
            constant |= np.where(step, returns, np.inf).min(axis=1, initial=np.inf) == np.where(step, returns, -np.inf).max(axis=1, initial=-np.inf)
            mean = np.where(step, returns, 0).sum(axis=1) / n
            moves.append(np.where(step, returns - mean[:, None], 0))
        a, b = moves
        result = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return n, np.where(constant, np.nan, np.clip(result, -1, 1))


def _pairs_of_blocks(least_dates: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pairs(blocks: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("exchange_symbol", ignore_index=True)
        days = np.unique(np.concatenate(series["days"].to_list()))
        closes = np.full((len(series), len(days)), np.nan)
        for row, (at, prices) in enumerate(zip(series["days"], series["closes"])):
            closes[row, np.searchsorted(days, at)] = prices
        names, block = series["exchange_symbol"].to_numpy(), series["block"].to_numpy()
        found = []
        for row in range(len(series) - 1):
            # a pair of one block belongs to that block's own task
            later = np.arange(row + 1, len(series))
            later = later if blocks[0] == blocks[1] else later[block[later] != block[row]]
            n, correlation = correlate(closes[row], closes[later])
            enough = n >= least_dates - 1
            found.append(pd.DataFrame({"symbol_a": names[row], "symbol_b": names[later[enough]], "returns": n[enough],
                                       "correlation": correlation[enough]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["symbol_a", "symbol_b", "returns", "correlation"])
    return pairs


def return_correlations(bars: DataFrame, least_dates: int = 3, block_size: int = 200) -> DataFrame:
    """Correlation of log returns for each pair of symbols with ``least_dates`` common dates.

    A return runs from one common date of the pair to the next.  The correlation is null if
    either symbol's returns are all equal.  A task holds about two times ``block_size``
    symbols with one number for each date, whatever the number of symbols.
    """
    series = (unique_closes(bars).groupBy("exchange_symbol")
              .agg(F.array_sort(F.collect_list(F.struct(F.unix_date("event_date").alias("day"), "close_price"))).alias("closes"))
              .where(F.size("closes") >= least_dates)
              .select("exchange_symbol", F.col("closes.day").alias("days"), F.col("closes.close_price").alias("closes")))
    blocks = bars.agg(F.count_distinct("exchange_symbol")).first()[0] // block_size + 1
    own = F.pmod(F.xxhash64("exchange_symbol"), F.lit(blocks)).cast("int")
    dealt = (series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other"))
    pairs = dealt.groupBy("first", "second").applyInPandas(_pairs_of_blocks(least_dates), CORRELATIONS)
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
