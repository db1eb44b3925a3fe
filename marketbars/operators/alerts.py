"""Threshold alerts on closing prices, their order, gate and HTML digest.

A batch bar alerts for a config when its symbol is one of the config's
threshold keys (exact text) and its close is at or below the floor.  The
optional ``sides='both'`` also flags closes at or above the ceiling.  The
label says "above" when the close reaches a present ceiling, else "below",
exactly as the daily alert task labels it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.values import html_escape, is_nan_or_null, is_valid_print

# Status labels of an alert row (Spanish, as the alert mails print them).
STATUS_ABOVE = "Por encima del límite"
STATUS_BELOW = "Por debajo del límite"

# Subject of the alert mail.
DIGEST_SUBJECT = "ALERTA PICOS DE VALORES"
# Subject of the mail that lists only what changed since the last run.
CHANGES_SUBJECT = "CAMBIOS EN LAS ALERTAS DE VALORES"
DIGEST_HEADER = ("event_date", "exchange_symbol", "close_price", "status")


# Status mails, by how a run ended: subject and body; a reason follows where the run failed.
OUTCOME_TEXTS = {
    "success": ("Estado del Proceso ETL: Exito", "El job termino con exito"),
    "load_error": ("Error en el Proceso ETL", "Se encontró un error: "),
    "failed": ("Error inesperado en el Proceso ETL", "Se encontró un error inesperado: "),
}
OUTBOX_SCHEMA = ("run_date DATE, config_id BIGINT, kind STRING, recipients STRING, subject STRING, "
                 "alert_count BIGINT, body STRING")


def outcome_messages(runs: DataFrame, recipients: DataFrame) -> DataFrame:
    """One status message per run (run_date, status, reason) and config, alerts or not."""
    subject, body = F.lit(None).cast("string"), F.lit(None).cast("string")
    for status, (title, text) in OUTCOME_TEXTS.items():
        subject = F.when(F.col("status") == status, F.lit(title)).otherwise(subject)
        body = F.when(F.col("status") == status, F.lit(text)).otherwise(body)
    # every config hears of every run: the product is the result
    return runs.crossJoin(recipients.select("config_id", "recipients")).select(
        "run_date", "config_id", F.lit("status").alias("kind"), "recipients", subject.alias("subject"),
        F.lit(None).cast("bigint").alias("alert_count"),
        F.concat(body, F.coalesce("reason", F.lit(""))).alias("body"))


def threshold_join(batch: DataFrame, thresholds: DataFrame,
                   on: tuple[str, ...] = ("exchange_symbol",)) -> DataFrame:
    """Pair each batch bar with every config's bounds for its symbol.

    ``on`` names the columns to match; thresholds that differ from run to run add
    ``run_date``.  Adaptive execution broadcasts thresholds that it measures as small.
    """
    th = thresholds.select("config_id", "position", *on, "min_price", "max_price")
    return batch.join(th, list(on), "inner")


def flag_alerts(paired: DataFrame, sides: str = "lower") -> DataFrame:
    """Keep the paired rows that breach, with their status label."""
    if sides not in ("lower", "both"):
        raise ValueError("sides must be 'lower' or 'both'")
    close, lo, hi = F.col("close_price"), F.col("min_price"), F.col("max_price")
    below = lo.isNotNull() & (close <= lo)
    above = hi.isNotNull() & (close >= hi)
    breach = below | above if sides == "both" else below
    return (paired.where(~is_nan_or_null(close) & breach)
            .withColumn("status", F.when(above, F.lit(STATUS_ABOVE))
                        .otherwise(F.lit(STATUS_BELOW))))


def price_alerts(batch: DataFrame, thresholds: DataFrame, sides: str = "lower",
                 keep: tuple[str, ...] = (), on: tuple[str, ...] = ("exchange_symbol",)) -> DataFrame:
    """Alert rows ``config_id, event_date, exchange_symbol, close_price, status``."""
    flagged = flag_alerts(threshold_join(batch, thresholds, on), sides)
    return flagged.select("config_id", "event_date", "exchange_symbol", "close_price",
                          "status", *keep)


def alert_order(alerts: DataFrame, group: tuple[str, ...] = ("config_id",)) -> DataFrame:
    """Rank alerts per config by threshold position, then date (ties share a rank).

    The rank is computed on the distinct (position, date) counts, not on the
    alert rows themselves, so a config with many repeated alerts never needs
    all of them sorted in one task: rank = 1 + rows strictly before.
    """
    keys = list(group)
    counts = alerts.groupBy(*keys, "position", "event_date").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy(*keys).orderBy("position", "event_date")
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*keys, "position", "event_date",
                          (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int")
                          .alias("alert_rank"))
    ranks = ranks.select(*[F.col(c).alias(f"rank_{c}") for c in (*keys, "position", "event_date")], "alert_rank")
    same = [F.col(c).eqNullSafe(F.col(f"rank_{c}")) for c in (*keys, "position", "event_date")]
    return alerts.join(ranks, same, "inner").select(*alerts.columns, "alert_rank")


def alert_gate(alerts: DataFrame, run_date: str | None = None,
               group: tuple[str, ...] = ("config_id",)) -> DataFrame:
    """One row per config with at least one alert, with its alert count."""
    out = alerts.groupBy(*group).agg(F.count(F.lit(1)).alias("alert_count"))
    if run_date is not None:
        out = out.withColumn("run_date", F.lit(run_date).cast("date"))
    return out


def _price_text(col):
    return F.col(col).cast("string")


def alert_digest(ordered: DataFrame, recipients: DataFrame,
                 group: tuple[str, ...] = ("run_date", "config_id"),
                 kind: str = "alert", subject: str = DIGEST_SUBJECT) -> DataFrame:
    """One outbox message per config (and run) that has alerts.

    ``ordered`` carries ``alert_rank`` from :func:`alert_order`.  Each alert
    becomes an escaped HTML table row; rows are gathered per message, sorted by
    rank and joined, so the body lists every alert in digest order.
    """
    cells = [F.date_format("event_date", "yyyy-MM-dd"), F.col("exchange_symbol"),
             _price_text("close_price"), F.col("status")]
    row_html = F.concat(F.lit("<tr>"), *[
        F.concat(F.lit("<td>"), F.coalesce(html_escape(c), F.lit("")), F.lit("</td>"))
        for c in cells], F.lit("</tr>"))
    head = "".join(f"<th>{h}</th>" for h in DIGEST_HEADER)
    rows = ordered.select(*group, F.struct(
        F.col("alert_rank"), F.col("exchange_symbol"), F.col("close_price"),
        row_html.alias("html")).alias("r"))
    gathered = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_list("r")).alias("rows"))
    body = F.concat(
        F.lit("<p>Price alerts: "), F.col("alert_count").cast("string"),
        F.lit('</p><table border="1"><thead><tr>' + head + "</tr></thead><tbody>"),
        F.array_join(F.transform("rows", lambda r: r["html"]), ""),
        F.lit("</tbody></table>"))
    return (gathered.join(recipients.select("config_id", "recipients"), "config_id", "left")
            .select(*group, F.lit(kind).alias("kind"), "recipients",
                    F.lit(subject).alias("subject"), "alert_count",
                    body.alias("body")))


def lowest_closes(bars: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The least close of each group, from the rows whose close is a number; groups without one drop out."""
    return (bars.where(~is_nan_or_null(F.col("close_price"))).groupBy(*by)
            .agg(F.min("close_price").alias("close_price")))


def alert_changes(batches: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per run: breaches that the run before did not show, and those that a revised close takes back.

    A run without a close for a symbol and date says nothing about them.  Each close meets the
    one before it ahead of the join with the thresholds, so configs never repeat that sort,
    and one sort holds only the runs that cover a date.
    """
    runs = Window.partitionBy("exchange_symbol", "event_date").orderBy("run_date")
    closes = lowest_closes(batches, ("exchange_symbol", "event_date", "run_date")).withColumn(
        "previous_close", F.lag("close_price").over(runs))
    now = F.col("close_price") <= F.col("min_price")
    before = F.coalesce(F.col("previous_close") <= F.col("min_price"), F.lit(False))
    return (threshold_join(closes, thresholds).where(now != before)
            .select("run_date", "config_id", "exchange_symbol", "event_date",
                    F.when(now, "new").otherwise("withdrawn").alias("change"),
                    "close_price", "previous_close", "position"))


def breach_episodes(bars: DataFrame, thresholds: DataFrame) -> DataFrame:
    """When each watched symbol fell to its floor, how long it stayed and when it recovered.

    Days without a close do not end an episode.  All days of one episode have the same number
    of closes above the floor before them, which identifies it.  A sort holds the days of one
    symbol, one close each, so the calendar bounds it.
    """
    known = bars.where(F.col("exchange_symbol").isNotNull() & F.col("event_date").isNotNull())
    days = Window.partitionBy("exchange_symbol").orderBy("event_date")
    closes = lowest_closes(known, ("exchange_symbol", "event_date")).withColumn(
        "next_date", F.lead("event_date").over(days))
    above = F.col("close_price") > F.col("min_price")
    so_far = Window.partitionBy("exchange_symbol", "config_id").orderBy("event_date")
    return (threshold_join(closes, thresholds.where(F.col("min_price").isNotNull()))
            .withColumn("recoveries", F.count_if(above).over(so_far)).where(~above)
            .groupBy("config_id", "exchange_symbol", "recoveries")
            .agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"), F.min("close_price").alias("lowest_close"),
                 F.max(F.struct("event_date", "next_date"))["next_date"].alias("recovered_on"))
            .drop("recoveries"))


def floor_breaches(prints: DataFrame, floors: DataFrame) -> DataFrame:
    """Per config, symbol and UTC date: the first valid print at or below the floor, their number and the lowest price.

    A print meets only the highest floor of its symbol.  Each day's prices are then summed up in ascending
    order, and every floor takes the sum it reaches.  So many configs may watch a busy symbol: the work grows
    with the prints and with the rows returned, not with their product.
    """
    day = ("exchange_symbol", "event_date")
    highest = floors.groupBy("exchange_symbol").agg(F.max("min_price").alias("highest"))
    prices = (prints.where(is_valid_print()).join(F.broadcast(highest), "exchange_symbol").where("price <= highest")
              .groupBy("exchange_symbol", F.col("ts").cast("date").alias("event_date"), "price")
              .agg(F.min("ts").alias("first_at"), F.count(F.lit(1)).alias("n")))
    # the lowest price comes with all its columns, so that both uses of ``prices`` share one shuffle
    breached = (prices.groupBy(*day).agg(F.min(F.struct("price", "first_at", "n")).alias("lowest"))
                .join(floors, "exchange_symbol").where("lowest.price <= min_price")
                .select("config_id", *day, F.col("min_price").alias("price"), F.col("lowest.price").alias("lowest_price")))
    up_to = Window.partitionBy(*day).orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (prices.unionByName(breached, allowMissingColumns=True)
            .select("config_id", *day, F.min("first_at").over(up_to).alias("first_breach_at"),
                    F.sum("n").over(up_to).alias("breaching_prints"), "lowest_price")
            .where("lowest_price is not null"))
