"""Watch configs: versioned JSON documents naming symbols, bounds and recipients.

A config document looks like ``{"stocks": [...], "thresholds": {symbol:
{"min": x, "max": y}}, "send_to": [...]}``.  Documents are edited by hand, so
they are parsed with Spark's VARIANT type, which keeps each JSON value's type:
a bound is only a number when the document wrote a number, and a symbol only a
string when it was written as one.  Threshold order is the document's key
order, read with ``json_object_keys`` because VARIANT objects sort their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.jsontext import is_json_object, parse_json_text

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_configs(configs: DataFrame) -> DataFrame:
    """Add the parsed document (``v``) and whether it is a JSON object."""
    v = parse_json_text(F.col("doc"))
    return (configs
            .withColumn("v", v)
            .withColumn("is_object", is_json_object(F.col("doc"), F.col("v"))))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(value: Column) -> Column:
    return F.coalesce(_kind(value).rlike(_NUMERIC_KIND), F.lit(False))


def json_number(value: Column) -> Column:
    """The value as DOUBLE when it is a JSON number, else null."""
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double"))


def json_string(value: Column) -> Column:
    """The value as STRING when it is a JSON string, else null."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Per exact ``config_name``: the parsable version with the greatest
    ``updated_at``, then ``config_id``, plus the name's total version count.

    Computed with a partial-aggregating ``max_by`` rather than a window, so a
    name with many versions never gathers into one sorted partition.
    """
    order = F.struct("updated_at", "config_id")
    return (parsed.groupBy("config_name").agg(
        F.max_by(F.when(F.col("is_object"), F.col("config_id")),
                 F.when(F.col("is_object"), order)).alias("config_id"),
        F.max(F.when(F.col("is_object"), order)).getField("updated_at").alias("updated_at"),
        F.count(F.lit(1)).alias("versions"))
        .where(F.col("config_id").isNotNull()))


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """The parsed rows of each name's current version."""
    chosen = latest_versions(parsed).select("config_id")
    return parsed.join(chosen, "config_id", "left_semi")


def runs_in_force(parsed: DataFrame, first_run, last_run) -> DataFrame:
    """``run_date, config_id`` for each daily run from ``first_run`` to ``last_run`` and each name with a version by then.

    A run starts at the midnight after its date and uses the parsable version that is the
    latest at that time (then the greatest ``config_id``).  A version holds until the next
    one's first run, so runs are found by spreading each version over its own days.
    """
    # a version written at midnight is still in time for the run that starts then
    first = F.expr("CAST(updated_at - INTERVAL '0.000001' SECOND AS DATE)")
    of_name = Window.partitionBy("config_name").orderBy("updated_at", "config_id")
    spans = (parsed.where("is_object").select(
        "config_id", first.alias("first"), F.date_sub(F.lead(first).over(of_name), 1).alias("last"))
        .withColumn("first", F.greatest("first", F.lit(first_run)))
        .withColumn("last", F.least("last", F.lit(last_run))))  # the newest version has no end of its own
    return (spans.where(F.col("first") <= F.col("last"))
            .select(F.explode(F.sequence("first", "last")).alias("run_date"), "config_id"))


def watchlist_entries(parsed: DataFrame) -> DataFrame:
    """One row per element of ``stocks`` (1-based position); non-strings give null."""
    stocks = F.try_variant_get(F.col("v"), "$.stocks", "array<variant>")
    return (parsed.where("is_object")
            .select("config_id", F.posexplode(stocks).alias("pos", "element"))
            .select("config_id",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    json_string(F.col("element")).alias("exchange_symbol")))


def threshold_entries(parsed: DataFrame) -> DataFrame:
    """One row per ``thresholds`` entry, in document order.

    ``min_price``/``max_price`` are the bounds when written as JSON numbers,
    else null; keys are kept exactly as written (case and spaces count).
    """
    keys = F.json_object_keys(F.get_json_object(F.col("doc"), "$.thresholds"))
    entries = F.try_variant_get(F.col("v"), "$.thresholds", "map<string,variant>")
    exploded = (parsed.where("is_object")
                .select("config_id", entries.alias("entries"),
                        F.posexplode(keys).alias("pos", "exchange_symbol"))
                .withColumn("entry", F.element_at("entries", F.col("exchange_symbol"))))
    return exploded.select(
        "config_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "exchange_symbol",
        json_number(F.try_variant_get(F.col("entry"), "$.min", "variant")).alias("min_price"),
        json_number(F.try_variant_get(F.col("entry"), "$.max", "variant")).alias("max_price"),
        F.col("entry"),
    )


def recipients_line(parsed: DataFrame) -> DataFrame:
    """``send_to`` joined by ``', '`` in order; null when missing or not an array."""
    send_to = F.try_variant_get(F.col("v"), "$.send_to", "array<variant>")
    addresses = F.transform(send_to, lambda a: F.coalesce(
        json_string(a), F.try_variant_get(a, "$", "string")))
    return parsed.select("config_id", "config_name",
                         F.array_join(addresses, ", ").alias("recipients"))


def current_thresholds(configs: DataFrame) -> DataFrame:
    """Threshold entries of each config's current version."""
    return threshold_entries(latest_parsed(parse_configs(configs))).drop("entry")


def bound_value(entry: Column, field: str) -> Column:
    """A bound as a comparable JSON value: null when absent; numbers compare by
    value (150 equals 150.0), every other kind by type and text."""
    value = F.try_variant_get(entry, f"$.{field}", "variant")
    return F.when(value.isNotNull(), F.struct(
        F.when(_is_number(value), F.lit("number")).otherwise(_kind(value)).alias("kind"),
        json_number(value).alias("number"),
        F.when(~_is_number(value), F.to_json(value)).alias("text")))


def validation_problems(parsed: DataFrame) -> DataFrame:
    """Per version: sorted distinct problems an alert run cannot trust."""
    v = F.col("v")
    stocks = F.try_variant_get(v, "$.stocks", "array<variant>")
    thresholds_kind = _kind(F.try_variant_get(v, "$.thresholds", "variant"))
    send_to = F.try_variant_get(v, "$.send_to", "variant")
    send_list = F.try_variant_get(v, "$.send_to", "array<variant>")
    symbols = F.filter(F.transform(stocks, json_string), lambda s: s.isNotNull())

    entries = threshold_entries(parsed).groupBy("config_id").agg(
        F.collect_list("exchange_symbol").alias("keys"),
        F.max(F.col("min_price").isNull() | F.col("max_price").isNull()).alias("bad_bound"),
        F.max(F.col("min_price") > F.col("max_price")).alias("inverted_bound"))

    base = parsed.join(entries, "config_id", "left")
    keys = F.coalesce(F.col("keys"), F.array().cast("array<string>"))
    checks = [
        ("no_stocks", stocks.isNull()),
        ("no_thresholds", F.coalesce(~thresholds_kind.startswith("OBJECT"), F.lit(True))),
        ("bad_bound", F.coalesce(F.col("bad_bound"), F.lit(False))),
        ("inverted_bound", F.coalesce(F.col("inverted_bound"), F.lit(False))),
        ("unlisted_threshold", F.size(F.array_except(keys, F.coalesce(
            symbols, F.array().cast("array<string>")))) > 0),
        ("unbounded_symbol", F.coalesce(F.size(F.array_except(symbols, keys)) > 0, F.lit(False))),
        ("repeated_symbol", F.coalesce(F.size(symbols) > F.size(F.array_distinct(symbols)),
                                       F.lit(False))),
        ("no_recipients", send_to.isNull() | F.coalesce(
            _kind(send_to) == "VOID", F.lit(False)) | F.coalesce(F.size(send_list) == 0, F.lit(False))),
    ]
    listed = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    problems = F.when(~F.col("is_object"), F.array(F.lit("unparsable"))).otherwise(
        F.array_sort(F.array_compact(listed)))
    return (base.select("config_id", "config_name", problems.alias("problems"))
            .where(F.size("problems") > 0))
