"""Hand-built cases for the semantics that matter most."""

import datetime as dt
import math

from pyspark.sql import functions as F

from marketbars.operators import alerts as A
from marketbars.operators import merge as M
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA, BATCH_SCHEMA
from marketbars.sources import configs as C
from marketbars.sources import responses as R

D = dt.date
OLD = dt.datetime(2024, 1, 1)
NEW = dt.datetime(2024, 1, 9)


def bar(sym, day, close, stamp=OLD, **kw):
    row = dict(aud_ins_dttm=stamp, exchange_symbol=sym, event_date=day, trading_volume=1,
               volume_weighted_average_price=1.0, open_price=1.0, close_price=close,
               highest_price=1.0, lowest_price=1.0, number_of_transactions=1)
    row.update(kw)
    return tuple(row[c] for c in BAR_COLUMNS)


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


RESPONSES = [
    # made-up recorded responses for the test
    ("AAA", 200, '{"results":[{"v":7.0790813e+07,"vw":150.4,"o":151,"c":150,"h":152,"l":149,'
                 '"t":1704171600000,"n":1000}]}'),
    ("BBB", 200, '{"results":[{"c":49.5,"t":1704153599999},{"c":50,"t":1704153600000,'
                 '"extra":true}]}'),
    ("CCC", 200, "{}"),
    ("DDD", 429, '{"status":"ERROR"}'),
    ("EEE", 500, "oops"),
    ("FFF", 200, "{bad"),
    ("GGG", None, None),
]


def responses(spark):
    rows = [(i, t, "day", 1, D(2024, 1, 1), D(2024, 1, 9), dt.datetime(2024, 1, 10), s, b, None)
            for i, (t, s, b) in enumerate(RESPONSES)]
    schema = ("response_id BIGINT, ticker STRING, timespan STRING, multiplier INT, "
              "range_from DATE, range_to DATE, requested_at TIMESTAMP_NTZ, http_status INT, "
              "body STRING, error STRING")
    return spark.createDataFrame(rows + rows[:1], schema)  # first row landed twice


def test_fetch_outcomes(spark):
    got = {r.ticker: (r.outcome, r.bar_count) for r in R.classify(responses(spark)).collect()}
    assert got == {"AAA": ("ok", 1), "BBB": ("ok", 2), "CCC": ("empty", 0),
                   "DDD": ("rate_limited", 0), "EEE": ("http_error", 0),
                   "FFF": ("request_error", 0), "GGG": ("request_error", 0)}


def test_normalised_bars(spark):
    out = R.response_bars(responses(spark), "2024-01-10 00:00:00").collect()
    by = sorted((r.exchange_symbol, r.event_date, r.trading_volume, r.close_price,
                 r.open_price) for r in out)
    assert by == [("AAA", D(2024, 1, 2), 70790813, 150.0, 151.0),
                  ("BBB", D(2024, 1, 1), None, 49.5, None),
                  ("BBB", D(2024, 1, 2), None, 50.0, None)]


def test_volume_rounds_half_away_from_zero(spark):
    body = '{"results":[{"v":10.5,"t":0},{"v":-2.5,"t":0},{"v":3.4999,"t":0}]}'
    df = spark.createDataFrame(
        [(1, "A", "day", 1, None, None, None, 200, body, None)],
        "response_id BIGINT, ticker STRING, timespan STRING, multiplier INT, range_from DATE, "
        "range_to DATE, requested_at TIMESTAMP_NTZ, http_status INT, body STRING, error STRING")
    vols = sorted(r.trading_volume for r in R.response_bars(df, "2024-01-01").collect())
    assert vols == [-3, 3, 11]


def test_upsert_golden(spark):
    target = bars(spark, [bar("AAA", D(2024, 1, 1), 139.0), bar("AAA", D(2024, 1, 2), 140.0),
                          bar("BBB", D(2024, 1, 2), 50.0), bar(None, D(2024, 1, 2), 1.0)])
    staging = bars(spark, [bar("AAA", D(2024, 1, 2), 150.0, NEW),
                           bar("AAA", D(2024, 1, 3), 235.0, NEW),
                           bar("BBB", D(2024, 1, 2), None, NEW),
                           bar(None, D(2024, 1, 2), 2.0, NEW)])
    out = M.apply_runs(target, staging, run_col=None).collect()
    got = sorted(((r.exchange_symbol or ""), r.event_date, r.close_price, r.aud_ins_dttm)
                 for r in out)
    assert got == sorted([("AAA", D(2024, 1, 1), 139.0, OLD), ("AAA", D(2024, 1, 2), 150.0, OLD),
                          ("AAA", D(2024, 1, 3), 235.0, NEW), ("BBB", D(2024, 1, 2), None, OLD),
                          ("", D(2024, 1, 2), 1.0, OLD), ("", D(2024, 1, 2), 2.0, NEW)])


def test_upsert_edges(spark):
    empty = bars(spark, [])
    one = bars(spark, [bar("AAA", D(2024, 1, 1), 1.0)])
    assert M.apply_runs(empty, one, run_col=None).count() == 1
    assert M.apply_runs(one, empty, run_col=None).count() == 1
    dup = bars(spark, [bar("AAA", D(2024, 1, 1), 5.0, NEW), bar("AAA", D(2024, 1, 1), 6.0, NEW)])
    # a repeated key absent from the target: both rows are inserted
    assert M.apply_runs(empty, dup, run_col=None).count() == 2
    # a repeated key present in the target: rejected, target unchanged
    out = M.apply_runs(one, dup, run_col=None).collect()
    assert [(r.close_price, r.aud_ins_dttm) for r in out] == [(1.0, OLD)]
    plan = M.plan_runs(one, dup, run_col=None)
    assert M.rejected_rows(dup, plan, run_col=None).count() == 2


def test_overlapping_runs(spark):
    d = [D(2024, 1, n) for n in range(1, 32)]
    run1 = [bar("AAA", d[i], 10.0 + i, dt.datetime(2024, 1, 25)) for i in range(15, 24)]
    run2 = [bar("AAA", d[i], 20.0 + i, dt.datetime(2024, 1, 26)) for i in range(16, 25)]
    staged = spark.createDataFrame(
        [r + (D(2024, 1, 24),) for r in run1] + [r + (D(2024, 1, 25),) for r in run2],
        BATCH_SCHEMA)
    out = {r.event_date: r for r in M.apply_runs(bars(spark, []), staged).collect()}
    assert out[d[15]].close_price == 25.0            # 01-16 keeps the first run's value
    assert out[d[16]].close_price == 36.0            # 01-17 takes the second run's value
    assert out[d[16]].aud_ins_dttm == dt.datetime(2024, 1, 25)  # ...with the first stamp
    assert out[d[24]].aud_ins_dttm == dt.datetime(2024, 1, 26)  # 01-25 inserted
    again = M.apply_runs(spark.createDataFrame(list(out.values()), BAR_SCHEMA),
                         staged.where(F.col("run_date") == D(2024, 1, 25)))
    assert sorted(again.collect()) == sorted(out.values())


def _thresholds(spark):
    return spark.createDataFrame(
        [(1, 1, "AAA", 150.0, 230.0), (1, 2, "INV", 60.0, 40.0)],
        "config_id BIGINT, position INT, exchange_symbol STRING, min_price DOUBLE, "
        "max_price DOUBLE")


def test_alert_labels(spark):
    closes = [("AAA", 149.99), ("AAA", 150.0), ("AAA", 150.01), ("AAA", 230.0), ("AAA", None),
              ("AAA", math.nan), ("INV", 30.0), ("INV", 50.0), ("INV", 70.0), ("ZZZ", 1.0)]
    batch = bars(spark, [bar(s, D(2024, 1, 2), c) for s, c in closes])
    below, above = "below", "above"
    label = {A.STATUS_BELOW: below, A.STATUS_ABOVE: above}

    def run(sides):
        return sorted((r.exchange_symbol, r.close_price, label[r.status])
                      for r in A.price_alerts(batch, _thresholds(spark), sides).collect())
    assert run("lower") == [("AAA", 149.99, below), ("AAA", 150.0, below), ("INV", 30.0, below),
                            ("INV", 50.0, above)]
    assert run("both") == [("AAA", 149.99, below), ("AAA", 150.0, below), ("AAA", 230.0, above),
                           ("INV", 30.0, below), ("INV", 50.0, above), ("INV", 70.0, above)]


def test_digest_only_with_alerts(spark):
    batch = bars(spark, [bar("AAA", D(2024, 1, 2), 999.0)])
    alerts = A.price_alerts(batch, _thresholds(spark), keep=("position",)).withColumn(
        "run_date", F.lit(D(2024, 1, 2)))
    recipients = spark.createDataFrame([(1, "a@x")], "config_id BIGINT, recipients STRING")
    digest = A.alert_digest(A.alert_order(alerts, ("run_date", "config_id")), recipients)
    assert digest.count() == 0


def test_digest_escapes_cells(spark):
    batch = bars(spark, [bar("A<&>", D(2024, 1, 2), 1.0)])
    th = spark.createDataFrame([(1, 1, "A<&>", 5.0, None)],
                               "config_id BIGINT, position INT, exchange_symbol STRING, "
                               "min_price DOUBLE, max_price DOUBLE")
    alerts = A.price_alerts(batch, th, keep=("position",)).withColumn("run_date",
                                                                       F.lit(D(2024, 1, 2)))
    recipients = spark.createDataFrame([(1, "a@x, b@y")], "config_id BIGINT, recipients STRING")
    row = A.alert_digest(A.alert_order(alerts, ("run_date", "config_id")), recipients).first()
    assert "<td>A&lt;&amp;&gt;</td>" in row.body and row.alert_count == 1
    assert row.subject == A.DIGEST_SUBJECT and row.recipients == "a@x, b@y"


CONFIG_DOCS = [
    # made-up config documents for the test, including broken ones
    (1, "desk", dt.datetime(2024, 1, 1),
     '{"stocks": ["AAA", 5, "BBB", "AAA"], "thresholds": {"AAA": {"min": 150, "max": "230"}, '
     '"bbb ": {"min": 1.5e2}, "CCC": {"min": 9, "max": 3}}, "send_to": ["a@x", "b@y"]}'),
    (2, "desk", dt.datetime(2024, 2, 1), '{"stocks": ["AAA"], "thresholds": {"AAA": {"min": 1'),
    (3, "other", dt.datetime(2024, 1, 1), '{"stocks": ["ZZZ"], "thresholds": {"ZZZ": '
     '{"min": 1, "max": 2}}, "send_to": ["z@x"]}'),
    (4, "other", dt.datetime(2024, 3, 1), '{"stocks": [], "thresholds": {}} trailing text'),
]


def test_config_parsing(spark):
    raw = spark.createDataFrame(CONFIG_DOCS, "config_id BIGINT, config_name STRING, "
                                             "updated_at TIMESTAMP_NTZ, doc STRING")
    parsed = C.parse_configs(raw)
    latest = {r.config_name: r.config_id for r in C.latest_versions(parsed).collect()}
    assert latest == {"desk": 1, "other": 3}     # the truncated newer version is skipped
    th = [(r.position, r.exchange_symbol, r.min_price, r.max_price)
          for r in C.threshold_entries(parsed).where("config_id = 1").orderBy("position").collect()]
    assert th == [(1, "AAA", 150.0, None), (2, "bbb ", 150.0, None), (3, "CCC", 9.0, 3.0)]
    wl = [(r.position, r.exchange_symbol) for r in
          C.watchlist_entries(parsed).where("config_id = 1").orderBy("position").collect()]
    assert wl == [(1, "AAA"), (2, None), (3, "BBB"), (4, "AAA")]
    problems = {r.config_id: r.problems for r in C.validation_problems(parsed).collect()}
    assert problems[2] == ["unparsable"] and problems[4] == ["unparsable"]
    assert problems[1] == ["bad_bound", "inverted_bound", "repeated_symbol", "unbounded_symbol",
                           "unlisted_threshold"]
    assert 3 not in problems
    rec = {r.config_id: r.recipients for r in C.recipients_line(parsed).collect()}
    assert rec[1] == "a@x, b@y"


def test_empty_input_gives_typed_empty_bars(spark):
    empty = responses(spark).limit(0)
    out = R.response_bars(empty, "2024-01-10 00:00:00")
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields][:3] == [
        "timestamp_ntz", "string", "date"]
