"""JSON lines and column-oriented documents round-trip a batch exactly."""

import datetime as dt
import json
import math

from marketbars.operators import serde as S
from marketbars.plans import serde
from marketbars.schema import BATCH_SCHEMA
from marketbars.testing import diff_rows

ROWS = [
    (dt.datetime(2024, 6, 25, 0, 1, 2, 345678), "X:ABCUSD", dt.date(2024, 6, 20), 70790813,
     0.1 + 0.2, 1e7, math.nan, None, 1.25e-5, None, dt.date(2024, 6, 24)),
    (dt.datetime(2024, 6, 25), None, None, None, None, None, None, None, None, 3,
     dt.date(2024, 6, 24)),
]


def test_json_lines_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, BATCH_SCHEMA)
    path = f"{scratch}/lines"
    S.write_json_lines(df, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    first = [json.loads(x) for x in lines if "ABCUSD" in x][0]
    assert first["close_price"] == "NaN" and first["highest_price"] is None
    assert first["aud_ins_dttm"] == "2024-06-25T00:01:02.345678"
    back = serde.restore_batch(spark, path).select(*BATCH_SCHEMA.names)
    assert not diff_rows(back.collect(), df.collect(), digits=17, rel=0)


def test_column_document_decode(spark):
    doc = json.dumps({"exchange_symbol": {"0": "A", "1": "B"}, "close_price": {"0": 1.5},
                      "event_date": {"1": "2024-06-20"}, "run_date": {"0": "2024-06-24",
                                                                       "1": "2024-06-24"}})
    docs = spark.createDataFrame([(doc,)], "doc STRING")
    out = {r.row_label: r for r in S.decode_column_batches(docs, BATCH_SCHEMA).collect()}
    assert out["0"].exchange_symbol == "A" and out["0"].close_price == 1.5
    assert out["0"].event_date is None and out["1"].event_date == dt.date(2024, 6, 20)
    assert out["1"].close_price is None
