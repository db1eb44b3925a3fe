"""JDBC upsert against a database named by MARKETBARS_JDBC_URL (skipped without one)."""

import os

import pytest

from marketbars.sinks import jdbc
from marketbars.schema import MEASURES

URL = os.environ.get("MARKETBARS_JDBC_URL")


def test_statements_follow_upsert_rules():
    update, insert = jdbc.upsert_statements("bars", "bars_stage_r1")
    assert update.startswith("UPDATE bars SET ") and "COUNT(*)" in update and "= 1" in update
    assert all(f"{m} = (SELECT s.{m}" in update for m in MEASURES)
    assert "aud_ins_dttm =" not in update            # the insert stamp is kept
    assert "s.exchange_symbol IS NULL OR s.event_date IS NULL OR NOT EXISTS" in insert
    with pytest.raises(ValueError):
        jdbc.upsert_statements("bars; DROP TABLE x", "s")


@pytest.mark.skipif(not URL, reason="no database configured")
def test_jdbc_upsert_equals_parquet_upsert(spark, small):
    from marketbars.operators import merge as M
    from marketbars.plans import loads
    from marketbars.testing import diff_rows
    history = loads.history(spark, small)
    history.write.jdbc(URL, "mb_bars", mode="overwrite")
    staging = loads.run_batch(spark, small, "2024-06-24")
    jdbc.jdbc_upsert(spark, staging, URL, "mb_bars", "r20240624")
    got = jdbc.read_jdbc_table(spark, URL, "mb_bars").collect()
    want = M.apply_runs(history, staging, run_col=None).collect()
    assert not diff_rows(got, want)
