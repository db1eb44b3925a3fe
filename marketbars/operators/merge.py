"""Upserts of staged bars into a bar target, for one run or many runs at once.

Rules, per natural key (``exchange_symbol`` plus ``event_date`` or
``event_datetime``):

* a key with a null part never matches, so such staging rows are appended;
* a key present in the target and carried by exactly one staging row of a
  run is updated: every matching target row takes that row's seven measures
  (nulls included) and keeps its own load stamp;
* a key present in the target and carried by several staging rows of one
  run is ambiguous: the target is left as is and those rows are rejected;
* a key absent from the target is appended with all of its staging rows;
* nothing is ever deleted.

Applying runs one after the other is equivalent to a per-key fold, and that
fold has a closed form: a key's stored rows are the target's rows for it (or,
for a new key, the rows of the first run that carried it); its measures are
those of the latest later run that carried it exactly once.  So any number of
ordered runs is applied with one aggregation on the key instead of one merge
per run, and the result is identical to the sequential loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.schema import KEY_DAILY, MEASURES

RUN = "__run"
INSERT, UPDATE, REJECT = "insert", "update", "reject"


def key_is_complete(key: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def _measures_struct() -> Column:
    return F.struct(*[F.col(m) for m in MEASURES])


@dataclass
class RunPlan:
    """Per (key, run) decisions and per key outcome of applying ordered runs."""
    decisions: DataFrame   # key, RUN, cnt, kind, h, n0
    key_state: DataFrame   # key, h, first_run, upd (struct of measures or null)


def plan_runs(target: DataFrame, staging: DataFrame, key: tuple[str, ...] = KEY_DAILY,
              run_col: str | None = "run_date") -> RunPlan:
    """Decide, per key and run, whether staging rows insert, update or are rejected.

    ``run_col`` orders the runs; ``None`` means staging is a single run.
    """
    keys = list(key)
    run = F.col(run_col) if run_col else F.lit(0)
    staged = (staging.where(key_is_complete(key))
              .groupBy(*keys, run.alias(RUN))
              .agg(F.count(F.lit(1)).alias("cnt"),
                   F.first(_measures_struct()).alias("m")))
    held = (target.where(key_is_complete(key)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("h")))
    w = Window.partitionBy(*keys)
    decided = (staged.join(held, keys, "left")
               .withColumn("h", F.coalesce("h", F.lit(0)))
               .withColumn("first_run", F.min(RUN).over(w))
               .withColumn("kind",
                           F.when((F.col("h") == 0) & (F.col(RUN) == F.col("first_run")),
                                  F.lit(INSERT))
                           .when(F.col("cnt") == 1, F.lit(UPDATE))
                           .otherwise(F.lit(REJECT)))
               .withColumn("n0", F.max(F.when(F.col("kind") == INSERT, F.col("cnt"))).over(w)))
    is_update = F.col("kind") == UPDATE
    state = (decided.groupBy(*keys)
             .agg(F.first("h").alias("h"), F.min("first_run").alias("first_run"),
                  F.max_by(F.when(is_update, F.col("m")), F.when(is_update, F.col(RUN)))
                  .alias("upd")))
    return RunPlan(decided.drop("m"), state)


def _apply_update(rows: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        if c in MEASURES:
            out.append(F.when(F.col("upd").isNotNull(), F.col(f"upd.{c}"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def apply_runs(target: DataFrame, staging: DataFrame, key: tuple[str, ...] = KEY_DAILY,
               run_col: str | None = "run_date", plan: RunPlan | None = None) -> DataFrame:
    """The target after applying every staging run in ascending ``run_col``.

    Output columns are the target's; appended rows keep their own stamps.
    The per-key state is joined back to the target (broadcast when its checked
    size allows); target rows of keys no run touched pass through unchanged.
    """
    keys = list(key)
    columns = target.columns
    plan = plan or plan_runs(target, staging, key, run_col)
    state = (plan.key_state.where(F.col("upd").isNotNull())
                               .select(*keys, "upd"))
    kept_and_updated = _apply_update(target.join(state, keys, "left"), columns)

    run = F.col(run_col) if run_col else F.lit(0)
    first_rows = plan.key_state.where(F.col("h") == 0).select(*keys, "first_run", "upd")
    new_keys = (staging.where(key_is_complete(key)).withColumn(RUN, run)
                .join(first_rows, keys, "inner")
                .where(F.col(RUN) == F.col("first_run")))
    appended = _apply_update(new_keys, columns)
    orphans = staging.where(~key_is_complete(key)).select(*columns)
    return kept_and_updated.unionByName(appended).unionByName(orphans)


def rejected_rows(staging: DataFrame, plan: RunPlan, key: tuple[str, ...] = KEY_DAILY,
                  run_col: str | None = "run_date") -> DataFrame:
    """Staging rows left out because their key was ambiguous in their run."""
    keys = list(key)
    run = F.col(run_col) if run_col else F.lit(0)
    rejects = plan.decisions.where(F.col("kind") == REJECT).select(*keys, RUN)
    return (staging.withColumn(RUN, run).join(rejects, [*keys, RUN], "left_semi").drop(RUN))


def run_counts(target: DataFrame, staging: DataFrame, plan: RunPlan,
               key: tuple[str, ...] = KEY_DAILY, run_col: str = "run_date") -> DataFrame:
    """Per run: batch rows and rows inserted, updated, kept and rejected.

    ``updated`` counts target rows that received new measures (every stored
    row of an updated key); ``kept`` counts stored rows the run left alone.
    """
    d = plan.decisions
    stored = F.when(F.col("h") > 0, F.col("h")).otherwise(F.col("n0"))
    per_run = d.groupBy(F.col(RUN).alias(run_col)).agg(
        F.sum(F.when(F.col("kind") == INSERT, F.col("cnt")).otherwise(0)).alias("ins_keyed"),
        F.sum(F.when(F.col("kind") == UPDATE, stored).otherwise(0)).alias("updated"),
        F.sum(F.when(F.col("kind") == REJECT, F.col("cnt")).otherwise(0)).alias("rejected"))
    batch = staging.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(~key_is_complete(key)).alias("orphans"))
    # the target's row count is one number (Parquet answers it from footers)
    joined = (batch.join(per_run, run_col, "left")
              .withColumn("target_rows", F.lit(target.count()))
              .fillna(0, ["ins_keyed", "updated", "rejected"])
              .withColumn("inserted", F.col("orphans") + F.col("ins_keyed")))
    # one row per run: the running total of earlier inserts is a small window
    earlier = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("target_rows") + F.coalesce(F.sum("inserted").over(earlier), F.lit(0))
    return joined.select(
        run_col,
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        (before - F.col("updated")).cast("bigint").alias("kept"),
        F.col("rejected").cast("bigint").alias("rejected"))


def symbol_counts(staging: DataFrame, plan: RunPlan, key: tuple[str, ...] = KEY_DAILY,
                  run_col: str = "run_date") -> DataFrame:
    """Per run and symbol: target rows that the run appends, and those it gives new measures."""
    by = [run_col, key[0]]
    d = plan.decisions.withColumnRenamed(RUN, run_col)
    stored = F.when(F.col("h") > 0, F.col("h")).otherwise(F.col("n0"))
    keyed = d.select(*by, F.when(F.col("kind") == INSERT, F.col("cnt")).otherwise(0).alias("inserted"),
                     F.when(F.col("kind") == UPDATE, stored).otherwise(0).alias("updated"))
    orphans = staging.where(~key_is_complete(key)).select(*by, F.lit(1).alias("inserted"), F.lit(0).alias("updated"))
    return keyed.unionByName(orphans).groupBy(*by).agg(F.sum("inserted").alias("inserted"),
                                                       F.sum("updated").alias("updated"))


def update_matched(target: DataFrame, staging: DataFrame,
                   key: tuple[str, ...] = KEY_DAILY) -> DataFrame:
    """Target rows whose key equals exactly one staging row's key, with that
    row's measures and the target's own stamp and key."""
    keys = list(key)
    single = (staging.where(key_is_complete(key)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("cnt"), F.first(_measures_struct()).alias("upd"))
              .where(F.col("cnt") == 1).select(*keys, "upd"))
    matched = target.join(single, keys, "inner")
    return _apply_update(matched, target.columns)


def insert_missing(target: DataFrame, staging: DataFrame,
                   key: tuple[str, ...] = KEY_DAILY) -> DataFrame:
    """Staging rows whose key no target row has (null parts never match)."""
    keys = list(key)
    held = target.where(key_is_complete(key)).select(*keys)
    return staging.join(held, keys, "left_anti").select(*staging.columns)


def without_stored_appends(target: DataFrame, staging: DataFrame, key: tuple[str, ...] = KEY_DAILY) -> DataFrame:
    """``staging`` without the rows with an incomplete key that ``target`` holds already, each as often as it
    does.  Merging appends such rows every time; without them, a load can be repeated."""
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in target.columns]
    held = (target.where(~key_is_complete(key)).groupBy(*target.columns).agg(F.count(F.lit(1)).alias("held"))
            .select("held", *[F.col(c).alias(f"held_{c}") for c in target.columns]))
    copy = F.row_number().over(Window.partitionBy(*target.columns).orderBy(F.lit(1)))
    new = staging.where(~key_is_complete(key)).withColumn("copy", copy).join(held, same, "left").where(
        F.col("copy") > F.coalesce("held", F.lit(0)))
    return staging.where(key_is_complete(key)).unionByName(new.select(*staging.columns))


def merge_preview(target: DataFrame, staging: DataFrame, key: tuple[str, ...] = KEY_DAILY,
                  by: str = "event_date") -> DataFrame:
    """Per ``by`` value (null included): rows one merge would update, insert,
    keep and reject, without writing anything."""
    keys = list(key)
    plan = plan_runs(target, staging, key, None)
    upd_keys = plan.key_state.where(F.col("upd").isNotNull()).select(*keys, F.lit(1).alias("u"))
    t = (target.join(upd_keys, keys, "left")
         .select(F.col(by), F.when(F.col("u").isNotNull(), 1).otherwise(0).alias("updated"),
                 F.lit(0).alias("inserted"),
                 F.when(F.col("u").isNull(), 1).otherwise(0).alias("kept"),
                 F.lit(0).alias("rejected")))
    kinds = plan.decisions.select(*keys, "kind")
    s = (staging.join(kinds, keys, "left")
         .select(F.col(by), F.lit(0).alias("updated"),
                 F.when(F.col("kind").isNull() | (F.col("kind") == INSERT), 1).otherwise(0)
                 .alias("inserted"),
                 F.lit(0).alias("kept"),
                 F.when(F.col("kind") == REJECT, 1).otherwise(0).alias("rejected")))
    return (t.unionByName(s).groupBy(by)
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("updated", "inserted", "kept", "rejected")]))
