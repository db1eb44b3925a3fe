"""Registry of the library's jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from marketbars.plans import alerting, configs, ingest, loads, pipeline, quality, serde, trades
from marketbars.streaming import alerts as stream_alerts
from marketbars.streaming import loads as stream_loads
from marketbars.streaming import responses as stream_responses

_MODULES = (alerting, configs, ingest, loads, pipeline, quality, serde, trades,
            stream_alerts, stream_loads, stream_responses)
# helpers of the job modules that are not jobs themselves
_HELPERS = {"run_batch", "history", "write_audit", "clean_trades", "daily_bars_from_trades",
            "day_run_staging", "failure_status", "restore_batch", "target_from_history",
            "upsert_hourly", "read_hourly"}


def all_jobs() -> dict[str, Callable]:
    """Every public job function ``job(spark, folder, **params)`` by name."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", None) == module.__name__
                    and not name.startswith("_") and name not in _HELPERS
                    and name[0].islower()):
                jobs[name] = fn
    return jobs
