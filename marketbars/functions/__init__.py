"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from marketbars.functions.time import (
    epoch_ms_to_date, epoch_ms_to_timestamp, period_start, run_window_columns)
from marketbars.functions.values import (
    round_half_away_to_long, is_valid_print, is_nan_or_null, html_escape)
