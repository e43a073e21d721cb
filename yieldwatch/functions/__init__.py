"""Column expressions shared by the operators; all run inside the JVM."""

from yieldwatch.functions.columns import (
    band_predicate,
    local_date,
    local_day_bounds,
    round_half_even,
    shorten_text,
    snapshot_instant,
    try_ratio,
    utc_date,
)
