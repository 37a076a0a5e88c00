"""Time series operators: sampling, forward fill and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from evenkeel.calendars import Calendar
from evenkeel.constants import SECONDS_PER_DAY
from evenkeel.functions.dates import unix_bounds, utc_date, utc_midnight
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.running import max_before, with_running
from evenkeel.operators.unions import union_all


def calendar_window(period_col: Column | str, by: Sequence[str] = ()) -> WindowSpec:
    """Build a window over a series with at most one row per ``by`` and date, week or epoch.

    The series is bounded by the date range regardless of data volume, so it fits in a single task.
    """
    return Window.partitionBy(*by).orderBy(period_col)


def value_days_later(value: Column, days: int, by: Sequence[str]) -> Column:
    """Return the value exactly ``days`` after this row's ``date``; null if there is no such row."""
    return F.max(value).over(
        calendar_window(unix_date("date"), by).rangeBetween(days, days)
    )


def sampling_grid(keys: DataFrame, calendar: Calendar) -> DataFrame:
    """Repeat each distinct row of ``keys`` for every sampled ``date``."""
    return keys.distinct().withColumn(
        "date", explode(lit(calendar.dates).cast("array<date>"))
    )


def sample_windows(
    df: DataFrame, calendar: Calendar, time: str, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Keep rows within ``seconds`` after UTC midnight of a sampled date, and add that ``date``."""
    if not 0 < seconds <= calendar.step_days * SECONDS_PER_DAY:
        raise ValueError(
            f"a window of {seconds} seconds does not fit the calendar's step"
        )
    start_ts, stop_ts = (
        utc_midnight(lit(day)) for day in (calendar.start, calendar.stop)
    )
    window_start, _ = unix_bounds("date")
    return (
        df.where((col(time) >= start_ts) & (col(time) < stop_ts))
        .withColumn("date", calendar.step_start(utc_date(time)))
        .where(unix_seconds(time) < window_start + seconds)
    )


def forward_fill_daily(
    df: DataFrame, date_col: str = "date", by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill a series to daily frequency, without extending past its last row.

    Entire rows are copied, so a null measurement stays null rather than taking an older value.
    """
    next_date = lead(date_col).over(calendar_window(date_col, by))
    num_days = coalesce(datediff(next_date, date_col), lit(1))
    return (
        df.withColumn("_days", num_days)
        .withColumn("_offset", explode(sequence(lit(0), col("_days") - 1)))
        .withColumn(date_col, date_add(date_col, col("_offset")))
        .drop("_days", "_offset")
    )


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time: str,
    arrival: str,
    max_age: timedelta,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest quote for its key at or before its ``time``.

    Quotes with the same timestamp are deduplicated by highest ``arrival``. The quote columns are
    null if the match is ``max_age`` old or older. Rows and quotes are unioned into one window, with
    bands that can split distinct rows sharing a timestamp, so neither a hot key nor a burst ends up
    in a single task. If ``df`` is expensive to compute, band boundaries can be sampled from its
    upstream ``source``, which must contain all of its columns.
    """
    payload_cols = [
        arrival,
        *(name for name in quotes.columns if name not in {*keys, time, arrival}),
    ]
    event_keys = [*keys, time]
    valid_quotes = filter_not_null(quotes, *event_keys).select(
        *event_keys, struct(time, *payload_cols).alias("_quote")
    )
    # Quotes have a null tiebreaker, so they sort before rows with the same timestamp.
    tiebreaker = xxhash64(*df.columns).alias("_turn")

    deduplicated_quotes = valid_quotes.groupBy(*event_keys).agg(
        F.max("_quote").alias("_quote")
    )
    events = union_all(df.select("*", tiebreaker), deduplicated_quotes)
    sample_source = union_all(
        (df if source is None else source).select(*event_keys, tiebreaker), valid_quotes
    )
    latest_quote = max_before(col("_quote"))
    timeline = with_running(
        events, keys, [time, "_turn"], sample_source, _latest=latest_quote
    )

    age_micros = unix_micros(time) - unix_micros(col("_latest")[time])
    matched_quote = when(
        age_micros < max_age // timedelta(microseconds=1), col("_latest")
    )
    return filter_not_null(timeline, "_turn").select(
        *df.columns, *(matched_quote[name].alias(name) for name in payload_cols)
    )
