"""Interval, lookback and as-of joins against ISO weeks, expressed as equi-joins.

Every temporal rule of the weekly features ("covers the week", "overlaps the week", "in the four
weeks before", "latest on or before the week's end") selects a *contiguous run of week indices* for
one input row. The functions here give each row that run as a *span*, ``first_week`` to ``last_week``.
Spans are shuffled as they are, one row each; ``expand_weeks`` turns them into weeks where they are
used, so that a range or theta join becomes a plain grouping or equi-join on (patient, week_idx).
``expand_runs`` does the same with runs of weeks in which nothing changes, which are far fewer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import ceil_div7, day_offset, floor_div7, monday_of, week_columns

PATIENT = ("practice_id", "patient_id")


@dataclass(frozen=True)
class WeekSet:
    """A set of ISO weeks, addressed by index from the Monday ``base``.

    ``indices`` lists the selected weeks (sorted); ``n_weeks`` bounds the index range. A backfill
    selects a contiguous run; an increment may select any subset, such as gaps.
    """

    base: dt.date
    n_weeks: int
    indices: tuple[int, ...]
    lookback_days: int = 84

    @classmethod
    def between(cls, first_year_week: int, last_year_week: int | None, lookback_days: int = 84):
        base = monday_of(first_year_week)
        if last_year_week is None or last_year_week < first_year_week:
            return cls(base, 0, (), lookback_days)
        n = (monday_of(last_year_week) - base).days // 7 + 1
        return cls(base, n, tuple(range(n)), lookback_days)

    def subset(self, indices: Sequence[int]) -> "WeekSet":
        keep = tuple(sorted({i for i in indices if 0 <= i < self.n_weeks}))
        return WeekSet(self.base, self.n_weeks, keep, self.lookback_days)

    def index_of(self, year_week: int) -> int:
        return (monday_of(year_week) - self.base).days // 7

    @property
    def contiguous(self) -> bool:
        return not self.indices or self.indices == tuple(range(self.indices[0], self.indices[-1] + 1))

    @property
    def lo(self) -> int:
        return self.indices[0] if self.indices else 0

    @property
    def hi(self) -> int:
        return self.indices[-1] if self.indices else -1

    def calendar(self, spark: SparkSession) -> DataFrame:
        """One row per selected week: index, ISO year and week, ``yyyyww`` and its dates."""
        if self.contiguous:
            ids = spark.range(self.lo, self.hi + 1, 1, 1)
        else:
            ids = spark.createDataFrame([(i,) for i in self.indices], "id long")
        idx = F.col("id").cast("int")
        cols = week_columns(idx, self.base, self.lookback_days)
        return ids.select(idx.alias("week_idx"), *[c.alias(k) for k, c in cols.items()])

    def with_week_columns(self, df: DataFrame, *names: str) -> DataFrame:
        """Add calendar attributes of ``week_idx`` computed in place, without a join."""
        cols = week_columns(F.col("week_idx"), self.base, self.lookback_days)
        return df.withColumns({n: cols[n] for n in names})

    def week_start(self) -> Column:
        return F.date_add(F.lit(self.base), F.col("week_idx") * 7)

    def week_end(self) -> Column:
        return F.date_add(self.week_start(), 6)

    def lookback_start(self) -> Column:
        return F.date_sub(self.week_start(), self.lookback_days)


def week_span(df: DataFrame, weeks: WeekSet, lo: Column, hi: Column) -> DataFrame:
    """Add the span ``[lo, hi]``, cut to the selected weeks; rows whose span is empty vanish."""
    return df.withColumns({
        "first_week": F.greatest(lo, F.lit(weeks.lo)), "last_week": F.least(hi, F.lit(weeks.hi)),
    }).where("first_week <= last_week")


def expand_weeks(spans: DataFrame, weeks: WeekSet) -> DataFrame:
    """One row per span and selected week index in it."""
    inside = F.sequence("first_week", "last_week") if weeks.contiguous else F.filter(
        F.array(*map(F.lit, weeks.indices)), lambda w: w.between(F.col("first_week"), F.col("last_week")))
    return spans.withColumn("week_idx", F.explode(inside)).drop("first_week", "last_week")


def expand_runs(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per span and run of weeks in it, from ``week_idx`` to ``last_week``.

    Runs end wherever a span of the same ``keys`` begins or ends, so two spans share a run or do not meet in it.
    """
    same = Window.partitionBy(*keys)
    edges = F.array_union(F.collect_set("first_week").over(same), F.collect_set("_after").over(same))
    cut = spans.withColumn("_after", F.col("last_week") + 1).withColumn("_edges", F.sort_array(edges))
    begin, end = (F.array_position("_edges", F.col(c)).cast("int") for c in ("first_week", "_after"))
    return cut.withColumn("_run", F.explode(F.sequence(begin, end - 1))).withColumns({
        "week_idx": F.get("_edges", F.col("_run") - 1), "last_week": F.get("_edges", F.col("_run")) - 1,
    }).drop("first_week", "_after", "_edges", "_run")


def split_spans(spans: DataFrame, *weeks: Column) -> DataFrame:
    """Spans in two parts, the second from the given week on, where that lies inside; so for each of ``weeks``."""
    first, last = F.col("first_week"), F.col("last_week")

    def part(lo: Column, hi: Column) -> Column:
        return F.struct(lo.alias("first_week"), hi.alias("last_week"))

    for week in weeks:
        parts = F.when((week > first) & (week <= last), F.array(part(first, week - 1), part(week, last))).otherwise(
            F.array(part(first, last)))
        spans = spans.withColumn("_part", F.explode(parts)).withColumns(
            {c: F.col(f"_part.{c}") for c in ("first_week", "last_week")}).drop("_part")
    return spans


def week_ending_from(day: Column, weeks: WeekSet) -> Column:
    """The first week whose Sunday is ``day`` or later."""
    return ceil_div7(day_offset(day, weeks.base) - 6)


def weeks_of_day(df: DataFrame, weeks: WeekSet, day: Column, before: int, after: int) -> DataFrame:
    """Span of weeks whose window [week_start - ``before`` days, week_end + ``after`` days] holds ``day``."""
    d = day_offset(day, weeks.base)
    # Week w holds it when 7w - before <= d <= 7w + 6 + after.
    return week_span(df, weeks, ceil_div7(d - 6 - after), floor_div7(d + before))


def weeks_covered(df: DataFrame, weeks: WeekSet, start: Column, end: Column | None,
                  start_lag_days: int = 0) -> DataFrame:
    """Span of weeks with ``start <= week_start - start_lag_days`` and ``end >= week_end`` (end NULL: open)."""
    s = day_offset(start, weeks.base)
    lo = ceil_div7(s + start_lag_days)
    if end is None:
        hi = F.lit(weeks.hi)
    else:
        hi = F.coalesce(floor_div7(day_offset(end, weeks.base) - 6), F.lit(weeks.hi))
    return week_span(df, weeks, lo, hi)


def weeks_overlapped(df: DataFrame, weeks: WeekSet, start: Column, end: Column) -> DataFrame:
    """Span of weeks with ``start <= week_end`` and ``end >= week_start``."""
    lo = ceil_div7(day_offset(start, weeks.base) - 6)
    hi = floor_div7(day_offset(end, weeks.base))
    return week_span(df, weeks, lo, hi)


def asof_weeks(events: DataFrame, weeks: WeekSet, keys: Sequence[str], date_col: str,
               anchor_offset_days: int) -> DataFrame:
    """As-of spans of dated states: the weeks for which each is the latest on or before the week's anchor.

    ``events`` holds at most one row per (keys, date). The anchor of week w is its Monday plus
    ``anchor_offset_days`` (6: the Sunday; -84: the lookback start). Each state is valid from its
    date until the day before the next state of the same keys, which maps to a run of weeks; the
    window is partitioned by the keys, so no partition holds more than one patient's history.
    """
    events = events.withColumn(
        "_next_date", F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    )
    nxt = F.col("_next_date")
    d = day_offset(F.col(date_col), weeks.base)
    lo = ceil_div7(d - anchor_offset_days)
    hi = F.coalesce(
        floor_div7(day_offset(nxt, weeks.base) - 1 - anchor_offset_days), F.lit(weeks.hi)
    )
    return week_span(events, weeks, lo, hi).drop("_next_date")
