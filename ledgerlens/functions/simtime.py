"""Simulated time: a transaction ``step`` is one hour counted from 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def _step(step) -> Column:
    return F.col(step) if isinstance(step, str) else step


def sim_day(step="step") -> Column:
    return (F.floor((_step(step) - 1) / HOURS_PER_DAY) + 1).cast("int")


def sim_week(step="step") -> Column:
    return (F.floor((_step(step) - 1) / HOURS_PER_WEEK) + 1).cast("int")


def hour_of_day(step="step") -> Column:
    return F.pmod(_step(step) - 1, F.lit(HOURS_PER_DAY)).cast("int")


def step_month(step="step", anchor: str = "2019-01-01", unit: str = "month") -> Column:
    """Calendar month a step maps to when steps are read from ``anchor``.

    ``unit="month"`` reads each step as one month (step 1 is the anchor month);
    ``unit="hour"`` adds ``step - 1`` hours to the anchor and truncates to the
    month.
    """
    s = _step(step)
    if unit == "month":
        return F.add_months(F.to_date(F.lit(anchor)), (s - 1).cast("int"))
    if unit == "hour":
        ts = F.to_timestamp(F.lit(anchor)) + F.make_dt_interval(hours=(s - 1).cast("int"))
        return F.trunc(ts.cast("date"), "month")
    raise ValueError(f"unknown step unit {unit!r}")
