"""Season, time-of-day, year and calendar-day labels from the text date and time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _leading_int(col: Column, sep: str) -> Column:
    """The integer before the first ``sep``, surrounding spaces ignored; null if absent."""
    head = F.trim(F.substring_index(col, sep, 1))
    return F.when((F.instr(col, sep) > 0) & head.rlike(r"^[+-]?[0-9]+\z"), head.try_cast("int"))


def season(accidentdate: Column) -> Column:
    """Months 3-5 spring, 6-8 summer, 9-11 fall, 12, 1 and 2 winter; otherwise null."""
    m = _leading_int(accidentdate, "/")
    return (F.when(m.between(3, 5), "spring")
            .when(m.between(6, 8), "summer")
            .when(m.between(9, 11), "fall")
            .when((m == 12) | m.between(1, 2), "winter"))


def time_of_day(accidenttime: Column) -> Column:
    """Hours 5-11 morning, 12-15 afternoon, 16-21 evening, 22-23 and 0-4 latenight; otherwise null."""
    h = _leading_int(accidenttime, ":")
    return (F.when(h.between(5, 11), "morning")
            .when(h.between(12, 15), "afternoon")
            .when(h.between(16, 21), "evening")
            .when(h.between(22, 23) | h.between(0, 4), "latenight"))


def year_text(accidentdate: Column) -> Column:
    """The text after the last '/', or the whole value when there is none."""
    return F.substring_index(accidentdate, "/", -1)


def accident_day(accidentdate: Column) -> Column:
    """The calendar date written as M/D/YYYY or YYYY-MM-DD (spaces trimmed); null otherwise.

    Impossible dates such as 2/30/2015 give null.
    """
    t = F.trim(accidentdate)
    # Reading a date by a pattern takes many times as long as casting one in ISO order.
    us_day = F.concat_ws("-", F.substring_index(t, "/", -1), F.substring_index(t, "/", 1),
                         F.substring_index(F.substring_index(t, "/", 2), "/", -1)).try_cast("date")
    return (F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), us_day)
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date")))
