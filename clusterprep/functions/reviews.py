"""Per-review expressions: completeness, helpfulness ratio and time flags.

Time flags are computed from the epoch seconds by integer arithmetic, so they
follow the zone asked for (UTC by default) whatever the session time zone is.
1970-01-01 was a Thursday, hence the ``+ 3`` that makes Monday day 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clusterprep.functions.text import utf16_length

# The nine top-level fields of a review record, in schema order.
REVIEW_COLUMNS = ("asin", "helpful", "overall", "reviewText", "reviewTime",
                  "reviewerID", "reviewerName", "summary", "unixReviewTime")

REVIEW_SCHEMA = ("asin string, helpful array<bigint>, overall double, reviewText string, "
                 "reviewTime string, reviewerID string, reviewerName string, summary string, "
                 "unixReviewTime bigint")

SECONDS_PER_DAY = 86400
# Second of the day from which a time counts as afternoon (11:59:59).
PM_FROM_SECOND = 11 * 3600 + 59 * 60 + 59
# First and last second of the years 1 to 9999, for which time zone rules are looked up.
ZONED_SECONDS = (-62_135_596_800, 253_402_300_799)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_missing_field(columns=REVIEW_COLUMNS) -> Column:
    """True when none of ``columns`` is null (only top-level nulls count)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def helpful_pair_ok(helpful="helpful") -> Column:
    """True when ``helpful`` has two or more elements and the first two are non-null."""
    h = _col(helpful)
    return (F.size(h) >= 2) & F.get(h, 0).isNotNull() & F.get(h, 1).isNotNull()


def finite_rating(overall="overall") -> Column:
    """True when the rating is a finite number; one that is not would spoil the scaling of all others."""
    return F.abs(_col(overall)) < F.lit(float("inf"))


def usable_review() -> Column:
    """A review that can be turned into features: complete, with a finite rating and a usable vote pair."""
    return no_missing_field() & finite_rating() & helpful_pair_ok()


def pair_ratio(pair="helpful") -> Column:
    """``pair[0] / pair[1]`` as a double; 0.0 for a zero divisor.

    Null when the pair is null, shorter than two, or has a null among its
    first two elements. Not capped at 1.
    """
    p = _col(pair)
    num, den = F.get(p, 0).cast("double"), F.get(p, 1).cast("double")
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.lit(0.0))
            .otherwise(num / den))


def local_seconds(ts, tz: str = "UTC") -> Column:
    """What clocks in ``tz`` showed at epoch seconds ``ts``, as seconds since 1970-01-01 00:00:00 on those clocks.

    Daylight saving time and past rules of the zone are taken into account.
    Times outside the years 1 to 9999 get the offset of the nearest of them.
    """
    t = _col(ts)
    if tz == "UTC":
        return t
    ruled = F.greatest(F.lit(ZONED_SECONDS[0]), F.least(F.lit(ZONED_SECONDS[1]), t))
    return t + F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(ruled), tz)) - ruled


def _second_of_day(ts) -> Column:
    return F.pmod(_col(ts), F.lit(SECONDS_PER_DAY))


def _monday_based_weekday(ts) -> Column:
    t = _col(ts)
    days = (t - _second_of_day(t)) / F.lit(SECONDS_PER_DAY)
    return F.pmod(days.cast("bigint") + F.lit(3), F.lit(7))


def is_weekday(ts, tz: str = "UTC") -> Column:
    """1.0 when the date in ``tz`` at epoch seconds ``ts`` is Monday to Friday, else 0.0."""
    return (_monday_based_weekday(local_seconds(ts, tz)) < 5).cast("double")


def is_weekend(ts, tz: str = "UTC") -> Column:
    """1.0 on Saturday and Sunday in ``tz``, else 0.0."""
    return (_monday_based_weekday(local_seconds(ts, tz)) >= 5).cast("double")


def is_am(ts, tz: str = "UTC") -> Column:
    """1.0 strictly before 11:59:59 in ``tz``, else 0.0 (11:59:59 itself is afternoon)."""
    return (_second_of_day(local_seconds(ts, tz)) < PM_FROM_SECOND).cast("double")


def is_pm(ts, tz: str = "UTC") -> Column:
    """1.0 from 11:59:59 in ``tz`` on, else 0.0."""
    return (_second_of_day(local_seconds(ts, tz)) >= PM_FROM_SECOND).cast("double")


def review_length(text="reviewText") -> Column:
    """Review length in UTF-16 code units, as Java's ``String.length`` counts it."""
    return utf16_length(text)
