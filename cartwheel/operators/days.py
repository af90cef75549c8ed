"""Date-range predicates that limit an incremental update's table scan to the affected days."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.times import day, span
from cartwheel.schemas import TIME

_MAX_RANGES = 16


@dataclass(frozen=True)
class Days:
    """Inclusive epoch-day ranges that cover a batch. They may include days absent from it."""

    ranges: list[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "Days":
        """Collect the distinct days to the driver and split them into ranges at the widest gaps."""
        distinct_days = {
            row[0]
            for row in df.select(F.unix_date(day(time_column))).distinct().collect()
        }
        days = sorted(distinct_days - {None})
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in zip(days, days[1:])
            if next_day > prev_day + 1
        ]
        gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
        range_starts = days[:1] + [next_day for _, next_day in gaps]
        range_ends = [prev_day for prev_day, _ in gaps] + days[-1:]
        return cls(list(zip(range_starts, range_ends)), None in distinct_days)

    def hold(self, date_column: str) -> Column:
        """Build a predicate matching dates within the ranges, and nulls if the batch has any."""
        predicates = [
            F.col(date_column).between(
                _date_from_epoch_days(first), _date_from_epoch_days(last)
            )
            for first, last in self.ranges
        ]
        return reduce(
            or_,
            predicates,
            F.col(date_column).isNull() if self.has_null else F.lit(False),
        )

    def meet(
        self,
        start_column: str,
        end_column: str | None = None,
        margin: timedelta = timedelta(),
    ) -> Column:
        """Build a predicate matching timestamps or intervals within ``margin`` of any range."""
        overlaps = [
            (
                F.col(end_column or start_column)
                >= _date_from_epoch_days(first).cast(TIME) - span(margin)
            )
            & (
                F.col(start_column)
                < _date_from_epoch_days(last + 1).cast(TIME) + span(margin)
            )
            for first, last in self.ranges
        ]
        return reduce(or_, overlaps, F.lit(False))


def _date_from_epoch_days(epoch_days: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_days))
