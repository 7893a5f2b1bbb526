"""Hour ranges used to prune stored batches without reading their data."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, collect_set, lit, timestamp_micros

from girowatch.functions.times import HOUR, to_micros, period_number

# Maximum number of time ranges in a filter. Beyond this, ranges separated by the shortest gaps are merged.
_FILTER_RANGES = 32


class Hours:
    """A set of hours since the epoch, as sorted, inclusive ``ranges``. The time span bounds the range count."""

    def __init__(self, ranges: Iterable[Sequence[int]]):
        self.ranges: list[list[int]] = []
        for first, last in sorted(map(tuple, ranges)):
            if self.ranges and first <= self.ranges[-1][1] + 1:
                self.ranges[-1][1] = max(self.ranges[-1][1], last)
            else:
                self.ranges.append([first, last])

    @staticmethod
    def covered(start: str, end: str) -> Column:
        """Return an aggregate of the distinct hour ranges spanned by the ``start`` and ``end`` columns."""
        return collect_set(array(period_number(start, HOUR), period_number(end, HOUR)))

    def overlaps(self, other: "Hours") -> bool:
        return any(
            first <= end and start <= last
            for first, last in self.ranges
            for start, end in other.ranges
        )

    def touch(self, start: str, end: str) -> Column:
        """Return a Parquet pushdown predicate for rows overlapping these hours. It may also match other rows."""
        ranges = self.ranges
        gaps = sorted(
            ([prev[1], curr[0]] for prev, curr in zip(ranges, ranges[1:])),
            key=lambda gap: gap[0] - gap[1],
        )

        def to_ts(hour: int) -> Column:
            return timestamp_micros(lit(hour * to_micros(HOUR)))

        merged = Hours(ranges + gaps[_FILTER_RANGES - 1 :]).ranges
        predicates = (
            (col(start) < to_ts(last + 1)) & (col(end) >= to_ts(first))
            for first, last in merged
        )
        return reduce(or_, predicates, lit(False))
