"""Ranges of gas days."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """An inclusive range of gas days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"reversed period: it starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from two dates in yyyy-MM-dd or yyyyMMdd format."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def years(self) -> range:
        return range(self.start.year, self.end.year + 1)

    @property
    def month(self) -> str:
        """The yyyyMM label of the month in which the period starts."""
        return f"{self.start.year:04d}{self.start.month:02d}"

    def months(self) -> list[Period]:
        """Split the period by calendar month; the first and last may be partial months."""
        month_bounds = (
            (
                date(year, month, 1),
                date(year, month, calendar.monthrange(year, month)[1]),
            )
            for year in self.years
            for month in range(1, 13)
        )
        return [
            Period(max(month_start, self.start), min(month_end, self.end))
            for month_start, month_end in month_bounds
            if month_start <= self.end and month_end >= self.start
        ]

    def contains(self, date_column: str) -> Column:
        """Return whether ``date_column`` falls within the period."""
        return self.touched_by(date_column, date_column)

    def touched_by(self, start_column: str, end_column: str) -> Column:
        """Return whether an interval overlaps the period, bounds included; never true if a bound is null."""
        return expr(
            f"`{start_column}` <= DATE '{self.end}' AND `{end_column}` >= DATE '{self.start}'"
        )

    def day_array(self) -> Column:
        """Return all days of the period as one constant array, ready to be exploded."""
        return expr(f"sequence(DATE '{self.start}', DATE '{self.end}')")
