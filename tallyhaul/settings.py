"""Report settings: the target partner and the date windows derived from the run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

REQUIRED_SETTINGS = ("country_code", "group_name", "data_start", "as_of")
REPORT_WEEKS = 4
CURRENT_DAYS = 7


class MissingSettingError(ValueError):
    """Raised when a required report setting is missing."""


@dataclass(frozen=True)
class ReportSettings:
    """Settings for one report run. All date windows derive from ``as_of``, so past runs are reproducible."""

    country_code: str
    group_name: str
    data_start: date
    as_of: date
    partner_display: str | None = None

    def __post_init__(self) -> None:
        missing = [name for name in REQUIRED_SETTINGS if getattr(self, name) is None]
        if missing:
            raise MissingSettingError(
                f"Missing required report setting: {', '.join(missing)}"
            )

    @property
    def display_name(self) -> str:
        """The name shown on the report. Defaults to the group name."""
        return self.group_name if self.partner_display is None else self.partner_display

    @property
    def data_end(self) -> date:
        """Last day of the last complete month."""
        return self.as_of - timedelta(days=self.as_of.day)

    @property
    def previous_month_start(self) -> date:
        """First day of the last complete month."""
        return self.data_end.replace(day=1)

    @property
    def weekly_start(self) -> date:
        """First Monday of the last four complete weeks."""
        return self.as_of - timedelta(days=self.as_of.weekday(), weeks=REPORT_WEEKS)

    @property
    def weekly_end(self) -> date:
        """Sunday of the last complete week. A run on a Sunday does not count the current week as complete."""
        return self.weekly_start + timedelta(weeks=REPORT_WEEKS, days=-1)

    @property
    def current_start(self) -> date:
        """First day of the lookback window for current quality metrics."""
        return self.as_of - timedelta(days=CURRENT_DAYS)


STANDARD_REPORT = ReportSettings(
    country_code="ua",
    group_name="PARTNER_A",
    data_start=date(2025, 9, 1),
    as_of=date(2026, 9, 13),
    partner_display="Partner A",
)
