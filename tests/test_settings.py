"""Test report settings and the reporting windows, which depend only on the as-of date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhaul.plans.report.run_days import reporting_windows
from tallyhaul.settings import REQUIRED_SETTINGS, STANDARD_REPORT, MissingSettingError
from tests.support import order

DATE_BOUNDS = (
    "previous_month_start",
    "data_end",
    "weekly_start",
    "weekly_end",
    "current_start",
)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2026-09-13", "2026-08-01 2026-08-31 2026-08-10 2026-09-06 2026-09-06"),
        ("2026-09-14", "2026-08-01 2026-08-31 2026-08-17 2026-09-13 2026-09-07"),
        ("2026-01-01", "2025-12-01 2025-12-31 2025-12-01 2025-12-28 2025-12-25"),
        ("2028-02-29", "2028-01-01 2028-01-31 2028-01-31 2028-02-27 2028-02-22"),
        ("2028-03-01", "2028-02-01 2028-02-29 2028-01-31 2028-02-27 2028-02-23"),
    ],
)
def test_windows_at_calendar_boundaries(as_of, expected):
    report = replace(STANDARD_REPORT, as_of=date.fromisoformat(as_of))
    assert [str(getattr(report, bound)) for bound in DATE_BOUNDS] == expected.split()


@settings(database=None, deadline=None)
@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_windows_cover_only_complete_weeks_and_months(as_of):
    report = replace(STANDARD_REPORT, as_of=as_of)
    assert (
        report.weekly_start.weekday(),
        (report.weekly_end - report.weekly_start).days,
    ) == (0, 27)
    assert 1 <= (as_of - report.weekly_end).days <= 7
    assert report.data_end + timedelta(days=1) == as_of.replace(day=1)


@pytest.mark.parametrize("name", REQUIRED_SETTINGS)
def test_missing_setting_error_includes_setting_name(name):
    with pytest.raises(MissingSettingError, match=name):
        replace(STANDARD_REPORT, **{name: None})


def test_display_name_falls_back_to_group_name():
    assert replace(STANDARD_REPORT, partner_display=None).display_name == "PARTNER_A"


def test_spark_reporting_windows_match_report_settings(spark, tables):
    days = [date(2027, 12, 20) + timedelta(days=offset) for offset in range(80)]
    rows = reporting_windows(
        spark, tables(orders_fact=[order(day=day) for day in days])
    ).collect()
    assert sorted(row.as_of for row in rows) == days
    for row in rows:
        report = replace(STANDARD_REPORT, as_of=row.as_of)
        assert [row[bound] for bound in DATE_BOUNDS] == [
            getattr(report, bound) for bound in DATE_BOUNDS
        ]
