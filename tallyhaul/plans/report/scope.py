"""The stores and date ranges covered by each report.

Sections are written against a :class:`ReportScope`, so the same code computes one report or a batch in a single pass
over the fact tables. Sections aggregate by partner and period first, then fan the totals out to individual reports.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName, named
from tallyhaul.functions.conditions import is_live_store
from tallyhaul.functions.measures import COPIES
from tallyhaul.functions.periods import day_label, month_label, month_of, week_of
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.sizing import fits_broadcast
from tallyhaul.operators.windows import top_n_per_group
from tallyhaul.plans.catalogue import PARTNER_KEYS
from tallyhaul.settings import ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

REQUEST_ID = "request_id"
PARTNER_NO = "partner_no"
PERIOD_KEYS = (PARTNER_NO, "grain", "period_start")
MAX_REQUESTS = 10_000


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range whose bounds are given as :class:`ReportSettings` attribute names.

    Timestamps are compared with the bounds at midnight, so later times on the last day are excluded.
    """

    name: str
    first: str
    last: str | None
    period_of: Callable[[ColumnOrName], Column] = month_of


MONTHLY = DateRange("monthly", "data_start", "data_end")
WEEKLY = DateRange("weekly", "weekly_start", "weekly_end", week_of)
PREVIOUS_MONTH = DateRange("previous_month", "previous_month_start", "data_end")
CURRENT = DateRange("current", "current_start", None)

_DATE_BOUNDS = (
    "data_start",
    "data_end",
    "weekly_start",
    "weekly_end",
    "previous_month_start",
    "current_start",
)


def period_label() -> Column:
    """Format ``period_start`` as a month label for the monthly grain and as a day label otherwise."""
    is_monthly = F.col("grain") == MONTHLY.name
    return F.when(is_monthly, month_label("period_start")).otherwise(
        day_label("period_start")
    )


class ReportScope:
    """The source tables and the reports to compute from them, keyed by request ID."""

    def __init__(self, sources: Sources, reports: Mapping[int, ReportSettings]) -> None:
        if not 0 < len(reports) <= MAX_REQUESTS:
            raise ValueError(
                f"One pass computes from 1 to {MAX_REQUESTS} reports, not {len(reports)}"
            )
        self.sources = sources
        self.reports = dict(reports)
        self._partners = list(dict.fromkeys(zip(*map(self._values, PARTNER_KEYS))))

    @cached_property
    def requests(self) -> DataFrame:
        """One row per report, with its partner, display name and window bounds."""
        columns = {
            name: self._values(name)
            for name in (*PARTNER_KEYS, "display_name", *_DATE_BOUNDS)
        }
        id_columns = {REQUEST_ID: list(self.reports), PARTNER_NO: self._partner_numbers}
        return self.sources.spark.createDataFrame(pa.table(id_columns | columns))

    def catalogue(self, live: bool = False) -> DataFrame:
        """Return the in-scope partners' catalogue rows, including duplicates. If ``live``, keep only live stores."""
        stores = (
            self.sources.stores.filter(is_live_store()) if live else self.sources.stores
        )
        if len(self._partners) > 1:
            # Safe to broadcast: at most MAX_REQUESTS narrow rows.
            partners = pa.table(
                [*zip(*self._partners), range(len(self._partners))],
                [*PARTNER_KEYS, PARTNER_NO],
            )
            return stores.join(
                F.broadcast(self.sources.spark.createDataFrame(partners)),
                list(PARTNER_KEYS),
            )
        ((country, group),) = self._partners
        stores = stores.filter(
            (F.col("country_code") == country) & (F.col("group_name") == group)
        )
        return stores.withColumn(PARTNER_NO, F.lit(0).cast("long"))

    def facts(
        self,
        df: DataFrame,
        time_col: str,
        *ranges: DateRange,
        live: bool = False,
        amounts: Sequence[str] = (),
    ) -> DataFrame:
        """Filter ``df`` to each partner's stores and the widest bounds of ``ranges``, adding the ``copies`` weight.

        If ``time_col`` is a date, pass the columns that will only be summed as ``amounts``. When the stores are too
        large to broadcast, these are pre-aggregated by store and period so that the join shuffles only totals.
        """
        df = df.filter(self._within_any(time_col, *ranges))
        stores = self._stores(live)
        if self._stores_fit_broadcast:
            return df.join(F.broadcast(stores), "provider_id")
        if amounts:
            return self._added_up(df, time_col, ranges, amounts).join(
                stores, "provider_id"
            )
        return skew_safe_join(df, stores, ["provider_id"])

    def condensed(
        self, df: DataFrame, date_col: str, *ranges: DateRange, amounts: Sequence[str]
    ) -> DataFrame:
        """Materialize totals by store and period, which sections covering ``ranges`` can reuse in place of ``df``."""
        df = df.filter(self._within_any(date_col, *ranges))
        stores = self._stores(live=False)
        if self._stores_fit_broadcast:
            df = df.join(F.broadcast(stores), "provider_id", "left_semi")
        return stash(self._added_up(df, date_col, ranges, amounts))

    def periods(
        self,
        df: DataFrame,
        date_col: str,
        *grains: DateRange,
        live: bool = False,
        amounts: Sequence[str] = (),
    ) -> DataFrame:
        """Return each :meth:`facts` row once per period containing its date, with ``grain`` and ``period_start``.

        Each mid-month ``data_start`` of a partner adds a separate partial period from that date to the month's end.
        """
        facts = self.facts(df, date_col, *grains, live=live, amounts=amounts)
        with_periods = _assign_periods(
            facts,
            date_col,
            {grain: self._within_any(date_col, grain) for grain in grains},
        )
        cutoffs: list[set[str]] = [set() for _ in self._partners]
        for partner_no, start in zip(self._partner_numbers, self._values("data_start")):
            if start.day > 1 and MONTHLY in grains:
                cutoffs[partner_no].add(str(start))
        if not any(cutoffs):
            return with_periods
        partner_cutoffs = F.get(
            F.from_json(
                F.lit(json.dumps(list(map(sorted, cutoffs)))), "array<array<date>>"
            ),
            PARTNER_NO,
        )
        starts = F.when(
            F.col("grain") == MONTHLY.name,
            F.array_append(partner_cutoffs, F.col("period_start")),
        )
        with_periods = with_periods.withColumn(
            "_start", F.explode(starts.otherwise(F.array("period_start")))
        )
        contains_date = F.col("_start").between(F.col("period_start"), F.col(date_col))
        return (
            with_periods.filter(contains_date)
            .drop("period_start")
            .withColumnRenamed("_start", "period_start")
        )

    def to_reports(self, totals: DataFrame, *grains: DateRange) -> DataFrame:
        """Fan out each partner's rows to its reports, adding ``request_id``.

        For rows derived from :meth:`periods`, pass their ``grains`` to keep only the periods each report covers.
        """
        start = F.col("period_start")

        def is_report_period(grain: DateRange) -> Column:
            has_valid_start = (start == grain.period_of(start)) | (
                start == self._bound(grain.first)
            )
            in_report = has_valid_start & self._within("period_start", grain)
            return (
                in_report
                if len(grains) == 1
                else in_report & (F.col("grain") == grain.name)
            )

        if len(self.reports) == 1:
            report_rows = totals.withColumn(
                REQUEST_ID, F.lit(next(iter(self.reports))).cast("long")
            )
        else:
            report_rows = totals.join(
                F.broadcast(
                    self.requests.select(PARTNER_NO, REQUEST_ID, *_DATE_BOUNDS)
                ),
                PARTNER_NO,
            )
        return (
            report_rows.filter(reduce(operator.or_, map(is_report_period, grains)))
            if grains
            else report_rows
        )

    def stamped(
        self, df: DataFrame, time_col: str, *ranges: DateRange, live: bool = False
    ) -> DataFrame:
        """Return each :meth:`facts` row once per report and date range containing its timestamp, with its period.

        Ranges end at midnight, so unlike dates, timestamps cannot be assigned to periods shared by all reports.
        """
        report_rows = self.to_reports(self.facts(df, time_col, *ranges, live=live))
        return _assign_periods(
            report_rows, time_col, {r: self._within(time_col, r) for r in ranges}
        )

    def first(
        self, df: DataFrame, order: Sequence[ColumnOrName], count: int
    ) -> DataFrame:
        """Return the top ``count`` rows per report, ranked by ``order``."""
        if len(self.reports) == 1:
            return df.orderBy(*order).limit(count)
        return top_n_per_group(df, [REQUEST_ID], order, count, "_place").drop("_place")

    @cached_property
    def _partner_numbers(self) -> list[int]:
        index_by_partner = {
            partner: index for index, partner in enumerate(self._partners)
        }
        return [
            index_by_partner[partner]
            for partner in zip(*map(self._values, PARTNER_KEYS))
        ]

    @cached_property
    def _stores_fit_broadcast(self) -> bool:
        """Whether the stores can be broadcast. Measured once for all sections, before catalogue deduplication."""
        return fits_broadcast(
            self.catalogue().select(PARTNER_NO, "provider_id", F.lit(1).alias(COPIES))
        )

    def _stores(self, live: bool) -> DataFrame:
        return (
            self.catalogue(live)
            .groupBy(PARTNER_NO, "provider_id")
            .agg(F.count("*").alias(COPIES))
        )

    def _added_up(
        self,
        df: DataFrame,
        date_col: str,
        ranges: Sequence[DateRange],
        amounts: Sequence[str],
    ) -> DataFrame:
        """Pre-aggregate rows that fall in the same periods for every report, keeping each group's earliest date."""
        periods = [
            F.when(self._within_any(date_col, r), r.period_of(date_col)) for r in ranges
        ]
        # Only data_start can fall mid-period, so the months it splits stay at daily grain.
        partial_months = [
            start.replace(day=1)
            for start in set(self._values("data_start"))
            if start.day > 1
        ]
        bucket = F.struct(
            *periods, F.when(month_of(date_col).isin(partial_months), F.col(date_col))
        ).alias("_stretch")
        keys = [name for name in df.columns if name not in (date_col, *amounts)]
        aggregations = [
            F.min(date_col).alias(date_col),
            *(F.sum(name).alias(name) for name in amounts),
        ]
        return df.groupBy(*keys, bucket).agg(*aggregations).drop("_stretch")

    def _within(self, time_col: str, date_range: DateRange) -> Column:
        """Check whether ``time_col`` is in ``date_range``, using the bounds of the row's own report."""
        return _in_date_range(
            time_col, self._bound(date_range.first), self._bound(date_range.last)
        )

    def _within_any(self, time_col: str, *ranges: DateRange) -> Column:
        """Match any of ``ranges`` at its widest across reports, using literals to prune files before any join."""
        predicates = (
            _in_date_range(
                time_col, self._literal(min, r.first), self._literal(max, r.last)
            )
            for r in ranges
        )
        return reduce(operator.or_, predicates)

    def _values(self, name: str) -> list:
        return [getattr(settings, name) for settings in self.reports.values()]

    def _bound(self, name: str | None) -> Column | None:
        return (
            F.col(name) if name and len(self.reports) > 1 else self._literal(min, name)
        )

    def _literal(self, agg_func: Callable, bound: str | None) -> Column | None:
        return None if bound is None else F.lit(agg_func(self._values(bound)))


def _assign_periods(
    df: DataFrame, time_col: str, conditions: Mapping[DateRange, Column]
) -> DataFrame:
    """Return each row once per date range whose condition it meets, adding ``grain`` and ``period_start``."""
    if len(conditions) == 1:
        ((grain, condition),) = conditions.items()
        return df.filter(condition).withColumns(
            {"grain": F.lit(grain.name), "period_start": grain.period_of(time_col)}
        )
    starts = {
        grain.name: F.when(condition, grain.period_of(time_col))
        for grain, condition in conditions.items()
    }
    period_structs = [
        F.struct(*named(grain=F.lit(name), period_start=start))
        for name, start in starts.items()
    ]
    return df.select("*", F.inline(F.array(*period_structs))).filter(
        F.col("period_start").isNotNull()
    )


def _in_date_range(time_col: str, start: Column, end: Column | None) -> Column:
    return (
        F.col(time_col) >= start if end is None else F.col(time_col).between(start, end)
    )
