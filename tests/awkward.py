"""Small source tables covering edge cases. All data, including the markup and malformed text, is synthetic.

The keys are skewed: one store, customer, reviewed order and resolved order each account for about a third of their
table. Every nullable column contains nulls, the catalogue has duplicate and conflicting rows, and values include ties.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyhaul.sources.schemas import MERCHANT_SPEND_COLUMNS, PLATFORM_SPEND_COLUMNS

STORE_COUNT, ORDER_COUNT = 60, 2400
NAMES = ["Alfa", "alfa", "Alfa ", "", "Їжак", "Żabia", "ｚ", "\U0001f950"]
COMMENTS = [
    "",
    "   ",
    "\t",
    "42",
    "cold soup",
    "Cold and LATE",
    "кур'єр запізнився",
    "świeże i ciepłe",
    "café fine",
    'said "no"\nthen \\ left',
    "</script><b>",
    "fine \U0001f44d",
]
EDGE_DAYS = [
    "2025-08-31",
    "2025-09-01",
    "2025-12-31",
    "2026-01-01",
    "2026-07-31",
    "2026-08-01",
    "2026-08-09",
]
EDGE_DAYS += ["2026-08-10", "2026-08-31", "2026-09-01", "2026-09-06", "2026-09-07"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def choice_or_null(*options):
        return None if rng.random() < 0.06 else rng.choice(options)

    def random_skewed_id(max_id: int):
        return choice_or_null(1, rng.randint(1, max_id), rng.randint(1, max_id))

    def random_date():
        recent_date = date(2026, 9, 13) - timedelta(days=rng.randrange(0, 120, 3))
        return choice_or_null(
            recent_date, recent_date, date.fromisoformat(rng.choice(EDGE_DAYS))
        )

    def random_timestamp(base_date: date | None, *offsets: timedelta):
        return base_date and datetime(
            base_date.year, base_date.month, base_date.day
        ) + rng.choice(offsets)

    def random_amount():
        return choice_or_null(0, 100, 100, -100, rng.randint(1, 90_000) / 100)

    def make_order(order_id: int) -> dict:
        provider_id = random_skewed_id(STORE_COUNT + 3)
        local_user_id = 10 + (provider_id or 0) * 2 + rng.randrange(9)
        flag_columns = (
            "is_honey_order",
            "is_bad_order",
            "is_late_delivery",
            "is_late_pickup",
        )
        amount_columns = (
            "provider_price_before_discount",
            "order_gmv",
            "total_refunded_amount",
            "demand_incentives_local",
        )
        return {
            "order_id": order_id,
            "order_reference_id": choice_or_null(f"R{order_id}"),
            "user_id": choice_or_null(
                1, 1, rng.randint(2, 4), local_user_id, local_user_id, local_user_id
            ),
            "provider_id": provider_id,
            "provider_name": choice_or_null(
                *[f"Store {provider_id}"] * 9, rng.choice(NAMES)
            ),
            "city_name": choice_or_null("Town", "Town", "TOWN"),
            "order_created_date": random_date(),
            "order_state": choice_or_null(
                *["delivered"] * 9, "failed", "Delivered", ""
            ),
            **{name: random_amount() for name in amount_columns},
            "order_gmv_eur": choice_or_null(
                0.0, 2.5, 2.5, 2.25, rng.randint(1, 160) / 8
            ),
            **{
                name: random_amount()
                for name in PLATFORM_SPEND_COLUMNS + MERCHANT_SPEND_COLUMNS
                if rng.random() < 0.1
            },
            "is_first_delivery_order": choice_or_null(*[False] * 5, True),
            **{name: choice_or_null(True, False, False) for name in flag_columns},
            "order_delivery_minutes": choice_or_null(
                30.0, 90.0, -0.5, 1440.0, rng.randint(0, 400) / 4
            ),
            "courier_delivery_time_min": choice_or_null(rng.randint(0, 100) / 4),
        }

    def make_store(provider_id: int) -> dict:
        return {
            "provider_id": provider_id,
            "provider_name": choice_or_null(*NAMES),
            "city_name": choice_or_null("Town", "Town", "Село"),
            "country_code": choice_or_null(*["ua"] * 6, "pl", "UA"),
            "group_name": choice_or_null(
                *["PARTNER_A"] * 5, "PARTNER_B", "partner_a", f"G{provider_id}"
            ),
            "provider_status": choice_or_null(*["active"] * 8, "Active"),
            "lifecycle_status": choice_or_null(*["ready_for_work"] * 8, "suspended"),
        }

    def make_metric() -> dict:
        base_date = random_date()
        metric_date = base_date and rng.choice(
            [base_date - timedelta(days=base_date.weekday())] * 3 + [base_date]
        )
        metrics = {}
        for name, values in {
            "acceptance": (0.5, 1.25),
            "active": (0.0, 0.875),
            "rating": (1.0, 4.5),
        }.items():
            metrics |= {
                f"{name}_value": choice_or_null(*values, rng.randint(0, 64) / 64),
                f"{name}_weight": choice_or_null(0, 2, 7, 40),
            }
        timestamp = random_timestamp(
            metric_date, *[timedelta(0)] * 4, timedelta(hours=10)
        )
        return {
            "provider_id": random_skewed_id(STORE_COUNT + 3),
            "metric_timestamp_local": timestamp,
            **metrics,
        }

    def make_review() -> dict:
        created_date = random_date()
        return {
            "order_id": random_skewed_id(ORDER_COUNT + 200),
            "provider_id": random_skewed_id(STORE_COUNT + 3),
            "rating_value": choice_or_null(0, 1, 1, 2, 3, 4, 5, 5, 6),
            "comment": choice_or_null(*COMMENTS),
            "created": choice_or_null(
                random_timestamp(
                    created_date,
                    timedelta(0),
                    timedelta(milliseconds=120),
                    timedelta(hours=25, microseconds=1),
                )
            ),
            "created_date": created_date,
            "ignore_rating": choice_or_null(*[False] * 5, None, True),
        }

    def make_resolution() -> dict:
        reason = choice_or_null(
            "store_closed",
            "Store_Closed",
            "item_unavailable",
            f"note {rng.randrange(30)}",
        )
        return {
            "order_id": random_skewed_id(ORDER_COUNT + 200),
            "reason": reason,
            "actor_type": choice_or_null("provider", "courier", ""),
        }

    def make_change(change_id: int) -> dict:
        order_id = random_skewed_id(300) or ORDER_COUNT + change_id
        is_deleted = rng.random() < 0.2
        changed_at = datetime(2026, 9, rng.randint(14, 17))
        payload = {"order_id": order_id} if is_deleted else make_order(order_id)
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "is_deleted": is_deleted,
            **payload,
        }

    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "country_code": choice_or_null("ua", "ua", "pl"),
            "group_name": choice_or_null(
                "PARTNER_A", "PARTNER_A", "PARTNER_B", 'O\'NO / "such"'
            ),
            "partner_display": choice_or_null("Партнер", None),
            "data_start": choice_or_null("2025-09-01", "2026-07-15", "2026-12-01"),
            "as_of": choice_or_null(
                "2026-09-13", "2026-09-07", "2026-08-01", "2028-02-29"
            ),
        }

    def make_campaign_booking() -> dict:
        first_day = random_date()
        return {
            "campaign_id": rng.randrange(40),
            "provider_id": random_skewed_id(STORE_COUNT + 3),
            "campaign_type": choice_or_null("am", "AM", "marketing"),
            "first_day": first_day,
            "last_day": choice_or_null(
                first_day and first_day + timedelta(days=rng.choice([-3, 6, 27]))
            ),
            "is_holdout": choice_or_null(True, False, False),
            "spend_eur": random_amount(),
        }

    def make_tag(review: dict) -> dict:
        return {
            "order_id": review["order_id"],
            "created": review["created"],
            "tag": choice_or_null("late", "late", "other"),
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    hot_order = {
        **make_order(1),
        "provider_id": 1,
        "order_state": "failed",
        "order_created_date": date(2026, 8, 12),
    }
    provider_ids = [*range(1, STORE_COUNT + 1), *range(1, 12), *[1] * 30]
    tables = {
        "orders_fact": [hot_order, *map(make_order, range(2, ORDER_COUNT + 1))],
        "stores_dim": with_duplicates(
            [make_store(provider_id) for provider_id in provider_ids]
        ),
        "order_resolution": with_duplicates([make_resolution() for _ in range(1200)]),
        "store_weekly_metrics": with_duplicates([make_metric() for _ in range(1200)]),
        "rating_history": with_duplicates([make_review() for _ in range(1200)]),
        "order_changes": with_duplicates(
            [make_change(change_id) for change_id in range(200)]
        ),
        "report_requests": [make_request(request_id) for request_id in range(-2, 14)],
        "campaign_calendar": with_duplicates(
            [make_campaign_booking() for _ in range(400)]
        ),
    }
    return tables | {
        "review_tags": with_duplicates(
            [make_tag(review) for review in tables["rating_history"][::3]]
        )
    }
