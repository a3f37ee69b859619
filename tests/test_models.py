"""Tests for model accuracy on held-out data and for target leakage."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import batched, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhaul.models import (
    churn,
    delivery,
    forecast,
    holdouts,
    segments,
    sentiment,
    topics,
    uplift,
)
from tallyhaul.sources.tables import Sources
from tests.support import order, review, run_sql, store

AUGUST = date(2026, 8, 1)
FORECAST_START = date(2026, 8, 10)
DELIVERED_ORDERS_SQL = "FROM orders_fact WHERE order_state = 'delivered'"

# (query, prediction column, lower bound, upper bound) for each model.
PREDICTIONS = [
    (delivery.late_delivery_risk, "late_probability", 0, 1),
    (delivery.delivery_time_estimate, "predicted_minutes", 0, 240),
    (forecast.store_orders_forecast, "forecast_orders", 0, 1e6),
    (churn.user_churn_risk, "churn_probability", 0, 1),
    (sentiment.review_sentiment, "low_probability", 0, 1),
    (segments.store_segments, "segment", 0, 4),
    (topics.review_topics, "share_pct", 0, 100),
]


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Sources:
    return Sources.from_folder(spark, sample_dir)


def table(df, *index: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index)).sort_index() if index else pdf


def number(data_dir: str, sql: str) -> float:
    return run_sql(data_dir, sql)[0][0].as_py()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores[labels.notna()].rank()
    is_positive = labels.dropna().astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def override_from_day(
    start_date: date, column: str, value, date_column: str = "order_created_date"
) -> dict:
    return {
        column: F.when(F.col(date_column) >= start_date, F.lit(value)).otherwise(
            F.col(column)
        )
    }


def test_lateness_risk_beats_base_rate_without_target_leakage(
    spark, sample, sample_dir
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    risks = table(delivery.late_delivery_risk(spark, sample_dir), "order_id")
    assert len(risks) == number(
        sample_dir,
        f"SELECT count() {DELIVERED_ORDERS_SQL} AND order_created_date >= '{AUGUST}'",
    )
    assert area_under_curve(risks.is_late_delivery, risks.late_probability) >= 0.75
    base_rate = number(
        sample_dir,
        f"SELECT avg(is_late_delivery::INT) {DELIVERED_ORDERS_SQL} AND order_created_date < '{AUGUST}'",
    )
    labels = risks.is_late_delivery.astype(float)
    assert ((labels - risks.late_probability) ** 2).mean() < 0.9 * (
        (labels - base_rate) ** 2
    ).mean()

    relabeled_orders = sample.orders.withColumns(
        override_from_day(AUGUST, "is_late_delivery", True)
    )
    rescored = table(
        delivery.predict_lateness_risk(relabeled_orders, AUGUST), "order_id"
    )
    assert np.allclose(rescored.late_probability, risks.late_probability)


def test_delivery_estimates_beat_median_without_target_leakage(
    spark, sample, sample_dir
):
    estimates = table(delivery.delivery_time_estimate(spark, sample_dir), "order_id")
    actual_minutes = estimates.order_delivery_minutes.where(
        estimates.order_delivery_minutes.between(0, 240)
    )
    training_sql = f"{DELIVERED_ORDERS_SQL} AND order_created_date < '{AUGUST}' AND order_delivery_minutes BETWEEN 0 AND 240"
    median = number(sample_dir, f"SELECT median(order_delivery_minutes) {training_sql}")
    assert (actual_minutes - estimates.predicted_minutes).abs().mean() <= 0.85 * (
        actual_minutes - median
    ).abs().mean()

    relabeled_orders = sample.orders.withColumns(
        override_from_day(AUGUST, "order_delivery_minutes", 200.0)
    )
    rescored = table(
        delivery.predict_delivery_minutes(relabeled_orders, AUGUST), "order_id"
    )
    assert np.allclose(rescored.predicted_minutes, estimates.predicted_minutes)


def test_delivery_models_learn_simulated_store_and_weekday_effects(spark, tables):
    rng, orders = np.random.default_rng(6), []
    for offset in range(1, 141):
        day = AUGUST - timedelta(days=offset)
        for provider_id in (1, 2) * 3:
            minutes = (
                20
                * provider_id
                * (1.5 if day.weekday() == 4 else 1)
                * rng.lognormal(0, 0.3)
            )
            orders.append(
                order(
                    provider_id,
                    day,
                    order_delivery_minutes=minutes,
                    is_late_delivery=bool(minutes > 35),
                )
            )
    orders += [
        order(1, "2026-07-06", order_delivery_minutes=minutes)
        for minutes in (-5.0, 1440.0, None)
    ]
    scoring_cases = [
        (1, "2026-08-03"),
        (1, "2026-08-07"),
        (2, "2026-08-03"),
        (99, "2026-08-03"),
        (None, "2026-08-03"),
    ]
    data_dir = tables(
        orders_fact=orders
        + [
            order(*args, order_id=order_id)
            for order_id, args in enumerate(scoring_cases)
        ]
    )

    estimates = table(
        delivery.delivery_time_estimate(spark, data_dir), "order_id"
    ).predicted_minutes
    assert estimates.tolist() == pytest.approx([20, 30, 40, 28.3, 28.3], rel=0.1)
    risks = table(delivery.late_delivery_risk(spark, data_dir), "order_id")
    (
        fast_store_risk,
        friday_risk,
        slow_store_risk,
        unseen_store_risk,
        null_store_risk,
    ) = risks.late_probability
    assert fast_store_risk < 0.1 < friday_risk < 0.5 < slow_store_risk
    assert fast_store_risk < unseen_store_risk == null_store_risk < slow_store_risk


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample, sample_dir):
    forecasts = table(
        forecast.store_orders_forecast(spark, sample_dir), "provider_id", "week_start"
    )
    last_week = run_sql(
        sample_dir,
        f"""SELECT provider_id, count() FILTER (order_created_date >= '2026-08-03') AS orders {DELIVERED_ORDERS_SQL}
        AND provider_id IS NOT NULL AND order_created_date < '{FORECAST_START}' GROUP BY ALL""",
    ).to_pandas()
    assert len(forecasts) == 4 * len(last_week)
    naive_error = (
        (forecasts.actual_orders - last_week.set_index("provider_id").orders)
        .abs()
        .sum()
    )
    assert (
        forecasts.actual_orders - forecasts.forecast_orders
    ).abs().sum() <= 0.9 * naive_error

    training_orders = sample.orders.where(F.col("order_created_date") < FORECAST_START)
    history_only_forecasts = table(
        forecast.forecast_orders(training_orders, FORECAST_START),
        "provider_id",
        "week_start",
    )
    assert np.allclose(
        history_only_forecasts.forecast_orders, forecasts.forecast_orders
    )


def test_forecast_handles_steady_new_and_closed_stores(spark, tables):
    week_offsets_by_store = {1: range(0, 15), 2: [1], 3: range(2, 15)}
    orders = [
        order(provider_id, FORECAST_START - timedelta(weeks=weeks_ago))
        for provider_id, week_offsets in week_offsets_by_store.items()
        for weeks_ago in week_offsets
        for _ in range(10)
    ]
    forecasts = table(
        forecast.store_orders_forecast(spark, tables(orders_fact=orders)),
        "provider_id",
        "week_start",
    )
    assert forecasts.forecast_orders.tolist() == pytest.approx([10] * 8 + [0] * 4)
    assert forecasts.actual_orders.tolist() == [10] + [0] * 11


def test_churn_risk_meets_auc_and_calibration_thresholds_without_lookahead(
    spark, sample, sample_dir
):
    risks = table(churn.user_churn_risk(spark, sample_dir), "user_id")
    expected = run_sql(
        sample_dir,
        f"""SELECT user_id, count() FILTER (order_created_date BETWEEN '2026-06-15' AND '2026-08-09') AS recent_orders,
            count() FILTER (order_created_date BETWEEN '2026-08-10' AND '2026-09-06') = 0 AS churned
        {DELIVERED_ORDERS_SQL} AND user_id IS NOT NULL GROUP BY ALL HAVING recent_orders > 0 ORDER BY user_id""",
    ).to_pandas()
    assert risks[["recent_orders", "churned"]].equals(expected.set_index("user_id"))
    assert area_under_curve(risks.churned, risks.churn_probability) >= 0.75
    assert risks.churn_probability.mean() == pytest.approx(
        risks.churned.mean(), abs=0.05
    )

    training_orders = sample.orders.where(F.col("order_created_date") < FORECAST_START)
    history_only_risks = table(
        churn.predict_churn_risk(training_orders, FORECAST_START), "user_id"
    )
    assert np.allclose(history_only_risks.churn_probability, risks.churn_probability)


def test_churn_risk_separates_repeat_from_one_time_customers(spark, tables):
    def make_user_order(user_id, days_ago, state="delivered"):
        return order(
            day=FORECAST_START - timedelta(days=days_ago), state=state, user_id=user_id
        )

    repeat_orders = [
        make_user_order(user_id, days_ago)
        for user_id in range(30)
        for days_ago in range(user_id % 7 - 20, 100, 7)
    ]
    one_time_orders = [
        make_user_order(100 + days_ago, days_ago) for days_ago in range(0, 100)
    ]
    edge_cases = [
        make_user_order(None, 3),
        make_user_order(500, 3, "failed"),
        make_user_order(101, -3, "failed"),
        order(day=None, user_id=101),
    ]
    risks = table(
        churn.user_churn_risk(
            spark, tables(orders_fact=repeat_orders + one_time_orders + edge_cases)
        ),
        "user_id",
    )
    assert risks.index.tolist() == [*range(30), *range(101, 157)]
    assert (
        risks.churned.tolist()
        == (risks.churn_probability > 0.5).tolist()
        == [False] * 30 + [True] * 56
    )


def test_sentiment_learns_multilingual_tokens_and_scores_unrated_reviews(spark, tables):
    stars_by_text = {
        "усе холодне": 1,
        "zimne żarcie": 2,
        "усе смачно": 5,
        "świeże żarcie": 4,
        "12345": 3,
    }
    training_reviews = [
        review(stars=stars, comment=text, created="2026-06-30 12:00")
        for text, stars in stars_by_text.items()
    ] * 40
    scoring_reviews = [
        review(stars=stars, comment=text)
        for text, stars in {"ХОЛОДНЕ!": None, "Zimne": 0, "Смачно": 5}.items()
    ]
    scoring_reviews += [
        review(comment="\t"),
        review(comment="  "),
        review(comment="zimne", ignore_rating=True),
    ]
    scored = table(
        sentiment.review_sentiment(
            spark, tables(rating_history=training_reviews + scoring_reviews)
        ),
        "comment",
    )
    assert (scored.low_probability > 0.5).to_dict() == {
        "\t": False,
        "Zimne": True,
        "Смачно": False,
        "ХОЛОДНЕ!": True,
    }
    assert scored.is_low.tolist() == [False, None, False, None]


def test_sentiment_detects_complaints_from_text_only(spark, sample, sample_dir):
    scored = table(sentiment.review_sentiment(spark, sample_dir))
    assert area_under_curve(scored.is_low, scored.low_probability) >= 0.85
    scores_by_text = scored.groupby(scored.comment.str.lower()).low_probability
    assert scores_by_text.nunique().max() == 1

    cutoff_date = date(2026, 7, 1)
    relabeled_reviews = sample.reviews.withColumns(
        override_from_day(cutoff_date, "rating_value", 1, "created_date")
    )
    rescored = table(
        sentiment.predict_complaint_probabilities(relabeled_reviews, cutoff_date)
    )
    assert np.allclose(
        rescored.groupby(rescored.comment.str.lower()).low_probability.max(),
        scores_by_text.max(),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    stores = table(
        segments.store_segments(spark, str(data_root / scale)), "provider_id"
    )
    features = stores.drop(columns="segment").assign(
        total_placed=np.log(stores.total_placed)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(stores.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stores.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(stores)), stores.segment].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


def test_segments_recover_five_simulated_store_clusters(spark, tables):
    cluster_profiles = [
        {},
        {"state": "failed"},
        {"is_late_delivery": True},
        {"is_bad_order": True},
        {"day": None, "state": None},
    ]
    orders = [
        order(10 * cluster_id + store_index, **overrides)
        for cluster_id, overrides in enumerate(cluster_profiles)
        for store_index in range(4)
        for _ in range((200 if cluster_id == 4 else 20) + store_index)
    ]
    excluded_orders = [order(99) for _ in range(19)] + [order(None) for _ in range(20)]
    stores = table(
        segments.store_segments(spark, tables(orders_fact=orders + excluded_orders)),
        "provider_id",
    )
    assert sorted(stores.groupby(stores.index // 10).segment.agg(list)) == [
        [segment] * 4 for segment in range(5)
    ]
    assert stores.loc[11].drop("segment").tolist() == [21, 1, 0, 0]


def test_topics_group_untagged_theme_across_languages_and_ignore_markup(spark, tables):
    crash_comments = [
        "The app crashed </script><b>",
        "Застосунок завис",
        r"Aplikacja padła a\b\n",
    ]
    positive_comments = ["Lovely soup"] * 4
    store_dates = [
        (provider_id, f"2026-08-{day}")
        for provider_id in range(1, 5)
        for day in (10, 17, 24)
    ]
    reviews = [
        review(provider_id, 1 if comment in crash_comments else 5, comment, created)
        for index, (provider_id, created) in enumerate(store_dates)
        for comment in [
            *positive_comments,
            "<br>&nbsp;",
            "123",
            *(crash_comments if index % 3 == 0 else ["Neatly packed"]),
        ]
    ]
    themes = table(
        topics.review_topics(
            spark, tables(rating_history=reviews, stores_dim=[*map(store, range(1, 5))])
        )
    )
    assert {
        frozenset(row.wordings.split("; ")): row.mentions for row in themes.itertuples()
    } == {
        frozenset(["the app crashed", "застосунок завис", "aplikacja padła"]): 12,
        frozenset(["lovely soup"]): 48,
        frozenset(["neatly packed"]): 8,
    }


def test_small_partner_themes_are_retained_with_large_vocabulary(spark, tables):
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrstvwx", repeat=3)]
    noise_reviews = [
        review(2, comment=" ".join(word_batch)) for word_batch in batched(words, 3)
    ] * 3
    partner_comments = ["rude courier", "zimne jedzenie", "refund refused"]
    reviews = noise_reviews + [
        review(stars=1, comment=comment) for comment in partner_comments
    ]
    data_dir = tables(
        rating_history=reviews, stores_dim=[store(1), store(2, group_name="B")]
    )
    assert len(words) > 5000
    assert set(
        table(
            topics.review_topics(spark, data_dir).where("group_name = 'PARTNER_A'")
        ).theme
    ) == set(partner_comments)


def test_themes_match_held_out_staff_tags(spark, data_root):
    sources = Sources.from_folder(spark, str(data_root / "sf0.1"))
    is_holdout = F.xxhash64("order_id") % 2 == 0
    sentence_themes = topics.assign_sentence_themes(
        sources.reviews, sources.tags.where(~is_holdout)
    )
    evaluation_df = sentence_themes.join(
        sources.tags.where(is_holdout & (F.col("tag") != "other")),
        ["order_id", "created"],
    )
    tag_matches = table(
        evaluation_df.groupBy("order_id", "language", "tag").agg(
            F.expr("bool_or(theme = tag) AS found")
        )
    )
    assert tag_matches.groupby("language").found.mean().min() >= 0.8


def test_top_themes_in_sample_include_latin_and_cyrillic_text(spark, sample_dir):
    themes = table(topics.review_topics(spark, sample_dir))
    assert np.allclose(
        themes.groupby(["country_code", "group_name", "period"]).share_pct.sum(), 100
    )
    top_themes = themes.groupby("wordings").mentions.sum().nlargest(5)
    assert top_themes.max() < 0.2 * themes.mentions.sum()
    assert (
        top_themes.index.str.contains("[a-z]").all()
        and top_themes.index.str.contains("[а-я]").all()
    )


def test_uplift_recovers_simulated_effect_without_false_positives(spark, tables):
    rng, orders = np.random.default_rng(5), []
    for provider_id in range(12):
        for week in range(30):
            seasonality = 1 + 0.5 * (week % 5 == 0)
            marketing_spend = float(rng.choice([0, 2]))
            # This campaign has no effect but is confounded by seasonality: it runs more often in peak weeks.
            liquidity_spend = float(rng.random() < seasonality - 0.7)
            demand = (
                (20 + 4 * provider_id) * seasonality * np.exp(0.15 * marketing_spend)
            )
            spend = {
                "platform_spend_marketing": marketing_spend,
                "provider_spend_liquidity": liquidity_spend,
            }
            day = date(2026, 1, 5) + timedelta(weeks=week)
            orders += [
                order(provider_id, day, order_gmv_eur=20.0, **spend)
                for _ in range(rng.poisson(demand))
            ]
    data_dir = tables(
        orders_fact=orders, stores_dim=[store(provider_id) for provider_id in range(12)]
    )
    effects = table(uplift.campaign_uplift(spark, data_dir), "campaign_type")
    assert effects.verdict.to_dict() == {
        "liquidity": "unclear",
        "marketing": "more_orders",
    }
    assert effects.extra_orders_per_eur.tolist() == pytest.approx([0, 0.15], abs=0.04)
    assert effects.extra_gmv_per_eur["marketing"] == pytest.approx(3, abs=0.8)


def test_chain_wide_campaign_is_not_attributed_to_other_partners(spark, tables):
    rng, orders = np.random.default_rng(6), []
    for week in range(30):
        chain_wide_spend, day = float(rng.choice([0, 2])), date(2026, 1, 5) + timedelta(
            weeks=week
        )
        for provider_id in range(25):
            spend, effect = (
                (chain_wide_spend, 0.15)
                if provider_id < 12
                else (float(rng.choice([0.4, 0.6])), 0)
            )
            demand = rng.poisson(40 * np.exp(effect * spend))
            orders += [
                order(provider_id, day, platform_spend_marketing=spend)
                for _ in range(demand)
            ]
    stores = [
        store(provider_id, group_name="ABC"[provider_id // 12])
        for provider_id in range(25)
    ]
    effects = table(
        uplift.campaign_uplift(spark, tables(orders_fact=orders, stores_dim=stores)),
        "group_name",
    )
    assert effects.verdict.to_dict() == {
        "A": "not_identified",
        "B": "unclear",
        "C": "too_little_data",
    }
    assert effects.extra_orders.isna().tolist() == [True, False, True]
    assert (
        abs(effects.extra_orders_per_eur["B"]) < 2.5 * effects.standard_error["B"] < 0.4
    )


def test_holdout_analysis_recovers_simulated_lift_despite_seasonality(spark, tables):
    rng = np.random.default_rng(7)
    orders = []
    calendar = []
    for provider_id in range(80):
        campaign_type = ("marketing", "am")[provider_id // 40]
        is_holdout = provider_id % 2 == 0
        campaign_details = {
            "first_day": "2026-06-01",
            "last_day": "2026-06-14",
            "spend_eur": None if is_holdout else 30,
        }
        calendar_row = {
            "campaign_id": provider_id // 4,
            "provider_id": provider_id,
            "campaign_type": campaign_type.upper(),
            **campaign_details,
        }
        calendar += [{**calendar_row, "is_holdout": is_holdout}] * 2
        campaign_demand = 200 * (
            1.3 if campaign_type == "marketing" and not is_holdout else 1
        )
        for day, demand in (
            ("2026-05-31", 100),
            ("2026-06-14", campaign_demand),
            ("2026-06-15", 50 * is_holdout),
        ):
            orders += [
                order(provider_id, day, order_gmv_eur=10.0)
                for _ in range(rng.poisson(demand))
            ]
    data_dir = tables(
        orders_fact=orders,
        campaign_calendar=calendar,
        stores_dim=[*map(store, range(80))],
    )
    effects = table(holdouts.campaign_holdout_lift(spark, data_dir), "campaign_type")
    assert effects.verdict.to_dict() == {"am": "unclear", "marketing": "more_orders"}
    assert effects.lift_pct.tolist() == pytest.approx([0, 30], abs=10)
    assert effects.extra_gmv_per_eur["marketing"] == pytest.approx(20, abs=6)


@pytest.mark.parametrize(
    "query", [uplift.campaign_uplift, holdouts.campaign_holdout_lift]
)
def test_effects_are_null_exactly_when_not_estimable(
    spark, large, awkward_dir, sample_dir, tables, query
):
    for session, data_dir in ((large, awkward_dir), (spark, sample_dir)):
        effects = table(query(session, data_dir))
        assert (
            effects.extra_orders.isna()
            == effects.verdict.isin(["too_little_data", "not_identified"])
        ).all()
    assert 0 < effects.extra_orders.isna().mean() < 1
    assert query(spark, tables()).collect() == []


@pytest.mark.parametrize(("query", "column", "lowest", "highest"), PREDICTIONS)
def test_predictions_stay_in_range_on_edge_case_minimal_and_empty_tables(
    spark, large, awkward_dir, tables, query, column, lowest, highest
):
    minimal_dir = tables(
        orders_fact=[
            order(day="2026-08-03", user_id=1, platform_spend_am=1) for _ in range(20)
        ],
        rating_history=[review()],
        stores_dim=[store()],
    )
    for session, data_dir in ((large, awkward_dir), (spark, minimal_dir)):
        predictions = table(query(session, data_dir))[column]
        assert len(predictions) > 0 and predictions.between(lowest, highest).all()
    assert query(spark, tables()).collect() == []
