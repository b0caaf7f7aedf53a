"""Models are accurate on a holdout period, do not leak future data and handle edge cases."""

import math
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.functions.times import midnight
from footfall.models.bots import bot_device_scores
from footfall.models.forecast import traffic_forecast
from footfall.models.next_event import next_event_prediction, train
from footfall.models.outlook import churn_prediction, purchase_propensity
from footfall.models.segments import FEATURE_COLUMNS, user_segments
from footfall.plain_sql import load_statement
from footfall.schedule import FIRST_FORECAST_DAY, MODEL_CUTOFF_DAY
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tests.made_up import parse_utc, web, write_inputs

EVENTS_SQL = f"({load_statement('landed_events')})"
USER_ACTIVITY_SQL = f"""
    SELECT user_id, max(created_at) FILTER (date < '2021-05-29') AS last_seen_at,
      count(*) FILTER (date >= '2021-05-29' AND event_type = 'purchase') > 0 AS purchased,
      max(date) < '2021-05-29' AS churned
    FROM {EVENTS_SQL} WHERE user_id IS NOT NULL AND date BETWEEN '2021-05-15' AND '2021-06-11'
    GROUP BY user_id HAVING last_seen_at IS NOT NULL"""


def write_inputs_before(cutoff_day, data_dir, output_dir):
    cutoff_filters = [("created_at", "<", midnight(cutoff_day))]
    tables = {
        name: pq.read_table(
            f"{data_dir}/{name}.parquet", filters=cutoff_filters
        ).to_pylist()
        for name in ("web_events", "app_events")
    }
    return write_inputs(output_dir, **tables)


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


@pytest.mark.parametrize(
    ("model", "outcome", "least_area", "most_bias"),
    [
        (purchase_propensity, "purchased", 0.65, 0.08),
        (churn_prediction, "churned", 0.68, 0.1),
    ],
)
def test_propensity_model_auc_and_calibration(
    spark, supplied_large, model, outcome, least_area, most_bias
):
    users_pdf = model(spark, supplied_large).toPandas()
    assert area_under_roc(users_pdf.score, users_pdf[outcome]) >= least_area
    assert users_pdf.score.mean() == pytest.approx(
        users_pdf[outcome].mean(), abs=most_bias
    )


@pytest.mark.parametrize("model", [purchase_propensity, churn_prediction])
def test_propensity_model_scores_all_active_users_without_leakage(
    spark, awkward, tmp_path, model
):
    scored = model(spark, awkward).toArrow()
    non_score_columns = [name for name in scored.column_names if name != "score"]
    assert collect_sorted_rows(scored, *non_score_columns) == collect_sorted_rows(
        run_duckdb_sql(USER_ACTIVITY_SQL, awkward), *non_score_columns
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())
    history_only_df = model(
        spark, write_inputs_before(MODEL_CUTOFF_DAY, awkward, tmp_path)
    )
    assert collect_sorted_rows(
        history_only_df, "user_id", "score"
    ) == collect_sorted_rows(scored, "user_id", "score")


def test_models_handle_cold_start(spark, tmp_path):
    events = [
        web(event_id, f"2021-05-{day}", "u")
        for event_id, day in (("a", 28), ("b", 29), ("c", 30))
    ]
    data_dir = write_inputs(tmp_path, web_events=events)
    assert collect_sorted_rows(churn_prediction(spark, data_dir), "score") == [(0.5,)]
    assert collect_sorted_rows(
        next_event_prediction(spark, data_dir), "predicted_type"
    ) == [("view",)]
    assert collect_sorted_rows(
        user_segments(spark, data_dir), "segment", "distance"
    ) == [(0, 0.0)]


def test_next_event_beats_majority_class_baseline(spark, supplied):
    events_pdf = next_event_prediction(spark, supplied).toPandas()
    baseline_accuracy = events_pdf.next_type.value_counts(normalize=True).max()
    assert (
        events_pdf.predicted_type == events_pdf.next_type
    ).mean() >= baseline_accuracy + 0.03


def test_second_order_context_overrides_prior_given_enough_examples(spark):
    transitions = [("view", "view", "click")] * 30 + [
        ("view", "search", "purchase")
    ] * 10
    schema = "event_type string, previous_type string, next_type string"
    training_df = create_literal_df(spark, transitions, schema)
    for prior_examples, expected in {
        10: ("purchase", 12.5 / 20),
        40: ("click", 30 / 50),
    }.items():
        model_df = train(training_df, prior_examples).where("previous_type = 'search'")
        assert collect_sorted_rows(model_df.select("guess.*")) == [expected]


def test_next_event_predictions_do_not_leak_future_data(
    spark, awkward, tmp_path, as_if_large
):
    next_events_sql = f"""
        SELECT *,
          lead(event_type) OVER (PARTITION BY user_id ORDER BY created_at, id, event_type) AS t
        FROM (SELECT DISTINCT user_id, created_at, id, event_type FROM {EVENTS_SQL}
              WHERE user_id IS NOT NULL AND event_type IS NOT NULL)
        QUALIFY t IS NOT NULL AND created_at >= '2021-05-29 00:00:00+00'"""
    predictions = collect_sorted_rows(next_event_prediction(spark, awkward))
    assert [row[:5] for row in predictions] == collect_sorted_rows(
        run_duckdb_sql(next_events_sql, awkward)
    )
    assert all(
        predicted_type is not None and 0 <= confidence <= 1
        for *_, predicted_type, confidence in predictions
    )
    truncated_dir = write_inputs_before(
        MODEL_CUTOFF_DAY + timedelta(days=1), awkward, tmp_path
    )
    assert (
        set()
        < set(collect_sorted_rows(next_event_prediction(spark, truncated_dir)))
        < set(predictions)
    )


def test_segments_explain_most_of_the_variance(spark, supplied, root):
    users_pdf = user_segments(spark, supplied, root).toPandas()
    features = np.log1p(users_pdf[list(FEATURE_COLUMNS)])
    residuals = features - features.groupby(users_pdf.segment).transform("mean")
    assert users_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    assert (users_pdf.distance**2).sum() <= 0.4 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()
    sizes = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{root}/models/segments"), "segment", "users"
        )
    )
    assert sizes == users_pdf.segment.value_counts().to_dict() and sorted(sizes) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_segments_do_not_depend_on_partitioning(spark, awkward, configure):
    first_run = user_segments(spark, awkward).toArrow()
    profiles = run_duckdb_sql(load_statement("user_profiles"), awkward)
    assert collect_sorted_rows(
        first_run, "user_id", *FEATURE_COLUMNS
    ) == collect_sorted_rows(profiles, "user_id", *FEATURE_COLUMNS)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    second_run = user_segments(spark, awkward)
    assert collect_sorted_rows(second_run, "user_id", "segment") == collect_sorted_rows(
        first_run, "user_id", "segment"
    )


def test_forecast_beats_mean_baseline(spark, supplied_large):
    forecast_pdf = traffic_forecast(spark, supplied_large).toPandas()
    hourly_mean_sql = f"""SELECT feed, count(*) / (35 * 24) FROM {EVENTS_SQL}
                WHERE date < '2021-06-05' GROUP BY feed"""
    for feed, mean in collect_sorted_rows(
        run_duckdb_sql(hourly_mean_sql, supplied_large)
    ):
        feed_pdf = forecast_pdf[forecast_pdf.feed == feed]
        assert (feed_pdf.actual - feed_pdf.forecast).abs().mean() <= 0.8 * (
            feed_pdf.actual - mean
        ).abs().mean()


def test_forecast_covers_every_hour_without_leakage(spark, awkward, tmp_path):
    forecast_rows = collect_sorted_rows(traffic_forecast(spark, awkward))
    hourly_counts_sql = f"""SELECT feed, date_trunc('hour', created_at), count(*) FROM {EVENTS_SQL}
               WHERE date BETWEEN '2021-06-05' AND '2021-06-11' GROUP BY ALL"""
    assert len(forecast_rows) == 336 and all(
        0 <= row[3] < math.inf for row in forecast_rows
    )
    assert [row[:3] for row in forecast_rows if row[2]] == collect_sorted_rows(
        run_duckdb_sql(hourly_counts_sql, awkward)
    )
    history_only_rows = collect_sorted_rows(
        traffic_forecast(
            spark, write_inputs_before(FIRST_FORECAST_DAY, awkward, tmp_path)
        )
    )
    assert [row[3] for row in history_only_rows] == [row[3] for row in forecast_rows]


def test_bot_scores_flag_crawler_and_shared_terminal(spark, tmp_path):
    def make_events(device_id, user_ids, event_count, interval_seconds):
        times = (
            parse_utc("2021-05-01") + timedelta(seconds=n * interval_seconds)
            for n in range(event_count)
        )
        return [
            web(
                f"{device_id}-{n}",
                time,
                user_ids[n % len(user_ids)],
                device_id=device_id,
            )
            for n, time in enumerate(times)
        ]

    events = [
        e
        for n in range(100)
        for e in make_events(f"d{n}", [None, f"u{n}"], 1 + n % 30, 15 + n)
    ]
    events += make_events("crawler", [None], 200, 0.5) + make_events(
        None, [None], 200, 0.5
    )
    events += make_events("kiosk", [f"u{n}" for n in range(40)], 80, 600)
    events += make_events("redelivered", [""], 1, 0) * 200
    scores_df = bot_device_scores(spark, write_inputs(tmp_path, web_events=events))
    verdicts = dict(collect_sorted_rows(scores_df, "device_id", "verdict"))
    flagged = {
        device_id: verdict
        for device_id, verdict in verdicts.items()
        if verdict != "ordinary"
    }
    assert len(verdicts) == 103 and flagged == {
        "crawler": "crawler",
        "kiosk": "shared_terminal",
    }
