"""Tests that models beat their baselines on held-out data, avoid data leakage and can be reloaded."""

import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_sub, desc, lit

from sunledger.functions.solar import SKY_CONDITIONS
from sunledger.models import design, faults, forecast, performance, seasons, sky
from sunledger.models.daily_yield import DailyYieldModel
from sunledger.models.examples import (
    DAILY_YIELD_ERRORS,
    FORECAST_ERRORS,
    build_daily_examples,
)
from sunledger.models.linear import LinearModel
from sunledger.queries import learning
from sunledger.queries.common_sql import (
    LIVE_DAYS,
    LIVE_MONTHS,
    HAS_VALID_LOCATION,
    HAS_VALID_SIZE,
    trim,
)
from sunledger.schemas import DAILY, FAULT_REPORTS, SYSTEMS
from sunledger.sources.store import Store
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    create_df,
    open_duckdb,
    read_rows,
    write_tables,
)

EXAMPLES = f"""(
    SELECT sid, gen_date, generated_kwh::DOUBLE AS actual_kwh, size_w / 1000 AS kw, gen_date >= '2022-11-01' AS held_out
    FROM {LIVE_DAYS} JOIN solar_systems USING (sid) WHERE {HAS_VALID_SIZE} AND generated_kwh BETWEEN 0 AND 12 * kw
)"""


def is_finite_and_not_negative(df, column):
    return all(0 <= row[column] < math.inf for row in df.collect())


def copy_with_modified_table(source_dir, target_dir, table_name, get_overrides):
    """Copy the system, daily and monthly tables, merging `get_overrides(row)` into each row of `table_name`."""
    tables = {
        name: read_rows(source_dir, name)
        for name in ("solar_systems", "daily_generation", "monthly_generation")
    }
    tables[table_name] = [row | get_overrides(row) for row in tables[table_name]]
    return write_tables(target_dir, **tables)


@parametrize_jobs(learning.predict_daily_generation)
def test_predicts_every_held_out_day(result, data_dir):
    expected_sql = f"SELECT sid, gen_date, actual_kwh FROM {EXAMPLES} WHERE held_out"
    assert_matches_sql(
        result.drop("predicted_kwh"), open_duckdb(data_dir), expected_sql
    )
    assert is_finite_and_not_negative(result, "predicted_kwh")


@parametrize_jobs(learning.forecast_next_day)
def test_forecasts_every_held_out_day_with_previous_day_data(result, data_dir):
    expected_sql = f"""SELECT sid, today.gen_date, today.actual_kwh, yesterday.actual_kwh AS previous_kwh
        FROM {EXAMPLES} AS today JOIN {EXAMPLES} AS yesterday USING (sid)
        WHERE today.held_out AND today.gen_date = yesterday.gen_date + 1"""
    assert_matches_sql(result.drop("forecast_kwh"), open_duckdb(data_dir), expected_sql)
    assert is_finite_and_not_negative(result, "forecast_kwh")


@pytest.mark.parametrize(
    "job", [learning.predict_daily_generation, learning.forecast_next_day]
)
@pytest.mark.parametrize(
    "held_out_from", [datetime.date(2020, 1, 1), datetime.date(2021, 1, 1)]
)
def test_predictions_handle_edge_case_systems_and_missing_history(
    spark, odd_dir, job, held_out_from
):
    predictions_df = job(spark, odd_dir, held_out_from=held_out_from)
    assert not predictions_df.isEmpty() and is_finite_and_not_negative(
        predictions_df, predictions_df.columns[-1]
    )


def test_daily_predictions_beat_baseline_without_target_leakage(
    spark, store, sample_dir, tmp_path
):
    predictions_df = learning.predict_daily_generation(
        spark, sample_dir, output=store.location
    )
    baselines = open_duckdb(sample_dir).sql(
        f"""SELECT sid, kw, coalesce(avg(actual_kwh / kw) FILTER (NOT held_out),
            (SELECT avg(actual_kwh / kw) FROM {EXAMPLES} WHERE NOT held_out)) FROM {EXAMPLES} GROUP BY sid, kw"""
    )
    baselines_by_sid = {
        sid: (kw, mean_yield) for sid, kw, mean_yield in baselines.fetchall()
    }
    rows = [(row, *baselines_by_sid[row.sid]) for row in predictions_df.collect()]
    model_mae = np.mean(
        [abs(row.predicted_kwh - row.actual_kwh) / kw for row, kw, _ in rows]
    )
    baseline_mae = np.mean(
        [abs(mean_yield - row.actual_kwh / kw) for row, kw, mean_yield in rows]
    )
    assert model_mae <= 0.7 * baseline_mae
    metrics_df = store.read(DAILY_YIELD_ERRORS).select("predictor", "mae_kwh_per_kw")
    assert_same_rows(
        metrics_df, [("model", float(model_mae)), ("baseline", float(baseline_mae))]
    )

    def mask_held_out_targets(row):
        return (
            {"generated_kwh": 0, "efficiency_kwh_per_kw": 0}
            if row["gen_date"] >= learning.HELD_OUT_FROM
            else {}
        )

    masked_df = learning.predict_daily_generation(
        spark,
        copy_with_modified_table(
            sample_dir, tmp_path / "blind", DAILY.name, mask_held_out_targets
        ),
    )
    masked_df = masked_df.join(predictions_df, list(DAILY.key), "left_semi")
    assert_same_rows(
        masked_df.drop("actual_kwh"), predictions_df.drop("actual_kwh").collect()
    )

    new_system_df = create_df(
        spark,
        SYSTEMS,
        [{"sid": -1, "pk": -1, "country_sid": -1, "latitude": 48.0, "longitude": 9.0}],
    )
    days = [
        (-1, 5.0, datetime.date(2024, month, 15), conditions)
        for month, conditions in [(6, "Fine"), (6, "Cloudy"), (12, "Cloudy")]
    ]
    days = spark.createDataFrame(
        days, "sid long, kw double, gen_date date, conditions string"
    )
    ranked_df = (
        DailyYieldModel.load(store)
        .predict(days, new_system_df)
        .orderBy(desc("predicted_kwh"))
    )
    ranking = [(row.gen_date.month, row.conditions) for row in ranked_df.collect()]
    assert ranking == [(6, "Fine"), (6, "Cloudy"), (12, "Cloudy")]


def test_forecasts_beat_persistence_baseline_without_lookahead(
    spark, store, sample_dir, tmp_path
):
    forecasts_df = learning.forecast_next_day(spark, sample_dir, output=store.location)
    sizes = {row["sid"]: row["size_w"] for row in read_rows(sample_dir, SYSTEMS.name)}
    rmse = {
        predictor: math.sqrt(
            np.mean(
                [
                    ((row[column] - row.actual_kwh) / sizes[row.sid] * 1000) ** 2
                    for row in forecasts_df.collect()
                ]
            )
        )
        for predictor, column in {
            "model": "forecast_kwh",
            "baseline": "previous_kwh",
        }.items()
    }
    assert rmse["model"] <= 0.95 * rmse["baseline"]
    assert_same_rows(
        store.read(FORECAST_ERRORS).select("predictor", "rmse_kwh_per_kw"), rmse.items()
    )

    cutoff = datetime.date(2022, 11, 14)
    source_store = Store(spark, sample_dir)
    history_df = build_daily_examples(
        source_store.live(DAILY).filter(col("gen_date") <= cutoff),
        source_store.read(SYSTEMS),
    )
    model = LinearModel.load(store, forecast.MODEL_NAME)
    features_df = forecast.outlooks(history_df).join(
        forecasts_df, list(DAILY.key), "left_semi"
    )
    backtest_df = forecast.with_forecast(features_df, model)
    columns = [*DAILY.key, "forecast_kwh"]
    assert_same_rows(
        backtest_df.select(columns),
        forecasts_df.filter(date_sub("gen_date", 1) <= cutoff)
        .select(columns)
        .collect(),
    )


@parametrize_jobs(learning.predict_new_system_yield)
def test_predicts_every_month_for_systems_with_valid_location(result, data_dir):
    expected_sql = f"""SELECT sid, gen_month, ((sid % 5 + 5) % 5)::INTEGER AS fold,
            avg(efficiency_kwh_per_kw::DOUBLE) AS actual_efficiency
        FROM {LIVE_MONTHS} JOIN solar_systems USING (sid)
        WHERE {HAS_VALID_LOCATION} AND gen_month BETWEEN 1 AND 12 AND efficiency_kwh_per_kw BETWEEN 0 AND 12 GROUP BY ALL"""
    assert_matches_sql(
        result.drop("predicted_efficiency"), open_duckdb(data_dir), expected_sql
    )
    assert is_finite_and_not_negative(result, "predicted_efficiency")


def test_new_system_predictions_beat_mean_baseline_without_target_leakage(
    spark, store, sample_dir, tmp_path
):
    predictions_df = learning.predict_new_system_yield(
        spark, sample_dir, output=store.location
    )
    rows = predictions_df.collect()
    out_of_fold_means = [
        np.mean([row.actual_efficiency for row in rows if row.fold != fold])
        for fold in range(5)
    ]
    model_mae = np.mean(
        [abs(row.predicted_efficiency - row.actual_efficiency) for row in rows]
    )
    assert model_mae <= 0.7 * np.mean(
        [abs(out_of_fold_means[row.fold] - row.actual_efficiency) for row in rows]
    )

    def halve_first_fold(row):
        value = row["efficiency_kwh_per_kw"]
        return (
            {"efficiency_kwh_per_kw": value / 2}
            if row["sid"] % 5 == 0 and value and value <= 12
            else {}
        )

    perturbed_df = learning.predict_new_system_yield(
        spark,
        copy_with_modified_table(
            sample_dir, tmp_path / "half", "monthly_generation", halve_first_fold
        ),
    )
    assert_same_rows(
        perturbed_df.filter("fold = 0").drop("actual_efficiency"),
        [row.asDict() for row in rows if row.fold == 0],
    )

    model = LinearModel.load(store, design.MODEL_NAME)
    southern_system_df = create_df(
        spark,
        SYSTEMS,
        [
            {
                "sid": -1,
                "pk": -1,
                "country_sid": -1,
                "latitude": -35.0,
                "longitude": 140.0,
            }
        ],
    )
    efficiency_by_month = dict(
        design.predict_monthly_efficiency(model, southern_system_df)
        .drop("sid")
        .collect()
    )
    assert (
        len(efficiency_by_month) == 12
        and efficiency_by_month[12] > 1.5 * efficiency_by_month[6] > 0
    )


@parametrize_jobs(learning.fit_seasonal_curves)
def test_seasonal_curves_match_least_squares_fit(result, data_dir):
    system_readings = open_duckdb(data_dir).sql(
        f"""SELECT sid, list((dayofyear(gen_date), efficiency_kwh_per_kw::DOUBLE)) FROM {LIVE_DAYS}
        WHERE efficiency_kwh_per_kw > 0 AND efficiency_kwh_per_kw <= 12
        GROUP BY sid HAVING count(DISTINCT month(gen_date)) >= 6"""
    )
    expected = []
    for sid, readings in system_readings.fetchall():
        days, targets = np.array(readings).T
        features = np.c_[
            np.ones(len(days)),
            np.cos(2 * np.pi * days / 365.25),
            np.sin(2 * np.pi * days / 365.25),
        ]
        weights = np.linalg.lstsq(features, targets)[0]
        expected.append(
            (
                sid,
                len(days),
                *weights.tolist(),
                math.sqrt(np.mean((features @ weights - targets) ** 2)),
            )
        )
    assert_same_rows(result, expected)


@parametrize_jobs(learning.cluster_seasonal_profiles)
def test_profiles_have_low_within_cluster_variance(result, data_dir):
    monthly_means = open_duckdb(data_dir).sql(
        f"""SELECT sid, list(mean ORDER BY gen_month) FROM (
            SELECT sid, gen_month, avg(generated_kwh) AS mean FROM {LIVE_MONTHS}
            WHERE generated_kwh >= 0 AND gen_month BETWEEN 1 AND 12 GROUP BY ALL
        ) GROUP BY sid HAVING count(*) = 12 AND sum(mean) > 0"""
    )
    profiles = {
        sid: np.array(means, float) / float(sum(means))
        for sid, means in monthly_means.fetchall()
    }
    labels = dict(result.select("sid", "group_no").collect())
    assert set(labels.values()) <= {0, 1, 2, 3}
    centroids = {
        label: np.mean([profiles[sid] for sid in profiles if labels[sid] == label], 0)
        for label in set(labels.values())
    }
    expected = [
        (
            sid,
            int(profile.argmax()) + 1,
            labels[sid],
            float(np.linalg.norm(profile - centroids[labels[sid]])),
        )
        for sid, profile in profiles.items()
    ]
    assert_same_rows(result, expected)
    if len(profiles) >= 50:
        assert (
            sum(row[3] ** 2 for row in expected)
            <= 0.4 * len(profiles) * np.var(list(profiles.values()), axis=0).sum()
        )


def test_profile_clusters_do_not_depend_on_row_order_or_system_size(spark):
    rng = np.random.default_rng(1)
    profiles = [(sid, rng.dirichlet(np.ones(12)).tolist()) for sid in range(60)]
    profiles += [(sid + 100, profile) for sid, profile in profiles[:10]]
    dfs = [
        spark.createDataFrame(rows, "sid long, profile array<double>")
        for rows in (profiles, profiles[::-1])
    ]
    labels, reversed_labels = (
        dict(seasons.cluster_profiles(df).drop("profile").collect()) for df in dfs
    )
    assert labels == reversed_labels
    assert all(labels[sid] == labels[sid + 100] for sid in range(10))


@parametrize_jobs(learning.infer_conditions)
def test_infers_conditions_for_unlabelled_and_held_out_days(result, data_dir):
    expected_sql = f"""SELECT sid, gen_date, CASE WHEN sky IN {SKY_CONDITIONS} THEN sky END AS stated_conditions
        FROM (SELECT *, lower({trim("conditions")}) AS sky FROM {LIVE_DAYS})
        WHERE efficiency_kwh_per_kw > 0 AND (stated_conditions IS NULL OR gen_date >= '2022-11-01')"""
    assert_matches_sql(
        result.drop("inferred_conditions"), open_duckdb(data_dir), expected_sql
    )
    assert {row.inferred_conditions for row in result.collect()} <= set(SKY_CONDITIONS)


def test_sky_classifier_beats_majority_baseline_and_matches_after_reload(
    spark, store, sample_dir
):
    inferred_df = learning.infer_conditions(spark, sample_dir, output=store.location)
    labelled = inferred_df.filter("stated_conditions IS NOT NULL").collect()
    majority_count = max(Counter(row.stated_conditions for row in labelled).values())
    assert sum(
        row.stated_conditions == row.inferred_conditions for row in labelled
    ) >= majority_count + 0.15 * len(labelled)

    unlabelled_df = (
        Store(spark, sample_dir).live(DAILY).withColumn("conditions", lit("Not Sure"))
    )
    rescored_df = (
        sky.SkyConditionClassifier.load(store)
        .infer(sky.with_brightness(unlabelled_df))
        .join(inferred_df, list(DAILY.key), "left_semi")
    )
    assert_same_rows(
        rescored_df.select(*DAILY.key, "inferred_conditions"),
        inferred_df.drop("stated_conditions").collect(),
    )


@parametrize_jobs(learning.infer_orientation)
def test_inferred_orientation_meets_accuracy_threshold(result, data_dir):
    expected_sql = f"""SELECT sid, count(peak_time) AS peak_days, ((sid % 5 + 5) % 5)::INTEGER AS fold, CASE
            WHEN facing IN ('east', 'north east', 'south east') THEN 'east'
            WHEN facing IN ('west', 'north west', 'south west') THEN 'west'
            WHEN facing IN ('north', 'south') THEN 'noon' END AS stated_side
        FROM {LIVE_DAYS} JOIN (SELECT sid, lower({trim("orientation")}) AS facing FROM solar_systems) USING (sid)
        GROUP BY ALL HAVING peak_days >= 20"""
    assert_matches_sql(
        result.drop("inferred_side"), open_duckdb(data_dir), expected_sql
    )
    assert {row.inferred_side for row in result.collect()} <= {"east", "west", "noon"}
    labelled = result.filter("stated_side IS NOT NULL").collect()
    if len(labelled) >= 50:
        assert sum(
            row.stated_side == row.inferred_side for row in labelled
        ) >= 0.8 * len(labelled)


def test_inferred_orientation_does_not_depend_on_own_label(spark, sample_dir, tmp_path):
    perturbed_dir = copy_with_modified_table(
        sample_dir,
        tmp_path,
        SYSTEMS.name,
        lambda row: {"orientation": "West"} if row["sid"] % 5 == 0 else {},
    )
    original_df, perturbed_df = (
        learning.infer_orientation(spark, path).filter("fold = 0").drop("stated_side")
        for path in (sample_dir, perturbed_dir)
    )
    assert_same_rows(perturbed_df, original_df.collect())


def solve_optimal_effects(data_dir):
    """Yield the optimal system effects by solving each country's full normal equations."""
    readings = open_duckdb(data_dir).sql(
        f"""SELECT country_sid, sid, gen_date - DATE '2000-01-01', ln(efficiency_kwh_per_kw::DOUBLE)
        FROM {LIVE_DAYS} JOIN solar_systems USING (sid) WHERE efficiency_kwh_per_kw > 0
        QUALIFY count(*) OVER (PARTITION BY country_sid, gen_date) > 1"""
    )
    readings_by_country = defaultdict(list)
    for country, *reading in readings.fetchall():
        readings_by_country[country].append(reading)
    for country, rows in readings_by_country.items():
        sids, day_idx, log_efficiency = map(np.array, zip(*rows))
        unique_sids, system_idx, day_counts = np.unique(
            sids, return_inverse=True, return_counts=True
        )
        day_idx = np.unique(day_idx, return_inverse=True)[1] + len(unique_sids)
        normal_matrix = np.zeros((day_idx.max() + 1,) * 2)
        rhs = np.zeros(day_idx.max() + 1)
        normal_matrix[range(len(unique_sids)), range(len(unique_sids))] = 1
        for row_idx in (system_idx, day_idx):
            np.add.at(rhs, row_idx, log_efficiency)
            for col_idx in (system_idx, day_idx):
                np.add.at(normal_matrix, (row_idx, col_idx), 1)
        effects = np.linalg.solve(normal_matrix, rhs)
        yield from zip(
            unique_sids.tolist(),
            [country] * len(unique_sids),
            day_counts.tolist(),
            np.exp(effects).tolist(),
        )


def assert_near_optimum(result_df, data_dir, tolerance):
    for actual, expected in zip(
        sorted(result_df.collect()),
        sorted(solve_optimal_effects(data_dir)),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual.performance == pytest.approx(
            expected[3], rel=tolerance
        )


@parametrize_jobs(learning.weather_adjusted_performance)
def test_performance_converges_to_optimum(result, data_dir):
    assert_near_optimum(result, data_dir, math.expm1(0.005))


def test_tighter_tolerance_converges_closer_to_optimum(spark, odd_dir):
    source_store = Store(spark, odd_dir)
    result_df = performance.compute_weather_adjusted_performance(
        source_store.live(DAILY), source_store.read(SYSTEMS), tolerance=1e-7
    )
    assert_near_optimum(result_df, odd_dir, 1e-6)


@parametrize_jobs(learning.detect_faults)
def test_scores_every_day_with_low_fault_rate(result, data_dir):
    expected_sql = (
        f"SELECT sid, gen_date FROM {LIVE_DAYS} WHERE efficiency_kwh_per_kw >= 0"
    )
    assert_matches_sql(result.select(*DAILY.key), open_duckdb(data_dir), expected_sql)
    assert result.filter(col("fault") != faults.OUTAGE).count() <= 0.1 * result.count()


def test_detects_injected_faults_with_few_false_positives(spark, tmp_path):
    rng = random.Random(8)
    fault_factors = {
        faults.FAILED_STRING: 0.5,
        faults.SOILING_OR_SHADE: 0.78,
        faults.OUTAGE: 0.0,
        None: 1.0,
    }
    sky_factors = {"Fine": 1.0, "Partly Cloudy": 0.8, "Cloudy": 0.45, "Showers": 0.25}
    daily_rows, ground_truth = [], {}
    for sid, fault in enumerate([*fault_factors] * 3):
        for day_offset in range(500):
            date = datetime.date(2021, 1, 1) + datetime.timedelta(day_offset)
            conditions = rng.choice(list(sky_factors))
            ground_truth[sid, date] = (
                fault if 30 * sid + 20 <= day_offset < 30 * sid + 50 else None
            )
            healthy_efficiency = (
                (4 + 2 * math.cos(day_offset / 58.1))
                * sky_factors[conditions]
                * rng.gauss(1, 0.05)
            )
            efficiency = healthy_efficiency * fault_factors[ground_truth[sid, date]]
            daily_rows.append(
                {
                    "pk": len(daily_rows),
                    "sid": sid,
                    "gen_date": date,
                    "efficiency_kwh_per_kw": round(efficiency, 3),
                    "conditions": conditions,
                }
            )
    systems = [
        {"sid": sid, "pk": sid, "country_sid": 1, "size_w": 2000.0} for sid in range(12)
    ]
    scored_rows = learning.detect_faults(
        spark,
        write_tables(tmp_path, daily_generation=daily_rows, solar_systems=systems),
    ).collect()
    for fault in fault_factors:
        is_correct = [
            row.fault == fault
            for row in scored_rows
            if ground_truth[row.sid, row.gen_date] == fault
        ]
        assert np.mean(is_correct) >= (0.85 if fault else 0.995), fault
    outage = next(row for row in scored_rows if row.fault == faults.OUTAGE)
    assert outage.lost_kwh == pytest.approx(2 * outage.expected_kwh_per_kw)


def test_evaluates_reports_against_detected_faults_in_date_range(spark):
    def make_date(day):
        return day and datetime.date(2022, 5, day)

    faults_by_day = {
        1: None,
        2: faults.OUTAGE,
        3: faults.OUTAGE,
        4: faults.FAILED_STRING,
        5: None,
        6: None,
    }
    scored = [
        (1, make_date(day), 1.0, fault, 10.0 if fault else None)
        for day, fault in faults_by_day.items()
    ]
    scored = spark.createDataFrame(
        scored, ["sid", "gen_date", "fault_score", "fault", "lost_kwh"]
    )
    report_periods = [
        (1, 1, 4),
        (1, 4, 9),
        (1, 20, 21),
        (2, 1, 4),
        (1, 4, 1),
        (1, 1, None),
        (None, 1, 4),
    ]
    reports = [
        {
            "report_id": report_id,
            "sid": sid,
            "first_date": make_date(first_day),
            "last_date": make_date(last_day),
        }
        for report_id, (sid, first_day, last_day) in enumerate(report_periods)
    ]
    evaluated_df = faults.evaluate_fault_reports(
        create_df(spark, FAULT_REPORTS, reports), scored
    )
    expected = [
        (0, 4, 3, faults.OUTAGE, 30.0, "confirmed"),
        (1, 3, 1, faults.FAILED_STRING, 10.0, "unconfirmed"),
    ]
    expected += [
        (report_id, 0, 0, None, None, "no_data" if report_id < 4 else "incomplete")
        for report_id in range(2, 7)
    ]
    assert_same_rows(
        evaluated_df.drop("sid", "first_date", "last_date", "cause"), expected
    )
