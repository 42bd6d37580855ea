"""Tests comparing approximations with exact results, and models with brute force or holdout data."""

from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest

from roadflow.analysis.series import monthly_mdt
from roadflow.functions.periods import Calendar
from roadflow.models.clusters import cluster_profiles
from roadflow.models.forecast import forecast_season
from roadflow.models.gap_filling import estimate_months
from roadflow.models.intervals import index_intervals
from roadflow.models.numerics import count_draws_in_block
from roadflow.models.scores import holiday_scores
from roadflow.plans import estimates, study_sql
from roadflow.plans.registry import discover_queries
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.datasets import make_df

FIGURES = "point_id string, year int, month int, mdt bigint"
PROFILE_SCHEMA = "point_id string, shares array<double>, total double, on_route boolean"
SUMMER_CALENDAR = Calendar((2022,), (6, 7, 8))


@pytest.mark.parametrize("query", discover_queries(estimates).values())
def test_empty_input_yields_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("dataset", ["generated_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact = run_sql(
        f"""
        SELECT on_route, year, month, list(mdt ORDER BY mdt)
        FROM ({study_sql.USABLE_TRAFFIC}) JOIN ({study_sql.ALL_POINTS}) USING (point_id)
        GROUP BY ALL""",
        data_dir,
    )
    mdt_by_group = {row[:3]: row[3] for row in rows_of(exact)}
    actual = {
        row[:3]: row[3:]
        for row in rows_of(estimates.approx_mdt_quantiles(spark, data_dir))
    }
    assert actual.keys() == mdt_by_group.keys()
    for group, (n, *quantiles) in actual.items():
        assert n == len(mdt_by_group[group])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, mdt in enumerate(mdt_by_group[group], start=1)
                if mdt == value
            ]
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)


@pytest.mark.parametrize("dataset", ["generated_dir", "awkward_dir"])
def test_approx_reporting_points_is_close_to_exact_distinct_count(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact = rows_of(
        run_sql(
            f"""
        SELECT ['month', 'year', '', 'all'][grouping(year, month) + 1], year, month,
            count(*), count(DISTINCT point_id)
        FROM point_indices WHERE {study_sql.ALL_DAY_MONTHLY_FILTER} AND NOT isnan(index_total_p)
        GROUP BY ROLLUP (year, month)""",
            data_dir,
        )
    )
    actual = {
        row[:4]: row[4]
        for row in rows_of(estimates.approx_reporting_points(spark, data_dir))
    }
    assert actual == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.03)


class TestIntervals:
    COLUMNS = "point_id string, year int, route_id long, base_volume long, calculation_volume long"

    def volumes(self):
        rng = np.random.default_rng(0)
        routes = [
            route for route, size in enumerate((9, 10, 25, 400)) for _ in range(size)
        ]
        base_volumes = rng.lognormal(10, 1.2, len(routes)).astype(int)
        calculation_volumes = (
            base_volumes * rng.normal(1.02, 0.08, len(routes))
        ).astype(int)
        rows = zip(routes, base_volumes.tolist(), calculation_volumes.tolist())
        return [(f"P{i}", 2022, *row) for i, row in enumerate(rows)]

    @pytest.mark.parametrize("block_size", [1000, 50, 2])
    def test_bounds_match_reference_bootstrap(self, spark, block_size):
        rows = self.volumes()
        zero_base_row = ("closed", 2022, 0, 0, 500)
        df = make_df(spark, self.COLUMNS, [*rows, zero_base_row])
        intervals = {
            row.route_id: row for row in index_intervals(df, 0.95, block_size).collect()
        }
        assert {route: row.n_points for route, row in intervals.items()} == {
            1: 10,
            2: 25,
            3: 400,
            None: 444,
        }
        for route, interval in intervals.items():
            pairs = np.array([row[3:] for row in rows if route in (None, row[2])])
            assert interval["index"] == pytest.approx(
                100 * (pairs.sum(0)[1] / pairs.sum(0)[0] - 1)
            )
            totals = (
                np.random.default_rng(1).choice(pairs, (10_000, len(pairs))).sum(axis=1)
            )
            resampled = 100 * (totals[:, 1] / totals[:, 0] - 1)
            assert 0.008 < (resampled < interval.low).mean() < 0.045
            assert 0.008 < (resampled > interval.high).mean() < 0.045

    def test_block_draw_counts_follow_multinomial_distribution(self):
        counts = np.array(
            [count_draws_in_block(7, block, 45, 10, 20_000) for block in range(5)]
        )
        probabilities = np.array([10, 10, 10, 10, 5]) / 45
        assert (counts.sum(axis=0) == 45).all()
        assert counts.mean(axis=1) == pytest.approx(45 * probabilities, rel=0.02)
        expected_cov = 45 * (
            np.diag(probabilities) - np.outer(probabilities, probabilities)
        )
        assert np.cov(counts) == pytest.approx(expected_cov, abs=0.25)

    def test_intervals_are_independent_of_partitioning(self, spark):
        df = make_df(spark, self.COLUMNS, self.volumes())
        first_df, second_df = (
            index_intervals(df.repartition(n), block_size=50) for n in (1, 5)
        )
        assert set(rows_of(first_df)) == set(rows_of(second_df))


class TestGapEstimates:
    HISTORY = Calendar((2020, 2021, 2022))

    def estimates(self, spark, observed: dict, block_size=1000) -> dict:
        """Return estimates keyed by (point_id, 0-based month). The ID's first digit is the route."""
        traffic_rows = [
            (point_id, 2020 + n // 12, n % 12 + 1, mdt)
            for (point_id, n), mdt in observed.items()
        ]
        routes = {(point_id, int(point_id[0])) for point_id, _ in observed}
        rows = estimate_months(
            monthly_mdt(make_df(spark, FIGURES, traffic_rows), self.HISTORY),
            make_df(spark, "point_id string, route_id long", routes),
            block_size,
        ).collect()
        rows_by_key = {
            (row.point_id, (row.year - 2020) * 12 + row.month - 1): row for row in rows
        }
        assert all(
            row.mdt == (observed.get(key) or None) for key, row in rows_by_key.items()
        )
        return {key: row.estimate for key, row in rows_by_key.items()}

    @pytest.mark.parametrize("block_size", [1000, 8])
    def test_estimates_match_iterative_proportional_fitting(self, spark, block_size):
        rng = np.random.default_rng(0)
        observed = {}
        expected = {}
        for route, size in enumerate((1, 5, 40)):
            observed_mask = rng.random((size, 14)) < (0.7 if size > 1 else 1)
            mdt = observed_mask * np.ceil(rng.lognormal(5, 1.5, observed_mask.shape))
            factors = np.ones(14)
            for _ in range(2000):
                levels = mdt.sum(axis=1) / (observed_mask @ factors)
                factors = mdt.sum(axis=0) / (levels @ observed_mask)
            for row, month in np.ndindex(observed_mask.shape):
                observed[f"{route}-{row}", month] = int(mdt[row, month])
                expected[f"{route}-{row}", month] = levels[row] * factors[month]
        assert self.estimates(spark, observed, block_size) == pytest.approx(
            expected, rel=1e-6
        )

    def test_imputes_along_sparse_chain_but_not_across_disconnected_components(
        self, spark
    ):
        chain = {
            (f"1-{n}", n + step): 100 * (n + 1) << step
            for n in range(30)
            for step in (0, 1)
        }
        actual = self.estimates(
            spark, chain | {("1-island", 33): 7, ("1-closed", 34): 0}
        )
        assert len(actual) == 31 * 32
        assert actual["1-0", 30] == pytest.approx(100 * 2**30, rel=1e-6)
        assert actual["1-island", 33] == pytest.approx(7)
        assert actual["1-island", 0] is None and actual["1-0", 33] is None


class TestForecast:
    def test_outperforms_seasonal_naive_baseline_on_holdout_summer(
        self, spark, generated_dir
    ):
        forecast_df = estimates.summer_mdt_forecast(spark, generated_dir)
        assert_rows_equal(
            forecast_df.drop("forecast"),
            run_sql(
                f"""
            SELECT point_id, month, arg_max(mdt, year) FILTER (year < 2022 AND mdt >= 0),
                max(mdt) FILTER (year = 2022)
            FROM (
                FROM ({study_sql.ROUTE_SERIES})
                QUALIFY bool_or(mdt >= 0 AND (year, month) < (2022, 6))
                    OVER (PARTITION BY point_id))
            WHERE month BETWEEN 6 AND 8 GROUP BY ALL""",
                generated_dir,
            ),
        )
        forecast_pdf = forecast_df.toArrow().to_pandas()
        assert (
            np.isfinite(forecast_pdf.forecast).all()
            and (forecast_pdf.forecast >= 0).all()
        )
        eval_pdf = forecast_pdf.query("actual_mdt > 0 and baseline_mdt > 0")
        errors = (
            eval_pdf[["forecast", "baseline_mdt"]]
            .div(eval_pdf.actual_mdt, axis=0)
            .sub(1)
            .abs()
        )
        assert errors.forecast.median() < 0.8 * errors.baseline_mdt.median()

    def test_forecasts_edge_case_points_without_target_leakage(self, spark):
        def compute_forecasts(summer_mdt: int) -> dict:
            rows = [
                ("new", 2022, 5, 500),
                ("unborn", 2022, 7, summer_mdt),
                ("bad", 2021, 7, -1),
            ]
            for year, month in product((2020, 2021, 2022), range(1, 13)):
                seasonal_mdt = 2000 if month in SUMMER_CALENDAR.months else 1000
                for point_id, mdt in {
                    "a": seasonal_mdt,
                    "b": 3 * seasonal_mdt,
                    "closed": 0,
                }.items():
                    is_holdout = (year, month) >= (2022, 6)
                    rows.append(
                        (point_id, year, month, summer_mdt if is_holdout else mdt)
                    )
            df = make_df(spark, FIGURES, rows)
            history = monthly_mdt(df, Calendar((2020, 2021, 2022)))
            points_df = df.select("point_id").distinct()
            forecast_df = forecast_season(history, points_df, SUMMER_CALENDAR).where(
                "month = 7"
            )
            return dict(forecast_df.select("point_id", "forecast").collect())

        actual = compute_forecasts(1)
        assert actual == pytest.approx(
            {"a": 2000, "b": 6000, "closed": 0, "new": 1000}, rel=0.01
        )
        assert compute_forecasts(99_999) == actual

    def test_supports_history_shorter_than_one_year(self, spark):
        df = make_df(spark, FIGURES, [("a", 2022, 1, 100), ("a", 2022, 2, 300)])
        history = monthly_mdt(df, Calendar((2022,)))
        february = Calendar((2022,), (2,))
        forecast_df = forecast_season(
            history, df.select("point_id").distinct(), february
        )
        assert_rows_equal(forecast_df, [("a", 2, 100.0, None, 300)])


def compute_exact_profiles(data_dir: str) -> pd.DataFrame:
    means = run_sql(
        f"""
        SELECT point_id, month, avg(mdt) AS mdt FROM ({study_sql.USABLE_TRAFFIC})
        WHERE mdt >= 0 AND year BETWEEN 2018 AND 2022 AND point_id IN (SELECT point_id FROM points)
        GROUP BY ALL""",
        data_dir,
    ).to_pandas()
    pivoted = means.pivot(index="point_id", columns="month", values="mdt").dropna()
    return pivoted.div(pivoted.sum(axis=1), axis=0).dropna()


class TestClusters:
    def test_clusters_are_compact_converged_and_ordered_by_summer_share(
        self, spark, generated_dir, tmp_path
    ):
        shares = compute_exact_profiles(generated_dir)
        clusters_df = estimates.seasonal_profile_clusters(
            spark, generated_dir, output_dir=str(tmp_path)
        )
        actual = clusters_df.toArrow().to_pandas().set_index("point_id").sort_index()
        assert list(actual.index) == list(shares.index)
        assert np.allclose(actual.summer_share, shares[[6, 7, 8]].sum(axis=1))

        centroids = shares.groupby(actual.cluster).mean()
        distances = np.linalg.norm(shares.values[:, None] - centroids.values, axis=2)
        assert list(centroids.index) == [0, 1, 2, 3]
        assert centroids[[6, 7, 8]].sum(axis=1).is_monotonic_increasing
        assert np.allclose(actual.distance, distances.min(axis=1))
        assert (actual.distance**2).sum() < (
            (shares - shares.mean()) ** 2
        ).values.sum() / 5
        saved_profiles = pd.read_parquet(tmp_path / "cluster_profiles").sort_values(
            "cluster"
        )
        assert np.allclose(np.stack(saved_profiles.mean_shares), centroids)

    def test_clusters_are_independent_of_partitioning(self, spark):
        profiles = np.random.default_rng(0).dirichlet(np.ones(12), 60).tolist()
        df = make_df(
            spark,
            PROFILE_SCHEMA,
            [(str(n), profile) for n, profile in enumerate(profiles)],
        )
        first_df, second_df = (
            cluster_profiles(df.repartition(n), (7,)).members for n in (1, 5)
        )
        assert set(rows_of(first_df)) == set(rows_of(second_df))

    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark):
        uniform = [1 / 12] * 12
        july_only = [0.0] * 6 + [1.0] + [0.0] * 5
        df = make_df(
            spark, PROFILE_SCHEMA, [("a", july_only), ("b", uniform), ("c", uniform)]
        )
        assert_rows_equal(
            cluster_profiles(df, SUMMER_CALENDAR.months).members,
            [("a", 1.0, 1, 0.0), ("b", 0.25, 0, 0.0), ("c", 0.25, 0, 0.0)],
        )


class TestScores:
    def test_on_route_points_score_higher_than_off_route_points(
        self, spark, generated_dir
    ):
        rows = rows_of(estimates.holiday_road_scores(spark, generated_dir))
        assert sorted(row[0] for row in rows) == list(
            compute_exact_profiles(generated_dir).index
        )
        scores = defaultdict(list)
        for _, on_route, score in rows:
            assert 0 <= score <= 1
            scores[on_route].append(score)
        assert np.greater.outer(scores[True], scores[False]).mean() > 0.75

    def test_own_label_does_not_leak_into_score(self, spark):
        profiles = np.random.default_rng(0).dirichlet(np.ones(12), 40).tolist()
        other_rows = [
            (str(n), profile, 100.0 + n, profile[6] > 0.06)
            for n, profile in enumerate(profiles)
        ]

        def compute_scores(label: bool) -> dict:
            df = make_df(
                spark,
                PROFILE_SCHEMA,
                [("twin of 0", profiles[0], 100.0, label), *other_rows],
            )
            return dict(holiday_scores(df).drop("on_route").collect())

        before = compute_scores(True)
        after = compute_scores(False)
        assert before != after
        assert before["twin of 0"] == after["twin of 0"] == after["0"]

    def test_scores_perfectly_separable_points_with_zero_winter_traffic(self, spark):
        rows = [
            (str(n), [0.0] * 5 + [1 - n / 40, n / 40] + [0.0] * 5, 100.0, n > 20)
            for n in range(40)
        ]
        scored = holiday_scores(make_df(spark, PROFILE_SCHEMA, rows)).collect()
        assert sum((row.score > 0.5) == row.on_route for row in scored) >= 36

    @pytest.mark.parametrize(
        "labels", [[True], [False, False, False], [True, False] * 3]
    )
    def test_small_training_set_yields_valid_scores(self, spark, labels):
        rows = [
            (str(n), np.eye(12)[n].tolist(), 1.0, label)
            for n, label in enumerate(labels)
        ]
        scores = [
            row.score
            for row in holiday_scores(make_df(spark, PROFILE_SCHEMA, rows)).collect()
        ]
        assert len(scores) == len(labels) and all(0 < score < 1 for score in scores)
