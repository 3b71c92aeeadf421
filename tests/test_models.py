"""Tests for approximations against exact results, and for models against held-out data."""

from __future__ import annotations

import random
from datetime import date
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ridegrid.models import clusters, durations, routes, shortages
from ridegrid.models.districts import detect_travel_districts
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.covers import compute_cell_times, exact_cover
from ridegrid.operators.estimates import (
    estimate_congestion_from_sample,
    estimate_distinct_drivers,
    driver_sketches,
)
from ridegrid.operators.messages import parse_orders
from ridegrid.operators.tracks import driver_tracks, is_driving_step
from ridegrid.operators.trips import clean_trips
from ridegrid.queries import inputs, learned
from ridegrid.queries.messages_sql import (
    ORDERS_TYPED,
    PINGS_WITH_CELL,
    SUPPLY_DEMAND_RATIO,
)
from ridegrid.queries.trips_sql import SAMPLED_TIMES, TRIP_ENDPOINTS
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.streaming.deliveries import start_busy_corridors
from tests.building import (
    BASE_TIME,
    cell,
    make_df,
    geohash,
    haversine,
    order,
    ping,
    spot,
    trip,
    write_tables,
)
from tests.comparing import to_arrow_table, assert_same_rows, to_sorted_rows, run_sql
from tests.crashing import replay_with_crashes

OCTOBER_START = pd.Timestamp("2024-10-01")


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


def exact(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def to_pandas_df(df):
    return to_arrow_table(df).to_pandas()


def test_distinct_driver_estimates_are_close_to_exact_counts(spark, tables):
    pings = exact(tables, PINGS_WITH_CELL)
    estimated = to_pandas_df(learned.approx_distinct_drivers(spark, tables))
    for zoom in (4, 5, 6):
        keys = [pings.geohash_code.str[:zoom], pings.record_ts.dt.floor("h")]
        expected = pings.groupby(keys).driver_id.agg(["size", "nunique"])
        actual = (
            estimated[estimated.zoom == zoom]
            .set_index(["tile", "hour_start"])
            .sort_index()
        )
        assert actual.pings.to_dict() == expected["size"].to_dict()
        assert (
            np.abs(actual.drivers.to_numpy() - expected["nunique"].to_numpy()).max()
            <= 1
        )


def test_sketches_have_bounded_size_and_merge_across_hours(spark):
    pings = spark.range(300_000).select(
        (F.col("id") % 200_000).alias("driver_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 50)).alias("record_ts"),
        F.lit(1.0).alias("lon"),
        F.lit(1.0).alias("lat"),
    )
    sketches = driver_sketches(pings)
    assert [len(row.sketch) < 17_000 for row in sketches.collect()] == [True, True]
    (daily,) = estimate_distinct_drivers(sketches, zooms=[2], hours=24).collect()
    assert daily.pings == 300_000 and daily.drivers == pytest.approx(200_000, rel=0.03)


def test_quantile_estimates_have_bounded_rank_error(spark, medium):
    cell_times = exact(medium, SAMPLED_TIMES)
    groups = cell_times.groupby(["geohash_code", cell_times.picked_up.dt.hour]).indices
    estimated = to_sorted_rows(learned.approx_block_time_quantiles(spark, medium))
    assert len(estimated) == len(groups)
    for code, hour, trip_count, *estimates in estimated:
        values = cell_times.block_time.to_numpy()[groups[code, hour]]
        assert trip_count == len(values) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (q + 0.01) * trip_count + 1
            assert (values <= estimate).sum() >= max((q - 0.01) * trip_count - 1, 1)


def test_corridor_summary_at_capacity_keeps_error_bounds_across_crashes(
    spark, medium, tmp_path
):
    min_share = 0.005
    exact_counts = (
        exact(medium, TRIP_ENDPOINTS).groupby(["origin", "destination"]).size()
    )
    replay = ArchiveReplay.of_deliveries(inputs.load_raw_trips(spark, medium))
    raw_trips = replay.stream("trips")
    start_query = partial(start_busy_corridors, raw_trips, str(tmp_path), min_share)
    result = replay_with_crashes(replay, start_query, tmp_path)
    reported = to_pandas_df(result).set_index(["origin", "destination"]).trips
    threshold = min_share * exact_counts.sum()
    assert len(exact_counts) > 4 / min_share and len(reported) > 0
    assert set(exact_counts[exact_counts >= 1.25 * threshold].index) <= set(
        reported.index
    )
    assert exact_counts[reported.index].min() >= threshold
    assert (exact_counts[reported.index] - reported).between(0, threshold / 4).all()
    assert (
        spark.read.parquet(str(max(tmp_path.glob("table/commit=*")))).count()
        <= 4 / min_share
    )


def test_congestion_estimate_samples_whole_trips_regardless_of_row_order(spark):
    rng = random.Random(8)
    rows = [
        trip(spot(0.5, 0.5), spot(1.4, 0.5), seconds=rng.gauss(600, 100))
        for _ in range(5000)
    ]
    estimates = [
        estimate_congestion_from_sample(
            clean_trips(make_df(spark, "taxi_trips", ordered_rows))
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(*estimates)
    first, second = estimates[0].collect()
    assert first[1:] == pytest.approx(second[1:])
    assert 400 < first.sampled_trips < 600
    assert first.std_error == pytest.approx(50 / first.sampled_trips**0.5, rel=0.15)
    assert abs(first.est_block_time - 300) < 4 * first.std_error


def test_duration_model_beats_constant_speed_and_can_be_reloaded(
    spark, medium, tmp_path
):
    trips = inputs.clean_trips(spark, medium)
    model_path = f"{tmp_path}/model"
    predicted, metrics = durations.train_duration_model(
        trips, OCTOBER_START.date(), model_path
    )
    labelled = exact(medium, TRIP_ENDPOINTS).set_index("trip_id")
    labelled["metres"] = [
        haversine(row[:2], row[2:]) for row in labelled.filter(regex="_l").to_numpy()
    ]
    training = labelled[labelled.pickup_time < OCTOBER_START.timestamp()]
    held_out = labelled.drop(training.index)
    rows = to_pandas_df(predicted).set_index("trip_id")
    baseline = held_out.metres * training.duration.sum() / training.metres.sum()
    predictions = rows.predicted_duration, baseline
    errors = [
        (held_out.duration - prediction).abs().mean() for prediction in predictions
    ]
    assert rows.duration.to_dict() == held_out.duration.to_dict()
    assert errors[0] <= 0.85 * errors[1]
    assert_same_rows(metrics, [(len(rows), *errors)])

    unlabelled = trips.join(predicted, "trip_id", "left_semi").drop(
        "duration", "dropoff_time"
    )
    reloaded_predictions = durations.predict_durations(
        PipelineModel.load(model_path), unlabelled
    )
    assert_same_rows(
        reloaded_predictions.select("trip_id", "predicted_duration"),
        predicted.drop("duration"),
    )


def test_demand_forecast_beats_daily_average(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    trips = exact(data_dir, TRIP_ENDPOINTS)
    district = trips.origin.str[:5]
    day = pd.to_datetime(trips.pickup_time, unit="s").dt.date
    daily_average = district[day < date(2024, 12, 4)].value_counts() / 338
    exact_counts = trips.groupby([district, day]).size().to_dict()
    rows = to_pandas_df(learned.demand_forecast(spark, data_dir))
    days_per_district = rows.groupby("district").pickup_date.nunique()
    assert days_per_district.to_dict() == dict.fromkeys(daily_average.index, 28)
    assert list(rows.pickups) == [
        exact_counts.get(key, 0) for key in zip(rows.district, rows.pickup_date)
    ]
    errors = [
        np.linalg.norm(rows.pickups - pred)
        for pred in (rows.forecast, rows.district.map(daily_average))
    ]
    assert rows.forecast.min() >= 0 and errors[0] <= 0.9 * errors[1]


def test_congestion_forecast_beats_cell_mean(spark, medium):
    keys = ["geohash_code", "weekend", "pickup_hour"]
    cell_times = exact(medium, SAMPLED_TIMES)
    pickup_dt = cell_times.picked_up.dt
    cell_times = cell_times.assign(
        weekend=pickup_dt.weekday >= 5, pickup_hour=pickup_dt.hour
    )
    training = cell_times[cell_times.picked_up < OCTOBER_START]
    rows = to_pandas_df(learned.congestion_forecast(spark, medium))
    assert (
        len(rows) == 48 * training.geohash_code.nunique()
        and rows.predicted_time.min() > 0
    )
    training_counts = rows[rows.training_trips > 0].set_index(keys).training_trips
    assert training_counts.to_dict() == training.groupby(keys).size().to_dict()
    scored = cell_times.drop(training.index).merge(rows, on=keys)
    cell_mean = scored.geohash_code.map(
        training.groupby("geohash_code").block_time.mean()
    )
    errors = [
        (scored.block_time - pred).abs().mean()
        for pred in (scored.predicted_time, cell_mean)
    ]
    assert errors[0] <= 0.97 * errors[1]


def test_shortage_model_meets_auc_threshold_without_data_leakage(
    spark, medium, tmp_path
):
    ratios = inputs.load_ratios(spark, medium)
    model_path = f"{tmp_path}/model"
    predicted, metrics = shortages.train_shortage_model(
        ratios, learned.WINDOWS_HELD_OUT_FROM, model_path
    )
    rows = to_pandas_df(cells_to_geohashes(predicted))
    metrics = metrics.first()
    exact_ratios = exact(medium, SUPPLY_DEMAND_RATIO)
    shortage_rows = exact_ratios[exact_ratios.demand > exact_ratios.supply]
    positive_keys = set(
        zip(
            shortage_rows.window_start - pd.Timedelta("10min"),
            shortage_rows.geohash_code,
        )
    )
    labels = [key in positive_keys for key in zip(rows.window_start, rows.geohash_code)]
    assert list(rows.short_next) == labels
    assert (
        len(rows)
        == exact_ratios.window_start.between(
            "2025-01-10 22:00", "2025-01-11 01:40"
        ).sum()
    )
    pos_scores, neg_scores = (
        rows.probability[rows.short_next == label].values for label in (True, False)
    )
    assert metrics.auc == pytest.approx(
        (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2, abs=1e-3
    )
    assert metrics.auc >= 0.75 and metrics.model_mse < metrics.baseline_mse

    up_to_cutoff = (
        F.unix_seconds("window_start") <= BASE_TIME.replace(hour=23).timestamp()
    )
    features = shortages.build_shortage_features(ratios.where(up_to_cutoff))
    cutoff_predictions = PipelineModel.load(model_path).transform(features)
    cutoff_predictions = cutoff_predictions.join(
        predicted, ["window_start", "cell"], "left_semi"
    )
    columns = ["window_start", "cell", "probability"]
    assert_same_rows(
        cutoff_predictions.select(columns),
        predicted.where(up_to_cutoff).select(columns),
    )


def test_hourly_profile_clusters_are_compact_and_converged(spark, medium):
    cell_times = exact(medium, SAMPLED_TIMES)
    counts = pd.crosstab(cell_times.geohash_code, cell_times.picked_up.dt.hour)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = learned.cell_rhythm_clusters(spark, medium)
    rows = to_pandas_df(result).set_index("geohash_code").sort_index()
    centroids = profiles.groupby(rows.cluster_id).mean()
    assert rows.trips.to_dict() == counts.sum(axis=1).to_dict() and len(centroids) == 4
    assert all(
        cluster_id == min(codes)
        for cluster_id, codes in rows.groupby("cluster_id").groups.items()
    )
    assigned_dist = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[rows.cluster_id].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert rows.distance.to_numpy() == pytest.approx(assigned_dist)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_few_distinct_profiles_yield_one_cluster_each(spark):
    rows = [
        trip(spot(0.5, hour), spot(2.5, hour), f"2024-03-05 0{hour}:00:00")
        for hour in (1, 5)
    ]
    cell_times = compute_cell_times(
        clean_trips(make_df(spark, "taxi_trips", rows * 50)), exact_cover
    )
    result = clusters.cluster_by_hourly_profile(cell_times).collect()
    assert len(result) == 6 and len({row.cluster_id for row in result}) == 2
    assert {row.distance for row in result} == {0}


def test_staging_points_are_close_to_orders_regardless_of_partitioning(spark, medium):
    orders = exact(medium, ORDERS_TYPED).drop_duplicates("record_id")
    orders = orders.query(
        "-74.262611 < lon < -73.694086 and 40.492765 < lat < 40.920628"
    )
    result = learned.driver_staging_points(spark, medium)
    points = to_pandas_df(result).sort_values(["lon", "lat"])
    order_coords, centroids = (
        pdf[["lon", "lat"]].values * (84.3, 111.2) for pdf in (orders, points)
    )
    sq_distances = ((order_coords[:, None] - centroids) ** 2).sum(axis=2)
    sq_distances_by_point = pd.Series(sq_distances.min(axis=1)).groupby(
        sq_distances.argmin(axis=1)
    )
    assert list(points.point_no) == list(range(1, 21))
    assert list(points.ride_orders) == list(sq_distances_by_point.size())
    assert list(points.mean_sq_km) == pytest.approx(list(sq_distances_by_point.mean()))
    assert sq_distances.min(axis=1).mean() <= 0.05 * order_coords.var(axis=0).sum()
    assert_same_rows(
        clusters.find_staging_points(inputs.orders(spark, medium).repartition(5)),
        result,
    )


def test_few_distinct_positions_yield_one_staging_point_each(spark):
    points = [(-74.0, 40.7), (-73.9, 40.8), (-73.9, 40.800000000001)]
    messages = make_df(
        spark, "order_messages", [order(point) for point in [*points * 2, (0, 0)]]
    )
    expected = [
        (point_no, *point, 2, 0.0) for point_no, point in enumerate(points, start=1)
    ]
    assert_same_rows(
        clusters.find_staging_points(parse_orders(messages)), expected, tolerance=0
    )


def test_districts_have_higher_modularity_than_geohash_prefixes(spark, medium):
    edges = exact(medium, TRIP_ENDPOINTS).query("origin != destination")

    def modularity(cell_to_district):
        src = edges.origin.map(cell_to_district)
        dst = edges.destination.map(cell_to_district)
        return (src == dst).mean() - (
            pd.concat([src, dst]).value_counts(True) ** 2
        ).sum()

    rows = to_pandas_df(learned.travel_districts(spark, medium)).set_index(
        "geohash_code"
    )
    assert sorted(rows.index) == sorted({*edges.origin, *edges.destination})
    assert all(
        district == min(codes)
        for district, codes in rows.groupby("district").groups.items()
    )
    assert list(rows.modularity.unique()) == [pytest.approx(modularity(rows.district))]
    assert modularity(rows.district) >= modularity(lambda code: code[:5]) + 0.03


def test_detects_districts_smaller_than_geohash_prefix(spark):
    points = [spot(0.5, north + 0.5) for north in range(6)]
    assert len({geohash(*point, 5) for point in points}) == 1
    edges = [(0, 1), (1, 2), (2, 0), (3, 4), (4, 5), (5, 3), (2, 3)]
    trips = clean_trips(
        make_df(spark, "taxi_trips", [trip(points[a], points[b]) for a, b in edges])
    )
    assert detect_travel_districts(trips).first().modularity == pytest.approx(
        6 / 7 - 1 / 2
    )


def test_routes_follow_roads_with_straight_line_fallback(spark, tmp_path):
    road = (
        [(0, n) for n in range(3)]
        + [(e, 3) for e in range(8)]
        + [(8, 3 - n) for n in range(4)]
    )
    pings = [
        ping(driver_id, spot(east + 0.5, north + 0.5), 60 * step)
        for driver_id in range(20)
        for step, (east, north) in enumerate(road)
    ]
    pings += [ping(99, spot(east + 0.5, 0.5), 60 * east) for east in range(9)]
    road_trip = trip(spot(8.5, 0.5), spot(0.5, 0.5), seconds=900)
    unmapped_trip = trip(spot(0.5, -20.5), spot(2.5, -19.5))
    round_trip = trip(spot(5, 5), spot(5, 5))
    trips = [road_trip, unmapped_trip, round_trip]
    data_dir = write_tables(tmp_path, ping_messages=pings, taxi_trips=trips)

    edge_costs = routes.learn_edge_costs(inputs.load_tracks(spark, data_dir))
    empty_paces = make_df(spark, "cell bigint, pace double", [])
    straight_line = [(0, -21), (1, -21), (1, -20), (2, -20)]
    assert_same_rows(
        routes.routed_cell_times(
            inputs.clean_trips(spark, data_dir), edge_costs, empty_paces
        ),
        [
            (road_trip[0], step, cell(*offset), 60.0)
            for step, offset in enumerate(road[::-1])
        ]
        + [
            (unmapped_trip[0], step, cell(*offset), 150.0)
            for step, offset in enumerate(straight_line)
        ]
        + [(round_trip[0], 0, cell(5, 5), 600.0)],
    )


def test_slow_cell_is_allocated_larger_share_of_trip_duration(spark, tmp_path):
    step_seconds = [10] * 10 + [30] * 10 + [10] * 10
    pings = [
        ping(driver_id, spot((step + 0.5) / 10, 0.5), offset_s)
        for driver_id in range(200)
        for step, offset_s in enumerate(accumulate(step_seconds))
    ]
    trips = [trip(spot(0.5, 0.5), spot(2.5, 0.5), seconds=500)]
    data_dir = write_tables(tmp_path, ping_messages=pings, taxi_trips=trips)
    steps = learned.route_inference(spark, data_dir).orderBy("step").collect()
    assert [row.block_time for row in steps] == pytest.approx([100, 300, 100], rel=0.05)


def test_finds_long_detour_regardless_of_other_trips(spark):
    road = [(0, n) for n in range(20)] + [(e, 20) for e in range(6)]
    road += [(6, 20 - n) for n in range(21)]
    cells = [cell(*offset) for offset in road]
    edges = [(*sorted(pair), 10) for pair in zip(cells, cells[1:])]
    edge_costs = make_df(spark, "low bigint, high bigint, toll bigint", edges)
    for other_endpoints in ([], [(cell(0, 1), cell(-30, 45))]):
        endpoints = [(cells[0], cells[-1]), *other_endpoints]
        corridors = make_df(spark, "origin bigint, destination bigint", endpoints)
        assert (
            routes.infer_routes(corridors, edge_costs).orderBy("origin").first().cells
            == cells
        )


def test_inferred_routes_overlap_held_out_rides_more_than_straight_lines(spark, medium):
    tracks = driver_tracks(inputs.rides(spark, medium))
    is_held_out = F.col("driver_id") % 5 == 0
    held_out_rides = (
        tracks.where(is_held_out & is_driving_step())
        .groupBy("driver_id")
        .agg(
            F.min_by("cell", "ts_ms").alias("origin"),
            F.max_by("cell", "ts_ms").alias("destination"),
            F.collect_set("cell").alias("driven"),
        )
        .where(F.size("driven") >= 5)
    )
    jaccard = F.size(F.array_intersect("cells", "driven")) / F.size(
        F.array_union("cells", "driven")
    )

    def mean_jaccard(edge_costs):
        inferred = routes.infer_routes(
            held_out_rides.select("origin", "destination").distinct(), edge_costs
        )
        return (
            held_out_rides.join(inferred, ["origin", "destination"])
            .agg(F.avg(jaccard))
            .first()[0]
        )

    edge_costs = routes.learn_edge_costs(tracks.where(~is_held_out))
    assert mean_jaccard(edge_costs) >= max(
        mean_jaccard(edge_costs.limit(0)) + 0.25, 0.6
    )


def test_inferred_routes_connect_endpoints_and_preserve_total_duration(spark, tables):
    trips = exact(tables, TRIP_ENDPOINTS).set_index("trip_id").sort_index()
    steps = (
        to_pandas_df(learned.route_inference(spark, tables))
        .sort_values("step")
        .groupby("trip_id")
    )
    assert steps.geohash_code.first().to_dict() == trips.origin.to_dict()
    assert steps.geohash_code.last().to_dict() == trips.destination.to_dict()
    assert steps.geohash_code.nunique().equals(steps.geohash_code.size())
    assert list(steps.block_time.sum()) == pytest.approx(list(trips.duration))
