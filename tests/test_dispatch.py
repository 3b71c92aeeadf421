"""Tests for nearest-driver search, one-to-one matching and rebalancing against brute force."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegrid.operators import matching, nearest
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.matching import FRONT_TASKS, match_orders
from ridegrid.operators.nearest import find_nearest_driver
from ridegrid.operators.rebalancing import solve_min_cost_transport, rebalance_fleet
from ridegrid.operators.shortlists import build_shortlist
from ridegrid.queries import inputs
from ridegrid.queries.drivers import fleet_rebalancing, order_driver_matching
from ridegrid.queries.drivers_sql import ORDER_NEAREST_DRIVER
from ridegrid.queries.messages_sql import (
    DISTINCT_SUPPLY_RATIO,
    ORDERS_TYPED,
    PINGS_TYPED,
)
from tests.building import (
    BASE_TIME,
    cell,
    make_df,
    geohash,
    haversine,
    order,
    ping,
    spot,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write skewed ping and order tables and return their directory.

    The data has one hot cell with a depot, a shared pickup point and a shared driver ID, plus
    a cluster on the antimeridian. Later minutes have far more orders than drivers, far more
    drivers than orders, and all drivers at one location with all orders at another.
    """
    rng = random.Random(5)

    def random_point():
        return spot(rng.random(), rng.random())

    def antimeridian_point():
        return rng.choice([-1, 1]) * rng.uniform(179.995, 180), rng.uniform(60, 60.005)

    def random_time():
        return rng.randrange(110_000) / 1000

    depot = spot(0.2, 0.2)
    pickup_point = spot(0.7, 0.6)
    pings = [
        ping(rng.randrange(400), random_point(), random_time()) for _ in range(700)
    ]
    pings += [ping(1000 + n, depot, random_time()) for n in range(90)]
    pings += [ping(999_999, depot, random_time()) for _ in range(60)]
    pings += [ping(2000 + n, antimeridian_point(), random_time()) for n in range(40)]
    orders = [
        order(sample(), random_time())
        for sample in [random_point] * 300 + [antimeridian_point] * 40
    ]
    orders += [
        order(point, random_time()) for point in [depot] * 60 + [pickup_point] * 60
    ]
    pings += [ping(n, random_point(), 600) for n in range(20)]
    orders += [order(pickup_point, 600) for _ in range(400)]
    pings += [ping(n, rng.choice([depot, random_point()]), 1200) for n in range(400)]
    orders += [order(random_point(), 1200) for _ in range(20)]
    pings += [ping(n, (0, 0), 1800) for n in rng.sample(range(999), 150)]
    orders += [order((0, 0.001), 1800) for _ in range(90)]
    data_dir = tmp_path_factory.mktemp("crowd")
    return write_tables(data_dir, ping_messages=pings, order_messages=orders)


def brute_force_match(data_dir):
    def market_key(time, point):
        return time.replace(second=0, microsecond=0), geohash(*point)

    def is_valid_point(point):
        return abs(point[0]) <= 180 and abs(point[1]) <= 90

    latest_positions = {}
    drivers_by_market = defaultdict(list)
    for _, _, time, driver_id, *point, _ in sorted(
        to_sorted_rows(run_sql(data_dir, PINGS_TYPED)),
        key=lambda row: (row[-1], row[0]),
    ):
        latest_positions[market_key(time, point)[0], driver_id] = point
    for (time, driver_id), point in latest_positions.items():
        drivers_by_market[market_key(time, point)].append((driver_id, point))

    result, pairs, matched_drivers = {}, [], set()
    for record_id, time, _, *point in set(
        to_sorted_rows(run_sql(data_dir, ORDERS_TYPED))
    ):
        minute, code = market_key(time, point)
        result[record_id] = (record_id, code, None, None)
        for driver_id, driver_point in drivers_by_market[minute, code]:
            if is_valid_point(point) and is_valid_point(driver_point):
                distance_m = haversine(point, driver_point)
                pairs.append(
                    (round(distance_m * 1000), record_id, driver_id, minute, distance_m)
                )
    for _, record_id, driver_id, minute, distance_m in sorted(pairs):
        if result[record_id][2] is None and (minute, driver_id) not in matched_drivers:
            result[record_id] = (*result[record_id][:2], driver_id, distance_m)
            matched_drivers.add((minute, driver_id))
    return result.values()


def test_splitting_dense_boxes_preserves_nearest_driver(spark, crowd):
    pings = inputs.pings(spark, crowd)
    orders = inputs.orders(spark, crowd)
    result = find_nearest_driver(pings, orders, box_capacity=12, pair_budget=0)
    assert_matches_sql(result, crowd, ORDER_NEAREST_DRIVER)


def test_hot_cell_join_keys_stay_within_pair_budget(spark, crowd, monkeypatch):
    pairs_per_key = []
    original_join = nearest._meetings

    def join_spy(orders_df, drivers_df):
        pairs = original_join(orders_df, drivers_df)
        pairs_per_key.extend(
            row[-1] for row in pairs.groupBy(*nearest.BOX, "salt").count().collect()
        )
        return pairs

    monkeypatch.setattr(nearest, "_meetings", join_spy)
    pings = inputs.pings(spark, crowd)
    orders = inputs.orders(spark, crowd)
    result = find_nearest_driver(pings, orders, pair_budget=2000)
    assert_matches_sql(result, crowd, ORDER_NEAREST_DRIVER)
    assert max(pairs_per_key) <= 1.5 * 2000


def count_shuffled_rows(spark, action):
    """Return the total shuffle write records of all jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    attempts = map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_shuffled_rows_per_message_do_not_grow_with_density(spark, tmp_path):
    rng = random.Random(3)

    def random_point():
        return spot(rng.random() / 2, rng.random() / 2)

    def shuffled_rows_per_driver(num_drivers):
        data_dir = write_tables(
            tmp_path / str(num_drivers),
            ping_messages=[
                ping(driver_id, random_point()) for driver_id in range(num_drivers)
            ],
            order_messages=[order(random_point(), 30) for _ in range(num_drivers // 2)],
        )

        def run_search():
            result = find_nearest_driver(
                inputs.pings(spark, data_dir), inputs.orders(spark, data_dir)
            )
            assert_matches_sql(result, data_dir, ORDER_NEAREST_DRIVER)

        return count_shuffled_rows(spark, run_search) / num_drivers

    assert 0 < shuffled_rows_per_driver(3000) <= 1.05 * shuffled_rows_per_driver(300)


@pytest.mark.parametrize(
    "limits", [{"box_capacity": 1}, {"task_points": 500}, {"task_points": 0}]
)
def test_nearest_driver_is_consistent_within_and_across_tasks(spark, crowd, limits):
    result = find_nearest_driver(
        inputs.pings(spark, crowd), inputs.orders(spark, crowd), **limits
    )
    assert_matches_sql(result, crowd, ORDER_NEAREST_DRIVER)


@pytest.mark.parametrize("box_capacity", [1, 64])
def test_equidistant_drivers_tie_at_millimetre_precision(spark, tmp_path, box_capacity):
    rng = random.Random(4)
    ring = [(rng.uniform(-180, 180), 89.999 + rng.random() * 2e-8) for _ in range(1500)]
    data_dir = write_tables(
        tmp_path,
        ping_messages=[ping(2**62 + n, point) for n, point in enumerate(ring)],
        order_messages=[
            order((0, 90), offset_s) for offset_s in (-0.001, 0, 60, 60.001)
        ],
    )
    pings = inputs.pings(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    result = find_nearest_driver(pings, orders, box_capacity=box_capacity)
    assert_matches_sql(result, data_dir, ORDER_NEAREST_DRIVER)


def test_district_shortlist_keeps_only_nearest_driver_per_order():
    drivers = [(0, False, n, *spot(0.5 + n / 1000, 0.5), 0, 9) for n in range(1, 200)]
    columns = ["district", "is_order", "id", "lon", "lat", "since", "until"]
    pdf = pd.DataFrame(
        [*drivers, (0, True, 777, *spot(0.5, 0.5), 5, 5)], columns=columns
    )
    shortlist = build_shortlist(pdf, reach=500.0, box_capacity=8, pair_budget=1000)
    assert shortlist[["record_id", "driver_id", "crowded"]].values.tolist() == [
        [777, 1, False]
    ]


def test_null_record_id_preserves_precision_of_large_ids(spark, tmp_path):
    point = spot(0.5, 0.5)
    record_ids = [None, 2**62 + 1, 2**62 + 2]
    data_dir = write_tables(
        tmp_path,
        ping_messages=[ping(2**62 + 3, point)],
        order_messages=[(record_id, *order(point)[1:]) for record_id in record_ids],
    )
    result = find_nearest_driver(
        inputs.pings(spark, data_dir), inputs.orders(spark, data_dir)
    )
    assert_same_rows(result, [(record_id, 2**62 + 3, 0.0) for record_id in record_ids])


def test_matching_equals_brute_force(spark, tables):
    assert_same_rows(
        order_driver_matching(spark, tables), brute_force_match(tables), 1e-7
    )


def test_splitting_large_markets_preserves_matching(spark, crowd):
    matched = match_orders(inputs.pings(spark, crowd), inputs.orders(spark, crowd), 100)
    assert_same_rows(cells_to_geohashes(matched), brute_force_match(crowd), 1e-7)


def test_distant_clusters_are_matched_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    apply_per_group = matching.apply_per_group
    max_group_size = FRONT_TASKS * 16

    def apply_with_size_limit(df, keys, func, schema):
        def checked_func(group):
            if len(group) > max_group_size:
                raise ValueError(f"a task got {len(group)} points")
            return func(group)

        return apply_per_group(df, keys, checked_func, schema)

    monkeypatch.setattr(matching, "apply_per_group", apply_with_size_limit)

    def random_point_near(centre):
        return spot(centre + rng.random() / 50, centre + rng.random() / 50)

    data_dir = write_tables(
        tmp_path,
        ping_messages=[
            ping(driver_id, random_point_near(0.1)) for driver_id in range(150)
        ],
        order_messages=[order(random_point_near(0.9)) for _ in range(150)],
    )
    matched = match_orders(
        inputs.pings(spark, data_dir), inputs.orders(spark, data_dir), 16
    )
    assert_same_rows(cells_to_geohashes(matched), brute_force_match(data_dir), 1e-7)


PLACES = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 2)), min_size=1, max_size=6
)


@given(PLACES, PLACES)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_transport_cost_equals_brute_force_minimum(supply_points, demand_points):
    def manhattan_distance(a, b):
        return abs(a[0] - b[0]) + abs(a[1] - b[1])

    sources = Counter(supply_points)
    sinks = Counter(demand_points)
    surplus, deficit = (np.array(list(counts.values())) for counts in (sources, sinks))
    cost = np.array([[manhattan_distance(a, b) for b in sinks] for a in sources])
    flow = solve_min_cost_transport(surplus, deficit, cost)

    smaller, larger = sorted([supply_points, demand_points], key=len)
    assert flow.min() >= 0 and flow.sum() == len(smaller)
    assert all(flow.sum(axis=1) <= surplus) and all(flow.sum(axis=0) <= deficit)
    min_cost = min(
        sum(map(manhattan_distance, smaller, perm))
        for perm in permutations(larger, len(smaller))
    )
    assert (flow * cost).sum() == min_cost


def test_rebalancing_prefers_lowest_total_cost_over_closest_move(spark):
    counts = [(0, 5, 2), (2, 0, 3), (3, 3, 0), (5, 1, 4), (400, 0, 9)]
    schema = "window_start timestamp, cell bigint, drivers bigint, ride_orders bigint"
    balance = make_df(
        spark, schema, [(BASE_TIME, cell(east, 0), *rest) for east, *rest in counts]
    )
    expected = [(cell(0, 0), cell(2, 0), 3, 2), (cell(3, 0), cell(5, 0), 3, 2)]
    assert_same_rows(rebalance_fleet(balance).drop("window_start"), expected)


def test_rebalancing_leaves_no_zone_with_both_surplus_and_deficit(spark, tables):
    balance = to_sorted_rows(run_sql(tables, DISTINCT_SUPPLY_RATIO))
    net_supply = {
        (start, code): drivers - orders for start, code, drivers, orders, _ in balance
    }
    for start, source, destination, moved, _ in to_sorted_rows(
        fleet_rebalancing(spark, tables)
    ):
        assert source[:4] == destination[:4]
        assert (
            1
            <= moved
            <= min(net_supply[start, source], -net_supply[start, destination])
        )
        net_supply[start, source] -= moved
        net_supply[start, destination] += moved
    surplus_zones = {
        (start, code[:4]) for (start, code), net in net_supply.items() if net > 0
    }
    assert not surplus_zones & {
        (start, code[:4]) for (start, code), net in net_supply.items() if net < 0
    }
