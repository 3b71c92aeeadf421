"""End-to-end tests for the batch map jobs, using synthetic trips."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from ridegrid.cli import main, parse_arguments, run
from ridegrid.functions.grid import CELLS
from ridegrid.jobs.congestion_maps import write_congestion_map, write_slot_maps
from ridegrid.operators.layers import build_ratio_geojson_features
from ridegrid.operators.map_requests import invalid_requests
from ridegrid.operators.trips import RAW_COLUMNS
from ridegrid.queries import inputs, maps
from ridegrid.sources.maps import write_geojson_frames
from tests.building import make_df, geohash
from tests.comparing import assert_same_rows, read_sorted_lines

TRIPS_CSV = f"""note,{",".join(RAW_COLUMNS)}
"east, 600 s",2016-01-01 08:00:00,2016-01-01 08:10:00,-73.98,40.75,-73.958,40.75,1,1.2
north,2016-01-01 09:00:00,2016-01-01 09:06:40,-73.98,40.75,-73.98,40.762,2,0.8
exactly 5 s,2016-01-01 10:00:00,2016-01-01 10:00:05,-73.98,40.75,-73.88,40.751,1,5.2
no cells,2016-01-01 11:00:00,2016-01-01 11:10:00,-73.98,40.75,-73.98,40.75,1,0
only 4 s,2016-01-01 12:00:00,2016-01-01 12:00:04,-73.98,40.75,-73.958,40.75,1,1.2
on the start,2016-01-01 00:00:00,2016-01-01 00:10:00,-73.98,40.75,-73.958,40.75,1,1.2
on the end,2016-01-01 23:50:00,2016-01-02 00:00:00,-73.98,40.75,-73.958,40.75,1,1.2
on the box,2016-01-01 13:00:00,2016-01-01 13:10:00,-74.262611,40.75,-73.958,40.75,1,16
no position,2016-01-01 14:00:00,2016-01-01 14:10:00,-73.98,40.75,0,0,1,1.2
bad time,never,2016-01-01 15:10:00,-73.98,40.75,-73.958,40.75,1,1.2
bad number,2016-01-01 16:00:00,2016-01-01 16:10:00,x,40.75,-73.958,40.75,1,1.2
"""
EXPECTED_CELL_SECONDS = {"dr5rud": 305 / 3, "dr5ruf": 200.0, "dr5rv4": 200.0}
EXPECTED_CELL_SECONDS |= dict.fromkeys(["dr5rue", "dr5rus", "dr5rut"], 100.0)
DATE_RANGE = ("2016-01-01", "2016-01-02")
MAP_NAME = "congestion-2016-01-01to2016-01-02"


@pytest.fixture
def trips_csv(tmp_path):
    (tmp_path / "trips.csv").write_text(TRIPS_CSV)
    return str(tmp_path / "trips.csv")


def test_congestion_map_writes_overlay_statements_from_csv(spark, trips_csv, tmp_path):
    layer = write_congestion_map(spark, trips_csv, *DATE_RANGE, 150, f"{tmp_path}/out/")
    expected = [
        (code, seconds, min(seconds / 150, 1.0))
        for code, seconds in EXPECTED_CELL_SECONDS.items()
    ]
    assert_same_rows(
        layer.select("geohash_code", "avg_block_time", "opacity"), expected
    )
    assert read_sorted_lines(tmp_path / "out" / MAP_NAME) == sorted(
        row.statement for row in layer.collect()
    )

    statement = layer.filter("geohash_code = 'dr5rud'").first().statement
    numeric_fields = {
        name: float(value)
        for name, value in re.findall(r"(\w+): (-?[\d.]+)", statement)
    }
    assert statement.count("'#FF0000'") == 2
    assert numeric_fields == {
        "strokeOpacity": 0.8,
        "strokeWeight": 1,
        "fillOpacity": pytest.approx(305 / 450),
        "north": 40.748291015625 + 0.00275,
        "south": 40.748291015625 - 0.00275,
        "east": -73.98193359375 + 0.0055,
        "west": -73.98193359375 - 0.0055,
    }


def test_readme_example_runs(spark, trips_csv):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    example = re.search("```python\n(.*?)```", readme, re.DOTALL)[1]
    namespace = {"spark": spark}
    exec(
        example.replace("trips/", trips_csv).replace("2024-03-01", DATE_RANGE[0]),
        namespace,
    )
    assert set(EXPECTED_CELL_SECONDS) - {"dr5rut"} <= {
        row.geohash_code for row in namespace["layer"].collect()
    }


def test_existing_map_is_not_overwritten(spark, trips_csv, tmp_path):
    for name in (MAP_NAME, f"{MAP_NAME}-9h"):
        (tmp_path / "out" / name).mkdir(parents=True)
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        write_congestion_map(spark, trips_csv, *DATE_RANGE, 150, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_slot_maps(
            spark, trips_csv, *DATE_RANGE, ["8h", "9h"], 150, f"{tmp_path}/out"
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_missing_trip_columns_raise_without_writing_output(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("zone,fare\n7,9.50\n")
    with pytest.raises(ValueError, match="pickup_longitude"):
        write_congestion_map(
            spark, f"{tmp_path}/zones.csv", *DATE_RANGE, 150, f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "wrong",
    [
        *({"threshold": value} for value in (0, -5, 1.5, "90.5", " 5", None, True)),
        *({"start": value} for value in ("2016-02-30", "20160101", "2016-01-02", None)),
        *(
            {"slots": value}
            for value in ("0m", "32md", "8wd", "24h", "1WD", "1 h", "", None, [])
        ),
        {"input_path": ""},
        {"out": None},
    ],
)
def test_slot_maps_reject_invalid_arguments(spark, trips_csv, tmp_path, wrong):
    valid_args = {
        "input_path": trips_csv,
        "start": DATE_RANGE[0],
        "end": DATE_RANGE[1],
        "slots": "1m",
        "threshold": 9,
    }
    with pytest.raises(ValueError):
        write_slot_maps(spark, **{**valid_args, "out": f"{tmp_path}/out", **wrong})
    assert not (tmp_path / "out").exists()


def test_slot_maps_write_one_directory_per_slot(spark, trips_csv, tmp_path):
    arguments = [
        "slot-maps",
        trips_csv,
        *DATE_RANGE,
        "1m,5wd,1wd,9h,9h",
        "150",
        str(tmp_path),
    ]
    run(spark, parse_arguments(arguments))
    cell_counts = {"1m": 6, "5wd": 6, "1wd": 0, "9h": 4}
    assert {
        slot: len(read_sorted_lines(tmp_path / f"{MAP_NAME}-{slot}"))
        for slot in cell_counts
    } == cell_counts


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["congestion-map", "in", *DATE_RANGE],
        ["congestion-map", "in", *DATE_RANGE, "0", "out"],
        ["slot-maps", "in", *DATE_RANGE, "rush", "150", "out"],
        ["live-metrics", "inbox", ",", "out"],
        ["live-metrics", "archive://tables", "driver_car", "out", "--wall-clock"],
        ["query", "unknown", "in", "out"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_cli_lists_and_runs_queries(spark, tables, tmp_path, capsys):
    main(["list"])
    assert "cell_congestion " in capsys.readouterr().out
    run(spark, parse_arguments(["query", "cell_congestion", tables, f"{tmp_path}/out"]))
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_invalid_requests_include_rejection_reason(spark):
    expected_reasons = {
        ("2024-02-30", DATE_RANGE[1], "5", None): "bad_start_date",
        (DATE_RANGE[0], None, "5", None): "bad_end_date",
        (DATE_RANGE[0], DATE_RANGE[0], "5", None): "start_not_before_end",
        (*DATE_RANGE, "0", ""): "bad_threshold",
        (*DATE_RANGE, "5", "13m"): "bad_slot",
    }
    requests = make_df(
        spark,
        "map_requests",
        [(1, *row) for row in [*expected_reasons, (*DATE_RANGE, "5", "")]],
    )
    assert_same_rows(
        invalid_requests(requests),
        [(1, *row, reason) for row, reason in expected_reasons.items()],
    )


def test_overlay_sink_writes_layer_statements(spark, tables):
    statements = maps.overlay_text(spark, tables).select("statement")
    assert_same_rows(maps.overlay_text_sink(spark, tables), statements)


def test_time_lapse_frames_are_geojson_with_exact_cell_bounds(spark, tables, tmp_path):
    rows = maps.ratio_time_lapse_export(spark, tables).collect()
    assert len(rows) == inputs.load_ratios(spark, tables).count()
    for _, code, ratio, opacity, feature_json in rows:
        feature = json.loads(feature_json)
        west, south = feature["geometry"]["coordinates"][0][0]
        east = west + CELLS.width
        north = south + CELLS.height
        ring = [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]
        assert geohash(west, south) == geohash(east - 1e-9, north - 1e-9) == code
        assert opacity == (0.01 if ratio > 1 else 0.99 if ratio == 0 else 1 - ratio)
        assert feature == {
            "type": "Feature",
            "geometry": {"type": "Polygon", "coordinates": [ring]},
            "properties": {"geohash_code": code, "ratio": ratio, "opacity": opacity},
        }

    write_geojson_frames(
        build_ratio_geojson_features(inputs.load_ratios(spark, tables)),
        f"{tmp_path}/frames",
    )
    frames = [
        read_sorted_lines(partition_dir)
        for partition_dir in (tmp_path / "frames").glob("window_ms=*")
    ]
    assert len(frames) == len({row.window_start for row in rows})
    assert sorted(sum(frames, [])) == sorted(row.feature for row in rows)
