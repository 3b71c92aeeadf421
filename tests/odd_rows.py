"""Edge-case rows for the tests. All data is synthetic, including the malformed text."""

from __future__ import annotations

import math
from datetime import date

from ridegrid.parameters import CITY_BOUNDS
from tests.building import (
    BASE_TIME_MS,
    make_file_event,
    message,
    order,
    ping,
    spot,
    trip,
)

_HERE, _THERE = spot(0.3, 0.4), spot(3.6, 5.2)
_INVALID_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "40.7d",
    "4 0",
    "٤٠",
    "40.75\n",
)
_INVALID_TIMESTAMPS = (
    None,
    "2024-02-30 08:00:00",
    "2024-03-05T08:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 07:59:60",
    "2024-03-05 08:00:00.0",
    " 2024-03-05 08:00:00",
    "2024-3-5 08:00:00",
)

_TRIPS = [
    *[trip((-73.98, text), _THERE, distance=text) for text in _INVALID_NUMBERS],
    *[
        trip(_HERE, _THERE, text, dropoff="2024-03-05 09:00:00")
        for text in _INVALID_TIMESTAMPS
    ],
    *[trip(_HERE, _THERE, seconds=seconds) for seconds in (-60, 0, 4, 5, 200_000)],
    *[trip(_HERE, _THERE, seconds=600 + n) for n in range(12)],
    *[
        trip(_HERE, _THERE, f"2024-05-{day:02} 03:00:00", 100 * day**2)
        for day in range(1, 30, 7)
    ],
    trip((" -7.398E+01 ", "+.4075e2"), ("-74.", "40.8")),
    trip(_HERE, _THERE, "2024-01-01 00:00:00"),
    trip(_HERE, _THERE, "2024-01-01 00:00:01"),
    trip(_HERE, _THERE, "2024-02-29 00:00:00"),
    trip(_HERE, _THERE, "2024-02-29 23:50:00"),
    trip(_HERE, _THERE, "2024-03-10 02:30:00"),
    trip(_HERE, _THERE, "2024-07-01 00:00:00"),
    trip(_HERE, _THERE, "2024-12-31 23:50:00"),
    trip(_HERE, _THERE, "1969-12-31 19:30:00"),
    trip((CITY_BOUNDS.min_lon, 40.75), _THERE),
    trip(_HERE, _HERE),
    trip(spot(0, 0), spot(0, 4)),
    trip(spot(4, 0), spot(0, 0)),
    trip(spot(0, 0), spot(2, 2)),
    trip(spot(0, 2), spot(2, 0)),
    trip(_HERE, (math.nextafter(_HERE[0], 0), 40.8)),
    trip(_HERE, (-73.9, math.nextafter(_HERE[1], 0))),
    trip((2.3, 48.8), (2.4, 48.9)),
    *[
        trip(
            _THERE,
            _HERE,
            delivered=date(2024, month, 3),
            vendor=vendor,
            fare=str(month),
        )
        for month in (4, 4, 9, 12)
        for vendor in (None, "")
    ],
]

_DISTANT_POINTS = [(10.001 + n, 50.001) for n in range(8)]
_REPLAYED_PING = ping(7, _HERE, 40)
_REPLAYED_ORDER = order(_HERE, 41, "")

_PINGS = [
    *[message(f"1,-73.98,{text},{BASE_TIME_MS}") for text in _INVALID_NUMBERS],
    *map(
        message,
        (None, "", "1,2,3", "1.0,2,3,4", f"{2**63},2,3,4", '"1",2,3,4', "1;2;3;4"),
    ),
    *[
        message(f" +2 , 2 ,3,{timestamp_ms},more,,")
        for timestamp_ms in (2**63 - 1, -(2**63), 0, -59_999, 59_999)
    ],
    message(f"3,-73.98,40.75,{BASE_TIME_MS}", topic="DRIVER_CAR"),
    *[
        ping(4, point, 9)
        for point in ((0.0, 0.0), (-0.0, 0.0), (1e300, -1e300), (181, 40))
    ],
    *[
        ping(5, point, 10 * n)
        for n, point in enumerate([(180, 90), (-180, -90), (179.9999, 5)])
    ],
    ping(-(2**63), (-179.999, 5), 20),
    ping(2**63 - 1, (-179.999, 5), 20),
    *[
        ping(6, _HERE, 0, sent)
        for skew in (120, 120.001, 3600, 3600.001)
        for sent in (skew, -skew)
    ],
    *[ping(6, _THERE, 0.0005, sent) for sent in (-120, 120, -3600)],
    *[_REPLAYED_PING] * 3,
    ping(7, _THERE, 42, sent=40),
    *[
        ping(8, _DISTANT_POINTS[0], seconds)
        for seconds in (0, 300, 600.001, 599.9995, 900.002, 4000)
    ],
    *[ping(9, _DISTANT_POINTS[1], seconds) for seconds in range(0, 4000, 250)],
    *[ping(10, _DISTANT_POINTS[2], 1800), ping(11, _DISTANT_POINTS[2], 1800)],
]

_ORDERS = [
    *[message(f"o,{text},40.75", topic="order") for text in _INVALID_NUMBERS],
    *[message(text, topic="order") for text in (None, "", "o,1", " , 1 , 2 ,,")],
    message("o,-73.98,40.75", topic="Order"),
    *[_REPLAYED_ORDER] * 3,
    *[order(point, seconds, "twice") for point, seconds in ((_HERE, 700), (_THERE, 5))],
    order(_HERE, 6, "TWICE"),
    *[
        order(point, 25)
        for point in ((-179.9999, 5), (179.9999, 5), (0, 90), (200, 95), (0, 0))
    ],
    *[order(_DISTANT_POINTS[2], seconds) for seconds in (-0.001, 0, 1679.999, 1680)],
    *[
        order(_DISTANT_POINTS[2], seconds)
        for seconds in (1800, 1860, 1860.0001, 1920, 1920.001)
    ],
    *[order(_DISTANT_POINTS[3], seconds) for seconds in (0, *[3000] * 3)],
    *[
        order(_DISTANT_POINTS[4], seconds)
        for seconds in (0, *[3600] * 3, *[30_000] * 3)
    ],
    *[order(_DISTANT_POINTS[5], seconds) for seconds in (*[0] * 6, *[3600] * 3)],
]

_SITE_ROOT = "/made up/ratio/[site]"
_SNAPSHOT_FOLDERS = {
    "first": f"{_SITE_ROOT}/congestion/1735862400000-1735863000000",
    "second": f"{_SITE_ROOT}/congestion/1735862400000-1735863600000",
    "second_again": f"{_SITE_ROOT}/congestion/1735862400001-1735863600000",
    "off_beat": f"{_SITE_ROOT}/congestion/1735862400001-1735864300000",
    "full": f"{_SITE_ROOT}/ratio/1735862400000-1735863000000",
    "empty": f"{_SITE_ROOT}/ratio/1735862400000-1745863600000",
    "rootless": "/ratio/1735862400000-1735863000000",
    "upper_case": f"{_SITE_ROOT}/Ratio/1735862400000-1735863000000",
}
_INCOMPLETE_FOLDER = f"{_SITE_ROOT}/congestion/1735862400000-1735899000000"
_SNAPSHOT_LINES = (
    "(dr5rud,0.5)",
    "(dr5rud,1)",
    "dr5rue, 0 ",
    "((dr5,2e0))",
    "(dr5rudzz,-1)",
    "(DR5RUD,3)",
    "(dr5ruda,3)",
    "(,1)",
    "(dr5ruf,NaN)",
    "(dr5ruf,1,2)",
    "(dr5ruf,1,)",
    "(dr5ruf",
    "",
)
_SNAPSHOT_FILES = (
    *[
        f"{_SNAPSHOT_FOLDERS[name]}/part-0"
        for name in _SNAPSHOT_FOLDERS
        if name not in ("empty", "second_again")
    ],
    *[
        f"{_SNAPSHOT_FOLDERS['first']}/{name}"
        for name in ("part-1", "xSUCCESSx", "_temporary/part-0")
    ],
    f"{_INCOMPLETE_FOLDER}/part-0",
    "no folder",
)

EDGE_CASE_ROWS = {
    "taxi_trips": _TRIPS,
    "ping_messages": _PINGS,
    "order_messages": _ORDERS,
    "snapshot_lines": [
        (path, line_no, text)
        for file_index, path in enumerate(_SNAPSHOT_FILES)
        for line_no, text in enumerate(_SNAPSHOT_LINES[file_index % 3 :], start=1)
    ],
    "file_events": [
        *[
            make_file_event(f"{path}/_SUCCESS", -800_000 * n)
            for n, path in enumerate(_SNAPSHOT_FOLDERS.values())
        ],
        make_file_event(f"{_SNAPSHOT_FOLDERS['second']}/_SUCCESS", 50),
        make_file_event(f"{_INCOMPLETE_FOLDER}/_SUCCESS", kind="CREATE"),
        make_file_event(f"{_INCOMPLETE_FOLDER}/_SUCCESS\n"),
        make_file_event(None, kind="RENAME"),
        make_file_event(None),
    ],
    "service_areas": [
        (1, "Wide", -100.0, 20.0, 30.0, 60.0),
        (2, "Not a number", -74.0, math.nan, 40.0, 41.0),
        (3, "Open to the east", 5.0, math.inf, 45.0, 55.0),
        (4, "Flat", -74.0, -73.0, 40.75, 40.75),
        (5, "One cell", spot(0, 0)[0], spot(1, 1)[0], spot(0, 0)[1], spot(1, 1)[1]),
    ],
    "map_requests": [
        (1, "0001-01-01", "9999-12-31", "0000000000000150", "019h"),
        (2, "2024-01-01", "2025-01-01", "2147483648", None),
        (3, "2024-01-01", "2025-01-01", "+5", None),
        (4, "2024-01-01 ", "2025-01-01", "5", None),
        (5, "2024-01-01", "2025-01-01", "2147483647", "8h\n"),
        (6, "2024-03-05", "2024-03-06", "2147483647", "2wd"),
        (7, "2024-01-01", "2025-01-01", "5", "99999999999h"),
    ],
}
