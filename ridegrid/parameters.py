"""Job parameters, their defaults, and validation that runs before any work starts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SLOT_PATTERN = "([0-9]+)(md|wd|m|h)"

MIN_TRIP_SECONDS = 5
CONGESTION_THRESHOLD_SECONDS = 150
MAX_THRESHOLD = 2**31 - 1
WINDOW_SECONDS = 600

DRIVER_TOPICS = "driver_car,driver_taxi,driver_van"
ORDER_TOPIC = "order"


def to_midnight_epoch(day: date) -> int:
    """Return the epoch seconds of midnight UTC at the start of ``day``."""
    return (day - date(1970, 1, 1)).days * 86_400


def parse_date(text: str) -> date:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    if not isinstance(text, str) or not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"a date must be written yyyy-MM-dd, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date") from error


def parse_threshold(value: int | str) -> int:
    """Parse the threshold, in seconds per cell, at which a map shows full congestion."""
    if not re.fullmatch("[0-9]+", str(value)) or not 1 <= int(value) <= MAX_THRESHOLD:
        raise ValueError(
            f"the threshold must be a positive whole number, got {value!r}"
        )
    return int(value)


def parse_topics(text: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    topics = [topic.strip() for topic in (text or "").split(",") if topic.strip()]
    if not topics:
        raise ValueError("at least one topic is needed")
    return topics


def require_path(path: str, description: str) -> str:
    """Reject an empty path, which would otherwise resolve to the working or root directory."""
    if not path:
        raise ValueError(f"the {description} is missing")
    return str(path)


@dataclass(frozen=True)
class Box:
    """A longitude/latitude rectangle in degrees, with exclusive bounds."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float

    def __post_init__(self) -> None:
        if not (self.min_lon < self.max_lon and self.min_lat < self.max_lat):
            raise ValueError(f"each minimum must lie below its maximum: {self}")


@dataclass(frozen=True)
class Period:
    """The open interval between two UTC midnights; the end date is excluded."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the start date {self.start} must lie before the end {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(parse_date(start), parse_date(end))


@dataclass(frozen=True)
class SlotUnit:
    """A calendar unit whose recurring slots are numbered ``first`` to ``last``, inclusive."""

    name: str
    first: int
    last: int


# Keyed by the unit suffix of a slot such as "19h". Weekday 1 is Monday.
SLOT_UNITS = {
    "m": SlotUnit("month", 1, 12),
    "md": SlotUnit("month_day", 1, 31),
    "wd": SlotUnit("weekday", 1, 7),
    "h": SlotUnit("hour", 0, 23),
}


@dataclass(frozen=True)
class Slot:
    """A recurring calendar interval: ``1m`` is January and ``19h`` is 7 pm."""

    text: str
    unit: str
    number: int

    @classmethod
    def parse(cls, text: str) -> Slot:
        match = re.fullmatch(SLOT_PATTERN, text) if isinstance(text, str) else None
        if not match:
            raise ValueError(
                f"a slot is a number followed by m, md, wd or h, got {text!r}"
            )
        number, unit = int(match[1]), SLOT_UNITS[match[2]]
        if not unit.first <= number <= unit.last:
            raise ValueError(
                f"a {unit.name} slot runs from {unit.first} to {unit.last}: {text!r}"
            )
        return cls(text, unit.name, number)


# Default bounding box and reporting period for analyses.
CITY_BOUNDS = Box(
    min_lon=-74.262611, max_lon=-73.694086, min_lat=40.492765, max_lat=40.920628
)
REPORT_YEAR = Period(date(2024, 1, 1), date(2025, 1, 1))
