"""Congestion, supply and demand analytics for ride-hailing fleets, on a geohash grid."""

__version__ = "0.1.0"
