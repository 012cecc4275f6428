"""Scoring weights, city box, grid size and ranking thresholds.

All values are plain data so that a team can review them in one place. The
defaults describe the city the violation export comes from; every operator
takes a :class:`CityConfig`, so another city only needs another instance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Traffic-obstruction severity of each violation label, by exact label text
# (typos are part of the export's fixed codes and are kept as they are).
# Any label not listed here, including the non-parking offences below,
# weighs 0.
LABEL_SEVERITY: dict[str, int] = {
    "DOUBLE PARKING": 5,
    "PARKING OPPOSITE TO ANOTHER PARKED VEHICLE": 5,
    "AGAINST ONE WAY/NO ENTRY": 5,
    "PARKING IN A MAIN ROAD": 4,
    "PARKING NEAR ROAD CROSSING": 4,
    "PARKING NEAR TRAFFIC LIGHT OR ZEBRA CROSS": 4,
    "VIOLATING LANE DISIPLINE": 4,
    "JUMPING TRAFFIC SIGNAL": 4,
    "OBSTRUCTING DRIVER": 4,
    "WRONG PARKING": 3,
    "PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC": 3,
    "PARKING OTHER THAN BUS STOP": 3,
    "STOPING ON WHITE/STOP LINE": 3,
    "H T V PROHIBITED": 3,
    "NO PARKING": 2,
    "U TURN PROHIBITED": 2,
    "CARRYING LENGHTY MATERIAL": 2,
    "PARKING ON FOOTPATH": 1,
}

# Road footprint of each vehicle class, by exact vehicle_type text, in tenths
# (10 = weight 1.0). Kept in tenths so impact scores stay exact integers.
VEHICLE_WEIGHT_TENTHS: dict[str, int] = {
    "SCOOTER": 10,
    "MOTOR CYCLE": 10,
    "MOPED": 10,
    "CAR": 15,
    "JEEP": 15,
    "OTHERS": 15,
    "PASSENGER AUTO": 16,
    "VAN": 18,
    "MAXI-CAB": 18,
    "GOODS AUTO": 18,
    "TEMPO": 20,
    "SCHOOL VEHICLE": 20,
    "MINI LORRY": 22,
    "TRACTOR": 22,
    "LGV": 25,
    "TANKER": 28,
    "HGV": 30,
    "LORRY/GOODS VEHICLE": 30,
    "PRIVATE BUS": 30,
    "BUS (BMTC/KSRTC)": 30,
    "TOURIST BUS": 30,
    "FACTORY BUS": 30,
}
# Weight of any other or missing vehicle type, in tenths.
DEFAULT_VEHICLE_WEIGHT_TENTHS = 15

# Ambient-traffic multiplier by hour of day, in tenths, as inclusive
# (first hour, last hour, weight) ranges: rush hours weigh most, night least.
TIME_WEIGHT_TENTHS: tuple[tuple[int, int, int], ...] = (
    (0, 6, 6),
    (7, 10, 25),
    (11, 16, 18),
    (17, 19, 25),
    (20, 22, 12),
    (23, 23, 6),
)

# Named parts of the day, as inclusive hour ranges.
TIME_BUCKETS: tuple[tuple[str, int, int], ...] = (
    ("morning_peak", 6, 9),
    ("daytime_offpeak", 10, 15),
    ("evening_peak", 16, 19),
    ("night", 20, 23),
    ("late_night_early_morning", 0, 5),
)

# Review outcomes that mark a line as invalid (exact text).
INVALID_STATUSES: tuple[str, ...] = ("rejected", "duplicate")

# Months with monsoon rain (used as a forecaster feature).
MONSOON_MONTHS: tuple[int, ...] = (4, 5, 9, 10, 11)

# Priority tiers by rank / number of zones, inclusive upper bounds.
PRIORITY_TIERS: tuple[tuple[str, float], ...] = (
    ("Critical", 0.10),
    ("High", 0.30),
    ("Medium", 0.60),
)
LOWEST_TIER = "Low"

METRES_PER_DEGREE_LAT = 111000.0
EARTH_RADIUS_M = 6371000.0


def grid_steps(size_m: float, ref_lat: float = 13.0) -> tuple[float, float]:
    """Latitude and longitude steps, in degrees, of a square cell of ``size_m`` metres."""
    lat_step = size_m / METRES_PER_DEGREE_LAT
    lon_step = size_m / (METRES_PER_DEGREE_LAT * math.cos(math.radians(ref_lat)))
    return lat_step, lon_step


@dataclass(frozen=True)
class CityConfig:
    """Every tunable of the scoring and ranking jobs, with the city's defaults."""

    lat_range: tuple[float, float] = (12.7, 13.3)
    lon_range: tuple[float, float] = (77.3, 77.9)
    cell_size_m: float = 150.0
    ref_lat: float = 13.0
    min_zone_rows: int = 10
    min_zone_days: int = 3
    epi_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    chronic_min_rows: int = 3
    label_severity: dict[str, int] = field(default_factory=lambda: dict(LABEL_SEVERITY))
    vehicle_weight_tenths: dict[str, int] = field(default_factory=lambda: dict(VEHICLE_WEIGHT_TENTHS))
    default_vehicle_weight_tenths: int = DEFAULT_VEHICLE_WEIGHT_TENTHS
    invalid_statuses: tuple[str, ...] = INVALID_STATUSES

    @property
    def steps(self) -> tuple[float, float]:
        return grid_steps(self.cell_size_m, self.ref_lat)

    def with_cell_size(self, size_m: float) -> "CityConfig":
        from dataclasses import replace

        return replace(self, cell_size_m=float(size_m))


DEFAULT = CityConfig()
