"""The vehicle-specification preset: column names, bounds and factors of the jobs.

Every operator takes these values as arguments; this module only gathers the
defaults the daily job uses so that a caller can override one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text values that pandas' CSV reader treats as missing by default; the raw
# drops use the same list.
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

#: Folder of the lake's zones that holds the published tables.
DATASET = "vehicle_specs"

# Drive layouts the quality suite accepts, compared exactly.
DRIVETRAINS: tuple[str, ...] = ("FWD", "RWD", "AWD", "4WD")

# Columns a raw specification drop must carry for the transform job.
REQUIRED_RAW_COLUMNS: tuple[str, ...] = (
    "brand", "model", "top_speed_kmh", "battery_capacity_kWh", "range_km",
    "length_mm", "width_mm", "height_mm", "cargo_volume_l",
    "towing_capacity_kg", "drivetrain", "battery_type",
)

# Typed columns read from raw specification drops, with their Spark types.
RAW_SPEC_COLUMNS: tuple[tuple[str, str], ...] = (
    ("brand", "string"), ("model", "string"), ("top_speed_kmh", "int"),
    ("battery_capacity_kWh", "double"), ("battery_type", "string"),
    ("range_km", "int"), ("length_mm", "int"), ("width_mm", "int"),
    ("height_mm", "int"), ("cargo_volume_l", "string"),
    ("towing_capacity_kg", "int"), ("drivetrain", "string"),
)


@dataclass(frozen=True)
class SpecConfig:
    """Parameters of the cleaning, validation and modelling steps."""

    name_columns: tuple[str, ...] = ("model", "brand")
    blank_value: str = "Unknown"
    positive_columns: tuple[str, ...] = ("top_speed_kmh", "battery_capacity_kWh", "range_km")
    unit_columns: tuple[tuple[str, str], ...] = (
        ("length_mm", "length_m"), ("width_mm", "width_m"), ("height_mm", "height_m"),
    )
    unit_divisor: float = 1000.0
    quantity_column: str = "cargo_volume_l"
    quantity_pattern: str = "banana"
    quantity_factor: float = 20.0
    quantity_ignore_case: bool = False
    fill_defaults: tuple[tuple[str, int], ...] = (("towing_capacity_kg", 0),)
    dropped_columns: tuple[str, ...] = ("battery_type",)
    speed_bounds: tuple[float, float] = (1, 500)
    battery_bounds: tuple[float, float] = (5, 300)
    range_bounds: tuple[float, float] = (20, 2000)
    drivetrains: tuple[str, ...] = DRIVETRAINS
    fact_measures: tuple[str, ...] = (
        "top_speed_kmh", "battery_capacity_kWh", "range_km", "length_m",
        "width_m", "height_m", "cargo_volume_l", "towing_capacity_kg",
    )
    order_column: str = "line_no"


VEHICLE_SPECS = SpecConfig()
