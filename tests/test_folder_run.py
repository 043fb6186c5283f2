"""The whole run on a folder of made-up CSV files."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from specmart.__main__ import main

HEADER = ("brand,model,top_speed_kmh,battery_capacity_kWh,range_km,length_mm,width_mm,height_mm,cargo_volume_l,"
          "towing_capacity_kg,drivetrain,battery_type")


def spec(brand: str, model: str, speed: int = 180, drivetrain: str = "AWD") -> str:
    return f"{brand},{model},{speed},60.5,400,4500,1800,1500,2 banana boxes,,{drivetrain},LFP"


@pytest.fixture()
def drops(scratch):
    folder = Path(scratch, "drops")
    folder.mkdir()
    files = {
        "specs_1.csv": [HEADER, spec("A", "M1"), spec("A", "M1"), spec("", "M2"), spec("A", "gone", speed=-1)],
        "specs_2.csv": [HEADER, spec('"B, ""the\nsecond"""', "M3"), spec("C", "M4")],
        "specs_3.csv": [HEADER, spec("D", "M5", drivetrain="awd")],
        "specs_4.csv": [HEADER, spec("E", "M6") + ",one,too,many"],
        "points.csv": ["place,count", "x,1"],
        "notes.txt": ["nothing"],
    }
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return folder


def test_command_line_runs_without_a_lake(spark, drops, scratch, capsys):
    assert main(["daily", "--csv", str(drops), "--root", f"{scratch}/zones"]) == 0
    assert capsys.readouterr().out.splitlines() == ["specs_1.csv: 3 rows", "specs_2.csv: 2 rows"]
    assert Path(scratch, "zones/analysis/vehicle_specs/top_longest_range.csv").exists()
