"""Device log parsing on a hand-made landing folder with every layout the devices produce.

File names, devices and readings are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.schema import CHANNELS, INBOX_FILES_SCHEMA, LOG_LINES_SCHEMA
from fleetlake.sources import logs

HEADER = "dateHour;" + ";".join(CHANNELS)
REORDERED = "Pump_Speed; dateHour ;gpsSpeed;Fuel_Level"
ROW = "2026-03-05 09:17:43.409;55.11;15;125;125;60;20;20;5;7;1;33168;98;32806;1297"

FILES = {
    # path: (generation, lines)
    "inbox/K300000_2026-03-05T09-17-43.409Z.csv": (1, [HEADER, ROW, "2026-03-05T09:17:44;NaN;ERR;;125;60;20;20;5;7;1;33168;98;32806;1297;", "2026-03-05 09:17:45;1.5;2"]),
    "inbox/K300000_2026-03-06T00-00-00.000Z.csv": (2, [REORDERED, "1200;2026-03-06 00:00:01;12.5;33", "1300;junk;13.5;34"]),
    "inbox/K3000008_2026-03-06 00_00_00.500000.csv": (3, ["dateHour,gpsSpeed", "2026-03-06 00:00:01,1"]),
    "inbox/K300001_bundle.csv.d/K300001_x.csv": (4, [HEADER]),
    "inbox/notes.txt": (5, ["calibration pending"]),
    "inbox/LOG.CSV": (6, [HEADER, ROW]),
}
RELOADED = ("inbox/K300000_2026-03-05T09-17-43.409Z.csv", 7, [HEADER, ROW.replace("55.11", "66.0")])


@pytest.fixture(scope="module")
def landed(spark):
    lines, files = [], []
    for path, (gen, content) in list(FILES.items()) + [(RELOADED[0], (RELOADED[1], RELOADED[2]))]:
        files.append((gen, path, sum(len(x) + 1 for x in content), dt.datetime(2026, 3, 7, 0, 0, gen)))
        lines += [(gen, path, i + 1, text) for i, text in enumerate(content)]
    return spark.createDataFrame(lines, LOG_LINES_SCHEMA), spark.createDataFrame(files, INBOX_FILES_SCHEMA)


def test_cells_bind_by_header_name(landed):
    lines, _ = landed
    copies = lines.select("source_file", "generation").distinct()
    got = {(r["generation"], r["line_no"]): r for r in logs.readings(lines, copies, keep_cells=True).collect()}
    first = got[(1, 2)]
    assert first["dateHour"] == dt.datetime(2026, 3, 5, 9, 17, 43, 409000) and first["Pump_Speed"] == 1297.0
    odd = got[(1, 3)]
    assert odd["dateHour"] == dt.datetime(2026, 3, 5, 9, 17, 44)
    assert odd["gpsSpeed"] is None and odd["gpsSatCount"] is None and odd["Gear"] is None and odd["Brake_pedal"] == 125.0
    short = got[(1, 4)]
    assert short["gpsSatCount"] == 2.0 and short["Gear"] is None and short["_cells"] < short["_columns"]
    moved = got[(2, 2)]
    assert moved["Pump_Speed"] == 1200.0 and moved["gpsSpeed"] == 12.5 and moved["Gear"] is None
    assert got[(2, 3)]["dateHour"] is None
    comma = got[(3, 2)]
    assert comma["dateHour"] is None and all(comma[c] is None for c in CHANNELS)


def test_current_copies_and_device_filter(landed):
    lines, files = landed
    current = {r["source_file"]: r["generation"] for r in logs.current_csv_copies(lines, files).collect()}
    assert current["inbox/K300000_2026-03-05T09-17-43.409Z.csv"] == 7
    assert "inbox/notes.txt" not in current and "inbox/LOG.CSV" not in current
    device = {r["source_file"] for r in logs.device_copies(lines, "K300000").collect()}
    assert device == {"inbox/K300000_2026-03-05T09-17-43.409Z.csv", "inbox/K300000_2026-03-06T00-00-00.000Z.csv"}


def test_object_names(spark):
    df = spark.createDataFrame([("inbox/a.csv.d/b.csv",), ("inbox/K1_x+retry.csv",)], "p string")
    names = [r[0] for r in df.select(logs.object_name(F.col("p"))).collect()]
    assert names == ["raw/b.parquet", "raw/K1_x+retry.parquet"]
