"""Reading a real landing folder: line numbers survive file splits; names are decoded.

The device logs written here are made up for the test.
"""

import os
import tempfile

from pyspark.sql import functions as F

from fleetlake.sources import landing, logs
from fleetlake.schema import CHANNELS


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_line_numbers_across_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(root, "inbox")
    header = "dateHour;" + ";".join(CHANNELS)
    big = [header] + [f"2026-03-05 09:{i // 60 % 60:02d}:{i % 60:02d};{i}.5;1;125;125;60;20;20;5;7;1;33168;98;32806;{i}" for i in range(4000)]
    _write(inbox, "K300000_2026-03-05T09-17-43.409Z.csv", big)
    _write(inbox, "K300001_x+retry.csv", [header, big[1]])
    _write(inbox, "sub.csv.d/K300002_y.csv", [header])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # force several splits
    try:
        lines = landing.read_log_lines(spark, inbox).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in lines:
        by_file.setdefault(r["source_file"], {})[r["line_no"]] = r["line"]
    assert set(by_file) == {"inbox/K300000_2026-03-05T09-17-43.409Z.csv", "inbox/K300001_x+retry.csv", "inbox/sub.csv.d/K300002_y.csv"}
    assert by_file["inbox/K300000_2026-03-05T09-17-43.409Z.csv"] == {i + 1: text for i, text in enumerate(big)}


def test_folder_feeds_the_log_jobs(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(root, "inbox")
    header = "Pump_Speed;dateHour;gpsSpeed"
    _write(inbox, "K9_a.csv", [header, "1200;2026-03-06 00:00:01;12.5", "1300;2026-03-06 00:00:02;13.5"])
    _write(inbox, "notes.txt", ["not a log"])
    lines = landing.read_log_lines(spark, inbox)
    files = landing.list_folder(spark, inbox)
    rows = logs.readings(lines, logs.current_csv_copies(lines, files)).orderBy("line_no").collect()
    assert [(r["line_no"], r["Pump_Speed"], r["gpsSpeed"]) for r in rows] == [(2, 1200.0, 12.5), (3, 1300.0, 13.5)]
    listing = {r["path"]: r["size_bytes"] for r in files.collect()}
    assert set(listing) == {"inbox/K9_a.csv", "inbox/notes.txt"} and listing["inbox/notes.txt"] == len("not a log\n")
    assert files.where(F.col("generation").isNull()).count() == 0
