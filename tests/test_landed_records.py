"""Flight records from the bytes of landed files (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from flightdeck.schemas import HEADER_ALIASES, TARGET_COLUMNS
from flightdeck.session import new_run_dir
from flightdeck.sources import records

OLD, NEW = [a[0] for a in HEADER_ALIASES.values()], [a[-1].lower() for a in HEADER_ALIASES.values()]
FILES = "path string, modified_at timestamp, length bigint, content binary"


def line(**values) -> str:
    return ",".join(values.get(c, "") for c in TARGET_COLUMNS)


def zipped(*members: tuple[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members:
            archive.writestr(name, text)
        archive.writestr("filler.txt", "x" * 1000)
    return out.getvalue()


def frame(spark, files: dict[str, bytes]):
    rows = [(path, dt.datetime(2024, 1, 1), len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, FILES).repartition(3)


def test_archives(spark):
    flight = line(fl_date="1/5/2024", op_unique_carrier=" aa", origin="ATL", dest="BOS", dep_delay="x")
    quoted = '\r\n\r\n"City, ""Old"" town\r\nnorth",' + flight + "\r\n   \r\nNorth," + line(fl_date="2024-13-01", origin="") + "\r\nshort,2024-01-07"
    damaged = bytearray(zipped(("a.csv", ",".join(OLD) + "\n" + flight * 50)))
    damaged[500] ^= 255
    files = {
        "/in/otp_2024_01.zip": zipped(("readme.html", "<p>"), ("On_Time.CSV", "City," + ",".join(OLD) + quoted), ("more.csv", "nothing")),
        "/in/otp_2024_02.zip": zipped(("b.csv", "\n" + ",".join(reversed(NEW)) + "\n" + ",".join(reversed(flight.split(","))) + "\n")),
        "/in/otp_2024_03.zip": zipped(("a.txt", "no table")),
        "/in/otp_2024_04.zip": b"<html>" + b"x" * 2000,
        "/in/otp_2024_05.zip": b"PK",
        "/in/otp_2024_06.zip": zipped(("a.csv", ",".join(OLD[:-1]) + "\n" + flight)),
        "/in/otp_2024_07.zip": zipped(("a.csv", ",".join(OLD) + "\n")),
        "/in/otp_2024_08.zip": bytes(damaged),
        "/in/old_otp_2024_09.zip": zipped(("a.csv", ",".join(OLD) + "\n" + flight)),
    }
    found, refused = records.zip_csv_scan(frame(spark, files), new_run_dir(spark, "archives"))
    rows = {(r.source_file, r.row_no): r for r in found.collect()}
    assert sorted(rows) == [("otp_2024_01.zip", 1), ("otp_2024_01.zip", 2), ("otp_2024_01.zip", 3), ("otp_2024_02.zip", 1)]
    first, again = rows["otp_2024_01.zip", 1], rows["otp_2024_02.zip", 1]
    assert (first.fl_date, first.op_unique_carrier, first.dep_delay, first.year) == ("1/5/2024", " aa", "x", None)
    assert first[3:] == again[3:]
    assert (rows["otp_2024_01.zip", 2].fl_date, rows["otp_2024_01.zip", 2].origin) == ("2024-13-01", None)
    assert rows["otp_2024_01.zip", 3][3:6] == ("2024-01-07", None, None)
    assert {r.source_path[-6:-4]: r.reason for r in refused.collect()} == {
        "03": "no CSV member", "04": "not a readable zip archive", "05": "too small", "06": "no column for late_aircraft_delay",
        "07": "no records", "08": "not a readable zip archive"}


def test_extracts(spark):
    good = dict(fl_date="2024-01-05 10:00:00", year="2024", op_unique_carrier=" aa ", op_carrier_fl_num="0012", crs_dep_time="0851.0", arr_delay="NaN", distance="12.50")
    order = TARGET_COLUMNS[::-1]
    shuffled = ",".join(["extra", *order]) + "\n" + ",".join(["?", *line(**good).split(",")[::-1]]) + "\n\n"
    header = ",".join(TARGET_COLUMNS)
    files = {
        "/in/a.csv": shuffled.encode(),
        "/in/b.csv": "\r\n".join([header, line(**good), line(**good | {"fl_date": "2024-02-30"}), line(year="2024")]).encode(),
        "/in/c.csv": "\n".join([header.replace("dest,", "DEST,"), line(**good)]).encode(),
        "/in/d.csv": b"",
        "/in/e.csv": header.encode(),
        "/in/f.txt": "\n".join([header, line(**good)]).encode(),
    }
    found, refused = records.csv_scan(frame(spark, files), new_run_dir(spark, "extracts"))
    (row,) = found.collect()
    assert (row.source_file, row.row_no, row.fl_date, row.year, row.op_unique_carrier, row.op_carrier_fl_num, row.crs_dep_time, row.arr_delay, row.distance) == (
        "a.csv", 1, dt.date(2024, 1, 5), 2024, " aa ", "0012", 851, None, 12.5)
    assert {r.source_path: r.reason for r in refused.collect()} == {
        "/in/b.csv": "no real date in record 2", "/in/c.csv": "no column dest", "/in/d.csv": "no column fl_date"}


@pytest.mark.parametrize("scan", [records.zip_csv_scan, records.csv_scan])
def test_no_files(spark, scan):
    found, refused = scan(spark.createDataFrame([], FILES), new_run_dir(spark, "none"))
    assert found.isEmpty() and refused.isEmpty()


def test_files_of_a_folder(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "day.csv").write_text(",".join(TARGET_COLUMNS) + "\n" + line(fl_date="2024-01-05") + "\n")
    found, _ = records.csv_scan(records.landed_contents(spark, str(tmp_path)), new_run_dir(spark, "folder"))
    assert found.first().fl_date == dt.date(2024, 1, 5)
