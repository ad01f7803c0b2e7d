"""Loading delivered files: parsing against plain-Python parsers, file round trips
and incremental loads that are interrupted and resumed."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import folder
from dockwise.schemas import BIKE_FIELDS, FLEET_SHEET_FILE, JOURNEY_FIELDS, STATION_FIELDS, STATION_SHEET_FILE
from dockwise.sources import delimited, incremental, profile
from dockwise.sources.tables import read_raw


def _expected_journeys(lines):
    out = []
    for r in lines:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        parts = text.split(";")
        fields = [(parts[i] if i < len(parts) else None) for i in range(len(JOURNEY_FIELDS))]
        out.append((r["file_name"], r["line_no"], *[None if f == "" else f for f in fields]))
    return out


def _expected_sheet(lines, file_name, n):
    out = []
    for r in lines:
        if r["file_name"] != file_name or r["line_no"] == 1:
            continue
        fields = _split_quoted(r["line"])
        fields += [None] * (n - len(fields))
        out.append((r["line_no"], *fields[:n]))
    return out


def _split_quoted(line):
    """Comma fields; a field starting with a quote runs to its closing quote."""
    fields, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            j, buf = i + 1, []
            while j < len(line):
                if line[j] == '"' and j + 1 < len(line) and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    j += 1
                    break
                else:
                    buf.append(line[j])
                    j += 1
            k = line.find(",", j)
            fields.append("".join(buf) + (line[j:k] if k >= 0 else line[j:]))
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            v = line[i:] if k < 0 else line[i:k]
            fields.append(None if v == "" else v)
            if k < 0:
                return fields
            i = k + 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    f = folder(request.param)
    return {"journey_lines": read_raw(spark, f, "journey_lines"), "sheet_lines": read_raw(spark, f, "sheet_lines")}


def test_journey_lines_parse(tables):
    lines = tables["journey_lines"].collect()
    got = [tuple(r) for r in delimited.parse_journey_lines(tables["journey_lines"]).collect()]
    assert sorted(got, key=str) == sorted(_expected_journeys(lines), key=str)


@pytest.mark.parametrize("file_name,fields", [(STATION_SHEET_FILE, STATION_FIELDS), (FLEET_SHEET_FILE, BIKE_FIELDS)])
def test_sheet_parse(tables, file_name, fields):
    lines = tables["sheet_lines"].collect()
    got = [tuple(r) for r in delimited.parse_quoted_lines(tables["sheet_lines"], file_name, fields).collect()]
    assert sorted(got, key=str) == sorted(_expected_sheet(lines, file_name, len(fields)), key=str)


def test_quoted_edge_cases(spark):
    # Made-up sheet lines: quoted commas, doubled quotes, empty quoted field, short and long rows.
    rows = [
        ("s.csv", 1, "Station ID,Capacity,Latitude,Longitude,Station Name"),
        ("s.csv", 2, '1,"",51.5,,"Alder Row, Marylebone"'),
        ("s.csv", 3, '2,10,51.5,-0.1,"""Birch"" Lane, East",x,y'),
        ("s.csv", 4, " 3 , 5 "),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [tuple(r) for r in delimited.parse_quoted_lines(df, "s.csv", STATION_FIELDS).orderBy("line_no").collect()]
    assert got == [
        (2, "1", "", "51.5", None, "Alder Row, Marylebone"),
        (3, "2", "10", "51.5", "-0.1", '"Birch" Lane, East'),
        (4, " 3 ", " 5 ", None, None, None),
    ]


def test_peek_positions(tables):
    lines = [r for r in tables["sheet_lines"].collect() if r["file_name"] == STATION_SHEET_FILE]
    expected = []
    for r in lines:
        parts = r["line"].split(",")
        expected.append((r["line_no"], *[parts[i] if i < len(parts) else None for i in range(7)]))
    got = [tuple(r) for r in delimited.peek_positions(tables["sheet_lines"], STATION_SHEET_FILE).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_infer_schema(tables):
    rows = _expected_journeys(tables["journey_lines"].collect())
    expected = {}
    for pos in range(len(JOURNEY_FIELDS)):
        vals = [r[2 + pos] for r in rows]
        nn = [v for v in vals if v is not None]
        ints = [v for v in nn if re.fullmatch(r"-?[0-9]+", v)]
        decs = [v for v in nn if re.fullmatch(r"-?[0-9]+\.[0-9]+", v)]
        if nn and len(ints) == len(nn):
            t = f"NUMBER({max(len(v.lstrip('-')) for v in ints)}, 0)"
        elif nn and len(decs) == len(nn):
            s = max(len(v.split(".")[1]) for v in decs)
            t = f"NUMBER({max(len(v.lstrip('-').split('.')[0]) for v in decs) + s}, {s})"
        else:
            t = "TEXT"
        expected[pos] = (f"c{pos + 1}", pos, t, len(nn) < len(vals))
    parsed = delimited.parse_journey_lines(tables["journey_lines"])
    got = {r["position"]: tuple(r) for r in profile.infer_positions(parsed, JOURNEY_FIELDS).collect()}
    assert got == expected


def test_file_reader_round_trip(spark, scratch_dir, tables):
    """Journey lines written out as ';' files read back like the lines table."""
    lines = tables["journey_lines"].collect()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    root = os.path.join(scratch_dir, f"files-{len(lines)}")
    for name, rs in files.items():
        path = os.path.join(root, os.path.basename(name))
        os.makedirs(root, exist_ok=True)
        body = [line for _, line in sorted(rs)]
        # Keep only files without the dirt a CSV reader treats differently (CR endings, BOM, blank lines).
        if any(line.endswith("\r") or line == "" or "﻿" in line for line in body):
            continue
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    kept = {os.path.basename(n) for n in files if os.path.exists(os.path.join(root, os.path.basename(n)))}
    if not kept:
        pytest.skip("no clean files at this scale")
    got = delimited.read_delimited_files(spark, root, JOURNEY_FIELDS).drop("source_file")
    expected = [r[2:] for r in _expected_journeys(lines) if os.path.basename(r[0]) in kept]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_incremental_load_resumes_without_repeats(spark, scratch_dir, tables):
    lines = tables["journey_lines"]
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    target = os.path.join(scratch_dir, f"incremental-{len(names)}-{lines.count()}")
    first = lines.where(F.col("file_name").isin(names[: len(names) // 3]))
    incremental.append_new_files(spark, first, target)
    # A stop after the rows of a batch were written but before it was recorded:
    # the orphan rows must stay invisible and the files must load again whole.
    second = lines.where(F.col("file_name").isin(names[len(names) // 3 : 2 * len(names) // 3]))
    orphan = delimited.parse_journey_lines(second)
    orphan.write.parquet(os.path.join(target, "rows", "batch_id=interrupted"))
    assert incremental.loaded_rows(spark, target).count() == delimited.parse_journey_lines(first).count()
    incremental.append_new_files(spark, lines, target)
    # Delivering everything again loads nothing new.
    result = incremental.append_new_files(spark, lines, target)
    expected = delimited.parse_journey_lines(lines)
    assert sorted((tuple(r) for r in result.collect()), key=str) == sorted((tuple(r) for r in expected.collect()), key=str)
    manifest = incremental.loaded_files(spark, target)
    assert manifest.count() == len(names) == manifest.select("source_file").distinct().count()


def test_peek_file_positions(spark, scratch_dir):
    # Made-up sheet file: a quoted name with a comma spans two positions.
    path = os.path.join(scratch_dir, "peek", "stations.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Station ID,Capacity\n1,"Alder Row, Marylebone",,x\n')
    rows = [tuple(r)[1:] for r in delimited.peek_file_positions(spark, path, 4).collect()]
    assert sorted(rows, key=str) == sorted(
        [("Station ID", "Capacity", None, None), ("1", '"Alder Row', ' Marylebone"', "")], key=str
    )


@pytest.mark.parametrize("file_name,fields", [(STATION_SHEET_FILE, STATION_FIELDS), (FLEET_SHEET_FILE, BIKE_FIELDS)])
def test_sheet_file_round_trip(spark, scratch_dir, tables, file_name, fields):
    """A sheet written out as a comma file reads back like its lines."""
    lines = sorted((r["line_no"], r["line"]) for r in tables["sheet_lines"].collect() if r["file_name"] == file_name)
    path = os.path.join(scratch_dir, f"sheet-{len(lines)}-{os.path.basename(file_name)}")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(line for _, line in lines) + "\n")
    got = delimited.read_delimited_files(spark, path, fields, sep=",", quoted=True).drop("source_file")
    expected = delimited.parse_quoted_lines(tables["sheet_lines"], file_name, fields).drop("line_no")
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted((tuple(r) for r in expected.collect()), key=str)
