"""Transfer CSV: the JVM tokenizer against Python's csv module, and round trips."""

from __future__ import annotations

import csv
import gzip
import io
import os
import tempfile

from fxmart.schemas import RAW_FX_COLUMNS, RAW_FX_SCHEMA
from fxmart.sources import transfer_csv
from tests.conftest import data_root


def python_records(content: str):
    """Expected tokenisation: header skipped, empty fields read as None."""
    rows = list(csv.reader(io.StringIO(content, newline="")))
    return [[f if f != "" else None for f in r] for r in rows[1:]]


def test_tokenizer_matches_python_csv_on_landed_files(spark):
    for folder in ("sf0.01", "odd"):
        landed = spark.read.parquet(os.path.join(data_root(), folder, "landed_csv.parquet"))
        expected = {}
        for r in landed.select("file_name", "content").collect():
            for i, rec in enumerate(python_records(r["content"]), start=1):
                expected[(r["file_name"], i)] = rec
        got = {
            (r["file_name"], r["record_no"]): list(r["fields"])
            for r in transfer_csv.csv_records(landed.select("file_name", "content")).collect()
        }
        assert got == expected


def test_tokenizer_on_hand_made_edge_cases(spark):
    # Made-up file contents: quotes, embedded line breaks, CRLF, an extra field.
    contents = [
        'a,b,c\r\n1,"x, y",3\r\n"say ""hi""",,"line\nbreak"\r\n',
        "a,b\n1,2,3\n4,5",
        "h\n",
        'a,b\n"",x\n',
    ]
    df = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_name string, content string")
    got = {(r["file_name"], r["record_no"]): list(r["fields"]) for r in transfer_csv.csv_records(df).collect()}
    expected = {}
    for i, c in enumerate(contents):
        for j, rec in enumerate(python_records(c), start=1):
            expected[(f"f{i}", j)] = rec
    assert got == expected


def test_export_then_read_keeps_values(spark):
    rows = [
        ("a, b", 'say "hi", ok', "line\nbreak", "  outer  ", None, "plain"),
        ("", "x", "1.5", "17", "2024-01-01", "s"),
    ]
    df = spark.createDataFrame(rows, RAW_FX_SCHEMA).repartitionByRange(2, "source")
    path = os.path.join(tempfile.mkdtemp(prefix="fxmart-csv-"), "out")
    transfer_csv.csv_export(df, path, RAW_FX_COLUMNS)
    files = [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".gz")]
    texts = [gzip.open(name, "rt", encoding="utf-8", newline="").read() for name in files]
    header = ",".join(RAW_FX_COLUMNS) + "\n"
    assert all(text.startswith(header) for text in texts)
    assert sorted(text.removeprefix(header) for text in texts if text != header) == [
        '"a, b","say ""hi"", ok","line\nbreak","  outer  ",,plain\n', ",x,1.5,17,2024-01-01,s\n",
    ]
    back = sorted((tuple(r) for r in transfer_csv.csv_read(spark, path, RAW_FX_SCHEMA).collect()), key=str)
    expected = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=str)
    assert back == expected


def test_export_of_an_empty_table_has_its_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fxmart-csv-"), "out")
    transfer_csv.csv_export(spark.createDataFrame([], RAW_FX_SCHEMA), path, RAW_FX_COLUMNS)
    assert [r["value"] for r in spark.read.text(path).collect()] == [",".join(RAW_FX_COLUMNS)]
    assert transfer_csv.csv_read(spark, path, RAW_FX_SCHEMA).count() == 0


def test_unreadable_lines_become_records_without_fields(spark):
    # Made-up lines: a quote and a lone CR inside a field are text; text after a closing quote is an error.
    content = 'a,b\n5" pipe,2\n1\rx,2\n"q"z,2\nlast,1\n"open,3\n'
    df = spark.createDataFrame([("f", content)], "file_name string, content string")
    got = [list(r["fields"]) for r in transfer_csv.csv_records(df).orderBy("record_no").collect()]
    assert got == [['5" pipe', "2"], ["1\rx", "2"], [], ["last", "1"], []]
