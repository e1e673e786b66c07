import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import write_data_dir, order
from tests.comparison import values
from tillstar.operators.frames import local_frame
from tillstar.sinks import exports
from tillstar.sinks.jobs import sink_database_append

SPECIAL_CHAR_VALUES = [
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#",
    "é😀",
]


def read_output_lines(folder: Path | str) -> list[str]:
    part_files = Path(folder).glob("part-*")
    return sorted(
        line for part in part_files for line in part.read_text("utf-8").splitlines()
    )


def test_json_export_preserves_nulls_and_unicode_and_overwrites_previous_export(
    spark, tmp_path
):
    exports.write_json(spark.range(50), str(tmp_path), "people")
    schema = "name string, city string, phone string, since date, _source_file string"
    df = local_frame(spark, [("Zoë 😀", None, "", date(2026, 1, 2), "x.csv")], schema)
    path = exports.write_json(df, str(tmp_path), "people")
    assert read_output_lines(path) == [
        '{"name":"Zoë 😀","city":null,"phone":"","since":"2026-01-02"}'
    ]


def test_grouped_export_overwrites_only_partitions_in_input(spark, tmp_path):
    def export(*rows):
        df = local_frame(spark, rows, "n int, _source string")
        exports.write_json_groups(
            df, str(tmp_path), exports.group_name("api", F.col("_source"))
        )

    export((1, "/users"), (2, "/a\\b"), (3, None))
    export((4, "/users"))
    written = {
        path.name.partition("=")[2]: read_output_lines(path)
        for path in tmp_path.glob("*=*")
    }
    expected = {"api__users": 4, "api__a_b": 2, "api_unknown": 3}
    assert written == {name: [f'{{"n":{n}}}'] for name, n in expected.items()}


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = [*SPECIAL_CHAR_VALUES, "NULL", "", None]
    df = local_frame(
        spark, [(text, text, 1) for text in texts], "a string, b string, _tag int"
    )
    path = exports.write_csv(df, str(tmp_path), "texts")
    expected = sorted((text or "", text or "") for text in texts)
    assert values(exports.read_csv_export(spark, path, ["a", "b"])) == expected

    csv_reader_rows = []
    for part in Path(path).glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b"]
        csv_reader_rows += map(tuple, records)
    assert sorted(csv_reader_rows) == expected


def test_csv_export_skips_empty_dataframe(spark, tmp_path):
    assert exports.write_csv(spark.range(0), str(tmp_path), "none") is None
    assert not list(tmp_path.iterdir())
