"""Export files whose quoted fields hold line breaks, read in one piece, in many splits and as a stream."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.csv_readings import csv_file_summary
from quarry.schemas import CSV_FIELDS
from quarry.sources.csv_exports import read_csv_lines, read_csv_lines_stream


def _field(value):
    return f'"{value.replace(chr(34), chr(34) * 2)}"' if value == "" or set(value) & set(',"\r\n') else value


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Files of made-up records, and those records by file and number."""
    root, rng, want = tmp_path_factory.mktemp("exports"), random.Random(2), {}
    odd = ["a\nb", "\n", '"', '""\n"', "x\r\ny", "\r", ",", "", " ", "é\n\n\nü", "1.5"]
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        lines = []
        for i in range(1, 1500 if number else 3):
            values = [rng.choice(odd) if rng.random() < 0.05 else str(rng.random()) for _ in range(rng.choice([9, 9, 9, 4]))]
            lines.append(",".join(map(_field, values)))
            want[f"day {number}/f.csv", i] = tuple(values + [None] * (9 - len(values)))
        (root / f"day {number}").mkdir()
        (root / f"day {number}" / "f.csv").write_text(end.join(lines) + (end if number < 2 else ""), encoding="utf-8", newline="")
    return str(root), want


def _got(df):
    rows = df.collect()
    found = {(r.source_file.replace("%20", " "), r.line_no): tuple(r[c] for c in CSV_FIELDS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_records_come_back_as_written_from_any_split(spark, exports):
    root, want = exports
    assert _got(read_csv_lines(spark, root)) == want
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
        df = read_csv_lines(spark, root)
        assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 20
        assert _got(df) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_as_a_stream(spark, exports, tmp_path):
    root, want = exports
    stream = read_csv_lines_stream(spark, f"{root}/day*").writeStream.format("parquet").option("path", f"{tmp_path}/out")
    stream.option("checkpointLocation", f"{tmp_path}/check").trigger(availableNow=True).start().awaitTermination()
    got = {(r.line_no, *(r[c] for c in CSV_FIELDS)) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(number, *values) for (_, number), values in want.items()}


def test_a_file_with_only_its_header_has_a_summary_row(spark):
    header = ("a.csv", 1, *CSV_FIELDS)
    lines = spark.createDataFrame([header], "source_file string, line_no long, " + ", ".join(f"{c} string" for c in CSV_FIELDS))
    assert [tuple(r) for r in csv_file_summary(lines).collect()] == [("a.csv", 0, 0, 0, 0, None, None)]
    assert csv_file_summary(lines.where(F.lit(False))).count() == 0


def test_a_record_is_parsed_once_for_all_uses_of_its_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ts,device\n1.5,x\n", encoding="utf-8")
    lines = read_csv_lines(spark, str(tmp_path)).where("ts is not null and sensor is not null and line_no > 1")
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == plan.count("Union") == 1
    assert [(r.ts, r.sensor) for r in lines.collect()] == [("1.5", "x")]
