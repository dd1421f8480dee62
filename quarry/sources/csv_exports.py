"""Exported telemetry CSV files, read with their file name and 1-based record number.

Files are scanned as text in ordinary splits, so one large file is read by many
tasks.  A quoted field may hold line breaks.  Whether a line starts inside such
a field follows from the quotes before it: their number is odd.  Each split
counts its quotes and records; summed over the file's earlier splits (one small
row for each) they tell where a split begins and make the numbers exact.  Only
the lines of broken records are brought together.  Spark's CSV parser reads
each record; its file keeps its path relative to the export root.  Record 1 of
every file is its header.

A quote inside a field must be doubled and the field quoted, as exports do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schemas import CSV_FIELDS, TELEMETRY_CSV

# Quotes escaped by doubling; a quoted "" is empty text, a field missing from a short line is null.
# The null marker is a NUL character, which exported text never holds.  multiLine leaves line breaks as they are.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "multiLine": "true"}
# One record and the line feed after it.
_RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+(?:\n|\z)'


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def read_csv_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """All records of every CSV file under ``root``: source_file, line_no and the nine text fields."""
    rows = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n").text(root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_blk"),
                F.monotonically_increasing_id().alias("_row"), F.col("value"), _quotes(F.col("value")).alias("_q"))
    )
    in_split = Window.partitionBy("path", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Records begin where the quotes before are even.  A split can't tell on its own, so it counts for both cases.
    rows = rows.withColumn("_odd", (F.sum("_q").over(in_split) - F.col("_q")) % 2)
    rows = rows.withColumn("_if_even", F.sum(1 - F.col("_odd")).over(in_split)).withColumn("_if_odd", F.sum("_odd").over(in_split))
    splits = rows.groupBy("path", "_blk").agg(F.sum("_q").alias("_q"), F.max("_if_even").alias("_if_even"), F.max("_if_odd").alias("_if_odd"))
    earlier = Window.partitionBy("path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_inside", F.coalesce(F.sum("_q").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("_inside") == 0, F.col("_if_even")).otherwise(F.col("_if_odd"))
    splits = splits.select("path", "_blk", "_inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("_before"))
    placed = rows.join(splits, ["path", "_blk"]).select(
        "path", (F.col("_before") + F.when(F.col("_inside") == 0, F.col("_if_even")).otherwise(F.col("_if_odd"))).alias("line_no"),
        F.struct("_blk", "_row", "value").alias("part"), (F.col("_odd") != F.col("_inside")).alias("_starts_inside"),
        ((F.col("_odd") + F.col("_q")) % 2 != F.col("_inside")).alias("_ends_inside"))
    broken = F.col("_starts_inside") | F.col("_ends_inside")
    whole = placed.where(~broken).select("path", "line_no", F.col("part.value").alias("line"))
    joined = placed.where(broken).groupBy("path", "line_no").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "path", "line_no", F.array_join(F.col("parts.value"), "\n").alias("line"))
    return _parse(whole.unionByName(joined), root)


def read_csv_lines_stream(spark: SparkSession, root: str, glob: str = "*.csv",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The same records as :func:`read_csv_lines`, as a stream of newly arriving export files."""
    r = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    files = r.text(root, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    records = F.filter(F.regexp_extract_all("value", F.lit(f"({_RECORD})"), F.lit(1)), lambda record: record != "")
    lines = files.select("path", F.posexplode(records).alias("pos", "record"))
    return _parse(lines.select("path", (F.col("pos") + 1).alias("line_no"), F.regexp_replace("record", r"\n\z", "").alias("line")), root)


def _parse(numbered: DataFrame, root: str) -> DataFrame:
    """(path, line_no, line) -> source_file relative to ``root``, line_no and the nine CSV fields.

    The parse is exploded from a list of one.  Otherwise Spark would move a
    filter on the fields below it, and write the parse out again for each of
    their uses.
    """
    root_path = _strip_scheme(root).rstrip("/")
    parsed = numbered.select(
        F.regexp_replace(F.col("path"), r"^.*?\Q" + root_path + r"\E/", "").alias("source_file"),
        F.col("line_no").cast("long").alias("line_no"),
        F.explode(F.array(F.from_csv(F.regexp_replace("line", r"\r\z", ""), TELEMETRY_CSV.simpleString(), _CSV_OPTIONS))).alias("f"),
    )
    return parsed.select("source_file", "line_no", *[F.col("f")[c].alias(c) for c in CSV_FIELDS])


def read_csv_exports(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Data records (every record but the first of each file) as nine positional text fields."""
    return read_csv_lines(spark, root, glob).where(F.col("line_no") > 1)


def _strip_scheme(p: str) -> str:
    for s in ("file://", "file:"):
        if p.startswith(s):
            return p[len(s):]
    return p
