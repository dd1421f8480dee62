"""Column expressions and row helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str = "text") -> Column:
    """The text; a null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def rows_of_files(docs: DataFrame, *columns: Column | str, name: str = "row_no") -> DataFrame:
    """The columns of ``docs``, rows of Parquet files, with a number that is the same in every scan.

    It follows from the file's place among the sorted names and the row's place
    in the file, not from how Spark splits the files into tasks.
    """
    file, index = free_name(docs, "_file"), free_name(docs, "_index")
    path = F.col("_metadata.file_path").alias(file)
    names = sorted(row[file] for row in docs.select(path).distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), f"{file}_no long, {file} string")
    placed = docs.select(path, F.col("_metadata.row_index").alias(index), *columns)
    number = F.shiftleft(files[f"{file}_no"], 40) + placed[index]
    return placed.join(F.broadcast(files), file).select(number.alias(name), *[placed[column] for column in placed.columns[2:]])


def numbered_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """The columns with a ``row_no`` that is unique and, being written to the checkpoint folder, never changes."""
    return cut_lineage(df.select(F.monotonically_increasing_id().alias("row_no"), *columns))
