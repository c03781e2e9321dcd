"""Folders of extract files: records of fixed length without separators, longer in later years.

A file is split into tasks at record borders and read in parallel. Only a file
whose last record is cut off is read in one piece, since the splitting reader
takes whole records only; such a file may have up to 2 GB.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions import records as R
from .fixed_length import list_files

#: Record lengths by population: (date of the first files with it, bytes), latest first.
RECORD_LENGTHS = {
    "parcel": [("2012-05-04", 2491), ("2011-11-02", 2354), ("0001-01-01", 2249)],
    "condo": [("2012-05-14", 2205), ("0001-01-01", 2068)],
}
RECORDS = "file_name string, record_no bigint, complete boolean, rec binary"


def date_in(file_name: str) -> dt.date | None:
    """Date of a file from ``.DYYMMDD`` in its name."""
    found = re.search(r"\.D(\d{2})(\d{2})(\d{2})", file_name)
    try:
        return dt.date(2000 + int(found[1]), int(found[2]), int(found[3])) if found else None
    except ValueError:
        return None


def record_length(file_name: str, lengths: Sequence[tuple[str, int]]) -> int:
    """Bytes of a record in this file; a file without a date has records of the newest length."""
    date = date_in(file_name)
    return lengths[0][1] if date is None else next(n for since, n in lengths if date.isoformat() >= since)


def whole_records(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Records of a file that holds nothing but whole ones, numbered by their place.

    Tasks follow each other in the file, so a record's number is its place in its
    task behind the records of the tasks before. Only one count per task is gathered for that.
    """
    context, binary = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm.org.apache.spark.sql.Encoders.BINARY()
    rows = DataFrame(spark._jsparkSession.createDataset(context.binaryRecords(path, length, context.hadoopConfiguration()), binary).toDF(), spark)
    at = F.monotonically_increasing_id()
    placed = rows.select(F.col("value").alias("rec"), F.shiftright(at, 33).alias("task"), at.bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    before = W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("task").agg(F.count(F.lit(1)).alias("n")).select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, "task").select(F.lit(path.rsplit("/", 1)[-1]).alias("file_name"), (F.col("start") + F.col("place") + 1).alias("record_no"), F.lit(True).alias("complete"), "rec")


def cut_off_records(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Records of a file whose last one is shorter than the others."""
    content = spark.read.format("binaryFile").load(path).select("content", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("length") / length))).alias("record_no"))
    rec = F.substring("content", ((F.col("record_no") - 1) * length + 1).cast("int"), F.lit(length))
    return content.select(F.lit(path.rsplit("/", 1)[-1]).alias("file_name"), "record_no", (F.octet_length(rec) == length).alias("complete"), rec.alias("rec"))


def read_extract_files(spark: SparkSession, folder: str, lengths: Sequence[tuple[str, int]]) -> DataFrame:
    """All records of the files in ``folder``: ``file_name``, ``record_no`` (from 1 in each file), ``complete``, ``rec``.

    ``lengths`` are a population's entry of ``RECORD_LENGTHS``. A shorter rest at a
    file's end is a record that isn't complete. Empty files hold none.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    parts = [spark.createDataFrame([], RECORDS)]
    for path in list_files(spark, folder):
        size = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop(path)).getLen()
        length = record_length(path.rsplit("/", 1)[-1], lengths)
        if size:
            parts.append((cut_off_records if size % length else whole_records)(spark, path, length))
    return reduce(DataFrame.unionAll, parts)


def parcel_fields(records: DataFrame) -> DataFrame:
    """Identity, building class and land size of extract records; a field beyond the record's end is NULL."""
    def inside(at: int, width: int, value):
        return F.when(F.octet_length("rec") >= at + width - 1, value(R.field_bytes(F.col("rec"), at, width)))

    number = lambda width: lambda raw: R.zoned(raw, width).cast("bigint")
    return records.select("file_name", "record_no", "complete", inside(1, 11, number(11)).alias("pid"), inside(71, 10, number(10)).alias("pyear"),
                          inside(81, 2, R.text).alias("bc"), inside(573, 9, number(9)).alias("landsize"))


def read_extracts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """:func:`parcel_fields` of all extract files, given one folder for each population (``parcel``, ``condo``)."""
    return reduce(DataFrame.unionAll, (
        parcel_fields(read_extract_files(spark, folder, RECORD_LENGTHS[population])).select(F.lit(population).alias("population"), "*")
        for population, folder in folders.items()))


def write_record_files(records: DataFrame, folder: str) -> list[str]:
    """Write ``rec`` to one file for each ``file_name`` in a new ``folder``, in ``rec_id`` order with nothing between the records.

    Spark's own writers put separators between records. Here a task streams each file
    to a name of its own attempt, and only the attempts that Spark accepted are
    given their final names, so a lost executor leaves no broken or double file.
    A task holds one batch of records at a time. Returns the files' names.
    """
    spark = records.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = path(folder, "_attempts")
    if fs.exists(path(folder)) or not fs.mkdirs(attempts):
        raise FileExistsError(folder)
    # Hadoop writes file:/x where others expect file:///x
    root = re.sub(r"^(\w+):/(?!/)", r"\1:///", fs.makeQualified(attempts).toString())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = files.FileSystem.from_uri(root)
        name, out, made = None, None, []
        for batch in batches:
            for own, rec in zip(batch.column("file_name").to_pylist(), batch.column("rec")):
                if own != name:
                    if out:
                        out.close()
                    name = own
                    made.append((name, uuid.uuid4().hex))
                    out = system.open_output_stream(f"{base}/{made[-1][1]}")
                if rec.is_valid:
                    out.write(rec.as_buffer())
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist([{"file_name": n, "attempt": a} for n, a in made], pa.schema([("file_name", pa.string()), ("attempt", pa.string())]))

    written = (records.select("file_name", "rec_id", "rec").repartition("file_name").sortWithinPartitions("file_name", "rec_id")
               .mapInArrow(write, "file_name string, attempt string").collect())
    for file in written:
        if not fs.rename(path(attempts, file.attempt), path(folder, file.file_name)):
            raise OSError(f"{file.file_name} could not be put into {folder}")
    return sorted(file.file_name for file in written)
