"""A folder of raw CSV files as one typed table.

Files are read as lines, in blocks, so a large file is shared by many tasks.  The number
of a line is its place in its block and the number of lines in the blocks before it.
Lines that don't fit their header or hold something else than a number where one is due
are kept as text, with their file and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.functions.text import strip_space
from demandspark.schema import INTEGER_MEASURES, RAW_HEADERS

TEXTS = ("date", "seasons", "holiday", "functioning_day")
WHOLE, DECIMAL = r"^[+-]?\d+$", r"^[+-]?(\d+\.?\d*|\.\d+)$"


def numbered_lines(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``(file, line, text)`` of every line of the files in ``folder``; a file's first line has number 1."""
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), "value")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    text = F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), "\r$", "")
    return lines.join(blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line"), text.alias("text"))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line``, the fourteen measures by their cleaned names, and ``damaged_line``.

    Fields are found by the names in each file's header; other columns are ignored, and a
    missing column or empty field gives NULL.  Texts stay as delivered.  A line with more or
    fewer fields than its header, or with a field that should be a number and isn't, gives
    NULLs and its text in ``damaged_line``.  A folder that doesn't exist raises an error.
    """
    lines = numbered_lines(spark, folder)
    names = F.transform(F.split("text", ",", -1), strip_space)
    headers = lines.filter("line = 1").select("file", F.size(names).alias("fields"), F.array(
        *[F.array_position(names, F.lit(header)).cast("int") for header in RAW_HEADERS]).alias("places"))
    rows = (lines.filter("line > 1 and text <> ''").join(headers, "file")
            .withColumn("parts", F.split("text", ",", -1)))
    values, damaged = {}, F.size("parts") != F.col("fields")
    for k, name in enumerate(RAW_HEADERS.values()):
        place = F.col("places")[k]
        text = F.when(place > 0, F.nullif(F.get("parts", place - 1), F.lit("")))
        if name not in TEXTS:
            whole = name == "hour" or name in INTEGER_MEASURES
            text = F.nullif(strip_space(text), F.lit(""))
            number = F.when(text.rlike(WHOLE if whole else DECIMAL), text.try_cast("bigint" if whole else "double"))
            damaged = damaged | (text.isNotNull() & number.isNull())
            text = number
        values[name] = text
    rows = rows.select("file", "line", "text", damaged.alias("damaged"), *[v.alias(n) for n, v in values.items()])
    return rows.select("file", "line", *[F.when(~F.col("damaged"), F.col(n)).alias(n) for n in values],
                       F.when(F.col("damaged"), F.col("text")).alias("damaged_line"))


def load_numbered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder whose names are numbers (``17.csv``), with that number as ``file_id``."""
    df = read_csv_folder(spark, folder)
    return df.select(F.regexp_extract("file", r"^(\d+)", 1).cast("bigint").alias("file_id"), *df.columns[1:])
