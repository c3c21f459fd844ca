"""Window stores kept as CSV files, such as one file per run named for its time.

Columns are found by each file's own header, so files may order them differently.
Files with equal headers are read together by Spark's CSV reader, which splits
large files over many tasks.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartercast import schemas

#: Header names of each column; earlier tooling wrote the upper-case ones.
HEADERS = {"company": ["company"], "rolling_quarter": ["rolling_quarter"],
           "window_start": ["window_start", "START"], "window_end": ["window_end", "END"]}
# The checksum files that Spark's usual local file system looks for cannot have a ':' in
# their names. Without them, files named for a time of day can be read.
_ANY_FILE_NAME = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                  "fs.file.impl.disable.cache": "true"}
#: CSV options that bring text back exactly: quotes are doubled and outer spaces stay.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An empty field stands for this value, which no text holds, and so for NULL; "" is an empty text.
NULL_FIELD = "\u0000"


def file_layouts(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The ``*.csv`` files under ``path``, grouped by header line and by whether texts hold line breaks.

    One light pass over the lines finds both: the line that names the columns, and files
    where a line ends within quotes. Only the latter cannot be split between tasks.
    A file without a header is an error; an empty one is the trace of a stopped write.
    """
    lines = (spark.read.options(**_ANY_FILE_NAME).option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", "true").text(path))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    told = (lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                         (F.col("_metadata.file_block_start") == 0).alias("first_block"), (quotes % 2 == 1).alias("broken"))
            .withColumn("names", F.expr("first_block AND contains(value, 'company') AND contains(value, 'rolling_quarter')"))
            .where("broken OR names")
            .groupBy("file").agg(F.min_by(F.when(F.col("names"), F.col("value")), F.when(F.col("names"), F.col("line")))
                                 .alias("header"), F.bool_or("broken").alias("broken"))
            .where("header IS NOT NULL").collect())
    if len(told) != len(lines.inputFiles()):
        raise ValueError(f"cannot read {path}: it holds a file without a header")
    layouts: dict[tuple[str, bool], list[str]] = {}
    for row in told:
        file = re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(row.file))  # a path, not a pattern
        layouts.setdefault((row.header, row.broken), []).append(file)
    return layouts


def _read(column: str, name: str, kind: str) -> Column:
    """Column ``name`` of a file as ``column`` of type ``kind``; an unreadable value is an error."""
    text = F.col(f"`{name}`")
    wrong = F.raise_error(F.concat(F.lit(f"cannot read {column} "), text)).cast(kind)
    return F.coalesce(text.try_cast(kind), F.when(text.isNotNull(), wrong)).alias(column)


def read_csv_windows(spark: SparkSession, path: str) -> DataFrame:
    """Every data row of every ``*.csv`` file under ``path``, at any depth.

    Company text comes back exactly, line breaks and outer spaces included; an empty
    total is NULL and others are rounded to cents. A missing header name, a row of
    another length and an unreadable value fail the read. File names may hold a ``:``.
    """
    parts = [spark.createDataFrame([], schemas.WINDOWS)]
    for (header, broken), files in file_layouts(spark, path).items():
        names = next(csv.reader([header]))
        found = {column: next((n for n in known if n in names), None) for column, known in HEADERS.items()}
        if None in found.values():
            raise ValueError(f"cannot read {files[0]}: no window column for {found} in the header {header}")
        rows = (spark.read.options(**_ANY_FILE_NAME, **EXACT_TEXT, header="true", enforceSchema="false", mode="FAILFAST",
                                   columnPruning="false", nullValue=NULL_FIELD, multiLine=str(broken))
                .schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(files))
        parts.append(rows.select(*[_read(f.name, found[f.name], f.dataType.simpleString()) for f in schemas.WINDOWS]))
    return reduce(DataFrame.union, parts[1:] or parts)
