"""CSV exports whose files may differ in their columns' order.

Spark binds CSV columns by position within one scan. So the first line of every file is read beforehand
(a few kilobytes each, through the file system's own client), files are grouped by that header, and each
group is one scan whose schema follows it. The groups are united by column name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

HEADER_READERS = 32


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Every file below ``path`` whose name fits ``pattern``; only names are read."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    )
    return [row.path for row in files.select("path").orderBy("path").collect()]


def files_by_header(
    spark: SparkSession, files: Iterable[str], encoding: str = "UTF-8", separator: str = ","
) -> dict[tuple[str, ...], list[str]]:
    """The files that carry each header line; files without any line are left out."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(file: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = codecs.getCodec(path)
            opened = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(opened, encoding)).readLine()
        finally:
            stream.close()

    files = list(files)
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, line in zip(files, pool.map(first_line, files)):
            if line:
                groups[tuple(next(csv.reader([line.lstrip("﻿")], delimiter=separator)))].append(file)
    return dict(groups)


def _typed(name: str, kind: DataType) -> Column:
    """A field as its declared type: empty text and NaN are NULL, and times without a zone are in UTC."""
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if kind.typeName() == "timestamp":
        text = F.when(text.rlike(r"\d(Z|[+-]\d\d:?\d\d)$") & text.contains(":"), text).otherwise(F.concat(text, F.lit(" UTC")))
    value = text.cast(kind)
    return F.nanvl(value, F.lit(None).cast(kind)) if kind.typeName() in ("double", "float") else value


def read_csv_files(
    spark: SparkSession,
    groups: dict[tuple[str, ...], list[str]],
    declared: StructType,
    encoding: str = "UTF-8",
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """The rows of all files with the ``declared`` columns; those a file lacks are NULL, others are ignored.

    A field that does not fit its type stops the job. Quoted fields may hold separators, quotes and line
    breaks. Files with line breaks in fields can't be split, so a large export should come in several
    files. In files whose lines end with a carriage return and a line feed, breaks in fields become plain
    line feeds. Without breaks in fields, ``line_breaks=False`` lets Spark split them.
    """
    out = None
    for header, files in sorted(groups.items()):
        # Spark compares each file's header with this schema, so a file changed meanwhile is noticed.
        rows = (
            spark.read.schema(StructType([StructField(name, StringType()) for name in header]))
            .options(header=True, enforceSchema=False, encoding=encoding, sep=separator, multiLine=line_breaks,
                     quote='"', escape='"', mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(files)
        )
        typed = rows.select([
            (_typed(f.name, f.dataType) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ])
        out = typed if out is None else out.unionByName(typed)
    return spark.createDataFrame([], declared) if out is None else out
