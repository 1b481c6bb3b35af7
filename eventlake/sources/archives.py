"""Zipped tab-separated feed archives and code-list files.

Spark has no ZIP codec, so each task opens its own archives, one at a time, and
yields bounded Arrow batches of ``(source_file, line)`` rows.  Text is UTF-8, and
only newlines end lines.  Fields are then split at tabs; a line with fewer fields
gets nulls in its missing trailing fields, and the field count is kept so that a
line with too many fields is a bad line.  The output has the raw-record layout
that the loaders validate.

An archive that is missing or damaged gives one line without text.  Loaders take
it for a bad line, so they skip and record its publish day and load the others.
"""

from __future__ import annotations

import io
import logging
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import sql_literal
from eventlake.operators.feeds import FIELD_COUNT
from eventlake.schemas import EVENTS, GKG, LOOKUPS, MENTIONS, FeedSpec
from eventlake.session import materialize, union_all
from eventlake.sources.storage import read_file

log = logging.getLogger("eventlake")

LINE_SCHEMA = "source_file string, line_no bigint, line string"
ARROW_LINES = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
BATCH_ROWS = 65536
ARCHIVES_A_TASK = 64


def _lines(content: bytes) -> Iterator[tuple[int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.namelist():
            with archive.open(member) as file:
                for number, line in enumerate(file, start=1):
                    if text := line.decode("utf-8").removesuffix("\n"):
                        yield number, text


def _open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lines(url: str, place: str) -> Iterator[tuple[str, int, str | None]]:
        try:
            for number, text in _lines(read_file(place)):
                yield url, number, text
        except (OSError, zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, NotImplementedError, RuntimeError) as problem:
            log.warning("cannot read archive %s: %s", url, problem)
            yield url, 0, None

    for batch in batches:
        for url, place in zip(*(column.to_pylist() for column in batch.columns)):
            found = lines(url, place)
            while rows := list(islice(found, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_LINES)], schema=ARROW_LINES)


def archive_lines(spark: SparkSession, archives: list[str] | DataFrame, folder: str | None = None) -> DataFrame:
    """``(source_file, line_no, line)`` of every listed archive.

    ``archives`` is a list of URLs or a frame with a ``FileUrl`` column (for
    example the windowed file list of one feed).  ``source_file`` is the URL as
    listed.  ``folder`` names where the archives were downloaded to, under the
    file names of their URLs; without it they are read from the URLs themselves.
    Unreadable archives have one line, number 0, without text.
    """
    if not isinstance(archives, DataFrame):
        archives = spark.createDataFrame([(url,) for url in archives], "FileUrl string")
    place = "FileUrl" if folder is None else f"concat({sql_literal(folder.rstrip('/') + '/')}, substring_index(FileUrl, '/', -1))"
    listed = archives.where("FileUrl is not null").select("FileUrl").distinct()
    # Only names are sent around.  A task costs more than a small archive, so long lists are read in groups.
    found = listed.count()
    tasks = max(1, min(found, 4 * spark.sparkContext.defaultParallelism), -(-found // ARCHIVES_A_TASK))
    spread = listed.repartition(tasks, "FileUrl")
    return spread.selectExpr("FileUrl", f"{place} as place").mapInArrow(_open_archives, LINE_SCHEMA)


def split_fields(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Split tab-separated lines into the spec's text fields plus ``source_file``."""
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select(
        *[F.when(F.size(parts) > i, parts[i]).alias(c) for i, c in enumerate(spec.names)],
        F.col("source_file"),
        F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.size(parts)).alias(FIELD_COUNT),
    )


def read_archives(spark: SparkSession, archives: list[str] | DataFrame, spec: FeedSpec, folder: str | None = None) -> DataFrame:
    """Raw records of zipped archives, ready for :func:`eventlake.operators.feeds.parse_records`."""
    return split_fields(archive_lines(spark, archives, folder), spec)


def read_code_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """One published code list as ``(list_name, line_no, code, label)``.

    Tab-separated with CSV quoting; a list published with a header has it
    skipped by the reader, and the remaining lines are numbered from 2 so the
    loader's header rule (drop line 1 unless the list has no header) holds.
    """
    spec = LOOKUPS[list_name]
    rows = spark.read.csv(
        path, sep="\t", header=spec.has_header, schema="code string, label string", nullValue=None, escape='"'
    )
    first = 2 if spec.has_header else 1
    return rows.select(
        F.lit(list_name).alias("list_name"),
        (F.monotonically_increasing_id() + first).cast("int").alias("line_no"),
        "code",
        "label",
    )


def read_file_list(spark: SparkSession, path: str) -> DataFrame:
    """A space-separated, headerless file list as raw ``(Size, Id, FileUrl)`` text."""
    return spark.read.csv(path, sep=" ", schema="Size string, Id string, FileUrl string", header=False, nullValue=None)


class PublishedFeed:
    """The feed as it is published: a file list, zipped archives and code-list files.

    Offers the same tables as :class:`eventlake.sources.raw.RawTables`, so a
    backfill can start from either.  ``code_lists`` maps list names to files;
    ``folder`` is where the archives were downloaded to, if not read from their URLs.
    """

    def __init__(self, spark: SparkSession, file_list: str, code_lists: dict[str, str], folder: str | None = None):
        self.spark = spark
        self.file_list = file_list
        self.code_list_files = code_lists
        self.folder = folder

    def masterlist(self) -> DataFrame:
        return read_file_list(self.spark, self.file_list)

    def records(self, feed: str, archives: DataFrame) -> DataFrame:
        """Lines of the listed archives, unzipped once and kept in the shared work folder."""
        spec = next(s for s in (EVENTS, MENTIONS, GKG) if s.name == feed)
        return materialize(read_archives(self.spark, archives, spec, self.folder), f"{feed}-lines")

    def code_lists(self) -> DataFrame:
        return union_all([read_code_list(self.spark, path, name) for name, path in self.code_list_files.items()])
