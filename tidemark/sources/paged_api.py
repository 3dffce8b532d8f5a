"""Paged JSON API scan: one Spark task per page, stopping at the first empty page.

Public records APIs of the OData kind serve a collection in pages addressed by
``$top`` (page size) and ``$skip`` (records before the page). The scan is a
Python data source (``format("paged_json")``) whose input partitions are page
numbers, so pages are fetched in parallel by the executors and only page
bodies travel through Python; turning the JSON into typed columns is one
``from_json`` on the JVM side against the declared schema.

How many pages exist is not known up front, so :func:`read_paged` fetches
pages in waves of ``wave`` pages, stores each wave's raw bodies under the
session's work folder, and stops after the first wave holding an empty page.
Only one small count per page reaches the driver; the records stay on the
executors and in the stored stage, which also keeps retries of a lost task
from refetching pages of earlier waves.

The URL template names ``{page}``, ``{top}`` and ``{skip}``; any URL scheme
that ``urllib`` opens works (``https://`` in production, ``file://`` for
pages stored as files).
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.session import run_dir

PAGE_SCHEMA = "page BIGINT, body STRING"


def fetch_page(url: str, attempts: int = 4, timeout: float = 60.0) -> str:
    """The body of one page as text; transient failures are retried with backoff.

    A page that does not exist (HTTP 404, or a missing file) is an empty page.
    """
    delay = 1.0
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            if exc.code == 404:
                return ""
            if attempt == attempts - 1:
                raise
            time.sleep(delay)
            delay *= 2
        except urllib.error.URLError as exc:
            if isinstance(exc.reason, FileNotFoundError):
                return ""
            if attempt == attempts - 1:
                raise
            time.sleep(delay)
            delay *= 2
        except OSError:
            if attempt == attempts - 1:
                raise
            time.sleep(delay)
            delay *= 2
    raise RuntimeError("unreachable")


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.top = int(options.get("page_size", "10000"))
        self.first = int(options.get("first_page", "0"))
        self.pages = int(options.get("pages", "1"))

    def partitions(self):
        return [PagePartition(p) for p in range(self.first, self.first + self.pages)]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        page = partition.page
        url = self.url.format(page=page, top=self.top, skip=page * self.top)
        yield (page, fetch_page(url))


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json")``: rows of (page, raw body), one partition per page.

    Options: ``url`` (template with ``{page}``, ``{top}``, ``{skip}``),
    ``page_size``, ``first_page`` and ``pages``.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its classes travel to the executors by value.

    Python data sources are pickled by module reference unless told
    otherwise, which would require this package on every executor's path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedJsonSource)


def _records(body, records_field: str | None, schema: T.StructType):
    """The page's records as an array of structs; a missing or blank body is an empty page."""
    if records_field:
        wrapped = T.StructType([T.StructField(records_field, T.ArrayType(schema))])
        arr = F.from_json(body, wrapped)[records_field]
    else:
        arr = F.from_json(body, T.ArrayType(schema))
    return F.coalesce(arr, F.array().cast(T.ArrayType(schema)))


def _unreadable(body, records_field: str | None):
    """Whether a page that is not blank lacks a list of records in valid JSON."""
    path = f"$.{records_field}" if records_field else "$"
    records = F.try_variant_get(F.try_parse_json(body), path, "array<variant>")
    return F.coalesce(F.trim(body) != "", F.lit(False)) & records.isNull()


def read_paged(spark: SparkSession, url: str, schema: T.StructType, page_size: int = 10000,
               wave: int = 32, first_page: int = 0, records_field: str | None = None) -> DataFrame:
    """All records of a paged API as a typed table with ``schema``, plus the ``page`` they came from.

    Pages are fetched ``wave`` at a time, one task each, and stored raw; the
    scan ends with the first page that holds no records. A page that is not
    blank but has no readable list of records, such as an error page or one cut
    short, raises before the end is decided. Records of pages
    after that one are not part of the result, as the API defines the
    collection to end there.
    """
    register(spark)
    stage = run_dir(spark, "api-pages")
    page = first_page
    end = None
    while end is None:
        raw = (spark.read.format("paged_json").option("url", url).option("page_size", str(page_size))
               .option("first_page", str(page)).option("pages", str(wave)).load())
        raw.write.mode("append").parquet(stage)
        counts = (spark.read.parquet(stage).where(F.col("page").between(page, page + wave - 1))
                  .select("page", F.size(_records(F.col("body"), records_field, schema)).alias("n"),
                          _unreadable(F.col("body"), records_field).alias("unreadable")))
        empty, broken = counts.agg(F.min(F.when((F.col("n") == 0) & ~F.col("unreadable"), F.col("page"))),
                                   F.min(F.when(F.col("unreadable"), F.col("page")))).first()
        if broken is not None and (empty is None or broken < empty):
            raise ValueError(f"page {broken} has no readable records")
        if empty is not None:
            end = empty
        page += wave
    pages = spark.read.parquet(stage).where(F.col("page") < end)
    rec = pages.select("page", F.explode(_records(F.col("body"), records_field, schema)).alias("r"))
    return rec.select("page", *[F.col("r")[f.name].alias(f.name) for f in schema.fields])



def fetched_records(pages: DataFrame, schema: T.StructType, records_field: str = "records") -> DataFrame:
    """The records of pages that are already stored as they were fetched: ``run_id``, ``skip`` and ``body``.

    A run ends before its first empty page. Pages fetched twice count once,
    records as often as the pages have them. An unreadable page before the end
    of its run, such as an error message, raises when it is read.
    """
    records = _records(F.col("body"), records_field, schema)
    size = F.when(_unreadable(F.col("body"), records_field), None).otherwise(F.size(records))
    ends = pages.groupBy(F.col("run_id").alias("run")).agg(F.min(F.when(size == 0, F.col("skip"))).alias("end"))
    filled = pages.join(ends, F.col("run_id").eqNullSafe(F.col("run"))).where(F.col("end").isNull() | (F.col("skip") < F.col("end")))
    fault = F.raise_error(F.concat(F.lit("no readable records in run "), F.col("run_id"), F.lit(" at "), F.col("skip")))
    checked = F.when(size.isNull(), fault.cast(T.ArrayType(schema))).otherwise(records)
    once = filled.dropDuplicates(["run_id", "skip"])
    return once.select("run_id", "skip", F.explode(checked).alias("r")).select("run_id", "skip", "r.*")
