"""Reading a limit/offset paged API as a Spark data source.

The API returns records in a stable order, ``limit`` at a time from ``offset``; a client
stops after the first page that is short or empty. Given the record count up front, most
pages are independent, so runs of pages are fetched in parallel on the executors instead of
one after another on a single machine. The last run goes on until a page is short or empty,
so records that were added after the count are read too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# fetch(offset, limit) -> rows of the page, each a tuple of the record fields, in order.
Fetch = Callable[[int, int], Sequence[tuple]]


# Pages that one task fetches, one after the other.
PAGES_PER_TASK = 16


class PagePartition(InputPartition):
    def __init__(self, first: int, last: int | None):
        super().__init__(first)
        self.first = first
        self.last = last


class _PagedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, total: int, page_size: int):
        self.fetch = fetch
        self.total = total
        self.page_size = page_size

    def partitions(self):
        starts = range(0, self.total // self.page_size + 1, PAGES_PER_TASK)
        return [PagePartition(a, b) for a, b in zip(starts, [*starts[1:], None])]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        page = partition.first
        while page != partition.last:
            offset = page * self.page_size
            rows = self.fetch(offset, self.page_size)
            for position, row in enumerate(rows):
                yield (offset, position, *row)
            if len(rows) < self.page_size:
                if partition.last is not None:
                    raise RuntimeError(f"the page at offset {offset} is short, but {self.total} records were reported")
                return
            page += 1


class PagedApiSource(DataSource):
    """A paged API as a data source. Subclasses (made by :func:`paged_source`) carry the
    ``fetch`` function and the record fields' DDL."""

    fetch: Fetch | None = None
    fields_ddl: str = "record string"

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return f"page_offset bigint, position int, {self.fields_ddl}"

    def reader(self, schema) -> DataSourceReader:
        total = int(self.options["total"])
        page_size = int(self.options.get("page_size", "1000"))
        return _PagedReader(type(self).fetch, total, page_size)


def paged_source(spark: SparkSession, fetch: Fetch, total: int, page_size: int = 1000,
                 fields_ddl: str = "record string", name: str = "paged_api") -> DataFrame:
    """Read every record of a paged API exactly once.

    ``fetch(offset, limit)`` returns one page of rows (tuples matching ``fields_ddl``) in
    the API's stable order; ``total`` is the record count the API reports up front, from
    which the work is dealt out. The result has ``page_offset``, ``position`` (index within
    the page), the record fields, and ``pages_read``. It is checkpointed, so the API is read
    once. A short page before the reported end raises an error instead of losing records.
    """
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    bound = type(f"PagedApiSource_{name}", (PagedApiSource,), {
        "fetch": staticmethod(fetch), "fields_ddl": fields_ddl,
        "name": classmethod(lambda cls: name),
    })
    spark.dataSource.register(bound)
    df = (spark.read.format(name).option("total", str(total))
          .option("page_size", str(page_size)).load()).checkpoint()
    return df.withColumn("pages_read", F.lit(df.count() // page_size + 1).cast("long"))
