"""A keyed table kept as plain Parquet, one row per key.

The table is a folder of snapshots; the newest one (``KeyedTable.folder``) is an ordinary
Parquet dataset that any reader can use. A run adds its rows and merges them into the next
snapshot, from which the next run starts. Earlier snapshots stay until their owner removes them.

Which of two rows with the same key counts does not depend on when they were written.
Each row carries a ``version``, the largest ``seq`` behind it, and totals also the number
of ``records`` in them; the highest values win, and rows without any rank lowest. So a batch that is delivered
twice changes nothing, and an old record that is loaded late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kassa.operators.latest import latest_by_key
from kassa.schemas import TableLayout

#: Columns that a table has beside those of its layout.
ORDER = ("version", "records")


class KeyedTable:
    """A Parquet table keyed by ``layout.key`` under ``path``, written by one run at a time."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout, max_files: int | None = None):
        """``max_files`` caps the files of one write; set it for tables with few rows."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.max_files = max_files
        self.schema = StructType([*layout.schema.fields, *[StructField(name, LongType()) for name in ORDER]])
        self.snapshot = max(self._numbers("/_SUCCESS"), default=None)

    def _numbers(self, written: str = "") -> list[int]:
        """The snapshots that exist, or those whose write came to its end."""
        sc = self.spark.sparkContext
        pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshot=*{written}")
        found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return [int(f.getPath().toString().removesuffix(written).rsplit("=", 1)[1]) for f in found]

    @property
    def folder(self) -> str:
        """The newest snapshot: plain Parquet with one row per key."""
        return f"{self.path}/snapshot={self.snapshot}"

    @property
    def changes(self) -> str:
        """Rows added since the newest snapshot."""
        return f"{self.path}/changes={self.snapshot}"

    def exists(self) -> bool:
        """Whether the table's first write was completed; one that died half-way does not count."""
        return self.snapshot is not None

    def _conform(self, rows: DataFrame) -> DataFrame:
        given = [f.name if f.name in rows.columns else F.lit(None).alias(f.name) for f in self.schema.fields[-len(ORDER) :]]
        out = rows.select(*self.layout.columns, *given)
        return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _write(self, rows: DataFrame, mode: str, folder: str) -> None:
        (rows if self.max_files is None else rows.coalesce(self.max_files)).write.mode(mode).parquet(folder)

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Create the table once, holding ``initial`` rows; an existing table is left as it is.

        Returns True when the table was created by this call.
        """
        if self.exists():
            return False
        self._store(self._conform(initial) if initial is not None else self.spark.createDataFrame([], self.schema))
        return True

    def _store(self, rows: DataFrame) -> None:
        number = max(self._numbers(), default=-1) + 1
        self._write(rows, "errorifexists", f"{self.path}/snapshot={number}")
        self.snapshot = number

    def add(self, rows: DataFrame) -> None:
        """Upsert ``rows``, at the cost of writing them alone. Reads merge them until ``merge`` stores the result."""
        self._write(self._conform(rows), "append", self.changes)

    def rows(self, *more: DataFrame) -> DataFrame:
        """Current content with the ``version`` and ``records`` of each row; ``more`` rows count as added."""
        rows = self.spark.read.schema(self.schema).parquet(self.folder)
        sc = self.spark.sparkContext
        added = sc._jvm.org.apache.hadoop.fs.Path(self.changes)
        if added.getFileSystem(sc._jsc.hadoopConfiguration()).exists(added):
            more = (*more, self.spark.read.schema(self.schema).parquet(self.changes))
        if not more:
            return rows
        for other in more:
            rows = rows.unionByName(other)
        return latest_by_key(rows, self.layout.key, *ORDER)

    def read(self) -> DataFrame:
        """Current content, one row per key."""
        return self.rows().select(*self.layout.columns)

    def merge(self, rows: DataFrame | None = None) -> DataFrame:
        """Store the current content, with ``rows`` upserted, as the next snapshot, and return it."""
        self._store(self.rows(*([] if rows is None else [self._conform(rows)])))
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may come from this table, as its whole next content, and return it."""
        self._store(self._conform(rows))
        return self.read()
