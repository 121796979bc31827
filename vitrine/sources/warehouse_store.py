"""Warehouse storage on plain Parquet: versioned tables and a commit log.

Overwriting a Parquet path that the same plan reads deletes the data before the
plan has read it, so a merged table is written to a new version folder instead.
A version becomes visible only when a row naming it is appended to the store's
commit log, after its write job has committed; readers take the newest logged
version. A half-written table is therefore never exposed, and a failed write
leaves the previous version current.

The same log records the extracts whose six tables were all written, which is
where an interrupted load resumes. One writer at a time is assumed.

Keyed tables are stored in *segments* of consecutive surrogate keys. Keys are
given in order of first load, so a monthly batch touches few segments: the
newest ones for its new keys and the old ones holding the keys it re-sends.
A batch rewrites only those segments; every other segment keeps its files.
What several extracts make of their segments can be written in one pass.

``write_fact_items`` / ``read_fact_items`` give the item fact its lookup
layout: partitioned by ``purchase_month`` (NULL purchase dates form a
partition of their own) and sorted by seller and product within each file.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from vitrine.schemas import EXTRACT, WAREHOUSE_SCHEMAS

PURCHASE_MONTH = "purchase_month"
LAYOUT_SORT = ("seller_sk", "product_sk")


def write_fact_items(df: DataFrame, path: str) -> None:
    """Write item-fact rows partitioned by purchase month, sorted by seller and product.

    ``path`` must not exist yet; nothing is ever written over.

    Rows are range-partitioned on (month, seller, product) so that a month
    holding a large share of the rows is split across many writer tasks.
    """
    month = F.date_format(F.col("purchase_date_id"), "yyyy-MM")
    order = [F.col(PURCHASE_MONTH), *[F.col(c) for c in LAYOUT_SORT]]
    (
        df.withColumn(PURCHASE_MONTH, month)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy(PURCHASE_MONTH)
        .parquet(path)
    )


def read_fact_items(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Read item-fact rows back with their declared types; the month column is dropped.

    ``month`` ('YYYY-MM') reads that partition alone.
    """
    schema = StructType(
        list(WAREHOUSE_SCHEMAS["fact_order_item"].fields) + [StructField(PURCHASE_MONTH, StringType())]
    )
    df = spark.read.schema(schema).parquet(path)
    if month is not None:
        df = df.filter(F.col(PURCHASE_MONTH) == F.lit(month))
    return df.drop(PURCHASE_MONTH)


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# Surrogate key of each keyed table, which also decides its storage segment.
SURROGATE_KEYS = {
    "dim_customer": "customer_sk",
    "dim_seller": "seller_sk",
    "dim_product": "product_sk",
    "fact_order_item": "fact_id",
    "fact_payment": "payment_id",
}
# Row order inside a segment's files, for min/max pruning of common lookups.
LAYOUT = {"fact_order_item": ("purchase_date_id", "seller_sk", "product_sk")}
SEGMENT_KEYS = 1_000_000
SEGMENT = "__segment"


def segment_of(sk: Column, size: int) -> Column:
    """Storage segment of a surrogate key: (sk - 1) div size, in exact integers."""
    k = sk.cast("long") - 1
    return ((k - k % size) / size).cast("int")


@dataclass
class Version:
    """A committed table: newest version number, high-water mark and segment folders."""

    version: int
    high_water: int
    segments: dict = field(default_factory=dict)  # segment (None = whole table) -> folder

    def paths(self) -> list[str]:
        return [p for p in self.segments.values() if p]

    def only(self, segments: set[int]) -> Version:
        """The folders that can hold rows of these segments."""
        kept = {s: p for s, p in self.segments.items() if s is None or s in segments}
        return Version(self.version, self.high_water, kept)

    def without(self, other: Version) -> Version:
        """The folders that ``other`` does not have."""
        shared = set(other.paths())
        return Version(self.version, self.high_water, {s: p for s, p in self.segments.items() if p not in shared})


class WarehouseStore:
    """The six warehouse tables kept as versioned Parquet folders under ``root``.

    Writes go through a ``Transaction``; its ``commit`` appends one log file
    naming every table folder it wrote, plus the extract it applied. That
    single append is the atomic step: before it, none of the new folders is
    visible and the extract does not count as applied.

    ``segment_keys`` is recorded when the store is created and can't change
    later, as it decides which segment a stored row is replaced in.
    """

    COMMITS = "commit_log"
    _LOG_SCHEMA = (
        "table_name string, version int, segment int, path string, high_water bigint, "
        "extract_date date, committed_at timestamp"
    )
    _EXTRACT_MARK = "*"
    _UNDONE = "undone"
    # Entries about the store itself; the value is the high-water mark or the extract date.
    _SEGMENT_KEYS, _OLDEST = "segment keys", "oldest version"

    def __init__(self, spark: SparkSession, root: str, segment_keys: int | None = None):
        self.spark = spark
        self.root = root
        self._log: list | None = None
        recorded = next((r.high_water for r in self._entries() if r.table_name == self._SEGMENT_KEYS), None)
        if None not in (recorded, segment_keys) and recorded != segment_keys:
            raise ValueError(f"{root} has {recorded} keys a segment, not {segment_keys}")
        self.segment_keys = recorded or segment_keys or SEGMENT_KEYS

    def _entries(self) -> list:
        if self._log is None:
            df = _read_or_none(self.spark, f"{self.root}/{self.COMMITS}", self._LOG_SCHEMA)
            self._log = [] if df is None else sorted(df.collect(), key=lambda r: (r.version, r.segment is not None))
        return self._log

    def versions(self, before=None) -> dict[str, Version]:
        """Current state of each table; a whole-table entry replaces every segment.

        ``before`` leaves out what this extract and later ones wrote.
        """
        current: dict[str, Version] = {}
        for r in sorted(self._entries(), key=lambda r: (r.version, r.segment is not None)):
            if r.table_name not in WAREHOUSE_SCHEMAS:
                continue
            if before is not None and r.extract_date is not None and r.extract_date >= before:
                continue
            v = current.setdefault(r.table_name, Version(0, 0))
            if r.segment is None:
                v.segments = {None: r.path}
            else:
                v.segments[r.segment] = r.path
            if r.version >= v.version:
                v.version, v.high_water = r.version, r.high_water or 0
        return current

    def _marks(self) -> list:
        marks = [r for r in self._entries() if r.table_name == self._EXTRACT_MARK]
        return sorted(marks, key=lambda r: r.version)

    def next_mark(self) -> int:
        return 1 + max((r.version for r in self._marks()), default=0)

    def _applied_in_order(self) -> dict:
        """Applied extracts in order, each with the time of its commit, which names the batch it came in."""
        done: dict = {}
        for r in self._marks():
            done.pop(r.extract_date, None)
            if r.path != self._UNDONE:
                done[r.extract_date] = r.committed_at
        return done

    def applied(self) -> set:
        """Extracts whose six tables were all written and committed, and not undone since."""
        return set(self._applied_in_order())

    def go_back_before(self, extract_date) -> bool:
        """Undo ``extract_date`` and every later extract; False if none of them was applied.

        The tables point to the folders they had before again, in one append to
        the log; no rows are read or written. Needs extracts that were applied
        in ascending order, as an earlier extract applied late is part of what
        the others left behind. Extracts that were applied in one batch are
        undone together.
        """
        applied = self._applied_in_order()
        order = list(applied)
        batches = {at for e, at in applied.items() if e >= extract_date}
        undone = [e for e, at in applied.items() if at in batches]
        if not undone:
            return False
        if order != sorted(order):
            raise ValueError(f"{self.root}: extracts were not applied in ascending order, so none can be undone")
        extract_date = min(undone)
        last_kept = max((e for e in order if e < extract_date), default=None)
        oldest = self._oldest()
        if oldest is not None and (last_kept is None or last_kept < oldest):
            raise ValueError(f"{self.root}: the state before {extract_date} was removed")
        now = dt.datetime.now()
        current, earlier = self.versions(), self.versions(before=extract_date)
        rows = []
        for table, state in earlier.items():
            # The whole-table entry comes first and clears the later segments.
            folders = {None: state.segments.get(None, "")} | state.segments
            version = current[table].version + 1
            rows += [(table, version, s, path, state.high_water, last_kept, now) for s, path in folders.items()]
        mark = self.next_mark()
        rows += [(self._EXTRACT_MARK, mark, None, self._UNDONE, 0, e, now) for e in undone]
        self._publish(rows)
        return True

    def exists(self, table: str) -> bool:
        return table in self.versions()

    def read(self, table: str) -> DataFrame:
        """The table's current rows, or an empty table of its schema."""
        return self.read_version(table, self.versions().get(table))

    def read_version(self, table: str, version: Version | None) -> DataFrame:
        """The table's rows in one of its states."""
        return _read_paths(self.spark, table, [] if version is None else version.paths())

    def high_water(self, table: str) -> int:
        found = self.versions().get(table)
        return 0 if found is None else found.high_water

    def begin(self) -> "Transaction":
        return Transaction(self)

    def folder(self, table: str, name: str) -> str:
        """A new folder for rows of ``table``, which no reader sees unless a commit names it."""
        path = f"{self.root}/tables/{table}/{name}"
        _WRITTEN.add(path)
        return path

    def keep_records(self, table: str, records: DataFrame) -> DataFrame:
        """Store what extracts change in ``table``, so that every use reads the same rows; never published."""
        path = self.folder(table, f"changes-{uuid.uuid4().hex[:12]}")
        records.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(records.schema).parquet(path)

    def with_segment(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``SEGMENT``, the storage segment of each row."""
        return rows.withColumn(SEGMENT, segment_of(F.col(SURROGATE_KEYS[table]), self.segment_keys))

    def write_states(self, table: str, states: DataFrame, touched: dict[int, list]) -> dict[tuple, str]:
        """Write segments as each of several extracts leaves them; no reader sees them unless a commit names them.

        ``states`` has a row per key and extract that gives it a value, with its
        ``SEGMENT``; ``touched`` has the extracts that change each segment.
        Returns the folder of every (extract, segment).
        """
        path = self.folder(table, f"states-{uuid.uuid4().hex[:12]}")
        sk = SURROGATE_KEYS[table]
        extracts = self.spark.createDataFrame(list(touched.items()), f"{SEGMENT} int, __extracts array<date>")
        replaced = F.lead(EXTRACT).over(Window.partitionBy(SEGMENT, sk).orderBy(EXTRACT))
        rows = states.withColumn("__replaced", replaced).join(F.broadcast(extracts), SEGMENT)
        # A row stands in every version of its segment from its own extract to the one that replaces it.
        holds = F.filter("__extracts", lambda e: (e >= F.col(EXTRACT)) & (F.col("__replaced").isNull() | (e < F.col("__replaced"))))
        rows = rows.withColumn("__version", F.explode(holds))
        columns = [F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields]
        rows = rows.select(*columns, F.concat_ws("_", "__version", SEGMENT).alias("__part"))
        rows = rows.sortWithinPartitions("__part", *(LAYOUT.get(table) or (sk,)))
        rows.write.mode("errorifexists").partitionBy("__part").parquet(path)
        return {(e, s): f"{path}/__part={e}_{s}" for s, found in touched.items() for e in found}

    def write_whole_states(self, table: str, rows: DataFrame, extracts: list) -> dict[tuple, str]:
        """Write a small table whole, as each of several extracts leaves it; see ``write_states``.

        ``rows`` have the extract that adds them, or NULL if they are stored already.
        """
        path = self.folder(table, f"states-{uuid.uuid4().hex[:12]}")
        versions = F.array(*[F.lit(e) for e in extracts])
        holds = F.filter(versions, lambda e: F.col(EXTRACT).isNull() | (e >= F.col(EXTRACT)))
        columns = [F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields]
        states = rows.select(*columns, F.explode(holds).alias("__part")).repartition("__part")
        states.write.mode("errorifexists").partitionBy("__part").parquet(path)
        return {(e, None): f"{path}/__part={e}" for e in extracts}

    def create_missing(self) -> None:
        """Give every absent table an empty first version."""
        have = self.versions()
        missing = [t for t in WAREHOUSE_SCHEMAS if t not in have]
        if missing:
            tx = self.begin()
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(lambda t: tx.write(t, self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]), 0), missing))
            tx.commit()
        if not any(r.table_name == self._SEGMENT_KEYS for r in self._entries()):
            self._publish([(self._SEGMENT_KEYS, 1, None, "", self.segment_keys, None, dt.datetime.now())])

    def _oldest(self):
        """The extract of the oldest version that was kept, or None if none was removed."""
        return max((r.extract_date for r in self._entries() if r.table_name == self._OLDEST), default=None)

    def kept_versions(self) -> list:
        """The versions that can be read, ascending: one per applied batch, named by its last extract."""
        oldest = self._oldest()
        last = {at: e for e, at in sorted(self._applied_in_order().items())}
        return sorted(e for e in last.values() if oldest is None or e >= oldest)

    def state_after(self, extract_date) -> dict[str, Version]:
        """Every table as the batch that ended with ``extract_date`` left it."""
        return self.versions(before=extract_date + dt.timedelta(days=1))

    def remove_old_versions(self, keep: int = 2) -> list[str]:
        """Keep the latest ``keep`` versions and delete the data that only older ones or stopped loads need.

        Folders are deleted only if this process wrote them. Unneeded ones of
        earlier runs are returned, for whoever owns them to delete. Segments that
        a kept version shares with a removed one stay. No load may run meanwhile.
        """
        if keep < 1:
            raise ValueError("the current version can't be removed")
        versions = self.kept_versions()
        if len(versions) > keep:
            self._publish([(self._OLDEST, 1, None, "", 0, versions[-keep], dt.datetime.now())])
        if self._oldest() is None:
            paths = [r.path for r in self._entries()]
        else:
            paths = [p for e in versions[-keep:] for v in self.state_after(e).values() for p in v.paths()]
        # Compared below the root, which can be written in several ways.
        needed = {p.rpartition("/tables/")[2] for p in paths}
        files, others = Files(self.spark, self.root), []
        for table in WAREHOUSE_SCHEMAS:
            for folder in files.folders(f"{self.root}/tables/{table}"):
                if folder.rpartition("/tables/")[2] in needed:
                    continue
                parts = files.folders(folder)
                unneeded = [p for p in parts if p.rpartition("/tables/")[2] not in needed]
                if len(unneeded) == len(parts):
                    unneeded = [folder]
                if folder in _WRITTEN:
                    for path in unneeded:
                        files.delete(path)
                else:
                    others += unneeded
        return others

    def _publish(self, rows: list) -> None:
        one_part = self.spark.sparkContext.parallelize(rows, 1)
        self.spark.createDataFrame(one_part, self._LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/{self.COMMITS}")
        names = [f.strip().split(" ")[0] for f in self._LOG_SCHEMA.split(",")]
        self._entries().extend(Row(**dict(zip(names, r))) for r in rows)

    def row_counts(self) -> DataFrame:
        counts = count_rows([self.read(t) for t in WAREHOUSE_SCHEMAS])
        return self.spark.createDataFrame(list(zip(WAREHOUSE_SCHEMAS, counts)), "table_name string, row_count bigint")


def count_rows(tables: Sequence[DataFrame]) -> list[int]:
    """The row counts of several tables, all counted in one pass."""
    rows = reduce(DataFrame.union, [df.select(F.lit(n).alias("n")) for n, df in enumerate(tables)])
    found = {r[0]: r[1] for r in rows.groupBy("n").count().collect()}
    return [found.get(n, 0) for n in range(len(tables))]


# Version folders that this process wrote.
_WRITTEN: set[str] = set()


class Files:
    """Folders below a root in any store that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Folders directly in ``path``, none if it does not exist."""
        if not self._fs.exists(self._path(path)):
            return []
        return [f"{path}/{s.getPath().getName()}" for s in self._fs.listStatus(self._path(path)) if s.isDirectory()]

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def move(self, folder: str, path: str) -> None:
        """Give ``folder`` a new path, which must be free."""
        if not self._fs.rename(self._path(folder), self._path(path)):
            raise OSError(f"{folder} can't be moved to {path}")


def _read_paths(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])
    return spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*paths)


class Transaction:
    """Table folders written but not yet published; readable within the transaction."""

    def __init__(self, store: WarehouseStore):
        self.store = store
        self.token = uuid.uuid4().hex[:12]
        self.pending: dict[str, Version] = {}
        self._lock = threading.Lock()

    def _state(self, table: str) -> Version | None:
        if table in self.pending:
            return self.pending[table]
        return self.store.versions().get(table)

    def read(self, table: str, segments: set[int] | None = None) -> DataFrame:
        """The table's rows, or only those in ``segments``."""
        found = self._state(table)
        if found is not None and segments is not None:
            found = found.only(segments)
        return self.store.read_version(table, found)

    def high_water(self, table: str) -> int:
        found = self._state(table)
        return 0 if found is None else found.high_water

    def _next(self, table: str) -> tuple[int, str]:
        found = self.store.versions().get(table)
        version = 1 if found is None else found.version + 1
        return version, self.store.folder(table, f"v{version:06d}-{self.token}")

    def _rows(self, table: str, df: DataFrame) -> DataFrame:
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields])
        return rows

    def write(self, table: str, df: DataFrame, high_water: int) -> None:
        """Write ``df`` as the whole next version of ``table`` (unpublished until commit)."""
        version, path = self._next(table)
        rows = self._rows(table, df)
        if table in LAYOUT:
            rows = rows.sortWithinPartitions(*LAYOUT[table])
        rows.write.mode("errorifexists").parquet(path)
        with self._lock:
            self.pending[table] = Version(version, high_water, {None: path})

    def write_segments(self, table: str, df: DataFrame, high_water: int, segments: set[int]) -> None:
        """Write the rows of ``segments`` (and nothing else) as their next version."""
        version, path = self._next(table)
        sk = SURROGATE_KEYS[table]
        rows = self._rows(table, df).withColumn("__segment", segment_of(F.col(sk), self.store.segment_keys))
        rows = rows.sortWithinPartitions("__segment", *(LAYOUT.get(table) or (sk,)))
        rows.write.mode("errorifexists").partitionBy("__segment").parquet(path)
        base = self._state(table)
        merged = dict(base.segments) if base is not None else {}
        for s in segments:
            merged[s] = f"{path}/__segment={s}"
        with self._lock:
            self.pending[table] = Version(version, high_water, merged)

    def use_segments(self, table: str, folders: dict[int | None, str], high_water: int) -> None:
        """Take written segments, or a whole table as ``None``, into its next version; see ``write_states``."""
        base = self._state(table)
        with self._lock:
            self.pending[table] = Version(
                1 if base is None else base.version + 1, high_water, ({} if base is None else base.segments) | folders
            )

    def commit(self, extracts: Sequence = ()) -> None:
        """Publish every pending folder, and mark the ``extracts`` (ascending) applied, in one append."""
        now = dt.datetime.now()
        extract_date = extracts[-1] if extracts else None
        rows = []
        for t, v in self.pending.items():
            base = self.store.versions().get(t)
            for segment, path in v.segments.items():
                # Only folders this transaction wrote; a whole-table entry replaces all segments.
                if base is None or base.segments.get(segment) != path:
                    rows.append((t, v.version, segment, path, v.high_water, extract_date, now))
        mark = self.store.next_mark()
        rows += [(self.store._EXTRACT_MARK, mark + n, None, "", 0, e, now) for n, e in enumerate(extracts)]
        self.store._publish(rows)
        self.pending = {}
