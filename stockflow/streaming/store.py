"""A keyed table kept current by micro-batches, safe to replay.

The rows are spread over a fixed number of buckets by a hash of their key.  A
merge rewrites only the buckets that its rows fall into, below
``<root>/v=<version>/_bucket=<bucket>``; every other bucket stays where an
earlier version wrote it.  A version counts once Spark's job commit has written
its ``_SUCCESS`` marker.  A streaming query passes its batch id as the version,
so a batch replayed after a restart recomputes the same buckets from the same
inputs: no row is lost and none is applied twice.  Merges do not depend on the
order or grouping of batches, because each key keeps the row that is greatest
(or least) by its version column.

``<root>/layout/buckets=<number>`` holds an empty table with the columns, and
tells later runs into how many buckets the table is cut.  ``<root>/whole/v=<version>``
marks a version that replaced the whole table, so older buckets no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DIGITS = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of the folders ``<prefix>N`` in a folder, in ascending order."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def _committed(spark: SparkSession, path: str) -> bool:
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def keep_one_per_key(df: DataFrame, key: list[str], order_col: str,
                     keep: str = "latest") -> DataFrame:
    """One row per key: greatest (``latest``) or least (``earliest``) ``order_col``."""
    cols = [c for c in df.columns if c not in key]
    pick = F.max_by if keep == "latest" else F.min_by
    # Column by column, as Spark can then aggregate numbers and times by hash, without sorting.
    # All columns come from the same row: each compares the same values in the same order.
    return df.groupBy(*key).agg(*[pick(F.col(c), F.col(order_col)).alias(c) for c in cols]).select(*df.columns)


class KeyedStore:
    """Current rows per key, stored in hash buckets under ``root``.

    ``buckets`` holds for a new table; an existing one keeps its number.  Choose it so that
    one bucket of the grown table fits a task.  Only one writer may merge at a time.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str] | str,
                 order_col: str, keep: str = "latest", buckets: int = 16):
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.order_col = order_col
        self.keep = keep
        self.buckets = buckets
        self._own: set[int] = set()  # versions that this object wrote, which it may remove again

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:0{VERSION_DIGITS}d}"

    def versions(self) -> list[int]:
        """Versions whose write has committed, oldest first."""
        return [v for v in _numbered_folders(self.spark, self.root, "v=") if _committed(self.spark, self.path(v))]

    def _layout(self) -> str | None:
        """The folder that tells columns and number of buckets, if the table exists."""
        for n in _numbered_folders(self.spark, f"{self.root}/layout", "buckets="):
            if _committed(self.spark, folder := f"{self.root}/layout/buckets={n}"):
                self.buckets = n
                return folder
        if self.versions():
            raise ValueError(f"{self.root} holds a table without buckets; merge its newest version into a store in a new folder")
        return None

    def bucket_versions(self, before: int | None = None) -> dict[int, int]:
        """For each bucket with rows, the newest version (older than ``before`` if given) that wrote it."""
        versions = [v for v in self.versions() if before is None or v < before]
        whole = set(_numbered_folders(self.spark, f"{self.root}/whole", "v=")).intersection(versions)
        return {b: v for v in versions if v >= max(whole, default=v)
                for b in _numbered_folders(self.spark, self.path(v), "_bucket=")}

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        """The table after its newest version (older than ``before`` if given), or some of its buckets."""
        layout = self._layout()
        if layout is None or not any(before is None or v < before for v in self.versions()):
            return None
        paths = [f"{self.path(v)}/_bucket={b}" for b, v in self.bucket_versions(before).items()
                 if buckets is None or b in buckets]
        empty = self.spark.read.parquet(layout)
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def merge(self, rows: DataFrame, version: int | None = None) -> int:
        """Write version ``version``: the buckets that ``rows`` fall into, merged with them.

        ``rows`` are read twice, for their buckets and for the merge; cut their lineage
        first if they cost much.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        self._make_layout(rows)
        previous = None
        if self.bucket_versions(before=version):
            touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
            previous = self.read(before=version, buckets=touched)
        combined = rows if previous is None else previous.unionByName(rows)
        # Dealt by bucket first, so that the rows are shuffled once.
        self._write(keep_one_per_key(self._dealt(combined), ["_bucket", *self.key], self.order_col, self.keep), version)
        return version

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write version ``version`` as the whole table; ``rows`` have each key once."""
        self._make_layout(rows)
        fs, mark = _fs(self.spark, f"{self.root}/whole/v={version:0{VERSION_DIGITS}d}")
        fs.mkdirs(mark)  # counts once the version has committed
        self._write(self._dealt(rows), version)

    def _make_layout(self, rows: DataFrame) -> None:
        if self._layout() is None:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/layout/buckets={self.buckets}")

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.key]), F.lit(self.buckets)).cast("int")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with their ``_bucket``, each bucket in a task of its own, which writes one file."""
        return rows.withColumn("_bucket", self._bucket()).repartitionById(self.buckets, "_bucket")

    def _write(self, dealt: DataFrame, version: int) -> None:
        dealt.write.mode("overwrite").partitionBy("_bucket").parquet(self.path(version))
        self._own.add(version)
        self._remove_replaced(version)

    def _remove_replaced(self, version: int) -> None:
        """Remove versions written by this object that neither this version nor a replay of it reads."""
        needed = {version, *self.bucket_versions().values(), *self.bucket_versions(before=version).values()}
        # The newest earlier version stays in any case: it shows that the table existed.
        needed |= set([v for v in self.versions() if v < version][-1:])
        for old in sorted(v for v in self._own if v < version and v not in needed):
            fs, folder = _fs(self.spark, self.path(old))
            fs.delete(folder, True)
            self._own.discard(old)
