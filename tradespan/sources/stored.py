"""Versioned result tables with atomic commits.

Spark writes every change to a new folder. A small numbered JSON manifest then records the table's folders together
with the job's progress, so data and progress stay consistent and an interrupted job leaves the previous version
intact. A table supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tradespan.sources.files import Folder
from tradespan.workspace import Scratch, cached, materialize

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

# Number of appended folders in one size tier that are compacted into a single folder in the next.
_COMPACTION_FACTOR = 8


def partition_by_days(spark: SparkSession, date_column: str) -> str:
    """A layout by stretches of ``spark.tradespan.partitionDays`` days of a date column, 30 unless set."""
    return f"floor(unix_date({date_column}) / {int(spark.conf.get('spark.tradespan.partitionDays', '30'))})"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a hash partition expression with ``spark.tradespan.hashPartitions`` buckets (default: one per core)."""
    n_partitions = spark.conf.get(
        "spark.tradespan.hashPartitions", str(spark.sparkContext.defaultParallelism)
    )
    return f"pmod(xxhash64({key}), {int(n_partitions)})"


def store(rows: DataFrame, path: str, layout: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, layout)
    table.replace(rows)
    return table.read()


def store_all(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables to ``<output>/<name>`` concurrently and read them back."""
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(
            zip(
                tables,
                pool.map(
                    store, tables.values(), [f"{output}/{name}" for name in tables]
                ),
            )
        )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    return StoredTable(spark, path).read()


class Changes(NamedTuple):
    """The rows removed and added between two snapshots of a table without duplicates."""

    retired: DataFrame
    added: DataFrame

    @classmethod
    def between(cls, old: DataFrame, new: DataFrame) -> "Changes":
        """Diff two snapshots and materialize the result so it is computed only once."""
        signed = old.withColumn("_sign", lit(-1)).unionByName(
            new.withColumn("_sign", lit(1))
        )
        diff = materialize(
            signed.groupBy(*old.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        return cls(
            diff.filter("_sign < 0").drop("_sign"),
            diff.filter("_sign > 0").drop("_sign"),
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    layout: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. An instance sees the snapshot it opened plus its own commits.

    ``layout`` is a non-null integer SQL expression that assigns rows to partitions; a merge rewrites only the
    affected partitions. A table keeps its layout until it is overwritten with a new one. ``check`` validates the rows
    of each write before the commit, and rejects them by raising.

    Extra keyword arguments to the write methods are committed as ``progress`` atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: str | None = None,
        *,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._check = check
        latest_version = self._latest_number()
        self._current = (
            self._load(latest_version) if latest_version else _Version(layout=layout)
        )
        self._layout = layout or self._current.layout

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current.number

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def progress(self) -> Mapping[str, Any]:
        """The latest committed value for each progress key."""
        return self._current.progress

    def require_built_with(self, **settings: Any) -> None:
        """Raise ``ValueError`` if the table's progress metadata records different values for these settings."""
        for name, value in settings.items():
            if self.progress.get(name, value) != value:
                raise ValueError(
                    f"{self._root.path} was built with {name}={self.progress[name]}, not {value}"
                )

    def folders(self, version: int | None = None) -> list[str]:
        """Return the table's data folders, for readers that do not use this class."""
        manifest = self._current if version is None else self._load(version)
        return self._paths(manifest, manifest.folders)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return folders from earlier or failed writes that the last ``keep_versions`` versions do not reference."""
        retained = range(max(self.version - keep_versions, 0) + 1, self.version + 1)
        in_use = {
            re.sub(f"/{_PARTITION_COLUMN}=[^/]+$", "", path)
            for v in retained
            for path in self.folders(v)
        }
        matches = (
            re.fullmatch(r"(\d{8,})-[0-9a-f]{32}", name)
            for name in self._root.list("data")
        )
        candidates = {
            f"{self._root.path}/data/{m[0]}"
            for m in matches
            if m and int(m[1]) <= self.version
        }
        return sorted(candidates - in_use)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier ``version``. Later writes do not affect the result."""
        return self._scan(self.folders(version))

    def read_near(self, rows: DataFrame, and_later: bool = False) -> DataFrame:
        """Read the partitions that ``rows`` map to or, with ``and_later``, all from the lowest of those onward."""
        partitions = self._partitions_of(rows)
        if and_later and partitions:
            min_partition = min(map(_parse_partition_number, partitions))
            partitions = {
                name
                for name in self._current.folders
                if _parse_partition_number(name) >= min_partition
            }
        return self._scan(self._paths(self._current, partitions))

    def changes_since(self, version: int) -> Changes:
        """Return the row changes since ``version``, scanning only the folders removed or added since then."""
        old_paths = set(self.folders(version))
        new_paths = set(self.folders())
        return Changes.between(
            self._scan(sorted(old_paths - new_paths)),
            self._scan(sorted(new_paths - old_paths)),
        )

    def replace(
        self, rows: DataFrame, layout: str | None = None, **progress: Any
    ) -> None:
        """Overwrite the table with ``rows``, switching to a new ``layout`` if one is given."""
        self._layout = layout or self._layout
        self._commit(rows, self._layout, {}, progress)

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append ``rows`` to the table."""
        self._commit(
            self._aligned(rows), self._current.layout, self._current.folders, progress
        )

    def swap(self, old: DataFrame, new: DataFrame, **progress: Any) -> None:
        """Replace the stored rows ``old`` with ``new``. Only partitions with rows actually removed are rewritten."""
        with Scratch(self._spark):
            removed, added = Changes.between(old, self._aligned(new))
            affected_partitions = self._partitions_of(removed)
            stored = self._scan(self._paths(self._current, affected_partitions))
            join_condition = [
                stored[name].eqNullSafe(removed[name]) for name in stored.columns
            ]
            rows = stored.join(removed, join_condition, "left_anti").unionByName(added)
            self._commit(
                rows, self._current.layout, self._without(affected_partitions), progress
            )

    def upsert(self, rows: DataFrame, on: Sequence[str], **progress: Any) -> None:
        """Insert ``rows``, replacing any stored rows that match on the key columns ``on``."""
        self.merge(rows, on, lambda _stored, batch: batch, **progress)

    def accumulate(
        self,
        totals: DataFrame,
        on: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Merge partial ``totals`` into the table, using ``aggregate`` to combine them with matching stored rows."""
        self.merge(
            totals,
            on,
            lambda old, new: new if old is None else aggregate(old.unionByName(new)),
            **progress,
        )

    def merge(
        self,
        batch: DataFrame,
        on: Sequence[str],
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Replace stored rows that match ``batch`` on the key columns ``on`` with ``combine(matched_rows, batch)``.

        Supports inserts, updates and deletes. ``combine`` receives None for the matched rows if the batch's partitions
        have no data yet. The key columns must be non-null and determine the partition.
        """
        if not self.exists:
            self.replace(combine(None, batch), **progress)
            return
        # Equal keys of different types hash to different partitions.
        self._require_types(batch, on)
        with cached(batch):
            affected_partitions = self._partitions_of(batch)
            if paths := self._paths(self._current, affected_partitions):
                stored = self._scan(paths)
                keys = batch.select(*on)
                rows = combine(stored.join(keys, list(on), "left_semi"), batch)
                rows = rows.unionByName(stored.join(keys, list(on), "left_anti"))
            else:
                rows = combine(None, batch)
            self._commit(
                self._aligned(rows),
                self._current.layout,
                self._without(affected_partitions),
                progress,
            )

    def _without(self, partitions: set[str]) -> dict[str, list[str]]:
        return {
            name: folders
            for name, folders in self._current.folders.items()
            if name not in partitions
        }

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self._current.layout is None:
            return {_UNPARTITIONED}
        # Only one value per partition is collected, so the layout bounds the result size on the driver.
        return {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in rows.selectExpr(self._current.layout).distinct().collect()
        }

    def _aligned(self, rows: DataFrame) -> DataFrame:
        if not self.exists:
            return rows
        self._require_types(rows, {*rows.columns, *self._schema().names})
        return rows.select(self._schema().names)

    def _require_types(self, rows: DataFrame, columns: Iterable[str]) -> None:
        expected = {
            column.name: column.dataType.simpleString() for column in self._schema()
        }
        actual = dict(rows.dtypes)
        if any(expected.get(name) != actual.get(name) for name in columns):
            raise ValueError(
                f"{self._root.path} has the columns {expected}, not {actual}"
            )

    def _commit(
        self,
        rows: DataFrame,
        layout: str | None,
        retained: dict[str, list[str]],
        progress: dict,
    ) -> None:
        version = self.version + 1
        if to_compact := _select_folders_to_compact(retained, version):
            rows = rows.unionByName(
                self._scan(
                    [f"{self._root.path}/{folder}" for folder in sorted(to_compact)]
                )
            )
            retained = {
                name: [path for path in paths if path not in to_compact]
                for name, paths in retained.items()
            }
        folders = dict(retained)
        for partition, folder in self._write(
            rows, layout, f"data/{version:08d}-{uuid.uuid4().hex}"
        ).items():
            folders[partition] = [*retained.get(partition, []), folder]
        manifest = _Version(
            version,
            rows.schema.jsonValue(),
            layout,
            folders,
            {**self.progress, **progress},
        )
        self._root.create(_manifest_path(version), json.dumps(asdict(manifest)))
        self._current = manifest

    def _write(
        self, rows: DataFrame, layout: str | None, folder: str
    ) -> dict[str, str]:
        """Write ``rows`` to a new folder, validate them, and return the subfolder of each partition."""
        target = f"{self._root.path}/{folder}"
        if layout is None:
            rows.write.parquet(target)
            written = {_UNPARTITIONED: folder}
        else:
            # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
            rebalanced = rows.withColumn(_PARTITION_COLUMN, expr(layout)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced.write.parquet(target, partitionBy=_PARTITION_COLUMN)
            written = {
                name: f"{folder}/{name}"
                for name in self._root.list(folder)
                if name.startswith(_PARTITION_COLUMN)
            }
        if self._check is not None:
            self._check(self._spark.read.schema(rows.schema).parquet(target))
        return written

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, relying on version numbers being contiguous."""
        upper_bound = 1
        while self._root.exists(_manifest_path(upper_bound)):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda version: not self._root.exists(_manifest_path(version)),
        )

    def _load(self, version: int) -> _Version:
        return (
            _Version(**json.loads(self._root.read(_manifest_path(version))))
            if version
            else _Version()
        )

    def _paths(self, manifest: _Version, partitions: Iterable[str]) -> list[str]:
        folders = (
            folder
            for name in sorted(partitions)
            for folder in manifest.folders.get(name, [])
        )
        return [f"{self._root.path}/{folder}" for folder in folders]

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self._root.path}")
        return StructType.fromJson(self._current.schema)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema()).parquet(*paths)


def _parse_partition_number(partition: str) -> int:
    return int(partition.removeprefix(f"{_PARTITION_COLUMN}=") or 0)


def _manifest_path(version: int) -> str:
    return f"versions/{version:08d}.json"


def _select_folders_to_compact(
    folders: Mapping[str, list[str]], version: int
) -> set[str]:
    """Return the appended folders to compact as part of committing ``version``.

    Every 8th version compacts the folders of the last 8 versions, every 64th those of the last 64, and so on. Folders
    per partition and write amplification therefore grow only logarithmically with the number of appends.
    """
    span = 1
    while version % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    min_prefix = f"data/{version - span + 1:08d}"
    candidates = (
        [path for path in paths if path >= min_prefix] for paths in folders.values()
    )
    return {path for paths in candidates if len(paths) > 1 for path in paths}
