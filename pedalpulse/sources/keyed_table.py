"""Upserts into plain Parquet.

Parquet files are immutable, and rewriting a large table for every small batch is too slow. The
table is therefore merge-on-read: each merge writes only its own rows to a new folder, and reads
keep the latest row per key. The folders are compacted periodically.

    merges-000001-000016/   the first sixteen merges, compacted
    merges-000017-000017/   the next merge
      _raw/deferred=true/   its rows that are not yet deduplicated by key, if any
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalpulse.operators.aggregates import get_latest_per_key
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.session import fallback_settings
from pedalpulse.sources.quarantine import CONCURRENT_WRITER_SETTINGS
from pedalpulse.storage import Location, ManagedFolder

_FOLDER_NAME_PATTERN = re.compile(r"merges-(\d+)-(\d+)")
_LAYOUT = "keyed_table"
_RAW, _DEFERRED = "_raw", "deferred"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

Reducer = Callable[[DataFrame], DataFrame]
"""A function that reduces a DataFrame to one row per key."""


class _WriteRange(NamedTuple):
    """The inclusive range of write sequence numbers that a folder covers."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"merges-{self.first:06}-{self.last:06}"


def _list_write_ranges(root: Location) -> list[_WriteRange]:
    matches = map(_FOLDER_NAME_PATTERN.fullmatch, root.names())
    return [_WriteRange(int(match[1]), int(match[2])) for match in matches if match]


def _list_active_ranges(root: Location) -> list[_WriteRange]:
    """Return the committed write ranges that have not been superseded, oldest first."""
    active: list[_WriteRange] = []
    for span in sorted(
        _list_write_ranges(root), key=lambda span: span.last, reverse=True
    ):
        is_superseded = active and span.last >= active[0].first
        if not is_superseded and root.child(f"{span.folder}/_SUCCESS").exists():
            active.insert(0, span)
    return active


class KeyedTable:
    """A Parquet table that keeps, for each key, the row with the highest ``version`` columns.

    Conflicts are resolved by version, so merges are idempotent and independent of order and
    batching. A folder becomes visible only once Spark writes its ``_SUCCESS`` marker, so an
    interrupted write leaves a valid table. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str],
        max_folders: int = 16,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self.keys = keys
        self._version = version
        self._max_folders = max_folders
        self._written: dict[_WriteRange, ManagedFolder] = {}
        for name in self._root.names():
            if not _FOLDER_NAME_PATTERN.fullmatch(name) and not name.startswith(
                (".", "_")
            ):
                raise FileExistsError(
                    f"{path} is another kind of table: it holds {name}"
                )

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the existing keyed table at ``path``, or return ``None`` if there is none."""
        root = Location(spark, path)
        active = _list_active_ranges(root)
        if not active:
            return None
        schema = spark.read.parquet(root.child(active[0].folder).path).schema
        return cls(spark, path, schema, **schema[0].metadata[_LAYOUT])

    def read(self, **key_filters: object) -> DataFrame:
        """Return the latest row per key, optionally filtered by equality on key columns."""
        return self._read(_list_active_ranges(self._root), **key_filters)

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, keeping the latest version as a merge would."""
        return get_latest_per_key(df, self.keys, self._version)

    def merge(
        self,
        df: DataFrame,
        *,
        one_per_key: bool = False,
        defer: Column | None = None,
        reduce: Reducer | None = None,
    ) -> DataFrame:
        """Upsert ``df``. Set ``one_per_key`` to skip a shuffle if its keys are already unique.

        Rows that match ``defer`` are written without a shuffle, since reads and compaction
        deduplicate them anyway. The rest are deduplicated now, by ``reduce`` or :meth:`newest`.

        Returns this merge's rows, one per key. The result is readable until the next merge.
        """
        reducer = None if one_per_key else reduce or self.newest
        written_range = self._write(df, defer=defer, reduce=reducer)
        active = _list_active_ranges(self._root)
        if len(active) > self._max_folders:
            # The oldest folder is by far the largest. Rewriting it only once the others total half
            # its size keeps the cost of compaction proportional to the rows merged.
            base_size, *delta_sizes = (
                self._root.child(span.folder).size() for span in active
            )
            self._fold(active if 2 * sum(delta_sizes) >= base_size else active[1:])
        return self._read([written_range])

    def compact(self) -> None:
        """Compact the table into one folder, readable without a shuffle and by any Parquet tool."""
        self._fold(_list_active_ranges(self._root))

    def superseded(self) -> list[str]:
        """Return superseded or uncommitted folders, which may be deleted while no job is writing.

        A running job cleans up its own folders; these are left over from earlier runs.
        """
        inactive = set(_list_write_ranges(self._root)) - set(
            _list_active_ranges(self._root)
        )
        return [self._root.child(span.folder).path for span in sorted(inactive)]

    def _paths(self, spans: Sequence[_WriteRange]) -> list[str]:
        folders = [self._root.child(span.folder) for span in spans]
        deferred_folders = [
            folder.child(f"{_RAW}/{_DEFERRED}=true") for folder in folders
        ]
        return [
            folder.path
            for folder in [*folders, *filter(Location.exists, deferred_folders)]
        ]

    def _read(
        self, spans: Sequence[_WriteRange], /, **key_filters: object
    ) -> DataFrame:
        if not spans:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = self._paths(spans)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        for name, value in key_filters.items():
            # Replacing the column with a literal keeps it out of the sort and the shuffle.
            literal = F.lit(value).cast(self._schema[name].dataType)
            df = df.where(df[name].eqNullSafe(literal)).withColumn(name, literal)
        return df if len(paths) == 1 else self.newest(df)

    def _write(
        self,
        df: DataFrame,
        range_start: int | None = None,
        defer: Column | None = None,
        reduce: Reducer | None = None,
    ) -> _WriteRange:
        sequence_number = (
            max((span.last for span in _list_write_ranges(self._root)), default=0) + 1
        )
        span = _WriteRange(range_start or sequence_number, sequence_number)
        folder = ManagedFolder(self._spark, self._root.child(span.folder).path)
        if defer is not None:
            df = self._defer(df, defer, folder.child(_RAW).path)
        if reduce:
            df = reduce(df)
        # Store the layout in the first column's metadata so that the files are self-describing.
        layout = {_LAYOUT: {"keys": list(self.keys), "version": list(self._version)}}
        output_df = df.select(*self._schema.names).withMetadata(
            self._schema[0].name, layout
        )
        output_df.write.mode("append").options(**_SUCCESS_MARKER_OPTIONS).parquet(
            folder.path
        )
        self._written[span] = folder
        return span

    def _defer(self, df: DataFrame, condition: Column, path: str) -> DataFrame:
        """Write ``df`` in one pass, partitioned by ``condition``, and return non-matching rows."""
        flagged_df = df.select(
            *self._schema.names, condition.eqNullSafe(True).alias(_DEFERRED)
        )
        with fallback_settings(self._spark, CONCURRENT_WRITER_SETTINGS):
            flagged_df.write.partitionBy(_DEFERRED).parquet(path)
        stored_df = self._spark.read.schema(flagged_df.schema).parquet(path)
        return stored_df.where(~stored_df[_DEFERRED]).drop(_DEFERRED)

    def _fold(self, spans: Sequence[_WriteRange]) -> None:
        if len(self._paths(spans)) < 2:
            return
        # Delete superseded folders one compaction later, so that in-flight reads can finish.
        for span in set(self._written) - set(_list_active_ranges(self._root)):
            self._written.pop(span).remove()
        self._write(self._read(spans), spans[0].first)
