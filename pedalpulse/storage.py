"""Paths on any Hadoop file system, and scratch space shared by all executors."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from pedalpulse.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

_log = logging.getLogger(__name__)


class Location:
    """A file or folder on local disk, HDFS or an object store, resolved like any Spark path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def child(self, name: str) -> "Location":
        """Return the child location ``name``, whether or not it exists."""
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def require_new(self) -> None:
        """Raise ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether this is an existing file, as opposed to a folder or a glob pattern."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._files.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file unless the path already exists."""
        self._files.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist. Atomic on HDFS and on local disk."""
        target.require_new()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A folder owned by this run, which must not exist yet. Only such folders are ever deleted.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.require_new()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new Parquet table in this folder and read it back.

        This truncates the lineage in a way that survives executor loss, and gives Spark accurate
        size statistics for choosing a join strategy.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@contextmanager
def draft_of(spark: SparkSession, path: str, *, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``path`` if the block succeeds.

    Readers never see partial output, and a failed job can simply be rerun. If ``path`` exists,
    ``FileExistsError`` is raised before anything is written, unless ``replace`` is set. In that
    case the existing folder stays until the write completes and is then moved into the hidden
    sibling folder ``_replaced``. This backup is not deleted automatically.
    """
    target = Location(spark, path)
    if not replace:
        target.require_new()
    with ManagedFolder(
        spark, f"{target.parent.path}/_draft-{uuid.uuid4().hex}"
    ) as staging_root:
        # A glob such as ``*`` matches hidden folders too, but a nested hidden folder is skipped.
        staging_dir = staging_root.child("_unfinished")
        yield staging_dir.path
        if replace and target.exists():
            _replace_folder(staging_dir, target)
        else:
            staging_dir.move_to(target)


def _replace_folder(staging_dir: Location, target: Location) -> None:
    backup_root = target.parent.child("_replaced")
    backup_root.make_folder()
    backup = backup_root.child(f"_{target.name}-{uuid.uuid4().hex}")
    target.move_to(backup)
    try:
        staging_dir.move_to(target)
    except BaseException:
        backup.move_to(target)
        raise
    _log.warning(
        "the earlier %s is now %s and may be deleted", target.path, backup.path
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster must name one, because its
    executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="pedalpulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a uniquely named scratch folder under the shared folder.

    Use it in a ``with`` block unless a lazy result reads from it. Otherwise it is kept until the
    program exits, and is then deleted if checkpoint cleanup is enabled for the session.
    """
    folder = ManagedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    if spark.conf.get(CLEANUP_SETTING, "false").lower() == "true":
        atexit.register(_remove_if_reachable, folder)
    return folder


def _remove_if_reachable(folder: ManagedFolder) -> None:
    # The JVM may have shut down by the time the interpreter exits.
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path from :func:`create_scratch_folder`. The path does not exist yet."""
    return create_scratch_folder(spark, prefix).path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new folder from :func:`create_scratch_folder` and read it back."""
    return create_scratch_folder(df.sparkSession, prefix).store(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
