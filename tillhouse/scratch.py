"""Scratch directories on the cluster's shared storage.

Intermediate results that are read more than once are materialized there as Parquet. This protects them from
executor loss, truncates their lineage, and gives Spark accurate size statistics for broadcast decisions.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Local mode writes few staging files, so small row groups are needed to parallelize reads across all cores.
LOCAL_PARQUET_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

# Predicate pushdown skips Parquet pages with no matches. These pages hold a tenth of the default row count.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def write_staging_files(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write ``rows`` as Parquet to a new directory. The row group size is overridden only in local mode."""
    options |= LOCAL_PARQUET_OPTIONS if _is_local_mode(rows.sparkSession) else {}
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)


class ScratchDir:
    """A uniquely named temporary directory under the shared directory.

    As a context manager, it is removed when the block ends. Otherwise it lasts until the process exits, so
    that lazily evaluated DataFrames can keep reading from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        shared_dir = get_shared_dir(spark)
        self._files = FileSystem(spark, shared_dir)
        self._root = self._files.qualified(f"{shared_dir}/tillhouse-{uuid.uuid4().hex}")
        self._published: dict[str, str] = {}
        atexit.register(self._remove_at_exit)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info) -> None:
        atexit.unregister(self._remove_at_exit)
        self._remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique, unused path under this directory."""
        return f"{self._root}/{prefix}-{uuid.uuid4().hex[:12]}"

    def new_folder(self, prefix: str) -> str:
        """Create an empty subdirectory and return its path."""
        path = self.new_path(prefix)
        self._files.make_folder(path)
        return path

    def publish(self, source_dir: str, target_dir: str) -> None:
        """Atomically move a completed ``source_dir`` into ``target_dir``. Both must be under this scratch directory."""
        if not (
            source_dir.startswith(self._root) and target_dir.startswith(self._root)
        ):
            raise ValueError(
                f"{source_dir} and {target_dir} must both lie in {self._root}."
            )
        self._published[source_dir] = f"{target_dir}/{uuid.uuid4().hex}"
        self._files.move(source_dir, self._published[source_dir])

    def withdraw(self, source_dir: str) -> None:
        """Delete the directory that ``publish`` moved from ``source_dir``."""
        self._files.hadoop.delete(
            self._files.path(self._published.pop(source_dir)), True
        )

    def stage(self, rows: DataFrame, short_pages: bool = False) -> DataFrame:
        """Eagerly materialize ``rows`` and return a scan of the stored result.

        ``short_pages`` lets selective filters skip more data, at the cost of slightly larger files.
        """
        return self._stored(
            rows, self.new_path("stage"), **(SMALL_PAGE_OPTIONS if short_pages else {})
        )

    def stage_by(self, rows: DataFrame, partition_col: str) -> DataFrame:
        """Like ``stage``, but partition by ``partition_col`` to enable partition pruning."""
        return self._stored(rows, self.new_path("stage"), [partition_col])

    def stage_with_size(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``stage``, but also return the stored size in bytes."""
        path = self.new_path("stage")
        return self._stored(rows, path), self._files.size(path)

    def _stored(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        write_staging_files(rows, path, partition_by, **options)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _remove(self) -> None:
        self._files.hadoop.delete(self._files.path(self._root), True)

    def _remove_at_exit(self) -> None:
        with contextlib.suppress(Py4JError, ConnectionError):
            self._remove()


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` until the process exits, so that a lazily evaluated result can depend on them."""
    return ScratchDir(rows.sparkSession).stage(rows)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
