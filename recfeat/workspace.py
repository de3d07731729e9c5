"""Helpers for cluster resources shared between jobs: scratch storage and task slots."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from recfeat.settings import HASH_JOIN_BYTES

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
# By default, Spark does not create file splits smaller than this.
SMALLEST_SPLIT_BYTES = 4 << 20
TASKS_PER_SLOT = 4
# Upstream shuffle files are not needed once a table is written, so delete them without waiting for garbage collection.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class _SettingOverrideState:
    """State for threads sharing a session conf: ``lock`` guards changes, and ``users`` reference-counts overrides."""

    def __init__(self) -> None:
        self.lock = threading.Lock()
        self.users: Counter[tuple[SparkSession, str]] = Counter()

    def __reduce__(self) -> tuple:
        # The library is pickled by value for the executors, and neither locks nor sessions can be pickled.
        return type(self), ()


_override_state = _SettingOverrideState()
_scratch_folders: list[str] = []


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root, which is accessible to all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="recfeat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage, namespaced by Spark application id."""
    folder = f"{get_shared_root(spark)}/recfeat-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    _scratch_folders.append(folder)
    return folder


def remove_scratch_folders(spark: SparkSession) -> None:
    """Delete all folders this process allocated with ``new_scratch_folder``. Call only once nothing reads them."""
    while _scratch_folders:
        _remove_scratch_folder(spark, _scratch_folders[-1])


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker, oldest first."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    commits = sorted(
        (marker.getModificationTime(), marker.getPath().getParent().getName())
        for marker in markers
    )
    return [name for _, name in commits]


def require_non_overlapping_paths(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete ``source`` before it is read."""
    resolved = [_resolve_hadoop_path(spark, location) for location in (source, output)]
    source_uri, output_uri = (
        f"{file_system.makeQualified(path).toString()}/"
        for file_system, path in resolved
    )
    if source_uri.startswith(output_uri):
        raise ValueError(f"writing {output} would replace the input {source}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    with default_settings(rows.sparkSession, RELEASE_SHUFFLES):
        # A query plan captures this setting when it is created, so force a new plan.
        return rows.select("*").checkpoint()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which allows pruning and gives Spark accurate size statistics."""
    return _store(rows, new_scratch_folder(rows.sparkSession, name))


class Scratch:
    """Context manager for a job's intermediate tables in shared storage. The tables are deleted on exit.

    The job's result must therefore not depend on them: ``materialize`` it inside the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` as an intermediate table that survives executor loss."""
        folder = new_scratch_folder(self.spark, name)
        table = _store(rows, folder)
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete intermediate tables early. They must not be read afterwards."""
        for table in tables:
            _remove_scratch_folder(self.spark, self._folders.pop(table))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots or shuffle partitions, whichever is larger."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int | None = None
) -> list:
    """Run the steps in a thread pool so that their Spark jobs share the cluster, and return their results.

    All steps finish before any exception is re-raised; if several fail, the first in argument order is raised.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the ``settings`` that are not already set on the session.

    Overrides are reference-counted across threads, so each stays in effect until the last block using it exits.
    """
    with _override_state.lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        overrides = [
            (spark, key)
            for key in settings
            if key in unset_keys or (spark, key) in _override_state.users
        ]
        _override_state.users.update(overrides)
    try:
        yield
    finally:
        with _override_state.lock:
            _override_state.users.subtract(overrides)
            for _, key in overrides:
                if not _override_state.users[spark, key]:
                    del _override_state.users[spark, key]
                    spark.conf.unset(key)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_in_bytes(rows) <= threshold


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether a shuffle partition of ``rows`` fits in memory for a hash join, assuming unique join keys."""
    spark = rows.sparkSession
    return _estimate_size_in_bytes(rows) <= HASH_JOIN_BYTES.of(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all task slots. Call before expensive per-row work."""
    slots = get_task_slots(scan.sparkSession)
    return (
        scan.repartition(slots)
        if _estimate_size_in_bytes(scan) < slots * SMALLEST_SPLIT_BYTES
        else scan
    )


def numbered_groups(
    rows: DataFrame, group_col: str, num_groups: int | None = None, *keys: str
) -> GroupedData:
    """Group by the integer ``group_col`` and any extra ``keys``, assigning group numbers to partitions round-robin.

    For compute-heavy groups: hash partitioning would cause collisions, and AQE would coalesce small partitions.
    If given, ``num_groups`` (the number of distinct ``group_col`` values) caps the partition count.
    """
    return _repartition_by_group_number(rows, group_col, num_groups).groupBy(
        "_task", group_col, *keys
    )


def checkpoint_groups(
    rows: DataFrame, group_col: str, num_groups: int | None = None
) -> GroupedData:
    """Like ``numbered_groups``, but shuffle, sort and checkpoint the groups once for reuse across passes."""
    spark = rows.sparkSession
    get_shared_root(spark)
    with default_settings(spark, RELEASE_SHUFFLES), _override_state.lock:
        original_aqe = spark.conf.get(ADAPTIVE_SETTING)
        # Checkpointing an adaptive plan loses its output partitioning and ordering.
        spark.conf.set(ADAPTIVE_SETTING, "false")
        try:
            sorted_df = _repartition_by_group_number(
                rows, group_col, num_groups
            ).sortWithinPartitions("_task", group_col)
            sorted_df._jdf.queryExecution().executedPlan()
        finally:
            spark.conf.set(ADAPTIVE_SETTING, original_aqe)
    return sorted_df.checkpoint().groupBy("_task", group_col)


def _repartition_by_group_number(
    rows: DataFrame, group_col: str, num_groups: int | None
) -> DataFrame:
    max_tasks = max(
        get_shuffle_parallelism(rows.sparkSession),
        TASKS_PER_SLOT * get_task_slots(rows.sparkSession),
    )
    num_tasks = min(num_groups or max_tasks, max_tasks)
    return rows.withColumn(
        "_task", F.pmod(group_col, F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "_task")


def _store(rows: DataFrame, folder: str) -> DataFrame:
    with default_settings(rows.sparkSession, RELEASE_SHUFFLES):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    _scratch_folders.remove(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
