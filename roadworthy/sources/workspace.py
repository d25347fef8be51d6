"""Job folders, staged commits and file utilities on storage shared by all executors."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_READY_SUFFIX = "ready"

# Matches the path prefix of a staged version awaiting promotion. The two groups together form its destination path.
STAGED_PATH_PATTERN = rf"(?s)\A((?:.*/)?)_staged/([^/]*)-{_READY_SUFFIX}(?![^/])"


def get_workspace_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise LookupError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_workspace()


def resolve_job_folder(spark: SparkSession, folder: str | None, job_name: str) -> str:
    """Return ``folder`` if given, otherwise a new unique path in the workspace."""
    return (
        str(folder).rstrip("/")
        if folder
        else f"{get_workspace_dir(spark)}/{job_name}-{uuid4().hex}"
    )


def checkpoint_to_workspace(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the workspace so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    workspace_dir = get_workspace_dir(df.sparkSession)
    if workspace_dir not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(workspace_dir)
    return df.checkpoint()


def next_run_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the next path for the output ``name`` in a job folder: ``<name>/run=1``, then ``run=2`` and so on."""
    run_numbers = [
        int(path.rpartition("=")[2])
        for path in find_paths(spark, f"{folder}/{name}", "run=[0-9]*")
    ]
    return f"{folder}/{name}/run={max(run_numbers, default=0) + 1}"


def write_run_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as a new run of the Parquet table ``name``, keeping earlier runs, and read it back."""
    path = next_run_path(df.sparkSession, folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(glob_escaped(path))


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as a Parquet table, replacing any existing one, and read it back."""
    with replacing(df.sparkSession, location) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(glob_escaped(location))


def write_quarantine(df: DataFrame, folder: str) -> None:
    """Write rejected rows to a new run of the ``quarantine`` table for manual review."""
    df.write.parquet(next_run_path(df.sparkSession, folder, "quarantine"))


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern, or an empty list if the folder is missing."""
    path, file_system = _resolve_hadoop_path(spark, f"{glob_escaped(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def has_paths(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether any path under a folder matches a glob pattern, without fetching the matches from the JVM."""
    path, file_system = _resolve_hadoop_path(spark, f"{glob_escaped(folder)}/{pattern}")
    return bool(file_system.globStatus(path))


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces ``location`` only after the write succeeds.

    The previous version moves to the sibling ``_replaced`` folder, and failed writes remain in ``_staged``. Nothing is
    deleted; cleanup is left to the storage retention policy.
    """
    parent, _, name = location.rpartition("/")
    recover_pending_commits(spark, parent, glob_escaped(name))
    staging_path = _build_sibling_path(location, "_staged", uuid4().hex)
    yield staging_path
    _commit_staged(spark, staging_path, location)


@contextmanager
def replacing_partitions(
    spark: SparkSession, table: str, depth: int = 1
) -> Iterator[str]:
    """Like ``replacing``, but overwrite only the partitions written, nested ``depth`` partition columns deep."""
    staging_path = _build_sibling_path(table, "_staged", uuid4().hex)
    yield staging_path
    make_folder(spark, table)
    for partition_path in find_paths(spark, staging_path, "/".join(["*=*"] * depth)):
        _commit_staged(
            spark,
            partition_path,
            "/".join([table, *partition_path.split("/")[-depth:]]),
        )


def resolve_current_path(spark: SparkSession, location: str) -> str:
    """Return the path to read for a location, falling back to the staged version if it is missing mid-commit."""
    ready_path = _build_sibling_path(location, "_staged", _READY_SUFFIX)
    return (
        ready_path
        if not _exists(spark, location) and _exists(spark, ready_path)
        else location
    )


def list_staged_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the staged versions of entries that are missing from a folder because their commit is incomplete."""
    ready_paths = find_paths(spark, folder, f"_staged/*-{_READY_SUFFIX}")
    return [
        path
        for path in ready_paths
        if not _exists(spark, re.sub(STAGED_PATH_PATTERN, r"\1\2", path))
    ]


def recover_pending_commits(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> None:
    """Complete any commits in a folder that were interrupted after their data was fully written."""
    for ready_path in find_paths(spark, folder, f"_staged/{pattern}-{_READY_SUFFIX}"):
        _promote_staged(
            spark,
            f"{folder}/{ready_path.rpartition('/')[2].removesuffix(f'-{_READY_SUFFIX}')}",
        )


def move_to_backup(spark: SparkSession, location: str) -> None:
    """Move any existing file or folder at the location to the sibling ``_replaced`` folder."""
    if _exists(spark, location):
        _move(spark, location, _build_sibling_path(location, "_replaced", uuid4().hex))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in the workspace and delete it recursively on exit."""
    location = qualify_path(spark, resolve_job_folder(spark, None, "scratch"))
    make_folder(spark, location)
    try:
        yield location
    finally:
        path, file_system = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    path, file_system = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record completion."""
    path, file_system = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a text file written by ``write_text_file``."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as file scans report it."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _commit_staged(spark: SparkSession, staging_path: str, location: str) -> None:
    """Commit staged output. When overwriting, mark it ready first so an interruption at any step is recoverable."""
    ready_path = _build_sibling_path(location, "_staged", _READY_SUFFIX)
    if _exists(spark, ready_path):
        _promote_staged(spark, location)
    if _exists(spark, location):
        _move(spark, staging_path, ready_path)
        _promote_staged(spark, location)
    else:
        _move(spark, staging_path, location)


def _promote_staged(spark: SparkSession, location: str) -> None:
    move_to_backup(spark, location)
    _move(spark, _build_sibling_path(location, "_staged", _READY_SUFFIX), location)


def _build_sibling_path(location: str, sibling_folder: str, suffix: str) -> str:
    parent, _, name = location.rpartition("/")
    return f"{parent}/{sibling_folder}/{name}-{suffix}"


def _exists(spark: SparkSession, location: str) -> bool:
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _move(spark: SparkSession, source: str, destination: str) -> None:
    (src_path, file_system), (dst_path, _) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    if not (
        file_system.mkdirs(dst_path.getParent())
        and file_system.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {destination}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``Path`` and its ``FileSystem``, which PySpark exposes only through the JVM gateway."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


@cache
def _get_local_workspace() -> str:
    return tempfile.mkdtemp(prefix="roadworthy-")
