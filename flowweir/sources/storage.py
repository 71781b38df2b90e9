"""Shared storage utilities: file system access, temporary paths, checkpointing and caching.

Paths are resolved through the Hadoop FileSystem API, so any URI that the cluster can read is supported.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from flowweir.errors import InputRefused, MissingInputError
from flowweir.sources.tables import TABLES

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Glob matching the entries left by a completed or interrupted write of a Parquet dataset or MLlib model.
EARLIER_OUTPUT = "{_SUCCESS,_temporary,part-*.parquet,*=*,metadata}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} is missing: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def require_safe_to_overwrite(
    spark: SparkSession, path: str, *inputs: DataFrame
) -> None:
    """Raise ``InputRefused`` unless the path is missing, empty or contains previous job output.

    Spark's overwrite mode deletes everything at the target path, so this guards against mistyped arguments. It
    rejects paths that contain files read by ``inputs``, belong to an input table or have unrecognised contents.
    """
    file_system, hadoop_path = _locate(spark, path)
    target_uri = _normalize_uri(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )
    if any(f"/{name}.parquet/" in target_uri for name in TABLES):
        raise InputRefused(
            f"{path} overlaps the input tables, so it is not overwritten"
        )
    if not file_system.exists(hadoop_path):
        return
    if any(
        _normalize_uri(file).startswith(target_uri)
        for df in inputs
        for file in df.inputFiles()
    ):
        raise InputRefused(f"{path} overlaps the input, so it is not overwritten")
    if not glob_paths(spark, f"{path}/{EARLIER_OUTPUT}") and file_system.listStatus(
        hadoop_path
    ):
        raise InputRefused(
            f"{path} holds something other than earlier output, so it is not overwritten"
        )


def _normalize_uri(uri: str) -> str:
    """Return the canonical form of a URI, with a trailing slash."""
    parts = urlsplit(uri)
    return posixpath.join(f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}", "")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, True).close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flowweir-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, so downstream plans get accurate size estimates and column pruning."""
    return _write_and_read_back(rows, new_temp_path(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``checkpoint_table`` whose tables are deleted when the context exits."""
    scratch_dir = new_temp_path(spark, "scratch")
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, hadoop_path = _locate(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    # By default, small shuffle partitions are not coalesced in a cached plan, which slows every later pass.
    with _with_default_conf(rows.sparkSession, COALESCE_CACHE_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _with_default_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
