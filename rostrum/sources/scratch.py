"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rostrum.session import session_settings
from rostrum.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is valid until the application ends."""
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temporary_folder(
            spark, get_shared_folder(spark)
        )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder."""
    return out_dir or new_scratch_folder(spark, "output")


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives the planner accurate size statistics for choosing
    broadcast joins. The table is deleted when the enclosing ``scratch_scope`` exits or, outside
    a scope, when the application ends.
    """
    folder = new_scratch_folder(rows.sparkSession, "table")
    _register_cleanup(rows.sparkSession, folder)
    return _materialize_to_parquet(rows, folder, schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Write final results elsewhere."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_scope.reset, _cleanup_scope.set(cleanup_stack))
        yield


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    if cleanup_stack := _cleanup_scope.get():
        cleanup_stack.callback(files.remove, spark, folder)


def _materialize_to_parquet(
    rows: DataFrame, folder: str, schema: StructType | None = None
) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(folder)


class Workspace:
    """Context manager that tracks a multi-step job's scratch tables and deletes them on exit.

    Each step's shuffle files are deleted as soon as its table is written, so peak disk usage is
    that of the largest step rather than the sum of all steps. This relies on a session-wide
    setting, so jobs that run concurrently in one session must disable ``cleanup_shuffles``.
    """

    def __init__(self, cleanup_shuffles: bool = True):
        self._settings = {SHUFFLE_CLEANUP_SETTING: "true"} if cleanup_shuffles else {}
        self._tables: dict[int, tuple[DataFrame, str]] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a workspace table and return a DataFrame that reads from it."""
        folder = new_scratch_folder(rows.sparkSession, "step")
        with session_settings(rows.sparkSession, self._settings):
            stored_df = _materialize_to_parquet(rows, folder)
        self._tables[id(stored_df)] = stored_df, folder
        return stored_df

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store a result that outlives the workspace, with the lifetime of a materialized table."""
        stored_df, folder = self._tables.pop(id(self.store(rows)))
        _register_cleanup(rows.sparkSession, folder)
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete stored tables that later steps no longer need."""
        for table in tables:
            files.remove(table.sparkSession, self._tables.pop(id(table))[1])

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*(table for table, _ in self._tables.values()))
