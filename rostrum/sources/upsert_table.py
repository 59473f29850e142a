"""A keyed Parquet table that supports numbered batches of upserts and deletes.

Rows are bucketed by key hash. Each batch writes only its changed rows to a new folder, followed
by a manifest of the folders in each bucket. The batch is committed once the manifest is marked
complete, so an interrupted write leaves the previous version readable. Key lookups scan only the
matching buckets, and each bucket is compacted into a snapshot only after enough changes to it.
"""

import re
from collections import deque
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.dedupe import keep_last_n
from rostrum.operators.joins import lookup_join
from rostrum.session import get_shuffle_partitions
from rostrum.sources import files

BATCH_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"
BUCKET_COLUMN = "key_bucket"
CHANGES = "changes"
SNAPSHOT = "snapshot"
VERSION = "_version"
FOLDER_NAME_PATTERN = re.compile(rf"(?P<batch>\d+)-\d+-({CHANGES}|{SNAPSHOT})")
# In-progress reads stay valid until the writer is this many versions ahead.
RETAINED_VERSIONS = 8


class _Version(NamedTuple):
    """Table manifest as of a batch: the stored schema and each bucket's folders, oldest first."""

    batch: int
    schema: str
    buckets: list[list[str]]


class UpsertTable:
    """A single-writer table stored in ``folder``, with one row per non-null ``key``.

    A new or replaced table gets ``n_buckets`` buckets, by default one per shuffle partition. A
    writer deletes only the files it wrote, once no retained version references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = 16,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.n_buckets = n_buckets or get_shuffle_partitions(spark)
        self._written: set[str] = set()
        self._needed: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the id of the latest committed batch, or ``None`` if there is none."""
        version = self._version(before)
        return version.batch if version else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version of the table, or the last version before the given batch."""
        version = self._existing_version(before)
        return self._merged(version, range(len(version.buckets)))

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for the keys in ``keys_df``, which is evaluated twice.

        The scan is pruned to the matching buckets and the min/max range of the first key column.
        """
        version = self._existing_version(before)
        buckets, min_key, max_key = keys_df.agg(
            F.collect_set(self._bucket(version)), F.min(self.key[0]), F.max(self.key[0])
        ).first()
        pruned_df = self._scan(version, buckets).filter(
            F.col(self.key[0]).between(min_key, max_key)
        )
        matched_df = lookup_join(
            pruned_df, keys_df.select(*self.key), self.key, "left_semi"
        )
        return _drop_tombstones(keep_last_n(matched_df, self.key, [BATCH_COLUMN]))

    def commit(
        self,
        changes_df: DataFrame,
        batch_id: int | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the keys where ``deleted`` is true.

        ``batch_id`` defaults to the next id. Committing the latest id again replaces that batch,
        which happens when a restarted stream replays it.
        """
        batch_id = self._number(batch_id)
        base = self._version(before=batch_id) or self._empty_version()
        version = self._write(
            CHANGES, changes_df, base._replace(batch=batch_id), deleted
        )
        to_compact = {
            n
            for n, folders in enumerate(version.buckets)
            if len(folders) >= self.snapshot_every
        }
        if to_compact:
            retained = [
                [] if n in to_compact else folders
                for n, folders in enumerate(version.buckets)
            ]
            self._write(
                SNAPSHOT,
                self._merged(version, to_compact),
                version._replace(buckets=retained),
            )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically overwrite the table with ``df``."""
        self._write(
            SNAPSHOT, df, self._empty_version()._replace(batch=self._number(batch_id))
        )

    def _number(self, batch_id: int | None) -> int:
        last_batch_id = self.last_batch()
        if batch_id is None:
            return 0 if last_batch_id is None else last_batch_id + 1
        if batch_id < (last_batch_id or 0):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {last_batch_id} of {self.folder}"
            )
        return batch_id

    def _write(
        self, kind: str, df: DataFrame, base: _Version, deleted: Column | None = None
    ) -> _Version:
        """Write ``df`` as a new layer on top of ``base`` and commit the resulting version."""
        prefix = f"{base.batch:012d}-"
        attempt = sum(
            name.startswith(prefix)
            for name in files.list_names(self.spark, self.folder)
        )
        name = f"{prefix}{attempt:04d}-{kind}"
        path = f"{self.folder}/{name}"
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        tagged_df = df.withColumns(
            {BATCH_COLUMN: F.lit(base.batch).cast("bigint"), DELETED_COLUMN: is_deleted}
        )
        bucketed_df = tagged_df.withColumn(BUCKET_COLUMN, self._bucket(base))
        bucketed_df = bucketed_df.repartitionById(len(base.buckets), BUCKET_COLUMN)
        bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *self.key).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(path)

        output_names = set(files.list_names(self.spark, path))
        buckets = [
            [*folders, name] if f"{BUCKET_COLUMN}={n}" in output_names else folders
            for n, folders in enumerate(base.buckets)
        ]
        version = _Version(base.batch, base.schema or tagged_df.schema.toDDL(), buckets)
        files.write_json(
            self.spark, f"{path}/{VERSION}/folders.json", version._asdict()
        )
        files.mark_complete(self.spark, f"{path}/{VERSION}")
        self._written |= {
            path,
            *(
                f"{path}/{child}"
                for child in output_names
                if child.startswith(BUCKET_COLUMN)
            ),
        }
        self._retire(path, version)
        return version

    def _retire(self, path: str, version: _Version) -> None:
        bucket_paths = self._paths(version, range(len(version.buckets)))
        self._needed.append(
            {path, *bucket_paths, *(p.rpartition("/")[0] for p in bucket_paths)}
        )
        for expired_path in self._written.difference(*self._needed):
            files.remove(self.spark, expired_path)
            self._written.remove(expired_path)

    def _bucket(self, version: _Version) -> Column:
        """Return the bucket id. Keys are hashed as strings so equal values match across types."""
        key_hash = F.xxhash64(*(F.col(name).cast("string") for name in self.key))
        return F.pmod(key_hash, len(version.buckets)).cast("int")

    def _merged(self, version: _Version, buckets: Collection[int]) -> DataFrame:
        df = self._scan(version, buckets, slice(1))
        if any(version.buckets[n][1:] for n in buckets):
            changes_df = self._scan(version, buckets, slice(1, None))
            unchanged_df = lookup_join(
                df, changes_df.select(*self.key), self.key, "left_anti"
            )
            df = unchanged_df.unionByName(
                keep_last_n(changes_df, self.key, [BATCH_COLUMN])
            )
        return _drop_tombstones(df)

    def _scan(
        self, version: _Version, buckets: Collection[int], layers=slice(None)
    ) -> DataFrame:
        paths = self._paths(version, buckets, layers)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _paths(
        self, version: _Version, buckets: Collection[int], layers=slice(None)
    ) -> list[str]:
        return [
            f"{self.folder}/{name}/{BUCKET_COLUMN}={n}"
            for n in buckets
            for name in version.buckets[n][layers]
        ]

    def _empty_version(self) -> _Version:
        return _Version(0, "", [[]] * self.n_buckets)

    def _existing_version(self, before: int | None) -> _Version:
        if version := self._version(before):
            return version
        raise FileNotFoundError(f"No batch has been committed to {self.folder}")

    def _version(self, before: int | None = None) -> _Version | None:
        for name in reversed(files.list_names(self.spark, self.folder)):
            name_match = FOLDER_NAME_PATTERN.fullmatch(name)
            manifest_dir = f"{self.folder}/{name}/{VERSION}"
            if name_match and (before is None or int(name_match["batch"]) < before):
                if files.is_complete(self.spark, manifest_dir):
                    return _Version(
                        **files.read_json(self.spark, f"{manifest_dir}/folders.json")
                    )
        return None


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED_COLUMN)).drop(BATCH_COLUMN, DELETED_COLUMN)
