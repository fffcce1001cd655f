"""Parquet tables with exactly-once micro-batch writes.

Each batch writes to its own folder, which becomes visible once it is marked complete. Spark replays
interrupted batches; if the folder is already complete, the write is a no-op. Consecutive batches are
grouped into generations (``era-*`` folders), so that a batch never has to list the whole history.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.frames import fits_broadcast, create_local_df
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.filesystem import glob_entries, literal_path
from tallyhouse.sources.outputs import list_complete_folders, numbered_folder

_VERSION, _BUCKET = "_batch_id", "_bucket"
_N_BUCKETS = 4096
_APPENDS_PER_GENERATION = 64


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with idempotent batch writes."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        generation_dir = _generation_folder(
            self.path, batch_id // _APPENDS_PER_GENERATION
        )
        if batch_id not in list_complete_folders(self.spark, generation_dir, "batch"):
            with numbered_folder(
                self.spark, generation_dir, "batch", batch_id
            ) as folder:
                df.to(StructType.fromDDL(self.schema)).write.parquet(folder)

    def read(self) -> DataFrame:
        generation_dirs = [
            _generation_folder(self.path, n)
            for n in _list_generations(self.spark, self.path)
        ]
        folders = [
            folder
            for path in generation_dirs
            for folder in list_complete_folders(self.spark, path, "batch").values()
        ]
        return _read_folders(self.spark, folders, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same keys.

    A batch writes only its changes, and readers select each key's latest version. To bound read
    amplification, a new generation starts with a full snapshot every ``snapshot_every`` batches.
    Files are sorted by a hash bucket of the key, so reads for a few keys can skip most of the data.

    Set ``one_row_per_key`` only if keys are unique within every batch. A key then has at most one row per
    batch of the generation, so a window can find the latest version in a single scan without risk of skew.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 32
    one_row_per_key: bool = False

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        live_folders = self._live_folders(batch_id)
        generation = batch_id // self.snapshot_every
        if batch_id in live_folders:
            return
        metadata_columns = {_VERSION: lit(batch_id).cast("long"), _BUCKET: self._bucket}
        versions = df.to(StructType.fromDDL(self.schema)).withColumns(metadata_columns)
        if live_folders and max(live_folders) // self.snapshot_every < generation:
            versions = self._newest(
                self._versions(live_folders.values()).unionByName(versions)
            )
        with numbered_folder(
            self.spark, _generation_folder(self.path, generation), "batch", batch_id
        ) as folder:
            versions.hint("rebalance", _BUCKET).sortWithinPartitions(
                _BUCKET
            ).write.parquet(folder)

    def read(
        self, as_of_batch: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows, optionally as of a given batch or filtered to the keys in ``keys_of``."""
        live_folders = self._live_folders(as_of_batch)
        stored_df, keys = self._versions(live_folders.values()), None
        if live_folders and keys_of is not None:
            keys = keys_of.select(*self.key).distinct()
            buckets = ", ".join(
                str(bucket)
                for (bucket,) in keys.select(self._bucket).distinct().collect()
            )
            stored_df = stored_df.where(f"{_BUCKET} IN ({buckets or 'NULL'})")
        return self._newest(stored_df, keys).to(StructType.fromDDL(self.schema))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        versions = self._versions([self._live_folders(batch_id)[batch_id]])
        return versions.where(col(_VERSION) == batch_id).drop(_VERSION, _BUCKET)

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(_N_BUCKETS)).cast("int")

    def _live_folders(self, as_of_batch: int | None = None) -> dict[int, str]:
        """Return the complete folders of the latest non-empty generation up to ``as_of_batch``, by batch id."""
        if as_of_batch is None:
            as_of_batch = (
                max(_list_generations(self.spark, self.path), default=0) + 1
            ) * self.snapshot_every - 1
        for generation in range(as_of_batch // self.snapshot_every, -1, -1):
            folders = list_complete_folders(
                self.spark, _generation_folder(self.path, generation), "batch"
            )
            if live_folders := {
                n: folder for n, folder in folders.items() if n <= as_of_batch
            }:
                return live_folders
        return {}

    def _versions(self, folders: Iterable[str]) -> DataFrame:
        return _read_folders(
            self.spark, folders, f"{self.schema}, {_VERSION} BIGINT, {_BUCKET} INT"
        )

    def _newest(self, stored_df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows of each key's latest version, optionally only for ``keys``. Keys with nulls are dropped."""
        key_columns, versions = list(self.key), stored_df
        if keys is not None and (self.one_row_per_key or fits_broadcast(keys)):
            versions = stored_df.join(keys, key_columns, "left_semi")
            keys = None
        if self.one_row_per_key:
            for name in key_columns:
                versions = versions.where(col(name).isNotNull())
            windowed_df = versions.withColumn(
                "_newest", F.max(_VERSION).over(Window.partitionBy(*key_columns))
            )
            return windowed_df.where(col(_VERSION) == col("_newest")).drop("_newest")
        latest_versions = versions.groupBy(*key_columns).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        if keys is not None:
            # Too many keys to broadcast. After aggregation each key has one row, so the join needs no skew detection.
            latest_versions = latest_versions.join(keys, key_columns, "left_semi")
        return lookup(
            versions,
            latest_versions,
            [*key_columns, _VERSION],
            "left_semi",
            keys_like=stored_df,
        )


def _generation_folder(path: str, generation: int) -> str:
    return f"{path}/era-{generation:06d}"


def _list_generations(spark: SparkSession, path: str) -> list[int]:
    return [
        int(entry.name.removeprefix("era-"))
        for entry in glob_entries(spark, path, "era-[0-9]*")
    ]


def _read_folders(
    spark: SparkSession, folders: Iterable[str], schema: str
) -> DataFrame:
    paths = [literal_path(folder) for folder in folders]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )
