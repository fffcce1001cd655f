"""File listing and small-file I/O through the Hadoop FileSystem API, for any configured storage backend."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\{}\[\]*?]")


@dataclass(frozen=True)
class Entry:
    """A file or directory returned by a listing."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry as metadata."""
        return (
            self.name.startswith(".")
            or self.name.startswith("_")
            and "=" not in self.name
        )


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters, because Spark's readers treat every path as a glob pattern."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in listings."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[Entry]:
    """Return a directory's children sorted by name, a file's own entry, or an empty list for a missing path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        _statuses_to_entries(fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_entries(spark: SparkSession, base_dir: str, pattern: str) -> list[Entry]:
    """Return the entries under ``base_dir`` that match a glob pattern, sorted by path."""
    fs, hadoop_path = get_filesystem_and_path(
        spark, f"{literal_path(base_dir)}/{pattern}"
    )
    return _statuses_to_entries(fs.globStatus(hadoop_path) or [])


def walk(spark: SparkSession, path: str) -> list[Entry]:
    """List files recursively. Hidden directories are returned as entries but not traversed."""
    return [
        descendant
        for entry in list_entries(spark, path)
        for descendant in (
            walk(spark, entry.path)
            if entry.is_folder and not entry.is_hidden
            else [entry]
        )
    ]


def list_data_files(spark: SparkSession, path: str) -> list[Entry]:
    """List the data files of a table stored as a single file or a directory tree of part files."""
    return [entry for entry in walk(spark, path) if not entry.is_hidden]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Find any non-empty data file, at any partition depth, without listing the whole table."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        [entry] = _statuses_to_entries([children.next()])
        if not entry.is_hidden:
            if file_path := (
                find_first_data_file(spark, entry.path)
                if entry.is_folder
                else entry.size and entry.path
            ):
                return file_path
    return None


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names directly from a Parquet footer, to avoid launching a Spark job."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        file
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
    finally:
        reader.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(max_bytes)
        )
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. Fails if the file exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _statuses_to_entries(statuses) -> list[Entry]:
    entries = [
        Entry(
            s.getPath().toString(), s.isDirectory(), s.getLen(), s.getModificationTime()
        )
        for s in statuses
    ]
    return sorted(entries, key=lambda entry: entry.path)
