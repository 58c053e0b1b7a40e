"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
from contextlib import closing
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or a URI such as ``hdfs://`` or ``abfss://``."""

    def __init__(self, spark: SparkSession, uri: str | PathLike):
        self._spark = spark
        self._uri = str(uri)

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        child = Location(self._spark, posixpath.join(self._uri, name))
        child._settings, child._system = self._settings, self._system
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if _is_visible(name))

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes) -> bool:
        """Atomically create the file with ``content``. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        self._system.delete(temp_path, False)
        return False

    def rename_to(self, target: "Location") -> bool:
        """Atomically rename this path to ``target``. Return False if the target already exists."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        folder = OwnFolder(
            self._spark, posixpath.join(self._uri, f"{prefix}-{uuid4().hex}")
        )
        self._system.mkdirs(folder._path)
        return folder

    def parquet_columns(self) -> list[str] | None:
        """Return column names from one Parquet file's footer and partition path, or None if there are no files."""
        file_status = self._first_file(self._system.getFileStatus(self._path))
        if file_status is None:
            return None
        input_file = self._java(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus(file_status, self._settings)
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(self._settings, file_status.getPath())
            .build()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file, options
            )
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            data_columns = [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        path_segments = file_status.getPath().getParent().toString().split("/")
        return data_columns + [
            segment.partition("=")[0] for segment in path_segments if "=" in segment
        ]

    def _first_file(self, status):
        if status.isFile():
            return status
        for child in self._system.listStatus(status.getPath()):
            if (
                _is_visible(child.getPath().getName())
                and (file_status := self._first_file(child)) is not None
            ):
                return file_status
        return None

    @cached_property
    def _settings(self):
        return self._spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._settings)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class OwnFolder(Location):
    """A directory created by this run with ``Location.new_folder``. A run may delete only these directories."""

    @property
    def name(self) -> str:
        return posixpath.basename(self._uri)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
