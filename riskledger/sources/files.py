"""Small-file I/O and directory listing on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = spark._jvm.java
        self._hadoop = spark._jvm.org.apache.hadoop
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open an optionally compressed UTF-8 file and yield a lazy iterator over its lines."""
        fs, hadoop_path = self._locate(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        ).getCodec(hadoop_path)
        stream = (
            fs.open(hadoop_path)
            if codec is None
            else codec.createInputStream(fs.open(hadoop_path))
        )
        with closing(
            self._java.io.BufferedReader(
                self._java.io.InputStreamReader(stream, "UTF-8")
            )
        ) as reader:
            yield iter(reader.readLine, None)

    def read_json(self, path: str) -> Any:
        """Read a file containing a single JSON value."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, path: str, value: Any) -> None:
        """Write a single JSON value as UTF-8, overwriting any existing file."""
        self.concatenate(
            path, json.dumps(value, ensure_ascii=False, indent=2) + "\n", parts=()
        )

    def publish_json(self, folder: str, name: str, value: Any) -> None:
        """Atomically create a new JSON file by writing a temporary file and renaming it."""
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        self.write_json(temp_path, value)
        fs, hadoop_path = self._locate(f"{folder}/{name}")
        if fs.exists(hadoop_path) or not fs.rename(
            self._hadoop.fs.Path(temp_path), hadoop_path
        ):
            raise FileExistsError(
                f"could not publish {folder}/{name}; is a second job writing there?"
            )

    def concatenate(self, path: str, header: str, parts: Iterable[str]) -> None:
        """Write ``header`` to ``path``, then stream each file in ``parts`` into it in order."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as output:
            output.write(header.encode())
            for part in parts:
                part_fs, part_path = self._locate(part)
                with closing(part_fs.open(part_path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(source, output, COPY_BUFFER_BYTES)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
