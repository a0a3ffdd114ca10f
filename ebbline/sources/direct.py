"""Direct file I/O through PyArrow, for operations that Spark's readers and writers handle poorly.

Spark cannot stop after a file's first line, skips files whose names start with `_` or `.`, and is slow to write
many small files. If Arrow cannot access a file system, the caller is notified and falls back to Spark.
"""

import codecs
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ebbline.storage.files import is_hidden

SCHEMES_SETTING = "spark.ebbline.files.directSchemes"
DEFAULT_SCHEMES = "file,hdfs,viewfs,s3,s3a,gs,abfs,abfss"
STORAGE_ERRORS = (OSError, pa.ArrowException)

# File extensions that Arrow decompresses the same way as Spark, followed by those it does not.
_CODECS = {"gz": "gzip", "bz2": "bz2"}
_UNSUPPORTED_CODECS = ("deflate", "gzip", "lz4", "snappy", "zst", "zstd")
# Initial and maximum read size. The size grows with each successive read of a file.
_READ_BYTES = (4 << 10, 4 << 20)


class HiddenFile(NamedTuple):
    uri: str
    size: int
    modified_millis: int
    # Directories such as `_temporary` or `.Trash` contain uncommitted or deleted files.
    in_hidden_folder: bool


class DirectFiles:
    """Arrow file access for the configured URI schemes. Omit schemes that Arrow and Spark resolve differently."""

    def __init__(self, spark: SparkSession):
        self._schemes = spark.conf.get(SCHEMES_SETTING, DEFAULT_SCHEMES).split(",")
        # Cache of (scheme, authority) -> (file system, root path), or None if initialization failed.
        self._storages: dict[tuple[str, str], tuple[fs.FileSystem, str] | None] = {}

    def lines(self, uri: str) -> Iterator[list[bytes]]:
        """Lazily yield batches of a file's non-empty lines, stripping line endings and any byte-order mark.

        Raises one of `STORAGE_ERRORS` if Arrow cannot read the file.
        """
        filesystem, path = self._locate(uri)
        suffix = path.rpartition(".")[2]
        if suffix in _UNSUPPORTED_CODECS:
            raise OSError(f"only Spark can decompress {uri}")
        with filesystem.open_input_stream(path, _CODECS.get(suffix)) as stream:
            read_size, max_read_size = _READ_BYTES
            partial_line, chunk = b"", stream.read(read_size).removeprefix(
                codecs.BOM_UTF8
            )
            while partial_line or chunk:
                *lines, partial_line = (partial_line + (chunk or b"\n")).split(b"\n")
                if non_empty_lines := [
                    line.removesuffix(b"\r")
                    for line in lines
                    if line not in (b"", b"\r")
                ]:
                    yield non_empty_lines
                read_size = min(4 * read_size, max_read_size)
                chunk = stream.read(read_size)

    def reaches(self, uri: str) -> bool:
        """Return whether the URI exists and is accessible through Arrow."""
        try:
            filesystem, path = self._locate(uri)
            return filesystem.get_file_info(path).type != fs.FileType.NotFound
        except STORAGE_ERRORS:
            return False

    def write(self, uri: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, creating parent directories. Safe for task retries and speculative execution."""
        filesystem, path = self._locate(uri)
        parent_dir = path.rpartition("/")[0]
        filesystem.create_dir(parent_dir)
        temp_path = f"{parent_dir}/_{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, path)

    def hidden(self, uri: str, suffixes: tuple[str, ...]) -> list[HiddenFile] | None:
        """Recursively list files matching `suffixes` that Spark skips. Return None if `uri` is inaccessible."""
        try:
            filesystem, path = self._locate(uri)
            root = filesystem.get_file_info(path)
            entries = (
                [root]
                if root.is_file
                else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            )
        except STORAGE_ERRORS:
            return None
        files = []
        for info in entries:
            rel_path = info.path.removeprefix(path)
            in_hidden_dir = any(map(is_hidden, rel_path.split("/")[:-1]))
            if (
                info.is_file
                and info.base_name.endswith(suffixes)
                and (in_hidden_dir or is_hidden(info.base_name))
            ):
                files.append(
                    HiddenFile(
                        uri + quote(rel_path, safe="/="),
                        info.size,
                        info.mtime_ns // 10**6,
                        in_hidden_dir,
                    )
                )
        return sorted(files)

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path, *_ = urlsplit(uri)
        if scheme in self._schemes and (scheme, authority) not in self._storages:
            self._storages[scheme, authority] = None
            self._storages[scheme, authority] = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority}/"
            )
        if not (storage := self._storages.get((scheme, authority))):
            raise OSError(f"only Spark can open {uri}")
        return storage[0], storage[1].rstrip("/") + unquote(path)
