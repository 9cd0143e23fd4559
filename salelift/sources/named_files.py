"""Files of exact names, written by many tasks at once, and files read as streams.

Spark names its output files itself and reads a whole file into one row where the format
has no line structure.  Here each task opens files through Arrow's file systems, so a file
may be larger than a task's memory, on local, S3, Google and HDFS storage alike.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters or bytes of a file that a task holds at once.
CHUNK = 1 << 20
#: Entries that leave a task together.
ENTRIES_AT_ONCE = 4_096

SPACE = re.compile(r"[ \t\n\r]*")


def opened(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it; Hadoop writes local URIs with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", location))


class NamedFilesWriter(DataSourceWriter):
    """Joins rows of (name, content) that stand side by side into one file per name."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.first, self.between, self.last = (options.get(part, "") for part in ("first", "between", "last"))

    def write(self, rows: Iterator) -> WriterCommitMessage:
        """Each file is written under a hidden name and then renamed, so a repeated task leaves the same whole file."""
        system, folder = opened(self.folder)
        system.create_dir(folder, recursive=True)
        for name, group in groupby(rows, key=lambda row: row[0]):
            if not name or "/" in name:
                raise ValueError(f"not a file name: {name!r}")
            hidden = f"{folder}/_{uuid.uuid4().hex}"
            with system.open_output_stream(hidden) as out:
                before = self.first
                for _, content in group:
                    out.write(before.encode() + (content or "").encode())
                    before = self.between
                out.write(self.last.encode())
            system.move(hidden, f"{folder}/{name}")
        return WriterCommitMessage()


class NamedFiles(DataSource):
    """The sink behind :func:`write_named_files`."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: T.StructType, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options)


def write_named_files(rows: DataFrame, folder: str, order: list[str] | None = None, first: str = "", between: str = "", last: str = "") -> None:
    """Write one file per ``name`` into ``folder``, holding its rows' ``content`` in the given order of columns.

    ``first``, ``between`` and ``last`` go before, between and after a file's rows.  A file
    is written by one task as a stream; existing files of other names stay.
    """
    rows.sparkSession.dataSource.register(NamedFiles)
    (rows.repartition("name").sortWithinPartitions("name", *(order or [])).select(F.col("name").cast("string"), F.col("content").cast("string"))
     .write.format("named_files").mode("append").options(first=first, between=between, last=last).save(folder))


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """(path, name, length) of every file in a folder, listed by one task; no file is opened.

    Spark's own file formats leave out empty files, which matter among failed downloads.
    Hidden files (names that begin with a dot or underscore) are left out.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL("path string, name string, length bigint"))

    def run(_):
        system, path = opened(folder)
        scheme = folder[:len(folder) - len(path)] if folder.endswith(path) else ""
        found = (f for f in system.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File and f.base_name[0] not in "._")
        for files in batched(found, ENTRIES_AT_ONCE):
            yield pa.RecordBatch.from_pylist([{"path": scheme + f.path, "name": f.base_name, "length": f.size} for f in files], schema=arrow)

    return spark.range(1, numPartitions=1).mapInArrow(run, "path string, name string, length bigint")


def read_streams(files: DataFrame, function: Callable[[io.RawIOBase], Iterator[tuple]], schema: str) -> DataFrame:
    """Open each file of (path, name) and turn its byte stream into rows behind the file's name."""
    arrow = to_arrow_schema(T.StructType.fromDDL(f"name string, {schema}"))

    def entries(batches):
        for batch in batches:
            for path, name in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = opened(path)
                with system.open_input_stream(path) as stream:
                    try:
                        yield from ((name, *row) for row in function(stream))
                    except ValueError as error:
                        raise ValueError(f"{name}: {error}") from error

    def run(batches):
        for rows in batched(entries(batches), ENTRIES_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(values, type=field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow)

    return files.select("path", "name").mapInArrow(run, f"name string, {schema}")


def json_entries(stream: io.RawIOBase, chunk: int = CHUNK) -> Iterator[tuple[str, str]]:
    """(key, value as JSON text) of a document that is one JSON object; only the part in work is held in memory."""
    source, decoder = io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""), json.JSONDecoder()
    text, at = "", 0

    def more() -> None:
        nonlocal text, at
        piece = source.read(max(chunk, len(text) - at))
        if not piece:
            raise ValueError("the JSON document ends early or is malformed")
        text, at = text[at:] + piece, 0

    def peek() -> str:
        nonlocal at
        while (at := SPACE.match(text, at).end()) == len(text):
            more()
        return text[at]

    def sign(*wanted: str) -> str:
        nonlocal at
        if (found := peek()) not in wanted:
            raise ValueError(f"expected {' or '.join(wanted)} instead of {found!r} in the JSON document")
        at += 1
        return found

    def value() -> tuple[object, str]:
        nonlocal at
        peek()
        while True:
            try:
                parsed, end = decoder.raw_decode(text, at)
                if end < len(text) and text[end] not in ".eE":  # else a number may go on in the next piece
                    break
            except json.JSONDecodeError:
                pass
            more()
        start, at = at, end
        return parsed, text[start:end]

    sign("{")
    following = "}" if peek() == "}" else ","
    while following == ",":
        key, _ = value()
        if not isinstance(key, str):
            raise ValueError(f"the key {key!r} of the JSON document is no text")
        sign(":")
        yield key, value()[1]
        following = sign(",", "}")


def content_hashes(stream: io.RawIOBase) -> Iterator[tuple[int, str]]:
    """The length and the lower-case hex SHA-256 of a stream."""
    digest, length = hashlib.sha256(), 0
    while piece := stream.read(CHUNK):
        digest.update(piece)
        length += len(piece)
    yield length, digest.hexdigest()
