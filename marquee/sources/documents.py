"""Folders of text documents, read and written file by file.

Spark's own file sources pass over names that begin with ``.`` or ``_`` and return others
URL-encoded, so folders are listed and read through Arrow's file systems here, which know
local and shared paths, HDFS and the common object stores. Tasks list the folders and
read the files; nothing but the folder names passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 24     # text held at once by a task

LISTED = "folder string, filename string, size bigint, saved_at timestamp"
DOCUMENTS = "folder string, filename string, content string, saved_at timestamp"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    local = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def _list_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for folder in batch["folder"]:
            system, path = _file_system(folder)
            files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
            rows = [(folder, f.base_name, f.size, f.mtime) for f in files if f.type == fs.FileType.File]
            yield pd.DataFrame(rows, columns=["folder", "filename", "size", "saved_at"])


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, held = [], 0
    table = lambda: pd.DataFrame(rows, columns=["folder", "filename", "content", "saved_at"])
    for batch in batches:
        for folder, name, size, saved_at in batch.itertuples(index=False):
            system, path = _file_system(folder)
            with system.open_input_stream(f"{path}/{name}") as file:
                rows.append((folder, name, file.read().decode(errors="replace"), saved_at))
            held += size
            if held >= BATCH_BYTES:
                yield table()
                rows, held = [], 0
    if rows:
        yield table()


def read_documents(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """``(folder, filename, content, saved_at)`` of every file directly in the folders, whatever its name.

    Files are read whole as UTF-8, with U+FFFD for bytes that are not; a missing folder counts as empty.
    """
    named = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders)))
    files = named.mapInPandas(_list_files, LISTED)
    return files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_read_files, DOCUMENTS)


def write_documents(documents: DataFrame) -> int:
    """Save every ``(folder, filename, content)`` row as a file; returns their number.

    A file of the same name is replaced. A name that no folder can hold fails the job.
    """
    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, name, content in batch.itertuples(index=False):
                system, path = _file_system(folder)
                system.create_dir(path, recursive=True)
                with system.open_output_stream(f"{path}/{name}") as file:
                    file.write((content or "").encode())
            yield pd.DataFrame({"n": [len(batch)]})

    saved = documents.select("folder", "filename", "content").mapInPandas(save, "n bigint")
    return saved.groupBy().sum("n").first()[0] or 0
