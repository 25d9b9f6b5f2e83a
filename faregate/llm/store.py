"""Intermediate tables and binary files on storage that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from faregate.plans.storage import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder on the shared storage, which tasks may write files into."""
    uri = new_work_dir(spark, purpose)
    store, path = open_store(uri)
    store.create_dir(path, recursive=True)
    return uri


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def write_arrays(df: DataFrame, purpose: str, make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, np.ndarray]]]) -> str:
    """Writes what ``make`` yields for the only partition of ``df`` to one file per array.

    Arrays of the same name are put one after the other. Returns the path that all files
    have in common; ``mapped`` reads each from it, a dot and the array's name.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes new files, so nobody reads half of one.
        store, path = open_store(folder)
        name, files = uuid.uuid4().hex, {}
        for arrays in make(batches):
            for kind, values in arrays.items():
                if kind not in files:
                    files[kind] = store.open_output_stream(f"{path}/{name}.{kind}")
                files[kind].write(np.ascontiguousarray(values))
        for out in files.values():
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["name"])

    folder = new_folder(df.sparkSession, purpose)
    written = df.mapInArrow(write, "name string").first()
    # An empty table may have no partition at all, and then nothing is written.
    return f"{folder}/{written['name'] if written else 'nothing'}"


def mapped(uri: str, kind: type) -> np.ndarray:
    """An array of ``write_arrays``, mapped into memory where the storage allows it; empty if
    it was never written."""
    store, path = open_store(uri)
    size = store.get_file_info(path).size
    if not size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, kind, "r"))
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)
