"""One folder per key on mounted disks, where tasks create the files themselves.

On such disks Hadoop starts a process for every file and folder that it creates,
to set its permissions, and another for each that it lists, to read them. Outputs
with a folder per key consist of little else, so their tasks write, list and read
plain files; the folders are named as those of any table that is partitioned by the key.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that partition folders hold as %XX.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BATCH_BYTES = 4_000_000


def folder_name(key: str, value: str | None) -> str:
    """The partition folder of a key's value; null and empty text share one."""
    return f"{key}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else NO_VALUE}"


def folder_value(name: str) -> str | None:
    """The value that a partition folder's name holds after its ``=``."""
    value = name.partition("=")[2]
    return None if value == NO_VALUE else re.sub("%([0-9A-Fa-f]{2})", lambda c: chr(int(c[1], 16)), value)


def fill_new_folders(rows: DataFrame, root: str, key: str) -> DataFrame:
    """Write ``__line`` of every row whose ``__name`` (the key as text) has no output yet; return the other rows.

    ``__name`` is null where the key has no text. Each partition must hold the rows of a name together; it becomes one part file of that
    name's folder. A file gets its place when it is complete, and a task that runs
    again replaces its own files.
    """
    run = uuid.uuid4().hex

    def holds_other_output(folder: str) -> bool:
        return any(run not in name and not name.startswith((".", "_")) for name in os.listdir(folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = f"part-{task.partitionId():05d}-{run}.txt"
        unfinished = f".{part}-{task.taskAttemptId()}"
        current, folder, out = None, "", None
        try:
            for batch in batches:
                names, lines = (batch.column(c).to_pylist() for c in ("__name", "__line"))
                at = 0
                for name, group in groupby(names):
                    begin, at = at, at + sum(1 for _ in group)
                    if current != (name,):
                        if out:
                            out.close()
                            os.replace(f"{folder}/{unfinished}", f"{folder}/{part}")
                        current, folder, out = (name,), f"{root}/{folder_name(key, name)}", None
                        os.makedirs(folder, exist_ok=True)
                        if not holds_other_output(folder):
                            out = open(f"{folder}/{unfinished}", "wb")
                    if out:
                        out.writelines((line or b"") + b"\n" for line in lines[begin:at])
                    else:
                        yield batch.slice(begin, at - begin)
            if out:
                out.close()
                os.replace(f"{folder}/{unfinished}", f"{folder}/{part}")
                out = None
        finally:
            if out:
                out.close()
                os.remove(f"{folder}/{unfinished}")

    return rows.mapInArrow(write, rows.schema)


def read_folders(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Lines of the outputs under ``root`` as ``(line, <key>, file_name, __block)``, each file's in order.

    Only names are dealt out: folders to the tasks that list them, files to those that read them.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                with os.scandir(root) as entries:
                    names = (e.name for e in entries if e.name.startswith(f"{key}="))
                    while some := list(islice(names, 10_000)):
                        yield pa.record_batch([pa.array(some)], ["folder"])

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = batch.column("folder").to_pylist()
            files = [f"{d}/{f}" for d in folders for f in os.listdir(f"{root}/{d}") if not f.startswith((".", "_"))]
            yield pa.record_batch([pa.array(files, pa.string())], ["file"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, values, files, size = [], [], [], 0
        for batch in batches:
            for file in batch.column("file").to_pylist():
                value = folder_value(file.partition("/")[0])
                with io.BufferedReader(pa.input_stream(f"{root}/{file}")) as text:
                    while some := text.readlines(BATCH_BYTES):
                        lines += [line.removesuffix(b"\n") for line in some]
                        values += [value] * len(some)
                        files += [file] * len(some)
                        size += sum(map(len, some)) + len(some) * len(file)
                        if size > BATCH_BYTES:
                            yield rows(lines, values, files)
                            lines, values, files, size = [], [], [], 0
        yield rows(lines, values, files)

    def rows(lines: list[bytes], values: list[str | None], files: list[str]) -> pa.RecordBatch:
        columns = [pa.array(lines, pa.binary()), pa.array(values, pa.string()), pa.array(files, pa.string())]
        return pa.record_batch(columns, ["line", "value", "file_name"])

    folders = spark.range(0, 1, 1, 1).mapInArrow(list_folders, "folder string").repartition(parts)
    files = folders.mapInArrow(list_files, "file string").repartition(parts)
    found = files.mapInArrow(read, "line binary, value string, file_name string")
    line, block = F.col("line").cast("string"), F.lit(0).cast("bigint")
    return found.select(line.alias("line"), F.col("value").alias(key), "file_name", block.alias("__block"))
