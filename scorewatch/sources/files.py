"""File-system operations through Hadoop's FileSystem API, so the same code works
on local disks and on cluster file systems. Only metadata passes the driver; many small
files are written by the tasks that hold their text."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _address(spark: SparkSession, path: str) -> str:
    """The place that Spark means by ``path``, as other clients understand it."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else uri.toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a local disk."""
    fs, _ = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Paths of the plain files directly in ``folder`` (hidden files skipped)."""
    fs, p = _fs(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (atomic on HDFS and local file systems)."""
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the old content or the new one."""
    fs, p = _fs(spark, f"{path}.new-{uuid.uuid4().hex}")
    out = fs.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    kind = getattr(hadoop, "Options$Rename")
    overwrite = sc._gateway.new_array(kind, 1)
    overwrite[0] = kind.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(p), fs.makeQualified(hadoop.Path(path)), overwrite)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(millis), -1)


def drop_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as the file ``file_name`` of ``folder``, with ``dropped_at`` as its
    modification time if there is such a column.

    Tasks write a file beside the folder and then move it in, so a watcher never sees half a file. A
    task that is run again replaces its files by the same ones.
    """
    spark, staging = files.sparkSession, f"{folder.rstrip('/')}-incoming-{uuid.uuid4().hex}"
    timed = "dropped_at" in files.columns
    addresses = [_address(spark, path) for path in (folder, staging)]

    def write(batches):
        store, place = arrow_fs.FileSystem.from_uri(addresses[0])
        hidden = arrow_fs.FileSystem.from_uri(addresses[1])[1]
        local = store.type_name == "local"
        for path in (place, hidden):
            store.create_dir(path, recursive=True)
        for batch in batches:
            for name, content, millis in zip(batch.column("file_name").to_pylist(), batch.column("content"),
                                             batch.column("millis").to_pylist()):
                part = f"{hidden}/{uuid.uuid4().hex}"
                with store.open_output_stream(part, compression=None) as out:
                    out.write(content.as_py())
                if local and timed:
                    os.utime(part, ns=(millis * 1_000_000,) * 2)
                if not local and store.get_file_info(f"{place}/{name}").type != arrow_fs.FileType.NotFound:
                    store.delete_file(f"{place}/{name}")
                store.move(part, f"{place}/{name}")
            if timed and not local:
                yield batch.select(["file_name", "millis"])

    millis = F.unix_millis("dropped_at") if timed else F.lit(None).cast("long")
    written = files.select("file_name", F.col("content").cast("binary").alias("content"), millis.alias("millis")).mapInArrow(
        write, "file_name string, millis long")
    # Other stores than local disks let only Hadoop's client set times.
    for row in written.collect():
        set_modification_time(spark, f"{folder}/{row['file_name']}", row["millis"])
    remove_own(spark, staging)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def file_versions(spark: SparkSession, uris: list[str]) -> list[tuple[str, str]]:
    """Each file with its length and modification time, which change when it is rewritten."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for uri in uris:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append((uri, f"{status.getLen()} {status.getModificationTime()}"))
    return out
