"""Where jobs keep their intermediate and output folders.

Jobs that write (documents, archives, ledgers, stream checkpoints) need a
folder every executor can reach.  On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; the cluster configuration owns it and we only
read it.  When it is unset and Spark runs in local mode (tests, notebooks) we
create a private folder and register it as the checkpoint directory, so that
``DataFrame.checkpoint()`` and our written tables land in the same place.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already registered on the
    SparkContext).  Only in local mode, where nothing is set, a private folder
    is created and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="recordflow-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the shared root for one run."""
    return f"{checkpoint_root(spark)}/recordflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def _run_marker(spark: SparkSession, path: str):
    """A file beside ``path`` that names the run writing it; readers of the parent folder skip it."""
    fs, jpath = _hadoop_path(spark, path)
    return fs, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_{jpath.getName()}.unfinished")


def mark_unfinished(spark: SparkSession, path: str, run: str) -> None:
    """Name the run that writes ``path``, until :func:`mark_finished`."""
    fs, marker = _run_marker(spark, path)
    stream = fs.create(marker, True)
    stream.writeUTF(run)
    stream.close()


def unfinished_run(spark: SparkSession, path: str) -> str | None:
    """The run that has begun and not finished to write ``path``."""
    fs, marker = _run_marker(spark, path)
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def mark_finished(spark: SparkSession, path: str) -> None:
    fs, marker = _run_marker(spark, path)
    fs.delete(marker, False)


def list_folder(spark: SparkSession, path: str, *, least_bytes: int = 0) -> list[str]:
    """Names of what lies in a folder and has ``least_bytes``; none if it doesn't exist."""
    fs, jpath = _hadoop_path(spark, path)
    statuses = fs.listStatus(jpath) if fs.exists(jpath) else []
    return [status.getPath().getName() for status in statuses if not least_bytes or status.getLen() >= least_bytes]


def rename_to_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False, and nothing is changed, if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    _, old = _hadoop_path(spark, source)
    _, new = _hadoop_path(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdir(new.getParent(), None, True)
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(old, new, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def write_note(spark: SparkSession, path: str, value: dict) -> None:
    """A small file with a few values, beside the data that they belong to."""
    fs, jpath = _hadoop_path(spark, path)
    stream = fs.create(jpath, False)
    stream.write(json.dumps(value).encode())
    stream.close()


def read_note(spark: SparkSession, path: str) -> dict:
    fs, jpath = _hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (hidden and marker files excluded)."""
    fs, jpath = _hadoop_path(spark, path)
    total = 0
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        total += int(status.getLen())
    return total


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Visible data files under ``path``, recursively."""
    fs, jpath = _hadoop_path(spark, path)
    folder = fs.makeQualified(jpath).toString()
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        rel = p.toString()
        parts = rel[len(folder):].split("/")
        if any(seg.startswith("_") or seg.startswith(".") for seg in parts if seg):
            continue
        out.append(rel)
    return sorted(out)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, jpath = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
