"""File-system helpers and the working folder of a session.

All file operations go through Hadoop's ``FileSystem`` so the same code runs
on local disk, HDFS or an object store.  Stored tables live under the folder
the cluster names in ``spark.checkpoint.dir``; a session without one (a test on
a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, _path(spark, dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (failed attempts)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def moved_aside(spark: SparkSession, target: str) -> str | None:
    """Where a stopped run left the content of the folder ``target`` that it was replacing.

    A folder is replaced by moving it to ``_superseded/`` and then moving the new
    one in from ``_staging/``, both under one name.  A run that was stopped in
    between left both; afterwards only the old one remains.
    """
    parent, name = target.rstrip("/").rsplit("/", 1)
    waiting = set(list_names(spark, f"{parent}/_staging"))
    for old in list_names(spark, f"{parent}/_superseded"):
        if old in waiting and old.rpartition("-")[0] == name:
            return f"{parent}/_superseded/{old}"
    return None


def total_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole or not at all; fails if it already exists.

    The text is written under another name first, so a stop in between leaves
    no half-written file at ``path``.
    """
    parent, name = path.rsplit("/", 1)
    draft = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, draft)
    try:
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        jvm = _jvm(spark)
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(fs.makeQualified(p), fs.makeQualified(_path(spark, path)), options)
    except Exception:
        fs.delete(p, False)
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def working_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster sets one.  Only a local session without it gets a fresh temporary
    folder, which is then also set as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables")
    root = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the working root for one run of a job."""
    root = f"{working_root(spark)}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, root)
    return root
