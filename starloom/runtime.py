"""Session-level helpers: broadcast size checks and shared scratch folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}

# Headroom for the hash relation built from broadcast rows.
_HASH_RELATION_FACTOR = 2


def parse_bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", str(text))
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * _SIZE_UNITS[m.group(2).lower()]


def broadcast_limit(spark: SparkSession) -> int:
    """Largest side, in bytes, that joins may broadcast (the session's threshold)."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of the in-memory size of ``df``.

    Runs one aggregate job over ``df``: per row 8 bytes of null bits, 8 per
    field and the UTF-8 length of every variable-width value, which is how
    Spark lays out an ``UnsafeRow``.
    """
    fields = df.schema.fields
    var = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
           for f in fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    width = F.lit(8 + 8 * len(fields))
    for v in var:
        width = width + v
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def bounded_broadcast(df: DataFrame, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when its measured size is within bounds.

    Returns the hinted DataFrame and whether it is to be broadcast.  A side that
    is too large is marked for a shuffle join, in which adaptive execution can
    still split skewed partitions: Spark goes by file sizes, and well compressed
    files hold far more rows than a broadcast should.
    """
    limit = broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    if limit <= 0:
        return df, False
    _, size = measured_size(df)
    if size * _HASH_RELATION_FACTOR <= limit:
        return F.broadcast(df), True
    return df.hint("merge"), False


# Local-mode fallback folders, one per application (used only when the
# session names no shared folder).
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without either gets one temporary folder for the
    application; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="starloom-"))
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no other run uses."""
    path = os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def new_database_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage at a table every executor can reach, so later steps
    neither recompute ``df`` nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
