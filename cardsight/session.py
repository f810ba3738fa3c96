"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC event times, adaptive execution with skew
# splitting for joins, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

STORE_ROOT_CONF = "cardsight.store.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cardsight",
                  extra: dict | None = None) -> SparkSession:
    """A session with the job settings; used by tests and command-line runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; month labels and text formats assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            jd = spark.sparkContext._jsc.sc().getCheckpointDir()
            d = jd.get() if jd.isDefined() else None
        except Exception:  # no SparkContext in this client, e.g. Spark Connect
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder to write into")
    return d.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root of the feature store: cardsight.store.root, else a folder in the shared
    checkpoint folder. Without either the jobs stop: a folder of one machine would
    scatter a table over the executors' disks."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{checkpoint_dir(spark)}/cardsight-store"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage error is raised, not taken for absence."""
    files, p = _file_system(spark, path)
    return files.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder; False if there is nothing."""
    files, p = _file_system(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, p = _file_system(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(p)] if files.exists(p) else []


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    files, p = _file_system(spark, path)
    stream = files.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that others see whole or not at all; it must not exist yet."""
    files, p = _file_system(spark, path)
    _, draft = _file_system(spark, f"{path[:path.rindex('/')]}/_draft-{uuid.uuid4().hex[:12]}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if files.exists(p) or not files.rename(draft, p):
        raise RuntimeError(f"{path} was written by someone else at the same time")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run under a name of its own."""
    files, p = _file_system(spark, path)
    files.delete(p, True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so that runs never overwrite each other."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def small_frame(spark: SparkSession, rows: list[tuple], schema: str):
    """A DataFrame of a few rows (specs, reports, bounds) built from literals, so no
    Python worker is started for it. `schema` is a DDL string."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    fields = T._parse_datatype_string(schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
