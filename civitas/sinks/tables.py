"""Writers. Published tables are append-only folders of loads: a replace writes a new load and
readers switch to it, so nothing is deleted and a failed write never leaves a half-replaced table.

Layout of a target folder::

    <target>/load_id=<id>/...                       whole-table loads (replace / append)
    <target>/load_id=<id>/<partition>=<value>/...   partitioned loads (replace per partition)

Load ids sort in load order (callers pass a zero-padded timestamp plus a suffix).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def committed_loads(spark: SparkSession, target: str) -> list[str]:
    """Load ids of ``target`` whose write finished (``_SUCCESS`` present), oldest first."""
    loads = []
    for name in list_dirs(spark, target, "load_id="):
        if exists(spark, f"{target}/{name}/_SUCCESS"):
            loads.append(name.split("=", 1)[1])
    return loads


def is_committed(spark: SparkSession, target: str, load_id: str) -> str | None:
    """The committed folder name of load ``load_id``, or None."""
    return next((x for x in committed_loads(spark, target) if x == load_id or x.startswith(f"{load_id}~")), None)


def _attempt(spark: SparkSession, target: str, load_id: str) -> str:
    """Folder for a new attempt at a load. What a failed attempt left is neither read nor reused."""
    path = f"{target}/load_id={load_id}"
    return f"{path}~{time.time_ns():020d}" if exists(spark, path) else path


def replace_table(df: DataFrame, target: str, load_id: str, skip_empty: bool = True) -> bool:
    """Publish ``df`` as the new contents of ``target``. With ``skip_empty`` an empty input keeps
    the previous contents. Returns whether a new load was written."""
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("errorifexists").parquet(_attempt(df.sparkSession, target, load_id))
    return True


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """Contents of the latest committed load of ``target`` (None when nothing is published)."""
    loads = committed_loads(spark, target)
    if not loads:
        return None
    return spark.read.parquet(f"{target}/load_id={loads[-1]}")


def append_table(df: DataFrame, target: str, load_id: str) -> bool:
    """Append ``df`` as load ``load_id``; a replay of a committed load id writes nothing."""
    if is_committed(df.sparkSession, target, load_id):
        return False
    df.write.mode("errorifexists").parquet(_attempt(df.sparkSession, target, load_id))
    return True


def read_all(spark: SparkSession, target: str) -> DataFrame | None:
    """Every committed load of an append-only ``target``."""
    loads = committed_loads(spark, target)
    if not loads:
        return None
    return spark.read.parquet(*[f"{target}/load_id={x}" for x in loads])


def replace_partitions(df: DataFrame, target: str, column: str, load_id: str) -> list[str]:
    """Publish ``df`` partitioned by ``column``; each value present replaces only that partition.
    Returns the partition values written."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    if values:
        df.write.mode("errorifexists").partitionBy(column).parquet(_attempt(df.sparkSession, target, load_id))
    return sorted(str(v) for v in values)


def _read_text_partitions(spark: SparkSession, base_path: str, paths) -> DataFrame:
    # partition values are read back as text, exactly as written (no type inference)
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.option("basePath", base_path).parquet(*paths)
    finally:
        spark.conf.set(key, before)


def read_current_partitions(spark: SparkSession, target: str, column: str) -> DataFrame | None:
    """For each partition value, its rows from the latest committed load that wrote it."""
    latest = {}
    for load in committed_loads(spark, target):
        for part in list_dirs(spark, f"{target}/load_id={load}", f"{column}="):
            latest[part] = load
    if not latest:
        return None
    paths = [f"{target}/load_id={load}/{part}" for part, load in sorted(latest.items())]
    return _read_text_partitions(spark, target, paths).drop("load_id")


def read_load(spark: SparkSession, target: str, load_id: str) -> DataFrame | None:
    """The rows one committed load wrote (partition columns as text), or None. Reading a load
    back instead of recomputing its plan cuts the lineage for later steps of the same run."""
    name = is_committed(spark, target, load_id)
    if name is None:
        return None
    path = f"{target}/load_id={name}"
    return _read_text_partitions(spark, path, [path])


def insert_missing_into(df: DataFrame, target: str, keys, load_id: str) -> int:
    """``INSERT ... ON CONFLICT DO NOTHING`` on an append-only target: rows whose key is not stored
    yet are materialised first (the plan reads the target) and then appended. Returns the number
    of rows inserted. Safe for one writer at a time."""
    from civitas.operators.incremental import insert_missing
    from civitas.session import cut_lineage

    spark = df.sparkSession
    if is_committed(spark, target, load_id):
        return 0
    stored = read_all(spark, target)
    new_rows = cut_lineage(insert_missing(df, stored.select(*keys) if stored is not None else None, keys))
    n = new_rows.count()
    if n:
        new_rows.write.mode("errorifexists").parquet(_attempt(new_rows.sparkSession, target, load_id))
    return n


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True) -> None:
    """UTF-8 delimited export: header, every field quoted, null as empty, spaces kept."""
    (df.write.mode("errorifexists")
     .option("sep", sep).option("header", header).option("quoteAll", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_per_group(df: DataFrame, group: str, path: str, sep: str = ";") -> None:
    """One delimited file per value of ``group`` (``<path>/<group>=<value>/part-*.csv``).

    One file per group means one task per group: pass aggregated frames (a matrix per group),
    not raw facts whose hot group would land whole in one task."""
    (df.repartition(group).write.mode("errorifexists").partitionBy(group)
     .option("sep", sep).option("header", True).option("quoteAll", True).option("escape", '"')
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def run_writes(writes, parallel: int = 4) -> list:
    """Run independent writes (callables without arguments) as concurrent Spark jobs from
    ``parallel`` threads, so the cluster keeps working on one output while another finishes its
    last tasks. Every write runs to its end; the first failure is raised afterwards. Returns the
    writes' results in order."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(w) for w in writes]
    return [f.result() for f in futures]


def publish_tables(tables: dict, load_id: str, parallel: int = 4) -> None:
    """Publish independent tables (target folder -> rows), each as load ``load_id``, with
    concurrent writes (see :func:`run_writes`)."""
    run_writes([(lambda df=df, target=target: replace_table(df, target, load_id, skip_empty=False))
                for target, df in tables.items()], parallel)


def publish_together(tables: dict, target: str, load_id: str, parallel: int = 4) -> bool:
    """Append several tables (name -> rows) to ``target`` as one load: readers see the new rows of all
    of them or of none, since the load counts only once its last file, the mark, is there. Rows must not
    depend on tables that other writes change meanwhile. A replay of a committed load writes nothing."""
    spark = next(iter(tables.values())).sparkSession
    if is_committed(spark, target, load_id):
        return False
    path = _attempt(spark, target, load_id)
    run_writes([(lambda df=df, name=name: df.write.mode("errorifexists").parquet(f"{path}/{name}"))
                for name, df in tables.items()], parallel)
    fs, mark, _ = _fs(spark, f"{path}/_SUCCESS")
    fs.create(mark, False).close()
    return True


def read_together(spark: SparkSession, target: str, name: str, load_id: str | None = None) -> DataFrame | None:
    """Rows of table ``name`` from every load that :func:`publish_together` committed, or only from
    ``load_id`` (None when there are none)."""
    loads = committed_loads(spark, target) if load_id is None else [is_committed(spark, target, load_id)]
    paths = [f"{target}/load_id={x}/{name}" for x in loads if x and exists(spark, f"{target}/load_id={x}/{name}")]
    return spark.read.parquet(*paths) if paths else None


def stamp(df: DataFrame, run_ts, columns=("dt_ult_atualiz",)) -> DataFrame:
    """Audit stamps: the run time (a parameter, never the wall clock inside the plan)."""
    for c in columns:
        df = df.withColumn(c, F.lit(run_ts).cast("timestamp"))
    return df
