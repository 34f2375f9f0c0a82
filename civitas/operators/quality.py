"""Data-quality operators: declared checks with quarantine, manifests, schema comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.text import dataset_name


def failed_checks(checks) -> Column:
    """Names of the failed checks, in the given order. ``checks`` is a list of (name, failure
    condition); a null condition counts as passed."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def split_rejects(df: DataFrame, checks, reasons: str = "reasons"):
    """(accepted rows, rejected rows with the list of failed checks). Every input row lands in
    exactly one of the two."""
    tagged = df.withColumn(reasons, failed_checks(checks))
    accepted = tagged.where(F.size(reasons) == 0).drop(reasons)
    rejected = tagged.where(F.size(reasons) > 0)
    return accepted, rejected


def check_manifest(files: DataFrame, required, period: str = "period", file_name: str = "file_name",
                   max_required: int = 10_000):
    """Per period, keep the required datasets and report the missing ones.

    ``files`` has one row per (period, file_name); ``required`` is a list of dataset names or a
    one-column DataFrame of them (a short, checked list). Returns (kept files with their dataset
    name, one row per period with its sorted ``missing`` datasets and a ``complete`` flag)."""
    if isinstance(required, DataFrame):
        names = [r[0] for r in required.distinct().limit(max_required + 1).collect()]
        if len(names) > max_required:
            raise ValueError("required dataset list is too long to inline")
    else:
        names = list(dict.fromkeys(required))
    named = files.withColumn("dataset", dataset_name(F.col(file_name)))
    kept = named.where(F.col("dataset").isin(names))
    present = (named.groupBy(period)
               .agg(F.collect_set(F.when(F.col("dataset").isin(names), F.col("dataset"))).alias("_present")))
    wanted = F.array(*[F.lit(n) for n in sorted(names)]) if names else F.array().cast("array<string>")
    status = (present.withColumn("missing", F.array_sort(F.array_except(wanted, F.col("_present"))))
              .withColumn("complete", F.size("missing") == 0).drop("_present"))
    return kept, status


CATALOGUE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("ordinal_position", T.IntegerType()),
    T.StructField("is_nullable", T.StringType()),
    T.StructField("numeric_precision", T.IntegerType()),
    T.StructField("numeric_scale", T.IntegerType()),
])


def column_catalogue(spark: SparkSession, table_name: str, schema: T.StructType) -> DataFrame:
    """Column catalogue rows (name, type, position, nullability, precision, scale) of a schema."""
    rows = []
    for pos, field in enumerate(schema.fields, start=1):
        dt = field.dataType
        precision = dt.precision if isinstance(dt, T.DecimalType) else None
        scale = dt.scale if isinstance(dt, T.DecimalType) else None
        name = "decimal" if isinstance(dt, T.DecimalType) else dt.simpleString()
        rows.append((table_name, field.name, name, pos, "YES" if field.nullable else "NO", precision, scale))
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


AUDIT_COLUMNS = ("dt_ult_atualiz", "dt_ult_ver_gate", "dt_carga", "dt_extracao")
DRIFT_ATTRIBUTES = ("data_type", "ordinal_position", "is_nullable", "numeric_precision", "numeric_scale")


def schema_drift(baseline: DataFrame, current: DataFrame, ignore=AUDIT_COLUMNS) -> DataFrame:
    """Columns that were added, removed or changed between a saved catalogue and the current one.

    Full outer join on (table, column) with null-safe comparison of every attribute."""
    keys = ["table_name", "column_name"]
    b = baseline.where(~F.col("column_name").isin(list(ignore)))
    c = current.where(~F.col("column_name").isin(list(ignore)))
    b = b.select(*keys, *[F.col(a).alias(f"old_{a}") for a in DRIFT_ATTRIBUTES], F.lit(True).alias("_b"))
    c = c.select(*keys, *[F.col(a).alias(f"new_{a}") for a in DRIFT_ATTRIBUTES], F.lit(True).alias("_c"))
    j = b.join(c, keys, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")), F.lit(a)) for a in DRIFT_ATTRIBUTES]))
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_c").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    out = j.select(*keys, change.alias("change"),
                   F.when(F.col("_b").isNotNull() & F.col("_c").isNotNull(), changed)
                   .otherwise(F.array().cast("array<string>")).alias("attributes"),
                   *[F.col(f"old_{a}") for a in DRIFT_ATTRIBUTES], *[F.col(f"new_{a}") for a in DRIFT_ATTRIBUTES])
    return out.where(F.col("change").isNotNull())


def schema_compatibility(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every violation of "each source column exists in the target with equal type, precision and
    scale": one row per offending source column with the reason."""
    s = source.select("column_name", *[F.col(a).alias(f"src_{a}") for a in ("data_type", "numeric_precision", "numeric_scale")])
    t = target.select("column_name", *[F.col(a).alias(f"tgt_{a}") for a in ("data_type", "numeric_precision", "numeric_scale")],
                      F.lit(True).alias("_t"))
    j = s.join(t, "column_name", "left")
    reason = (F.when(F.col("_t").isNull(), F.lit("missing_in_target"))
              .when(~F.col("src_data_type").eqNullSafe(F.col("tgt_data_type")), F.lit("type_differs"))
              .when(~F.col("src_numeric_precision").eqNullSafe(F.col("tgt_numeric_precision")), F.lit("precision_differs"))
              .when(~F.col("src_numeric_scale").eqNullSafe(F.col("tgt_numeric_scale")), F.lit("scale_differs")))
    return j.select("column_name", reason.alias("reason"), "src_data_type", "tgt_data_type",
                    "src_numeric_precision", "tgt_numeric_precision", "src_numeric_scale",
                    "tgt_numeric_scale").where(F.col("reason").isNotNull())
