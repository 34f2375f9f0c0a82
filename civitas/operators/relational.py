"""Relational building blocks: lookups, first-per-key, gap-free ids, pivots, regrouping.

Where an operation is a single built-in call (``where``, ``unionByName``, ``left_anti``) the jobs
call Spark directly; the helpers here add a rule that a plain call does not enforce, such as "a
lookup never multiplies rows" or "ids have no gaps".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.session import cut_lineage

# Dimensions with at most this many rows and bytes are broadcast explicitly; larger ones are left
# to the planner (AQE still turns a join into a broadcast at run time when the measured size is
# small).
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


# Bytes of fixed-width values (the size Spark's own estimates use).
FIXED_BYTES = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
               T.FloatType: 4, T.DoubleType: 8, T.DecimalType: 16, T.DateType: 4, T.TimestampType: 8,
               T.TimestampNTZType: 8}


def _value_bytes(field) -> Column:
    """Bytes a value takes: text and binary by length, nested values by their JSON text, other
    types by their fixed size."""
    c, t = F.col(field.name), field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(FIXED_BYTES.get(type(t), 8))


def bounded_rows(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and, if given, at most ``max_bytes`` of
    values. One job reads at most ``max_rows + 1`` rows and measures their actual size."""
    sample = df.limit(max_rows + 1)
    if max_bytes is None:
        return sample.count() <= max_rows
    width = reduce(lambda a, b: a + b, [_value_bytes(f) for f in df.schema.fields], F.lit(0))
    rows, size = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for a side whose row count and byte size are checked to be small;
    unchanged otherwise."""
    return F.broadcast(df) if bounded_rows(df, max_rows, max_bytes) else df


def conform(df: DataFrame, schema) -> DataFrame:
    """Put columns in the order of ``schema`` (a StructType), adding missing ones as typed nulls and
    dropping extras."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def one_per_key(dim: DataFrame, keys, values, order=None) -> DataFrame:
    """Reduce ``dim`` to one row per key: the values of the row with the smallest ``order``
    (defaults to the values themselves), so a lookup against it can never multiply rows."""
    keys, values = list(keys), list(values)
    packed = F.struct(*[F.col(v) for v in values])
    rank = F.struct(*[F.col(o) for o in (order or values)])
    reduced = dim.groupBy(*keys).agg(F.min_by(packed, rank).alias("_v"))
    return reduced.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def lookup(df: DataFrame, dim: DataFrame, on, values, order=None, rename=None,
           dim_on=None) -> DataFrame:
    """Left lookup of ``values`` from ``dim``; null on a miss and never more rows than ``df``.

    ``on`` names the fact columns, ``dim_on`` the matching dimension columns (same names by
    default). ``rename`` maps dimension value names to output names."""
    on = [on] if isinstance(on, str) else list(on)
    dim_on = [dim_on] if isinstance(dim_on, str) else list(dim_on or on)
    rename = rename or {}
    reduced = one_per_key(dim, dim_on, values, order)
    tmp = [f"_k{i}" for i in range(len(on))]
    reduced = reduced.select(*[F.col(d).alias(t) for d, t in zip(dim_on, tmp)],
                             *[F.col(v).alias(rename.get(v, v)) for v in values])
    cond = reduce(lambda a, b: a & b, [df[o] == reduced[t] for o, t in zip(on, tmp)])
    joined = df.join(maybe_broadcast(reduced), cond, "left")
    return joined.drop(*tmp)


def lookup_fallback(df: DataFrame, sources, key: str, values, probe: str) -> DataFrame:
    """Look ``values`` up in several sources tried in turn (first = preferred) until ``probe`` is
    not null; all values come from the same source. One union and one join, not a chain."""
    ranked = [s.select(key, *values).withColumn("_priority", F.lit(i)) for i, s in enumerate(sources)]
    union = reduce(DataFrame.unionByName, ranked)
    best = union.groupBy(key).agg(F.min_by(F.struct(*values), F.struct(F.col(probe).isNull(), F.col("_priority"))).alias("_v"))
    best = best.select(F.col(key).alias("_key"), *[F.col("_v")[v].alias(v) for v in values])
    return df.join(best, df[key] == best["_key"], "left").drop("_key")


def first_per_key(df: DataFrame, keys, order=None, descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple, without ``order`` the
    row that is smallest (or largest) as a whole.

    Written as an aggregate (``min_by``/``max_by`` of the whole row) so partial aggregation keeps
    one candidate per key and partition before the shuffle: a hot key never lands whole in one
    task. Ties on ``order`` pick the row that is smallest as a whole, so the result is
    deterministic."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    if order is None:
        # the row is its own rank, so the shuffle carries it once
        pick = F.max(row) if descending else F.min(row)
    else:
        order = [order] if isinstance(order, str) else list(order)
        rank = F.struct(*[F.col(o) for o in order], row)
        pick = F.max_by(row, rank) if descending else F.min_by(row, rank)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(df.columns)


def number_in_group(df: DataFrame, keys, order, name: str = "seq") -> DataFrame:
    """Counter from 1 that restarts for every key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def with_group_count(df: DataFrame, keys, name: str = "group_rows") -> DataFrame:
    """Attach the number of rows of each row's group, computed as an aggregate joined back."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "inner")


def with_sequence(df: DataFrame, order, name: str = "id", start: int = 0, step: int = 1) -> DataFrame:
    """Gap-free ids in ``order`` without moving all rows to one task.

    The frame is range-partitioned and sorted, then checkpointed so both passes see the same
    partitions; per-partition row counts (one small row per partition) give each partition its
    offset, and the id is ``start + step * (offset + position within partition)``."""
    order = [order] if isinstance(order, str) else list(order)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = cut_lineage(sorted_df)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select("_pid", "_first",
                           (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    # one row per partition: a proven bound, so the broadcast is safe
    out = sorted_df.join(F.broadcast(offsets), "_pid")
    seq = F.lit(start) + F.lit(step) * (F.col("_off") + F.col("_mid") - F.col("_first"))
    return out.withColumn(name, seq.cast("bigint")).drop("_pid", "_mid", "_first", "_off")


def pivot_sum(df: DataFrame, index, column: str, value: str, values=None) -> DataFrame:
    """Sum pivot with zero fill: one row per ``index``, one column per ``column`` value."""
    index = [index] if isinstance(index, str) else list(index)
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, values) if values is not None else grouped.pivot(column)
    out = pivoted.agg(F.sum(value))
    value_cols = [c for c in out.columns if c not in index]
    return out.fillna(0, subset=value_cols)


def regroup(facts: DataFrame, mapping: DataFrame, fact_key: str, map_key: str, group: str) -> DataFrame:
    """Attach every group of a many-to-many map to each fact: a fact counts once in each of its
    groups; unmapped facts drop out. The mapping is deduplicated first."""
    pairs = mapping.select(F.col(map_key).alias("_mk"), F.col(group)).distinct()
    joined = facts.join(maybe_broadcast(pairs), facts[fact_key] == F.col("_mk"), "inner")
    return joined.drop("_mk")


def extract_dimension(df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Distinct (id, label) pairs reduced to one label per id: the smallest label wins."""
    return (df.where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.min(label_col).alias(label_col)))


def distinct_rows(df: DataFrame, keys=None, ignore_case: bool = False) -> DataFrame:
    """Remove repeated rows, or repeated keys (optionally ignoring case, keeping the smallest row)."""
    if not keys:
        return df.distinct()
    if not ignore_case:
        # the smallest row per key, so a recomputed partition keeps the same one
        return first_per_key(df, list(keys), list(df.columns))
    tmp = [f"_lk{i}" for i in range(len(keys))]
    keyed = df.select("*", *[F.lower(F.col(k)).alias(t) for k, t in zip(keys, tmp)])
    return first_per_key(keyed, tmp, list(df.columns)).drop(*tmp)


def table_stats(df: DataFrame, time_column: str) -> DataFrame:
    """Whole-table row count and latest value of ``time_column`` in one aggregation."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.max(time_column).alias("max_time"))


def nest(df: DataFrame, keys, fields, order, name: str = "items") -> DataFrame:
    """Ordered array of structs per key (recipients per establishment, questions per form)."""
    order = [order] if isinstance(order, str) else list(order)
    fields = [f for f in fields if f not in order]
    packed = F.struct(*[F.col(o) for o in order], *[F.col(f) for f in fields])
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias(name))


def latest_per_key(df: DataFrame, keys, time: str) -> DataFrame:
    """Row with the latest ``time`` for each key (``ORDER BY time DESC LIMIT 1`` for all keys at once)."""
    return first_per_key(df, keys, [time], descending=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(keys, *dfs: DataFrame) -> DataFrame:
    """Merge key sets from several frames, one row per key."""
    return union_all(*[d.select(*keys) for d in dfs]).distinct()


def route(df: DataFrame, condition: Column):
    """Split rows into (true branch, false branch); a null condition goes to the false branch."""
    return df.where(condition), df.where(~F.coalesce(condition, F.lit(False)))


def filter_allowed(df: DataFrame, allowed: dict) -> DataFrame:
    """Keep rows whose every listed column is in its allowed values."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isin(list(v)) for c, v in allowed.items()], F.lit(True))
    return df.where(cond)


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose code (text or integer) starts with ``prefix``."""
    return df.where(F.col(column).cast("string").startswith(prefix))
