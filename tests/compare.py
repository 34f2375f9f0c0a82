"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["contratos", "itens_contratos", "regras_classificacao", "estabelecimentos", "leitos_estab",
          "equipamentos_estab", "dominios_cnes", "postos_cadastro", "precos_postos", "delitos", "grupos_delito",
          "respostas_pesquisa", "equipes_saude", "complementos_estab", "listas_cnes"]


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns):
    rows = [tuple(norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=sort_key)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, duck_df, limit: int = 5):
    """Empty list when equal; otherwise a few differing row pairs."""
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    left, right = rows_of(spark_df, columns), rows_of(duck_df, columns)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    out = []
    for a, b in zip(left, right):
        if not all(same(x, y) for x, y in zip(a, b)):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out
