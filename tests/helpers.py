import math
from decimal import Decimal

import duckdb

TABLES = ("connections", "code_book", "text_lines", "count_lines", "skip_patterns", "documents",
          "libsvm_lines", "later_connections")


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
