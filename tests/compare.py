"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLE_NAMES = (
    "texts", "medline", "payloads", "triples", "facts", "class_axioms", "rules",
    "senses", "synsets", "pointers", "inflections", "verb_frames", "annotated_tokens", "lexicon_files",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(base_dir, sql):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, base_dir, sql, ordered=False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
    return len(s_rows)
