import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return bag([r.asDict() for r in df.collect()], cols), cols


def duck_bag(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return bag([dict(zip(names, r)) for r in rel.fetchall()], cols)
