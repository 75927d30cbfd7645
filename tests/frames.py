"""Helpers to compare query results as multisets, with a tolerance for floats."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif hasattr(v, "tolist") and not isinstance(v, (int, float, str)):
                out.append(tuple(v.tolist()))
            elif isinstance(v, pd.Timestamp):
                out.append(v.to_pydatetime().replace(tzinfo=None))
            elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
                out.append(datetime.datetime.combine(v, datetime.time()))
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = normalise(left), normalise(right)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                if hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
                    x, y = str(x), str(y)
                assert x == y, (ra, rb)
