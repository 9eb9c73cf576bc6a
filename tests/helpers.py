"""Comparison helpers for the tests."""

import datetime

import numpy as np
import pandas as pd


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, dates as ISO text and arrays as tuples."""
    def cell(v):
        if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
            return None
        if isinstance(v, (pd.Timestamp, datetime.datetime)):
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        if isinstance(v, datetime.date):
            return pd.Timestamp(v).isoformat()
        if isinstance(v, (list, np.ndarray)):
            return tuple(cell(x) for x in v)
        if isinstance(v, (float, np.floating)):
            return round(float(v), 9)
        if isinstance(v, (np.integer,)):
            return int(v)
        if isinstance(v, (np.bool_,)):
            return bool(v)
        return v
    rows = [tuple(cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def rows_of(sdf, columns=None):
    pdf = sdf.toPandas()
    if columns is not None:
        pdf = pdf[columns]
    return canonical(pdf)
