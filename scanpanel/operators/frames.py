"""Helpers for grouped Python stages: typed output frames and spread input.

Arrow needs a concrete type for every output column even when a group
yields no rows, so grouped functions build their output through here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame

_PANDAS = {"string": "object", "int": "int32", "bigint": "int64", "double": "float64", "boolean": "bool"}


def typed_frame(rows: Sequence[Mapping], schema: str) -> pd.DataFrame:
    """Frame with the columns of a DDL schema string such as 'a string, b double'."""
    spec = [part.strip().split() for part in schema.split(",") if part.strip()]
    names = [s[0] for s in spec]
    if not rows:
        return pd.DataFrame({n: pd.Series([], dtype=_PANDAS.get(t, "object")) for n, t in spec})
    pdf = pd.DataFrame(list(rows), columns=names)
    for n, t in spec:
        if t in ("double",):
            pdf[n] = pd.to_numeric(pdf[n], errors="coerce").astype("float64")
        elif t in ("int", "bigint") and pdf[n].notna().all():
            pdf[n] = pdf[n].astype(_PANDAS[t])
    return pdf


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition df by keys into the session's shuffle partition count.

    For grouped Python stages whose cost is CPU per group, not bytes: AQE
    sizes partitions by bytes and would merge a small input (short series,
    say) into one task that then runs every group in turn.  A repartition
    with an explicit count is left as it is, and later windows and grouped
    stages on the same keys reuse it without another shuffle.
    """
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    try:
        parts = int(conf)
    except (TypeError, ValueError):
        parts = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parts, 1), *keys)
