"""Least squares with an effect for each value of several columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.operators.common import join_null_safe


def fit_effects(df: DataFrame, y: str, x: str, group: str, effects: Sequence[str], out: str) -> DataFrame:
    """Add ``out``, the fitted value of ``y`` as a constant, a coefficient times ``x`` and
    one free effect for each value of ``group`` and of each of ``effects``.

    ``group`` may have any number of values. Its effects are removed from the
    equations by taking every other term relative to the group's mean, which
    leaves one equation for ``x`` and for each value of the ``effects``; their number
    must be small (months, numbers of rooms). Rows are added up per cell of
    equal group and effects, and each task adds up its groups' equations, so only
    equations reach the driver. NULL is a value like any other in ``group`` and
    ``effects``; ``x`` and ``y`` have no NULLs. Fitted values are unique even where
    single effects are not.
    """
    keys = [group, *effects]
    levels = [df.select(F.lit(i).alias("effect"), F.col(e).cast("string").alias("level")).distinct() for i, e in enumerate(effects)]
    known = [(r["effect"], r["level"]) for part in levels for r in part.collect()]
    place = df.sparkSession.createDataFrame([(*k, i + 1) for i, k in enumerate(known)], "effect int, level string, place int")
    cells = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
                                  F.sum(F.col(x) * F.col(x)).alias("xx"), F.sum(F.col(x) * F.col(y)).alias("xy"))
    for i, effect in enumerate(effects):
        own = place.where(F.col("effect") == i).select("level", F.col("place").alias(f"at{i}"))
        cells = cells.join(F.broadcast(own), F.col(effect).cast("string").eqNullSafe(F.col("level"))).drop("level")
    size, ats = len(known) + 1, [f"at{i}" for i in range(len(effects))]
    number = F.xxhash64(F.col(group).cast("string"), F.col(group).isNull())

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The normal equations of whole groups, which stand together in a task."""
        total, rest = np.zeros((size, size + 1)), None

        def add(cells: pd.DataFrame) -> None:
            n, at = cells["n"].to_numpy(), cells[ats].to_numpy()
            _, code = np.unique(cells["group"].to_numpy(), return_inverse=True)
            # Sums of every term and of y per group; their products by the group's size are taken off.
            sums = np.zeros((code.max() + 1, size + 1))
            np.add.at(sums, (code, 0), cells["x"])
            np.add.at(sums, (code, size), cells["y"])
            total[0, 0] += cells["xx"].sum()
            total[0, size] += cells["xy"].sum()
            for own in at.T:
                np.add.at(sums, (code, own), n)
                np.add.at(total, (0, own), cells["x"])
                np.add.at(total, (own, 0), cells["x"])
                np.add.at(total, (own, size), cells["y"])
                for other in at.T:
                    np.add.at(total, (own, other), n)
            total[:] -= (sums[:, :size] / np.bincount(code, n)[:, None]).T @ sums

        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            open_group = frame["group"] == frame["group"].iloc[-1]
            rest = frame[open_group]
            if not open_group.all():
                add(frame[~open_group])
        if rest is not None:
            add(rest)
            yield pd.DataFrame({"row": np.repeat(np.arange(size), size + 1), "column": np.tile(np.arange(size + 1), size),
                                "value": total.ravel()})

    sorted_cells = cells.select(number.alias("group"), "n", "x", "y", "xx", "xy", *ats).repartition("group").sortWithinPartitions("group")
    summed = sorted_cells.mapInPandas(equations, "row int, column int, value double").groupBy("row", "column").agg(
        F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((size, size + 1))
    matrix[summed["row"], summed["column"]] = summed["value"]
    solved = np.linalg.lstsq(matrix[:, :size], matrix[:, size], rcond=1e-10)[0].tolist()

    fitted = F.col(x) * solved[0]
    for i, effect in enumerate(effects):
        values = df.sparkSession.createDataFrame(
            [(level, solved[j + 1]) for j, (e, level) in enumerate(known) if e == i], f"__level{i} string, __effect{i} double")
        df = df.join(F.broadcast(values), F.col(effect).cast("string").eqNullSafe(F.col(f"__level{i}")))
        fitted = fitted + F.col(f"__effect{i}")
    df = df.withColumn("__part", fitted)
    own = df.groupBy(group).agg(F.avg(F.col(y) - F.col("__part")).alias("__own"))
    return join_null_safe(df, own, [group]).withColumn(out, F.col("__part") + F.col("__own")).drop(
        "__part", "__own", *[f"__{c}{i}" for c in ("level", "effect") for i in range(len(effects))])
