"""Least-squares effects of two crossed factors, such as players and the teams they meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crossed_effects(cells: DataFrame, group: str, many: str, few: str, weight: str, surplus: str, penalty: float) -> DataFrame:
    """The ``effect`` of every ``many`` value, per ``group``, after allowing for the ``few`` values it met.

    Within a group the effects m and f minimise the sum of ``w * (y - m - f)^2`` over all
    observations plus ``penalty`` times the sum of all squared effects. ``cells`` holds one row
    per group, ``many`` and ``few`` value: ``weight`` is the sum of w and ``surplus`` the sum of
    w * y, which is all that the minimum depends on. Keys must not be NULL; ``few`` is text.

    For given f each m has a closed form. Putting it in leaves one equation per ``few`` value.
    Tasks work out their part of these equations, one matrix for each batch of ``many`` values,
    and only their sum, at most the square of the ``few`` values of a group, is solved in one
    place. ``few`` must therefore be a bounded set, say the teams of a league; ``many`` may
    have any size.
    """
    cells = cells.select(group, many, F.col(few).alias("few"), F.col(weight).cast("double").alias("w"), F.col(surplus).cast("double").alias("y"))
    # coefficient of ``other`` in the equation of ``few``; without ``other``, its right-hand side
    equation = f"{group} {cells.schema[group].dataType.simpleString()}, few string, other string, value double"

    def substituted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, rows in batch.groupby(group):
                names, at = np.unique(np.concatenate(rows["few"].to_list()), return_inverse=True)
                weights = np.zeros((len(rows), len(names)))
                weights[np.repeat(np.arange(len(rows)), rows["few"].str.len()), at] = np.concatenate(rows["w"].to_list())
                share = (weights / rows["total"].to_numpy()[:, None]).T
                matrix = share @ weights
                one, other = np.nonzero(matrix)
                yield pd.DataFrame({group: value, "few": names[one], "other": names[other], "value": -matrix[one, other]})
                yield pd.DataFrame({group: value, "few": names, "other": None, "value": -(share @ rows["y"].to_numpy())})

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        right = rows[rows["other"].isna()].set_index("few")["value"]
        left = rows.dropna(subset=["other"]).pivot(index="few", columns="other", values="value").fillna(0.0)
        effects = np.linalg.solve(left.loc[right.index, right.index].to_numpy(), right.to_numpy())
        return pd.DataFrame({group: rows[group].iloc[0], "few": right.index, "f": effects})

    met = cells.groupBy(group, many).agg(
        (F.sum("w") + penalty).alias("total"), F.sum("y").alias("y"), F.collect_list(F.struct("few", "w")).alias("met")
    )
    parts = met.select(group, "total", "y", "met.few", "met.w").mapInPandas(substituted, equation)
    own = cells.groupBy(group, "few").agg((F.sum("w") + penalty).alias("w"), F.sum("y").alias("y"))
    left = own.select(group, "few", F.col("few").alias("other"), F.col("w").alias("value"))
    right = own.select(group, "few", F.lit(None).cast("string").alias("other"), F.col("y").alias("value"))
    equations = left.unionAll(right).unionAll(parts).groupBy(group, "few", "other").agg(F.sum("value").alias("value"))
    effects = equations.groupBy(group).applyInPandas(solved, f"{group} {cells.schema[group].dataType.simpleString()}, few string, f double")
    left_over = F.sum(F.col("y") - F.col("w") * F.col("f")) / (F.sum("w") + penalty)
    return cells.join(effects, [group, "few"]).groupBy(group, many).agg(left_over.alias("effect"))
