"""Two-way fixed effects regression (subject and period) that scales to very many subjects.

Demeaning each subject's values removes its effect exactly. That leaves normal equations in the
period effects alone, which Spark aggregates over all subjects. Only the period-by-period system is
collected and solved on the driver, and its size does not depend on the number of subjects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
)

from marginbook.storage.scratch import materialize

# 200 years of monthly periods; at this limit the normal equations take 46 MB.
MAX_PERIODS = 2_400


def fit_period_effects(observations: DataFrame) -> DataFrame:
    """Fit ``value`` as the sum of a ``subject`` effect and a ``period`` effect.

    ``observations`` has one row per subject and period, and ``period`` is a string column. The
    result has each ``period``, its number of ``subjects`` and its ``effect``. The effect is 0 in
    the base period (the one with the most subjects, the first on a tie) and null in periods that
    are not connected to the base through shared subjects.
    """
    histories = observations.groupBy("subject").agg(
        collect_list(struct("period", "value")).alias("cells"),
        avg("value").alias("mean"),
    )
    histories = materialize(histories.drop("subject"), "histories")
    period_rows = (
        histories.select(explode("cells.period")).distinct().take(MAX_PERIODS + 1)
    )
    if len(period_rows) > MAX_PERIODS:
        raise ValueError(f"cannot fit more than {MAX_PERIODS} periods")
    periods = sorted(row[0] for row in period_rows)

    period_weights = transform(
        lit(periods).cast("array<string>"),
        lambda period: array_contains("cells.period", period).cast("double")
        / size("cells"),
    )
    equations = (
        histories.withColumn("presence", array_to_vector(period_weights))
        .select("mean", "presence", inline("cells"))
        .groupBy("period")
        .agg(
            count("*").alias("subjects"),
            F.sum(col("value") - col("mean")).alias("deviation"),
            Summarizer.sum(col("presence")).alias("overlap"),
        )
        .collect()
    )
    equations.sort(key=lambda row: row.period)
    subject_counts = np.array([row.subjects for row in equations], dtype=np.int64)
    overlap = np.array([row.overlap.toArray() for row in equations])
    effects = _solve_normal_equations(
        subject_counts, overlap, np.array([row.deviation for row in equations])
    )
    columns = {
        "period": pa.array(periods, pa.string()),
        "subjects": subject_counts,
        "effect": pa.array(effects, mask=np.isnan(effects)),
    }
    return observations.sparkSession.createDataFrame(pa.table(columns))


def _solve_normal_equations(
    subject_counts: np.ndarray, overlap: np.ndarray, deviation: np.ndarray
) -> np.ndarray:
    """Solve the normal equations for the periods connected to the base; the others get NaN."""
    effects = np.full(len(subject_counts), np.nan)
    if not len(subject_counts):
        return effects
    base_index = int(np.argmax(subject_counts))
    connected = frontier = np.arange(len(subject_counts)) == base_index
    while frontier.any():
        frontier = (overlap[frontier] > 0).any(axis=0) & ~connected
        connected = connected | frontier
    free_indices = np.flatnonzero(
        connected & (np.arange(len(subject_counts)) != base_index)
    )
    normal_matrix = np.diag(subject_counts) - overlap
    effects[base_index] = 0.0
    effects[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], deviation[free_indices]
    )
    return effects
