"""A bounded sample of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the hashed id that decides which rows are sampled.
STEPS = 1_000_000


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer; rows without a label are left out.

    The hashed id decides, so the same rows are drawn however they are stored.
    Only the count of each label reaches the driver.
    """
    labelled = rows.where(F.col(label_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(STEPS))
    wanted: Column = F.lit(False)
    for label, n in counts:
        wanted = wanted | ((F.col(label_col) == label) & (draw < max(1, round(STEPS * min(1.0, per_label / n)))))
    return labelled.where(wanted)
