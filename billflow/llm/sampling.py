"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every label, chosen by a hash of the id.

    The choice does not depend on row order or partitioning. All labels are sampled in one
    pass; their number must be small, as the driver holds a count for each.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = known.groupBy(label_col).count().collect()
    if not counts:
        return known.limit(0)
    rank = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30))
    # Twice the share that is needed, so that only few rows are ordered.
    shares = {label: min(1.0, 2 * per_label / count + 100 / count) for label, count in counts}
    limits = F.create_map(*[F.lit(part) for label, share in shares.items() for part in (label, int(share * (1 << 30)))])
    in_label = Window.partitionBy(label_col).orderBy(rank, id_col)
    return (known.where(rank <= limits[F.col(label_col)]).withColumn("_place", F.row_number().over(in_label))
            .where(F.col("_place") <= per_label).orderBy(label_col, "_place").drop("_place"))
