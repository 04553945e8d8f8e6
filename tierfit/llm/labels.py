"""Read the quality labels used to train the classifier and the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (a ``quality`` of 0 or 1) per ``doc_id``, dropping nulls and ids with conflicting labels."""
    quality = F.col("quality").cast("int")
    labels_by_doc = labels.filter(
        quality.isin(0, 1) & F.col("doc_id").isNotNull()
    ).groupBy("doc_id")
    label_bounds = labels_by_doc.agg(
        F.min(quality).alias("label"), F.max(quality).alias("highest")
    )
    return label_bounds.filter(F.col("label") == F.col("highest")).drop("highest")
