"""Feature views: one declaration of the features, labels and dimension columns a
model uses, producing both its training rows and its serving rows, so that the two
can never drift apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsight.operators import asof, enrich


@dataclass(frozen=True)
class FeatureView:
    name: str
    version: int
    features: tuple[str, ...]
    dimension_cols: tuple[str, ...] = ()
    label: str = "fraud_label"
    key: str = "cc_num"
    time: str = "datetime"
    tie_break: str = "tid"

    @property
    def columns(self) -> list[str]:
        """Feature columns as the model sees them, by name: features then dimension."""
        return list(self.features) + list(self.dimension_cols)

    def training_rows(self, labels: DataFrame, feature_table: DataFrame, dimension: DataFrame | None = None,
                      start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """Each label row with the newest feature row of its key at or before the
        label time (point in time, never a later row) and the dimension columns of
        its key; optionally only labels with time in [start_ms, end_ms), whose features
        may come from before the range."""
        feats = feature_table.select(self.key, self.time, self.tie_break, *self.features)
        if start_ms is not None:
            labels = labels.where(F.unix_millis(self.time) >= F.lit(int(start_ms)))
        if end_ms is not None:
            labels = labels.where(F.unix_millis(self.time) < F.lit(int(end_ms)))
        rows = asof.point_in_time_join(
            labels, feats, list(self.features), key=self.key, label_time=self.time, feature_time=self.time,
            tie_break=self.tie_break, dimension=dimension if self.dimension_cols else None,
            dimension_cols=list(self.dimension_cols) or None)
        return rows.select(self.key, self.time, self.label, *self.columns)

    def serving_rows(self, feature_table: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
        """Per key, its current features: the newest feature row (greatest time and
        tie-break) with the key's dimension columns, one row per key."""
        latest = asof.latest_per_key(feature_table.select(self.key, self.time, self.tie_break, *self.features),
                                     self.key, (self.time, self.tie_break))
        if self.dimension_cols and dimension is not None:
            latest = enrich.join_profiles(latest, dimension, list(self.dimension_cols), self.key)
        return latest.select(self.key, *self.columns)
