"""Predict which bins will be handled soon. Counts stay valid longest in inactive bins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    some,
    struct,
    when,
)

from bintally.functions.times import elapsed_time
from bintally.models.classifier import Classifier
from bintally.operators.activity import get_distinct_touches
from bintally.workspace.scratch import eager_checkpoint

# Lookback window for each recent-activity feature.
_LOOKBACK_WINDOWS = {f"touches_{days}d": timedelta(days=days) for days in (30, 90, 180)}

FEATURES = ("idle_days", "never_handled", "touches_ever", *_LOOKBACK_WINDOWS)


def predict_reactivation(
    bins: DataFrame, movements: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each bin's ``probability`` of being handled within the horizon after the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are known at the
    cutoff. Later movements are only used to populate ``was_handled`` for evaluation.
    """
    touches = get_distinct_touches(movements.filter(col("ts") < cutoff + horizon), "ts")
    history = touches.groupBy("bin").agg(
        _snapshot_as_of(cutoff - horizon, horizon).alias("then"),
        _snapshot_as_of(cutoff, horizon).alias("now"),
    )
    snapshots = eager_checkpoint(bins.select("bin").join(history, "bin", "left"))
    classifier = Classifier.fit(
        _build_examples(snapshots, "then"), FEATURES, "was_handled"
    )
    return _build_examples(snapshots, "now").select(
        "bin",
        "last_before_ts",
        "was_handled",
        classifier.probability().alias("probability"),
    )


def _snapshot_as_of(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a bin's touches into point-in-time features and a label for the next horizon."""
    ts = col("ts")
    last_touch_ts = F.max(when(ts < as_of, ts))
    return struct(
        last_touch_ts.alias("last_before_ts"),
        elapsed_time(last_touch_ts, lit(as_of), timedelta(days=1)).alias("idle_days"),
        count_if(ts < as_of).alias("touches_ever"),
        *(
            count_if((ts >= as_of - lookback) & (ts < as_of)).alias(name)
            for name, lookback in _LOOKBACK_WINDOWS.items()
        ),
        some((ts >= as_of) & (ts < as_of + horizon)).alias("was_handled"),
    )


def _build_examples(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    return snapshots.select("bin", f"{snapshot_col}.*").withColumns(
        {
            "never_handled": isnull("last_before_ts").cast("int"),
            "was_handled": coalesce("was_handled", lit(False)),
        }
    )
