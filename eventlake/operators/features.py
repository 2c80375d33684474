"""Feature-view operators: projection, latest values, incremental snapshots,
point-in-time retrieval and online lookup.

"Newest" is the greatest ``(event_time, created, tie_breaker)`` with NULL
lowest; every feature of a result comes from that one row.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.contract import USER_ACTIVITY_VIEW, FeatureView


def feature_view_rows(silver: DataFrame, view: FeatureView = USER_ACTIVITY_VIEW) -> DataFrame:
    """Rows with an entity key and an event time, projected onto the view's columns."""
    return silver.where(F.col(view.entity).isNotNull() & F.col(view.event_time).isNotNull()).select(*view.columns)


def _value_columns(view: FeatureView) -> list[str]:
    return [c for c in view.columns if c != view.entity]


def _newness(view: FeatureView, prefix: str = "") -> Column:
    """Sort key of a feature row: the view's order, then the features for a total order."""
    cols = view.order_columns + [c for c in view.features if c not in view.order_columns]
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def in_range(view: FeatureView, start: datetime | None, end: datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(view.event_time) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(view.event_time) < F.lit(end).cast("timestamp"))
    return cond


def latest_features(rows: DataFrame, view: FeatureView = USER_ACTIVITY_VIEW, start: datetime | None = None,
                    end: datetime | None = None) -> DataFrame:
    """Newest row per entity among ``rows`` with ``start <= event_time < end``.

    A ``max_by`` aggregate, so copies of a hot entity combine map-side.
    """
    values = _value_columns(view)
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), _newness(view)).alias("_row")
    return (
        rows.where(in_range(view, start, end))
        .groupBy(view.entity)
        .agg(picked)
        .select(view.entity, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def materialize_incremental(rows: DataFrame, snapshot: DataFrame, since: datetime, end: datetime,
                            view: FeatureView = USER_ACTIVITY_VIEW, overlap: timedelta = timedelta(0)) -> DataFrame:
    """Fold rows of ``[since - overlap, end)`` into ``snapshot``; an older row never replaces a newer one.

    An ``overlap`` re-reads the tail of the previous range so events that
    landed late are folded in; re-reading is safe because the newest row wins.
    """
    fresh = rows.where(in_range(view, since - overlap, end)).select(*view.columns)
    return latest_features(snapshot.select(*view.columns).unionByName(fresh), view)


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


def requested_rows(features: DataFrame, entities: DataFrame, view: FeatureView, entity_time: str) -> DataFrame:
    """Feature rows that some entity row can reach: its key, from one TTL before the first to the last time.

    The two times are looked up first (one row), so the filter on them prunes the feature scan.
    """
    asked = entities.where(F.col(view.entity).isNotNull() & F.col(entity_time).isNotNull())
    first, last = asked.agg(F.min(_micros(F.col(entity_time))), F.max(_micros(F.col(entity_time)))).first()
    if first is None:
        return features.where(F.lit(False))
    start = F.timestamp_micros(F.lit(first)) - F.lit(view.ttl)
    within = features.where(F.col(view.event_time).between(start, F.timestamp_micros(F.lit(last))))
    return within.join(asked.select(view.entity).distinct(), view.entity, "left_semi")


def point_in_time_join(entities: DataFrame, features: DataFrame, view: FeatureView = USER_ACTIVITY_VIEW,
                       entity_time: str = "event_timestamp", entity_key: str = "request_id",
                       bucket: timedelta = timedelta(hours=1)) -> DataFrame:
    """Attach to each entity row the newest feature row with ``t - ttl <= event_time <= t``.

    Time is cut into buckets.  Within the entity row's own bucket an as-of
    window runs over ``(entity, bucket)``; each earlier bucket reachable within
    the TTL contributes its single newest row, precomputed per
    ``(entity, bucket)`` and fetched by an equi-join.  No window ever spans a
    whole entity and no entity-by-feature pairs are formed.  Every entity row
    is kept (NULL keys get NULL features); ``entity_key`` must be unique.
    """
    key = view.entity
    bucket_us = int(bucket.total_seconds() * 1_000_000)
    ttl_us = int(view.ttl.total_seconds() * 1_000_000)
    reach = math.ceil(ttl_us / bucket_us)
    values = _value_columns(view)
    feature_struct = F.struct(*[F.col(c) for c in values])

    feats = requested_rows(features, entities, view, entity_time).select(*view.columns).withColumn(
        "_b", F.floor(_micros(F.col(view.event_time)) / F.lit(bucket_us)).cast("long")
    )
    ents = entities.select(F.col(entity_key), F.col(key), F.col(entity_time))
    keyed = ents.where(F.col(key).isNotNull()).withColumn(
        "_b", F.floor(_micros(F.col(entity_time)) / F.lit(bucket_us)).cast("long")
    )

    # Own bucket: union features (kind 0) and entity rows (kind 1); at equal
    # times features sort first, so the bound is inclusive.
    # Same total order as ``_newness``: the view's order, then the features.
    order_cols = [c for c in view.order_columns + list(view.features) if c != view.event_time]
    order_cols = list(dict.fromkeys(order_cols))
    own_rows = feats.join(keyed.select(key, "_b").distinct().hint("merge"), [key, "_b"], "left_semi")
    feature_side = own_rows.select(
        key, "_b", F.col(view.event_time).alias("_t"), F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_o_{c}") for c in order_cols],
        feature_struct.alias("_feat"),
        F.lit(None).cast(ents.schema[entity_key].dataType).alias(entity_key),
    )
    entity_side = keyed.select(
        key, "_b", F.col(entity_time).alias("_t"), F.lit(1).alias("_kind"),
        *[F.lit(None).cast(feats.schema[c].dataType).alias(f"_o_{c}") for c in order_cols],
        F.lit(None).cast(feature_struct_type(feats, values)).alias("_feat"),
        F.col(entity_key),
    )
    w = (
        Window.partitionBy(key, "_b")
        .orderBy("_t", "_kind", *[f"_o_{c}" for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    own = (
        feature_side.unionByName(entity_side)
        .withColumn("_cand", F.last("_feat", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select(entity_key, key, F.col("_t").alias(entity_time), "_cand")
    )

    # Earlier buckets: newest row per (entity, bucket), reached by an equi-join.  Both sides
    # shuffle: Spark judges the reached buckets by the size of the entity rows, many times
    # too small, and would broadcast them all through the driver.
    newest = feats.groupBy(key, "_b").agg(F.max_by(feature_struct, _newness(view)).alias("_cand"))
    reached = keyed.select(
        entity_key, key, entity_time,
        F.explode(F.sequence(F.col("_b") - F.lit(reach), F.col("_b") - F.lit(1))).alias("_b"),
    )
    earlier = reached.hint("merge").join(newest, [key, "_b"]).where(
        _micros(F.col(f"_cand.{view.event_time}")) >= _micros(F.col(entity_time)) - F.lit(ttl_us)
    ).select(entity_key, key, entity_time, "_cand")

    # Rows without a key keep NULL features; one aggregate per entity row
    # picks the newest candidate and carries the entity columns along.
    unkeyed = ents.where(F.col(key).isNull()).select(
        entity_key, key, entity_time, F.lit(None).cast(own.schema["_cand"].dataType).alias("_cand")
    )
    best = (
        own.unionByName(earlier)
        .unionByName(unkeyed)
        .groupBy(entity_key)
        .agg(
            F.any_value(key).alias(key),
            F.any_value(entity_time).alias(entity_time),
            F.max_by("_cand", _newness(view, "_cand.")).alias("_best"),
        )
    )
    return best.select(entity_key, key, entity_time, *[F.col(f"_best.{c}").alias(c) for c in values])


def feature_struct_type(df: DataFrame, columns: list[str]):
    return df.select(F.struct(*[F.col(c) for c in columns]).alias("s")).schema["s"].dataType


def lookup_features(keys: DataFrame, snapshot: DataFrame, view: FeatureView = USER_ACTIVITY_VIEW,
                    as_of: datetime | None = None) -> DataFrame:
    """Current snapshot features for each key row; misses, NULL keys and (with ``as_of``) expired rows give NULL."""
    live = snapshot
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp") - F.lit(view.ttl)
        live = live.where(F.col(view.event_time) >= cutoff)
    values = [c for c in live.columns if c != view.entity]
    joined = keys.join(live.select(view.entity, *values), view.entity, "left")
    return joined.select(*keys.columns, *values)
