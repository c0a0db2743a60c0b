"""Deduplicate posts and comments across collection runs, keeping the latest version of each."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import fits_broadcast
from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import materialize


@dataclass(frozen=True)
class EntitySpec:
    """An entity's key and the columns that order its versions. The version that sorts highest is the latest."""

    key: str
    precedence: tuple[str, ...]


POSTS = EntitySpec(
    "post_id",
    (
        "collected_at",
        "score",
        "num_comments",
        "subreddit",
        "title",
        "created_utc",
        "search_query",
    ),
)
COMMENTS = EntitySpec(
    "comment_id",
    ("collected_at", "score", "body", "author", "parent_id", "post_id", "created_utc"),
)


def _select_versions(df: DataFrame, entity: EntitySpec) -> DataFrame:
    keyed_rows = df.filter(F.col(entity.key).isNotNull())
    return keyed_rows.select(
        entity.key,
        *entity.precedence,
        F.col("collected_at").alias("first_collected_at")
    )


def _reduce_to_latest(versions: DataFrame, entity: EntitySpec) -> DataFrame:
    return (
        versions.groupBy(entity.key)
        .agg(
            F.max(F.struct(*entity.precedence)).alias("current"),
            F.min("first_collected_at").alias("first"),
        )
        .select(entity.key, "current.*", F.col("first").alias("first_collected_at"))
    )


def get_latest_records(df: DataFrame, entity: EntitySpec) -> DataFrame:
    """Return the latest record for each key, with its first collection time. Rows with a null key are dropped."""
    return _reduce_to_latest(_select_versions(df, entity), entity)


def get_latest_values(
    df: DataFrame,
    entity: EntitySpec,
    columns: Sequence[str],
    narrow_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the key and `columns` of each latest record, avoiding a full shuffle of the text tiebreaker columns.

    Versions are first compared by collection time and vote score only. Full rows are read only for keys whose top
    versions tie but differ in a requested column. `narrow_rows` is an optional cheaper copy of `df` for the first pass.
    """
    values = F.struct(*columns).alias("wanted")
    sort_keys = entity.precedence[:2]
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    keyed_rows = (narrow_rows or df).filter(F.col(entity.key).isNotNull())
    # Break ties by both the highest and the lowest hash. The two results match only if all tied versions agree.
    high, low = (
        F.max(F.struct(*sort_keys, tiebreak, values))["wanted"]
        for tiebreak in (digest, F.bitwise_not(digest))
    )
    top = materialize(
        keyed_rows.groupBy(entity.key).agg(
            high.alias("wanted"), (high == low).alias("is_settled")
        )
    )
    resolved = top.filter("is_settled").drop("is_settled")
    tied_keys = top.filter("NOT is_settled").select(entity.key)
    if not tied_keys.isEmpty():
        versions = lookup_join(df, materialize(tied_keys), [entity.key], "left_semi")
        latest = F.max(F.struct(*entity.precedence, values))["wanted"].alias("wanted")
        resolved = resolved.union(materialize(versions.groupBy(entity.key).agg(latest)))
    return resolved.select(entity.key, "wanted.*")


def merge_latest_records(
    target: DataFrame,
    updates: DataFrame,
    entity: EntitySpec,
    raw_batch: DataFrame | None = None,
) -> DataFrame:
    """Upsert `get_latest_records` results into `target`. Update order and duplicates do not affect the result.

    If the update keys are small enough to broadcast, unmatched target rows pass through without a shuffle. With a
    `raw_batch` of collected rows, whose size is not known in advance, all inputs are read once and deduplicated in
    a single shuffle.
    """
    if raw_batch is not None:
        return _reduce_to_latest(
            target.unionByName(updates).unionByName(
                _select_versions(raw_batch, entity)
            ),
            entity,
        )
    keys = updates.select(entity.key)
    if not fits_broadcast(keys):
        return _reduce_to_latest(target.unionByName(updates), entity)
    matched, unmatched = (
        target.join(F.broadcast(keys), entity.key, how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(
        _reduce_to_latest(matched.unionByName(updates), entity)
    )
