"""Row changes expressed as DataFrame operators: keyed upserts, audited merges,
insert-only merges, conditional updates and deletes, and de-duplication.

Merge semantics follow the usual MERGE statement:

* NULL keys never match, so a NULL-keyed row on either side is kept as it is;
* unmatched source rows are all inserted, duplicates included;
* nothing is deleted by an upsert.

All operators are lazy and shuffle only on the merge keys. De-duplication uses
grouped ``min`` over structs, which Spark aggregates partially before the
shuffle, so a key holding a large share of the rows costs one small record per
map task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SRC = "__src_"


def _conform(source: DataFrame, target: DataFrame) -> DataFrame:
    """Cast and order ``source`` columns like ``target`` (missing ones as NULL)."""
    have = set(source.columns)
    cols = []
    for f in target.schema.fields:
        c = F.col(f"`{f.name}`") if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return source.select(cols)


def upsert_latest(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """As ``upsert_all``, but source rows older than the target's row of their key are left out.

    Loading an old delivery again then doesn't undo the corrections of later ones.
    """
    ours = source.select(*[F.col(k).alias(f"new_{k}") for k in keys], F.col(version).alias("new_version"))
    same_key = reduce(Column.__and__, [F.col(k) == F.col(f"new_{k}") for k in keys])
    newer = F.col(version) > F.col("new_version")
    kept = target.join(ours, same_key & ~F.coalesce(newer, F.lit(False)), "left_anti")
    # only the few rows that are newer than their source row meet the source again
    held = target.select(*keys, version).join(ours, same_key & newer, "left_semi")
    held = held.select(*[F.col(k).alias(f"held_{k}") for k in keys], F.col(version).alias("held_version"))
    outdated = reduce(Column.__and__, [F.col(k) == F.col(f"held_{k}") for k in keys], F.col("held_version") > F.col(version))
    return kept.unionByName(_conform(source.join(held, outdated, "left_anti"), target))


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows matched on ``keys`` by the source rows; insert the rest.

    Implemented as an anti join on the keys plus a union, so the target's wide
    rows are never joined, only filtered.
    """
    src = _conform(source, target)
    kept = target.join(src.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(src)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is absent from the target are added."""
    src = _conform(source, target)
    new = src.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(new)


def upsert_audited(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    now: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """Audited merge on ``keys``.

    A match updates ``update_cols`` from the source and sets ``updated_col`` to
    ``now``; other target columns keep their values. A new key is inserted with
    ``created_col = now`` and ``updated_col`` NULL. Unmatched target rows stay.

    Target rows look up their source row, and source rows are compared with the keys that
    were found. A full join would do both at once, but would always shuffle the target.
    """
    src_cols = [c for c in target.columns if c not in (created_col, updated_col)]
    src = _conform(source.select(*[c for c in src_cols if c in source.columns]), target.select(*src_cols))
    s = src.select(*[F.col(f"`{c}`").alias(_SRC + c) for c in src.columns]).withColumn(_SRC + "hit", F.lit(True))
    t = target.withColumn("__tgt_hit", F.lit(True))
    same_key = [F.col(f"`{k}`") == F.col(f"`{_SRC}{k}`") for k in keys]
    found = target.select(*keys).join(s, same_key, "left_semi")
    joined = t.join(s, same_key, "left").unionByName(s.join(found, same_key, "left_anti"), allowMissingColumns=True)
    in_src = F.col(_SRC + "hit").isNotNull()
    in_tgt = F.col("__tgt_hit").isNotNull()
    out = []
    types = {f.name: f.dataType for f in target.schema.fields}
    for c in target.columns:
        if c == created_col:
            v = F.when(in_tgt, F.col(c)).otherwise(now.cast(types[c]))
        elif c == updated_col:
            v = F.when(in_tgt & in_src, now.cast(types[c])).when(in_tgt, F.col(c))
        elif c in update_cols or c in keys:
            v = F.when(in_src, F.col(_SRC + c)).otherwise(F.col(c))
        else:
            v = F.when(in_tgt, F.col(c)).otherwise(F.col(_SRC + c))
        out.append(v.cast(types[c]).alias(c))
    return joined.select(out)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns where ``cond`` is true; conditions and values see the old row."""
    cols = []
    for f in df.schema.fields:
        if f.name in assignments:
            cols.append(F.when(cond, assignments[f.name].cast(f.dataType)).otherwise(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(cols)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order_by``, ties broken by the other columns.

    Aggregated with ``min`` over a struct, so the choice is deterministic and the
    work is combined map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order_by) + rest])
    out = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    return out.select(*[F.col(f"`{c}`") if c in keys else F.col(f"__row.`{c}`").alias(c) for c in df.columns])


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (ties by the other columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order_by) + rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__row.`{c}`").alias(c) for c in df.columns])


def ranked_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct row once, with ``is_first``: whether it is the least row of its key.

    Rows of a key compare by their other columns in the table's order, NULL first.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in keys]
    return df.distinct().withColumn("is_first", F.row_number().over(Window.partitionBy(*keys).orderBy(*rest)) == 1)


def one_row_per_key_or_fail(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """Collapse exact repeats; fail the job if one key holds two different rows.

    Each key keeps the min and max of its other columns; they differ only when
    the key holds different rows. The state per key is two records however many
    repeats there are, and the check runs inside the job that consumes the result.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(list(keys))
    packed = F.struct(*[F.col(f"`{c}`") for c in rest])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("__lo"), F.max(packed).alias("__hi"))
    msg = F.concat(F.lit(f"two different {what} share one key: "), F.to_json(F.struct(*[F.col(k) for k in keys])))
    checked = agg.withColumn(
        "__ok",
        F.when(F.col("__lo").eqNullSafe(F.col("__hi")), F.lit(True)).otherwise(F.raise_error(msg).cast("boolean")),
    )
    return checked.filter(F.col("__ok")).select(
        *[F.col(f"`{c}`") if c in keys else F.col(f"__lo.`{c}`").alias(c) for c in df.columns]
    )
