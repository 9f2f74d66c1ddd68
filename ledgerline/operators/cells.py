"""Versioned cells of a wide-column store, replayed from its mutation log.

A cell is ``(table_name, row_key, family, qualifier)``; a version is a cell
and a timestamp ``ts``.  The log holds ``put``, ``delete_row`` and
``delete_latest`` mutations in apply order ``mutation_seq``.  A replay
applies, as one batch: all puts (a later put at the same version replaces the
earlier one), then the row deletes (every version of the row at or before the
delete's ts), then the column deletes in log order (the version with exactly
the delete's ts, or without a ts the newest remaining one), and last the
retention limit of each family.

Everything is a set operation on DataFrames.  Aggregations are partial
before the shuffle, so a row key holding a large share of the log costs one
partial row per task.  Only the column deletes need log order; they replay an
array of the affected cell's deletes over the versions these can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import SCHEMAS
from ledgerline.sources.versions import PART, Load, VersionedTables

CELL = ["table_name", "row_key", "family", "qualifier"]
VERSION = CELL + ["ts"]
ROW = ["table_name", "row_key"]

#: Versions a family keeps when its limit is unset (the store's default).
DEFAULT_MAX_VERSIONS = 1
#: Parts of a stored cell table that are read and rewritten on their own.
STORE_BUCKETS = 64


def apply_puts(mutations: DataFrame) -> DataFrame:
    """One row per version: the value and ``mutation_seq`` of the last put
    written at that version."""
    puts = mutations.where(F.col("kind") == "put")
    latest = puts.groupBy(*VERSION).agg(
        F.max_by(F.struct("value", "mutation_seq"), "mutation_seq").alias("_p"))
    return latest.select(*VERSION, "_p.value", "_p.mutation_seq")


def apply_row_deletes(versions: DataFrame, mutations: DataFrame) -> DataFrame:
    """Drop every version of a row whose ts is at or before some row delete
    of that row, whatever the order in the log.  A version without a ts is at no
    time before a delete and stays."""
    deletes = (mutations.where((F.col("kind") == "delete_row") & F.col("ts").isNotNull())
               .groupBy(*ROW).agg(F.max("ts").alias("_del_ts")))
    joined = versions.join(deletes, ROW, "left")
    return joined.where(F.col("_del_ts").isNull() | F.col("ts").isNull()
                        | (F.col("ts") > F.col("_del_ts"))).drop("_del_ts")


def _remaining(alive: Column, deletes: Column) -> Column:
    """The timestamps of ``alive`` left after ``deletes`` (structs with a
    ``ts``, in log order): each removes its own ts, or the newest remaining
    one when it has none."""
    def step(left: Column, delete: Column) -> Column:
        gone = F.coalesce(delete["ts"], F.array_max(left))
        return F.when(gone.isNull(), left).otherwise(F.array_remove(left, gone))
    return F.aggregate(deletes, alive, step)


def apply_column_deletes(versions: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply ``delete_latest`` mutations in log order.

    Only the cells that have such deletes are looked at, and of each only the
    versions a delete can reach: the ``k`` newest (``k`` = the cell's number
    of deletes, since each delete removes at most one version) plus those
    named exactly by a delete.  Those few rows per cell are replayed in order
    and the removed versions are anti-joined away.
    """
    deletes = (mutations.where(F.col("kind") == "delete_latest")
               .select(*CELL, "ts", F.col("mutation_seq").alias("_seq")))
    per_cell = deletes.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k"))
    # The most deletes any cell has: a literal bound lets Spark keep only
    # that many newest versions per cell in each task before the shuffle.
    reach = per_cell.agg(F.max("_k")).first()[0] or 0
    touched = versions.join(per_cell, CELL, "inner")
    newest_first = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    within_reach = (touched.withColumn("_rank", F.row_number().over(newest_first))
                    .where(F.col("_rank") <= F.lit(int(reach)))
                    .where(F.col("_rank") <= F.col("_k")).select(*VERSION))
    named = versions.join(deletes.select(*VERSION).where(F.col("ts").isNotNull()).distinct(),
                          VERSION, "left_semi").select(*VERSION)
    candidates = within_reach.unionByName(named).distinct()
    # A version without a timestamp can be neither named nor ranked newest:
    # collect_list leaves it out.
    in_reach = candidates.groupBy(*CELL).agg(F.collect_list("ts").alias("_alive"))
    in_order = deletes.groupBy(*CELL).agg(F.sort_array(F.collect_list(F.struct("_seq", "ts"))).alias("_deletes"))
    removed = in_reach.join(in_order, CELL).select(*CELL, F.explode(F.array_except(
        "_alive", _remaining(F.col("_alive"), F.col("_deletes")))).alias("ts"))
    return versions.join(removed, VERSION, "left_anti")


def apply_retention(versions: DataFrame, families: DataFrame) -> DataFrame:
    """Keep per cell the newest ``max_versions`` versions of its family
    (1 when the family is unlisted or its limit is NULL)."""
    limits = families.select("table_name", "family", "max_versions").dropDuplicates(["table_name", "family"])
    largest = limits.agg(F.max("max_versions")).first()[0] or DEFAULT_MAX_VERSIONS
    largest = max(int(largest), DEFAULT_MAX_VERSIONS)
    with_limit = versions.join(limits, ["table_name", "family"], "left").withColumn(
        "_limit", F.coalesce(F.col("max_versions"), F.lit(DEFAULT_MAX_VERSIONS)))
    newest_first = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    ranked = with_limit.withColumn("_rank", F.row_number().over(newest_first))
    # The literal bound lets Spark cut each cell to `largest` rows before the
    # full window is computed; the per-family bound then applies exactly.
    kept = ranked.where(F.col("_rank") <= largest).where(F.col("_rank") <= F.col("_limit"))
    return kept.drop("max_versions", "_limit", "_rank")


def replay(mutations: DataFrame, families: DataFrame, scratch: str | None = None) -> DataFrame:
    """Every version still visible after applying the whole log.

    With ``scratch`` (a folder on shared storage) the versions left after
    puts and row deletes are written there once and read back, so the
    column-delete step, which looks at them three times, does not recompute
    them from the log.
    """
    versions = apply_row_deletes(apply_puts(mutations), mutations)
    if scratch:
        versions.write.mode("overwrite").parquet(f"{scratch}/versions")
        versions = versions.sparkSession.read.parquet(f"{scratch}/versions")
    versions = apply_column_deletes(versions, mutations)
    return apply_retention(versions, families).select(*VERSION, "value")


def compact(mutations: DataFrame) -> DataFrame:
    """A shorter log that stands for ``mutations``, whatever comes after them.

    Of the puts at one version only the last is kept, and none that a row delete covers; of a
    row's deletes only the newest.  Column deletes all stay, as they apply to the
    versions left at the end.
    """
    columns = mutations.columns
    puts = apply_row_deletes(apply_puts(mutations), mutations).withColumn("kind", F.lit("put"))
    rows = (mutations.where("kind = 'delete_row' AND ts IS NOT NULL").groupBy(*ROW)
            .agg(F.max("ts").alias("ts"), F.max("mutation_seq").alias("mutation_seq"))
            .withColumns({"kind": F.lit("delete_row"), **{c: F.lit(None).cast("string") for c in ("family", "qualifier", "value")}}))
    cells = mutations.where("kind = 'delete_latest'")
    return puts.select(columns).unionByName(rows.select(columns)).unionByName(cells)


def apply_to_store(store: VersionedTables, mutations: DataFrame, families: DataFrame,
                   buckets: int = STORE_BUCKETS) -> None:
    """Apply the next part of the mutation log to a stored cell table.

    Rows are dealt to buckets by key.  Only the buckets that ``mutations`` touch are read and
    written: each keeps its compacted log and the cells visible after it.
    ``buckets`` must stay the same for a store.
    """
    def bucket(rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.xxhash64(*ROW), F.lit(buckets)).cast("string"))

    touched = [r[0] for r in bucket(mutations).select(PART).distinct().collect()]
    if not touched:
        return
    load = Load(store)
    before = store.read("log", SCHEMAS["cell_mutations"], touched)
    log = load.write("log", bucket(compact(before.unionByName(mutations))), touched)
    load.write("cells", bucket(replay(log, families)), touched)
    load.commit()


def stored_cells(store: VersionedTables) -> DataFrame:
    """Every visible version of a table kept by :func:`apply_to_store`."""
    return store.read("cells", "table_name STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")


def latest_cells(versions: DataFrame) -> DataFrame:
    """The newest version of every cell (what a plain read returns)."""
    # Versions with a timestamp rank above one without.
    newest = versions.groupBy(*CELL).agg(
        F.max(F.struct(F.col("ts").isNotNull().alias("_has_ts"), "ts", "value")).alias("_n"))
    return newest.select(*CELL, "_n.ts", "_n.value")


def cell_history(versions: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest versions of every cell, ``version_rank`` 1 = newest."""
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    return (versions.withColumn("version_rank", F.row_number().over(w))
            .where(F.col("version_rank") <= n)
            .select(*CELL, F.col("version_rank").cast("int").alias("version_rank"), "ts", "value"))


def cells_to_rows(latest: DataFrame) -> DataFrame:
    """Each row as a map qualifier -> value, families dropped.

    When two families hold the same qualifier, the family last in byte order
    wins (resolved before the map is built, which rejects duplicate keys).
    A cell without a qualifier cannot be a map entry and is left out.
    """
    named = latest.where(F.col("qualifier").isNotNull())
    pick = F.max(F.struct(F.col("family").isNotNull().alias("_has_family"), "family", "value"))
    per_qualifier = named.groupBy(*ROW, "qualifier").agg(pick["value"].alias("value"))
    return per_qualifier.groupBy(*ROW).agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("fields"))


def rows_to_cells(df: DataFrame, key: str, family: str, fields: Iterable[str]) -> DataFrame:
    """Store each field of a record as a cell ``(row_key, family, qualifier,
    value)`` with the field's text unchanged."""
    fields = list(fields)
    stacked = df.select(F.col(key).alias("row_key"), *[F.col(f).cast("string").alias(f) for f in fields])
    return (stacked.unpivot("row_key", fields, "qualifier", "value")
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def for_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of the store, or of its mutation log, whose ``row_key`` is in ``keys``."""
    return rows.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def read_columns(versions: DataFrame, columns: Sequence[tuple[str, str]] | None = None, n: int = 1) -> DataFrame:
    """The newest ``n`` versions of the chosen ``(family, qualifier)`` columns;
    without a list, of all columns.  Cells without a value give no row."""
    if columns is not None:
        chosen = F.lit(False)
        for family, qualifier in columns:
            chosen = chosen | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
        versions = versions.where(chosen)
    return latest_cells(versions) if n == 1 else cell_history(versions, n)
