"""The report table in the database: rerun clean-up, duplicate-load detection and the
content a load or a merge produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.operators.joins import lookup_join
from threadlake.sources.tables import ensure_checkpoint_dir

REPORT_COLUMNS = (
    "label",
    "process_date",
    "created_date",
    "n_tweets",
    "n_conversation",
    "focal_conversation",
    "reply_focal",
    "weekday",
    "loaded_at",
)

VALUE_COLUMNS = ("created_date", "n_tweets", "n_conversation", "focal_conversation", "reply_focal", "weekday")


def gold_rows(gold: DataFrame, label: str, loaded_at=None) -> DataFrame:
    """Gold report rows shaped as report-table rows for one account label."""
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return gold.select(
        F.lit(label).alias("label"),
        "process_date",
        "created_date",
        "n_tweets",
        "n_conversation",
        "focal_conversation",
        "reply_focal",
        "weekday",
        stamp.alias("loaded_at"),
    )


def appended(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table after appending ``rows``, columns matched by name."""
    return table.select(*REPORT_COLUMNS).unionByName(rows.select(*REPORT_COLUMNS))


def merged(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table after replacing every earlier load of the (label, batch) pairs in ``rows``.

    Existing rows with a null batch date never match and stay. The keys of the fresh
    rows are a report-sized table, broadcast after a size check. The rows themselves are
    computed once, for their keys and for the result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    keys = rows.select("label", "process_date").where(F.col("process_date").isNotNull()).distinct()
    kept = lookup_join(table.select(*REPORT_COLUMNS), keys, ["label", "process_date"], "left_anti")
    return kept.unionByName(rows.select(*REPORT_COLUMNS))


def latest_loads(table: DataFrame) -> DataFrame:
    """Per (label, batch, creation date), the distinct rows of the latest load."""
    group = Window.partitionBy(
        F.col("label"), F.col("process_date"), F.col("created_date")
    )
    # A group holds one row per load of one report row: reruns, not data volume.
    return (
        table.withColumn("_latest", F.max("loaded_at").over(group))
        .where(F.col("loaded_at") == F.col("_latest"))
        .select(*REPORT_COLUMNS)
        .distinct()
    )


def duplicate_loads(table: DataFrame) -> DataFrame:
    """Batches loaded more than once, and whether the reloads changed the numbers.

    Loads differ exactly when some distinct value row is missing from some load of the
    batch: a value row present in fewer loads than the batch has.
    """
    loads = table.where(F.col("process_date").isNotNull())
    n_loads = loads.groupBy("label", "process_date").agg(F.count_distinct("loaded_at").alias("n_loads"))
    presence = (
        loads.select("label", "process_date", "loaded_at", *VALUE_COLUMNS)
        .distinct()
        .groupBy("label", "process_date", *VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_in_loads"))
    )
    differ = (
        presence.join(n_loads, ["label", "process_date"])
        .groupBy("label", "process_date")
        .agg(F.max(F.col("_in_loads") < F.col("n_loads")).alias("values_differ"))
    )
    return (
        n_loads.where(F.col("n_loads") > 1)
        .join(differ, ["label", "process_date"], "left")
        .select("label", "process_date", "n_loads", "values_differ")
    )


MEASURE_COLUMNS = ("n_tweets", "n_conversation", "focal_conversation", "reply_focal")


def reconcile(gold: DataFrame, table: DataFrame, label: str) -> DataFrame:
    """Compare Gold recomputed from Silver with the latest loads of one label in the table.

    Only batches present in ``gold`` are compared. Per (process_date, created_date):
    ``status`` is ``match`` when every measure agrees, ``differs`` when some does not,
    ``not_loaded`` when the table lacks the row and ``not_in_lake`` when only the table has
    it; both sides' measures are returned. Gold is computed once, for its batches and for
    the comparison.
    """
    ensure_checkpoint_dir(gold.sparkSession)
    gold = gold.checkpoint()
    batches = gold.select("process_date").distinct()
    loaded = lookup_join(
        latest_loads(table).where((F.col("label") == F.lit(label)) & F.col("process_date").isNotNull()),
        batches,
        ["process_date"],
        "left_semi",
    ).select(
        F.col("process_date").alias("_pd"),
        F.col("created_date").alias("_cd"),
        *[F.col(c).alias(f"loaded_{c}") for c in MEASURE_COLUMNS],
    )
    fresh = gold.select("process_date", "created_date", *MEASURE_COLUMNS)
    joined = fresh.join(
        loaded,
        (F.col("process_date") == F.col("_pd")) & F.col("created_date").eqNullSafe(F.col("_cd")),
        "full",
    )
    same = F.lit(True)
    for c in MEASURE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"loaded_{c}"))
    status = (
        F.when(F.col("_pd").isNull(), F.lit("not_loaded"))
        .when(F.col("process_date").isNull(), F.lit("not_in_lake"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        F.coalesce("process_date", "_pd").alias("process_date"),
        F.when(F.col("process_date").isNull(), F.col("_cd")).otherwise(F.col("created_date")).alias("created_date"),
        status.alias("status"),
        *[x for c in MEASURE_COLUMNS for x in (F.col(c), F.col(f"loaded_{c}"))],
    )
