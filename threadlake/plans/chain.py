"""The whole chain from fetched pages to the report, for many run dates, resumable after a failure.

Every tracked account has its own data set in the lake. For each run date the chain writes the
data sets' Bronze pages, Silver posts and users and Gold report, and adds the Gold rows to the
report table. A log in the lake holds the finished steps of each date. One Spark job does a
step for all dates that are due; when it fails, halves of them are tried again, until only
the dates at fault are left out. These take no further step until the chain is started again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators.engagement import engagement_report
from threadlake.schemas import SILVER_POST
from threadlake.sinks.lake import existing_paths, read_partitions, touch
from threadlake.sinks.report_table import append_loads, create_report_table, read_report_table
from threadlake.sources import bronze

REPORT_COLUMNS = (
    "label string, account_id string, process_date date, created_date date, n_tweets bigint, n_conversation bigint, "
    "focal_conversation bigint, reply_focal bigint, weekday string"
)


class ChainError(RuntimeError):
    """Some run dates did not get through; ``failed`` has the step and the error of each."""

    def __init__(self, failed: dict[dt.date, tuple[str, Exception]]):
        super().__init__("; ".join(f"{day}: {step} failed: {str(error):.300}" for day, (step, error) in sorted(failed.items())))
        self.failed = failed


@dataclass(frozen=True)
class DataSet:
    """A tracked account with the label of its searches; ``name`` is its folder in every layer."""

    label: str | None
    account_id: str

    @property
    def name(self) -> str:
        return self.account_id if self.label is None else f"{self.account_id}-{self.label}"


def tracked_data_sets(queries: DataFrame) -> list[DataSet]:
    """The distinct (label, account) of the tracked searches that have an account."""
    rows = queries.where(F.col("account_id").isNotNull()).select("label", "account_id").distinct().collect()
    return [DataSet(r["label"], r["account_id"]) for r in sorted(rows, key=lambda r: (r["account_id"], r["label"] or ""))]


class Chain:
    """Steps of the chain over the lake at ``root``.

    ``pages`` has one row per fetched page: account_id and label of its search, extract_date and body.
    """

    def __init__(self, pages: DataFrame, data_sets: Sequence[DataSet], root: str):
        self.spark: SparkSession = pages.sparkSession
        self.data_sets = list(data_sets)
        self.root = root
        self.report_table = os.path.join(root, "report")
        named = F.concat_ws("-", "account_id", "label")
        self.pages = pages.where(named.isin([d.name for d in self.data_sets])).withColumn("data_set", named)
        self.steps: list[tuple[str, Callable[[list[dt.date]], None]]] = [
            ("bronze", self.land), ("silver_posts", self.flatten_posts), ("silver_users", self.flatten_users),
            ("gold", self.summarise), ("report", self.publish),
        ]

    def _layer(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _replace(self, rows: DataFrame, layer: str, fmt: str = "parquet") -> None:
        """Write ``rows`` by data set and run date, replacing what these had."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("data_set", "process_date").format(fmt).save(self._layer(layer))

    def _parsed(self, days: list[dt.date]) -> DataFrame:
        lines = read_partitions(self.spark, self._layer("bronze"), "value string, data_set string, process_date date", fmt="text")
        chosen = lines.where(F.col("process_date").isin(days))
        return bronze.parse_lines(chosen.withColumnsRenamed({"value": "body", "process_date": "extract_date"}))

    def land(self, days: list[dt.date]) -> None:
        """Bronze: the pages as JSON Lines."""
        due = self.pages.where(F.col("extract_date").isin(days) & (F.col("body") != ""))
        self._replace(due.select("data_set", F.col("extract_date").alias("process_date"), F.col("body").alias("value")), "bronze", "text")

    def flatten_posts(self, days: list[dt.date]) -> None:
        self._replace(bronze.silver_posts(self._parsed(days), keep=("data_set",)), "silver_posts")

    def flatten_users(self, days: list[dt.date]) -> None:
        self._replace(bronze.silver_users(self._parsed(days), keep=("data_set",)), "silver_users")

    def summarise(self, days: list[dt.date]) -> None:
        """Gold: each data set's daily engagement report about its own account."""
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SILVER_POST.fields)}, data_set string, process_date date"
        posts = read_partitions(self.spark, self._layer("silver_posts"), schema).where(F.col("process_date").isin(days))
        report = engagement_report(posts, [(d.label, d.account_id) for d in self.data_sets], ["data_set", "process_date"])
        self._replace(report.where(F.concat_ws("-", "account_id", "label") == F.col("data_set")), "gold")

    def publish(self, days: list[dt.date]) -> None:
        """Add the Gold of each run date to the report table, whole or not at all."""
        if not existing_paths(self.spark, self.report_table):
            create_report_table(self.spark.createDataFrame([], REPORT_COLUMNS), self.report_table)
        gold = read_partitions(self.spark, self._layer("gold"), f"{REPORT_COLUMNS}, data_set string")
        append_loads(gold.where(F.col("process_date").isin(days)).withColumn("run", F.col("process_date")), self.report_table, load="run")

    def _log(self, step: str, day: dt.date | str) -> str:
        return os.path.join(self.root, "log", f"{day}.{step}")

    def finished(self, step: str) -> set[dt.date]:
        """The run dates whose ``step`` is done, by the log."""
        return {dt.date.fromisoformat(os.path.basename(p)[:10]) for p in existing_paths(self.spark, self._log(step, "*"))}

    def _attempt(self, name: str, step: Callable[[list[dt.date]], None], days: list[dt.date]) -> dict[dt.date, tuple[str, Exception]]:
        try:
            step(days)
        except Exception as error:  # of any kind: it is reported for the dates at fault
            if len(days) == 1:
                return {days[0]: (name, error)}
            middle = len(days) // 2
            return self._attempt(name, step, days[:middle]) | self._attempt(name, step, days[middle:])
        for day in days:
            touch(self.spark, self._log(name, day))
        return {}

    def run(self, days: Sequence[dt.date]) -> DataFrame:
        """Take every run date through the steps that it has not finished, and return the report table.

        Raises ``ChainError`` after the last step if some dates failed.
        """
        failed: dict[dt.date, tuple[str, Exception]] = {}
        for name, step in self.steps:
            due = sorted(set(days) - failed.keys() - self.finished(name))
            if due:
                failed |= self._attempt(name, step, due)
        if failed:
            raise ChainError(failed)
        return read_report_table(self.spark, self.report_table)
