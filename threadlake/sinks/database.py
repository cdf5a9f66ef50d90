"""Loading Gold report rows into a relational database over JDBC.

The target table must already exist; it is never created. Columns are matched by name.
The password is read from an environment variable named by the caller, so it appears in
no option string, argument list or log line of this code.

- ``append_rows``: one JDBC write from a single partition, which Spark runs as one
  transaction: either every row is inserted or, on failure, none is and the error is
  raised. Report-sized row sets only.
- ``replace_rows``: rows are first written in parallel to a fresh staging table; then
  one transaction on the Spark driver's connection deletes the earlier loads of the same keys,
  inserts the staged rows and commits, or rolls back and raises. The staging table is
  dropped afterwards.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_properties(user: str, password_env: str, driver: str | None = None) -> dict[str, str]:
    """JDBC properties with the password taken from the environment variable ``password_env``."""
    props = {"user": user, "password": os.environ.get(password_env, "")}
    if driver:
        props["driver"] = driver
    return props


def table_columns(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> list[str]:
    """Columns of an existing table; raises when the table does not exist."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties)
    return probe.columns


def _by_name(df: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in df.columns if c.lower() not in {t.lower() for t in target_cols}]
    if missing:
        raise ValueError(f"columns not in the target table: {missing}")
    return df.select(*[lower[t.lower()] for t in target_cols if t.lower() in lower])


def empty_strings_as_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into nulls in every string column, as a text bulk load would."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str], empty_as_null: bool = False
) -> None:
    """Append ``df`` to an existing table in one transaction, columns matched by name."""
    spark = df.sparkSession
    if empty_as_null:
        df = empty_strings_as_null(df)
    rows = _by_name(df, table_columns(spark, url, table, properties))
    rows.repartition(1).write.jdbc(url, table, mode="append", properties=properties)


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str],
) -> None:
    """Replace the table's rows sharing ``keys`` values with ``df``, all in one transaction."""
    spark = df.sparkSession
    target_cols = table_columns(spark, url, table, properties)
    rows = _by_name(df, target_cols)
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(rows.columns)
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    jvm = spark.sparkContext._jvm
    if properties.get("driver"):
        jvm.java.lang.Class.forName(properties["driver"])
    java_props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        # Parallel write of the fresh rows into a staging table this call creates.
        rows.write.jdbc(url, staging, mode="errorifexists", properties=properties)
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})")
            stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        try:
            conn.setAutoCommit(True)
            drop = conn.createStatement()
            try:
                drop.executeUpdate(f"DROP TABLE {staging}")
            except Exception:
                pass  # the staging write failed before creating the table
            finally:
                drop.close()
        finally:
            conn.close()
