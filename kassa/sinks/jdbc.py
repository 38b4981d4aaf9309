"""Deliver keyed tables to a relational database.

Executors write the rows into a staging table with Spark's JDBC writer, in
insert batches of ``batch_size`` rows; then one set-based statement merges the
staging table into the keyed target. A statement cannot update a key twice,
so callers pass one row per key (the latest version or absolute totals). The
whole delivery is retried up to ``retries`` times; since the merge replaces
rows by key with absolute values, a repeated delivery changes nothing.

Connection settings are parameters; the JDBC driver must be on the classpath.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kassa.schemas import TableLayout

DEFAULT_BATCH_SIZE = 10
DEFAULT_RETRIES = 5


@dataclass(frozen=True)
class JdbcTarget:
    """Where and how to deliver: a JDBC URL, credentials and the SQL dialect of the merge."""

    url: str
    properties: dict = field(default_factory=dict)
    dialect: str = "postgresql"
    batch_size: int = DEFAULT_BATCH_SIZE
    retries: int = DEFAULT_RETRIES
    retry_wait_seconds: float = 0.2


SQL_TYPES = {
    "string": "VARCHAR(255)",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
}


def create_table_sql(layout: TableLayout) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a keyed layout."""
    cols = ", ".join(f"{f.name} {SQL_TYPES[f.dataType.simpleString()]}" for f in layout.schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {layout.name} ({cols}, PRIMARY KEY ({', '.join(layout.key)}))"


def merge_sql(layout: TableLayout, staging: str, dialect: str = "postgresql") -> str:
    """One statement upserting every staging row into the target by key, replacing all other columns."""
    cols = layout.columns
    others = [c for c in cols if c not in layout.key]
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
        return (
            f"INSERT INTO {layout.name} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
            f"ON CONFLICT ({', '.join(layout.key)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in layout.key)
    updates = ", ".join(f"{c} = s.{c}" for c in others)
    return (
        f"MERGE INTO {layout.name} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def _execute(df: DataFrame, target: JdbcTarget, statements: list[str]) -> None:
    """Run statements on the driver through the JVM's JDBC driver manager."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def deliver(rows: DataFrame, layout: TableLayout, target: JdbcTarget, staging_suffix: str = "_staging") -> None:
    """Upsert ``rows`` (one per key) into ``layout.name`` at ``target``."""
    staging = f"{layout.name}{staging_suffix}"
    conformed = rows.select(*layout.columns)
    last_error: Exception | None = None
    for attempt in range(target.retries + 1):
        try:
            _execute(conformed, target, [create_table_sql(layout)])
            (
                conformed.write.mode("overwrite")
                .option("batchsize", target.batch_size)
                .option("truncate", "true")
                .jdbc(target.url, staging, properties=target.properties)
            )
            _execute(conformed, target, [merge_sql(layout, staging, target.dialect)])
            return
        except Exception as err:
            last_error = err
            time.sleep(target.retry_wait_seconds * (attempt + 1))
    raise RuntimeError(f"delivery of {layout.name} failed after {target.retries + 1} attempts") from last_error


def deliver_each_batch(layout: TableLayout, target: JdbcTarget):
    """A ``foreachBatch`` function delivering each micro-batch's keyed rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, layout, target)

    return sink
