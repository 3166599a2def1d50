"""Mirror warehouse tables to an external database over JDBC, for dashboards that cannot query Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenderlake.errors import UsageError
from tenderlake.settings import Settings

MAX_CONNECTIONS = 32
ROWS_PER_INSERT = 100_000


def build_mirror_options(settings: Settings, table: str) -> dict[str, str]:
    """Build JDBC options to truncate and reload a remote table, preserving its column types and sort order."""
    options = {
        "url": settings.require("jdbc_url").jdbc_url,
        "dbtable": f"{settings.database}.{table}",
        "user": settings.jdbc_user,
        "password": settings.jdbc_password,
        "truncate": "true",
        "numPartitions": str(MAX_CONNECTIONS),
        "batchsize": str(ROWS_PER_INSERT),
    }
    return {name: value for name, value in options.items() if value is not None}


def mirror_table(df: DataFrame, settings: Settings, table: str) -> None:
    """Overwrite a remote table directly from the executors. The JDBC driver must be on Spark's classpath.

    Raises ``UsageError`` if the JDBC dialect cannot safely truncate, because Spark would drop the table instead.
    """
    options = build_mirror_options(settings, table)
    dialects = getattr(df.sparkSession._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
    if not dialects.get(options["url"]).isCascadingTruncateTable().contains(False):
        raise UsageError(
            f"Spark cannot truncate {options['dbtable']}: register a JdbcDialect for its database"
        )
    df.write.format("jdbc").options(**options).mode("overwrite").save()
