"""Named views, catalog listing and SQL over them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def register_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def catalog_listing(spark: SparkSession) -> dict[str, list[str]]:
    """Databases of the session catalog and the tables and views visible in the current
    one (metadata only; no data is read)."""
    dbs = [d.name for d in spark.catalog.listDatabases()]
    tables = [t.name for t in spark.catalog.listTables()]
    return {"databases": dbs, "tables": tables}


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str, database: str | None = None) -> DataFrame:
    """Register the views, optionally switch database, log the catalog, and run the SQL."""
    register_views(views)
    if database:
        spark.catalog.setCurrentDatabase(database)
    log.info("catalog: %s", catalog_listing(spark))
    return spark.sql(sql)
