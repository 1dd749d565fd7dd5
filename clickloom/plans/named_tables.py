"""Publishing the fact table, marts and company dimension as catalog tables for downstream tools."""

import hashlib
import json
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.functions.measures import total
from clickloom.operators.companies import company_dimension
from clickloom.operators.fact import get_date_bounds
from clickloom.operators.marts import content_mart, main_mart
from clickloom.schemas import FACT_DAY
from clickloom.session import DAY_FOLDER_SETTINGS, run_concurrently, tuned
from clickloom.sources.files import Folder
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import scratch_scope
from clickloom.sources.tables import Output, VersionedTable

# Table name -> (transform of the facts, partition column, column summed for the control total or None to count rows).
_TABLES = {
    "fact": (lambda facts: facts, FACT_DAY, None),
    "main_mart": (main_mart, "event_day", "session_starts"),
    "content_mart": (content_mart, "event_day", "pageviews"),
    "company_dimension": (company_dimension, None, None),
}


def named_table_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate initial, interrupted, restarted and repeated publishes, and return the control totals after each."""
    facts = read_input(spark, data_dir, "event_facts")
    root = Output(spark, output_dir).root
    initial_facts = facts.filter(col(FACT_DAY) < get_date_bounds(facts)[1])
    totals = []
    for run, run_facts in {
        "first": initial_facts,
        "stopped": facts,
        "restarted": facts,
        "repeated": facts,
    }.items():
        tables = NamedTables(spark, root)
        publish = tables.stage(run_facts)
        if run != "stopped":
            publish()
        totals += [(run, *row) for row in tables.control_totals()]
    return spark.createDataFrame(
        totals, "run string, table_name string, route string, total long"
    )


class NamedTables(Output):
    """The four catalog tables in one root directory and database. The default database name uses a hash of the root path."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.database = (
            database or f"clickloom_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )

    def stage(self, facts: DataFrame) -> Callable[[], None]:
        """Stage all tables from `facts` without publishing. Return a callback that commits and registers them."""
        tables = {
            name: self.table(name, partition_by)
            for name, (_, partition_by, _) in _TABLES.items()
        }

        def stage_table(name: str) -> Callable[[], None]:
            return tables[name].stage(
                tables[name].arrange(_TABLES[name][0](facts)), replacing=None
            )

        def publish() -> None:
            for commit in commits:
                commit()
            sql_params = {
                "database": self.database,
                "root": Folder(self.spark, self.root).qualified(),
            }
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :root",
                sql_params,
            )
            run_concurrently(
                self.spark,
                *(
                    partial(register, tables[name], f"{self.database}.{name}")
                    for name in tables
                ),
            )

        with scratch_scope(self.spark):
            commits = run_concurrently(
                self.spark, *(partial(stage_table, name) for name in tables)
            )
        return publish

    def control_totals(self) -> list[tuple[str, str, int]]:
        """Compute each table's control total in a new Spark session, both by catalog name and by path."""
        reader_session = self.spark.newSession()
        totals = []
        with tuned(reader_session, DAY_FOLDER_SETTINGS):
            for name, (*_, column) in _TABLES.items():
                catalog_df = reader_session.table(f"{self.database}.{name}")
                parquet_df = reader_session.read.parquet(f"{self.root}/{name}")
                for read_method, df in {
                    "name": catalog_df,
                    "folder": parquet_df,
                }.items():
                    totals.append(
                        df.agg(lit(name), lit(read_method), total(column or lit(1)))
                    )
            return reduce(DataFrame.union, totals).collect()


def register(table: VersionedTable, name: str) -> None:
    """Register a published table in the catalog as an external table if needed, and sync its partitions.

    Raises FileExistsError if the name refers to another location. The existing entry is never dropped.
    """
    spark = table.folder.spark
    if not spark.catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
        )
        schema_ddl = table.read().schema.toNullable().toDDL()
        statement = f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet {partition_clause} LOCATION :path"
        spark.sql(statement, {"name": name, "path": table.folder.qualified()})
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    if (
        "location" not in metadata
        or Folder(spark, metadata["location"]).qualified() != table.folder.qualified()
    ):
        raise FileExistsError(f"{name} already names another table")
    if table.partition_by:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    spark.catalog.refreshTable(name)
