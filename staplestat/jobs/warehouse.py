"""Build the star schema from the wide panel and expose it for SQL queries."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.operators import dashboard, star
from staplestat.operators.feed import REPORT_DDL
from staplestat.operators.panel import with_margin
from staplestat.session import run_concurrently
from staplestat.sources import files, tables
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize
from staplestat.sources.upsert import BUCKET, PartitionedTable

DIMENSIONS = {
    "dim_state": "state_id bigint, state string",
    "dim_commodity": "commodity_id bigint, commodity string",
    "dim_date": "date date, year bigint, month bigint, year_month string",
}
FACTS = "fact_price"
TABLES = {
    **DIMENSIONS,
    FACTS: (
        "date date, state_id bigint, commodity_id bigint, retail_price double, wholesale_price double, "
        "margin_pct double"
    ),
}

_CATALOG_VIEW = """
    CREATE OR REPLACE VIEW {database}.fact_price_view AS
    SELECT date, year, month, year_month, state, commodity, retail_price, wholesale_price, margin_pct
    FROM {database}.fact_price
    JOIN {database}.dim_date USING (date, year_month)
    JOIN {database}.dim_state USING (state_id)
    JOIN {database}.dim_commodity USING (commodity_id)
"""

# Tracks the reports merged into each day, and whether that day existed in the panel.
MERGE_LEDGER = (
    f"state string, commodity string, date date, retail_report {REPORT_DDL}, wholesale_report {REPORT_DDL}, "
    "origin string, year_month string"
)

# A commodity has at most one row per state and day, so this bucket size yields monthly files of a few megabytes.
COMMODITIES_PER_BUCKET = 256
# Maximum number of commodity ids to push down to the Parquet reader, which then skips non-matching pages.
_MAX_PUSHED_IDS = 1000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The star schema stored under an output directory.

    Facts are partitioned by month and commodity bucket, and sorted by commodity within each file. The
    dimensions are Parquet tables, so Spark knows their size and broadcasts them only while they are small.
    """

    spark: SparkSession
    output: str

    def location(self, name: str) -> str:
        return files.join(OutputLayout(self.output).warehouse, name)

    @property
    def facts(self) -> PartitionedTable:
        schema = f"{TABLES[FACTS]}, year_month string"
        sort_columns = ["commodity_id", "state_id", "date"]
        return PartitionedTable(
            self.spark,
            self.location(FACTS),
            schema,
            "year_month",
            ["commodity_id"],
            sort_columns,
        )

    @property
    def merge_ledger(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.location("merge_ledger"),
            MERGE_LEDGER,
            "year_month",
            ["commodity"],
        )

    def table(self, name: str) -> DataFrame:
        return tables.read(self.spark, self.location(name), TABLES[name])

    def open(self) -> star.StarSchema:
        """Load the current state of the tables. Call again after a merge or a rebuild."""
        return star.StarSchema(*self._dimensions(), self.facts.read())

    def selected(self, selections: DataFrame) -> DataFrame:
        """Return the view's rows, once per matching `selection_id`.

        Partition pruning limits the scan to the months and buckets that the selections require.
        """
        dim_state, dim_commodity, dim_date = self._dimensions()
        required_cells = materialize(
            dashboard.required_fact_cells(selections, dim_commodity, dim_date)
        )
        partitions, commodity_ids = run_concurrently(
            self.spark,
            lambda: self.facts.partitions_of(required_cells),
            lambda: [
                commodity_id
                for (commodity_id,) in required_cells.select("commodity_id")
                .distinct()
                .take(_MAX_PUSHED_IDS + 1)
            ],
        )
        facts = self.facts.read(partitions)
        if len(commodity_ids) <= _MAX_PUSHED_IDS:
            facts = facts.filter(F.col("commodity_id").isin(commodity_ids))
        view = star.StarSchema(dim_state, dim_commodity, dim_date, facts).view()
        return dashboard.apply_selections(
            view.select(*dashboard.EXPORT_COLUMNS), selections
        )

    def publish(self, database: str) -> None:
        """Create or replace the tables and the view in a catalog database, for other sessions and BI tools.

        The tables are external, so no data files are moved. Publish again after a merge.
        """
        for name, schema in TABLES.items():
            table = f"{database}.{name}"
            location = files.qualify_path(self.spark, self.location(name))
            partition_ddl = (
                f"year_month string, {BUCKET} int"
                if name == FACTS
                else "added_after bigint"
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            create_sql = f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({partition_ddl}) LOCATION :path"
            self.spark.sql(create_sql, {"path": location})
            self.spark.catalog.recoverPartitions(table)
        self.spark.sql(_CATALOG_VIEW.format(database=database))

    def replace_dimensions(self, panel: DataFrame) -> None:
        def overwrite_dimension(name: str, members: DataFrame) -> None:
            initial_members = members.withColumn("added_after", F.lit(0))
            tables.overwrite(
                initial_members, self.location(name), ["added_after"], rebalance=False
            )

        run_concurrently(
            self.spark,
            lambda: overwrite_dimension(
                "dim_state", star.build_name_dimension(panel, "state")
            ),
            lambda: overwrite_dimension(
                "dim_commodity", star.build_name_dimension(panel, "commodity")
            ),
            lambda: overwrite_dimension("dim_date", star.build_date_dimension(panel)),
        )

    def extend_dimension(self, name: str, members: DataFrame) -> None:
        """Write new members to a partition keyed by the current row count, so a retry overwrites that partition."""
        tables.overwrite(
            members,
            files.join(self.location(name), f"added_after={self.table(name).count()}"),
        )

    def _dimensions(self) -> list[DataFrame]:
        if not all(files.exists(self.spark, self.location(name)) for name in TABLES):
            raise FileNotFoundError(
                f"No warehouse is stored below {self.output}. Build it from a panel first."
            )
        return [self.table(name) for name in DIMENSIONS]


def run_warehouse(
    spark: SparkSession, panel_path: str, output: str, buckets: int | None = None
) -> star.StarSchema:
    """Fully rebuild the star schema under `output` from a wide panel and register it for SQL queries.

    Surrogate keys are reassigned and earlier merges are discarded. `buckets` is the number of buckets per month and
    by default scales with the number of commodities. A merge rewrites only the affected buckets.
    """
    warehouse = Warehouse(spark, output)
    wide_df = with_margin(tables.read(spark, panel_path, tables.PRICE_PANEL))
    outputs = {warehouse.location(name): schema for name, schema in TABLES.items()}
    with logged_run(
        spark,
        OutputLayout(output).run_log,
        "warehouse",
        {str(panel_path): tables.PRICE_PANEL},
        outputs,
    ):
        warehouse.replace_dimensions(wide_df)
        commodities = warehouse.table("dim_commodity")
        buckets = buckets or max(
            1, math.ceil(commodities.count() / COMMODITIES_PER_BUCKET)
        )
        run_concurrently(
            spark,
            lambda: warehouse.merge_ledger.overwrite(
                tables.from_rows(spark, [], MERGE_LEDGER), buckets
            ),
            lambda: warehouse.facts.overwrite(
                star.build_fact_table(
                    wide_df, warehouse.table("dim_state"), commodities
                ),
                buckets,
            ),
        )
    schema = warehouse.open()
    schema.register()
    logger.info("Rows in the warehouse: %s", dict(schema.row_counts().collect()))
    return schema
