"""Publish the dashboard datasets as tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from airstrata.analytics import dashboards
from airstrata.operators.keyed import union_all
from airstrata.session import run_concurrently
from airstrata.sources.layout import Layout
from airstrata.sources.warehouse import Warehouse

DASHBOARDS = {
    "overview": {
        "network_overview": dashboards.network_totals,
        "aqi_category_distribution": dashboards.sensors_per_category,
        "sensor_map": dashboards.latest_per_sensor,
    },
    "sensors": {
        "channel_divergence": dashboards.channel_gaps,
        "humidity_aqi_correlation": dashboards.humidity_correlation,
        "exceedances_by_city": dashboards.city_exceedances,
    },
    "cities": {
        "worst_cities": partial(dashboards.rank_cities, worst_first=True),
        "best_cities": partial(dashboards.rank_cities, worst_first=False),
        "city_aqi_trend": dashboards.aqi_trend,
    },
}


def publish_dashboards(warehouse: Warehouse) -> DataFrame:
    """Overwrite every dataset under ``dashboards/``. Returns the row counts of the written tables.

    The mart's files are listed once, so all datasets reflect the same snapshot of it.
    """
    mart = warehouse.mart.read()
    publish_tasks = (
        partial(_publish, warehouse, dashboard, name, build_dataset(mart))
        for dashboard, datasets in DASHBOARDS.items()
        for name, build_dataset in datasets.items()
    )
    return union_all(run_concurrently(warehouse.spark, *publish_tasks))


def _publish(
    warehouse: Warehouse, dashboard: str, name: str, rows: DataFrame
) -> DataFrame:
    table = warehouse.table(Layout(f"dashboards/{name}", dict(rows.dtypes)))
    table.overwrite(rows)
    count_df = table.read().agg(count("*").alias("row_count"))
    return count_df.select(
        lit(dashboard).alias("dashboard"), lit(name).alias("dataset"), "row_count"
    )
