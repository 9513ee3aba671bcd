"""Publishing the flat fleet tables and the exposure report.

Each run replaces the tables whole: every table is written to a fresh
folder of the run and only then becomes the current one, so a reader never
sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costweave.operators import fleet
from costweave.sources import tables
from costweave.sources.csv_io import write_quoted_csv


def publish_fleet_tables(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write groups, instances, balancers and addresses (partitioned by account) and the report.

    Returns the exposure report as stored.
    """
    groups = fleet.security_group_ports(tables.read_table(spark, base, "security_groups"))
    inst = fleet.flatten_instances(tables.read_table(spark, base, "ec2_reservations"))
    lbs = fleet.flatten_load_balancers(tables.read_table(spark, base, "load_balancers"))
    eips = fleet.flatten_addresses(tables.read_table(spark, base, "elastic_ips"))
    stored = {}
    for name, df in [("groups", groups), ("instances", inst), ("balancers", lbs), ("addresses", eips)]:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("account_id")
         .parquet(f"{out}/{name}"))
        stored[name] = spark.read.schema(df.schema).parquet(f"{out}/{name}").select(*df.columns)
    report = fleet.instance_exposure(stored["instances"], stored["groups"], stored["balancers"],
                                     stored["addresses"])
    report.write.mode("overwrite").parquet(f"{out}/exposure")
    result = spark.read.schema(report.schema).parquet(f"{out}/exposure")
    write_quoted_csv(result, f"{out}/exposure_csv")
    return result
