"""Read inventory snapshots exported as JSON with declared schemas.

Each export holds one JSON document per line with the fields of the
corresponding Parquet table (snake case, nested arrays of structs for
instances, rules, listeners, attachments and tags). Schemas are declared,
never inferred, so a missing field is NULL rather than a changed type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAGS = "array<struct<key:string,value:string>>"

SCHEMAS = {
    "ec2_reservations": (
        "reservation_id string, owner_id string, instances array<struct<instance_id:string, "
        "instance_type:string, platform:string, launch_time:timestamp, state:struct<code:int,name:string>, "
        "network_interfaces:array<struct<network_interface_id:string, "
        "association:struct<public_ip:string,ip_owner_id:string>>>, " f"tags:{TAGS}, "
        "security_groups:array<struct<group_name:string,group_id:string>>>>, captured_at timestamp"),
    "security_groups": (
        "group_id string, account_id string, group_name string, vpc_id string, "
        "ip_permissions array<struct<ip_protocol:string,from_port:int,to_port:int,ip_ranges:array<string>>>, "
        "captured_at timestamp"),
    "elastic_ips": ("public_ip string, account_id string, allocation_id string, instance_id string, "
                    "association_id string, domain string, captured_at timestamp"),
    "load_balancers": (
        "load_balancer_name string, account_id string, dns_name string, created_time timestamp, "
        "listener_descriptions array<struct<listener:struct<protocol:string,load_balancer_port:int,"
        "instance_protocol:string,instance_port:int>,policy_names:array<string>>>, "
        "instances array<struct<instance_id:string>>, captured_at timestamp"),
    "reserved_instances": (
        "reserved_instances_id string, account_id string, product_description string, instance_type string, "
        "availability_zone string, instance_count int, state string, start_time timestamp, "
        "duration_seconds bigint, offering_type string, fixed_price double, usage_price double, "
        "captured_at timestamp"),
    "ebs_volumes": (
        "volume_id string, account_id string, size_gib int, volume_type string, state string, "
        "create_time timestamp, availability_zone string, "
        "attachments array<struct<instance_id:string,device:string,state:string,attach_time:timestamp>>, "
        f"tags {TAGS}, captured_at timestamp"),
}


def scan_inventory(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Snapshot rows of one kind (a key of ``SCHEMAS``) from JSON lines under ``path``."""
    return (spark.read.schema(SCHEMAS[kind]).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))


def union_accounts(snapshots: list[DataFrame]) -> DataFrame:
    """Stack the snapshots of several accounts (same kind) by column name."""
    out = snapshots[0]
    for df in snapshots[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
