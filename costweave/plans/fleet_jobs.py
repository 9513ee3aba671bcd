"""Fleet jobs over inventory snapshots (and, for the cross checks, the bill)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costweave.operators import fleet, graph
from costweave.plans.inputs import BillStages
from costweave.session import scratch_path
from costweave.sources import tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


def security_group_ports(spark: SparkSession, base: str) -> DataFrame:
    """Exposure label of each security group."""
    return fleet.security_group_ports(_t(spark, base, "security_groups"))


def flatten_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Elastic addresses as flat rows."""
    return fleet.flatten_addresses(_t(spark, base, "elastic_ips"))


def flatten_load_balancers(spark: SparkSession, base: str) -> DataFrame:
    """Load balancer members as flat rows."""
    return fleet.flatten_load_balancers(_t(spark, base, "load_balancers"))


def flatten_instances(spark: SparkSession, base: str) -> DataFrame:
    """Instances by security group as flat rows."""
    return fleet.flatten_instances(_t(spark, base, "ec2_reservations"))


def flatten_reservations(spark: SparkSession, base: str) -> DataFrame:
    """Reserved capacity purchases as flat rows."""
    return fleet.flatten_reservations(_t(spark, base, "reserved_instances"))


def instance_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Distinct instances with their platform family."""
    return fleet.instance_platforms(_t(spark, base, "ec2_reservations"))


def reserved_counts(spark: SparkSession, base: str) -> DataFrame:
    """Active reserved counts per description and type."""
    return fleet.reserved_counts(_t(spark, base, "reserved_instances"))


def running_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running counts per platform family and type."""
    return fleet.running_counts(fleet.instance_platforms(_t(spark, base, "ec2_reservations")))


def _coverage(spark: SparkSession, base: str) -> DataFrame:
    running = fleet.running_counts(fleet.instance_platforms(_t(spark, base, "ec2_reservations")))
    return fleet.reservation_coverage(running, fleet.reserved_counts(_t(spark, base, "reserved_instances")))


def reservation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Running against reserved counts, exported as a fully quoted CSV."""
    from costweave.sources.csv_io import write_quoted_csv
    coverage = _coverage(spark, base)
    write_quoted_csv(coverage, scratch_path(spark, "reservation_coverage"))
    return coverage


def reservation_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Uncovered running instances and unused reservations."""
    return fleet.reservation_gaps(_coverage(spark, base))


def _exposure(spark: SparkSession, base: str) -> DataFrame:
    return fleet.instance_exposure(
        fleet.flatten_instances(_t(spark, base, "ec2_reservations")),
        fleet.security_group_ports(_t(spark, base, "security_groups")),
        fleet.flatten_load_balancers(_t(spark, base, "load_balancers")),
        fleet.flatten_addresses(_t(spark, base, "elastic_ips")))


def instance_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Exposure report; the flat fleet tables and the report are replaced whole on each run."""
    from costweave.plans.fleet_tables import publish_fleet_tables
    return publish_fleet_tables(spark, base, scratch_path(spark, "fleet"))


def open_web_instances(spark: SparkSession, base: str) -> DataFrame:
    """Running public instances in groups open on port 80 or to all traffic."""
    return fleet.open_web_instances(_exposure(spark, base))


def idle_elastic_ips(spark: SparkSession, base: str) -> DataFrame:
    """Elastic addresses not attached to an instance."""
    return fleet.idle_elastic_ips(_t(spark, base, "elastic_ips"))


def unattached_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Volumes attached to no instance."""
    return fleet.unattached_volumes(_t(spark, base, "ebs_volumes"))


def volume_tag_changes(spark: SparkSession, base: str) -> DataFrame:
    """Project tag change set for volumes."""
    return fleet.volume_tag_changes(_t(spark, base, "ebs_volumes"), _t(spark, base, "ec2_reservations"))


def instance_bill_tag_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Instances whose Project tag disagrees with their latest bill."""
    stages = BillStages(spark, base)
    return fleet.instance_bill_tag_mismatch(_t(spark, base, "ec2_reservations"), stages.traced)


def untagged_instance_cost(spark: SparkSession, base: str) -> DataFrame:
    """Latest-month cost of running instances without a Project tag."""
    stages = BillStages(spark, base)
    return fleet.untagged_instance_cost(_t(spark, base, "ec2_reservations"), stages.allocated)


def linked_resource_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of resources linked by attachments, addresses, balancers and monitoring."""
    stages = BillStages(spark, base)
    edges, nodes = graph.resource_links(_t(spark, base, "ebs_volumes"), _t(spark, base, "ec2_reservations"),
                                        _t(spark, base, "elastic_ips"), _t(spark, base, "load_balancers"),
                                        stages.normalized)
    return graph.connected_components(edges, nodes)
