"""Fleet reports over inventory snapshots: exposure, reservation coverage, volume tags.

Snapshots are nested API responses (arrays of structs). They are flattened
with higher-order functions and ``explode``; the reports then join the flat
tables on account and id. Tags are lists of key/value records in which keys
may repeat; "the tag" always means the last record with exactly that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.money import exact_sum

WEB_PORTS = (80, 8080, 433)
OPEN_PORT = 80
# The reference's fallback label checks 433 (very likely meant as 443); kept as the default.
FALLBACK_PORT = 433


def last_tag(tags: Column, key: str) -> Column:
    """Value of the last tag whose key is exactly ``key`` (NULL if none or no tag list)."""
    return F.try_element_at(F.filter(tags, lambda t: t["key"] == F.lit(key)), F.lit(-1))["value"]


def unique_reservations(reservations: DataFrame) -> DataFrame:
    """Drop repeated reservation rows (paginated captures repeat whole reservations)."""
    return reservations.dropDuplicates(["reservation_id"])


def instances(reservations: DataFrame) -> DataFrame:
    """One row per instance of the snapshot, with its account and the instance struct fields."""
    return (unique_reservations(reservations)
            .select(F.col("owner_id").alias("account_id"), F.explode("instances").alias("i"))
            .select("account_id", "i.*"))


def distinct_instances(reservations: DataFrame) -> DataFrame:
    """One row per instance id; an instance listed in several reservations keeps its smallest row."""
    flat = instances(reservations)
    cols = [c for c in flat.columns if c != "instance_id"]
    row = F.min(F.struct(*[F.col(c) for c in cols])).alias("r")
    return flat.where(F.col("instance_id").isNotNull()).groupBy("instance_id").agg(row).select("instance_id", "r.*")


def security_group_ports(groups: DataFrame, open_port: int = OPEN_PORT,
                         fallback_port: int = FALLBACK_PORT) -> DataFrame:
    """Label each group: 'all', '80', '433' or '' from its inbound rules in order.

    The first rule with no port range gives 'all', or covering ``open_port``
    gives '80'. If no rule stops the walk, the last rule covering
    ``fallback_port`` gives '433'; otherwise the label is empty.
    """
    def covers(rule, port):
        return (rule["from_port"] <= port) & (rule["to_port"] >= port)

    rules = F.col("ip_permissions")
    stop = F.get(F.filter(rules, lambda r: r["from_port"].isNull() | r["to_port"].isNull()
                          | covers(r, F.lit(open_port))), 0)
    last = F.try_element_at(rules, F.lit(-1))
    label = (F.when(stop.isNotNull() & (stop["from_port"].isNull() | stop["to_port"].isNull()), F.lit("all"))
             .when(stop.isNotNull(), F.lit(str(open_port)))
             .when(F.coalesce(covers(last, F.lit(fallback_port)), F.lit(False)), F.lit(str(fallback_port)))
             .otherwise(F.lit("")))
    return groups.select("account_id", "group_id", label.alias("port"))


def flatten_addresses(addresses: DataFrame) -> DataFrame:
    """Public IP, allocation id and attached instance ('Null' text when unattached)."""
    return addresses.select("account_id", "public_ip", "allocation_id",
                            F.coalesce(F.col("instance_id"), F.lit("Null")).alias("instance_id"))


def flatten_load_balancers(balancers: DataFrame, web_ports=WEB_PORTS) -> DataFrame:
    """One row per balancer member, labelled 'web' when any listener uses a web port."""
    web = F.exists("listener_descriptions",
                   lambda d: d["listener"]["load_balancer_port"].isin(*web_ports))
    label = F.when(F.coalesce(web, F.lit(False)), F.lit("web")).otherwise(F.lit(""))
    return (balancers.select("account_id", "load_balancer_name", label.alias("load_balancer_port"),
                             F.explode("instances").alias("m"))
            .select("account_id", "load_balancer_name", F.col("m.instance_id").alias("instance_id"),
                    "load_balancer_port"))


def flatten_instances(reservations: DataFrame) -> DataFrame:
    """One row per instance and security group, with state, project, name and first public IP."""
    ips = F.filter(F.transform("network_interfaces", lambda n: n["association"]["public_ip"]),
                   lambda ip: ip.isNotNull())
    flat = instances(reservations).select(
        "account_id", "instance_id", F.col("state.name").alias("state"),
        F.coalesce(last_tag(F.col("tags"), "Project"), F.lit("")).alias("project"),
        F.coalesce(last_tag(F.col("tags"), "Name"), F.lit("")).alias("name"),
        F.coalesce(F.get(ips, 0), F.lit("")).alias("public_ip"),
        F.explode("security_groups").alias("g"))
    return flat.select("account_id", "instance_id", "state", "project", "name", "public_ip",
                       F.col("g.group_name").alias("group_name"), F.col("g.group_id").alias("group_id"))


def flatten_reservations(reserved: DataFrame) -> DataFrame:
    """Reserved capacity purchases with description, type, state and count."""
    return reserved.select("reserved_instances_id", "account_id", "product_description", "instance_type",
                           "state", "instance_count")


def instance_platforms(reservations: DataFrame) -> DataFrame:
    """One row per distinct instance with type, state, platform family and a count of one."""
    inst = distinct_instances(reservations)
    family = F.when(F.col("platform") == "windows", F.lit("Windows")).otherwise(F.lit("Linux/UNIX"))
    return inst.select("account_id", "instance_id", "instance_type", F.col("state.name").alias("state"),
                       family.alias("platform"), F.lit(1).alias("instance_count"))


def reserved_counts(reserved: DataFrame) -> DataFrame:
    """Active reserved instance counts per description and type, over all accounts."""
    return (reserved.where(F.col("state") == "active")
            .groupBy("product_description", "instance_type")
            .agg(F.sum(F.col("instance_count").cast("bigint")).alias("reserved_count")))


def running_counts(platforms: DataFrame) -> DataFrame:
    """Running instance counts per platform family and type."""
    return (platforms.where(F.col("state") == "running")
            .groupBy("platform", "instance_type")
            .agg(F.countDistinct("instance_id").alias("running_count")))


def reservation_coverage(running: DataFrame, reserved: DataFrame) -> DataFrame:
    """Running against reserved counts; descriptions are matched to platforms as written."""
    r = reserved.select(F.col("product_description").alias("r_platform"),
                        F.col("instance_type").alias("r_type"), "reserved_count")
    joined = running.join(r, (F.col("platform") == F.col("r_platform"))
                          & (F.col("instance_type") == F.col("r_type")), "full")
    return joined.select(F.lit("EC2").alias("product_name"),
                         F.coalesce("platform", "r_platform").alias("platform"),
                         F.coalesce("instance_type", "r_type").alias("instance_type"),
                         "running_count", "reserved_count")


def reservation_gaps(coverage: DataFrame) -> DataFrame:
    """Running instances without a reservation, and reservations without an instance."""
    run = F.coalesce(F.col("running_count"), F.lit(0)).cast("bigint")
    res = F.coalesce(F.col("reserved_count"), F.lit(0)).cast("bigint")
    return coverage.select("platform", "instance_type", run.alias("running_count"), res.alias("reserved_count"),
                           F.greatest(run - res, F.lit(0)).cast("bigint").alias("uncovered"),
                           F.greatest(res - run, F.lit(0)).cast("bigint").alias("unused"))


def instance_exposure(flat_instances: DataFrame, group_ports: DataFrame, balancers: DataFrame,
                      addresses: DataFrame) -> DataFrame:
    """Each instance and group with the group's port label, member balancers and elastic address."""
    ports = group_ports.select("account_id", "group_id", "port")
    lbs = balancers.select("account_id", "instance_id", "load_balancer_name")
    eips = addresses.select("account_id", "public_ip", "allocation_id")
    out = (flat_instances.join(ports, ["account_id", "group_id"], "left")
           .join(lbs, ["account_id", "instance_id"], "left")
           .join(eips, ["account_id", "public_ip"], "left"))
    return out.select("account_id", "instance_id", "state", "project", "name", "public_ip", "group_name",
                      "port", "load_balancer_name", "allocation_id")


def open_web_instances(exposure: DataFrame) -> DataFrame:
    """Running instances with a public address in a group open on port 80 or to all traffic."""
    kept = exposure.where((F.col("state") == "running") & (F.col("public_ip") != "")
                          & F.col("port").isin("80", "all"))
    return kept.groupBy("account_id", "instance_id").agg(
        F.max("project").alias("project"), F.max("name").alias("name"), F.max("public_ip").alias("public_ip"),
        F.sort_array(F.collect_set("port")).alias("ports"),
        F.bool_or(F.col("load_balancer_name").isNotNull()).alias("via_load_balancer"))


def idle_elastic_ips(addresses: DataFrame) -> DataFrame:
    """Elastic addresses not attached to an instance."""
    idle = F.col("instance_id").isNull() | (F.col("instance_id") == "")
    return addresses.where(idle).select("account_id", "public_ip", "allocation_id", "domain")


def unattached_volumes(volumes: DataFrame) -> DataFrame:
    """Volumes attached to no instance, whatever their state."""
    none = F.coalesce(F.size("attachments"), F.lit(0)) <= 0
    return volumes.where(none).select("account_id", "volume_id", "size_gib", "volume_type", "state",
                                      F.col("create_time").cast("timestamp_ntz").alias("create_time"))


def volume_tag_changes(volumes: DataFrame, reservations: DataFrame) -> DataFrame:
    """Volumes whose first attachment's instance has a Project tag the volume lacks or contradicts.

    Only the change set is produced; applying it to the cloud is outside the job.
    """
    inst = distinct_instances(reservations).select(
        "instance_id", last_tag(F.col("tags"), "Project").alias("new_project"))
    attached = volumes.where(F.coalesce(F.size("attachments"), F.lit(0)) > 0).select(
        "account_id", "volume_id", F.get("attachments", 0)["instance_id"].alias("instance_id"),
        last_tag(F.col("tags"), "Project").alias("old_project"))
    joined = attached.join(inst, "instance_id", "inner")
    changed = F.col("new_project").isNotNull() & ~F.col("new_project").eqNullSafe(F.col("old_project"))
    return joined.where(changed).select("account_id", "volume_id", "instance_id", "old_project", "new_project")


def instance_bill_tag_mismatch(reservations: DataFrame, traced: DataFrame) -> DataFrame:
    """Instances whose Project tag differs from the project of their latest bill month.

    The bill side is reduced to one row per (resource, month) before it meets
    the inventory, then to the latest month per resource.
    """
    inst = distinct_instances(reservations).select(
        "account_id", "instance_id", last_tag(F.col("tags"), "Project").alias("tag_project"))
    lines = traced.join(inst.select(F.col("instance_id").alias("resource_id")), "resource_id", "left_semi")
    order = F.when(F.col("project").isNotNull(), F.struct("payer_account_id", "line_seq"))
    per_month = (lines.groupBy("resource_id", "bill_month")
                 .agg(F.min_by("project", order).alias("bill_project")))
    latest = (per_month.groupBy("resource_id")
              .agg(F.max_by(F.struct("bill_month", "bill_project"), "bill_month").alias("b"))
              .select(F.col("resource_id").alias("instance_id"), "b.bill_month", "b.bill_project"))
    joined = inst.join(latest, "instance_id", "inner")
    return (joined.where(~F.col("tag_project").eqNullSafe(F.col("bill_project")))
            .select("account_id", "instance_id", "tag_project", "bill_project", "bill_month"))


def untagged_instance_cost(reservations: DataFrame, allocated: DataFrame) -> DataFrame:
    """Cost in the latest bill month of running instances without a Project tag."""
    inst = distinct_instances(reservations)
    project = last_tag(F.col("tags"), "Project")
    kept = inst.where((F.col("state.name") == "running") & (project.isNull() | (project == ""))).select(
        "account_id", "instance_id", "instance_type")
    latest = allocated.select(F.max("bill_month")).scalar()
    cost = (allocated.where(F.col("bill_month") == latest)
            .join(kept.select(F.col("instance_id").alias("resource_id")), "resource_id", "left_semi")
            .groupBy("resource_id").agg(exact_sum(F.col("adjusted_cost")).alias("month_cost"))
            .withColumnRenamed("resource_id", "instance_id"))
    return (kept.withColumn("bill_month", latest).join(cost, "instance_id", "left")
            .select("account_id", "instance_id", "instance_type", "bill_month",
                    F.coalesce("month_cost", F.lit(0.0)).alias("month_cost")))


def stopped_volumes(volumes: DataFrame, reservations: DataFrame) -> DataFrame:
    """Volumes whose attachments all lead to stopped instances of the snapshot."""
    states = distinct_instances(reservations).select("instance_id", F.col("state.name").alias("state"))
    attached = volumes.select("account_id", "volume_id", F.explode("attachments.instance_id").alias("instance_id"))
    stopped = F.every(F.coalesce(F.col("state") == "stopped", F.lit(False)))
    found = attached.join(states, "instance_id", "left").groupBy("account_id", "volume_id").agg(stopped.alias("stopped"))
    return found.where("stopped").drop("stopped")


def idle_resources(volumes: DataFrame, addresses: DataFrame, balancers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Resources nobody uses: ``kind``, account and id, and the ``bill_key`` that their bill lines carry (see ``bill_key``)."""
    def rows(kind: str, found: DataFrame, name: str, key: Column) -> DataFrame:
        return found.select(F.lit(kind).alias("kind"), "account_id", F.col(name).alias("resource_id"), key.alias("bill_key"))

    empty = balancers.where(F.coalesce(F.size("instances"), F.lit(0)) <= 0).dropDuplicates(["account_id", "load_balancer_name"])
    return (rows("unattached_volume", unattached_volumes(volumes), "volume_id", F.col("volume_id"))
            .unionByName(rows("stopped_volume", stopped_volumes(volumes, reservations), "volume_id", F.col("volume_id")))
            .unionByName(rows("idle_address", idle_elastic_ips(addresses), "public_ip", F.coalesce("allocation_id", "public_ip")))
            .unionByName(rows("empty_balancer", empty, "load_balancer_name",
                              F.concat("account_id", F.lit(BALANCER_MARKER), "load_balancer_name"))))


BALANCER_MARKER = ":loadbalancer/"


def bill_key(resource_id: Column) -> Column:
    """The part of a billed resource id that names the resource: a balancer's account and name, else the whole id."""
    balancer = F.regexp_extract(resource_id, f"(?s)([^:]*{BALANCER_MARKER}.*)$", 1)
    return F.when(F.contains(resource_id, F.lit(BALANCER_MARKER)), balancer).otherwise(resource_id)


def idle_spend(idle: DataFrame, traced: DataFrame) -> DataFrame:
    """What each idle resource costs in the bill lines ``traced``; resources without lines cost nothing."""
    spend = (traced.where(F.col("resource_id").isNotNull()).groupBy(bill_key(F.col("resource_id")).alias("bill_key"))
             .agg(exact_sum(F.col("unblended_cost")).alias("cost"), F.count("*").alias("line_count"), F.min("project").alias("project")))
    return idle.join(spend, "bill_key", "left").select("kind", "account_id", "resource_id", F.coalesce("cost", F.lit(0.0)).alias("cost"),
                                                       F.coalesce("line_count", F.lit(0)).alias("line_count"), "project")
