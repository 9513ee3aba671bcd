"""Inventory flattening and fleet reports."""

from costweave.operators import fleet

GROUP_SCHEMA = ("account_id string, group_id string, "
                "ip_permissions array<struct<ip_protocol:string,from_port:int,to_port:int,ip_ranges:array<string>>>")


def _rule(lo, hi):
    return ("tcp", lo, hi, [])


def test_security_group_labels(spark):
    cases = {
        "a": ([_rule(22, 22), _rule(0, 1000)], "80"),
        "b": ([_rule(None, None), _rule(80, 80)], "all"),
        "c": ([_rule(80, 80), _rule(None, None)], "80"),
        "d": ([_rule(22, 22), _rule(400, 500)], "433"),
        "e": ([_rule(400, 500), _rule(22, 22)], ""),
        "f": ([_rule(443, 443)], ""),
        "g": ([], ""),
    }
    groups = spark.createDataFrame([("acct", k, v[0]) for k, v in cases.items()], GROUP_SCHEMA)
    got = {r.group_id: r.port for r in fleet.security_group_ports(groups).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_last_tag_is_exact_and_last(spark):
    df = spark.createDataFrame([([("Project", "a"), ("project", "b"), ("Project", "c")],), (None,), ([],)],
                               "tags array<struct<key:string,value:string>>")
    got = [r.p for r in df.select(fleet.last_tag(df.tags, "Project").alias("p")).collect()]
    assert got == ["c", None, None]


def test_volume_changes_and_unattached(spark, data_dir):
    from costweave.sources.tables import read_table
    base = f"{data_dir}/sf0.01"
    volumes, res = read_table(spark, base, "ebs_volumes"), read_table(spark, base, "ec2_reservations")
    changes = fleet.volume_tag_changes(volumes, res).collect()
    for r in changes:
        assert r.new_project is not None and r.new_project != r.old_project
    unattached = {r.volume_id for r in fleet.unattached_volumes(volumes).collect()}
    brute = {r.volume_id for r in volumes.collect() if not r.attachments}
    assert unattached == brute


def test_exposure_keeps_every_instance_row(spark, data_dir):
    from costweave.plans import fleet_jobs
    base = f"{data_dir}/sf0.01"
    flat = fleet_jobs.flatten_instances(spark, base)
    exposure = fleet_jobs._exposure(spark, base)
    assert exposure.count() >= flat.count()
    assert set(r.instance_id for r in exposure.collect()) == set(r.instance_id for r in flat.collect())
