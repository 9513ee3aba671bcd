"""Project tag repair: same-bill first tag, overrides, tags carried back from later months."""

from costweave.operators import trace

SCHEMA = ("payer_account_id string, bill_month string, file_id long, line_no long, line_seq long, "
          "resource_id string, project string, product_name string, usage_type string")
MONTH_FILE = {"2024-01": 1, "2024-02": 2, "2024-03": 3}


def _bill(spark, lines):
    rows = []
    for i, (month, resource, project) in enumerate(lines):
        rows.append(("p1", month, MONTH_FILE[month], i, i, resource, project, "Other", "x"))
    return spark.createDataFrame(rows, SCHEMA)


def _overrides(spark, rows):
    return spark.createDataFrame(rows, "resource_id string, project string, line_no long")


def _projects(df):
    return {r.line_no: r.project for r in df.collect()}


def test_first_tag_in_month_wins(spark):
    bill = _bill(spark, [("2024-01", "r1", None), ("2024-01", "r1", "a"), ("2024-01", "r1", "b"),
                         ("2024-01", "r1", None)])
    out = _projects(trace.trace_projects(bill, _overrides(spark, [("r1", "z", 1)])))
    assert out == {0: "a", 1: "a", 2: "b", 3: "a"}


def test_override_beats_next_month(spark):
    bill = _bill(spark, [("2024-01", "r2", None), ("2024-02", "r2", "a")])
    out = _projects(trace.trace_projects(bill, _overrides(spark, [("r2", "z", 1)])))
    assert out == {0: "z", 1: "a"}


def test_chain_and_gap_and_no_forward(spark):
    bill = _bill(spark, [
        ("2024-01", "chain", None), ("2024-02", "chain", None), ("2024-03", "chain", "a"),
        ("2024-01", "gap", None), ("2024-03", "gap", "a"),
        ("2024-01", "fwd", "a"), ("2024-02", "fwd", None),
    ])
    out = _projects(trace.trace_projects(bill, _overrides(spark, [("other", "q", 1)])))
    assert out == {0: "a", 1: "a", 2: "a", 3: None, 4: "a", 5: "a", 6: None}


def test_unusable_overrides_are_skipped(spark):
    # Made-up override list: a blank entry first, an NA token, then a usable one; a stray-space key.
    overrides = _overrides(spark, [("r1", "", 1), ("r1", "NA", 2), ("r1", " keep", 3), ("r1 ", "no", 4),
                                   ("r2", None, 5)])
    bill = _bill(spark, [("2024-01", "r1", None), ("2024-01", "r2", None), ("2024-01", None, None)])
    out = _projects(trace.trace_projects(bill, overrides))
    assert out == {0: " keep", 1: None, 2: None}


def test_stages_apply_rules_cumulatively(spark):
    bill = _bill(spark, [("2024-01", "r", None), ("2024-02", "r", "late"), ("2024-01", "s", None),
                         ("2024-01", "s", "own")])
    overrides = _overrides(spark, [("s", "ov", 1)])
    within = _projects(trace.trace_projects(bill, overrides, upto=trace.WITHIN_MONTH))
    assert within == {0: None, 1: "late", 2: "own", 3: "own"}
    full = _projects(trace.trace_projects(bill, overrides))
    assert full == {0: "late", 1: "late", 2: "own", 3: "own"}


def test_seed_flows_back_into_partial_run(spark):
    bill = _bill(spark, [("2024-02", "r", None)])
    seed = _bill(spark, [("2024-03", "r", "seeded")])
    out = _projects(trace.trace_projects(bill, None, seed=trace.seed_tags(seed)))
    assert out == {0: "seeded"}


def test_monitoring_lines_follow_their_instance(spark):
    rows = [
        ("p1", "2024-01", 1, 0, 0, "i-a", "alpha", "Amazon Elastic Compute Cloud", "BoxUsage:m4.large"),
        ("p1", "2024-01", 1, 1, 1, "arn:instance/i-a", "beta", "Amazon Elastic Compute Cloud",
         "CW:MetricMonitorUsage"),
        ("p1", "2024-01", 1, 2, 2, "instance/i-a", None, "Amazon Elastic Compute Cloud", "CW:MetricMonitorUsage"),
        ("p1", "2024-01", 1, 3, 3, "arn:instance/i-none", "gamma", "Amazon Elastic Compute Cloud",
         "CW:MetricMonitorUsage"),
    ]
    bill = spark.createDataFrame(rows, SCHEMA)
    out = _projects(trace.tag_monitoring_usage(bill))
    assert out == {0: "alpha", 1: "alpha", 2: None, 3: "gamma"}
    table = trace.with_instance_fill(trace.resource_months(bill, None))
    assert _projects(trace.apply_fill(bill, table, monitoring=True)) == out


def test_row_count_and_existing_tags_kept(spark, data_dir):
    from costweave.plans.inputs import BillStages
    stages = BillStages(spark, f"{data_dir}/sf0.001")
    norm = stages.normalized.select("file_id", "line_no", "project").withColumnRenamed("project", "raw")
    traced = stages.traced.select("file_id", "line_no", "project")
    joined = norm.join(traced, ["file_id", "line_no"])
    assert traced.count() == norm.count() == joined.count()
    assert joined.where("raw IS NOT NULL AND raw <> project").count() == 0


def test_salted_join_matches_plain_join(spark):
    # A hot resource (most lines) and a few cold ones; salting must not change any project.
    lines = [("2024-01", "hot", None)] * 40 + [("2024-01", "hot", "h")] + [("2024-01", "cold", None),
                                                                          ("2024-01", "cold", "c"),
                                                                          ("2024-01", None, None)]
    bill = _bill(spark, lines)
    table = trace.resource_months(bill, None)
    plain = _projects(trace.apply_fill(bill, table))
    salted = _projects(trace.apply_fill(bill, table, hot_lines=10, buckets=4))
    broadcast = _projects(trace.apply_fill(bill, table, broadcast=True))
    assert plain == salted == broadcast
    assert set(plain[i] for i in range(41)) == {"h"}


def test_only_resources_with_something_to_fill_are_looked_up(spark):
    bill = _bill(spark, [("2024-01", "tagged", "a"), ("2024-01", "never", None), ("2024-01", "partly", "b"), ("2024-01", "partly", None)])
    table = trace.resource_months(bill, None)
    assert [row.resource_id for row in trace.with_effect(table).collect()] == ["partly"]
    assert _projects(trace.apply_fill(bill, table)) == {0: "a", 1: None, 2: "b", 3: "b"}


def test_version_tracing_salted_equals_plain(spark, data_dir):
    from costweave.plans.inputs import BillStages
    stages = BillStages(spark, f"{data_dir}/sf0.001")
    current = stages.repair_table.select(*trace.RESOURCE_KEY, "fill")
    cols = ["file_id", "line_no", "project"]
    plain = trace.trace_versions(stages.all_versions_normalized, current, stages.overrides, hot_lines=None)
    salted = trace.trace_versions(stages.all_versions_normalized, current, stages.overrides, hot_lines=2)
    assert sorted(map(tuple, plain.select(*cols).collect())) == sorted(map(tuple, salted.select(*cols).collect()))
