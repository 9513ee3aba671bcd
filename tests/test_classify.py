"""Classification of bill lines: platform, type, series, size, scale and special labels."""

from pyspark.sql import functions as F

from costweave.operators.allocate import classify

EC2 = "Amazon Elastic Compute Cloud"

# (product, usage type, description) -> (platform, type, series, size, scale); None is NULL, "=" the type.
CASES = [
    (EC2, "BoxUsage:m4.large", "Linux on demand", "Linux", "m4.large", "m4", "large", 8),
    (EC2, "HeavyUsage:m4.xlarge", "Linux reserved", "Linux", "m4.xlarge", "m4", "xlarge", 16),
    (EC2, "BoxUsage:c4.2xlarge", "Windows with SQL Std", "Windows", "c4.2xlarge", "c4", "2xlarge", 32),
    (EC2, "BoxUsage:m5.12xlarge", "RHEL on demand", "RHEL", "m5.12xlarge", "m5", "12xlarge", 1),
    (EC2, "EBS:VolumeUsage.gp2", "SSD storage", "EBS", "VolumeUsage.gp2", "VolumeUsage", "gp2", 1),
    (EC2, "EBSOptimized:c3.xlarge", "throughput", "EBSOptimized", "c3.xlarge", "c3", "xlarge", 16),
    (EC2, "LoadBalancerUsage", "per load balancer hour", "ELB", "LoadBalancer", "=", "=", 1),
    (EC2, "ElasticIP:IdleAddress", "idle Elastic IP", "EIP", "IdleAddress", "=", "=", 1),
    (EC2, "CW:MetricMonitorUsage", "per metric", "CloudWatch", "MetricMonitorUsage", "=", "=", 1),
    (EC2, "BoxUsage:m4.large", None, None, None, None, None, 1),
    ("Amazon DynamoDB", "WriteCapacityUnit-Hrs", "capacity", "DynamoDB", "WriteCapacity", "=", "=", 1),
    ("Amazon ElastiCache", "NodeUsage:cache.m3.medium", "Redis node", "Redis", "cache.m3.medium", "cache.m3",
     "medium", 4),
    ("Amazon Redshift", "Node:dc1.8xlarge", "node hour", "Redshift", "dc1.8xlarge", "dc1", "8xlarge", 128),
    ("Amazon Simple Storage Service", "TimedStorage-ByteHrs", "storage", "S3", "TimedStorage", "=", "=", 1),
    ("Amazon Simple Storage Service", "EarlyDelete-ByteHrs", "Glacier delete", "Glacier", "EarlyDelete", "=", "=",
     1),
    ("Amazon Simple Queue Service", "Requests-Tier1", "calls", "SQS", "Requests", "=", "=", 1),
    ("Amazon Simple Notification Service", "DeliveryAttempts-HTTP", "deliveries", "SNS", "DeliveryAttempts", "=",
     "=", 1),
    ("AmazonCloudWatch", "DataProcessing-Bytes", "ingest", "CloudWatch", "DataProcessing", "=", "=", 1),
    ("AWS CloudTrail", "FreeEventsRecorded", "events", "CloudTrail", "EventsRecorded", "=", "=", 1),
    ("Amazon RDS Service", "InstanceUsage:db.t2.small", "MySQL hour", "MySQL", "db.t2.small", "db.t2", "small", 2),
    ("Amazon Relational Database Service", "DataTransfer-Out-Bytes", "egress", "RDS", "DataTransfer", "=", "=", 1),
    ("Other Service", "Unit:a.large", "anything", "Other Service", "Unit:a.large", "Unit:a", "large", 8),
]


def _lines(spark, rows):
    schema = ("line_no long, product_name string, usage_type string, item_description string, "
              "usage_quantity double")
    return spark.createDataFrame([(i, *r, 2.0) for i, r in enumerate(rows)], schema)


def test_rule_table(spark):
    out = classify(_lines(spark, [c[:3] for c in CASES])).orderBy("line_no").collect()
    for case, row in zip(CASES, out):
        platform, itype, series, size, scale = case[3:]
        series = itype if series == "=" else series
        size = itype if size == "=" else size
        got = (row.platform, row.instance_type, row.instance_series, row.instance_size, row.instance_scale)
        assert got == (platform, itype, series, size, scale), case
        assert row.instance_usage == 2.0 * scale


def test_special_lines_are_relabelled(spark):
    rows = [(None, None, "税金 VAT 类型"), ("AWS Support (Business)", "Dollar", "Recurring Fee"),
            (None, None, "由于整合账单和小时行项目计算流程，该行项目包含舍入错误。")]
    out = classify(_lines(spark, rows)).orderBy("line_no").collect()
    labels = ["VAT", "Support", "Round"]
    for row, label in zip(out, labels):
        assert (row.platform, row.instance_type, row.usage_type, row.instance_series, row.instance_size) == (label,) * 5
        assert row.instance_scale == 1
    assert out[0].product_name == "VAT"
    assert out[1].product_name == "AWS Support (Business)"


def test_matching_is_case_sensitive(spark):
    out = classify(_lines(spark, [(EC2, "BoxUsage:t2.nano", "LINUX box")])).collect()[0]
    assert out.platform == "EC2"
    assert out.instance_scale == 1


def test_no_python_in_plan(spark):
    df = classify(_lines(spark, [c[:3] for c in CASES]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("platform").isNull()).count() == 1
