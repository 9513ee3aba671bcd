"""Usage classification expressions: platform, instance type, series, size, scale.

The rules are plain data. For each product (matched by exact name) an ordered
list of ``(needles, label)`` pairs is tested as case-sensitive substrings; the
first pair with any needle found wins. A label of ``None`` means "the text
after the usage type's first colon", applied only when the usage type has a
colon. When nothing matches, the product's fallback applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EC2 = "Amazon Elastic Compute Cloud"
RDS_NAMES = ("Amazon RDS Service", "Amazon Relational Database Service")

AFTER_COLON = None

# Platform rules: product -> (tests on item_description, tests on usage_type, fallback).
# A fallback of None keeps the product name.
PLATFORM_RULES = {
    "Amazon DynamoDB": ([], [], "DynamoDB"),
    "Amazon ElastiCache": ([(("Memcached",), "ElastiCache"), (("Redis",), "Redis")], [], "ElastiCache"),
    "Amazon Redshift": ([], [], "Redshift"),
    "Amazon Simple Storage Service": ([(("Glacier",), "Glacier")], [], "S3"),
    "Amazon Simple Queue Service": ([], [], "SQS"),
    "Amazon Simple Notification Service": ([], [], "SNS"),
    "AmazonCloudWatch": ([], [], "CloudWatch"),
    "AWS CloudTrail": ([], [], "CloudTrail"),
    "Amazon RDS Service": (
        [(("MySQL",), "MySQL"), (("SQL Server",), "SQL Server"), (("PostgreSQL",), "PostgreSQL"),
         (("Oracle",), "Oracle")], [], "RDS"),
    "Amazon Relational Database Service": (
        [(("MySQL",), "MySQL"), (("SQL Server",), "SQL Server"), (("PostgreSQL",), "PostgreSQL"),
         (("Oracle",), "Oracle")], [], "RDS"),
    EC2: (
        [(("Linux", "linux"), "Linux"), (("RHEL",), "RHEL"), (("Windows", "windows"), "Windows"),
         (("SQL Std",), "SQL Std"), (("LoadBalancer", "load balancer"), "ELB"),
         (("Elastic IP",), "EIP")],
        [(("EBSOptimized",), "EBSOptimized"), (("EBS",), "EBS"), (("CW",), "CloudWatch")],
        "EC2"),
}

# Instance-type rules: product -> ordered tests on usage_type. No match keeps the usage type.
INSTANCE_TYPE_RULES = {
    "Amazon DynamoDB": [(("write", "Write"), "WriteCapacity"), (("read", "Read"), "ReadCapacity"),
                        (("TimedStorage",), "TimedStorage")],
    "Amazon ElastiCache": [((":",), AFTER_COLON)],
    "Amazon Redshift": [((":",), AFTER_COLON)],
    "Amazon Simple Storage Service": [(("DataTransfer",), "DataTransfer"), (("EarlyDelete",), "EarlyDelete"),
                                      (("Requests",), "Requests"), (("TimedStorage",), "TimedStorage")],
    "Amazon Simple Queue Service": [(("Requests",), "Requests")],
    "Amazon Simple Notification Service": [(("DataTransfer",), "DataTransfer"),
                                           (("DeliveryAttempts",), "DeliveryAttempts"),
                                           (("Requests",), "Requests")],
    "AmazonCloudWatch": [(("DataProcessing",), "DataProcessing")],
    "AWS CloudTrail": [(("EventsRecorded",), "EventsRecorded")],
    "Amazon RDS Service": [((":",), AFTER_COLON), (("DataTransfer",), "DataTransfer"),
                           (("CloudFront",), "CloudFront")],
    "Amazon Relational Database Service": [((":",), AFTER_COLON), (("DataTransfer",), "DataTransfer"),
                                           (("CloudFront",), "CloudFront")],
    EC2: [((":",), AFTER_COLON), (("LoadBalancer",), "LoadBalancer"), (("DataTransfer",), "DataTransfer"),
          (("DataProcessing",), "DataProcessing"), (("CloudFront",), "CloudFront")],
}

# Normalised capacity factor of an instance size; other sizes weigh 1.
SIZE_SCALE = {
    "micro": 1, "small": 2, "medium": 4, "large": 8, "xlarge": 16, "2xlarge": 32,
    "4xlarge": 64, "8xlarge": 128, "10xlarge": 160, "16xlarge": 256, "32xlarge": 512,
    "64xlarge": 1024, "128xlarge": 2048,
}

# Exact item descriptions of tax, support and rounding lines, and their labels.
VAT_DESCRIPTION = "税金 VAT 类型"
SUPPORT_DESCRIPTION = "Recurring Fee"
ROUNDING_DESCRIPTION = "由于整合账单和小时行项目计算流程，该行项目包含舍入错误。"
SPECIAL_LABELS = {VAT_DESCRIPTION: "VAT", SUPPORT_DESCRIPTION: "Support", ROUNDING_DESCRIPTION: "Round"}


def after_colon(usage_type: Column) -> Column:
    """Text after the first colon of the usage type."""
    return F.regexp_extract(usage_type, r"(?s)^[^:]*:(.*)$", 1)


def _rule_chain(text: Column, rules, fallback: Column, usage_type: Column) -> Column:
    """Fold ordered ``(needles, label)`` rules into a CASE expression over ``text``."""
    expr = None
    for needles, label in rules:
        test = None
        for needle in needles:
            hit = F.instr(text, needle) > 0
            test = hit if test is None else (test | hit)
        value = after_colon(usage_type) if label is AFTER_COLON else F.lit(label)
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return fallback if expr is None else expr.otherwise(fallback)


def platform(product: Column, usage_type: Column, description: Column, rules=None) -> Column:
    """Platform of a bill line; NULL when product, usage type or description is NULL."""
    rules = PLATFORM_RULES if rules is None else rules
    expr = None
    for name, (on_description, on_usage, fallback) in rules.items():
        default = product if fallback is None else F.lit(fallback)
        inner = _rule_chain(usage_type, on_usage, default, usage_type)
        value = _rule_chain(description, on_description, inner, usage_type)
        expr = F.when(product == name, value) if expr is None else expr.when(product == name, value)
    known = expr.otherwise(product)
    return F.when(product.isNull() | usage_type.isNull() | description.isNull(),
                  F.lit(None).cast("string")).otherwise(known)


def instance_type(product: Column, usage_type: Column, description: Column, rules=None) -> Column:
    """Instance type of a bill line; NULL when product, usage type or description is NULL."""
    rules = INSTANCE_TYPE_RULES if rules is None else rules
    expr = None
    for name, tests in rules.items():
        value = _rule_chain(usage_type, tests, usage_type, usage_type)
        expr = F.when(product == name, value) if expr is None else expr.when(product == name, value)
    known = expr.otherwise(usage_type)
    return F.when(product.isNull() | usage_type.isNull() | description.isNull(),
                  F.lit(None).cast("string")).otherwise(known)


def instance_series(itype: Column) -> Column:
    """Text before the last dot; the whole type when it has no dot."""
    return F.when(F.instr(itype, ".") > 0, F.regexp_extract(itype, r"^(.*)\.[^.]*$", 1)).otherwise(itype)


def instance_size(itype: Column) -> Column:
    """Text after the last dot; the whole type when it has no dot."""
    return F.substring_index(itype, ".", -1)


def instance_scale(size: Column, scales=None) -> Column:
    """Capacity factor of a size; 1 for sizes off the list and for NULL."""
    scales = SIZE_SCALE if scales is None else scales
    pairs = []
    for key, weight in scales.items():
        pairs += [F.lit(key), F.lit(int(weight))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), size), F.lit(1)).cast("int")


def special_label(description: Column, labels=None) -> Column:
    """'VAT', 'Support' or 'Round' for tax, support and rounding lines, else NULL."""
    labels = SPECIAL_LABELS if labels is None else labels
    expr = None
    for marker, label in labels.items():
        expr = F.when(description == marker, label) if expr is None else expr.when(description == marker, label)
    return expr
