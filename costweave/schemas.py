"""Column layouts of the bill tables.

Columns are snake_case inside the engine; provider names only appear when a
table is exported or read back as CSV.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Normalised bill: one row per charge line of a bill file's current delivery.
NORMALIZED_COLUMNS = [
    "bill_month", "file_id", "line_no", "line_seq", "invoice_id", "payer_account_id",
    "linked_account_id", "record_id", "product_name", "rate_id", "subscription_id",
    "pricing_plan_id", "usage_type", "operation", "availability_zone", "reserved_instance",
    "item_description", "usage_start", "usage_end", "usage_quantity", "blended_rate",
    "blended_cost", "unblended_rate", "unblended_cost", "resource_id", "project", "tag_name",
    "tag_bill", "tag_billtag", "tag_division", "tag_customer",
]

# Allocated bill: the 37 published columns, in order, with the engine's keys in front.
ALLOCATED_PUBLISHED = [
    ("InvoiceID", "invoice_id", "string"),
    ("PayerAccountId", "payer_account_id", "string"),
    ("LinkedAccountId", "linked_account_id", "string"),
    ("RecordId", "record_id", "string"),
    ("ProductName", "product_name", "string"),
    ("RateId", "rate_id", "string"),
    ("SubscriptionId", "subscription_id", "string"),
    ("PricingPlanId", "pricing_plan_id", "string"),
    ("UsageType", "usage_type", "string"),
    ("Operation", "operation", "string"),
    ("AvailabilityZone", "availability_zone", "string"),
    ("ReservedInstance", "reserved_instance", "string"),
    ("ItemDescription", "item_description", "string"),
    ("UsageStartDate", "usage_start", "timestamp_ntz"),
    ("UsageEndDate", "usage_end", "timestamp_ntz"),
    ("UsageQuantity", "usage_quantity", "double"),
    ("BlendedRate", "blended_rate", "double"),
    ("BlendedCost", "blended_cost", "double"),
    ("UnBlendedRate", "unblended_rate", "double"),
    ("UnBlendedCost", "unblended_cost", "double"),
    ("ResourceId", "resource_id", "string"),
    ("user:Project", "project", "string"),
    ("user:Name", "tag_name", "string"),
    ("ProjectGroup", "project_group", "string"),
    ("CostDivision", "cost_division", "string"),
    ("InstanceType", "instance_type", "string"),
    ("Platform", "platform", "string"),
    ("AdjustedCost", "adjusted_cost", "double"),
    ("TotalCost", "total_cost", "double"),
    ("BillStart", "bill_start", "timestamp_ntz"),
    ("BillStop", "bill_stop", "timestamp_ntz"),
    ("BillTerminate", "bill_terminate", "timestamp_ntz"),
    ("BillCycle", "bill_cycle", "string"),
    ("InstanceSeries", "instance_series", "string"),
    ("InstanceSize", "instance_size", "string"),
    ("InstanceScale", "instance_scale", "int"),
    ("InstanceUsage", "instance_usage", "double"),
]

PUBLISHED_COLUMNS = [engine for _, engine, _ in ALLOCATED_PUBLISHED]

ALLOCATED_COLUMNS = (["bill_month", "file_id", "line_no", "line_seq"]
                     + PUBLISHED_COLUMNS[:25] + ["instance_type", "platform", "adjusted_cost",
                                                  "total_cost", "bill_start", "bill_stop",
                                                  "bill_terminate", "bill_cycle", "instance_series",
                                                  "instance_size", "instance_scale", "instance_usage"])

VERSION_COLUMNS = ALLOCATED_COLUMNS + ["is_estimated"]

# User tag columns of the raw bill, with the provider header each comes from.
USER_TAGS = [
    ("user:Project", "user_project"),
    ("user:Name", "user_name"),
    ("user:Bill", "user_bill"),
    ("user:billTag", "user_billtag"),
    ("user:Division", "user_division"),
    ("user:Customer", "user_customer"),
]

DEFAULT_PROJECT = "shared-services"


SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
               "timestamp_ntz": T.TimestampNTZType()}


def published_schema() -> T.StructType:
    """Declared schema of an exported allocated bill, by provider column name."""
    return T.StructType([T.StructField(name, SPARK_TYPES[kind], True) for name, _, kind in ALLOCATED_PUBLISHED])
