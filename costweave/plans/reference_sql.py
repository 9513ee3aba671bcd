"""Reference SQL (DuckDB dialect) stating what the bill jobs return.

The statements run over views named after the input tables (``bill_items``,
``bill_files``, ``resource_overrides``, ``cost_tags``, ...). They are written
independently of the Spark operators, row by row and with a recursive CTE
for tag tracing, and the tests compare each job with its statement.
"""

from __future__ import annotations

NA_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
      r"\x{202f}\x{205f}\x{3000}]")
TS_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
VAT = "税金 VAT 类型"
ROUNDING = "由于整合账单和小时行项目计算流程，该行项目包含舍入错误。"
EC2 = "Amazon Elastic Compute Cloud"


def _na(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({NA_LIST}) THEN NULL ELSE {expr} END"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _ts(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{TS_RE}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _sum(expr: str, digits: int = 10) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,{digits}))) AS DOUBLE)"


def _wsum(expr: str, window: str, digits: int = 10) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,{digits}))) OVER {window} AS DOUBLE)"


def _tag(header: str, column: str) -> str:
    return f"CASE WHEN list_contains(c.header_columns, '{header}') THEN {_na('i.' + column)} END"


FILES_CTE = r"""
files AS (
  SELECT *, nullif(regexp_extract(file_name, '(\d{4}-\d{2})\.csv(\.zip)?$', 1), '') AS bill_month
  FROM bill_files),
cur AS (
  SELECT * FROM files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1)"""

TEXT_COLS = ["invoice_id", "payer_account_id", "linked_account_id", "record_id", "product_name", "rate_id",
             "subscription_id", "pricing_plan_id", "usage_type", "operation", "availability_zone",
             "reserved_instance", "item_description"]


def _normalized_cte(name: str, files: str) -> str:
    text = ",\n    ".join(f"{_na('i.' + c)} AS {c}" for c in TEXT_COLS)
    return f"""
{name} AS (
  SELECT c.bill_month, i.file_id, i.line_no,
    CAST((CASE WHEN i.record_type = 'Rounding' THEN 1 ELSE 0 END) * 1099511627776 + i.line_no AS BIGINT) AS line_seq,
    {text},
    {_ts('i.usage_start_date')} AS usage_start,
    {_ts('i.usage_end_date')} AS usage_end,
    i.usage_quantity, i.blended_rate, i.blended_cost, i.unblended_rate, i.unblended_cost,
    {_na('i.resource_id')} AS resource_id,
    CASE WHEN list_contains(c.header_columns, 'user:Project') THEN {_na(_trim('i.user_project'))}
         ELSE 'shared-services' END AS project,
    {_tag('user:Name', 'user_name')} AS tag_name,
    {_tag('user:Bill', 'user_bill')} AS tag_bill,
    {_tag('user:billTag', 'user_billtag')} AS tag_billtag,
    {_tag('user:Division', 'user_division')} AS tag_division,
    {_tag('user:Customer', 'user_customer')} AS tag_customer
  FROM bill_items i JOIN {files} c ON i.file_id = c.file_id
  WHERE i.record_type IN ('LineItem', 'Rounding'))"""


NORMALIZED_COLS = ("bill_month, file_id, line_no, line_seq, invoice_id, payer_account_id, linked_account_id, "
                   "record_id, product_name, rate_id, subscription_id, pricing_plan_id, usage_type, operation, "
                   "availability_zone, reserved_instance, item_description, usage_start, usage_end, "
                   "usage_quantity, blended_rate, blended_cost, unblended_rate, unblended_cost, resource_id, "
                   "project, tag_name, tag_bill, tag_billtag, tag_division, tag_customer")

OVERRIDES_CTE = f"""
ov AS (
  SELECT resource_id, arg_min(project, line_no) AS override
  FROM resource_overrides
  WHERE resource_id IS NOT NULL AND project IS NOT NULL AND project NOT IN ({NA_LIST})
  GROUP BY resource_id)"""

# Tracing, month by month: a resource's fill in a bill is its first own tag,
# else its override, else its fill in the same payer's next month (when the
# resource is billed there). The recursion walks from each run's newest month back.
TRACE_CTES = """
ft AS (
  SELECT payer_account_id, bill_month, resource_id,
         arg_min(project, line_seq) FILTER (WHERE project IS NOT NULL) AS first_own,
         CAST(substr(bill_month, 1, 4) AS INTEGER) * 12 + CAST(substr(bill_month, 6, 2) AS INTEGER) AS m
  FROM nb WHERE resource_id IS NOT NULL
  GROUP BY payer_account_id, bill_month, resource_id),
rm AS (
  SELECT ft.*, ov.override FROM ft LEFT JOIN ov ON ft.resource_id = ov.resource_id),
val(payer_account_id, resource_id, m, fill) AS (
  SELECT r.payer_account_id, r.resource_id, r.m, coalesce(r.first_own, r.override)
  FROM rm r
  WHERE NOT EXISTS (SELECT 1 FROM rm n WHERE n.payer_account_id = r.payer_account_id
                    AND n.resource_id = r.resource_id AND n.m = r.m + 1)
  UNION ALL
  SELECT r.payer_account_id, r.resource_id, r.m, coalesce(r.first_own, r.override, v.fill)
  FROM rm r JOIN val v ON v.payer_account_id = r.payer_account_id AND v.resource_id = r.resource_id
                       AND v.m = r.m + 1),
tr AS (
  SELECT nb.* REPLACE (coalesce(nb.project, val.fill) AS project)
  FROM nb LEFT JOIN val ON val.payer_account_id = nb.payer_account_id AND val.resource_id = nb.resource_id
    AND val.m = CAST(substr(nb.bill_month, 1, 4) AS INTEGER) * 12 + CAST(substr(nb.bill_month, 6, 2) AS INTEGER))"""

MONITOR_CTES = f"""
tfirst AS (
  SELECT payer_account_id, bill_month, resource_id,
         arg_min(project, line_seq) FILTER (WHERE project IS NOT NULL) AS ip
  FROM tr WHERE resource_id IS NOT NULL GROUP BY payer_account_id, bill_month, resource_id),
mon AS (
  SELECT tr.*,
    CASE WHEN product_name = '{EC2}' AND contains(usage_type, 'MetricMonitorUsage')
              AND instr(resource_id, 'instance/') > 1
         THEN substr(resource_id, instr(resource_id, 'instance/') + 9) END AS inst
  FROM tr),
mt AS (
  SELECT mon.* EXCLUDE (inst, project), coalesce(tf.ip, mon.project) AS project
  FROM mon LEFT JOIN tfirst tf ON mon.inst IS NOT NULL AND tf.payer_account_id = mon.payer_account_id
    AND tf.bill_month = mon.bill_month AND tf.resource_id = mon.inst)"""

COST_TAG_CTE = f"""
ctm AS (
  SELECT project, arg_min({{'g': project_group, 'd': cost_division}}, line_no) AS t
  FROM (SELECT {_na('project')} AS project, {_na('project_group')} AS project_group,
               {_na('cost_division')} AS cost_division, line_no FROM cost_tags)
  WHERE project IS NOT NULL GROUP BY project)"""

PLATFORM_SQL = f"""CASE
  WHEN product_name IS NULL OR usage_type IS NULL OR item_description IS NULL THEN NULL
  WHEN product_name = 'Amazon DynamoDB' THEN 'DynamoDB'
  WHEN product_name = 'Amazon ElastiCache' THEN CASE WHEN contains(item_description, 'Memcached') THEN 'ElastiCache'
       WHEN contains(item_description, 'Redis') THEN 'Redis' ELSE 'ElastiCache' END
  WHEN product_name = 'Amazon Redshift' THEN 'Redshift'
  WHEN product_name = 'Amazon Simple Storage Service' THEN CASE WHEN contains(item_description, 'Glacier')
       THEN 'Glacier' ELSE 'S3' END
  WHEN product_name = 'Amazon Simple Queue Service' THEN 'SQS'
  WHEN product_name = 'Amazon Simple Notification Service' THEN 'SNS'
  WHEN product_name = 'AmazonCloudWatch' THEN 'CloudWatch'
  WHEN product_name = 'AWS CloudTrail' THEN 'CloudTrail'
  WHEN product_name IN ('Amazon RDS Service', 'Amazon Relational Database Service') THEN CASE
       WHEN contains(item_description, 'MySQL') THEN 'MySQL'
       WHEN contains(item_description, 'SQL Server') THEN 'SQL Server'
       WHEN contains(item_description, 'PostgreSQL') THEN 'PostgreSQL'
       WHEN contains(item_description, 'Oracle') THEN 'Oracle' ELSE 'RDS' END
  WHEN product_name = '{EC2}' THEN CASE
       WHEN contains(item_description, 'Linux') OR contains(item_description, 'linux') THEN 'Linux'
       WHEN contains(item_description, 'RHEL') THEN 'RHEL'
       WHEN contains(item_description, 'Windows') OR contains(item_description, 'windows') THEN 'Windows'
       WHEN contains(item_description, 'SQL Std') THEN 'SQL Std'
       WHEN contains(item_description, 'LoadBalancer') OR contains(item_description, 'load balancer') THEN 'ELB'
       WHEN contains(item_description, 'Elastic IP') THEN 'EIP'
       WHEN contains(usage_type, 'EBSOptimized') THEN 'EBSOptimized'
       WHEN contains(usage_type, 'EBS') THEN 'EBS'
       WHEN contains(usage_type, 'CW') THEN 'CloudWatch' ELSE 'EC2' END
  ELSE product_name END"""

_COLON = "substr(usage_type, instr(usage_type, ':') + 1)"

INSTANCE_TYPE_SQL = f"""CASE
  WHEN product_name IS NULL OR usage_type IS NULL OR item_description IS NULL THEN NULL
  WHEN product_name = 'Amazon DynamoDB' THEN CASE
       WHEN contains(usage_type, 'write') OR contains(usage_type, 'Write') THEN 'WriteCapacity'
       WHEN contains(usage_type, 'read') OR contains(usage_type, 'Read') THEN 'ReadCapacity'
       WHEN contains(usage_type, 'TimedStorage') THEN 'TimedStorage' ELSE usage_type END
  WHEN product_name IN ('Amazon ElastiCache', 'Amazon Redshift') THEN CASE
       WHEN contains(usage_type, ':') THEN {_COLON} ELSE usage_type END
  WHEN product_name = 'Amazon Simple Storage Service' THEN CASE
       WHEN contains(usage_type, 'DataTransfer') THEN 'DataTransfer'
       WHEN contains(usage_type, 'EarlyDelete') THEN 'EarlyDelete'
       WHEN contains(usage_type, 'Requests') THEN 'Requests'
       WHEN contains(usage_type, 'TimedStorage') THEN 'TimedStorage' ELSE usage_type END
  WHEN product_name = 'Amazon Simple Queue Service' THEN CASE
       WHEN contains(usage_type, 'Requests') THEN 'Requests' ELSE usage_type END
  WHEN product_name = 'Amazon Simple Notification Service' THEN CASE
       WHEN contains(usage_type, 'DataTransfer') THEN 'DataTransfer'
       WHEN contains(usage_type, 'DeliveryAttempts') THEN 'DeliveryAttempts'
       WHEN contains(usage_type, 'Requests') THEN 'Requests' ELSE usage_type END
  WHEN product_name = 'AmazonCloudWatch' THEN CASE
       WHEN contains(usage_type, 'DataProcessing') THEN 'DataProcessing' ELSE usage_type END
  WHEN product_name = 'AWS CloudTrail' THEN CASE
       WHEN contains(usage_type, 'EventsRecorded') THEN 'EventsRecorded' ELSE usage_type END
  WHEN product_name IN ('Amazon RDS Service', 'Amazon Relational Database Service') THEN CASE
       WHEN contains(usage_type, ':') THEN {_COLON}
       WHEN contains(usage_type, 'DataTransfer') THEN 'DataTransfer'
       WHEN contains(usage_type, 'CloudFront') THEN 'CloudFront' ELSE usage_type END
  WHEN product_name = '{EC2}' THEN CASE
       WHEN contains(usage_type, ':') THEN {_COLON}
       WHEN contains(usage_type, 'LoadBalancer') THEN 'LoadBalancer'
       WHEN contains(usage_type, 'DataTransfer') THEN 'DataTransfer'
       WHEN contains(usage_type, 'DataProcessing') THEN 'DataProcessing'
       WHEN contains(usage_type, 'CloudFront') THEN 'CloudFront' ELSE usage_type END
  ELSE usage_type END"""

SCALE_SQL = """CASE instance_size WHEN 'micro' THEN 1 WHEN 'small' THEN 2 WHEN 'medium' THEN 4 WHEN 'large' THEN 8
  WHEN 'xlarge' THEN 16 WHEN '2xlarge' THEN 32 WHEN '4xlarge' THEN 64 WHEN '8xlarge' THEN 128
  WHEN '10xlarge' THEN 160 WHEN '16xlarge' THEN 256 WHEN '32xlarge' THEN 512 WHEN '64xlarge' THEN 1024
  WHEN '128xlarge' THEN 2048 ELSE 1 END"""

LABEL_SQL = (f"CASE item_description WHEN '{VAT}' THEN 'VAT' WHEN 'Recurring Fee' THEN 'Support' "
             f"WHEN '{ROUNDING}' THEN 'Round' END")


def _classify_ctes(src: str) -> str:
    return f"""
k1 AS (
  SELECT {src}.*, {PLATFORM_SQL} AS platform0, {INSTANCE_TYPE_SQL} AS instance_type0 FROM {src}),
k2 AS (
  SELECT k1.*,
    CASE WHEN contains(instance_type0, '.') THEN regexp_extract(instance_type0, '^(.*)\\.[^.]*$', 1)
         ELSE instance_type0 END AS series0,
    CASE WHEN contains(instance_type0, '.') THEN regexp_extract(instance_type0, '\\.([^.]*)$', 1)
         ELSE instance_type0 END AS instance_size0,
    {LABEL_SQL} AS label
  FROM k1),
cl AS (
  SELECT k2.* EXCLUDE (platform0, instance_type0, series0, instance_size0, label, product_name, usage_type),
    CASE WHEN label = 'VAT' THEN 'VAT' ELSE product_name END AS product_name,
    coalesce(label, usage_type) AS usage_type,
    coalesce(label, platform0) AS platform,
    coalesce(label, instance_type0) AS instance_type,
    coalesce(label, series0) AS instance_series,
    coalesce(label, instance_size0) AS instance_size,
    CAST(CASE WHEN label IS NOT NULL THEN 1 ELSE {SCALE_SQL.replace('instance_size', 'instance_size0')} END
         AS INTEGER) AS instance_scale
  FROM k2),
clu AS (
  SELECT cl.*, usage_quantity * instance_scale AS instance_usage FROM cl)"""


def _alloc_ctes(key: str, on: str) -> str:
    return f"""
pools AS (
  SELECT clu.*,
    {_wsum('unblended_cost', 'w')} AS pool_cost,
    {_wsum('CASE WHEN resource_id IS NOT NULL THEN instance_usage END', 'w', 20)} AS pool_usage
  FROM clu
  WINDOW w AS (PARTITION BY {key}, product_name, platform, instance_series)),
adj AS (
  SELECT pools.* EXCLUDE (pool_cost, pool_usage),
    CASE WHEN product_name IS NULL OR platform IS NULL OR instance_series IS NULL
              OR pool_usage IS NULL OR pool_usage = 0 THEN unblended_cost
         WHEN resource_id IS NOT NULL THEN instance_usage * pool_cost / pool_usage
         ELSE 0.0 END AS adjusted_cost
  FROM pools),
fig AS (
  SELECT {key},
    coalesce({_sum('adjusted_cost')}, 0.0) AS total_cost_sum,
    coalesce({_sum('CASE WHEN project IS NULL THEN adjusted_cost END')}, 0.0) AS untagged_cost_sum,
    max(usage_start) FILTER (WHERE platform IS DISTINCT FROM 'Support') AS last_start,
    min(usage_start) FILTER (WHERE item_description = '{VAT}') AS bill_start,
    max(usage_end) FILTER (WHERE item_description = '{VAT}') AS vat_end
  FROM adj GROUP BY {key}),
rate AS (
  SELECT {key}, total_cost_sum, untagged_cost_sum,
    CASE WHEN untagged_cost_sum = 0 OR total_cost_sum - untagged_cost_sum = 0 THEN 1.0
         ELSE total_cost_sum / (total_cost_sum - untagged_cost_sum) END AS untagged_rate,
    bill_start, last_start + INTERVAL 1 HOUR AS bill_stop, vat_end + INTERVAL 1 SECOND AS bill_terminate,
    strftime(last_start, '%Y-%m') AS bill_cycle
  FROM fig),
al AS (
  SELECT adj.bill_month, adj.file_id, adj.line_no, adj.line_seq, adj.invoice_id, adj.payer_account_id,
    adj.linked_account_id, adj.record_id, adj.product_name, adj.rate_id, adj.subscription_id,
    adj.pricing_plan_id, adj.usage_type, adj.operation, adj.availability_zone, adj.reserved_instance,
    adj.item_description, adj.usage_start, adj.usage_end, adj.usage_quantity, adj.blended_rate,
    adj.blended_cost, adj.unblended_rate, adj.unblended_cost, adj.resource_id, adj.project, adj.tag_name,
    ctm.t.g AS project_group, ctm.t.d AS cost_division, adj.instance_type, adj.platform, adj.adjusted_cost,
    CASE WHEN adj.project IS NULL THEN 0.0 ELSE adj.adjusted_cost * rate.untagged_rate END AS total_cost,
    rate.bill_start, rate.bill_stop, rate.bill_terminate, rate.bill_cycle, adj.instance_series,
    adj.instance_size, adj.instance_scale, adj.instance_usage
  FROM adj LEFT JOIN ctm ON adj.project = ctm.project
  JOIN rate ON {on})"""


ALLOC_CTES = _alloc_ctes("payer_account_id, bill_month",
                         "rate.payer_account_id = adj.payer_account_id AND rate.bill_month = adj.bill_month")


NORMALIZED_WITH = "WITH " + FILES_CTE.strip() + "," + _normalized_cte("nb", "cur")
TRACED_WITH = "WITH RECURSIVE " + FILES_CTE.strip() + "," + _normalized_cte("nb", "cur") + "," + OVERRIDES_CTE + "," + TRACE_CTES
MONITORED_WITH = TRACED_WITH + "," + MONITOR_CTES
ALLOCATED_WITH = MONITORED_WITH + "," + COST_TAG_CTE + "," + _classify_ctes("mt") + "," + ALLOC_CTES
CLASSIFIED_NORMALIZED_WITH = NORMALIZED_WITH + "," + _classify_ctes("nb")

NORMALIZED_BILL = NORMALIZED_WITH + f"\nSELECT {NORMALIZED_COLS} FROM nb"

FILTERED_RECORD_TYPES = FILES_CTE.join(["WITH ", """
SELECT i.file_id, i.line_no, i.record_type,
  CAST((CASE WHEN i.record_type = 'Rounding' THEN 1 ELSE 0 END) * 1099511627776 + i.line_no AS BIGINT) AS line_seq
FROM bill_items i JOIN cur c ON i.file_id = c.file_id
WHERE i.record_type IN ('LineItem', 'Rounding')"""])

ALIGNED_TAG_COLUMNS = """
SELECT i.file_id, i.line_no,
  CASE WHEN list_contains(f.header_columns, 'user:Project') THEN i.user_project ELSE 'shared-services' END AS user_project,
  CASE WHEN list_contains(f.header_columns, 'user:Name') THEN i.user_name END AS user_name,
  CASE WHEN list_contains(f.header_columns, 'user:Bill') THEN i.user_bill END AS user_bill,
  CASE WHEN list_contains(f.header_columns, 'user:billTag') THEN i.user_billtag END AS user_billtag,
  CASE WHEN list_contains(f.header_columns, 'user:Division') THEN i.user_division END AS user_division,
  CASE WHEN list_contains(f.header_columns, 'user:Customer') THEN i.user_customer END AS user_customer
FROM bill_items i JOIN bill_files f ON i.file_id = f.file_id"""

CLEANED_PROJECT_TAG = f"SELECT file_id, line_no, {_na(_trim('user_project'))} AS project FROM bill_items"

_WITHIN = """
ft AS (
  SELECT payer_account_id, bill_month, resource_id,
         arg_min(project, line_seq) FILTER (WHERE project IS NOT NULL) AS first_own
  FROM nb WHERE resource_id IS NOT NULL GROUP BY payer_account_id, bill_month, resource_id)"""

PROJECTS_WITHIN_MONTH = NORMALIZED_WITH + "," + _WITHIN + """
SELECT nb.file_id, nb.line_no, coalesce(nb.project, ft.first_own) AS project
FROM nb LEFT JOIN ft ON ft.payer_account_id = nb.payer_account_id AND ft.bill_month = nb.bill_month
  AND ft.resource_id = nb.resource_id"""

PROJECTS_FROM_OVERRIDES = NORMALIZED_WITH + "," + _WITHIN + "," + OVERRIDES_CTE + """
SELECT nb.file_id, nb.line_no,
  coalesce(nb.project, ft.first_own, CASE WHEN nb.resource_id IS NOT NULL THEN ov.override END) AS project
FROM nb LEFT JOIN ft ON ft.payer_account_id = nb.payer_account_id AND ft.bill_month = nb.bill_month
  AND ft.resource_id = nb.resource_id
LEFT JOIN ov ON ov.resource_id = nb.resource_id"""

TRACED_BILL = TRACED_WITH + f"\nSELECT {NORMALIZED_COLS} FROM tr"
PROJECTS_FROM_NEXT_MONTH = TRACED_WITH + "\nSELECT file_id, line_no, project FROM tr"
MONITORING_PROJECTS = MONITORED_WITH + "\nSELECT file_id, line_no, project FROM mt"
DISTINCT_BILL_PROJECTS = TRACED_WITH + """
SELECT DISTINCT payer_account_id, bill_month, project FROM tr WHERE project IS NOT NULL"""
MONTH_PROJECT_MAP = TRACED_WITH + "," + COST_TAG_CTE + """
SELECT d.payer_account_id, d.bill_month, d.project, ctm.t.g AS project_group, ctm.t.d AS cost_division
FROM (SELECT DISTINCT payer_account_id, bill_month, project FROM tr WHERE project IS NOT NULL) d
LEFT JOIN ctm ON ctm.project = d.project"""
LINE_COST_TAGS = MONITORED_WITH + "," + COST_TAG_CTE + """
SELECT mt.file_id, mt.line_no, mt.project, ctm.t.g AS project_group, ctm.t.d AS cost_division
FROM mt LEFT JOIN ctm ON ctm.project = mt.project"""
FORCED_PRODUCT_PROJECT = NORMALIZED_WITH + """
SELECT file_id, line_no, CASE WHEN product_name = 'Amazon DynamoDB' THEN 'shared-services' ELSE project END AS project
FROM nb"""

LINE_PLATFORM = NORMALIZED_WITH + f"\nSELECT file_id, line_no, {PLATFORM_SQL} AS platform FROM nb"
LINE_INSTANCE_TYPE = NORMALIZED_WITH + f"\nSELECT file_id, line_no, {INSTANCE_TYPE_SQL} AS instance_type FROM nb"
LINE_SERIES_SIZE = NORMALIZED_WITH + "," + _classify_ctes("nb") + """
SELECT file_id, line_no, series0 AS instance_series, instance_size0 AS instance_size FROM k2"""
LINE_SCALE = NORMALIZED_WITH + "," + _classify_ctes("nb") + f"""
SELECT file_id, line_no, CAST({SCALE_SQL.replace('instance_size', 'instance_size0')} AS INTEGER) AS instance_scale
FROM k2"""
LINE_LABELS = CLASSIFIED_NORMALIZED_WITH + """
SELECT file_id, line_no, product_name, usage_type, platform, instance_type, instance_series, instance_size,
  instance_scale FROM cl"""
LINE_NORMALIZED_USAGE = CLASSIFIED_NORMALIZED_WITH + "\nSELECT file_id, line_no, instance_usage FROM clu"

_PERIOD_SELECT = f"""
per AS (
  SELECT payer_account_id, bill_month,
    min(usage_start) FILTER (WHERE item_description = '{VAT}') AS bill_start,
    max(usage_start) FILTER (WHERE platform IS DISTINCT FROM 'Support') + INTERVAL 1 HOUR AS bill_stop,
    max(usage_end) FILTER (WHERE item_description = '{VAT}') + INTERVAL 1 SECOND AS bill_terminate,
    strftime(max(usage_start) FILTER (WHERE platform IS DISTINCT FROM 'Support'), '%Y-%m') AS bill_cycle
  FROM clu GROUP BY payer_account_id, bill_month)"""

BILL_PERIODS = CLASSIFIED_NORMALIZED_WITH + "," + _PERIOD_SELECT + """
SELECT payer_account_id, bill_month, bill_start, bill_stop, bill_terminate, bill_cycle,
  CAST(floor((epoch_us(bill_terminate) - epoch_us(bill_stop)) / 3600000000.0) AS BIGINT) AS hours_left
FROM per"""
LINE_BILL_PERIODS = CLASSIFIED_NORMALIZED_WITH + "," + _PERIOD_SELECT + """
SELECT clu.file_id, clu.line_no, per.bill_start, per.bill_stop, per.bill_terminate, per.bill_cycle
FROM clu JOIN per ON per.payer_account_id = clu.payer_account_id AND per.bill_month = clu.bill_month"""

DELIVERY_ESTIMATE_FLAGS = "WITH " + FILES_CTE.strip() + """
SELECT f.file_id, f.payer_account_id, f.bill_month,
  coalesce((SELECT bool_or(i.invoice_id = 'Estimated') FROM bill_items i
            WHERE i.file_id = f.file_id AND i.record_type IN ('LineItem', 'Rounding')), false) AS is_estimated
FROM files f"""

LINE_ADJUSTED_COST = ALLOCATED_WITH + "\nSELECT file_id, line_no, adjusted_cost FROM al"
BILL_UNTAGGED_RATES = ALLOCATED_WITH + """
SELECT payer_account_id, bill_month, total_cost_sum, untagged_cost_sum, untagged_rate FROM rate"""
LINE_TOTAL_COST = ALLOCATED_WITH + "\nSELECT file_id, line_no, total_cost FROM al"
ALLOCATED_BILL = ALLOCATED_WITH + "\nSELECT * FROM al"

POOL_RATES = MONITORED_WITH + "," + COST_TAG_CTE + "," + _classify_ctes("mt") + f"""
SELECT payer_account_id, bill_month, product_name, platform, instance_series,
  {_sum('unblended_cost')} AS pool_cost,
  {_sum('CASE WHEN resource_id IS NULL THEN unblended_cost END')} AS fee_cost,
  {_sum('CASE WHEN resource_id IS NOT NULL THEN instance_usage END', 20)} AS pool_usage,
  CASE WHEN {_sum('CASE WHEN resource_id IS NOT NULL THEN instance_usage END', 20)} <> 0
       THEN {_sum('unblended_cost')} / {_sum('CASE WHEN resource_id IS NOT NULL THEN instance_usage END', 20)}
       END AS effective_rate,
  count(*) FILTER (WHERE resource_id IS NOT NULL) AS usage_rows,
  count(*) FILTER (WHERE resource_id IS NULL) AS fee_rows
FROM clu
WHERE product_name IS NOT NULL AND platform IS NOT NULL AND instance_series IS NOT NULL
GROUP BY payer_account_id, bill_month, product_name, platform, instance_series"""

DIVISION_MONTH_COST = ALLOCATED_WITH + f"""
SELECT bill_month, cost_division, {_sum('total_cost')} AS total_cost, {_sum('adjusted_cost')} AS adjusted_cost,
  {_sum('unblended_cost')} AS unblended_cost, count(*) AS line_count
FROM al GROUP BY bill_month, cost_division"""

PROJECT_MONTH_COST = ALLOCATED_WITH + f"""
SELECT bill_month, project, max(project_group) AS project_group, max(cost_division) AS cost_division,
  {_sum('total_cost')} AS total_cost, {_sum('adjusted_cost')} AS adjusted_cost,
  {_sum('unblended_cost')} AS unblended_cost, count(*) AS line_count,
  count(DISTINCT resource_id) AS resource_count
FROM al GROUP BY bill_month, project"""

UNTAGGED_RESOURCE_SPEND = ALLOCATED_WITH + f"""
SELECT bill_month, linked_account_id, resource_id, {_sum('adjusted_cost')} AS untagged_cost,
  {_sum('unblended_cost')} AS unblended_cost, count(*) AS line_count,
  resource_id IS NOT NULL AND resource_id IN (SELECT resource_id FROM resource_overrides) AS has_override
FROM al WHERE project IS NULL GROUP BY bill_month, linked_account_id, resource_id"""

UNMAPPED_PROJECT_SPEND = ALLOCATED_WITH + f"""
SELECT bill_month, project, {_sum('total_cost')} AS total_cost, {_sum('unblended_cost')} AS unblended_cost,
  count(*) AS line_count,
  (SELECT min(ct.project) FROM cost_tags ct
   WHERE lower({_trim('ct.project')}) = lower({_trim('al.project')})) AS closest_key
FROM al
WHERE project IS NOT NULL AND project NOT IN (SELECT project FROM cost_tags WHERE project IS NOT NULL)
GROUP BY bill_month, project"""

ACCOUNT_TAG_COVERAGE = TRACED_WITH + f""",
cov AS (
  SELECT nb.bill_month, nb.linked_account_id,
    {_sum('nb.unblended_cost')} AS unblended_cost,
    {_sum('CASE WHEN nb.project IS NOT NULL THEN nb.unblended_cost END')} AS raw_tagged_cost,
    {_sum('CASE WHEN tr.project IS NOT NULL THEN tr.unblended_cost END')} AS traced_tagged_cost
  FROM nb JOIN tr ON nb.file_id = tr.file_id AND nb.line_no = tr.line_no AND nb.line_seq = tr.line_seq
  GROUP BY nb.bill_month, nb.linked_account_id)
SELECT *, CASE WHEN unblended_cost <> 0 THEN raw_tagged_cost / unblended_cost END AS raw_share,
  CASE WHEN unblended_cost <> 0 THEN traced_tagged_cost / unblended_cost END AS traced_share
FROM cov"""

TOP_RESOURCES_BY_COST = ALLOCATED_WITH + f""",
pr AS (
  SELECT bill_month, resource_id, {_sum('adjusted_cost')} AS cost, max(project) AS project
  FROM al WHERE resource_id IS NOT NULL GROUP BY bill_month, resource_id)
SELECT bill_month, CAST(rank AS INTEGER) AS rank, resource_id, cost, project FROM (
  SELECT *, row_number() OVER (PARTITION BY bill_month ORDER BY cost DESC NULLS LAST, resource_id) AS rank
  FROM pr) WHERE rank <= 10"""

HEAVY_HITTER_RESOURCES = NORMALIZED_WITH + f""",
tot AS (SELECT bill_month, {_sum('unblended_cost')} AS month_cost FROM nb GROUP BY bill_month),
pr AS (SELECT bill_month, resource_id, {_sum('unblended_cost')} AS cost FROM nb
       WHERE resource_id IS NOT NULL GROUP BY bill_month, resource_id)
SELECT pr.bill_month, pr.resource_id, pr.cost FROM pr JOIN tot USING (bill_month)
WHERE pr.cost >= 0.01 * tot.month_cost"""

DAILY_ACCOUNT_COST = NORMALIZED_WITH + f"""
SELECT CAST(usage_start AS DATE) AS usage_date, linked_account_id, {_sum('unblended_cost')} AS unblended_cost,
  {_sum('blended_cost')} AS blended_cost, count(*) AS line_count
FROM nb WHERE usage_start IS NOT NULL GROUP BY 1, 2"""

USAGE_EPOCH_SECONDS = f"""
SELECT file_id, line_no, epoch_us({_ts('usage_start_date')}) / 1000000.0 AS start_epoch,
  epoch_us({_ts('usage_end_date')}) / 1000000.0 AS end_epoch
FROM bill_items"""

MONTH_NEIGHBOURS = "WITH " + FILES_CTE.strip() + """
SELECT DISTINCT bill_month,
  strftime(CAST(bill_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month,
  strftime(CAST(bill_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
FROM files WHERE bill_month IS NOT NULL"""

NULL_RATE_LINES = "WITH " + FILES_CTE.strip() + f""",
li AS (
  SELECT c.bill_month, i.file_id, i.line_no, i.payer_account_id, i.linked_account_id, i.product_name,
    i.resource_id,
    CASE WHEN list_contains(c.header_columns, 'user:Project') THEN {_na('i.user_project')}
         ELSE 'shared-services' END AS project,
    i.unblended_cost
  FROM bill_items i JOIN cur c ON i.file_id = c.file_id WHERE i.record_type = 'LineItem'),
r AS (
  SELECT payer_account_id, bill_month, {_sum('unblended_cost')} AS total,
    coalesce({_sum('CASE WHEN project IS NULL THEN unblended_cost END')}, 0.0) AS untagged
  FROM li GROUP BY payer_account_id, bill_month)
SELECT li.*, CASE WHEN r.untagged = 0 OR r.total - r.untagged = 0 THEN 1.0
                  ELSE r.total / (r.total - r.untagged) END AS null_rate
FROM li JOIN r USING (payer_account_id, bill_month)"""

NEWEST_MONTH_LINES = NULL_RATE_LINES.replace("\nSELECT li.*,", "\n, x AS (SELECT li.*,", 1) + """)
SELECT * FROM x WHERE bill_month = (SELECT max(bill_month) FROM x)"""

# --- every delivery allocated on its own, then one version per bill ----------------------------

_MONTH_OF = "CAST(substr({t}.bill_month, 1, 4) AS INTEGER) * 12 + CAST(substr({t}.bill_month, 6, 2) AS INTEGER)"

VERSION_TRACE_CTES = f"""
fv AS (
  SELECT file_id, resource_id, arg_min(project, line_seq) FILTER (WHERE project IS NOT NULL) AS first_own
  FROM nv WHERE resource_id IS NOT NULL GROUP BY file_id, resource_id),
tv AS (
  SELECT nv.* REPLACE (coalesce(nv.project, fv.first_own, ov.override, nx.fill) AS project)
  FROM nv
  LEFT JOIN fv ON fv.file_id = nv.file_id AND fv.resource_id = nv.resource_id
  LEFT JOIN ov ON ov.resource_id = nv.resource_id
  LEFT JOIN val nx ON nx.payer_account_id = nv.payer_account_id AND nx.resource_id = nv.resource_id
    AND nx.m = {_MONTH_OF.format(t='nv')} + 1),
tvf AS (
  SELECT file_id, resource_id, arg_min(project, line_seq) FILTER (WHERE project IS NOT NULL) AS ip
  FROM tv WHERE resource_id IS NOT NULL GROUP BY file_id, resource_id),
vmon AS (
  SELECT tv.*,
    CASE WHEN product_name = '{EC2}' AND contains(usage_type, 'MetricMonitorUsage')
              AND instr(resource_id, 'instance/') > 1
         THEN substr(resource_id, instr(resource_id, 'instance/') + 9) END AS inst
  FROM tv),
vmt AS (
  SELECT vmon.* EXCLUDE (inst, project), coalesce(tf.ip, vmon.project) AS project
  FROM vmon LEFT JOIN tvf tf ON vmon.inst IS NOT NULL AND tf.file_id = vmon.file_id AND tf.resource_id = vmon.inst),
fl AS (
  SELECT f.file_id, f.payer_account_id, f.bill_month, f.delivered_at,
    coalesce((SELECT bool_or(i.invoice_id = 'Estimated') FROM bill_items i
              WHERE i.file_id = f.file_id AND i.record_type IN ('LineItem', 'Rounding')), false) AS is_estimated
  FROM files f)"""

VERSIONS_WITH = (TRACED_WITH + "," + _normalized_cte("nv", "files") + "," + VERSION_TRACE_CTES + ","
                 + COST_TAG_CTE + "," + _classify_ctes("vmt") + ","
                 + _alloc_ctes("payer_account_id, bill_month, file_id", "rate.file_id = adj.file_id") + """,
ver AS (SELECT al.*, fl.is_estimated FROM al JOIN fl ON al.file_id = fl.file_id),
ch AS (
  SELECT payer_account_id, bill_month,
    coalesce(arg_max(file_id, (delivered_at, file_id)) FILTER (WHERE NOT is_estimated),
             arg_max(file_id, (delivered_at, file_id)) FILTER (WHERE is_estimated)) AS file_id
  FROM fl GROUP BY payer_account_id, bill_month),
res AS (SELECT * FROM ver WHERE file_id IN (SELECT file_id FROM ch))""")

ALLOCATED_VERSIONS = VERSIONS_WITH + "\nSELECT * FROM ver"
RESOLVED_VERSIONS = VERSIONS_WITH + "\nSELECT * FROM res"
RESTATED_MONTH = VERSIONS_WITH + "\nSELECT * FROM res WHERE bill_month = '2017-11'"

OPEN_MONTHS_REFRESH = VERSIONS_WITH + """,
vis AS (SELECT * FROM files WHERE delivered_at <= TIMESTAMP '2017-12-21 06:00:00'),
endm AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM vis WHERE bill_month = '2017-12') THEN '2017-12' ELSE '2017-11' END
         AS m),
endf AS (
  SELECT arg_max(file_id, (delivered_at, file_id)) AS file_id FROM vis
  WHERE bill_month = (SELECT m FROM endm) GROUP BY file_name),
scope AS (
  SELECT m FROM endm
  UNION ALL
  SELECT strftime(CAST((SELECT m FROM endm) || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
  WHERE NOT EXISTS (SELECT 1 FROM endf)
     OR EXISTS (SELECT 1 FROM bill_items i JOIN endf ON i.file_id = endf.file_id WHERE i.invoice_id = 'Estimated'))
SELECT * FROM res WHERE bill_month IN (SELECT m FROM scope)"""

MERGED_FINAL_BILLS = VERSIONS_WITH + """,
fin AS (
  SELECT arg_max(file_id, (delivered_at, file_id)) AS file_id FROM fl
  WHERE NOT is_estimated AND bill_month BETWEEN '2016-01' AND '2017-12'
  GROUP BY payer_account_id, bill_month)
SELECT * FROM ver WHERE file_id IN (SELECT file_id FROM fin)"""

LATEST_STOP_MARKER = VERSIONS_WITH + """
SELECT min(payer_account_id) AS payer_account_id, bill_stop FROM res
WHERE bill_stop = (SELECT max(bill_stop) FROM res) GROUP BY bill_stop"""

ESTIMATE_FINAL_DELTA = VERSIONS_WITH + f""",
pairs AS (
  SELECT payer_account_id, bill_month,
    arg_max(file_id, (delivered_at, file_id)) FILTER (WHERE is_estimated) AS est_id,
    arg_max(file_id, (delivered_at, file_id)) FILTER (WHERE NOT is_estimated) AS fin_id
  FROM fl GROUP BY payer_account_id, bill_month
  HAVING bool_or(is_estimated) AND bool_or(NOT is_estimated)),
e AS (SELECT payer_account_id, bill_month, project, {_sum('total_cost')} AS c FROM ver
      WHERE file_id IN (SELECT est_id FROM pairs) GROUP BY ALL),
f AS (SELECT payer_account_id, bill_month, project, {_sum('total_cost')} AS c FROM ver
      WHERE file_id IN (SELECT fin_id FROM pairs) GROUP BY ALL)
SELECT coalesce(e.payer_account_id, f.payer_account_id) AS payer_account_id,
  coalesce(e.bill_month, f.bill_month) AS bill_month,
  CASE WHEN e.payer_account_id IS NOT NULL THEN e.project ELSE f.project END AS project,
  coalesce(e.c, 0.0) AS estimated_cost, coalesce(f.c, 0.0) AS final_cost,
  coalesce(f.c, 0.0) - coalesce(e.c, 0.0) AS delta
FROM e FULL OUTER JOIN f ON e.payer_account_id = f.payer_account_id AND e.bill_month = f.bill_month
  AND e.project IS NOT DISTINCT FROM f.project"""

MONTH_OVER_MONTH = VERSIONS_WITH + f""",
mc AS (SELECT project, bill_month, {_sum('total_cost')} AS cost FROM res GROUP BY project, bill_month)
SELECT a.project, a.bill_month, a.cost, b.cost AS prev_cost, a.cost - b.cost AS change,
  CASE WHEN b.cost <> 0 THEN (a.cost - b.cost) / b.cost END AS change_ratio
FROM mc a LEFT JOIN mc b ON a.project IS NOT DISTINCT FROM b.project
  AND b.bill_month = strftime(CAST(a.bill_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

# --- streams, exports and other bill reports -------------------------------------------------

MONTH_TO_DATE_COST = NORMALIZED_WITH + f"""
SELECT payer_account_id, bill_month, linked_account_id, {_sum('unblended_cost')} AS unblended_cost,
  {_sum('blended_cost')} AS blended_cost, count(*) AS line_count, max(usage_start) AS last_usage_start
FROM nb WHERE line_seq < 1099511627776 GROUP BY payer_account_id, bill_month, linked_account_id"""

HOURLY_PRODUCT_COST = NORMALIZED_WITH + f"""
SELECT date_trunc('hour', usage_start) AS usage_hour, product_name, {_sum('unblended_cost')} AS unblended_cost,
  count(*) AS line_count
FROM nb WHERE line_seq < 1099511627776 AND usage_start IS NOT NULL GROUP BY 1, 2"""

EXPORTED_MONTHS = ALLOCATED_WITH + f"""
SELECT bill_month, count(*) AS rows_written, {_sum('total_cost')} AS total_cost FROM al GROUP BY bill_month"""

APPENDED_EXPORT_ROWS = ALLOCATED_WITH + """
SELECT * EXCLUDE (bill_month, file_id, line_no, line_seq) FROM al"""

STACKED_COST_TAGS = TRACED_WITH + "," + COST_TAG_CTE + """,
mp AS (
  SELECT d.payer_account_id, d.bill_month, d.project, ctm.t.g AS project_group, ctm.t.d AS cost_division
  FROM (SELECT DISTINCT payer_account_id, bill_month, project FROM tr WHERE project IS NOT NULL) d
  LEFT JOIN ctm ON ctm.project = d.project)
SELECT payer_account_id, bill_month, 'month' AS source, project, project_group, cost_division FROM mp
UNION ALL
SELECT b.payer_account_id, b.bill_month, 'master', c.project, c.project_group, c.cost_division
FROM (SELECT DISTINCT payer_account_id, bill_month FROM tr) b, cost_tags c"""

ACCOUNT_COST_ANOMALIES = NORMALIZED_WITH + f""",
daily AS (
  SELECT CAST(usage_start AS DATE) AS usage_date, linked_account_id, {_sum('unblended_cost')} AS cost
  FROM nb WHERE usage_start IS NOT NULL GROUP BY 1, 2),
st AS (
  SELECT usage_date, linked_account_id, cost,
    avg(cost) OVER w AS mean, stddev_pop(cost) OVER w AS sd,
    count(*) OVER (PARTITION BY linked_account_id ORDER BY usage_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
  FROM daily
  WINDOW w AS (PARTITION BY linked_account_id ORDER BY usage_date
               RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT usage_date, linked_account_id, cost, mean, sd, (cost - mean) / sd AS z FROM st
WHERE history >= 7 AND sd <> 0 AND abs((cost - mean) / sd) >= 3"""

PROJECTED_MONTH_COST = ALLOCATED_WITH + f""",
est AS (
  SELECT c.file_id FROM cur c
  WHERE EXISTS (SELECT 1 FROM bill_items i WHERE i.file_id = c.file_id
                AND i.record_type IN ('LineItem', 'Rounding') AND i.invoice_id = 'Estimated')),
pc AS (
  SELECT payer_account_id, bill_month, project, {_sum('total_cost')} AS cost_to_date, max(bill_stop) AS bill_stop
  FROM al WHERE file_id IN (SELECT file_id FROM est) GROUP BY payer_account_id, bill_month, project),
hrs AS (
  SELECT pc.*,
    (epoch_us(bill_stop) - epoch_us(CAST(bill_month || '-01' AS TIMESTAMP))) / 3600000000.0 AS elapsed_hours,
    (epoch_us(CAST(bill_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH)
     - epoch_us(CAST(bill_month || '-01' AS TIMESTAMP))) / 3600000000.0 AS month_hours
  FROM pc)
SELECT payer_account_id, bill_month, project, cost_to_date, elapsed_hours, month_hours,
  CASE WHEN elapsed_hours > 0 THEN cost_to_date * month_hours / elapsed_hours END AS projected_cost
FROM hrs"""

_ITEM_CONTENT = ("file_id, invoice_id, payer_account_id, linked_account_id, record_type, record_id, product_name, "
                 "rate_id, subscription_id, pricing_plan_id, usage_type, operation, availability_zone, "
                 "reserved_instance, item_description, usage_start_date, usage_end_date, usage_quantity, "
                 "blended_rate, blended_cost, unblended_rate, unblended_cost, resource_id, user_project, user_name, "
                 "user_bill, user_billtag, user_division, user_customer")

LINE_CHECK_FAILURES = f"""
WITH files AS (
  SELECT *, regexp_extract(file_name, '(\\d{{4}}-\\d{{2}})\\.csv(\\.zip)?$', 1) AS bill_month FROM bill_files),
li AS (
  SELECT i.*, {_ts('i.usage_start_date')} AS s, {_ts('i.usage_end_date')} AS e, f.bill_month
  FROM bill_items i LEFT JOIN files f ON f.file_id = i.file_id),
rep AS (
  SELECT file_id, line_no FROM (
    SELECT file_id, line_no, min(line_no) OVER (PARTITION BY {_ITEM_CONTENT}) AS first
    FROM bill_items) WHERE line_no > first)
SELECT file_id, line_no, 'bad_date' AS "check" FROM li WHERE record_type = 'LineItem' AND (s IS NULL OR e IS NULL)
UNION ALL SELECT file_id, line_no, 'end_before_start' FROM li WHERE record_type = 'LineItem' AND e < s
UNION ALL SELECT file_id, line_no, 'no_cost' FROM li WHERE record_type = 'LineItem' AND unblended_cost IS NULL
UNION ALL SELECT file_id, line_no, 'early_usage' FROM li
  WHERE record_type = 'LineItem' AND s < CAST(bill_month || '-01' AS TIMESTAMP)
UNION ALL SELECT file_id, line_no, 'repeat' FROM rep"""

LINKED_RESOURCE_GROUPS = TRACED_WITH.replace("WITH RECURSIVE ", "WITH RECURSIVE ", 1) + f""",
e0 AS (
  SELECT volume_id AS src, a.instance_id AS dst FROM (SELECT volume_id, unnest(attachments) AS a FROM ebs_volumes)
  UNION SELECT public_ip, instance_id FROM elastic_ips WHERE instance_id IS NOT NULL AND instance_id <> ''
  UNION SELECT account_id || ':' || load_balancer_name, m.instance_id
        FROM (SELECT account_id, load_balancer_name, unnest(instances) AS m FROM load_balancers)
  UNION SELECT resource_id, substr(resource_id, instr(resource_id, 'instance/') + 9) FROM nb
        WHERE product_name = '{EC2}' AND contains(usage_type, 'MetricMonitorUsage')
          AND instr(resource_id, 'instance/') > 1),
e AS (
  SELECT src, dst FROM e0 WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT dst, src FROM e0 WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (
  SELECT src AS n FROM e
  UNION SELECT x.instance_id FROM (SELECT unnest(instances) AS x FROM ec2_reservations) WHERE x.instance_id IS NOT NULL),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION SELECT reach.n, e.dst FROM reach JOIN e ON e.src = reach.r)
SELECT n AS node_id, min(r) AS group_id FROM reach GROUP BY n"""

SCOPE_MONTHS = r"""
WITH files AS (
  SELECT *, regexp_extract(file_name, '(\d{4}-\d{2})\.csv(\.zip)?$', 1) AS bill_month FROM bill_files
  WHERE delivered_at <= TIMESTAMP '2017-12-21 06:00:00'),
endm AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM files WHERE bill_month = '2017-12') THEN '2017-12' ELSE '2017-11' END
         AS m),
endf AS (
  SELECT arg_max(file_id, (delivered_at, file_id)) AS file_id FROM files
  WHERE bill_month = (SELECT m FROM endm) GROUP BY file_name),
openm AS (
  SELECT m FROM endm
  UNION ALL
  SELECT strftime(CAST((SELECT m FROM endm) || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
  WHERE NOT EXISTS (SELECT 1 FROM endf)
     OR EXISTS (SELECT 1 FROM bill_items i JOIN endf ON i.file_id = endf.file_id WHERE i.invoice_id = 'Estimated'))
SELECT 'latest' AS scope, '2017-12' AS bill_month
UNION ALL SELECT 'last', '2017-11'
UNION ALL SELECT 'all', strftime(d, '%Y-%m') FROM generate_series(DATE '2016-01-01', DATE '2017-12-01', INTERVAL 1 MONTH) t(d)
UNION ALL SELECT 'open', m FROM openm
UNION ALL SELECT '2017-10..2017-12', strftime(d, '%Y-%m')
          FROM generate_series(DATE '2017-10-01', DATE '2017-12-01', INTERVAL 1 MONTH) t(d)
UNION ALL SELECT 'trailing 2', strftime(d, '%Y-%m')
          FROM generate_series(DATE '2017-10-01', DATE '2017-12-01', INTERVAL 1 MONTH) t(d)"""

_INVENTORY_INSTANCES = """
inv AS (
  SELECT DISTINCT ON (x.instance_id) owner_id AS account_id, x.instance_id AS instance_id,
    x.instance_type AS instance_type, x.state.name AS state,
    list_filter(x.tags, lambda t: t.key = 'Project')[-1].value AS tag_project
  FROM (SELECT owner_id, unnest(instances) AS x FROM ec2_reservations)
  WHERE x.instance_id IS NOT NULL ORDER BY x.instance_id, owner_id)"""

INSTANCE_BILL_TAG_MISMATCH = TRACED_WITH + "," + _INVENTORY_INSTANCES + """,
lm AS (
  SELECT resource_id, max(bill_month) AS bill_month FROM tr
  WHERE resource_id IN (SELECT instance_id FROM inv) GROUP BY resource_id),
bp AS (
  SELECT lm.resource_id, lm.bill_month,
    arg_min(tr.project, (tr.payer_account_id, tr.line_seq)) FILTER (WHERE tr.project IS NOT NULL) AS bill_project
  FROM lm JOIN tr ON tr.resource_id = lm.resource_id AND tr.bill_month = lm.bill_month
  GROUP BY lm.resource_id, lm.bill_month)
SELECT inv.account_id, inv.instance_id, inv.tag_project, bp.bill_project, bp.bill_month
FROM inv JOIN bp ON bp.resource_id = inv.instance_id
WHERE inv.tag_project IS DISTINCT FROM bp.bill_project"""

UNTAGGED_INSTANCE_COST = ALLOCATED_WITH + "," + _INVENTORY_INSTANCES + f""",
latest AS (SELECT max(bill_month) AS m FROM al),
cost AS (
  SELECT resource_id, {_sum('adjusted_cost')} AS c FROM al
  WHERE bill_month = (SELECT m FROM latest) GROUP BY resource_id)
SELECT inv.account_id, inv.instance_id, inv.instance_type, (SELECT m FROM latest) AS bill_month,
  coalesce(cost.c, 0.0) AS month_cost
FROM inv LEFT JOIN cost ON cost.resource_id = inv.instance_id
WHERE inv.state = 'running' AND (inv.tag_project IS NULL OR inv.tag_project = '')"""
