"""What the cost review jobs return, as DuckDB SQL over the input tables."""

from __future__ import annotations

from costweave.plans.reference_sql import FILES_CTE, NORMALIZED_WITH, PLATFORM_SQL, TRACED_WITH

FURTHER_RESERVATION_HOURS = NORMALIZED_WITH + f""", used AS (
  SELECT DISTINCT strftime(usage_start, '%Y-%m') AS usage_month, payer_account_id, usage_type, {PLATFORM_SQL} AS platform,
    date_trunc('hour', usage_start) AS hour, resource_id
  FROM nb WHERE product_name = 'Amazon Elastic Compute Cloud' AND contains(usage_type, 'BoxUsage') AND reserved_instance = 'N'
    AND resource_id IS NOT NULL AND usage_start IS NOT NULL),
hourly AS (SELECT usage_month, payer_account_id, usage_type, platform, hour, count(*) AS n FROM used GROUP BY ALL),
places AS (SELECT usage_month, payer_account_id, usage_type, platform, unnest(generate_series(1, n)) AS nth FROM hourly)
SELECT usage_month, payer_account_id, usage_type, platform, CAST(nth AS INTEGER) AS nth, count(*) AS hours_used,
  count(*) / (24.0 * day(last_day(CAST(usage_month || '-01' AS DATE)))) AS utilisation
FROM places GROUP BY usage_month, payer_account_id, usage_type, platform, nth"""

STATED_AND_SUMMED_TOTALS = "WITH " + FILES_CTE.strip() + """,
li AS (SELECT i.*, cur.bill_month FROM bill_items i JOIN cur USING (file_id)),
ch AS (SELECT * FROM li WHERE record_type IN ('LineItem', 'Rounding')),
t AS (SELECT t.file_id, t.line_no, any_value(t.payer_account_id) AS payer_account_id, any_value(t.bill_month) AS bill_month,
    any_value(t.record_type) AS record_type, any_value(t.unblended_cost) AS stated_cost,
    coalesce(CAST(sum(CAST(ch.unblended_cost AS DECIMAL(38,10))) AS DOUBLE), 0) AS summed_cost, count(ch.file_id) AS line_count
  FROM li t LEFT JOIN ch ON ch.file_id = t.file_id AND CASE t.record_type
    WHEN 'AccountTotal' THEN ch.linked_account_id IS NOT DISTINCT FROM t.linked_account_id
    WHEN 'InvoiceTotal' THEN ch.invoice_id IS NOT DISTINCT FROM t.invoice_id ELSE true END
  WHERE t.record_type IN ('AccountTotal', 'InvoiceTotal', 'StatementTotal') GROUP BY t.file_id, t.line_no)
SELECT file_id, line_no, payer_account_id, bill_month, record_type, stated_cost, summed_cost, stated_cost - summed_cost AS difference,
  line_count FROM t"""

RESOURCE_PROJECT_SPANS = TRACED_WITH + """, owned AS (
  SELECT payer_account_id, resource_id, bill_month, arg_min(project, line_seq) FILTER (project IS NOT NULL) AS project,
    sum(CAST(unblended_cost AS DECIMAL(38,10))) AS cost, count(*) AS lines,
    CAST(substr(bill_month, 1, 4) AS INTEGER) * 12 + CAST(substr(bill_month, 6, 2) AS INTEGER) AS m
  FROM tr WHERE resource_id IS NOT NULL GROUP BY payer_account_id, resource_id, bill_month),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY payer_account_id, resource_id, project ORDER BY m) AS run FROM owned)
SELECT payer_account_id, resource_id, min(bill_month) AS from_month, max(bill_month) AS to_month, project,
  CAST(sum(cost) AS DOUBLE) AS unblended_cost, CAST(sum(lines) AS BIGINT) AS line_count
FROM runs GROUP BY payer_account_id, resource_id, project, run"""

IDLE_RESOURCE_COST = TRACED_WITH + """, inst AS (
  SELECT i.instance_id, i.state.name AS state FROM (SELECT unnest(instances) AS i FROM ec2_reservations)),
vols AS (SELECT account_id, volume_id, unnest(attachments).instance_id AS instance_id FROM ebs_volumes),
idle AS (
  SELECT 'unattached_volume' AS kind, account_id, volume_id AS resource_id, volume_id AS ending, true AS whole
  FROM ebs_volumes WHERE coalesce(len(attachments), 0) = 0
  UNION ALL SELECT 'stopped_volume', account_id, volume_id, volume_id, true FROM vols GROUP BY account_id, volume_id
  HAVING bool_and(instance_id IN (SELECT instance_id FROM inst WHERE state = 'stopped') IS TRUE)
  UNION ALL SELECT 'idle_address', account_id, public_ip, coalesce(allocation_id, public_ip), true FROM elastic_ips
  WHERE coalesce(instance_id, '') = ''
  UNION ALL SELECT DISTINCT 'empty_balancer', account_id, load_balancer_name, account_id || ':loadbalancer/' || load_balancer_name, false
  FROM load_balancers WHERE coalesce(len(instances), 0) = 0),
ml AS (SELECT * FROM tr WHERE bill_month = (SELECT max(bill_month) FROM tr))
SELECT kind, account_id, idle.resource_id, coalesce(CAST(sum(CAST(unblended_cost AS DECIMAL(38,10))) AS DOUBLE), 0) AS cost,
  count(ml.file_id) AS line_count, min(project) AS project
FROM idle LEFT JOIN ml ON CASE WHEN whole THEN ml.resource_id = ending ELSE ends_with(ml.resource_id, ending) END
GROUP BY kind, account_id, idle.resource_id"""
