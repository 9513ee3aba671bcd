"""Reference SQL (DuckDB dialect) stating what the fleet and version jobs return.

The statements run over views named after the input tables; the tests
compare each job with its statement.
"""

from __future__ import annotations

_LAST_TAG = "list_filter({tags}, lambda t: t.key = '{key}')[-1].value"

GROUP_PORT_LABELS = """
WITH g AS (
  SELECT account_id, group_id, ip_permissions AS r,
    list_filter(ip_permissions, lambda x: x.from_port IS NULL OR x.to_port IS NULL
                                     OR (x.from_port <= 80 AND x.to_port >= 80)) AS stops
  FROM security_groups)
SELECT account_id, group_id,
  CASE WHEN len(stops) > 0 THEN
         CASE WHEN stops[1].from_port IS NULL OR stops[1].to_port IS NULL THEN 'all' ELSE '80' END
       WHEN len(r) > 0 AND r[-1].from_port <= 433 AND r[-1].to_port >= 433 THEN '433'
       ELSE '' END AS port
FROM g"""

FLAT_ADDRESSES = """
SELECT account_id, public_ip, allocation_id, coalesce(instance_id, 'Null') AS instance_id FROM elastic_ips"""

FLAT_BALANCER_MEMBERS = """
SELECT account_id, load_balancer_name, m.instance_id AS instance_id, load_balancer_port FROM (
  SELECT account_id, load_balancer_name, unnest(instances) AS m,
    CASE WHEN len(list_filter(listener_descriptions,
                              lambda d: d.listener.load_balancer_port IN (80, 8080, 433))) > 0
         THEN 'web' ELSE '' END AS load_balancer_port
  FROM load_balancers)"""

_INSTANCE_ROWS = f"""
r AS (SELECT DISTINCT ON (reservation_id) * FROM ec2_reservations),
i AS (SELECT owner_id AS account_id, unnest(instances) AS x FROM r),
f AS (
  SELECT account_id, x.instance_id AS instance_id, x.state.name AS state,
    coalesce({_LAST_TAG.format(tags='x.tags', key='Project')}, '') AS project,
    coalesce({_LAST_TAG.format(tags='x.tags', key='Name')}, '') AS name,
    coalesce(list_filter(list_transform(x.network_interfaces, lambda n: n.association.public_ip),
                         lambda p: p IS NOT NULL)[1], '') AS public_ip,
    x.security_groups AS sg
  FROM i),
fi AS (
  SELECT account_id, instance_id, state, project, name, public_ip, g.group_name AS group_name,
         g.group_id AS group_id
  FROM (SELECT *, unnest(sg) AS g FROM f))"""

FLAT_INSTANCES = "WITH " + _INSTANCE_ROWS.strip() + "\nSELECT * FROM fi"

_PLATFORMS = """
ip AS (
  SELECT DISTINCT ON (x.instance_id) owner_id AS account_id, x.instance_id AS instance_id,
    x.instance_type AS instance_type, x.state.name AS state,
    CASE WHEN x.platform = 'windows' THEN 'Windows' ELSE 'Linux/UNIX' END AS platform, 1 AS instance_count
  FROM (SELECT owner_id, unnest(instances) AS x FROM ec2_reservations)
  WHERE x.instance_id IS NOT NULL
  ORDER BY x.instance_id, owner_id)"""

INSTANCE_PLATFORMS = "WITH " + _PLATFORMS.strip() + "\nSELECT * FROM ip"

FLAT_RESERVATIONS = """
SELECT reserved_instances_id, account_id, product_description, instance_type, state, instance_count
FROM reserved_instances"""

_RESERVED = """
rc AS (
  SELECT product_description, instance_type, CAST(sum(instance_count) AS BIGINT) AS reserved_count
  FROM reserved_instances WHERE state = 'active' GROUP BY product_description, instance_type)"""

_RUNNING = """
run AS (
  SELECT platform, instance_type, count(DISTINCT instance_id) AS running_count
  FROM ip WHERE state = 'running' GROUP BY platform, instance_type)"""

RESERVED_COUNTS = "WITH " + _RESERVED.strip() + "\nSELECT * FROM rc"
RUNNING_COUNTS = "WITH " + _PLATFORMS.strip() + "," + _RUNNING + "\nSELECT * FROM run"

_COVERAGE = """
cov AS (
  SELECT 'EC2' AS product_name, coalesce(run.platform, rc.product_description) AS platform,
    coalesce(run.instance_type, rc.instance_type) AS instance_type, run.running_count, rc.reserved_count
  FROM run FULL OUTER JOIN rc ON run.platform = rc.product_description AND run.instance_type = rc.instance_type)"""

RESERVATION_COVERAGE = "WITH " + _PLATFORMS.strip() + "," + _RUNNING + "," + _RESERVED + "," + _COVERAGE + \
    "\nSELECT * FROM cov"

RESERVATION_GAPS = "WITH " + _PLATFORMS.strip() + "," + _RUNNING + "," + _RESERVED + "," + _COVERAGE + """
SELECT platform, instance_type, CAST(coalesce(running_count, 0) AS BIGINT) AS running_count,
  CAST(coalesce(reserved_count, 0) AS BIGINT) AS reserved_count,
  CAST(greatest(coalesce(running_count, 0) - coalesce(reserved_count, 0), 0) AS BIGINT) AS uncovered,
  CAST(greatest(coalesce(reserved_count, 0) - coalesce(running_count, 0), 0) AS BIGINT) AS unused
FROM cov"""

IDLE_ADDRESSES = """
SELECT account_id, public_ip, allocation_id, domain FROM elastic_ips WHERE instance_id IS NULL OR instance_id = ''"""

UNATTACHED_VOLUMES = """
SELECT account_id, volume_id, size_gib, volume_type, state, CAST(create_time AS TIMESTAMP) AS create_time
FROM ebs_volumes WHERE coalesce(len(attachments), 0) = 0"""

VOLUME_TAG_CHANGES = f"""
WITH inst AS (
  SELECT DISTINCT ON (x.instance_id) x.instance_id AS instance_id,
    {_LAST_TAG.format(tags='x.tags', key='Project')} AS new_project
  FROM (SELECT owner_id, unnest(instances) AS x FROM ec2_reservations)
  WHERE x.instance_id IS NOT NULL ORDER BY x.instance_id, owner_id),
v AS (
  SELECT account_id, volume_id, attachments[1].instance_id AS instance_id,
    {_LAST_TAG.format(tags='tags', key='Project')} AS old_project
  FROM ebs_volumes WHERE coalesce(len(attachments), 0) > 0)
SELECT v.account_id, v.volume_id, v.instance_id, v.old_project, inst.new_project
FROM v JOIN inst ON v.instance_id = inst.instance_id
WHERE inst.new_project IS NOT NULL AND inst.new_project IS DISTINCT FROM v.old_project"""

_EXPOSURE = """
gp AS (""" + GROUP_PORT_LABELS.replace("WITH g AS", "SELECT * FROM (WITH g AS") + """)),
lb AS (""" + FLAT_BALANCER_MEMBERS + """),
ea AS (""" + FLAT_ADDRESSES + """),
ex AS (
  SELECT fi.account_id, fi.instance_id, fi.state, fi.project, fi.name, fi.public_ip, fi.group_name, gp.port,
    lb.load_balancer_name, ea.allocation_id
  FROM fi
  LEFT JOIN gp ON gp.account_id = fi.account_id AND gp.group_id = fi.group_id
  LEFT JOIN lb ON lb.account_id = fi.account_id AND lb.instance_id = fi.instance_id
  LEFT JOIN ea ON ea.account_id = fi.account_id AND ea.public_ip = fi.public_ip)"""

INSTANCE_EXPOSURE = "WITH " + _INSTANCE_ROWS.strip() + "," + _EXPOSURE + "\nSELECT * FROM ex"

OPEN_WEB_INSTANCES = "WITH " + _INSTANCE_ROWS.strip() + "," + _EXPOSURE + """
SELECT account_id, instance_id, max(project) AS project, max(name) AS name, max(public_ip) AS public_ip,
  list_sort(list_distinct(list(port))) AS ports, bool_or(load_balancer_name IS NOT NULL) AS via_load_balancer
FROM ex WHERE state = 'running' AND public_ip <> '' AND port IN ('80', 'all')
GROUP BY account_id, instance_id"""

_FLAGS = r"""
files AS (
  SELECT *, nullif(regexp_extract(file_name, '(\d{4}-\d{2})\.csv(\.zip)?$', 1), '') AS bill_month FROM bill_files),
fl AS (
  SELECT f.file_id, f.payer_account_id, f.bill_month, f.delivered_at,
    coalesce((SELECT bool_or(i.invoice_id = 'Estimated') FROM bill_items i
              WHERE i.file_id = f.file_id AND i.record_type IN ('LineItem', 'Rounding')), false) AS is_estimated
  FROM files f)"""

PROMOTABLE_MONTHS = "WITH " + _FLAGS.strip() + """
SELECT payer_account_id, bill_month,
  arg_max(file_id, (delivered_at, file_id)) FILTER (WHERE NOT is_estimated) AS final_file_id
FROM fl GROUP BY payer_account_id, bill_month
HAVING bool_or(is_estimated) AND bool_or(NOT is_estimated)"""

MISSING_BILL_MONTHS = r"""
WITH files AS (
  SELECT *, regexp_extract(file_name, '(\d{4}-\d{2})\.csv(\.zip)?$', 1) AS bill_month FROM bill_files
  WHERE delivered_at <= TIMESTAMP '2017-12-21 06:00:00'),
latest AS (
  SELECT payer_account_id, bill_month, arg_max(file_id, (delivered_at, file_id)) AS file_id,
    max(delivered_at) AS latest_delivered_at
  FROM files GROUP BY payer_account_id, bill_month),
cal AS (
  SELECT payer_account_id, strftime(d, '%Y-%m') AS bill_month
  FROM (SELECT payer_account_id, min(bill_month) AS first FROM files GROUP BY payer_account_id),
       generate_series(CAST(first || '-01' AS DATE), DATE '2017-12-01', INTERVAL 1 MONTH) AS g(d))
SELECT cal.payer_account_id, cal.bill_month,
  CASE WHEN latest.file_id IS NULL THEN 'missing'
       WHEN (SELECT bool_or(i.invoice_id = 'Estimated') FROM bill_items i WHERE i.file_id = latest.file_id)
       THEN 'estimated' ELSE 'final' END AS status,
  latest.latest_delivered_at
FROM cal LEFT JOIN latest ON latest.payer_account_id = cal.payer_account_id AND latest.bill_month = cal.bill_month"""
