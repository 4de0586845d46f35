"""Spark SQL of the models that are published as views.

A stored view keeps its text, so any session on the catalog can read it, and it
is worked out anew from its sources on every read.  ``{name}`` stands for a parent
model or a source.  The same models as DataFrames are in ``martkit.operators``; the
tests hold both to equal rows.
"""

STG_CUSTOMERS = "SELECT id AS customer_id, name AS customer_name FROM {raw_customers}"

STG_LOCATIONS = """
SELECT id AS location_id, name AS location_name, tax_rate,
  CAST(to_date(opened_at) AS TIMESTAMP_NTZ) AS opened_date
FROM {raw_stores}
"""

STG_ORDER_ITEMS = "SELECT id AS order_item_id, order_id, sku AS product_id FROM {raw_items}"

STG_ORDERS = """
SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
  subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
  CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
  CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid,
  CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total,
  CAST(to_date(ordered_at) AS TIMESTAMP_NTZ) AS ordered_at
FROM {raw_orders}
"""

STG_PRODUCTS = """
SELECT sku AS product_id, name AS product_name, type AS product_type, description AS product_description,
  CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS product_price,
  type <=> 'jaffle' AS is_food_item, type <=> 'beverage' AS is_drink_item
FROM {raw_products}
"""

STG_SUPPLIES = """
SELECT md5(concat_ws('|', coalesce(concat('S', char_length(id), ':', id), 'N'),
    coalesce(concat('S', char_length(sku), ':', sku), 'N'))) AS supply_uuid,
  id AS supply_id, sku AS product_id, name AS supply_name,
  CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS supply_cost,
  perishable AS is_perishable_supply, effective_at
FROM {raw_supplies}
"""

PRODUCT_SUPPLY_COSTS = """
SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(26,2)) AS total_supply_cost
FROM (
  SELECT product_id, supply_cost, row_number() OVER (
    PARTITION BY supply_id, product_id
    ORDER BY effective_at DESC NULLS LAST, supply_cost DESC NULLS LAST,
      supply_name ASC NULLS LAST, is_perishable_supply ASC NULLS LAST) AS version
  FROM {stg_supplies})
WHERE version = 1
GROUP BY product_id
"""

DAILY_SPEND = """
WITH metered AS (
  SELECT to_date(start_time) AS date, service, storage_type, warehouse_name, database_name,
    CAST(coalesce(sum(usage) FILTER (WHERE usage_type <> 'adjustment for included cloud services'), 0)
      AS DECIMAL(38,9)) AS usage,
    CAST(coalesce(sum(usage) FILTER (WHERE usage_type = 'adjustment for included cloud services'), 0)
      AS DECIMAL(38,9)) AS adjustment
  FROM (SELECT DISTINCT * FROM {warehouse_usage})
  GROUP BY 1, 2, 3, 4, 5
), rates AS (
  SELECT rate_date, service AS rate_service, any_value(usage_rate) AS usage_rate,
    any_value(usage_unit) AS usage_unit, any_value(currency) AS currency
  FROM {usage_rates}
  GROUP BY rate_date, service
), net AS (
  SELECT *, CAST(usage + adjustment AS DECIMAL(38,9)) AS usage_net_cloud_services FROM metered
)
SELECT date, service, storage_type, warehouse_name, database_name, usage, usage_net_cloud_services,
  CAST(usage AS DOUBLE) * CAST(usage_rate AS DOUBLE) AS spend,
  CAST(usage_net_cloud_services AS DOUBLE) * CAST(usage_rate AS DOUBLE) AS spend_net_cloud_services,
  usage_rate, usage_unit, currency
FROM net LEFT JOIN rates ON date = rate_date AND service = rate_service
"""

# A tag counts if all of it is one JSON object: it is parsed as the only element of an
# array, where anything after the closing brace is an error.
TOOL_QUERIES = """
SELECT found.* FROM (
  SELECT any_value(struct(query_id, tag.node_name AS dbt_node_name,
    tag.node_resource_type AS dbt_node_resource_type, tag.materialized AS dbt_node_materialized,
    tag.project_name AS dbt_project_name, warehouse_name, user_name, start_time, end_time,
    total_elapsed_time, bytes_scanned, credits_used_cloud_services)) AS found
  FROM {query_log} LATERAL VIEW explode(transform(
    array(CASE WHEN query_tag RLIKE '^\\\\s*\\\\{{' THEN from_json(concat('[', query_tag, ']'),
      'ARRAY<STRUCT<app: STRING, project_name: STRING, node_name: STRING, node_resource_type: STRING, materialized: STRING>>',
      map('allowSingleQuotes', 'false')) END),
    tags -> CASE WHEN size(tags) = 1 THEN tags[0] END)) AS tag
  WHERE tag.app = 'dbt'
  GROUP BY query_id)
"""

_TABLE_ACCESS = """
SELECT query_start_time, user_name, full_table_name, query_id,
  md5(concat_ws('|', coalesce(concat('S', char_length(query_id), ':', query_id), 'N'),
    coalesce(concat('S', char_length(full_table_name), ':', full_table_name), 'N'))) AS _unique_id
FROM (
  SELECT query_id, object.object_name AS full_table_name,
    any_value(query_start_time) AS query_start_time, any_value(user_name) AS user_name
  FROM {{access_log}} LATERAL VIEW explode({objects}) AS object
  WHERE object.object_domain = 'Table'
  GROUP BY 1, 2)
"""

BASE_TABLE_ACCESS = _TABLE_ACCESS.format(objects="base_objects_accessed")
DIRECT_TABLE_ACCESS = _TABLE_ACCESS.format(objects="direct_objects_accessed")

CREDIT_RATES = """
SELECT warehouse_size, warehouse_type, credits_per_hour,
  CAST(credits_per_hour AS DOUBLE) / 60D AS credits_per_minute,
  CAST(credits_per_hour AS DOUBLE) / 3600D AS credits_per_second
FROM (SELECT warehouse_size, warehouse_type, any_value(credits_per_hour) AS credits_per_hour
  FROM {warehouse_size_rates} GROUP BY warehouse_size, warehouse_type)
"""

WAREHOUSE_TYPE2_HISTORY = """
WITH snapshots AS (
  SELECT warehouse_id, snapshot_at, found.* FROM (
    SELECT warehouse_id, snapshot_at, any_value(struct(warehouse_name, warehouse_size)) AS found
    FROM {warehouse_snapshots} GROUP BY warehouse_id, snapshot_at)
), starts AS (
  SELECT *, struct(warehouse_name, warehouse_size) <=> lag(struct(warehouse_name, warehouse_size))
    OVER (PARTITION BY warehouse_id ORDER BY snapshot_at) AS unchanged
  FROM snapshots
), periods AS (
  SELECT warehouse_id, warehouse_name, warehouse_size, snapshot_at AS valid_from,
    lead(snapshot_at) OVER (PARTITION BY warehouse_id ORDER BY snapshot_at) AS valid_to
  FROM starts WHERE NOT unchanged
)
SELECT *, valid_to IS NULL AS is_current FROM periods
"""
