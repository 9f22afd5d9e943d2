-- Layer views over the bronze tables, recomputed on every read.
-- Children are rolled up per order before joining, so orders never fan out.
-- {item_price}, {burst_flag}, {original_timestamp} and {loyalty_tier} stand for the columns of that
-- name once rescued fields have been given columns, and for NULL before.

CREATE OR REPLACE VIEW silver.cleaned_orders AS
WITH items AS (
  SELECT order_id, coalesce(price, {item_price}) AS price, freight_value, {burst_flag} AS burst,
         try_element_at(try_cast(_rescued_data AS map<string, variant>), 'item_price') AS ip,
         try_element_at(try_cast(_rescued_data AS map<string, variant>), 'burst_flag') AS bf
  FROM bronze.items
),
item_rollup AS (
  SELECT order_id,
         count(*) AS item_count,
         CAST(sum(coalesce(price, CASE
             WHEN substr(to_json(ip), 1, 1) = '"'
               THEN try_cast(regexp_replace(try_variant_get(ip, '$', 'string'), '^\\s+|\\s+$', '') AS decimal(20,6))
             WHEN substr(to_json(ip), 1, 1) RLIKE '[-0-9]'
               THEN try_variant_get(ip, '$', 'decimal(20,6)') END)) AS decimal(38,6)) AS total_value,
         CAST(sum(freight_value) AS decimal(38,6)) AS freight_value,
         bool_or(coalesce(burst, CASE
             WHEN substr(to_json(bf), 1, 1) IN ('t', 'f') THEN try_variant_get(bf, '$', 'boolean')
             WHEN substr(to_json(bf), 1, 1) = '"'
               THEN lower(regexp_replace(try_variant_get(bf, '$', 'string'), '^\\s+|\\s+$', '')) = 'true'
             END, false)) AS is_burst_event
  FROM items
  GROUP BY order_id
),
payment_rollup AS (
  SELECT order_id, max(payment_type) AS payment_type, CAST(max(payment_installments) AS int) AS payment_installments
  FROM bronze.payments
  GROUP BY order_id
),
orders AS (
  SELECT order_id, customer_id, order_status, emitted_at, schema_version, _ingested_at,
         {original_timestamp} AS original, {loyalty_tier} AS tier,
         try_element_at(try_cast(_rescued_data AS map<string, variant>), 'original_timestamp') AS ot,
         try_element_at(try_cast(_rescued_data AS map<string, variant>), 'loyalty_tier') AS lt
  FROM bronze.orders
)
SELECT o.order_id, c.customer_state, c.customer_city, o.order_status,
       CAST(coalesce(i.item_count, 0) AS bigint) AS item_count,
       coalesce(i.total_value, CAST(0 AS decimal(38,6))) AS total_value,
       coalesce(i.freight_value, CAST(0 AS decimal(38,6))) AS freight_value,
       p.payment_type, p.payment_installments,
       coalesce(o.original,
                -- A date alone is no time.
                CASE WHEN substr(to_json(o.ot), 1, 1) = '"'
                          AND regexp_replace(try_variant_get(o.ot, '$', 'string'), '^\\s+|\\s+$', '') RLIKE '^[^T ]+[T ]\\d'
                     THEN try_cast(regexp_replace(try_variant_get(o.ot, '$', 'string'), '^\\s+|\\s+$', '')
                                   AS timestamp_ntz) END,
                o.emitted_at) AS event_timestamp,
       coalesce(o.tier,
                CASE WHEN substr(to_json(o.lt), 1, 1) = '"' THEN try_variant_get(o.lt, '$', 'string')
                     WHEN substr(to_json(o.lt), 1, 1) RLIKE '[-0-9tf]' THEN to_json(o.lt) END) AS loyalty_tier,
       coalesce(i.is_burst_event, false) AS is_burst_event,
       o.schema_version, o._ingested_at
FROM orders o
LEFT JOIN item_rollup i ON i.order_id = o.order_id
LEFT JOIN payment_rollup p ON p.order_id = o.order_id
LEFT JOIN bronze.customers c ON c.customer_id = o.customer_id;

CREATE OR REPLACE VIEW gold.state_revenue_features AS
WITH g AS (
  SELECT customer_state, count(*) AS total_orders,
         CAST(sum(total_value) AS decimal(38,6)) AS total_revenue,
         count_if(is_burst_event) AS suspicious_burst_count,
         max(event_timestamp) AS latest_activity_at
  FROM silver.cleaned_orders
  GROUP BY customer_state
),
m AS (
  SELECT *,
         CAST(CAST(abs(total_revenue) * 1000000 AS decimal(38,0)) * 2 + total_orders * 10000 AS decimal(38,0)) AS num,
         CAST(total_orders * 20000 AS decimal(38,0)) AS den
  FROM g
)
SELECT customer_state, total_orders, total_revenue,
       CAST(sign(total_revenue) * CAST((num - pmod(num, den)) / den AS decimal(38,0)) / 100 AS decimal(38,2))
         AS avg_order_value,
       suspicious_burst_count, latest_activity_at
FROM m;

CREATE OR REPLACE VIEW gold.loyalty_tier_metrics AS
SELECT coalesce(loyalty_tier, 'unassigned') AS tier, count(*) AS order_count,
       CAST(sum(total_value) AS decimal(38,6)) AS total_revenue
FROM silver.cleaned_orders
GROUP BY coalesce(loyalty_tier, 'unassigned');
