"""Equivalent SQL: independent set-based statements of what the jobs compute.

Each constant is a DuckDB query over the pipeline tables registered as views
under their own names (``raw_orders``, ``batch_manifests`` ...). Tests run it
next to the Spark job and compare the rows. Timestamps are returned as naive
UTC values, matching Spark's output in a UTC session.
"""

# One manifest per batch (latest arrival), and every file's first problem.
LATEST_MANIFESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY arrived_at DESC) AS rn
  FROM batch_manifests) WHERE rn = 1
"""

FILE_PROBLEMS_SQL = f"""
SELECT x.batch_id, x.pos,
  CASE WHEN o.file_key IS NULL THEN 'missing file ' || x.f.key
       WHEN o.size_bytes IS DISTINCT FROM x.f.bytes THEN 'size mismatch on ' || x.f.key
       WHEN o.md5 IS DISTINCT FROM x.f.checksum THEN 'checksum mismatch on ' || x.f.key END AS problem
FROM (SELECT batch_id, generate_subscripts(files, 1) AS pos, unnest(files) AS f
      FROM ({LATEST_MANIFESTS_SQL})) x
LEFT JOIN object_listing o ON o.file_key = x.f.key
"""

ARRIVAL_VERDICTS_SQL = f"""
WITH m AS ({LATEST_MANIFESTS_SQL}),
p AS (SELECT batch_id, arg_min(problem, pos) AS problem FROM ({FILE_PROBLEMS_SQL})
      WHERE problem IS NOT NULL GROUP BY batch_id)
SELECT m.batch_id, m.entity, r.reason = 'ok' AS ok, r.reason
FROM m LEFT JOIN p USING (batch_id),
LATERAL (SELECT CASE WHEN m.row_count IS NULL OR m.row_count <= 0 THEN 'row_count is zero'
                     ELSE coalesce(p.problem, 'ok') END AS reason) r
"""

ADMITTED_SQL = f"""
SELECT m.batch_id, m.entity, m.ingest_date, timezone('UTC', m.arrived_at) AS arrived_at
FROM ({LATEST_MANIFESTS_SQL}) m JOIN ({ARRIVAL_VERDICTS_SQL}) v USING (batch_id)
WHERE v.ok
"""

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Silver orders: typed, null-checked, latest arrival wins per (order_id, ingest_date).
SILVER_REFINE_ORDERS_SQL = f"""
WITH a AS ({ADMITTED_SQL}),
t AS (
  SELECT r.order_id,
    CASE WHEN regexp_matches(r.order_date, '{TIMESTAMP_PATTERN}')
         THEN try_cast(replace(r.order_date, 'T', ' ') AS TIMESTAMP) END AS order_date,
    r.order_customer_id, nullif(r.order_status, '') AS order_status,
    r.ingest_date, r.batch_id, a.arrived_at AS arr
  FROM raw_orders r JOIN a ON r.batch_id = a.batch_id),
c AS (SELECT *, (order_id IS NULL OR order_date IS NULL OR order_customer_id IS NULL
                 OR order_status IS NULL) AS bad FROM t)
SELECT order_id, order_date, order_customer_id, order_status, ingest_date, batch_id,
  CASE WHEN bad THEN 'null_mandatory'
       WHEN row_number() OVER (PARTITION BY order_id, ingest_date, bad
            ORDER BY arr DESC NULLS LAST, order_date DESC NULLS LAST,
                     order_customer_id DESC NULLS LAST, order_status DESC NULLS LAST) = 1 THEN NULL
       ELSE 'duplicate_pk' END AS reject_reason
FROM c
"""

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_KINDS = {
    # entity: [(column, kind)] in contract order; kind as in the contracts
    "departments": [("department_id", "id"), ("department_name", "string")],
    "categories": [("category_id", "id"), ("category_department_id", "id"), ("category_name", "string")],
    "customers": [("customer_id", "id"), ("customer_fname", "string"), ("customer_lname", "string"),
                  ("customer_email", "pii"), ("customer_password", "pii"), ("customer_street", "string"),
                  ("customer_city", "string"), ("customer_state", "string"), ("customer_zipcode", "string")],
    "products": [("product_id", "id"), ("product_category_id", "id"), ("product_name", "string"),
                 ("product_description", "string"), ("product_price", "float"), ("product_image", "string")],
    "orders": [("order_id", "id"), ("order_date", "timestamp"), ("order_customer_id", "id"),
               ("order_status", "string")],
    "order_items": [("order_item_id", "id"), ("order_item_order_id", "id"), ("order_item_product_id", "id"),
                    ("order_item_quantity", "int"), ("order_item_subtotal", "float"),
                    ("order_item_product_price", "float")],
}
_MANDATORY = {
    "departments": ["department_id", "department_name"],
    "categories": ["category_id", "category_department_id", "category_name"],
    "customers": ["customer_id", "customer_fname", "customer_lname", "customer_email"],
    "products": ["product_id", "product_category_id", "product_name"],
    "orders": ["order_id", "order_date", "order_customer_id", "order_status"],
    "order_items": ["order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
                    "order_item_subtotal"],
}


def _typed(column: str, kind: str) -> str:
    if kind == "id":
        return column
    if kind == "string":
        return f"nullif({column}, '')"
    if kind == "pii":
        return f"sha256(nullif({column}, ''))"
    if kind == "int":
        return f"CASE WHEN regexp_matches({column}, '{INTEGER_PATTERN}') THEN try_cast({column} AS INTEGER) END"
    if kind == "float":
        return f"CASE WHEN regexp_matches({column}, '{DECIMAL_PATTERN}') THEN try_cast({column} AS DOUBLE) END"
    return (f"CASE WHEN regexp_matches({column}, '{TIMESTAMP_PATTERN}') "
            f"THEN try_cast(replace({column}, 'T', ' ') AS TIMESTAMP) END")


def _typed_select(entity: str, extras: tuple[str, ...] = ()) -> str:
    cols = [f"{_typed(c, k)} AS {c}" for c, k in _KINDS[entity]]
    cols += [f"nullif({c}, '') AS {c}" for c in extras]
    return ", ".join(cols)


def _silver_sql(entity: str, extras: tuple[str, ...] = ()) -> str:
    names = [c for c, _ in _KINDS[entity]]
    key = names[0]
    bad = " OR ".join(f"{c} IS NULL" for c in _MANDATORY[entity])
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["arr", *names[1:], *extras])
    out = ", ".join([*names, *extras])
    return f"""
WITH a AS ({ADMITTED_SQL}),
t AS (SELECT {_typed_select(entity, extras)}, r.ingest_date, r.batch_id, a.arrived_at AS arr
      FROM raw_{entity} r JOIN a ON r.batch_id = a.batch_id),
c AS (SELECT *, ({bad}) AS bad FROM t)
SELECT {out}, ingest_date, batch_id,
  CASE WHEN bad THEN 'null_mandatory'
       WHEN row_number() OVER (PARTITION BY {key}, ingest_date, bad ORDER BY {order}) = 1 THEN NULL
       ELSE 'duplicate_pk' END AS reject_reason
FROM c
"""


SILVER_REFINE_ORDER_ITEMS_SQL = _silver_sql("order_items")
SILVER_REFINE_CUSTOMERS_SQL = _silver_sql("customers", ("customer_segment",))
SILVER_REFINE_PRODUCTS_SQL = _silver_sql("products")

SILVER_REFINE_DIMENSIONS_SQL = f"""
SELECT 'departments' AS entity, department_id AS id, CAST(NULL AS BIGINT) AS parent_id,
       department_name AS name, ingest_date, batch_id, reject_reason
FROM ({_silver_sql("departments")})
UNION ALL
SELECT 'categories', category_id, category_department_id, category_name, ingest_date, batch_id, reject_reason
FROM ({_silver_sql("categories")})
"""


def _gold_sql(silver_sql: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
WITH w AS (SELECT * FROM ({silver_sql}) WHERE reject_reason IS NULL),
m AS (SELECT batch_id, timezone('UTC', arrived_at) AS applied FROM ({LATEST_MANIFESTS_SQL}))
SELECT {cols}, batch_id FROM (
  SELECT w.*, row_number() OVER (PARTITION BY {key} ORDER BY m.applied DESC, w.batch_id DESC) AS rn
  FROM w JOIN m USING (batch_id)) WHERE rn = 1
"""


GOLD_MERGE_ORDERS_SQL = _gold_sql(SILVER_REFINE_ORDERS_SQL, "order_id", [c for c, _ in _KINDS["orders"]])
GOLD_MERGE_ORDER_ITEMS_SQL = _gold_sql(SILVER_REFINE_ORDER_ITEMS_SQL, "order_item_id",
                                       [c for c, _ in _KINDS["order_items"]])
GOLD_MERGE_CUSTOMERS_SQL = _gold_sql(SILVER_REFINE_CUSTOMERS_SQL, "customer_id",
                                     [c for c, _ in _KINDS["customers"]] + ["customer_segment"])
GOLD_MERGE_PRODUCTS_SQL = _gold_sql(SILVER_REFINE_PRODUCTS_SQL, "product_id", [c for c, _ in _KINDS["products"]])
GOLD_MERGE_DIMENSIONS_SQL = _gold_sql(SILVER_REFINE_DIMENSIONS_SQL, "entity, id", ["entity", "id", "parent_id", "name"])

ORDER_STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS orders FROM ({GOLD_MERGE_ORDERS_SQL})
WHERE order_date > TIMESTAMP '2024-02-10 00:00:00' AND order_date <= TIMESTAMP '2024-02-20 00:00:00'
GROUP BY order_status
"""

# Typed order history stamped with its batch's arrival (or the run time).
ORDER_HISTORY_SQL = f"""
SELECT {_typed_select("orders")}, r.ingest_date, r.batch_id,
       coalesce(timezone('UTC', m.arrived_at), TIMESTAMP '2024-03-01 02:00:00') AS batch_ingest_ts
FROM raw_orders r LEFT JOIN ({LATEST_MANIFESTS_SQL}) m USING (batch_id)
"""

_HISTORY_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_ingest_ts DESC NULLS LAST,
  order_date DESC NULLS LAST, order_customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
  ingest_date DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
FROM ({ORDER_HISTORY_SQL})
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL AND order_status IS NOT NULL
"""
_HISTORY_COLS = "order_id, order_date, order_customer_id, order_status, ingest_date, batch_id, batch_ingest_ts"

DEDUPE_LATEST_SQL = f"SELECT {_HISTORY_COLS} FROM ({_HISTORY_RANKED}) WHERE rn = 1"
REJECT_DUPLICATES_SQL = f"SELECT {_HISTORY_COLS}, 'duplicate_pk' AS reject_reason FROM ({_HISTORY_RANKED}) WHERE rn > 1"
UNION_REJECTS_SQL = f"""
{REJECT_DUPLICATES_SQL}
UNION ALL
SELECT {_HISTORY_COLS}, 'null_mandatory' FROM ({ORDER_HISTORY_SQL})
WHERE order_id IS NULL OR order_date IS NULL OR order_customer_id IS NULL OR order_status IS NULL
"""
STAMP_INGEST_SQL = f"""
SELECT r.*, coalesce(timezone('UTC', m.arrived_at), TIMESTAMP '2024-03-01 02:00:00') AS batch_ingest_ts
FROM raw_orders r LEFT JOIN ({LATEST_MANIFESTS_SQL}) m USING (batch_id)
"""
SUBTRACT_INVALID_SQL = f"""
SELECT DISTINCT order_id, order_date, order_customer_id, order_status, ingest_date, batch_id
FROM ({ORDER_HISTORY_SQL})
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL AND order_status IS NOT NULL
"""
CONTRACT_CAST_SQL = f"SELECT {_typed_select('order_items')}, ingest_date, batch_id FROM raw_order_items"
REJECT_NULL_MANDATORY_SQL = f"""
SELECT *, 'null_mandatory' AS reject_reason FROM ({CONTRACT_CAST_SQL})
WHERE order_item_id IS NULL OR order_item_order_id IS NULL OR order_item_product_id IS NULL
   OR order_item_quantity IS NULL OR order_item_subtotal IS NULL
"""
MASK_PII_SQL = """
SELECT * REPLACE (sha256(nullif(customer_email, '')) AS customer_email,
                  sha256(nullif(customer_password, '')) AS customer_password)
FROM raw_customers
"""

_ORDER_TS = (f"CASE WHEN regexp_matches(order_date, '{TIMESTAMP_PATTERN}') "
             f"THEN try_cast(replace(order_date, 'T', ' ') AS TIMESTAMP) END")
WATERMARK_FILTER_SQL = f"""
SELECT * FROM raw_orders
WHERE {_ORDER_TS} > TIMESTAMP '2024-02-10 00:00:00' AND {_ORDER_TS} <= TIMESTAMP '2024-02-11 00:00:00'
"""
WATERMARK_LOOKBACK_SQL = f"""
SELECT * FROM raw_orders
WHERE {_ORDER_TS} > TIMESTAMP '2024-02-09 00:00:00' AND {_ORDER_TS} <= TIMESTAMP '2024-02-11 00:00:00'
"""
# Runs from 2024-02-02 to 2024-03-03; each reads back two days, the first without end.
INCREMENTAL_CATCHUP_SQL = f"""
WITH runs AS (
  SELECT r::DATE AS run_date, r AS ceiling, CASE WHEN r > TIMESTAMP '2024-02-02' THEN r - INTERVAL 1 DAY END AS watermark
  FROM generate_series(TIMESTAMP '2024-02-02', TIMESTAMP '2024-03-03', INTERVAL 1 DAY) t(r)),
orders AS (SELECT ingest_date, {_ORDER_TS} AS ts, row_number() OVER () AS id FROM raw_orders),
pairs AS (SELECT run_date, id, run_date = min(run_date) OVER (PARTITION BY id) AS is_new
  FROM runs JOIN orders ON ingest_date <= run_date AND ts <= ceiling AND (watermark IS NULL OR ts > watermark - INTERVAL 1 DAY))
SELECT run_date, watermark, ceiling,
  (SELECT count(*) FROM pairs p WHERE p.run_date = r.run_date) AS extracted_rows,
  (SELECT count(*) FROM pairs p WHERE p.run_date = r.run_date AND is_new) AS new_rows,
  (SELECT count(*) FROM orders o WHERE o.ingest_date = r.run_date AND o.ts <= r.watermark - INTERVAL 1 DAY) AS missed_rows
FROM runs r
"""
CHILD_SCOPE_SQL = f"""
SELECT * FROM raw_order_items i
WHERE i.order_item_order_id IN (SELECT order_id FROM ({WATERMARK_FILTER_SQL}) WHERE order_id IS NOT NULL)
"""
SCAN_BRONZE_PRUNED_SQL = "SELECT * FROM raw_orders WHERE ingest_date IN (DATE '2024-02-11', DATE '2024-02-15')"

_STAGE_INDEX = ("CASE stage WHEN 'LANDED' THEN 0 WHEN 'VALIDATED' THEN 1 WHEN 'CRAWLED' THEN 2 "
                "WHEN 'TRANSFORMED' THEN 3 WHEN 'DQ_PASSED' THEN 4 WHEN 'LOADED' THEN 5 END")
BATCH_STAGE_SQL = f"""
WITH e AS (SELECT *, {_STAGE_INDEX} AS idx FROM registry_events),
top AS (SELECT batch_id, entity, max(idx) AS mi FROM e WHERE idx IS NOT NULL GROUP BY batch_id, entity)
SELECT t.batch_id, t.entity,
  ['LANDED', 'VALIDATED', 'CRAWLED', 'TRANSFORMED', 'DQ_PASSED', 'LOADED'][t.mi + 1] AS stage,
  CAST(t.mi AS INTEGER) AS stage_index,
  (SELECT timezone('UTC', min(e.updated_at)) FROM e WHERE e.batch_id = t.batch_id AND e.entity = t.entity
     AND e.idx = t.mi) AS updated_at,
  EXISTS (SELECT 1 FROM e WHERE e.batch_id = t.batch_id AND e.entity = t.entity AND e.stage = 'QUARANTINED')
    AS quarantined,
  t.mi = 5 AS done_loaded
FROM top t
"""
OPEN_BATCH_SQL = f"""
SELECT entity, batch_id, stage, stage_index, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY updated_at DESC, batch_id DESC) AS rn
  FROM ({BATCH_STAGE_SQL}) WHERE stage_index < 5 AND NOT quarantined) WHERE rn = 1
"""
SKIP_PROCESSED_SQL = """
SELECT DISTINCT batch_id, entity, ingest_date, timezone('UTC', arrived_at) AS arrived_at FROM batch_manifests m
WHERE NOT EXISTS (SELECT 1 FROM registry_events e WHERE e.batch_id = m.batch_id AND e.entity = m.entity
  AND e.stage IN ('VALIDATED', 'CRAWLED', 'TRANSFORMED', 'DQ_PASSED', 'LOADED', 'QUARANTINED'))
"""

_RAW_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, batch_id, 'null_check' AS check_name, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in _MANDATORY[e])}) AS failures "
    f"FROM (SELECT {_typed_select(e)}, batch_id FROM raw_{e}) GROUP BY batch_id"
    for e in _KINDS
)
DQ_NULL_CHECK_SQL = _RAW_NULL_CHECKS
DQ_DUPLICATE_PK_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, batch_id, 'duplicate_pk' AS check_name, count(*) FILTER (WHERE n > 1) AS failures "
    f"FROM (SELECT batch_id, {_KINDS[e][0][0]}, count(*) AS n FROM raw_{e} GROUP BY ALL) GROUP BY batch_id"
    for e in _KINDS
)
DQ_FRESHNESS_SQL = f"""
SELECT ingest_date, 'freshness' AS check_name,
  count(*) FILTER (WHERE CAST(order_date AS DATE) < ingest_date - INTERVAL 7 DAY) AS failures
FROM (SELECT {_typed_select("orders")}, ingest_date FROM raw_orders)
GROUP BY ingest_date
"""
DQ_ROW_COUNT_DELTA_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH c AS (SELECT ingest_date, count(*) AS n FROM raw_{e} GROUP BY ingest_date),
  d AS (SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
  j AS (SELECT d.day, coalesce(t.n, 0) AS t, coalesce(y.n, 0) AS y FROM d
        LEFT JOIN c t ON t.ingest_date = d.day LEFT JOIN c y ON y.ingest_date = d.day - INTERVAL 1 DAY)
  SELECT '{e}' AS entity, day AS ingest_date, t AS today_rows, y AS yesterday_rows,
         abs(t - greatest(y, 1)) / greatest(t, 1) AS failures, 'WARN' AS status
  FROM j WHERE y > 0 AND abs(t - y) / y > 0.2)
""" for e in ("orders", "order_items"))

LANDED_VOLUME_SQL = """
WITH m AS (SELECT DISTINCT * FROM batch_manifests),
b AS (SELECT ingest_date,
        coalesce((SELECT sum(f.bytes) FROM (SELECT unnest(files) AS f)), 0) + coalesce(bytes_extra, 0) AS b
      FROM m),
t AS (SELECT ingest_date, CAST(sum(b) AS BIGINT) AS total_bytes FROM b GROUP BY ingest_date)
SELECT ingest_date, total_bytes,
  CAST(round(CAST(total_bytes AS DECIMAL(38, 10)) / 1073741824, 2) AS DOUBLE) AS gib,
  CASE WHEN total_bytes / 1073741824 <= 1 THEN '<=1' WHEN total_bytes / 1073741824 <= 10 THEN '<=10'
       WHEN total_bytes / 1073741824 <= 30 THEN '<=30' WHEN total_bytes / 1073741824 <= 60 THEN '<=60'
       WHEN total_bytes / 1073741824 <= 120 THEN '<=120' ELSE '>120' END AS band
FROM t
"""

RETENTION_SWEEP_SQL = """
WITH p AS (SELECT DISTINCT entity, ingest_date FROM batch_manifests),
a AS (SELECT *, CAST(DATE '2024-08-15' - ingest_date AS INTEGER) AS age_days FROM p)
SELECT 'bronze' AS layer, entity, ingest_date, age_days,
  CASE WHEN age_days < 30 THEN 'hot' WHEN age_days < 180 THEN 'cold' ELSE 'expired' END AS tier FROM a
UNION ALL
SELECT 'silver', entity, ingest_date, age_days,
  CASE WHEN ingest_date < DATE '2024-08-15' - INTERVAL 13 MONTH THEN 'expired' ELSE 'hot' END FROM a
"""

_CLASSIFIED = {
    "orders": SILVER_REFINE_ORDERS_SQL,
    "order_items": SILVER_REFINE_ORDER_ITEMS_SQL,
    "customers": SILVER_REFINE_CUSTOMERS_SQL,
    "products": SILVER_REFINE_PRODUCTS_SQL,
    "departments": _silver_sql("departments"),
    "categories": _silver_sql("categories"),
}

STAGE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, ingest_date, count(*) AS landed_rows, "
    f"count(*) FILTER (WHERE reject_reason IS NULL) AS written_rows, "
    f"count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows FROM ({sql}) GROUP BY ingest_date"
    for e, sql in _CLASSIFIED.items()
)

RECONCILE_COUNTS_SQL = f"""
WITH c AS ({" UNION ALL ".join(
    f"SELECT batch_id, reject_reason FROM ({sql})" for sql in _CLASSIFIED.values())}),
n AS (SELECT batch_id, count(*) FILTER (WHERE reject_reason IS NULL) AS loaded_rows,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows FROM c GROUP BY batch_id),
m AS ({LATEST_MANIFESTS_SQL}),
v AS ({ARRIVAL_VERDICTS_SQL})
SELECT m.batch_id, m.entity, m.row_count AS manifest_rows, coalesce(n.loaded_rows, 0) AS loaded_rows,
       coalesce(n.rejected_rows, 0) AS rejected_rows,
       m.row_count = coalesce(n.loaded_rows, 0) + coalesce(n.rejected_rows, 0) AS balanced
FROM m JOIN v ON v.batch_id = m.batch_id AND v.ok LEFT JOIN n ON n.batch_id = m.batch_id
"""

_W = {e: f"(SELECT * FROM ({sql}) WHERE reject_reason IS NULL)" for e, sql in _CLASSIFIED.items()}
DQ_ORPHAN_FK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS fk_name, '{sev}' AS severity, count(*) AS orphans FROM {_W[child]} c "
    f"WHERE c.{ccol} IS NULL OR c.{ccol} NOT IN (SELECT {pcol} FROM {_W[parent]} WHERE {pcol} IS NOT NULL)"
    for name, sev, child, ccol, parent, pcol in (
        ("orders_customers", "block", "orders", "order_customer_id", "customers", "customer_id"),
        ("order_items_orders", "warn", "order_items", "order_item_order_id", "orders", "order_id"),
        ("order_items_products", "warn", "order_items", "order_item_product_id", "products", "product_id"),
        ("products_categories", "warn", "products", "product_category_id", "categories", "category_id"),
        ("categories_departments", "warn", "categories", "category_department_id", "departments", "department_id"),
    )
)

PII_SCAN_SQL = f"""
WITH s AS ({SILVER_REFINE_CUSTOMERS_SQL}),
layers AS (
  SELECT 'silver' AS layer, customer_email, customer_password FROM s WHERE reject_reason IS NULL
  UNION ALL SELECT 'rejects', customer_email, customer_password FROM s WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'gold', customer_email, customer_password FROM ({GOLD_MERGE_CUSTOMERS_SQL}))
SELECT layer, 'customer_email' AS column_name, count(customer_email) AS checked,
       count(*) FILTER (WHERE customer_email IS NOT NULL AND NOT regexp_matches(customer_email, '^[0-9a-f]{{64}}$'))
         AS violations
FROM layers GROUP BY layer
UNION ALL
SELECT layer, 'customer_password', count(customer_password),
       count(*) FILTER (WHERE customer_password IS NOT NULL
                          AND NOT regexp_matches(customer_password, '^[0-9a-f]{{64}}$'))
FROM layers GROUP BY layer
"""

GOLD_DAILY_SALES_SQL = f"""
WITH o AS ({GOLD_MERGE_ORDERS_SQL}), i AS ({GOLD_MERGE_ORDER_ITEMS_SQL}), p AS ({GOLD_MERGE_PRODUCTS_SQL}),
d AS ({GOLD_MERGE_DIMENSIONS_SQL}),
cat AS (SELECT id AS category_id, parent_id FROM d WHERE entity = 'categories'),
dep AS (SELECT id AS department_id, name AS department_name FROM d WHERE entity = 'departments')
SELECT CAST(o.order_date AS DATE) AS order_day, dep.department_id, dep.department_name,
       count(DISTINCT o.order_id) AS orders, count(*) AS lines, CAST(sum(i.order_item_quantity) AS BIGINT) AS units,
       sum(i.order_item_subtotal) AS revenue
FROM i JOIN o ON i.order_item_order_id = o.order_id
LEFT JOIN p ON i.order_item_product_id = p.product_id
LEFT JOIN cat ON p.product_category_id = cat.category_id
LEFT JOIN dep ON cat.parent_id = dep.department_id
GROUP BY ALL
"""

CUSTOMER_REPEAT_PURCHASE_SQL = f"""
WITH o AS (SELECT * FROM ({GOLD_MERGE_ORDERS_SQL}) WHERE order_customer_id IS NOT NULL),
c AS ({GOLD_MERGE_CUSTOMERS_SQL}),
a AS (SELECT order_customer_id AS customer_id, count(*) AS orders, min(order_date) AS first_order_at,
             max(order_date) AS last_order_at, count(DISTINCT CAST(order_date AS DATE)) AS active_days
      FROM o GROUP BY 1)
SELECT c.customer_id, coalesce(a.orders, 0) AS orders, a.first_order_at, a.last_order_at,
       coalesce(a.active_days, 0) AS active_days, coalesce(a.orders, 0) >= 2 AS repeat
FROM c LEFT JOIN a USING (customer_id)
"""

CUSTOMER_ACQUISITION_COHORTS_SQL = f"""
WITH o AS (SELECT order_customer_id AS customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week
           FROM ({GOLD_MERGE_ORDERS_SQL}) WHERE order_customer_id IS NOT NULL),
f AS (SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((o.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders
FROM o JOIN f USING (customer_id) JOIN s USING (cohort_week)
GROUP BY ALL
"""

_ATTEMPTS = """(SELECT DISTINCT run_id, data_date, run_type, task_id,
   timezone('UTC', started_at) AS started_at, timezone('UTC', finished_at) AS finished_at, succeeded
   FROM task_runs)"""
_BUDGET = ("CASE WHEN contains(task_id, 'land_bronze') THEN 30 WHEN contains(task_id, 'lambda_arrival_validation') "
           "THEN 10 WHEN contains(task_id, 'glue_crawler_ready') THEN 45 WHEN contains(task_id, 'glue_silver_job') "
           "THEN 90 WHEN contains(task_id, 'athena_dq_gate') THEN 15 WHEN contains(task_id, 'redshift_load') "
           "THEN 30 ELSE 30 END")
SLA_STAGE_BUDGET_SQL = f"""
WITH a AS {_ATTEMPTS},
r AS (SELECT run_id, task_id, started_at, CAST({_BUDGET} AS INTEGER) AS budget_minutes,
             epoch_us(finished_at - started_at) / 60000000.0 AS elapsed_minutes FROM a
      UNION ALL
      SELECT run_id, '*run*', min(started_at), 150,
             epoch_us(max(finished_at) - min(started_at)) / 60000000.0 FROM a GROUP BY run_id)
SELECT run_id, task_id, started_at, budget_minutes, elapsed_minutes,
       greatest(elapsed_minutes - budget_minutes, 0.0) AS overrun_minutes,
       elapsed_minutes > budget_minutes AS missed, 2 AS severity
FROM r
"""

GOLD_FRESHNESS_GATE_SQL = f"""
WITH a AS {_ATTEMPTS},
now AS (SELECT max(greatest(started_at, coalesce(finished_at, started_at))) AS as_of FROM a),
d AS (SELECT data_date,
             min(finished_at) FILTER (WHERE contains(task_id, 'redshift_load') AND succeeded) AS ready_at
      FROM a WHERE run_type IN ('scheduled', 'manual') GROUP BY data_date),
t AS (SELECT d.*, CAST(data_date + INTERVAL 1 DAY + INTERVAL 4 HOUR AS TIMESTAMP) AS deadline_utc,
             coalesce(ready_at, now.as_of) AS t FROM d, now)
SELECT data_date, deadline_utc, ready_at, t <= deadline_utc AS ok,
       greatest(CAST(round(CAST(epoch_us(t - deadline_utc) AS DECIMAL(38, 6)) / 60000000, 1) AS DOUBLE), 0.0)
         AS lag_minutes
FROM t
"""

WATERMARK_ADVANCE_SQL = f"""
WITH m AS ({LATEST_MANIFESTS_SQL}), v AS ({ARRIVAL_VERDICTS_SQL})
SELECT entity, arg_max(ceiling_used, CAST(ceiling_used AS TIMESTAMP)) AS watermark,
       count(DISTINCT m.batch_id) AS verified_batches
FROM m JOIN v USING (batch_id, entity)
WHERE v.ok AND m.load_type = 'incremental' AND m.ceiling_used IS NOT NULL
GROUP BY entity
"""

_DEFAULT_BATCH = """(SELECT arg_{agg}(batch_id, (arrived_at, batch_id)) FROM ({m})
  WHERE entity = 'orders' AND ingest_date = DATE '{day}')"""
STAGE_LOAD_SQL = f"""
SELECT order_id, order_date, order_customer_id, order_status FROM ({SILVER_REFINE_ORDERS_SQL})
WHERE reject_reason IS NULL
  AND batch_id = {_DEFAULT_BATCH.format(agg="max", m=LATEST_MANIFESTS_SQL, day="2024-02-11")}
"""
STAMP_LINEAGE_SQL = f"""
SELECT *, {_DEFAULT_BATCH.format(agg="max", m=LATEST_MANIFESTS_SQL, day="2024-02-11")} AS batch_id
FROM ({STAGE_LOAD_SQL})
"""
RETRACT_BATCH_SQL = f"""
SELECT * FROM ({GOLD_MERGE_ORDERS_SQL})
WHERE batch_id IS DISTINCT FROM {_DEFAULT_BATCH.format(agg="min", m=LATEST_MANIFESTS_SQL, day="2024-02-20")}
"""
DELETE_MATCHED_KEYS_SQL = f"""
SELECT * FROM ({GOLD_MERGE_ORDERS_SQL}) g
WHERE g.order_id NOT IN (SELECT order_id FROM ({STAGE_LOAD_SQL}))
"""

_GATE_DAY = f"(SELECT max(ingest_date) FROM ({ADMITTED_SQL}))"


def _gate_entity(entity: str) -> str:
    key = _KINDS[entity][0][0]
    bad = " OR ".join(f"{c} IS NULL" for c in _MANDATORY[entity])
    w = _W[entity]
    parts = [
        f"SELECT '{entity}' AS entity, 'null_check' AS check_name, "
        f"CAST(count(*) FILTER (WHERE {bad}) AS DOUBLE) AS failures FROM {w} x WHERE ingest_date = {_GATE_DAY}",
        f"SELECT '{entity}', 'duplicate_pk', CAST(count(*) AS DOUBLE) FROM (SELECT {key} FROM {w} x "
        f"WHERE ingest_date = {_GATE_DAY} GROUP BY {key} HAVING count(*) > 1)",
        f"SELECT '{entity}', 'row_count_delta', abs(t - greatest(y, 1)) / greatest(t, 1) FROM ("
        f"SELECT CAST(count(*) FILTER (WHERE ingest_date = {_GATE_DAY}) AS DOUBLE) AS t, "
        f"CAST(count(*) FILTER (WHERE ingest_date = {_GATE_DAY} - INTERVAL 1 DAY) AS DOUBLE) AS y FROM {w} x) "
        f"WHERE y > 0 AND abs(t - y) / y > 0.2",
    ]
    if entity == "orders":
        parts.append(
            f"SELECT 'orders', 'freshness', CAST(count(*) FILTER (WHERE CAST(order_date AS DATE) < "
            f"{_GATE_DAY} - INTERVAL 7 DAY) AS DOUBLE) FROM {w} x WHERE ingest_date = {_GATE_DAY}")
        parts.append(
            f"SELECT 'orders', 'orphan_fk_orders', CAST(count(*) AS DOUBLE) FROM {w} x "
            f"WHERE ingest_date = {_GATE_DAY} AND (order_customer_id IS NULL OR order_customer_id NOT IN "
            f"(SELECT customer_id FROM {_W['customers']} c WHERE customer_id IS NOT NULL))")
    return " UNION ALL ".join(parts)


DQ_GATE_SQL = f"""
SELECT *, CASE WHEN check_name = 'row_count_delta' THEN 'WARN' WHEN failures > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM ({" UNION ALL ".join(_gate_entity(e) for e in _KINDS)})
"""

STRAY_OBJECTS_SQL = f"""
WITH m AS ({LATEST_MANIFESTS_SQL}),
listed AS (SELECT DISTINCT unnest(files).key AS file_key FROM m)
SELECT m.batch_id, m.entity, o.file_key, o.size_bytes, timezone('UTC', o.last_modified) AS last_modified
FROM object_listing o JOIN m
  ON starts_with(o.file_key, regexp_replace(m.prefix, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/', ''))
WHERE o.file_key NOT IN (SELECT file_key FROM listed)
"""

SLA_LAYER_LAG_SQL = """
WITH m AS (SELECT batch_id, entity, ingest_date, max(timezone('UTC', arrived_at)) AS arr
           FROM batch_manifests GROUP BY ALL),
e AS (SELECT batch_id, entity, bool_or(stage = 'QUARANTINED') AS q,
             max(timezone('UTC', updated_at)) FILTER (WHERE stage = 'TRANSFORMED') AS s,
             max(timezone('UTC', updated_at)) FILTER (WHERE stage = 'LOADED') AS g
      FROM registry_events GROUP BY ALL),
b AS (SELECT m.*, coalesce(e.q, false) AS q, e.s, e.g FROM m LEFT JOIN e USING (batch_id, entity)),
d AS (SELECT ingest_date,
        max(arr) FILTER (WHERE NOT q) AS bronze_at,
        CASE WHEN count(*) FILTER (WHERE NOT q AND s IS NULL) = 0 THEN max(s) FILTER (WHERE NOT q) END AS silver_at,
        CASE WHEN count(*) FILTER (WHERE NOT q AND g IS NULL) = 0 THEN max(g) FILTER (WHERE NOT q) END AS gold_at
      FROM b GROUP BY ingest_date)
SELECT ingest_date, bronze_at, silver_at, gold_at,
  coalesce(bronze_at <= ingest_date + INTERVAL 2 HOUR + INTERVAL 40 MINUTE, false) AS bronze_ok,
  coalesce(silver_at <= ingest_date + INTERVAL 3 HOUR + INTERVAL 15 MINUTE, false) AS silver_ok,
  coalesce(gold_at <= ingest_date + INTERVAL 4 HOUR, false) AS gold_ok,
  epoch_us(gold_at - CAST(ingest_date - INTERVAL 1 DAY AS TIMESTAMP)) / 3600000000.0 AS event_lag_hours,
  epoch_us(gold_at - CAST(ingest_date - INTERVAL 1 DAY AS TIMESTAMP)) / 3600000000.0 <= 26 AS event_ok
FROM d
"""

SLA_MONTHLY_REPORT_SQL = f"""
WITH a AS {_ATTEMPTS},
s AS (SELECT * FROM a WHERE run_type = 'scheduled'),
per_task AS (SELECT run_id, data_date, task_id, bool_or(coalesce(succeeded, false)) AS ok FROM s GROUP BY ALL),
per_run AS (SELECT run_id, data_date, bool_and(ok) AS all_ok,
                   bool_or(ok AND contains(task_id, 'redshift_load')) AS loaded FROM per_task GROUP BY ALL),
runs AS (SELECT date_trunc('month', data_date) AS month, count(*) AS runs,
                count(*) FILTER (WHERE all_ok AND loaded) AS successful_runs FROM per_run GROUP BY 1),
now AS (SELECT max(greatest(started_at, coalesce(finished_at, started_at))) AS as_of FROM a),
fd AS (SELECT data_date,
              min(finished_at) FILTER (WHERE contains(task_id, 'redshift_load') AND succeeded) AS ready_at
       FROM s GROUP BY data_date),
fr AS (SELECT data_date, coalesce(ready_at, now.as_of) <= data_date + INTERVAL 1 DAY + INTERVAL 4 HOUR AS ok
       FROM fd, now),
fresh AS (SELECT date_trunc('month', data_date) AS month, avg(CAST(ok AS DOUBLE)) AS freshness_attainment,
                 count(*) FILTER (WHERE NOT ok) AS p1_incidents FROM fr GROUP BY 1),
miss AS (SELECT date_trunc('month', data_date) AS month, count(*) AS p2_incidents FROM s
         WHERE epoch_us(finished_at - started_at) / 60000000.0 > ({_BUDGET}) GROUP BY 1)
SELECT CAST(runs.month AS DATE) AS month, runs.runs, runs.successful_runs,
       CAST(runs.successful_runs AS DOUBLE) / runs.runs AS success_rate,
       CAST(runs.successful_runs AS DOUBLE) / runs.runs >= 0.99 AS meets_target,
       fresh.freshness_attainment, coalesce(fresh.p1_incidents, 0) AS p1_incidents,
       coalesce(miss.p2_incidents, 0) AS p2_incidents
FROM runs LEFT JOIN fresh USING (month) LEFT JOIN miss USING (month)
"""

SLA_INCIDENTS_SQL = f"""
SELECT 1 AS severity, data_date, CAST(NULL AS VARCHAR) AS run_id, 'gold_freshness' AS task_id,
       'lag_minutes' AS metric, lag_minutes AS value, deadline_utc AS detected_at
FROM ({GOLD_FRESHNESS_GATE_SQL}) WHERE NOT ok
UNION ALL
SELECT 2, a.data_date, b.run_id, b.task_id, 'overrun_minutes', b.overrun_minutes, b.started_at
FROM ({SLA_STAGE_BUDGET_SQL}) b JOIN {_ATTEMPTS} a USING (run_id, task_id, started_at)
WHERE b.missed AND b.task_id <> '*run*'
"""

REGISTRY_BACKLOG_SQL = f"""
SELECT entity,
  count(*) FILTER (WHERE stage_index < 5 AND NOT quarantined) AS open_batches,
  min(updated_at) FILTER (WHERE stage_index < 5 AND NOT quarantined) AS oldest_open_at,
  min(stage_index) FILTER (WHERE stage_index < 5 AND NOT quarantined) AS lowest_open_stage,
  count(*) FILTER (WHERE quarantined) AS quarantined_batches,
  count(*) FILTER (WHERE done_loaded) AS loaded_batches
FROM ({BATCH_STAGE_SQL}) GROUP BY entity
"""
