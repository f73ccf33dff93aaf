"""SQL statements of the lake's jobs, for DuckDB over the input tables.

Each constant states, in plain SQL over views named after the input tables
(``deliveries``, ``trip_rows``, ``trip_rows_legacy``, ``arrival_log``,
``catalog_events``, ``fetch_manifest``), what one job returns.  Tests run
the job on Spark and the SQL on DuckDB and compare the rows.  The SQL is a
second, independent statement of the rules; the jobs never run it.
"""

from __future__ import annotations

# Landings with their file name and month (NULL when the name has none).
_LANDINGS = """
landings AS (
  SELECT d.*,
         regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
         CASE WHEN regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '[0-9]{4}-[0-9]{2}', 0) <> ''
              THEN CAST(replace(regexp_extract(regexp_extract(object_key, '([^/]*)$', 1),
                                               '[0-9]{4}-[0-9]{2}', 0), '-', '') AS INTEGER)
         END AS dtref
  FROM deliveries d
),
watched AS (
  SELECT * FROM landings
  WHERE bucket = 'trip-landing-3f9a2c' AND starts_with(object_key, 'yellow_tripdata/')
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_name
                            ORDER BY landed_at DESC, object_key DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS n_landings
  FROM watched WHERE dtref IS NOT NULL
),
current_files AS (
  SELECT file_name, dtref, delivery_id, object_key, landed_at, n_landings FROM ranked WHERE rn = 1
)"""

# Both trip layouts conformed to the declared columns.
_TRIPS = """
trips AS (
  SELECT delivery_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee
  FROM trip_rows
  UNION ALL
  SELECT delivery_id, CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, RatecodeID, store_and_fwd_flag,
         TRY_CAST(PULocationID AS INTEGER), DOLocationID, TRY_CAST(payment_type AS INTEGER),
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee
  FROM trip_rows_legacy
)"""

_RAW_COLUMNS = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee"""

# The raw table: rows of every current landing, with month and file name.
_RAW = f"""
raw AS (
  SELECT {_RAW_COLUMNS}, c.dtref AS dtref, c.file_name AS src_file
  FROM trips t JOIN current_files c USING (delivery_id)
)"""

# Raw rows projected to the curated columns, then the distinct rides.
_RIDES = """
projected AS (
  SELECT CAST(vendorid AS BIGINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN passenger_count IS NULL THEN NULL
              WHEN isnan(passenger_count) THEN 0
              WHEN passenger_count >= 2147483647 THEN 2147483647
              WHEN passenger_count <= -2147483648 THEN -2147483648
              ELSE CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
         total_amount, dtref
  FROM raw
),
rides AS (SELECT DISTINCT * FROM projected)"""

_BASE = "WITH" + _LANDINGS + "," + _TRIPS + "," + _RAW + "," + _RIDES + "\n"


def _round2(expr: str) -> str:
    # Round halves away from zero on the decimal value, as Spark does.
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


ASSIGN_PARTITION = "WITH" + _LANDINGS + "\nSELECT delivery_id, file_name, dtref FROM landings"

CURRENT_DELIVERIES = (
    "WITH" + _LANDINGS + "\nSELECT file_name, dtref, delivery_id, object_key, landed_at, "
    "CAST(n_landings AS BIGINT) AS deliveries FROM current_files"
)

INGEST_STATUS = "WITH" + _LANDINGS + """,
firsts AS (
  SELECT dtref, arg_min(delivery_id, (landed_at, object_key, delivery_id)) AS first_id
  FROM watched WHERE dtref IS NOT NULL GROUP BY dtref
)
SELECT w.delivery_id, w.file_name, w.dtref,
       CASE WHEN w.dtref IS NULL THEN 500 ELSE 200 END AS status,
       CASE WHEN w.dtref IS NOT NULL THEN 'dtref=' || CAST(w.dtref AS VARCHAR) || '/' || w.file_name END
         AS destination,
       CASE WHEN w.dtref IS NULL THEN NULL
            WHEN w.delivery_id = f.first_id THEN 'created' ELSE 'updated' END AS action,
       c.delivery_id IS NOT NULL AS current
FROM watched w
LEFT JOIN firsts f ON w.dtref = f.dtref
LEFT JOIN current_files c ON w.delivery_id = c.delivery_id
"""

APPLY_MAPPING = "WITH" + _TRIPS.replace("FROM trip_rows\n  UNION ALL", "FROM trip_rows WHERE false\n  UNION ALL") + (
    "\nSELECT * FROM trips"
)

INGEST_RAW = _BASE + "SELECT * FROM raw"

SCAN_PARTITION = _BASE + f"SELECT {_RAW_COLUMNS}, dtref FROM raw WHERE dtref = 202305"

RAW_PARTITION_INVENTORY = _BASE + "SELECT dtref, src_file, count(*) AS rows FROM raw GROUP BY dtref, src_file"

PROJECT_RIDES = _BASE + "SELECT * FROM projected"

DEDUP_RIDES = _BASE + "SELECT * FROM rides"

CURATE_PARTITION = _BASE + "SELECT * FROM rides WHERE dtref = 202305"

CURATE_ALL_MONTHS = DEDUP_RIDES

WRITE_CURATED = DEDUP_RIDES

WRITE_CURATED_APPEND = _BASE + "SELECT * FROM rides UNION ALL SELECT * FROM rides WHERE dtref = 202305"

AVG_TOTAL_BY_MONTH = _BASE + (
    f"SELECT dtref, {_round2('avg(total_amount)')} AS media_total_mes FROM rides GROUP BY dtref ORDER BY dtref"
)

AVG_PASSENGERS_BY_HOUR = _BASE + (
    "SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, "
    f"{_round2('avg(passenger_count)')} AS avg_passengers "
    "FROM rides WHERE dtref = 202305 GROUP BY 1 ORDER BY 1 NULLS LAST"
)

AVG_PASSENGERS_BY_MONTH_HOUR = _BASE + (
    "SELECT dtref, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, "
    f"{_round2('avg(passenger_count)')} AS avg_passengers "
    "FROM rides GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"
)

# Both published answers, by month and pickup hour.
MONTHLY_ANSWERS = _BASE + """
SELECT r.dtref, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS rides,
       round(avg(passenger_count), 2) AS avg_passengers, any_value(m.media_total_mes) AS media_total_mes
FROM rides r JOIN (SELECT dtref, round(avg(total_amount), 2) AS media_total_mes FROM rides GROUP BY dtref) m USING (dtref)
GROUP BY r.dtref, hour(tpep_pickup_datetime)"""

RECONCILE_RAW_CURATED = _BASE + """,
raw_counts AS (SELECT dtref, count(*) AS raw_rows FROM raw GROUP BY dtref),
ride_counts AS (SELECT dtref, count(*) AS rides FROM rides GROUP BY dtref)
SELECT r.dtref, r.raw_rows, coalesce(c.rides, 0) AS rides, r.raw_rows - coalesce(c.rides, 0) AS removed
FROM raw_counts r LEFT JOIN ride_counts c USING (dtref)
"""

OUT_OF_MONTH_RIDES = _BASE + """
SELECT dtref, count(*) AS rides,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                          AND year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) <> dtref)
         AS out_of_month
FROM rides GROUP BY dtref
"""

CURATED_MONTH_PROFILE = _BASE + """
SELECT dtref, count(*) AS rides,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE total_amount < 0) AS negative_totals,
       count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS non_positive_durations
FROM rides GROUP BY dtref
"""

LANDING_LAG = "WITH" + _LANDINGS + """,
per_file AS (
  SELECT file_name, any_value(dtref) AS dtref, min(landed_at) AS first_landed_at,
         arg_max(landed_at, (landed_at, object_key, delivery_id)) AS current_landed_at,
         count(*) AS deliveries
  FROM watched WHERE dtref IS NOT NULL GROUP BY file_name
),
ends AS (
  SELECT *, CASE WHEN dtref % 100 BETWEEN 1 AND 12
                 THEN make_date(CAST(dtref // 100 AS BIGINT), CAST(dtref % 100 AS BIGINT), 1) + INTERVAL 1 MONTH
            END AS month_end
  FROM per_file
)
SELECT file_name, dtref, first_landed_at, current_landed_at, deliveries,
       CAST(date_diff('day', CAST(month_end AS DATE), CAST(first_landed_at AS DATE)) AS INTEGER) AS days_to_first,
       CAST(date_diff('day', CAST(month_end AS DATE), CAST(current_landed_at AS DATE)) AS INTEGER) AS days_to_current
FROM ends
"""

# Bus-log bodies: which are objects, which hold event keys, their fields.
_BUS = """
valid_bus AS (
  SELECT log_id, received_at, CASE WHEN json_valid(body) THEN body END AS vbody FROM arrival_log
),
bus AS (
  SELECT log_id, received_at,
         CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS body,
         coalesce(json_type(vbody) = 'OBJECT', false) AS is_object
  FROM valid_bus
),
msgs AS (
  SELECT log_id, received_at, is_object,
         coalesce(json_exists(body, '$.source') OR json_exists(body, '$."detail-type"'), false) AS is_event,
         CASE WHEN is_object THEN json_extract_string(body, '$.source') END AS source,
         CASE WHEN is_object THEN json_extract_string(body, '$."detail-type"') END AS detail_type,
         CASE WHEN is_object THEN json_extract_string(body, '$.id') END AS event_id,
         CASE WHEN is_object THEN json_extract_string(body, '$.time') END AS event_time_text,
         CASE WHEN is_object THEN json_extract_string(body, '$.detail.bucket.name') END AS ev_bucket,
         CASE WHEN is_object THEN json_extract_string(body, '$.detail.object.key') END AS ev_key,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.src_bucket'), '') END AS rq_bucket,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.src_key'), '') END AS rq_key,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.src_prefix'), '') END AS rq_prefix,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.src_filename'), '') END AS rq_filename,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.dest_db'), '') END AS rq_db,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.dest_table'), '') END AS rq_table,
         CASE WHEN is_object THEN nullif(json_extract_string(body, '$.partition_col'), '') END AS rq_part
  FROM bus
),
matched AS (
  SELECT * FROM msgs
  WHERE is_event AND source = 'aws.s3' AND detail_type = 'Object Created'
    AND ev_bucket = 'trip-landing-3f9a2c' AND starts_with(ev_key, 'yellow_tripdata/')
),
resolved AS (
  SELECT log_id, nullif(ev_bucket, '') AS src_bucket, nullif(ev_key, '') AS src_key,
         'sor' AS dest_db, 'tbsor_yellow_tripdata' AS dest_table, 'dtref' AS partition_col,
         NULL::VARCHAR AS own_prefix, NULL::VARCHAR AS own_filename
  FROM matched
  UNION ALL
  SELECT log_id, rq_bucket, rq_key, rq_db, rq_table, coalesce(rq_part, 'dtref'), rq_prefix, rq_filename
  FROM msgs WHERE NOT coalesce(is_event, false)
),
checked AS (
  SELECT *, nullif(concat_ws(', ',
           CASE WHEN src_bucket IS NULL THEN 'src_bucket' END,
           CASE WHEN src_key IS NULL THEN 'src_key' END,
           CASE WHEN dest_db IS NULL THEN 'dest_db' END,
           CASE WHEN dest_table IS NULL THEN 'dest_table' END,
           CASE WHEN partition_col IS NULL THEN 'partition_col' END), '') AS missing
  FROM resolved
),
split AS (
  SELECT *,
         CASE WHEN missing IS NULL THEN coalesce(own_prefix,
              CASE WHEN strpos(src_key, '/') > 0
                   THEN left(src_key, length(src_key) - length(regexp_extract(src_key, '([^/]*)$', 1)) - 1)
                   ELSE '' END) END AS src_prefix,
         CASE WHEN missing IS NULL THEN coalesce(own_filename, regexp_extract(src_key, '([^/]*)$', 1))
         END AS src_filename
  FROM checked
),
routed AS (
  SELECT log_id, CASE WHEN missing IS NULL THEN 200 ELSE 400 END AS status, missing,
         src_bucket, src_key, src_prefix, src_filename,
         CASE WHEN missing IS NULL THEN
              CASE WHEN src_prefix = '' THEN src_filename ELSE src_prefix || '/' || src_filename END
         END AS source_key,
         dest_db, dest_table, partition_col
  FROM split
)"""

MATCH_ARRIVAL_EVENTS = "WITH" + _BUS + """
SELECT log_id, received_at, event_id, TRY_CAST(event_time_text AS TIMESTAMP) AS event_time,
       ev_bucket AS bucket, ev_key AS object_key
FROM matched
"""

ROUTE_ARRIVALS = "WITH" + _BUS + "\nSELECT * FROM routed"

# Landings named by routed requests for the raw table; current per file name.
_ARRIVAL_RAW = "WITH" + _LANDINGS + "," + _BUS + "," + _TRIPS + """,
requested AS (
  SELECT DISTINCT src_bucket, source_key FROM routed
  WHERE status = 200 AND dest_db = 'sor' AND dest_table = 'tbsor_yellow_tripdata'
    AND partition_col = 'dtref'
),
named AS (
  SELECT l.* FROM landings l
  WHERE l.dtref IS NOT NULL
    AND EXISTS (SELECT 1 FROM requested r WHERE r.src_bucket = l.bucket AND r.source_key = l.object_key)
),
named_current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
                                 ORDER BY landed_at DESC, object_key DESC, delivery_id DESC) AS rn
    FROM named) WHERE rn = 1
),
raw AS (
  SELECT """ + _RAW_COLUMNS + """, c.dtref AS dtref, c.file_name AS src_file
  FROM trips t JOIN named_current c USING (delivery_id)
),""" + _RIDES + "\n"

INGEST_FROM_ARRIVALS = _ARRIVAL_RAW + "SELECT * FROM raw"

MONTHLY_TOTALS_FROM_ARRIVALS = _ARRIVAL_RAW + (
    f"SELECT dtref, {_round2('avg(total_amount)')} AS media_total_mes FROM rides GROUP BY dtref ORDER BY dtref"
)

_CATALOG = """
valid_cat AS (
  SELECT event_id, received_at, CASE WHEN json_valid(body) THEN body END AS vbody FROM catalog_events
),
cat AS (
  SELECT event_id, received_at, CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS body
  FROM valid_cat
),
cat_matched AS (
  SELECT event_id, received_at,
         json_extract(body, '$.detail.changedPartitions') AS parts
  FROM cat
  WHERE json_extract_string(body, '$.source') = 'aws.glue'
    AND json_extract_string(body, '$."detail-type"') = 'Glue Data Catalog Table State Change'
    AND json_extract_string(body, '$.detail.databaseName') = 'sor'
    AND json_extract_string(body, '$.detail.tableName') = 'tbsor_yellow_tripdata'
    AND json_extract_string(body, '$.detail.typeOfChange') IN ('CreatePartition', 'BatchCreatePartition')
),
cat_months AS (
  SELECT DISTINCT event_id, received_at, CAST(p AS INTEGER) AS dtref
  FROM (SELECT event_id, received_at,
               unnest(CASE WHEN json_type(parts) = 'ARRAY' THEN json_extract_string(parts, '$[*]') END) AS p
        FROM cat_matched)
  WHERE regexp_full_match(p, '[0-9]{6}')
),
created_months AS (
  SELECT dtref, count(*) AS events, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at
  FROM cat_months GROUP BY dtref
)"""

ROUTE_PARTITION_EVENTS = "WITH" + _CATALOG + "\nSELECT * FROM created_months"

CURATE_FROM_CATALOG_EVENTS = _BASE.replace("WITH", "WITH" + _CATALOG + ",", 1) + (
    "SELECT * FROM rides WHERE dtref IN (SELECT dtref FROM created_months)"
)

PLAN_LANDING_KEYS = """
WITH planned AS (
  SELECT request_id,
         nullif(url, '') IS NOT NULL AND nullif(workload, '') IS NOT NULL AS ok,
         regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1) AS path,
         workload, bucket
  FROM fetch_manifest
),
based AS (
  SELECT *, split_part(regexp_extract(path, '([^/]*)$', 1), ';', 1) AS base FROM planned
)
SELECT request_id, CASE WHEN ok THEN 200 ELSE 400 END AS status,
       CASE WHEN ok THEN coalesce(nullif(bucket, ''), 'trip-landing-3f9a2c') END AS bucket,
       CASE WHEN ok THEN workload || '/' || CASE WHEN base = '' THEN 'download.bin' ELSE base END END
         AS landing_key
FROM based
"""

# Outcome of every download request, given what its source sent.
FETCHED_REQUESTS = f"""
WITH planned AS ({PLAN_LANDING_KEYS}),
outcome AS (
  SELECT p.request_id, p.bucket, p.landing_key, m.url, octet_length(r.body) AS size,
         CASE WHEN p.status = 400 THEN 400
              WHEN r.body IS NOT NULL AND coalesce(r.content_length, octet_length(r.body)) = octet_length(r.body) THEN 200
              ELSE 500 END AS status
  FROM planned p JOIN fetch_manifest m USING (request_id) LEFT JOIN fetch_replies r USING (request_id)
)
SELECT request_id, status, CASE WHEN status = 200 THEN bucket END AS bucket,
       CASE WHEN status = 200 THEN landing_key END AS landing_key, CASE WHEN status = 200 THEN url END AS source_url,
       CASE WHEN status = 200 THEN size END AS size_bytes
FROM outcome"""

UPSERT_PARTITION = "WITH" + _LANDINGS + "," + _TRIPS + """,
eligible AS (SELECT * FROM watched WHERE dtref IS NOT NULL),
wave2_months AS (SELECT DISTINCT dtref FROM eligible WHERE landed_at >= TIMESTAMP '2024-07-01 00:00:00'),
wave1_months AS (SELECT DISTINCT dtref FROM eligible WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'),
raw AS (
  SELECT c.dtref, c.file_name AS src_file
  FROM trips t JOIN current_files c USING (delivery_id)
),
stats AS (SELECT dtref, count(DISTINCT src_file) AS files, count(*) AS rows FROM raw GROUP BY dtref)
SELECT m.dtref,
       CASE WHEN m.dtref IN (SELECT dtref FROM wave1_months) THEN 'updated' ELSE 'created' END AS action,
       coalesce(s.files, 0) AS files, coalesce(s.rows, 0) AS rows
FROM wave2_months m LEFT JOIN stats s USING (dtref)
"""

# Reference SQL by job name.
CURATED_PARTITION_INVENTORY = _BASE + """
SELECT dtref, raw_files, raw_rows, rides
FROM (SELECT dtref, count(DISTINCT src_file) AS raw_files, count(*) AS raw_rows FROM raw GROUP BY dtref)
JOIN (SELECT dtref, count(*) AS rides FROM rides GROUP BY dtref) USING (dtref)"""

# Rides of the landings before the second wave, and of all.
_BEFORE = DEDUP_RIDES.replace("FROM deliveries d", "FROM deliveries d WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'")
_WAVES = f"WITH before AS ({_BEFORE}), after AS ({DEDUP_RIDES})"

RECURATE_KEPT_LAKE = _WAVES + (
    "\nSELECT * FROM before WHERE dtref <> 202403 UNION ALL SELECT * FROM after WHERE dtref = 202403"
)

RIDE_CHANGES = _WAVES + """
SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM after)"""

PUBLISH_RECURATED_MONTHS = _WAVES + """,
found AS (
  SELECT 'before' AS moment, * FROM before UNION ALL SELECT 'written', * FROM before UNION ALL SELECT 'after', * FROM after
)
SELECT moment, dtref, count(*) AS rides, round(avg(total_amount), 2) AS media_total_mes FROM found GROUP BY moment, dtref"""

# The number of rides under way, counted anew at every pickup and every midnight.
PEAK_RIDES_BY_DAY = _BASE + """,
timed AS (
  SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, passenger_count, total_amount
  FROM rides WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
moments AS (SELECT DISTINCT pickup AS moment FROM timed UNION SELECT DISTINCT CAST(CAST(pickup AS DATE) AS TIMESTAMP) FROM timed),
counted AS (SELECT moment, count(t.pickup) AS n FROM moments LEFT JOIN timed t ON t.pickup <= moment AND t.dropoff > moment GROUP BY moment),
peaks AS (SELECT CAST(moment AS DATE) AS day, max(n) AS peak FROM counted GROUP BY 1)
SELECT p.day, any_value(b.rides) AS rides, any_value(p.peak) AS peak, min(c.moment) AS peak_at
FROM peaks p JOIN counted c ON CAST(c.moment AS DATE) = p.day AND c.n = p.peak
JOIN (SELECT CAST(pickup AS DATE) AS day, count(*) AS rides FROM timed GROUP BY 1) b ON b.day = p.day
GROUP BY p.day"""

MISSED_LANDINGS = _ARRIVAL_RAW + """
SELECT c.file_name, c.dtref, c.delivery_id, c.object_key, c.landed_at, n.delivery_id AS held_delivery_id
FROM current_files c LEFT JOIN named_current n USING (file_name)
WHERE c.delivery_id IS DISTINCT FROM n.delivery_id"""

# Every landing with the rows that its month holds right after it: those of each
# file name's last landing so far.
MONTHLY_TOTALS_HISTORY = "WITH" + _LANDINGS + "," + _TRIPS + """,
eligible AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, object_key, delivery_id) AS turn FROM watched WHERE dtref IS NOT NULL
),
spans AS (
  SELECT *, lead(turn) OVER (PARTITION BY file_name ORDER BY turn) AS next_turn FROM eligible
),
states AS (
  SELECT DISTINCT e.delivery_id AS after_id, t.vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(passenger_count) THEN 0 ELSE trunc(greatest(least(passenger_count, 2147483647), -2147483648)) END
           AS passenger_count,
         total_amount, true AS held
  FROM eligible e
  JOIN spans s ON s.dtref = e.dtref AND s.turn <= e.turn AND (s.next_turn IS NULL OR s.next_turn > e.turn)
  JOIN trips t ON t.delivery_id = s.delivery_id
)
SELECT e.delivery_id, any_value(e.landed_at) AS landed_at, any_value(e.dtref) AS dtref, count(s.held) AS rides,
       round(avg(s.total_amount), 2) AS media_total_mes
FROM eligible e LEFT JOIN states s ON s.after_id = e.delivery_id
GROUP BY e.delivery_id"""

# The raw table after the missed landings are sent again: each file name's current
# landing, or what only the event-driven flow holds.
REPAIR_MISSED_LANDINGS = _ARRIVAL_RAW + """,
missed AS (
  SELECT c.file_name, c.dtref FROM current_files c LEFT JOIN named_current n USING (file_name)
  WHERE c.delivery_id IS DISTINCT FROM n.delivery_id
),
repaired AS (
  SELECT delivery_id, dtref FROM current_files
  UNION ALL SELECT delivery_id, dtref FROM named_current WHERE file_name NOT IN (SELECT file_name FROM current_files)
),
rides_after AS (
  SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(passenger_count) THEN 0 ELSE trunc(greatest(least(passenger_count, 2147483647), -2147483648)) END AS n,
         total_amount, r.dtref
  FROM trips JOIN repaired r USING (delivery_id)
),
before AS (SELECT dtref, count(*) AS rides, round(avg(total_amount), 2) AS media FROM rides GROUP BY dtref),
after AS (SELECT dtref, count(*) AS rides, round(avg(total_amount), 2) AS media FROM rides_after GROUP BY dtref)
SELECT m.dtref, m.resent, coalesce(b.rides, 0) AS rides_before, coalesce(a.rides, 0) AS rides_after,
       b.media AS media_before, a.media AS media_after
FROM (SELECT dtref, count(*) AS resent FROM missed GROUP BY dtref) m LEFT JOIN before b USING (dtref) LEFT JOIN after a USING (dtref)"""

_RAW_BEFORE = INGEST_RAW.replace("FROM deliveries d", "FROM deliveries d WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'")
ROLL_BACK_LANDINGS = _WAVES + f""",
raw_before AS ({_RAW_BEFORE}), raw_after AS ({INGEST_RAW}),
months AS (
  SELECT DISTINCT dtref FROM (WITH {_LANDINGS} SELECT * FROM watched WHERE dtref IS NOT NULL)
  WHERE landed_at >= TIMESTAMP '2024-07-01 00:00:00'
)
SELECT dtref, (SELECT count(*) FROM raw_after r WHERE r.dtref = m.dtref) AS raw_rows_before,
       (SELECT count(*) FROM raw_before r WHERE r.dtref = m.dtref) AS raw_rows_after,
       (SELECT count(*) FROM after r WHERE r.dtref = m.dtref) AS rides_before,
       (SELECT count(*) FROM before r WHERE r.dtref = m.dtref) AS rides_after
FROM months m"""

BY_JOB: dict[str, str] = {
    "assign_partition": ASSIGN_PARTITION,
    "current_deliveries": CURRENT_DELIVERIES,
    "ingest_status": INGEST_STATUS,
    "apply_mapping": APPLY_MAPPING,
    "ingest_raw": INGEST_RAW,
    "scan_partition": SCAN_PARTITION,
    "raw_partition_inventory": RAW_PARTITION_INVENTORY,
    "upsert_partition": UPSERT_PARTITION,
    "project_rides": PROJECT_RIDES,
    "dedup_rides": DEDUP_RIDES,
    "curate_partition": CURATE_PARTITION,
    "curate_all_months": CURATE_ALL_MONTHS,
    "write_curated": WRITE_CURATED,
    "write_curated_append": WRITE_CURATED_APPEND,
    "avg_total_by_month": AVG_TOTAL_BY_MONTH,
    "avg_passengers_by_hour": AVG_PASSENGERS_BY_HOUR,
    "avg_passengers_by_month_hour": AVG_PASSENGERS_BY_MONTH_HOUR,
    "reconcile_raw_curated": RECONCILE_RAW_CURATED,
    "out_of_month_rides": OUT_OF_MONTH_RIDES,
    "curated_month_profile": CURATED_MONTH_PROFILE,
    "landing_lag": LANDING_LAG,
    "match_arrival_events": MATCH_ARRIVAL_EVENTS,
    "route_arrivals": ROUTE_ARRIVALS,
    "route_partition_events": ROUTE_PARTITION_EVENTS,
    "curate_from_catalog_events": CURATE_FROM_CATALOG_EVENTS,
    "ingest_from_arrivals": INGEST_FROM_ARRIVALS,
    "monthly_totals_from_arrivals": MONTHLY_TOTALS_FROM_ARRIVALS,
    "plan_landing_keys": PLAN_LANDING_KEYS,
    "curated_partition_inventory": CURATED_PARTITION_INVENTORY,
    "recurate_kept_lake": RECURATE_KEPT_LAKE,
    "ride_changes": RIDE_CHANGES,
    "missed_landings": MISSED_LANDINGS,
    "publish_recurated_months": PUBLISH_RECURATED_MONTHS,
    "repair_missed_landings": REPAIR_MISSED_LANDINGS,
    "roll_back_landings": ROLL_BACK_LANDINGS,
    "peak_rides_by_day": PEAK_RIDES_BY_DAY,
    "monthly_totals_history": MONTHLY_TOTALS_HISTORY,
}
