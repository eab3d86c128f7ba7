"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a complete query over views named like the study tables. The
tests run them in DuckDB and compare the rows with the Spark jobs; they are a
second, independent statement of what a job returns, not part of its plan.
"""

# Day-first loan dates: ISO first, else d-M-yyyy or d/M/yyyy with optional H:mm[:ss].
_LOAN_DATES = r"""
loan_texts AS (
  SELECT DISTINCT t FROM (SELECT package_sent AS t FROM roster UNION ALL SELECT package_returned FROM roster)
  WHERE t IS NOT NULL
),
loan_dates AS (
  SELECT t, CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
      OR regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
        CAST(regexp_extract(t, '^[0-9]+[-/][0-9]+[-/]([0-9]{4})', 1) AS INT),
        CAST(regexp_extract(t, '^[0-9]+[-/]([0-9]+)', 1) AS INT),
        CAST(regexp_extract(t, '^([0-9]+)', 1) AS INT),
        coalesce(TRY_CAST(NULLIF(regexp_extract(t, ' ([0-9]+):', 1), '') AS INT), 0),
        coalesce(TRY_CAST(NULLIF(regexp_extract(t, ' [0-9]+:([0-9]+)', 1), '') AS INT), 0),
        coalesce(TRY_CAST(NULLIF(regexp_extract(t, ' [0-9]+:[0-9]+:([0-9]+)$', 1), '') AS INT), 0)),
      '%Y-%m-%d %H:%M:%S')
  END AS ts
  FROM loan_texts
)"""

_KEYLIST = r"""
enrolled AS (
  SELECT r.*, strftime(w.sending_date, '%Y-%m-%d') AS sending_text
  FROM roster r LEFT JOIN measurement_weeks w ON r.batch_name = w.batch_name
  WHERE r.enrolled = 'Ja'
),
tokens AS (
  SELECT p.aid, a.access_token FROM pseudonym_keys p LEFT JOIN wearable_accounts a ON p.random_nr = a.random_nr
),
linked AS (
  SELECT DISTINCT e.batch_name, e.participant_id, e.name, e.email, e.sending_text AS package_sent, e.package_returned,
         e.imei_dynamic, e.short_code_dynamic, e.imei_static, e.short_code_static, e.gps_qr, t.access_token AS token
  FROM enrolled e LEFT JOIN tokens t ON e.participant_id = t.aid
),
keylist AS (
  SELECT l.*, k.qr_code, k.imei AS gps_imei FROM linked l LEFT JOIN tracker_keys k ON l.gps_qr = k.qr_code
)"""

_ASSIGNMENTS = r"""
units AS (
  SELECT batch_name, participant_id, email, package_returned, 'static' AS sensor_type, imei_static AS device_id,
         short_code_static AS short_code, 'air' AS family FROM keylist
  UNION ALL
  SELECT batch_name, participant_id, email, package_returned, 'dynamic', imei_dynamic, short_code_dynamic, 'air' FROM keylist
  UNION ALL
  SELECT batch_name, participant_id, email, package_returned, 'gps', gps_imei, qr_code, 'track' FROM keylist
),
assign_b AS (
  SELECT DISTINCT u.batch_name, u.participant_id, u.email, u.sensor_type, u.device_id, u.short_code, u.family,
         CAST(w.sending_date AS TIMESTAMP) AS sent_at, d.ts AS returned_at,
         coalesce(d.ts, CAST(w.report_as_of AS TIMESTAMP)) AS loan_end
  FROM units u
  LEFT JOIN measurement_weeks w ON u.batch_name = w.batch_name
  LEFT JOIN loan_dates d ON d.t = u.package_returned
  WHERE u.device_id IS NOT NULL AND u.device_id NOT IN ('', 'nan')
),
assign AS (
  SELECT DISTINCT participant_id, email, sensor_type, device_id, short_code, family, sent_at, returned_at, loan_end
  FROM assign_b
)"""

_INVENTORY = r"""
inv AS (
  SELECT DISTINCT file_path,
    CAST(try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), ''), '%Y/%m/%d') AS DATE) AS file_date,
    NULLIF(regexp_extract(file_path, '([0-9]{15})\.txt', 1), '') AS device_id,
    CASE WHEN contains(file_path, 'AIR UNITS/') THEN 'air' WHEN contains(file_path, 'TRACK UNITS/') THEN 'track' END AS family
  FROM sensor_files
),
inventory AS (SELECT * FROM inv WHERE device_id IS NOT NULL)"""

_MATCHES = r"""
matches AS (
  SELECT a.*, i.file_path, i.file_date
  FROM assign a JOIN inventory i
    ON i.device_id = a.device_id AND i.family = a.family AND i.file_date IS NOT NULL
   AND CAST(i.file_date AS TIMESTAMP) >= a.sent_at AND CAST(i.file_date AS TIMESTAMP) < a.loan_end
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


ROSTER_ENROLLED_SQL = """
SELECT participant_id, batch_name, name, email, package_sent, package_returned FROM roster WHERE enrolled = 'Ja'
"""

PARSE_LOAN_DATES_SQL = _with(_LOAN_DATES) + """
SELECT r.participant_id, r.package_sent, r.package_returned, s.ts AS sent_parsed, b.ts AS returned_parsed
FROM (SELECT DISTINCT participant_id, package_sent, package_returned FROM roster) r
LEFT JOIN loan_dates s ON s.t = r.package_sent
LEFT JOIN loan_dates b ON b.t = r.package_returned
"""

TOKEN_LINKS_SQL = """
SELECT p.aid, a.access_token FROM pseudonym_keys p LEFT JOIN wearable_accounts a ON p.random_nr = a.random_nr
"""

TRACKER_IMEI_LOOKUP_SQL = """
SELECT r.participant_id, r.gps_qr, k.qr_code, k.imei
FROM (SELECT DISTINCT participant_id, gps_qr FROM roster WHERE enrolled = 'Ja' AND gps_qr IS NOT NULL) r
LEFT JOIN tracker_keys k ON r.gps_qr = k.qr_code
"""

BUILD_KEYLIST_SQL = _with(_KEYLIST) + """
SELECT participant_id, name, email, package_sent, package_returned, imei_dynamic, short_code_dynamic, imei_static,
       short_code_static, qr_code, gps_imei, token
FROM keylist
"""

DEVICE_ASSIGNMENTS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS) + "SELECT * FROM assign\n"

BATCH_BOUNDS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS) + """
SELECT batch_name, min(sent_at) AS first_sent, max(loan_end) AS last_end, count(*) AS assignments,
       count(DISTINCT participant_id) AS participants
FROM assign_b GROUP BY batch_name
"""

SENSOR_FILE_INVENTORY_SQL = _with(_INVENTORY) + "SELECT file_path, file_date, device_id, family FROM inventory\n"

DEVICE_FILE_COUNTS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + """
SELECT a.participant_id, a.email, a.sensor_type, a.device_id, a.short_code, a.returned_at,
       count(DISTINCT m.file_path) AS total_files_present, count(DISTINCT m.file_date) AS days_present
FROM assign a LEFT JOIN matches m
  ON m.participant_id IS NOT DISTINCT FROM a.participant_id AND m.email IS NOT DISTINCT FROM a.email
 AND m.sensor_type = a.sensor_type AND m.device_id = a.device_id AND m.short_code IS NOT DISTINCT FROM a.short_code
 AND m.sent_at IS NOT DISTINCT FROM a.sent_at AND m.returned_at IS NOT DISTINCT FROM a.returned_at
GROUP BY a.participant_id, a.email, a.sensor_type, a.device_id, a.short_code, a.family, a.sent_at, a.returned_at, a.loan_end
"""

DEVICE_PRESENCE_DAYS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + """
SELECT participant_id, sensor_type, device_id, returned_at, file_date AS date, count(DISTINCT file_path) AS files
FROM matches GROUP BY participant_id, sensor_type, device_id, returned_at, file_date
"""

SILENT_DEVICES_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + """
SELECT a.participant_id, a.email, a.sensor_type, a.device_id, a.short_code, a.sent_at, a.loan_end
FROM assign a
WHERE NOT EXISTS (
  SELECT 1 FROM matches m
  WHERE m.participant_id IS NOT DISTINCT FROM a.participant_id AND m.email IS NOT DISTINCT FROM a.email
    AND m.sensor_type = a.sensor_type AND m.device_id = a.device_id AND m.short_code IS NOT DISTINCT FROM a.short_code
    AND m.sent_at IS NOT DISTINCT FROM a.sent_at AND m.returned_at IS NOT DISTINCT FROM a.returned_at)
"""

LOAN_CALENDAR_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS) + """
SELECT a.participant_id, a.sensor_type, a.device_id, a.returned_at, CAST(d.day AS DATE) AS date
FROM assign a,
  LATERAL (SELECT unnest(generate_series(CAST(a.sent_at AS DATE) - INTERVAL 1 DAY, CAST(a.loan_end AS DATE), INTERVAL 1 DAY)) AS day) d
WHERE CAST(CAST(d.day AS DATE) AS TIMESTAMP) >= a.sent_at AND CAST(CAST(d.day AS DATE) AS TIMESTAMP) < a.loan_end
"""

UNASSIGNED_DEVICE_FILES_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY) + """
SELECT family, device_id, file_date, count(DISTINCT file_path) AS files
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM assign a WHERE a.device_id = i.device_id AND a.family = i.family)
GROUP BY family, device_id, file_date
"""

SENSOR_LISTING_REPLICAS_SQL = """
SELECT file_path, count(*) AS replicas, count(DISTINCT size_bytes) AS sizes,
       (count(DISTINCT size_bytes) > 1 OR count(DISTINCT modified_at) > 1) AS stale
FROM sensor_files GROUP BY file_path HAVING count(*) > 1
"""

DAILY_FLEET_ACTIVITY_SQL = _with(_INVENTORY) + """
, sized AS (SELECT file_path, max(size_bytes) AS size FROM sensor_files GROUP BY file_path)
SELECT i.file_date, i.family, count(DISTINCT i.device_id) AS devices, count(DISTINCT i.file_path) AS files,
       CAST(sum(s.size) AS BIGINT) AS bytes
FROM inventory i JOIN sized s ON s.file_path = i.file_path
WHERE i.file_date IS NOT NULL GROUP BY i.file_date, i.family
"""

LATE_SENSOR_UPLOADS_SQL = _with(_INVENTORY) + """
, landed AS (SELECT file_path, CAST(timezone('UTC', min(modified_at)) AS DATE) AS landed FROM sensor_files GROUP BY file_path)
SELECT i.family, i.device_id, count(*) AS files, count(*) FILTER (WHERE l.landed - i.file_date >= 1) AS late_files,
       CAST(max(l.landed - i.file_date) AS INTEGER) AS max_lag_days
FROM inventory i JOIN landed l ON l.file_path = i.file_path
WHERE i.file_date IS NOT NULL GROUP BY i.family, i.device_id
"""

ZERO_BYTE_SENSOR_FILES_SQL = _with(_INVENTORY) + """
, empty AS (SELECT file_path, max(size_bytes) = 0 AS is_empty FROM sensor_files GROUP BY file_path)
SELECT i.family, i.device_id, i.file_date, count(*) FILTER (WHERE e.is_empty) AS empty_files, count(*) AS all_files
FROM inventory i JOIN empty e ON e.file_path = i.file_path
GROUP BY i.family, i.device_id, i.file_date HAVING count(*) FILTER (WHERE e.is_empty) > 0
"""

DUPLICATE_ROSTER_ENTRIES_SQL = """
SELECT participant_id, count(*) AS rows, count(DISTINCT roster) AS versions, count(DISTINCT roster) > 1 AS conflicting
FROM roster GROUP BY participant_id HAVING count(*) > 1
"""

TOKEN_CONFLICTS_SQL = _with(_KEYLIST) + """
, pairs AS (SELECT DISTINCT participant_id, token FROM keylist WHERE token IS NOT NULL)
SELECT 'token' AS kind, token AS subject, count(*) AS linked FROM pairs GROUP BY token HAVING count(*) > 1
UNION ALL
SELECT 'participant', participant_id, count(*) FROM pairs GROUP BY participant_id HAVING count(*) > 1
"""

_SELECTION = r"""
dated AS (
  SELECT DISTINCT file_path,
    (SELECT min_by(d, i) FROM (SELECT unnest(regexp_extract_all(file_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS s,
       generate_subscripts(regexp_extract_all(file_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), 1) AS i) x,
       LATERAL (SELECT CAST(try_strptime(x.s, '%Y-%m-%d') AS DATE) AS d) y WHERE d IS NOT NULL) AS file_date
  FROM export_files
),
types(export_type) AS (VALUES ('dailies'), ('stress'), ('pulseox'), ('sleep'), ('usermetric'), ('epoch'),
                              ('bodycomposition'), ('respiration')),
selection AS (
  SELECT t.export_type, d.file_path, regexp_extract(d.file_path, '[^/]*$') AS file_name, d.file_date
  FROM dated d JOIN types t ON contains(lower(d.file_path), t.export_type)
  WHERE NOT regexp_matches(d.file_path, 'processed|extra_export') AND d.file_date >= DATE '2026-01-05'
)"""

# How each selected path's latest-landed body reads: a JSON array, the repaired unwrapped form, empty, or neither.
_BODY_CLASSES = r"""
ranked AS (
  SELECT file_path, body, max(size_bytes) OVER (PARTITION BY file_path) AS size_bytes,
         row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, object_id DESC) AS rn
  FROM export_files WHERE file_path IN (SELECT file_path FROM selection)
),
bodies AS (SELECT file_path, size_bytes, body FROM ranked WHERE rn = 1),
shaped AS (
  SELECT file_path, size_bytes, body, regexp_replace(body, '\s+$', '') AS trimmed FROM bodies
),
classed AS (
  SELECT file_path, size_bytes,
    CASE WHEN body = '' THEN 'empty'
         WHEN starts_with(ltrim(body), '[') AND json_valid(body) AND json_type(body) = 'ARRAY'
           THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'parsed' END
         WHEN starts_with(trimmed, '{') AND ends_with(trimmed, '[]')
              AND json_valid('[' || left(trimmed, length(trimmed) - 2) || ']') THEN 'repaired'
         ELSE 'failed' END AS kind,
    CASE WHEN body = '' THEN 0
         WHEN starts_with(ltrim(body), '[') AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body)
         WHEN starts_with(trimmed, '{') AND ends_with(trimmed, '[]')
              AND json_valid('[' || left(trimmed, length(trimmed) - 2) || ']')
           THEN json_array_length('[' || left(trimmed, length(trimmed) - 2) || ']')
         ELSE 0 END AS records
  FROM shaped
)"""

EXPORT_FILE_SELECTION_SQL = _with(_SELECTION) + "SELECT * FROM selection\n"

UNPARSEABLE_EXPORTS_SQL = _with(_SELECTION, _BODY_CLASSES) + """
SELECT file_path, size_bytes FROM classed WHERE kind = 'failed'
"""

EXPORT_PARSE_SUMMARY_SQL = _with(_SELECTION, _BODY_CLASSES) + """
, days AS (SELECT DISTINCT file_path, file_date FROM selection)
SELECT d.file_date, count(*) FILTER (WHERE kind = 'parsed') AS parsed, count(*) FILTER (WHERE kind = 'repaired') AS repaired,
       count(*) FILTER (WHERE kind = 'empty') AS empty, count(*) FILTER (WHERE kind = 'failed') AS failed
FROM days d JOIN classed c ON c.file_path = d.file_path GROUP BY d.file_date
"""

EXPORT_TYPE_DAILY_VOLUME_SQL = _with(_SELECTION, _BODY_CLASSES) + """
SELECT s.export_type, s.file_date, count(*) AS files, CAST(sum(c.size_bytes) AS BIGINT) AS bytes,
       CAST(sum(c.records) AS BIGINT) AS records, count(*) FILTER (WHERE c.kind = 'failed') AS unparseable
FROM selection s JOIN classed c ON c.file_path = s.file_path GROUP BY s.export_type, s.file_date
"""

DEVICE_LOAN_CONFLICTS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS) + """
, loans AS (SELECT DISTINCT device_id, family, participant_id, sent_at, loan_end FROM assign)
SELECT a.device_id, a.family, a.participant_id AS participant_a, b.participant_id AS participant_b,
       greatest(a.sent_at, b.sent_at) AS overlap_start, least(a.loan_end, b.loan_end) AS overlap_end
FROM loans a JOIN loans b ON a.device_id = b.device_id AND a.family = b.family
 AND a.participant_id < b.participant_id AND a.sent_at < b.loan_end AND b.sent_at < a.loan_end
"""

FILES_OUTSIDE_LOAN_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY) + """
SELECT a.participant_id, a.sensor_type, a.device_id, a.returned_at,
       count(DISTINCT i.file_path) FILTER (WHERE CAST(i.file_date AS TIMESTAMP) < a.sent_at) AS files_before,
       count(DISTINCT i.file_path) FILTER (WHERE CAST(i.file_date AS TIMESTAMP) >= a.loan_end) AS files_after
FROM assign a LEFT JOIN inventory i ON i.device_id = a.device_id AND i.family = a.family AND i.file_date IS NOT NULL
GROUP BY a.participant_id, a.email, a.sensor_type, a.device_id, a.short_code, a.family, a.sent_at, a.returned_at, a.loan_end
"""

FIRST_DATA_LATENCY_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + """
SELECT a.participant_id, a.sensor_type, a.device_id, a.returned_at,
       min(m.file_date) AS first_file_date, max(m.file_date) AS last_file_date,
       CAST(min(m.file_date) - CAST(a.sent_at AS DATE) AS INTEGER) AS days_to_first,
       CAST(CAST(a.loan_end AS DATE) - max(m.file_date) AS INTEGER) AS days_after_last
FROM assign a LEFT JOIN matches m
  ON m.participant_id IS NOT DISTINCT FROM a.participant_id AND m.email IS NOT DISTINCT FROM a.email
 AND m.sensor_type = a.sensor_type AND m.device_id = a.device_id AND m.short_code IS NOT DISTINCT FROM a.short_code
 AND m.sent_at IS NOT DISTINCT FROM a.sent_at AND m.returned_at IS NOT DISTINCT FROM a.returned_at
GROUP BY a.participant_id, a.email, a.sensor_type, a.device_id, a.short_code, a.family, a.sent_at, a.returned_at, a.loan_end
"""

PARTICIPANT_COMPLETENESS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + """
, cal AS (
  SELECT a.*, (SELECT count(*) FROM generate_series(CAST(a.sent_at AS DATE) - INTERVAL 1 DAY, CAST(a.loan_end AS DATE), INTERVAL 1 DAY) g(day)
               WHERE g.day >= a.sent_at AND g.day < a.loan_end) AS loan_days
  FROM assign a
)
SELECT c.participant_id, c.sensor_type, c.device_id, c.returned_at, c.loan_days,
       count(DISTINCT m.file_date) AS days_present,
       CASE WHEN c.loan_days > 0 THEN CAST(count(DISTINCT m.file_date) AS DOUBLE) / c.loan_days END AS share
FROM cal c LEFT JOIN matches m
  ON m.participant_id IS NOT DISTINCT FROM c.participant_id AND m.email IS NOT DISTINCT FROM c.email
 AND m.sensor_type = c.sensor_type AND m.device_id = c.device_id AND m.short_code IS NOT DISTINCT FROM c.short_code
 AND m.sent_at IS NOT DISTINCT FROM c.sent_at AND m.returned_at IS NOT DISTINCT FROM c.returned_at
GROUP BY c.participant_id, c.email, c.sensor_type, c.device_id, c.short_code, c.family, c.sent_at, c.returned_at, c.loan_end, c.loan_days
"""

ROSTER_VALIDATION_SQL = _with(_LOAN_DATES) + r"""
, rows AS (
  SELECT r.*, s.ts AS sent, b.ts AS back,
         r.gps_qr IN (SELECT qr_code FROM tracker_keys WHERE qr_code IS NOT NULL) AS known_qr,
         r.batch_name IN (SELECT batch_name FROM measurement_weeks) AS known_batch,
         (r.imei_static IS NOT NULL AND NOT regexp_full_match(r.imei_static, '[0-9]{15}')) AS bad_static,
         (r.imei_dynamic IS NOT NULL AND NOT regexp_full_match(r.imei_dynamic, '[0-9]{15}')) AS bad_dynamic
  FROM roster r
  LEFT JOIN loan_dates s ON s.t = r.package_sent
  LEFT JOIN loan_dates b ON b.t = r.package_returned
  WHERE r.enrolled = 'Ja'
)
SELECT participant_id, batch_name, 'bad_sent' AS problem, package_sent AS value FROM rows WHERE package_sent IS NOT NULL AND sent IS NULL
UNION ALL SELECT participant_id, batch_name, 'bad_return', package_returned FROM rows WHERE package_returned IS NOT NULL AND back IS NULL
UNION ALL SELECT participant_id, batch_name, 'return_before_send', package_returned FROM rows WHERE back < sent
UNION ALL SELECT participant_id, batch_name, 'bad_imei', CASE WHEN bad_static THEN imei_static ELSE imei_dynamic END FROM rows WHERE bad_static OR bad_dynamic
UNION ALL SELECT participant_id, batch_name, 'unknown_qr', gps_qr FROM rows WHERE gps_qr IS NOT NULL AND NOT known_qr
UNION ALL SELECT participant_id, batch_name, 'unknown_batch', batch_name FROM rows WHERE batch_name IS NULL OR NOT known_batch
UNION ALL SELECT participant_id, batch_name, 'no_email', email FROM rows WHERE email IS NULL OR trim(email) = ''
"""

WEAR_SPAN_OVERVIEW_SQL = _with(_SELECTION, _KEYLIST) + r"""
, listed AS (
  SELECT e.body, regexp_replace(e.body, '\s+$', '') AS trimmed
  FROM export_files e WHERE e.file_path IN (SELECT file_path FROM selection WHERE export_type = 'dailies')
),
arrays AS (
  SELECT CASE
    WHEN starts_with(ltrim(body), '[') AND json_valid(body) AND json_type(body) = 'ARRAY' THEN body
    WHEN starts_with(trimmed, '{') AND ends_with(trimmed, '[]') AND json_valid('[' || left(trimmed, length(trimmed) - 2) || ']')
      THEN '[' || left(trimmed, length(trimmed) - 2) || ']'
  END AS arr
  FROM listed
),
recs AS (SELECT unnest(json_extract(arr, '$[*]')) AS rec FROM arrays WHERE arr IS NOT NULL),
days AS (SELECT DISTINCT rec->>'userAccessToken' AS token, rec->>'calendarDate' AS cal FROM recs),
pairs AS (SELECT DISTINCT participant_id, token FROM keylist WHERE token IS NOT NULL),
per_pair AS (
  SELECT p.participant_id, p.token, count(DISTINCT d.cal) AS days_with_data, min(d.cal) AS lo, max(d.cal) AS hi
  FROM pairs p LEFT JOIN days d ON d.token = p.token GROUP BY p.participant_id, p.token
)
SELECT participant_id, token, days_with_data, min(lo) OVER (PARTITION BY participant_id) AS min_date,
       max(hi) OVER (PARTITION BY participant_id) AS max_date
FROM per_pair
"""

# Linked dailies records with a usable heart-rate object, one row per non-null sample.
_SAMPLES = r"""
hr_listed AS (
  SELECT e.body, regexp_replace(e.body, '\s+$', '') AS trimmed
  FROM export_files e WHERE e.file_path IN (SELECT file_path FROM selection WHERE export_type = 'dailies')
),
hr_arrays AS (
  SELECT CASE
    WHEN starts_with(ltrim(body), '[') AND json_valid(body) AND json_type(body) = 'ARRAY' THEN body
    WHEN starts_with(trimmed, '{') AND ends_with(trimmed, '[]') AND json_valid('[' || left(trimmed, length(trimmed) - 2) || ']')
      THEN '[' || left(trimmed, length(trimmed) - 2) || ']'
  END AS arr
  FROM hr_listed
),
hr_recs AS (SELECT unnest(json_extract(arr, '$[*]')) AS rec FROM hr_arrays WHERE arr IS NOT NULL),
hr_objects AS (
  SELECT rec->>'userAccessToken' AS token, TRY_CAST(rec->>'startTimeInSeconds' AS BIGINT) AS start,
         rec->'timeOffsetHeartRateSamples' AS obj
  FROM hr_recs
  WHERE json_type(rec->'timeOffsetHeartRateSamples') = 'OBJECT'
    AND regexp_full_match(rec->>'startTimeInSeconds', '-?[0-9]+')
),
hr_usable AS (
  SELECT token, start, obj, json_keys(obj) AS ks FROM hr_objects
  WHERE len(json_keys(obj)) = len(list_distinct(json_keys(obj)))
    AND len(list_filter(json_keys(obj), lambda k: NOT regexp_full_match(k, '-?[0-9]+'))) = 0
),
hr_entries AS (
  SELECT token, start, k, json_extract_string(obj, '$."' || k || '"') AS v
  FROM (SELECT token, start, obj, unnest(ks) AS k FROM hr_usable)
),
samples AS (
  SELECT p.participant_id, e.token, to_timestamp(e.start + CAST(e.k AS BIGINT)) AS measured_at,
         timezone('Europe/Amsterdam', to_timestamp(e.start + CAST(e.k AS BIGINT))) AS local_time,
         CAST(e.v AS INTEGER) AS hr
  FROM hr_entries e JOIN (SELECT DISTINCT participant_id, token FROM keylist WHERE token IS NOT NULL) p ON p.token = e.token
  WHERE e.v IS NOT NULL AND regexp_full_match(e.v, '-?[0-9]+')
)"""

HOURLY_HR_COUNTS_DISTINCT_SQL = _with(_SELECTION, _KEYLIST, _SAMPLES) + """
, instants AS (
  SELECT DISTINCT participant_id, token, measured_at, CAST(local_time AS DATE) AS date, CAST(hour(local_time) AS INTEGER) AS hour
  FROM samples
),
days AS (SELECT DISTINCT participant_id, token, date FROM instants),
counts AS (SELECT participant_id, token, date, hour, count(*) AS n FROM instants GROUP BY ALL)
SELECT d.participant_id, d.token, d.date, CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS measurements
FROM days d CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN counts c ON c.participant_id = d.participant_id AND c.token = d.token AND c.date = d.date AND c.hour = h.hour
"""

HEART_RATE_DAILY_STATS_SQL = _with(_SELECTION, _KEYLIST, _SAMPLES) + """
, kept AS (
  SELECT participant_id, measured_at, max(hr) AS hr, any_value(local_time) AS local_time FROM samples GROUP BY ALL
)
SELECT participant_id, CAST(local_time AS DATE) AS date, count(*) AS samples, min(hr) AS min_hr, max(hr) AS max_hr,
       avg(hr) AS mean_hr, min(local_time) AS first_time, max(local_time) AS last_time
FROM kept GROUP BY participant_id, CAST(local_time AS DATE)
"""

WEARABLE_PRESENCE_DAYS_SQL = _with(_SELECTION, _KEYLIST, _SAMPLES) + """
, days AS (SELECT DISTINCT participant_id, CAST(local_time AS DATE) AS date FROM samples),
people AS (SELECT DISTINCT participant_id FROM keylist)
SELECT p.participant_id, CAST(CASE WHEN count(d.date) >= 1 THEN 1 ELSE 0 END AS BIGINT) AS total_files_present,
       count(d.date) AS days_present, min(d.date) AS first_date, max(d.date) AS last_date
FROM people p LEFT JOIN days d ON d.participant_id IS NOT DISTINCT FROM p.participant_id
GROUP BY p.participant_id
"""

WEAR_SESSIONS_SQL = _with(_SELECTION, _KEYLIST, _SAMPLES) + """
, instants AS (SELECT DISTINCT participant_id, measured_at FROM samples),
steps AS (
  SELECT *, coalesce(epoch(measured_at) - epoch(lag(measured_at) OVER w) > 3600, true) AS begins
  FROM instants WINDOW w AS (PARTITION BY participant_id ORDER BY measured_at)
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY participant_id ORDER BY measured_at) AS session FROM steps)
SELECT participant_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       timezone('Europe/Amsterdam', min(measured_at)) AS local_start, count(*) AS samples,
       CAST(epoch(max(measured_at)) - epoch(min(measured_at)) AS BIGINT) AS worn_seconds
FROM numbered GROUP BY participant_id, session
"""

# Exact numbers, which the sketches give too while a week has few units.
UNIT_RETENTION_SQL = _with(_INVENTORY) + """
, active AS (SELECT DISTINCT family, device_id, CAST(date_trunc('week', file_date) AS DATE) AS week FROM inventory WHERE file_date IS NOT NULL),
weeks AS (SELECT family, week, list(device_id) AS units FROM active GROUP BY ALL)
SELECT a.family, a.week AS week_a, b.week AS week_b, len(list_intersect(a.units, b.units)) AS in_both,
       len(a.units) - len(list_intersect(a.units, b.units)) AS only_a, len(b.units) - len(list_intersect(a.units, b.units)) AS only_b
FROM weeks a JOIN weeks b ON a.family = b.family AND a.week < b.week
"""

_LOAN_DAYS = r"""
loan_days AS (
  SELECT a.*, CAST(d.day AS DATE) AS date, coalesce(f.files, 0) AS files
  FROM assign a
  CROSS JOIN LATERAL (
    SELECT unnest(generate_series(date_trunc('day', a.sent_at), date_trunc('day', a.loan_end), INTERVAL 1 DAY)) AS day
  ) d
  LEFT JOIN (SELECT family, device_id, file_date, count(*) AS files FROM inventory GROUP BY ALL) f
    ON f.family = a.family AND f.device_id = a.device_id AND f.file_date = CAST(d.day AS DATE)
  WHERE d.day >= a.sent_at AND d.day < a.loan_end
)"""

DELIVERY_CHANGE_POINTS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _LOAN_DAYS) + """
, lists AS (
  SELECT participant_id, email, sensor_type, device_id, short_code, sent_at, returned_at, loan_end,
         list(date ORDER BY date) AS dates, list(files ORDER BY date) AS counts
  FROM loan_days GROUP BY ALL HAVING count(DISTINCT files) > 1
),
splits AS (SELECT *, unnest(range(1, len(counts))) AS k FROM lists),
sums AS (
  SELECT *, len(counts) AS n, list_sum(counts) AS total, list_sum(counts[:k]) AS part,
         list_sum(list_transform(counts, lambda x: x * x)) AS squares
  FROM splits
),
explained AS (SELECT *, CAST((n * part - k * total) * (n * part - k * total) AS DOUBLE) / (k * (n - k)) AS gain FROM sums),
best AS (
  SELECT *, row_number() OVER (PARTITION BY participant_id, email, sensor_type, device_id, short_code, sent_at, returned_at, loan_end
                               ORDER BY gain DESC, k) AS place
  FROM explained
)
SELECT participant_id, sensor_type, device_id, returned_at, dates[k + 1] AS change_date, part / k AS mean_before,
       (total - part) / (n - k) AS mean_after, gain / (n * squares - total * total) AS strength
FROM best WHERE place = 1 AND (total - part) / (n - k) < part / k
"""

KEY_REPAIR_SUGGESTIONS_SQL = _with(_LOAN_DATES, _KEYLIST, _ASSIGNMENTS, _INVENTORY, _MATCHES) + r"""
, unclaimed AS (SELECT * FROM inventory WHERE file_date IS NOT NULL AND file_path NOT IN (SELECT file_path FROM matches)),
silent AS (
  SELECT DISTINCT participant_id, sensor_type, device_id, family, sent_at, loan_end, trim(device_id, E' \t\n\r') AS listed FROM assign a
  WHERE NOT EXISTS (
    SELECT 1 FROM matches m WHERE m.device_id = a.device_id AND m.family = a.family AND m.file_date >= a.sent_at AND m.file_date < a.loan_end
  )
),
written AS (
  SELECT *, regexp_full_match(listed, '[0-9]+([.][0-9]*)?[eE][+]?[0-9]{1,2}') AS scientific,
         CAST(regexp_extract(listed, '[eE][+]?([0-9]+)', 1) AS VARCHAR) AS power, length(regexp_extract(listed, '[.]([0-9]*)', 1)) AS decimals
  FROM silent
),
pairs AS (
  SELECT w.*, u.device_id AS candidate, u.file_path, CASE
    WHEN listed = u.device_id THEN 'blank'
    WHEN regexp_full_match(listed, '[0-9]{15}') THEN CASE WHEN hamming(listed, u.device_id) = 1 THEN 'digit' END
    WHEN scientific THEN CASE
      WHEN abs(TRY_CAST(listed AS DOUBLE) - CAST(u.device_id AS DOUBLE)) <= pow(10, TRY_CAST(power AS INT) - decimals) / 2 THEN 'rounded' END
  END AS slip
  FROM written w JOIN unclaimed u ON u.family = w.family AND u.file_date >= w.sent_at AND u.file_date < w.loan_end
)
SELECT participant_id, sensor_type, device_id, candidate, slip, count(DISTINCT file_path) AS unclaimed_files
FROM pairs WHERE slip IS NOT NULL GROUP BY ALL
"""

REFERENCE_SQL = {
    "wear_sessions": WEAR_SESSIONS_SQL,
    "unit_retention": UNIT_RETENTION_SQL,
    "delivery_change_points": DELIVERY_CHANGE_POINTS_SQL,
    "key_repair_suggestions": KEY_REPAIR_SUGGESTIONS_SQL,
    "roster_enrolled": ROSTER_ENROLLED_SQL,
    "parse_loan_dates": PARSE_LOAN_DATES_SQL,
    "token_links": TOKEN_LINKS_SQL,
    "tracker_imei_lookup": TRACKER_IMEI_LOOKUP_SQL,
    "build_keylist": BUILD_KEYLIST_SQL,
    "device_assignments": DEVICE_ASSIGNMENTS_SQL,
    "batch_bounds": BATCH_BOUNDS_SQL,
    "sensor_file_inventory": SENSOR_FILE_INVENTORY_SQL,
    "device_file_counts": DEVICE_FILE_COUNTS_SQL,
    "device_presence_days": DEVICE_PRESENCE_DAYS_SQL,
    "silent_devices": SILENT_DEVICES_SQL,
    "loan_calendar": LOAN_CALENDAR_SQL,
    "unassigned_device_files": UNASSIGNED_DEVICE_FILES_SQL,
    "sensor_listing_replicas": SENSOR_LISTING_REPLICAS_SQL,
    "daily_fleet_activity": DAILY_FLEET_ACTIVITY_SQL,
    "late_sensor_uploads": LATE_SENSOR_UPLOADS_SQL,
    "zero_byte_sensor_files": ZERO_BYTE_SENSOR_FILES_SQL,
    "duplicate_roster_entries": DUPLICATE_ROSTER_ENTRIES_SQL,
    "token_conflicts": TOKEN_CONFLICTS_SQL,
    "export_file_selection": EXPORT_FILE_SELECTION_SQL,
    "unparseable_exports": UNPARSEABLE_EXPORTS_SQL,
    "export_parse_summary": EXPORT_PARSE_SUMMARY_SQL,
    "export_type_daily_volume": EXPORT_TYPE_DAILY_VOLUME_SQL,
    "device_loan_conflicts": DEVICE_LOAN_CONFLICTS_SQL,
    "roster_validation": ROSTER_VALIDATION_SQL,
    "wear_span_overview": WEAR_SPAN_OVERVIEW_SQL,
    "hourly_hr_counts_distinct": HOURLY_HR_COUNTS_DISTINCT_SQL,
    "heart_rate_daily_stats": HEART_RATE_DAILY_STATS_SQL,
    "wearable_presence_days": WEARABLE_PRESENCE_DAYS_SQL,
    "files_outside_loan": FILES_OUTSIDE_LOAN_SQL,
    "first_data_latency": FIRST_DATA_LATENCY_SQL,
    "participant_completeness": PARTICIPANT_COMPLETENESS_SQL,
}
