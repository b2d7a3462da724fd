"""Plain SQL statements of what the batch jobs return, for cross-checking.

They run on any SQL engine that has ``string_split``, ``regexp_full_match``,
``arg_max ... FILTER`` and ``time_bucket`` over views named like the input
tables, and state the results in the most direct way, without any of the
jobs' scale measures.
"""

# The two prices: last 'standard' row and last other row by seq, 0.0 if none.
TARIFF_PRICES_SQL = """
SELECT coalesce(arg_max(CAST(price AS DOUBLE), seq) FILTER (WHERE teriff_type = 'standard'), 0.0)
         AS standard_price,
       coalesce(arg_max(CAST(price AS DOUBLE), seq) FILTER (WHERE teriff_type <> 'standard'), 0.0)
         AS other_price
FROM tariffs
"""

# Landed readings with all five fields, priced.
PRICED_LANDED_SQL = f"""
SELECT r.*, r.meter_usage * CASE WHEN r.tariff = 'standard' THEN p.standard_price
                                 ELSE p.other_price END AS u_price
FROM meter_readings r CROSS JOIN ({TARIFF_PRICES_SQL}) p
WHERE r.meter_id IS NOT NULL AND r.tariff IS NOT NULL AND r."timestamp" IS NOT NULL
  AND r.meter_usage IS NOT NULL AND r.zip_code IS NOT NULL
"""

# Every valid landed reading compared with its (batch_id, zip_code) average.
LANDED_RESULTS_SQL = f"""
SELECT *, CASE WHEN u_price > avg_price THEN 'Y' ELSE 'N' END AS exceed_status
FROM (SELECT *, avg(u_price) OVER (PARTITION BY batch_id, zip_code) AS avg_price
      FROM ({PRICED_LANDED_SQL}) priced) compared
"""

# Parsed topic messages: typed fields, the standard mark and the message's
# 5-second ingestion interval.  Invalid messages give no row.
PARSED_MESSAGES_SQL = """
SELECT seq, ingest_ts, time_bucket(INTERVAL 5 SECOND, ingest_ts) AS window_start,
       meter_id, tariff, "timestamp", meter_usage, zip_code, list_contains(f, 'standard') AS is_standard
FROM (SELECT seq, ingest_ts, f,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS meter_id,
        f[2] AS tariff, f[3] AS "timestamp",
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS meter_usage,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS zip_code
      FROM (SELECT seq, ingest_ts, string_split(value, ',') AS f
            FROM topic_messages WHERE value IS NOT NULL) s
      WHERE len(f) >= 5) t
WHERE meter_id IS NOT NULL AND meter_usage IS NOT NULL AND zip_code IS NOT NULL
"""

# Parsed messages compared with the average of their (5-second interval, zip).
WINDOWED_MESSAGE_RESULTS_SQL = f"""
SELECT seq, window_start, meter_id, tariff, "timestamp", meter_usage, zip_code, u_price, avg_price,
       CASE WHEN u_price > avg_price THEN 'Y' ELSE 'N' END AS exceed_status
FROM (SELECT *, avg(u_price) OVER (PARTITION BY window_start, zip_code) AS avg_price
      FROM (SELECT m.*, m.meter_usage * CASE WHEN m.is_standard THEN p.standard_price
                                             ELSE p.other_price END AS u_price
            FROM ({PARSED_MESSAGES_SQL}) m CROSS JOIN ({TARIFF_PRICES_SQL}) p) priced) compared
"""

# --- per-query statements ---------------------------------------------------

PRICE_READINGS_SQL = f"SELECT seq, batch_id, u_price FROM ({PRICED_LANDED_SQL}) q"

ZIP_AVERAGE_PER_BATCH_SQL = f"""
SELECT batch_id, zip_code, count(*) AS readings, avg(u_price) AS avg_price
FROM ({PRICED_LANDED_SQL}) q GROUP BY batch_id, zip_code
"""

BATCH_AVERAGE_PER_READING_SQL = f"""
SELECT seq, batch_id, zip_code, u_price, avg_price FROM ({LANDED_RESULTS_SQL}) q
"""

FLAG_PER_READING_SQL = f"SELECT seq, batch_id, exceed_status FROM ({LANDED_RESULTS_SQL}) q"

LANDED_USAGE_STATUS_SQL = f"""
SELECT seq, batch_id, meter_id, tariff, "timestamp", meter_usage, zip_code, u_price, avg_price,
       exceed_status
FROM ({LANDED_RESULTS_SQL}) q
"""

EXCEED_SUMMARY_BY_ZIP_SQL = f"""
SELECT zip_code, count(*) AS readings, count(*) FILTER (WHERE exceed_status = 'Y') AS flagged,
       avg(u_price) AS mean_cost
FROM ({LANDED_RESULTS_SQL}) q GROUP BY zip_code
"""

MISSING_FIELD_ROWS_SQL = """
SELECT seq, batch_id,
       CASE WHEN meter_id IS NULL THEN 'null_meter_id'
            WHEN tariff IS NULL THEN 'null_tariff'
            WHEN "timestamp" IS NULL THEN 'null_timestamp'
            WHEN meter_usage IS NULL THEN 'null_meter_usage'
            ELSE 'null_zip_code' END AS reason
FROM meter_readings
WHERE meter_id IS NULL OR tariff IS NULL OR "timestamp" IS NULL OR meter_usage IS NULL
   OR zip_code IS NULL
"""

ROW_KEY_COUNTS_SQL = """
SELECT CAST(meter_id AS VARCHAR) || '_' || "timestamp" AS row_key, count(*) AS readings
FROM meter_readings
WHERE meter_id IS NOT NULL AND tariff IS NOT NULL AND "timestamp" IS NOT NULL
  AND meter_usage IS NOT NULL AND zip_code IS NOT NULL
GROUP BY row_key
"""

# Cells as (row_key, family, qualifier, value) with integers as 4 big-endian bytes.
WIDE_COLUMN_CELLS_SQL = f"""
WITH r AS (SELECT *, CAST(meter_id AS VARCHAR) || '_' || "timestamp" AS row_key
           FROM ({LANDED_RESULTS_SQL}) q)
SELECT row_key, 'cf' AS family, 'meter_id' AS qualifier,
       from_hex(printf('%08X', CAST(meter_id AS BIGINT) & 4294967295)) AS value FROM r
UNION ALL SELECT row_key, 'cf', 'tariff', encode(tariff) FROM r
UNION ALL SELECT row_key, 'cf', 'timestamp', encode("timestamp") FROM r
UNION ALL SELECT row_key, 'cf', 'meter_usage',
       from_hex(printf('%08X', CAST(meter_usage AS BIGINT) & 4294967295)) FROM r
UNION ALL SELECT row_key, 'cf', 'zip_code',
       from_hex(printf('%08X', CAST(zip_code AS BIGINT) & 4294967295)) FROM r
UNION ALL SELECT row_key, 'cf', 'exceed_status', encode(exceed_status) FROM r
"""

PARSED_READINGS_SQL = f"""
SELECT seq, meter_id, tariff, "timestamp", meter_usage, zip_code, is_standard
FROM ({PARSED_MESSAGES_SQL}) q
"""

REJECTED_MESSAGES_SQL = """
SELECT seq, value, reason FROM (
  SELECT seq, value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL
           THEN 'bad_meter_id'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL
           THEN 'bad_usage'
         WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL
           THEN 'bad_zip' END AS reason
  FROM (SELECT seq, value, string_split(rtrim(value, ','), ',') AS f FROM topic_messages) s) t
WHERE reason IS NOT NULL
"""

TARIFF_LOOKUP_PER_MESSAGE_SQL = f"""
SELECT m.seq, m.is_standard,
       CASE WHEN m.is_standard THEN p.standard_price ELSE p.other_price END AS price
FROM ({PARSED_MESSAGES_SQL}) m CROSS JOIN ({TARIFF_PRICES_SQL}) p
"""

LOOKUP_ROWS_SQL = """
SELECT 'meter_users' AS collection, CAST(NULL AS BIGINT) AS seq, meter_id AS lookup_key,
       user_info AS lookup_value FROM meter_users
UNION ALL
SELECT 'tariffs', seq, teriff_type, price FROM tariffs
"""

# Lateness against the latest earlier message of the same topic partition.
MESSAGE_LATENESS_SQL = """
SELECT seq, topic, kafka_offset, ingest_ts, time_bucket(INTERVAL 5 SECOND, ingest_ts) AS window_start,
       CAST(greatest(coalesce(epoch_us(max(ingest_ts) OVER (
             PARTITION BY topic, kafka_partition ORDER BY kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ingest_ts), 0), 0)
            AS BIGINT) AS late_by_us
FROM (SELECT DISTINCT ON (seq) * FROM topic_messages) m
"""

LATENESS_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE late_by_us > 0) AS late,
       max(late_by_us) AS max_late_us
FROM ({MESSAGE_LATENESS_SQL}) q GROUP BY topic
"""

DROP_DIR_LINES_SQL = """
SELECT file_path, line_no, regexp_replace(value, '\\r$', '') AS value
FROM meter_files
WHERE regexp_extract(file_path, '^(.*)/[^/]*$', 1) = '/landing/meter-drop'
"""

NON_EMPTY_DROP_DIR_LINES_SQL = f"SELECT * FROM ({DROP_DIR_LINES_SQL}) q WHERE value <> ''"

LOADED_TOPIC_MESSAGES_SQL = f"""
SELECT value, 'meter-load' AS topic FROM ({NON_EMPTY_DROP_DIR_LINES_SQL}) q
"""

REPUBLISHED_AUDIT_MESSAGES_SQL = """
SELECT 'meter-replay' AS topic, value FROM topic_messages
WHERE topic = 'meter-audit' AND value IS NOT NULL
"""

DROP_DIR_USAGE_STATUS_SQL = f"""
WITH parsed AS (
  SELECT file_path, line_no, f,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS meter_id,
    f[2] AS tariff, f[3] AS "timestamp",
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS meter_usage,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS zip_code
  FROM (SELECT file_path, line_no, string_split(value, ',') AS f
        FROM ({DROP_DIR_LINES_SQL}) l) s
  WHERE len(f) >= 5
), priced AS (
  SELECT parsed.*, meter_usage * CASE WHEN list_contains(f, 'standard') THEN p.standard_price
                                      ELSE p.other_price END AS u_price
  FROM parsed CROSS JOIN ({TARIFF_PRICES_SQL}) p
  WHERE meter_id IS NOT NULL AND meter_usage IS NOT NULL AND zip_code IS NOT NULL
), compared AS (SELECT *, avg(u_price) OVER (PARTITION BY zip_code) AS avg_price FROM priced)
SELECT file_path, line_no, meter_id, tariff, "timestamp", meter_usage, zip_code, u_price, avg_price,
       CASE WHEN u_price > avg_price THEN 'Y' ELSE 'N' END AS exceed_status
FROM compared
"""

BATCH_MESSAGE_RESULTS_SQL = f"""
SELECT seq, window_start AS batch_start, meter_id, tariff, "timestamp", meter_usage, zip_code,
       u_price, avg_price, exceed_status
FROM ({WINDOWED_MESSAGE_RESULTS_SQL}) q
"""

WINDOWED_LANDED_RESULTS_SQL = f"""
SELECT seq, window_start, meter_id, tariff, "timestamp", meter_usage, zip_code, u_price, avg_price,
       CASE WHEN u_price > avg_price THEN 'Y' ELSE 'N' END AS exceed_status
FROM (SELECT *, avg(u_price) OVER (PARTITION BY window_start, zip_code) AS avg_price
      FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ingest_ts) AS window_start
            FROM ({PRICED_LANDED_SQL}) p) w) q
"""

WINDOW_AVERAGE_PER_READING_SQL = f"""
SELECT seq, window_start, zip_code, u_price, avg_price FROM ({WINDOWED_LANDED_RESULTS_SQL}) q
"""

ZIP_AVERAGE_PER_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, ingest_ts) AS window_start, zip_code, count(*) AS readings,
       avg(u_price) AS avg_price
FROM ({PRICED_LANDED_SQL}) q GROUP BY 1, 2
"""

READINGS_PER_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, ingest_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ingest_ts) + INTERVAL 5 SECOND AS window_end,
       count(*) AS readings
FROM meter_readings GROUP BY 1, 2
"""

MESSAGES_PER_ARRIVAL_BATCH_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, ingest_ts) AS batch_start, count(*) AS messages,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM topic_messages GROUP BY 1
"""

RAW_TOPIC_MESSAGES_SQL = "SELECT seq, value FROM topic_messages WHERE topic = 'meter-raw'"

EAST_WEST_MESSAGES_SQL = """
SELECT topic, seq, value FROM topic_messages WHERE topic IN ('meter-east', 'meter-west')
"""

TAILED_LINES_SQL = """
SELECT value AS line FROM topic_messages
WHERE topic IN ('meter-raw', 'meter-east', 'meter-west') AND value IS NOT NULL
"""

METER_COST_STATEMENT_SQL = f"""
WITH once AS (
  SELECT * FROM ({LANDED_RESULTS_SQL}) r
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_id) = 1
), registered AS (
  SELECT TRY_CAST(trim(meter_id, ' ') AS INTEGER) AS meter_id, list_sort(list(DISTINCT user_info)) AS users
  FROM meter_users
  WHERE regexp_full_match(trim(meter_id, ' '), '[0-9]+') AND user_info IS NOT NULL GROUP BY 1
)
SELECT o.meter_id, count(*) AS readings, CAST(sum(meter_usage) AS BIGINT) AS total_usage,
       sum(u_price) AS total_cost, count(*) FILTER (WHERE exceed_status = 'Y') AS flagged,
       coalesce(any_value(r.users), []) AS users
FROM once o LEFT JOIN registered r ON r.meter_id = o.meter_id GROUP BY o.meter_id
"""

TOP_EXCEEDERS_BY_ZIP_SQL = f"""
SELECT zip_code, CAST(row_number() OVER (PARTITION BY zip_code ORDER BY flagged DESC, meter_id) AS INTEGER) AS rank,
       meter_id, flagged, flagged_cost
FROM (SELECT zip_code, meter_id, count(*) AS flagged, sum(u_price) AS flagged_cost
      FROM ({LANDED_RESULTS_SQL}) r WHERE exceed_status = 'Y' GROUP BY 1, 2) f
QUALIFY rank <= 10
"""

DROP_FILE_REPORT_SQL = f"""
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE value <> '' AND NOT valid) AS rejected_lines,
       min(line_no) FILTER (WHERE value <> '' AND NOT valid) AS first_rejected
FROM (SELECT l.*, u.file_path IS NOT NULL AS valid
      FROM ({DROP_DIR_LINES_SQL}) l
      LEFT JOIN (SELECT DISTINCT file_path, line_no FROM ({DROP_DIR_USAGE_STATUS_SQL}) q) u
        ON u.file_path = l.file_path AND u.line_no = l.line_no) m
GROUP BY file_path
"""

FAULTY_MESSAGE_REPORT_SQL = f"""
SELECT m.topic, m.kafka_partition, r.reason, count(DISTINCT m.kafka_offset) AS messages,
       min(m.kafka_offset) AS first_offset, max(m.kafka_offset) AS last_offset,
       min(m.ingest_ts) AS first_ts, max(m.ingest_ts) AS last_ts
FROM topic_messages m JOIN (SELECT DISTINCT seq, reason FROM ({REJECTED_MESSAGES_SQL}) q) r ON r.seq = m.seq
GROUP BY 1, 2, 3
"""

FOLLOWED_MESSAGES_SQL = """
SELECT ingest_ts, topic, kafka_partition, kafka_offset, value FROM topic_messages
WHERE topic IN ('meter-raw', 'meter-east', 'meter-west') AND value IS NOT NULL
"""

# Valid messages of the windows that a job with a delay of 30 seconds has open after the last message.
PENDING_READINGS_SQL = f"""
SELECT window_start, topic, kafka_partition, CAST(sum(n) AS BIGINT) AS readings, min(kafka_offset) AS first_offset
FROM (SELECT seq, window_start, count(*) AS n FROM ({PARSED_MESSAGES_SQL}) p
      WHERE window_start + INTERVAL 35 SECOND > (SELECT max(ingest_ts) FROM topic_messages) GROUP BY ALL) w
JOIN (SELECT DISTINCT seq, topic, kafka_partition, kafka_offset FROM topic_messages) m ON m.seq = w.seq
GROUP BY window_start, topic, kafka_partition
"""
