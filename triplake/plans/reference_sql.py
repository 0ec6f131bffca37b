"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one SELECT over the source tables registered as views under their
names (trip_messages, replay_messages, stream_progress, taxi_zones). They restate the
parsing, validation and selection rules independently of the Spark code: JSON fields
are typed with json_type, times are matched with a regular expression and cast, and
survivors are chosen with row_number. Tests compare each job with its constant.
"""

from __future__ import annotations

ISO_TIMESTAMP = r"(\d{4})(-(\d{2})(-(\d{2})([T ](\d{2}):(\d{2})(:(\d{2})(\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?"

STRING_FIELDS = ("event_id", "event_ts", "pickup_ts", "dropoff_ts")
INT_FIELDS = ("vendor_id", "pu_location_id", "do_location_id", "passenger_count", "payment_type", "ratecode_id")
DOUBLE_FIELDS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
PAYLOAD = (
    "event_id", "event_ts", "vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "ratecode_id",
)
BRONZE = (
    "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "kafka_key", "raw_json", "parse_ok",
    *PAYLOAD, "trip_id", "event_ts_parsed", "pickup_ts_parsed", "dropoff_ts_parsed",
)
# Quoted texts a double field accepts as non-finite values.
NONFINITE_TEXT = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF")


def _field(name: str) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(_j, {path})"
    if name in STRING_FIELDS:
        return (
            f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(_j, {path}) "
            f"WHEN {kind} IS NULL OR {kind} = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(_j, {path}) AS VARCHAR) END AS {name}"
        )
    if name in INT_FIELDS:
        text = f"CAST(json_extract(_j, {path}) AS VARCHAR)"
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({text} AS INTEGER) END AS {name}"
        )
    quoted = ", ".join(f"'{t}'" for t in NONFINITE_TEXT)
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(_j, {path}) AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND json_extract_string(_j, {path}) IN ({quoted}) "
        f"THEN CAST(replace(replace(json_extract_string(_j, {path}), 'INF', 'Infinity'), '+', '') AS DOUBLE) END AS {name}"
    )


def _time(name: str) -> str:
    """Lenient ISO-8601 parse: complete the text to date, T, hh:mm:ss and an offset."""
    c = name
    for pattern, repl in (
        (r"^(\d{4})$", r"\1-01"),
        (r"^(\d{4}-\d{2})$", r"\1-01"),
        (r"^(\d{4}-\d{2}-\d{2})$", r"\1T00:00"),
        (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", r"\1T\2:00\3"),
        (r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)$", r"\1Z"),
    ):
        c = f"regexp_replace({c}, '{pattern}', '{repl}')"
    return (
        f"CASE WHEN regexp_full_match({name}, '{ISO_TIMESTAMP}') AND NOT regexp_matches({name}, '^.{{10}}[T ]24') "
        f"THEN TRY_CAST({c} AS TIMESTAMPTZ) END AS {name}_parsed"
    )


def _java_double(x: str) -> str:
    """Double as Java writes it: plain between 1e-3 and 1e7, else d.dddE<n>."""
    plain = f"CAST({x} AS VARCHAR)"
    digits = f"ltrim(replace(regexp_replace({plain}, '\\.0$', ''), '.', ''), '0')"
    sig = f"rtrim({digits}, '0')"
    mantissa = f"substr({sig}, 1, 1) || '.' || coalesce(nullif(substr({sig}, 2), ''), '0')"
    big_exp = f"length(split_part(regexp_replace({plain}, '^-', ''), '.', 1)) - 1"
    small_exp = f"-(length(regexp_extract({plain}, '^-?0\\.(0*)', 1)) + 1)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    return (
        f"CASE WHEN isnan({x}) THEN 'NaN' WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' "
        f"WHEN isinf({x}) THEN '-Infinity' WHEN {x} = 0 AND signbit({x}) THEN '-0.0' WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 1e7 AND NOT regexp_matches({plain}, 'e') THEN {sign} || {mantissa} || 'E' || CAST({big_exp} AS VARCHAR) "
        f"WHEN abs({x}) < 1e-3 AND NOT regexp_matches({plain}, 'e') THEN {sign} || {mantissa} || 'E' || CAST({small_exp} AS VARCHAR) "
        f"ELSE {plain} END"
    )


def _bronze_body(table: str) -> str:
    fields = ",\n    ".join(_field(f) for f in PAYLOAD)
    key = " || '||' || ".join(
        [
            "coalesce(CAST(vendor_id AS VARCHAR), '')",
            "coalesce(pickup_ts, '')",
            "coalesce(dropoff_ts, '')",
            "coalesce(CAST(pu_location_id AS VARCHAR), '')",
            "coalesce(CAST(do_location_id AS VARCHAR), '')",
            f"coalesce({_java_double('total_amount')}, '')",
        ]
    )
    return f"""SELECT *, event_id IS NOT NULL AND event_ts IS NOT NULL AS parse_ok,
    sha256({key}) AS trip_id,
    {_time('event_ts')}, {_time('pickup_ts')}, {_time('dropoff_ts')}
  FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, kafka_key, raw_json,
    {fields}
    FROM (
      SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS _j
      FROM (
        SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
          "timestamp" AS kafka_timestamp, try(decode(key)) AS kafka_key, try(decode(value)) AS raw_json
        FROM {table}
      )
    )
  )"""


RULES = (
    ("parse_ok", "parse_ok"),
    ("event_ts_parsed", "event_ts_parsed IS NOT NULL"),
    ("pickup_before_dropoff", "pickup_ts_parsed IS NULL OR dropoff_ts_parsed IS NULL OR pickup_ts_parsed <= dropoff_ts_parsed"),
    ("fare_nonnegative", "fare_amount IS NULL OR fare_amount >= 0"),
    ("tip_nonnegative", "tip_amount IS NULL OR tip_amount >= 0"),
    ("total_nonnegative", "total_amount IS NULL OR total_amount >= 0"),
    ("distance_nonnegative", "trip_distance IS NULL OR trip_distance >= 0"),
    ("passengers_positive", "passenger_count IS NULL OR passenger_count > 0"),
)
ALL_RULES = " AND ".join(f"({cond})" for _, cond in RULES)
FIRST_FAILED = "CASE " + " ".join(f"WHEN NOT ({cond}) THEN '{name}'" for name, cond in RULES) + " END"
BRONZE_COLS = ", ".join(BRONZE)
EARLIEST = "ORDER BY event_ts_parsed, kafka_partition, kafka_offset"
HOUR = "make_timestamptz(CAST(floor(epoch_us({c}) / 3600000000) AS BIGINT) * 3600000000)"
DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"
HOUR_OF_DAY = "CAST(floor(epoch_us({c}) / 3600000000) % 24 AS INTEGER)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BRONZE_CTE = f"bronze AS (SELECT {BRONZE_COLS} FROM ({_bronze_body('trip_messages')}))"
REPLAY_BRONZE_CTE = f"replay_bronze AS (SELECT {BRONZE_COLS} FROM ({_bronze_body('replay_messages')}))"
VALID_CTE = f"valid AS (SELECT * FROM bronze WHERE {ALL_RULES})"
SILVER_CTE = f"silver AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY trip_id {EARLIEST}) = 1)"
PLACED_CTE = "placed AS (SELECT * FROM silver WHERE pickup_ts_parsed IS NOT NULL AND pu_location_id IS NOT NULL)"
HOURLY_CTE = (
    f"hourly AS (SELECT {HOUR.format(c='pickup_ts_parsed')} AS hour_start, pu_location_id, count(*) AS trips "
    "FROM placed GROUP BY ALL)"
)
UPDATES_CTE = (
    f"updates AS (SELECT * FROM replay_bronze WHERE {ALL_RULES} "
    "QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_ts_parsed DESC, kafka_partition DESC, kafka_offset DESC) = 1)"
)
MERGED_CTE = (
    "merged AS (SELECT * FROM silver WHERE trip_id NOT IN (SELECT trip_id FROM updates) "
    f"UNION ALL SELECT {BRONZE_COLS} FROM updates)"
)
SILVER_ALL = (BRONZE_CTE, VALID_CTE, SILVER_CTE)
IDENT = "kafka_topic, kafka_partition, kafka_offset"
SPLIT = "TIMESTAMPTZ '2025-03-10 00:00:00+00'"

ENVELOPE_DECODE_SQL = (
    "SELECT topic AS kafka_topic, \"partition\" AS kafka_partition, \"offset\" AS kafka_offset, "
    "\"timestamp\" AS kafka_timestamp, try(decode(key)) AS kafka_key, try(decode(value)) AS raw_json FROM trip_messages"
)

PAYLOAD_PARSE_SQL = _with(BRONZE_CTE) + f"SELECT {IDENT}, {', '.join(PAYLOAD)} FROM bronze"

PARSE_FLAG_SQL = _with(BRONZE_CTE) + f"SELECT {IDENT}, parse_ok FROM bronze"

TRIP_KEY_SQL = _with(BRONZE_CTE) + f"SELECT {IDENT}, trip_id FROM bronze"

TIMESTAMP_PARSE_SQL = _with(BRONZE_CTE) + (
    f"SELECT {IDENT}, event_ts, pickup_ts, dropoff_ts, event_ts_parsed, pickup_ts_parsed, dropoff_ts_parsed FROM bronze"
)

RULE_FLAGS_SQL = _with(BRONZE_CTE) + (
    f"SELECT {IDENT}, " + ", ".join(f"coalesce({cond}, false) AS rule_{name}" for name, cond in RULES) + " FROM bronze"
)

QUALITY_REPORT_SQL = _with(BRONZE_CTE, f"flagged AS (SELECT *, {FIRST_FAILED} AS first_failed FROM bronze)") + " UNION ALL ".join(
    f"SELECT {i} AS rule_order, '{name}' AS rule, count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS failed_rows, "
    f"count(*) FILTER (WHERE first_failed = '{name}') AS first_failed_rows FROM flagged"
    for i, (name, cond) in enumerate(RULES, start=1)
)

DAILY_QUALITY_TREND_SQL = _with(BRONZE_CTE, f"flagged AS (SELECT *, {FIRST_FAILED} AS first_failed FROM bronze)") + (
    f"SELECT {DATE.format(c='kafka_timestamp')} AS broker_date, count(*) AS messages, "
    "count(*) FILTER (WHERE first_failed IS NULL) AS valid_rows, "
    + ", ".join(f"count(*) FILTER (WHERE first_failed = '{name}') AS first_{name}" for name, _ in RULES)
    + " FROM flagged GROUP BY ALL"
)

REPLAY_COMPOSITION_SQL = _with(BRONZE_CTE, VALID_CTE, REPLAY_BRONZE_CTE) + (
    f"SELECT CASE WHEN NOT ({ALL_RULES}) THEN 'invalid' "
    "WHEN sha256(raw_json) IN (SELECT sha256(raw_json) FROM bronze WHERE raw_json IS NOT NULL) THEN 'exact_repeat' "
    "WHEN trip_id IN (SELECT trip_id FROM valid) THEN 'known_trip' ELSE 'new_trip' END AS category, "
    "count(*) AS messages FROM replay_bronze GROUP BY ALL"
)

REPLAY_DELAY_PROFILE_SQL = _with(BRONZE_CTE, VALID_CTE, REPLAY_BRONZE_CTE) + (
    "SELECT o.trip_id, o.first_original_ts, r.first_replay_ts, "
    "(epoch_us(r.first_replay_ts) - epoch_us(o.first_original_ts)) / 1000000.0 / 3600.0 AS delay_hours "
    "FROM (SELECT trip_id, min(kafka_timestamp) AS first_original_ts FROM valid GROUP BY trip_id) o "
    f"JOIN (SELECT trip_id, min(kafka_timestamp) AS first_replay_ts FROM replay_bronze WHERE {ALL_RULES} GROUP BY trip_id) r "
    "ON o.trip_id = r.trip_id"
)

HOURLY_ZONE_DEMAND_SQL = _with(*SILVER_ALL, PLACED_CTE, HOURLY_CTE) + "SELECT hour_start, pu_location_id, trips FROM hourly"

ZONE_PAIR_FLOWS_SQL = _with(*SILVER_ALL, PLACED_CTE) + (
    f"SELECT {DATE.format(c='pickup_ts_parsed')} AS pickup_date, pu_location_id, do_location_id, count(*) AS trips "
    "FROM placed WHERE do_location_id IS NOT NULL GROUP BY ALL"
)

TOP_PICKUP_ZONES_SQL = _with(
    *SILVER_ALL,
    PLACED_CTE,
    f"daily AS (SELECT {DATE.format(c='pickup_ts_parsed')} AS pickup_date, pu_location_id, count(*) AS trips FROM placed GROUP BY ALL)",
) + (
    "SELECT pickup_date, CAST(rank AS INTEGER) AS rank, pu_location_id, trips FROM ("
    "SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pu_location_id) AS rank FROM daily) "
    "WHERE rank <= 10"
)

DAILY_ZONE_DEMAND_SQL = _with(*SILVER_ALL, PLACED_CTE) + (
    f"SELECT {DATE.format(c='pickup_ts_parsed')} AS pickup_date, pu_location_id, count(*) AS trips FROM placed GROUP BY ALL"
)

PEAK_HOUR_BY_ZONE_SQL = _with(*SILVER_ALL, PLACED_CTE, HOURLY_CTE) + (
    "SELECT pu_location_id, hour_start AS peak_hour_start, trips FROM hourly "
    "QUALIFY row_number() OVER (PARTITION BY pu_location_id ORDER BY trips DESC, hour_start) = 1"
)

ROLLING_ZONE_DEMAND_SQL = _with(*SILVER_ALL, PLACED_CTE, HOURLY_CTE) + (
    "SELECT hour_start, pu_location_id, trips, CAST(sum(trips) OVER (PARTITION BY pu_location_id ORDER BY hour_start "
    "RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_24h FROM hourly"
)

BOROUGH_DAILY_DEMAND_SQL = _with(
    *SILVER_ALL,
    PLACED_CTE,
    f"named AS (SELECT {DATE.format(c='pickup_ts_parsed')} AS pickup_date, coalesce(z.borough, 'Unmatched') AS borough "
    "FROM placed p LEFT JOIN taxi_zones z ON z.location_id = p.pu_location_id)",
) + (
    "SELECT pickup_date, borough, false AS is_total, count(*) AS trips FROM named GROUP BY pickup_date, borough "
    "UNION ALL SELECT pickup_date, NULL, true, count(*) FROM named GROUP BY pickup_date"
)

ZONE_HOUR_OF_DAY_PROFILE_SQL = _with(*SILVER_ALL, PLACED_CTE) + (
    "SELECT pu_location_id, "
    + ", ".join(
        f"count(*) FILTER (WHERE {HOUR_OF_DAY.format(c='pickup_ts_parsed')} = {h}) AS h{h:02d}" for h in range(24)
    )
    + " FROM placed GROUP BY pu_location_id"
)

PAYMENT_MIX_BY_ZONE_SQL = _with(
    *SILVER_ALL,
    "counts AS (SELECT pu_location_id, payment_type, count(*) AS trips FROM silver WHERE pu_location_id IS NOT NULL GROUP BY ALL)",
) + "SELECT pu_location_id, payment_type, trips, trips / sum(trips) OVER (PARTITION BY pu_location_id) AS share FROM counts"

UNKNOWN_ZONE_TRIPS_SQL = _with(
    *SILVER_ALL,
    "tagged AS (SELECT trip_id, pu_location_id, do_location_id, "
    "pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM taxi_zones) AS pu_unknown, "
    "do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT location_id FROM taxi_zones) AS do_unknown FROM silver)",
) + (
    "SELECT trip_id, pu_location_id, do_location_id, CASE WHEN pu_unknown AND do_unknown THEN 'both' "
    "WHEN pu_unknown THEN 'pickup' ELSE 'dropoff' END AS unknown_side FROM tagged WHERE pu_unknown OR do_unknown"
)

ZONES_WITHOUT_PICKUPS_SQL = _with(
    *SILVER_ALL,
    f"picked AS (SELECT DISTINCT {DATE.format(c='pickup_ts_parsed')} AS pickup_date, pu_location_id FROM silver "
    "WHERE pickup_ts_parsed IS NOT NULL)",
) + (
    "SELECT d.pickup_date, z.location_id, z.zone FROM (SELECT DISTINCT pickup_date FROM picked) d, taxi_zones z "
    "WHERE NOT EXISTS (SELECT 1 FROM picked p WHERE p.pickup_date = d.pickup_date AND p.pu_location_id = z.location_id)"
)

KEYLESS_EVENTS_SQL = _with(BRONZE_CTE, VALID_CTE) + (
    f"SELECT {IDENT}, event_id, event_ts_parsed, trip_id FROM valid WHERE vendor_id IS NULL AND pickup_ts IS NULL "
    "AND dropoff_ts IS NULL AND pu_location_id IS NULL AND do_location_id IS NULL AND total_amount IS NULL"
)

KEY_PAYLOAD_MISMATCH_SQL = _with(BRONZE_CTE) + (
    f"SELECT {IDENT}, kafka_key, pu_location_id FROM bronze WHERE parse_ok AND "
    "kafka_key IS DISTINCT FROM ('pu:' || CAST(pu_location_id AS VARCHAR))"
)

NONFINITE_AMOUNTS_SQL = _with(*SILVER_ALL) + (
    "SELECT trip_id, trip_distance, fare_amount, tip_amount, total_amount FROM silver WHERE "
    + " OR ".join(
        f"coalesce(isnan({c}) OR isinf({c}), false)" for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    )
)

DUPLICATE_TRIP_REPORT_SQL = _with(BRONZE_CTE, VALID_CTE) + (
    "SELECT trip_id, count(*) AS valid_rows, count(DISTINCT event_id) AS distinct_event_ids, "
    "min(event_ts_parsed) AS first_event_ts, max(event_ts_parsed) AS last_event_ts FROM valid GROUP BY trip_id HAVING count(*) >= 2"
)

PRODUCER_RESEND_REPORT_SQL = _with(BRONZE_CTE) + (
    "SELECT event_id, sha256(raw_json) AS value_sha256, count(DISTINCT (kafka_partition, kafka_offset)) AS deliveries, "
    "count(*) AS rows, min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp "
    "FROM bronze WHERE parse_ok GROUP BY event_id, raw_json HAVING count(DISTINCT (kafka_partition, kafka_offset)) >= 2"
)

EVENT_ID_CONFLICTS_SQL = _with(BRONZE_CTE) + (
    "SELECT event_id, count(DISTINCT raw_json) AS distinct_values, count(DISTINCT trip_id) AS distinct_trip_ids, "
    "count(*) AS rows FROM bronze WHERE parse_ok AND event_id <> '' GROUP BY event_id HAVING count(DISTINCT raw_json) >= 2"
)

OFFSET_GAP_REPORT_SQL = (
    "SELECT topic, \"partition\", min(\"offset\") AS min_offset, max(\"offset\") AS max_offset, "
    "count(DISTINCT \"offset\") AS messages, max(\"offset\") - min(\"offset\") + 1 - count(DISTINCT \"offset\") AS missing_offsets, "
    "count(*) - count(DISTINCT \"offset\") AS repeated_rows FROM trip_messages GROUP BY topic, \"partition\""
)

MESSAGE_KEY_SKEW_SQL = (
    "SELECT try(decode(key)) AS kafka_key, count(*) AS messages, "
    "count(*) / (SELECT count(*) FROM trip_messages) AS share FROM trip_messages GROUP BY ALL"
)

LATE_ARRIVAL_PROFILE_SQL = _with(
    BRONZE_CTE,
    "late AS (SELECT event_ts_parsed, (epoch_us(kafka_timestamp) - epoch_us(event_ts_parsed)) / 1000000.0 AS lateness "
    "FROM bronze WHERE parse_ok AND event_ts_parsed IS NOT NULL)",
) + (
    f"SELECT {DATE.format(c='event_ts_parsed')} AS event_date, count(*) AS messages, count(*) FILTER (WHERE lateness > 3600) AS late_1h, "
    "count(*) FILTER (WHERE lateness > 86400) AS late_24h, max(lateness) AS max_lateness_seconds FROM late GROUP BY ALL"
)

FAR_FUTURE_EVENTS_SQL = _with(BRONZE_CTE) + (
    f"SELECT {IDENT}, event_id, event_ts_parsed, kafka_timestamp, lead_seconds FROM ("
    "SELECT *, (epoch_us(event_ts_parsed) - epoch_us(kafka_timestamp)) / 1000000.0 AS lead_seconds FROM bronze WHERE parse_ok) "
    "WHERE lead_seconds > 3600"
)

UNKNOWN_FIELD_REPORT_SQL = (
    "WITH obj AS (SELECT \"timestamp\", try(decode(value)) AS v FROM trip_messages), "
    "keys AS (SELECT \"timestamp\", unnest(list_distinct(json_keys(v))) AS field FROM obj "
    "WHERE json_valid(v) AND json_type(v) = 'OBJECT') "
    "SELECT field, count(*) AS messages, min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen FROM keys "
    "WHERE field NOT IN (" + ", ".join(f"'{f}'" for f in PAYLOAD) + ") GROUP BY field"
)

TYPE_MISMATCH_REPORT_SQL = _with(
    BRONZE_CTE,
    "obj AS (SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS _j FROM bronze)",
) + " UNION ALL ".join(
    f"SELECT {i} AS field_order, '{f}' AS field, "
    f"count(*) FILTER (WHERE json_type(_j, '$.{f}') IS NOT NULL AND json_type(_j, '$.{f}') <> 'NULL') AS present_rows, "
    + (
        "CAST(0 AS BIGINT) AS lost_rows"
        if f == "event_id"
        else f"count(*) FILTER (WHERE json_type(_j, '$.{f}') IS NOT NULL AND json_type(_j, '$.{f}') <> 'NULL' "
        f"AND {f + '_parsed' if f in ('event_ts', 'pickup_ts', 'dropoff_ts') else f} IS NULL) AS lost_rows"
    )
    + " FROM obj"
    for i, f in enumerate(PAYLOAD, start=1)
)

STREAM_METRICS_SQL = (
    "SELECT query_name, query_id, run_id, batch_id, progress_ts, num_input_rows, input_rows_per_second, "
    "processed_rows_per_second, duration_ms.trigger_execution AS trigger_execution_ms FROM stream_progress "
    "QUALIFY row_number() OVER (PARTITION BY run_id, batch_id) = 1"
)

STREAM_PROGRESS_SUMMARY_SQL = (
    "WITH reports AS (" + STREAM_METRICS_SQL + ") "
    "SELECT query_name, query_id, run_id, count(*) AS batches, count(*) FILTER (WHERE num_input_rows > 0) AS data_batches, "
    "sum(num_input_rows) AS input_rows, min(progress_ts) AS first_progress_ts, max(progress_ts) AS last_progress_ts, "
    "max(trigger_execution_ms) AS max_trigger_ms FROM reports GROUP BY ALL"
)

HOURLY_DEMAND_RESTATEMENT_SQL = _with(
    *SILVER_ALL,
    REPLAY_BRONZE_CTE,
    UPDATES_CTE,
    MERGED_CTE,
    PLACED_CTE,
    HOURLY_CTE,
    f"after AS (SELECT {HOUR.format(c='pickup_ts_parsed')} AS hour_start, pu_location_id, count(*) AS trips FROM merged "
    "WHERE pickup_ts_parsed IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY ALL)",
) + (
    "SELECT coalesce(b.hour_start, a.hour_start) AS hour_start, coalesce(b.pu_location_id, a.pu_location_id) AS pu_location_id, "
    "coalesce(b.trips, 0) AS trips_before, coalesce(a.trips, 0) AS trips_after, coalesce(a.trips, 0) - coalesce(b.trips, 0) AS delta "
    "FROM hourly b FULL OUTER JOIN after a ON a.hour_start = b.hour_start AND a.pu_location_id = b.pu_location_id "
    "WHERE coalesce(a.trips, 0) <> coalesce(b.trips, 0)"
)

SILVER_CHANGE_FEED_SQL = _with(*SILVER_ALL, REPLAY_BRONZE_CTE, UPDATES_CTE) + (
    "SELECT u.trip_id, CASE WHEN s.trip_id IS NULL THEN 'insert' ELSE 'update' END AS change, u.event_id "
    "FROM updates u LEFT JOIN silver s ON s.trip_id = u.trip_id WHERE s.trip_id IS NULL OR "
    + " OR ".join(f"u.{f} IS DISTINCT FROM s.{f}" for f in PAYLOAD)
)

_RUN_CTES = (
    BRONZE_CTE,
    VALID_CTE,
    f"run1 AS (SELECT * FROM valid WHERE kafka_timestamp < {SPLIT})",
    f"run2 AS (SELECT * FROM valid WHERE kafka_timestamp >= {SPLIT})",
    "mark AS (SELECT make_timestamptz(epoch_us(max(event_ts_parsed)) - 3600000000) AS watermark FROM run1)",
)

STREAM_RESTART_SQL = _with(*_RUN_CTES) + (
    "SELECT DISTINCT trip_id, 1 AS run FROM run1 UNION ALL "
    "SELECT DISTINCT trip_id, 2 AS run FROM run2 WHERE event_ts_parsed > (SELECT watermark FROM mark) "
    "AND trip_id NOT IN (SELECT trip_id FROM run1)"
)

STREAM_LATE_DATA_SQL = _with(*_RUN_CTES) + (
    f"SELECT {IDENT}, trip_id, event_ts_parsed, (SELECT watermark FROM mark) AS watermark FROM run2 "
    "WHERE event_ts_parsed <= (SELECT watermark FROM mark)"
)

STREAM_HOURLY_ZONE_DEMAND_SQL = _with(*SILVER_ALL, PLACED_CTE, HOURLY_CTE) + (
    "SELECT hour_start, pu_location_id, trips FROM hourly WHERE epoch_us(hour_start) + 3600000000 <= "
    "(SELECT epoch_us(max(pickup_ts_parsed)) - 7200000000 FROM placed)"
)

STREAM_SLIDING_DEMAND_SQL = _with(
    *SILVER_ALL,
    PLACED_CTE,
    "slots AS (SELECT pu_location_id, CAST(floor(epoch_us(pickup_ts_parsed) / 900000000) AS BIGINT) * 900000000 - k * 900000000 AS start_us "
    "FROM placed, range(4) r(k))",
) + (
    "SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 3600000000) AS window_end, "
    "pu_location_id, count(*) AS trips FROM slots WHERE start_us + 3600000000 <= "
    "(SELECT epoch_us(max(pickup_ts_parsed)) - 7200000000 FROM placed) GROUP BY ALL"
)

# Query name -> reference SQL, for the jobs in triplake.plans.jobs of the same name.
MESSAGE_TRACE_SQL = _with(*SILVER_ALL, f"messages AS (SELECT DISTINCT {IDENT}, trip_id, {FIRST_FAILED} AS failed_rule FROM bronze)") + (
    f"SELECT {', '.join('m.' + c for c in IDENT.split(', '))}, m.trip_id, "
    "CASE WHEN m.failed_rule IS NOT NULL THEN 'rejected' "
    "WHEN (m.kafka_partition, m.kafka_offset) = (s.kafka_partition, s.kafka_offset) THEN 'kept' ELSE 'repeat' END AS fate, "
    "m.failed_rule, s.kafka_partition AS kept_partition, s.kafka_offset AS kept_offset "
    "FROM messages m LEFT JOIN silver s ON m.trip_id = s.trip_id AND m.failed_rule IS NULL"
)

TAXI_REBALANCING_SQL = _with(
    *SILVER_ALL,
    "trips AS (SELECT * FROM silver WHERE pickup_ts_parsed IS NOT NULL AND dropoff_ts_parsed IS NOT NULL "
    "AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)",
    "moves AS (SELECT pickup_ts_parsed AS moment, pu_location_id AS location_id, -1 AS change FROM trips "
    "UNION ALL SELECT dropoff_ts_parsed, do_location_id, 1 FROM trips)",
    f"levels AS (SELECT {DATE.format(c='moment')} AS service_date, location_id, change, "
    f"sum(change) OVER (PARTITION BY location_id, {DATE.format(c='moment')} ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS level FROM moves)",
) + (
    "SELECT service_date, location_id, count(*) FILTER (WHERE change < 0) AS pickups, count(*) FILTER (WHERE change > 0) AS dropoffs, "
    "CAST(greatest(0, -min(level)) AS BIGINT) AS taxis_needed FROM levels GROUP BY ALL"
)

STREAM_RECOVERY_SQL = _with(BRONZE_CTE) + f"SELECT {IDENT}, trip_id, CASE WHEN kafka_timestamp < {SPLIT} THEN 1 ELSE 2 END AS run FROM bronze"

REFERENCE_SQL = {
    "message_trace": MESSAGE_TRACE_SQL,
    "taxi_rebalancing": TAXI_REBALANCING_SQL,
    "stream_recovery": STREAM_RECOVERY_SQL,
    "envelope_decode": ENVELOPE_DECODE_SQL,
    "payload_parse": PAYLOAD_PARSE_SQL,
    "parse_flag": PARSE_FLAG_SQL,
    "trip_key": TRIP_KEY_SQL,
    "timestamp_parse": TIMESTAMP_PARSE_SQL,
    "rule_flags": RULE_FLAGS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "daily_quality_trend": DAILY_QUALITY_TREND_SQL,
    "replay_composition": REPLAY_COMPOSITION_SQL,
    "replay_delay_profile": REPLAY_DELAY_PROFILE_SQL,
    "hourly_zone_demand": HOURLY_ZONE_DEMAND_SQL,
    "medallion_refresh": HOURLY_ZONE_DEMAND_SQL,
    "zone_pair_flows": ZONE_PAIR_FLOWS_SQL,
    "daily_zone_demand": DAILY_ZONE_DEMAND_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "peak_hour_by_zone": PEAK_HOUR_BY_ZONE_SQL,
    "rolling_zone_demand": ROLLING_ZONE_DEMAND_SQL,
    "borough_daily_demand": BOROUGH_DAILY_DEMAND_SQL,
    "zone_hour_of_day_profile": ZONE_HOUR_OF_DAY_PROFILE_SQL,
    "payment_mix_by_zone": PAYMENT_MIX_BY_ZONE_SQL,
    "unknown_zone_trips": UNKNOWN_ZONE_TRIPS_SQL,
    "zones_without_pickups": ZONES_WITHOUT_PICKUPS_SQL,
    "keyless_events": KEYLESS_EVENTS_SQL,
    "key_payload_mismatch": KEY_PAYLOAD_MISMATCH_SQL,
    "nonfinite_amounts": NONFINITE_AMOUNTS_SQL,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT_SQL,
    "producer_resend_report": PRODUCER_RESEND_REPORT_SQL,
    "event_id_conflicts": EVENT_ID_CONFLICTS_SQL,
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
    "message_key_skew": MESSAGE_KEY_SKEW_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "far_future_events": FAR_FUTURE_EVENTS_SQL,
    "unknown_field_report": UNKNOWN_FIELD_REPORT_SQL,
    "type_mismatch_report": TYPE_MISMATCH_REPORT_SQL,
    "stream_metrics": STREAM_METRICS_SQL,
    "stream_progress_summary": STREAM_PROGRESS_SUMMARY_SQL,
    "hourly_demand_restatement": HOURLY_DEMAND_RESTATEMENT_SQL,
    "silver_change_feed": SILVER_CHANGE_FEED_SQL,
    "stream_restart": STREAM_RESTART_SQL,
    "stream_late_data": STREAM_LATE_DATA_SQL,
    "stream_hourly_zone_demand": STREAM_HOURLY_ZONE_DEMAND_SQL,
    "stream_sliding_demand": STREAM_SLIDING_DEMAND_SQL,
}
