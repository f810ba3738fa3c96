"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a complete query over the raw tables registered as views under
their names. Timestamps are read as UTC and returned as naive UTC timestamps.
Shared fragments are composed with f-strings so that every constant reads as one
query.
"""

from __future__ import annotations


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 WHEN {h} < 0 THEN 0 ELSE {h} END)))"


def _month(ts: str) -> str:
    return f"(CAST(year({ts}) AS VARCHAR) || '-' || CAST(month({ts}) AS VARCHAR))"


TXNS = ("(SELECT tid, datetime AT TIME ZONE 'UTC' AS datetime, cc_num, category, amount, latitude, longitude,"
        " city, country FROM card_txns)")
PROFILES = ("(SELECT cc_num, name, mail, birthdate AT TIME ZONE 'UTC' AS birthdate, city, country_of_residence,"
            " cc_provider, cc_type, cc_expiration_date AT TIME ZONE 'UTC' AS cc_expiration_date FROM card_profiles)")
LABELS = "(SELECT tid, cc_num, fraud_label, datetime AT TIME ZONE 'UTC' AS datetime FROM fraud_labels)"

RAW9 = "tid, datetime, cc_num, category, amount, latitude, longitude, city, country"
FEATURE14 = (RAW9 + ", loc_delta_t_minus_1, time_delta_t_minus_1, month, age_at_transaction,"
             " days_until_card_expires")

# Prepared rows: keyed, lowest tid per (cc_num, datetime), null country 'US'.
PREPARED = (f"(SELECT tid, datetime, cc_num, category, amount, latitude, longitude, city,"
            f" coalesce(country, 'US') AS country FROM (SELECT *, row_number() OVER"
            f" (PARTITION BY cc_num, datetime ORDER BY tid) AS rn FROM {TXNS}"
            f" WHERE cc_num IS NOT NULL AND datetime IS NOT NULL) WHERE rn = 1)")


def features_from(prepared: str) -> str:
    """The 14 feature columns over prepared rows unique per (cc_num, datetime)."""
    return f"""(SELECT s.tid, s.datetime, s.cc_num, s.category, s.amount, s.latitude, s.longitude, s.city, s.country,
  coalesce({_hav('s.latitude', 's.longitude', 's.plat', 's.plon')}, 0) AS loc_delta_t_minus_1,
  coalesce((epoch_us(s.datetime) - epoch_us(s.pdt)) / 86400e6, 0) AS time_delta_t_minus_1,
  {_month('s.datetime')} AS month,
  (epoch_us(s.datetime) - epoch_us(p.birthdate)) / 31556952e6 AS age_at_transaction,
  (epoch_us(p.cc_expiration_date) - epoch_us(s.datetime)) / 86400e6 AS days_until_card_expires
FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(datetime) OVER w AS pdt
      FROM {prepared} WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid)) s
LEFT JOIN {PROFILES} p ON s.cc_num = p.cc_num)"""


FEATURES = features_from(PREPARED)

TRANSACTION_FEATURES_SQL = f"SELECT {FEATURE14} FROM {FEATURES}"

SELECT_TRANSACTION_FEATURES_SQL = (
    "SELECT tid, datetime, month, cc_num, amount, country, time_delta_t_minus_1, loc_delta_t_minus_1,"
    f" days_until_card_expires, age_at_transaction FROM {FEATURES}")

LABEL_FEATURES_SQL = f"""SELECT tid, cc_num, fraud_label, datetime, {_month('datetime')} AS month FROM (
  SELECT *, row_number() OVER (PARTITION BY cc_num, datetime ORDER BY tid, fraud_label IS NULL, fraud_label DESC) AS rn
  FROM {LABELS}
  WHERE cc_num IS NOT NULL AND datetime IS NOT NULL) WHERE rn = 1"""

PROFILE_FEATURES_SQL = (f"SELECT cc_num, cc_provider, cc_type, cc_expiration_date, birthdate, country_of_residence"
                        f" FROM {PROFILES}")

MERCHANT_ABROAD_SQL = f"""SELECT t.tid, t.cc_num, t.datetime, t.country, p.country_of_residence,
  t.country <> p.country_of_residence AS is_merchant_abroad
FROM {PREPARED} t LEFT JOIN {PROFILES} p ON t.cc_num = p.cc_num"""

MERCHANT_ABROAD_LITERAL_SQL = f"""SELECT t.tid, t.cc_num, t.datetime,
  coalesce(t.country = p.country_of_residence, false) AS is_merchant_abroad
FROM {PREPARED} t LEFT JOIN {PROFILES} p ON t.cc_num = p.cc_num"""

DIMENSION_JOIN_SQL = f"""SELECT f.tid, f.cc_num, f.datetime, f.amount, p.cc_provider, p.cc_type, p.country_of_residence
FROM {FEATURES} f LEFT JOIN {PROFILES} p ON f.cc_num = p.cc_num"""

LATEST_PER_KEY_SQL = (f"SELECT {FEATURE14} FROM {FEATURES} QUALIFY row_number() OVER"
                      f" (PARTITION BY cc_num ORDER BY datetime DESC, tid DESC) = 1")

HEAD_ROWS_SQL = f"SELECT {FEATURE14} FROM {FEATURES} ORDER BY datetime, cc_num, tid LIMIT 20"

TIME_SHIFT_SQL = f"""SELECT tid, cc_num, datetime, lag(datetime, 1) OVER w AS prev_datetime,
  lead(datetime, 1) OVER w AS next_datetime
FROM {PREPARED} WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid)"""

SEQUENCE_DELTAS_NEXT_ROW_SQL = f"""SELECT tid, cc_num, datetime,
  coalesce({_hav('latitude', 'longitude', 'nlat', 'nlon')}, 0) AS loc_delta_t_minus_1,
  coalesce((epoch_us(ndt) - epoch_us(datetime)) / 86400e6, 0) AS time_delta_t_minus_1
FROM (SELECT *, lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon, lead(datetime) OVER w AS ndt
      FROM {PREPARED} WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid))"""

ACTIVITY_LEVEL_SQL = f"""SELECT s.tid, epoch_ms(s.datetime) AS datetime_ms, s.cc_num, s.category, s.amount, s.country,
  (epoch_us(s.datetime) - epoch_us(p.birthdate)) / 31556952e6 AS age_at_transaction,
  (epoch_us(p.cc_expiration_date) - epoch_us(s.datetime)) / 86400e6 AS days_until_card_expires,
  coalesce({_hav('s.latitude', 's.longitude', 's.plat', 's.plon')}, 0) AS loc_delta_t_minus_1,
  coalesce((epoch_us(s.datetime) - epoch_us(s.pdt)) / 86400e6, 0) AS time_delta_t_minus_1
FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(datetime) OVER w AS pdt
      FROM {TXNS} WHERE cc_num IS NOT NULL AND datetime IS NOT NULL
      WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid)) s
LEFT JOIN {PROFILES} p ON s.cc_num = p.cc_num"""


def rolling_from(hours: int, literal: bool = False) -> str:
    """Trailing (t - L, t] activity over the feature rows."""
    frame = f"(PARTITION BY cc_num ORDER BY epoch_us(datetime) RANGE BETWEEN {hours * 3600 * 1_000_000 - 1} PRECEDING AND CURRENT ROW)"
    if literal:
        std = f"coalesce(avg(amount) OVER {frame}, 0)"
        freq = f"avg(amount) OVER {frame}"
    else:
        std = f"coalesce(stddev_samp(amount) OVER {frame}, 0)"
        freq = f"count(amount) OVER {frame}"
    return f"""(SELECT tid, cc_num, datetime, month, avg(amount) OVER {frame} AS trans_volume_mavg,
  {std} AS trans_volume_mstd, {freq} AS trans_freq, avg(loc_delta_t_minus_1) OVER {frame} AS loc_delta_mavg
FROM {FEATURES})"""


ROLLING_ACTIVITY_TABLE_SQL = (f"SELECT tid, cc_num, datetime, month, trans_volume_mavg, trans_volume_mstd,"
                              f" trans_freq, loc_delta_mavg FROM {rolling_from(24)}")

ROLLING_AGGREGATES_LITERAL_SQL = (f"SELECT cc_num, datetime, trans_volume_mavg, trans_volume_mstd, trans_freq,"
                                  f" loc_delta_mavg FROM {rolling_from(24, literal=True)}")

ROLLING_LAST_N_SQL = f"""SELECT tid, cc_num, datetime,
  CASE WHEN count(*) OVER w >= 5 THEN avg(amount) OVER w END AS trans_volume_mavg,
  CASE WHEN count(*) OVER w >= 5 THEN coalesce(stddev_samp(amount) OVER w, 0) END AS trans_volume_mstd,
  count(amount) OVER w AS trans_freq,
  CASE WHEN count(*) OVER w >= 5 THEN avg(loc_delta_t_minus_1) OVER w END AS loc_delta_mavg
FROM {FEATURES} WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PREFIXED_JOIN_SQL = f"""SELECT a.cc_num, a.datetime,
  a.trans_volume_mavg AS w1h_trans_volume_mavg, a.trans_volume_mstd AS w1h_trans_volume_mstd,
  a.trans_freq AS w1h_trans_freq, a.loc_delta_mavg AS w1h_loc_delta_mavg,
  b.trans_volume_mavg AS w24h_trans_volume_mavg, b.trans_volume_mstd AS w24h_trans_volume_mstd,
  b.trans_freq AS w24h_trans_freq, b.loc_delta_mavg AS w24h_loc_delta_mavg,
  c.trans_volume_mavg AS w168h_trans_volume_mavg, c.trans_volume_mstd AS w168h_trans_volume_mstd,
  c.trans_freq AS w168h_trans_freq, c.loc_delta_mavg AS w168h_loc_delta_mavg
FROM {rolling_from(1)} a JOIN {rolling_from(24)} b ON a.cc_num = b.cc_num AND a.datetime = b.datetime
JOIN {rolling_from(168)} c ON a.cc_num = c.cc_num AND a.datetime = c.datetime"""

CARD_FEATURE_SNAPSHOT_SQL = f"""SELECT f.cc_num, f.tid, f.datetime, f.amount, f.country, f.loc_delta_t_minus_1,
  f.time_delta_t_minus_1, r.trans_volume_mavg, r.trans_volume_mstd, r.trans_freq, p.cc_provider, p.cc_type
FROM {FEATURES} f JOIN {rolling_from(24)} r ON f.cc_num = r.cc_num AND f.datetime = r.datetime
LEFT JOIN {PROFILES} p ON f.cc_num = p.cc_num
QUALIFY row_number() OVER (PARTITION BY f.cc_num ORDER BY f.datetime DESC, f.tid DESC) = 1"""

WITHDRAWAL_INGEST_SQL = f"""SELECT {RAW9} FROM {TXNS}
UNION ALL
SELECT w.tid, w.datetime AT TIME ZONE 'UTC', cc_num, w.category, w.amount, w.latitude, w.longitude, w.city, w.country
FROM (SELECT cc_num, unnest(withdrawals) AS w FROM withdrawal_batches)"""

CARD_ISSUE_INGEST_SQL = """SELECT cc_num, provider, cc_expiration_date, holder_age,
  cc_num IS NULL OR cc_expiration_date IS NULL AS rejected
FROM (SELECT
  CASE WHEN regexp_full_match(replace(cc_number, ' ', ''), '[0-9]{16}') THEN CAST(replace(cc_number, ' ', '') AS BIGINT) END AS cc_num,
  lower(trim(provider)) AS provider,
  CASE WHEN regexp_full_match(trim(expires), '[0-9]{1,2}/[0-9]{2}')
        AND CAST(split_part(trim(expires), '/', 1) AS INTEGER) BETWEEN 1 AND 12
       THEN make_timestamp(2000 + CAST(split_part(trim(expires), '/', 2) AS INTEGER),
                           CAST(split_part(trim(expires), '/', 1) AS INTEGER), 1, 0, 0, 0) END AS cc_expiration_date,
  holder_age FROM card_issues)"""

HAVERSINE_DISTANCE_SQL = f"SELECT tid, {_hav('latitude', 'longitude', '39.0', '-95.0')} AS angle FROM card_txns"

COORDINATES_TO_RADIANS_SQL = "SELECT tid, radians(latitude) AS latitude_rad, radians(longitude) AS longitude_rad FROM card_txns"

FROM_EPOCH_MILLIS_SQL = """SELECT msg_offset, CAST(floor(epoch_us(published_at) / 1000) AS BIGINT) AS published_ms,
  to_timestamp(floor(epoch_us(published_at) / 1000000)) AT TIME ZONE 'UTC' AS published_second FROM txn_messages"""

TRANSACTION_ID_SQL = f"""SELECT tid, md5(strftime(datetime, '%Y-%m-%d %H:%M:%S') || CAST(cc_num AS VARCHAR)
  || printf('%.2f', amount)) AS computed_tid FROM {TXNS}"""

SORT_BY_EVENT_TIME_SQL = f"""SELECT row_number() OVER (ORDER BY datetime NULLS LAST, cc_num NULLS LAST, tid NULLS LAST)
  AS position, {RAW9} FROM {TXNS}"""

EXPECT_UNIQUE_SQL = f"""SELECT {RAW9} FROM {TXNS}
WHERE tid IN (SELECT tid FROM card_txns WHERE tid IS NOT NULL GROUP BY tid HAVING count(*) > 1)"""


def _column_metrics(table: str, columns: list[str]) -> str:
    """Long table of (column_name, n, nulls, min, mean, repeated_rows) per column."""
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{c}' AS column_name, count(*) AS n, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
  min(TRY_CAST("{c}" AS DOUBLE)) AS mn, avg(TRY_CAST("{c}" AS DOUBLE)) AS mean,
  (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM {table} WHERE "{c}" IS NOT NULL
     GROUP BY "{c}" HAVING count(*) > 1)) AS dup FROM {table}""")
    return "(" + "\nUNION ALL\n".join(parts) + ")"


FEATURE_COLUMNS = ["tid", "datetime", "cc_num", "category", "amount", "latitude", "longitude", "city", "country",
                   "loc_delta_t_minus_1", "time_delta_t_minus_1", "month", "age_at_transaction",
                   "days_until_card_expires"]
PROFILE_COLUMNS = ["cc_num", "name", "mail", "birthdate", "city", "country_of_residence", "cc_provider", "cc_type",
                   "cc_expiration_date"]


def _report(suite_metrics: str) -> str:
    return f"""SELECT c.check_id, c.suite, c.expectation, c.column_name,
  CASE c.expectation
    WHEN 'values_unique' THEN m.dup = 0
    WHEN 'values_not_null' THEN m.nulls = 0
    WHEN 'min_between' THEN m.mn IS NOT NULL AND (c.min_value IS NULL OR m.mn >= c.min_value)
                            AND (c.max_value IS NULL OR m.mn <= c.max_value)
    ELSE m.mean IS NOT NULL AND (c.min_value IS NULL OR m.mean >= c.min_value)
         AND (c.max_value IS NULL OR m.mean <= c.max_value) END AS success,
  CASE c.expectation WHEN 'min_between' THEN m.mn WHEN 'mean_between' THEN m.mean END AS observed_value,
  m.n AS element_count,
  CASE c.expectation WHEN 'values_unique' THEN m.dup WHEN 'values_not_null' THEN m.nulls END AS unexpected_count,
  c.min_value, c.max_value
FROM check_specs c JOIN {suite_metrics} m ON c.column_name = m.column_name"""


TRANSACTION_SUITE_REPORT = (f"(SELECT * FROM ({_report(_column_metrics(FEATURES, FEATURE_COLUMNS))})"
                            " WHERE suite = 'transactions_suite')")
PROFILE_SUITE_REPORT = (f"(SELECT * FROM ({_report(_column_metrics(PROFILES, PROFILE_COLUMNS))})"
                        " WHERE suite = 'profile_suite')")

VALIDATE_SUITE_SQL = f"""SELECT check_id, suite, expectation, column_name, success, observed_value, element_count,
  unexpected_count FROM (SELECT * FROM {TRANSACTION_SUITE_REPORT} UNION ALL SELECT * FROM {PROFILE_SUITE_REPORT})"""

EXPECT_MIN_BETWEEN_SQL = (f"SELECT check_id, column_name, success, observed_value, element_count, min_value, max_value"
                          f" FROM {TRANSACTION_SUITE_REPORT} WHERE expectation = 'min_between'")
EXPECT_MEAN_BETWEEN_SQL = (f"SELECT check_id, column_name, success, observed_value, element_count, min_value,"
                           f" max_value FROM {TRANSACTION_SUITE_REPORT} WHERE expectation = 'mean_between'")
EXPECT_NOT_NULL_SQL = (f"SELECT check_id, column_name, success, element_count, unexpected_count"
                       f" FROM {TRANSACTION_SUITE_REPORT} WHERE expectation = 'values_not_null'")

VALIDATED_INSERT_SQL = f"""SELECT check_id, expectation, column_name, success, observed_value, element_count,
  unexpected_count, bool_and(success) OVER () AS written FROM {TRANSACTION_SUITE_REPORT}"""

NUMERIC = ["amount", "loc_delta_t_minus_1", "time_delta_t_minus_1", "age_at_transaction", "days_until_card_expires"]


def _stats(group: str | None) -> str:
    sel = f"{group}, " if group else ""
    grp = f" GROUP BY {group}" if group else ""
    parts = []
    for c in NUMERIC:
        distinct = "" if group else f"count(DISTINCT {c}) AS distinct_count, "
        parts.append(f"""SELECT {sel}'{c}' AS column_name, count({c}) AS count, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
  {distinct}min({c}) AS min, max({c}) AS max, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM {FEATURES}{grp}""")
    return "\nUNION ALL\n".join(parts)


FEATURE_STATISTICS_SQL = _stats(None)
MONTHLY_FEATURE_STATISTICS_SQL = _stats("month")


def _histograms(bins: int = 10) -> str:
    parts = []
    for c in NUMERIC:
        parts.append(f"""SELECT '{c}' AS column_name, CAST(g.b AS INTEGER) AS bin,
  r.lo + (g.b - 1) * (r.hi - r.lo) / {bins} AS lower,
  CASE WHEN g.b = {bins} THEN r.hi ELSE r.lo + g.b * (r.hi - r.lo) / {bins} END AS upper,
  CAST(NULL AS VARCHAR) AS value,
  (SELECT count(*) FROM {FEATURES} x WHERE x.{c} IS NOT NULL AND
     (CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x.{c} - r.lo) / ((r.hi - r.lo) / {bins})) + 1, {bins}) END) = g.b)
   AS row_count
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM {FEATURES}) r, range(1, {bins + 1}) g(b)
WHERE r.lo IS NOT NULL""")
    for c in ["category", "country"]:
        parts.append(f"""SELECT '{c}', CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {c},
  count(*) FROM {FEATURES} GROUP BY {c}""")
    return "\nUNION ALL\n".join(parts)


FEATURE_HISTOGRAMS_SQL = _histograms(10)


def _correlations() -> str:
    cols = sorted(NUMERIC)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0
        AND stddev_samp({b}) FILTER (WHERE {both}) > 0
       THEN greatest(least(corr({a}, {b}) FILTER (WHERE {both}), 1), -1) END AS correlation FROM {FEATURES}""")
    return "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = _correlations()

LABEL_DISTRIBUTION_SQL = """SELECT fraud_label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM fraud_labels GROUP BY fraud_label"""

POINT_IN_TIME_JOIN_SQL = f"""SELECT l.tid, l.cc_num, l.datetime, l.fraud_label, f.tid AS feature_tid, f.amount,
  f.loc_delta_t_minus_1, f.time_delta_t_minus_1
FROM {LABELS} l ASOF LEFT JOIN {FEATURES} f ON l.cc_num = f.cc_num AND l.datetime >= f.datetime"""

TRAINING_LABELS = f"""(SELECT tid, cc_num, fraud_label, datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY cc_num, datetime ORDER BY tid, fraud_label DESC) AS rn FROM {LABELS}
  WHERE cc_num IS NOT NULL AND datetime IS NOT NULL AND fraud_label IS NOT NULL) WHERE rn = 1)"""

FEATURE_VIEW = f"""(SELECT l.cc_num, l.datetime, l.fraud_label, f.amount, f.country, f.loc_delta_t_minus_1,
  f.time_delta_t_minus_1, p.cc_type
FROM {TRAINING_LABELS} l ASOF LEFT JOIN {FEATURES} f ON l.cc_num = f.cc_num AND l.datetime >= f.datetime
LEFT JOIN {PROFILES} p ON l.cc_num = p.cc_num)"""

TEST_START = f"""(SELECT CAST(datetime AS DATE) FROM (SELECT datetime, row_number() OVER (ORDER BY datetime) AS rn,
  count(*) OVER () AS n FROM {TRAINING_LABELS}) WHERE rn = floor(0.8 * n) + 1)"""

TRAINING_ROWS = f"""(SELECT *, CASE WHEN CAST(datetime AS DATE) < {TEST_START} THEN 'train' ELSE 'test' END AS split
FROM {FEATURE_VIEW})"""

TRAINING_DATASET_SQL = (f"SELECT cc_num, datetime, fraud_label, amount, country, loc_delta_t_minus_1,"
                        f" time_delta_t_minus_1, cc_type, split FROM {TRAINING_ROWS}")

FEATURE_VIEW_FILTER_SQL = (f"SELECT * FROM {FEATURE_VIEW} WHERE epoch_ms(datetime) >= 1722470400000"
                           f" AND epoch_ms(datetime) < 1725148800000")

MODEL_INPUT_PROJECTION_SQL = (f"SELECT amount, country, loc_delta_t_minus_1, time_delta_t_minus_1, cc_type,"
                              f" fraud_label, split FROM {TRAINING_ROWS}")


def _codes(col: str) -> str:
    return f"""(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
FROM (SELECT DISTINCT {col} AS v FROM {TRAINING_ROWS} WHERE split = 'train' AND {col} IS NOT NULL))"""


LABEL_ENCODE_SQL = f"""SELECT t.cc_num, t.datetime, t.split, t.country,
  CAST(coalesce(a.code, (SELECT count(DISTINCT country) FROM {TRAINING_ROWS} WHERE split = 'train')) AS INTEGER) AS country_code,
  t.cc_type,
  CAST(coalesce(b.code, (SELECT count(DISTINCT cc_type) FROM {TRAINING_ROWS} WHERE split = 'train')) AS INTEGER) AS cc_type_code
FROM {TRAINING_ROWS} t LEFT JOIN {_codes('country')} a ON t.country = a.v LEFT JOIN {_codes('cc_type')} b ON t.cc_type = b.v"""


def _scaled(c: str, name: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN r.hi_{c} = r.lo_{c} THEN 0.0"
            f" ELSE ({c} - r.lo_{c}) / (r.hi_{c} - r.lo_{c}) END AS {name}")


MIN_MAX_SCALE_SQL = f"""SELECT t.cc_num, t.datetime, t.split, {_scaled('amount', 'amount_scaled')},
  {_scaled('loc_delta_t_minus_1', 'loc_delta_scaled')}, {_scaled('time_delta_t_minus_1', 'time_delta_scaled')}
FROM {TRAINING_ROWS} t, (SELECT min(amount) AS lo_amount, max(amount) AS hi_amount,
  min(loc_delta_t_minus_1) AS lo_loc_delta_t_minus_1, max(loc_delta_t_minus_1) AS hi_loc_delta_t_minus_1,
  min(time_delta_t_minus_1) AS lo_time_delta_t_minus_1, max(time_delta_t_minus_1) AS hi_time_delta_t_minus_1
  FROM {TRAINING_ROWS} WHERE split = 'train') r"""

TIME_RANGE_SPLIT_SQL = f"""SELECT cc_num, datetime, fraud_label, CASE
  WHEN datetime >= TIMESTAMP '2024-06-01' AND datetime < TIMESTAMP '2024-10-01' THEN 'train'
  WHEN datetime >= TIMESTAMP '2024-10-01' AND datetime < TIMESTAMP '2024-11-01' THEN 'validation'
  WHEN datetime >= TIMESTAMP '2024-11-01' AND datetime < TIMESTAMP '2024-12-01' THEN 'test' END AS split
FROM {FEATURE_VIEW} WHERE datetime >= TIMESTAMP '2024-06-01' AND datetime < TIMESTAMP '2024-12-01'"""

CLASS_WEIGHTS_SQL = f"""SELECT fraud_label, count(*) AS row_count,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM {TRAINING_ROWS} WHERE split = 'train' GROUP BY fraud_label"""

SPLIT_BOUNDARIES_SQL = f"""SELECT
  max(CASE WHEN rn = 1 THEN CAST(datetime AS DATE) END) AS train_start,
  max(CASE WHEN rn = floor(0.8 * n) THEN CAST(datetime AS DATE) END) AS train_end,
  max(CASE WHEN rn = floor(0.8 * n) + 1 THEN CAST(datetime AS DATE) END) AS test_start,
  max(CASE WHEN rn = n THEN CAST(datetime AS DATE) END) AS test_end
FROM (SELECT datetime, row_number() OVER (ORDER BY datetime) AS rn, count(*) OVER () AS n
      FROM {LABELS} WHERE datetime IS NOT NULL)"""

PROFILE_MERGE_SQL = f"""WITH upd AS (
  SELECT cc_num, cc_provider, cc_type, cc_expiration_date AT TIME ZONE 'UTC' AS cc_expiration_date,
         birthdate AT TIME ZONE 'UTC' AS birthdate, country_of_residence
  FROM profile_updates WHERE cc_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY update_id DESC) = 1)
SELECT * FROM upd
UNION ALL
SELECT cc_num, cc_provider, cc_type, cc_expiration_date, birthdate, country_of_residence FROM {PROFILES}
WHERE cc_num NOT IN (SELECT cc_num FROM upd)"""

FEATURE_VECTOR_LOOKUP_SQL = f"""WITH latest AS (
  SELECT f.cc_num, f.amount, f.country, f.loc_delta_t_minus_1, f.time_delta_t_minus_1, p.cc_type
  FROM {FEATURES} f LEFT JOIN {PROFILES} p ON f.cc_num = p.cc_num
  QUALIFY row_number() OVER (PARTITION BY f.cc_num ORDER BY f.datetime DESC, f.tid DESC) = 1)
SELECT r.request_id, r.cc_num, l.amount, l.loc_delta_t_minus_1, l.time_delta_t_minus_1,
  CASE WHEN l.cc_num IS NOT NULL THEN CAST(coalesce(a.code, (SELECT count(DISTINCT country) FROM {TRAINING_ROWS}
       WHERE split = 'train')) AS INTEGER) END AS country_code,
  CASE WHEN l.cc_num IS NOT NULL THEN CAST(coalesce(b.code, (SELECT count(DISTINCT cc_type) FROM {TRAINING_ROWS}
       WHERE split = 'train')) AS INTEGER) END AS cc_type_code
FROM score_requests r LEFT JOIN latest l ON r.cc_num = l.cc_num
LEFT JOIN {_codes('country')} a ON l.country = a.v LEFT JOIN {_codes('cc_type')} b ON l.cc_type = b.v"""

MESSAGE_TEXT = "(SELECT msg_offset, published_at, value, decode(value) AS s FROM txn_messages)"


def _json_num(path: str, kinds: str, cast: str) -> str:
    return f"CASE WHEN json_type(s, '{path}') IN ({kinds}) THEN CAST(json_extract(s, '{path}') AS {cast}) END"


DECODED_MESSAGES = f"""(SELECT msg_offset, obj AS ok,
  CASE WHEN obj THEN json_extract_string(s, '$.tid') END AS tid,
  CASE WHEN obj THEN try_strptime(json_extract_string(s, '$.datetime'), '%Y-%m-%d %H:%M:%S') END AS datetime,
  CASE WHEN obj THEN {_json_num('$.cc_num', "'BIGINT', 'UBIGINT'", 'BIGINT')} END AS cc_num,
  CASE WHEN obj THEN json_extract_string(s, '$.category') END AS category,
  CASE WHEN obj THEN {_json_num('$.amount', "'BIGINT', 'UBIGINT', 'DOUBLE'", 'DOUBLE')} END AS amount,
  CASE WHEN obj THEN {_json_num('$.latitude', "'BIGINT', 'UBIGINT', 'DOUBLE'", 'DOUBLE')} END AS latitude,
  CASE WHEN obj THEN {_json_num('$.longitude', "'BIGINT', 'UBIGINT', 'DOUBLE'", 'DOUBLE')} END AS longitude,
  CASE WHEN obj THEN json_extract_string(s, '$.city') END AS city,
  CASE WHEN obj THEN json_extract_string(s, '$.country') END AS country
FROM (SELECT msg_offset, obj, CASE WHEN obj THEN s ELSE '{{}}' END AS s FROM (
  SELECT *, coalesce(json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s ELSE '0' END) = 'OBJECT', false) AS obj
  FROM {MESSAGE_TEXT})))"""

JSON_MESSAGE_DECODE_SQL = (f"SELECT msg_offset, {RAW9}, NOT ok AS malformed FROM {DECODED_MESSAGES}")

# Stream rules: rejects out; late when more than 24 h before the greatest event time of
# any message with a smaller offset; first offset per (cc_num, datetime).
KEPT_MESSAGES = f"""(SELECT tid, datetime, cc_num, category, amount, latitude, longitude, city,
  coalesce(country, 'US') AS country FROM (
  SELECT *, row_number() OVER (PARTITION BY cc_num, datetime ORDER BY msg_offset) AS rn FROM (
    SELECT *, max(epoch_us(datetime)) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM {DECODED_MESSAGES} WHERE datetime IS NOT NULL)
  WHERE cc_num IS NOT NULL AND (pm IS NULL OR epoch_us(datetime) >= pm - 86400000000)) WHERE rn = 1)"""

STREAM_FEATURES = features_from(KEPT_MESSAGES)

STREAM_TRANSACTION_FEATURES_SQL = f"SELECT {FEATURE14} FROM {STREAM_FEATURES}"

STREAM_LATEST_PER_KEY_SQL = (f"SELECT {FEATURE14} FROM {STREAM_FEATURES} QUALIFY row_number() OVER"
                             f" (PARTITION BY cc_num ORDER BY datetime DESC, tid DESC) = 1")

TUMBLING_WINDOW_DELTAS_SQL = f"""SELECT tid, cc_num, datetime, ws AS window_start, country,
  coalesce({_hav('latitude', 'longitude', 'plat', 'plon')}, 0) AS loc_delta_t_minus_1,
  coalesce((epoch_us(datetime) - epoch_us(pdt)) / 86400e6, 0) AS time_delta_t_minus_1
FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(datetime) OVER w AS pdt
      FROM (SELECT *, to_timestamp(floor(epoch(datetime) / 604800) * 604800) AT TIME ZONE 'UTC' AS ws
            FROM {KEPT_MESSAGES}) WINDOW w AS (PARTITION BY cc_num, ws ORDER BY datetime, tid))"""

SCALAR_FEATURE_UDF_SQL = f"SELECT tid, datetime, cc_num, {_month('datetime')} AS month FROM {TXNS}"

GROUPED_FEATURE_UDF_SQL = f"""SELECT tid, cc_num, datetime, m AS month,
  coalesce({_hav('latitude', 'longitude', 'plat', 'plon')}, 0) AS loc_delta_t_minus_1,
  coalesce((epoch_us(datetime) - epoch_us(pdt)) / 86400e6, 0) AS time_delta_t_minus_1
FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(datetime) OVER w AS pdt
      FROM (SELECT *, {_month('datetime')} AS m FROM {PREPARED}) WINDOW w AS (PARTITION BY cc_num, m ORDER BY datetime, tid))"""

COGROUPED_FEATURE_UDF_SQL = f"""SELECT t.tid, t.cc_num, t.datetime,
  (epoch_us(t.datetime) - epoch_us(p.birthdate)) / 31556952e6 AS age_at_transaction,
  (epoch_us(p.cc_expiration_date) - epoch_us(t.datetime)) / 86400e6 AS days_until_card_expires
FROM {PREPARED} t LEFT JOIN {PROFILES} p ON t.cc_num = p.cc_num"""

# Query name -> reference SQL, for every job whose result SQL can state.
FLAGGED = f"""(SELECT t.*, f.tid IS NOT NULL AS is_fraud, upper(trim(t.country)) = 'US' AS at_home FROM {PREPARED} t
  LEFT JOIN (SELECT DISTINCT tid FROM fraud_labels WHERE fraud_label = 1) f ON t.tid = f.tid)"""

FRAUD_PATTERN_ALERTS_SQL = f"""WITH runs AS (
  SELECT *, sum(CASE WHEN datetime <= before + INTERVAL 120 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY cc_num ORDER BY datetime) AS run
  FROM (SELECT *, lag(datetime) OVER (PARTITION BY cc_num ORDER BY datetime) AS before FROM {FLAGGED})),
pairs AS (
  SELECT *, last_value(CASE WHEN at_home THEN {{'t': datetime, 'a': amount, 'f': is_fraud}} END IGNORE NULLS)
    OVER (PARTITION BY cc_num ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS home
  FROM {FLAGGED} WHERE category = 'cash_withdrawal')
SELECT 'burst' AS kind, cc_num, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS txn_count, sum(amount) AS amount,
  count(*) FILTER (is_fraud) AS fraud_count FROM runs GROUP BY cc_num, run HAVING count(*) >= 3
UNION ALL
SELECT 'withdrawal_abroad', cc_num, home.t, datetime, 2, coalesce(amount + home.a, amount, home.a), is_fraud::INT + home.f::INT
FROM pairs WHERE NOT at_home AND datetime <= home.t + INTERVAL 5 HOUR"""

# Of updates at one time only the greatest id is ever in force.
PROFILE_HISTORY_FEATURES_SQL = f"""WITH updates AS (
  SELECT DISTINCT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at, birthdate AT TIME ZONE 'UTC' AS birthdate,
    cc_expiration_date AT TIME ZONE 'UTC' AS cc_expiration_date) FROM profile_updates
  QUALIFY update_id = max(update_id) OVER (PARTITION BY cc_num, updated_at)),
found AS (
  SELECT t.tid, t.cc_num, t.datetime, u.update_id, {", ".join(f"CASE WHEN u.update_id IS NULL THEN p.{c} ELSE u.{c} END AS {c}"
    for c in ("cc_provider", "cc_type", "country_of_residence", "birthdate", "cc_expiration_date"))}
  FROM {PREPARED} t ASOF LEFT JOIN updates u ON t.cc_num = u.cc_num AND t.datetime >= u.updated_at
  LEFT JOIN {PROFILES} p ON t.cc_num = p.cc_num)
SELECT tid, cc_num, datetime, update_id, cc_provider, cc_type, country_of_residence,
  (epoch_us(datetime) - epoch_us(birthdate)) / 31556952e6 AS age_at_transaction,
  (epoch_us(cc_expiration_date) - epoch_us(datetime)) / 86400e6 AS days_until_card_expires FROM found"""

COMMON_POINT_OF_PURCHASE_SQL = f"""WITH rows AS (
  SELECT *, upper(trim(country)) AS land, min(CASE WHEN is_fraud THEN datetime END) OVER (PARTITION BY cc_num) AS fraud_time FROM {FLAGGED}),
regular AS (
  SELECT city, land, cc_num, CASE WHEN datetime < fraud_time AND datetime >= fraud_time - INTERVAL 30 DAY THEN datetime END AS exposure
  FROM rows WHERE NOT is_fraud AND city IS NOT NULL),
overall AS (SELECT count(DISTINCT CASE WHEN exposure IS NOT NULL THEN cc_num END) / count(DISTINCT cc_num) AS share FROM regular)
SELECT city, land AS country, count(DISTINCT cc_num) AS card_count,
  count(DISTINCT CASE WHEN exposure IS NOT NULL THEN cc_num END) AS exposed_card_count, exposed_card_count / card_count AS share,
  exposed_card_count / card_count / nullif((SELECT share FROM overall), 0) AS lift,
  min(exposure) AS first_exposure, max(exposure) AS last_exposure
FROM regular GROUP BY city, land"""

LATE_MESSAGES = f"""(SELECT tid, datetime, cc_num, category, amount, latitude, longitude, city, coalesce(country, 'US') AS country FROM (
  SELECT *, max(epoch_us(datetime)) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM {DECODED_MESSAGES} WHERE datetime IS NOT NULL)
  WHERE cc_num IS NOT NULL AND epoch_us(datetime) < pm - 86400000000 AND (cc_num, datetime) NOT IN (SELECT (cc_num, datetime) FROM {KEPT_MESSAGES})
  QUALIFY row_number() OVER (PARTITION BY cc_num, datetime ORDER BY msg_offset) = 1)"""

LATE_MESSAGE_BACKFILL_SQL = f"""WITH late AS (SELECT * FROM {LATE_MESSAGES}),
everything AS (SELECT *, false AS is_new FROM {KEPT_MESSAGES} UNION ALL SELECT *, true FROM late),
marked AS (SELECT cc_num, datetime, is_new, lag(is_new) OVER (PARTITION BY cc_num ORDER BY datetime) AS follows FROM everything)
SELECT n.tid, n.cc_num, n.datetime, CASE WHEN is_new THEN 'inserted' ELSE 'corrected' END AS change,
  n.loc_delta_t_minus_1, n.time_delta_t_minus_1, o.loc_delta_t_minus_1 AS old_loc_delta_t_minus_1, o.time_delta_t_minus_1 AS old_time_delta_t_minus_1
FROM {features_from('(SELECT * EXCLUDE (is_new) FROM everything)')} n JOIN marked m ON n.cc_num = m.cc_num AND n.datetime = m.datetime
LEFT JOIN {STREAM_FEATURES} o ON n.cc_num = o.cc_num AND n.datetime = o.datetime WHERE is_new OR follows"""


def _skew(feature: str, numeric: bool) -> str:
    distance = """max(abs(a_to / nullif(a_all, 0) - b_to / nullif(b_all, 0)))""" if numeric else "sum(abs(a / nullif(a_all, 0) - b / nullif(b_all, 0))) / 2"
    return f"""SELECT '{feature}' AS feature, coalesce(sum(a), 0)::BIGINT AS training_count, coalesce(sum(b), 0)::BIGINT AS serving_count,
  (SELECT avg(({feature} IS NULL)::INT) FROM trained) AS training_null_share, (SELECT avg(({feature} IS NULL)::INT) FROM served) AS serving_null_share,
  {distance} AS distance
FROM (SELECT *, sum(a) OVER () AS a_all, sum(b) OVER () AS b_all, sum(a) OVER (ORDER BY v) AS a_to, sum(b) OVER (ORDER BY v) AS b_to
  FROM (SELECT v, sum(a) AS a, sum(b) AS b FROM (SELECT {feature} AS v, 1 AS a, 0 AS b FROM trained UNION ALL SELECT {feature}, 0, 1 FROM served)
        WHERE v IS NOT NULL GROUP BY v))"""


TRAINING_SERVING_SKEW_SQL = f"""WITH trained AS MATERIALIZED (SELECT * FROM {TRAINING_ROWS} WHERE split = 'train'),
served AS MATERIALIZED (SELECT f.*, p.cc_type FROM score_requests r LEFT JOIN ({LATEST_PER_KEY_SQL}) f ON r.cc_num = f.cc_num
  LEFT JOIN {PROFILES} p ON f.cc_num = p.cc_num)
""" + " UNION ALL ".join(_skew(c, c not in ("country", "cc_type"))
                         for c in ("amount", "loc_delta_t_minus_1", "time_delta_t_minus_1", "country", "cc_type"))


BY_QUERY = {
    "common_point_of_purchase": COMMON_POINT_OF_PURCHASE_SQL,
    "late_message_backfill": LATE_MESSAGE_BACKFILL_SQL,
    "training_serving_skew": TRAINING_SERVING_SKEW_SQL,
    "fraud_pattern_alerts": FRAUD_PATTERN_ALERTS_SQL,
    "profile_history_features": PROFILE_HISTORY_FEATURES_SQL,
    "batch_transaction_features": TRANSACTION_FEATURES_SQL,
    "batch_label_features": LABEL_FEATURES_SQL,
    "batch_profile_features": PROFILE_FEATURES_SQL,
    "feature_table_scan": PROFILE_FEATURES_SQL,
    "select_transaction_features": SELECT_TRANSACTION_FEATURES_SQL,
    "is_merchant_abroad": MERCHANT_ABROAD_SQL,
    "merchant_abroad_literal": MERCHANT_ABROAD_LITERAL_SQL,
    "dimension_join": DIMENSION_JOIN_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "time_shift": TIME_SHIFT_SQL,
    "sequence_deltas_next_row": SEQUENCE_DELTAS_NEXT_ROW_SQL,
    "activity_level": ACTIVITY_LEVEL_SQL,
    "rolling_activity_table": ROLLING_ACTIVITY_TABLE_SQL,
    "rolling_aggregates_literal": ROLLING_AGGREGATES_LITERAL_SQL,
    "rolling_activity_last_n": ROLLING_LAST_N_SQL,
    "prefixed_join": PREFIXED_JOIN_SQL,
    "card_feature_snapshot": CARD_FEATURE_SNAPSHOT_SQL,
    "withdrawal_ingest": WITHDRAWAL_INGEST_SQL,
    "card_issue_ingest": CARD_ISSUE_INGEST_SQL,
    "haversine_distance": HAVERSINE_DISTANCE_SQL,
    "coordinates_to_radians": COORDINATES_TO_RADIANS_SQL,
    "from_epoch_millis": FROM_EPOCH_MILLIS_SQL,
    "transaction_id": TRANSACTION_ID_SQL,
    "sort_by_event_time": SORT_BY_EVENT_TIME_SQL,
    "expect_unique": EXPECT_UNIQUE_SQL,
    "validate_suite": VALIDATE_SUITE_SQL,
    "expect_min_between": EXPECT_MIN_BETWEEN_SQL,
    "expect_mean_between": EXPECT_MEAN_BETWEEN_SQL,
    "expect_not_null": EXPECT_NOT_NULL_SQL,
    "validated_insert": VALIDATED_INSERT_SQL,
    "feature_statistics": FEATURE_STATISTICS_SQL,
    "monthly_feature_statistics": MONTHLY_FEATURE_STATISTICS_SQL,
    "feature_histograms": FEATURE_HISTOGRAMS_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "point_in_time_join": POINT_IN_TIME_JOIN_SQL,
    "training_dataset_export": TRAINING_DATASET_SQL,
    "feature_view_filter": FEATURE_VIEW_FILTER_SQL,
    "model_input_projection": MODEL_INPUT_PROJECTION_SQL,
    "label_encode": LABEL_ENCODE_SQL,
    "min_max_scale": MIN_MAX_SCALE_SQL,
    "time_range_split": TIME_RANGE_SPLIT_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "split_boundaries": SPLIT_BOUNDARIES_SQL,
    "profile_merge": PROFILE_MERGE_SQL,
    "feature_vector_lookup": FEATURE_VECTOR_LOOKUP_SQL,
    "json_message_decode": JSON_MESSAGE_DECODE_SQL,
    "stream_transaction_features": STREAM_TRANSACTION_FEATURES_SQL,
    "stream_latest_per_key": STREAM_LATEST_PER_KEY_SQL,
    "tumbling_window_deltas": TUMBLING_WINDOW_DELTAS_SQL,
    "scalar_feature_udf": SCALAR_FEATURE_UDF_SQL,
    "grouped_feature_udf": GROUPED_FEATURE_UDF_SQL,
    "cogrouped_feature_udf": COGROUPED_FEATURE_UDF_SQL,
}
