"""Reference SQL for the deterministic jobs, for DuckDB over the raw tables
registered as views under their own names.

Each constant states in plain SQL what one job returns under the default run
configuration (clock 2024-01-31 12:00:00, day_min 2020-01-01). The tests run
both and compare. The statements share common table expressions, composed
below; they are written for clarity, not speed.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-01-30 12:00:00'"
DAY_MIN = "DATE '2020-01-01'"
CODES = ("'SPN102', 'SPN132', 'SPN1761', 'SPN188', 'SPN2659', 'SPN2791', 'SPN3216', 'SPN3226', "
         "'SPN3251', 'SPN4364', 'SPN4765', 'SPN637'")
CODE_LIST = ["SPN102", "SPN132", "SPN1761", "SPN188", "SPN2659", "SPN2791", "SPN3216", "SPN3226",
             "SPN3251", "SPN4364", "SPN4765", "SPN637"]
MODES = "'Bushing Wear', 'Sticking EGR Valve', 'Pin/Butterfly Broken', 'Broken Pin/Butterfly and High Bushing wear'"
STATUSES = "'ACTIVE', 'PREVIOUSLY ACTIVE', 'PENDING', 'INACTIVE'"


def _days(later: str, earlier: str) -> str:
    """Whole days from earlier to later, rounded down."""
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS INTEGER)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


QUALIFYING = f"qualifying AS (SELECT * FROM warranty_claims WHERE failure_mode IN ({MODES}))"
FAILED = """failed AS (
  SELECT vin, arg_max_null(fail_date, claim_seq) AS fail_date, count(*) AS claims
  FROM qualifying WHERE vin IS NOT NULL GROUP BY vin)"""
LISTED = f"""listed AS (
  SELECT vin, bool_or(coalesce({_days(AS_OF, 'trk_build_date')} < 365, false)) AS young
  FROM trucks GROUP BY vin)"""
COHORTS = f"""cohorts AS (
  SELECT coalesce(l.vin, f.vin) AS vin,
         CASE WHEN f.vin IS NOT NULL THEN 'failed' WHEN l.young THEN 'healthy' ELSE 'scoring' END AS cohort,
         CASE WHEN f.vin IS NOT NULL THEN f.fail_date ELSE {AS_OF} END AS anchor
  FROM listed l FULL OUTER JOIN failed f ON l.vin = f.vin)"""
COHORT_CTES = (QUALIFYING, FAILED, LISTED, COHORTS)

PARSED = """parsed AS (
  SELECT *, coalesce(
      try_strptime(trim(dtc_date), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim(dtc_date), '%Y-%m-%dT%H:%M:%S'),
      try_strptime(trim(dtc_date), '%m/%d/%Y %H:%M'),
      try_strptime(trim(dtc_date), '%Y-%m-%d')) AS fault_ts
  FROM fault_events)"""
WATCHED = f"watched AS (SELECT * FROM parsed WHERE spn IN ({CODES}) AND vin IN (SELECT vin FROM cohorts))"
ANCHORED = f"""anchored AS (
  SELECT w.*, c.cohort, c.anchor, {_days('w.fault_ts', 'c.anchor')} AS t_diff
  FROM watched w JOIN cohorts c ON w.vin = c.vin)"""
PRESELECTED = f"""preselected AS (
  SELECT vin, cohort, anchor, spn, fault_ts, t_diff, odometer_miles, device_description
  FROM anchored
  WHERE t_diff > -105 AND t_diff < 0
    AND device_description IN (SELECT device_description FROM telematics_devices)
    AND fault_status IN ({STATUSES}) AND sa = '0'
    AND CASE cohort WHEN 'healthy' THEN coalesce(odometer_miles < 180000, false)
                    WHEN 'failed' THEN coalesce(odometer_miles >= 50000, false) ELSE true END)"""
FAULT_CTES = (PARSED, WATCHED, ANCHORED, PRESELECTED)

ENGINE_USABLE = """engine_usable AS (
  SELECT * FROM engine_cells
  WHERE engine_speed_rpm_bin > 900 AND engine_torque_pct > 0 AND engine_torque_pct <= 120
    AND avg_hp > 0 AND avg_hp < 400)"""
TORQUE = f"""torque AS (
  SELECT vin, dte AS day,
  {', '.join(f"coalesce(sum(bin_percent) FILTER (WHERE floor(trunc(engine_torque_pct) / 25) = {i}), 0)::DOUBLE AS tq{i}" for i in range(5))}
  FROM engine_usable WHERE dte >= {DAY_MIN} GROUP BY vin, dte)"""
POWER = f"""power AS (
  SELECT vin, dte AS day,
  {', '.join(f"coalesce(sum(bin_percent) FILTER (WHERE floor(trunc(avg_hp) / 80) = {i}), 0)::DOUBLE AS hp{i}" for i in range(5))}
  FROM engine_usable WHERE dte >= {DAY_MIN} GROUP BY vin, dte)"""
PRESSURE_TOTALS = f"""pressure_totals AS (
  SELECT vin, day, sum(counts)::BIGINT AS total, count(*) AS bins,
  {', '.join(f"coalesce(sum(counts) FILTER (WHERE floor(bp_bin / 80) = {i}), 0)::DOUBLE AS c{i}" for i in range(5))}
  FROM (SELECT *, try_strptime(dte, '%Y-%m-%d')::DATE AS day FROM backpressure_bins
        WHERE bp_bin < 400 AND counts IS NOT NULL)
  WHERE day IS NOT NULL AND day >= {DAY_MIN} GROUP BY vin, day)"""
PRESSURE = f"""pressure AS (
  SELECT vin, day, {', '.join(f"c{i} / total AS bp{i}" for i in range(5))}
  FROM pressure_totals WHERE total > 0)"""
USAGE = f"""usage AS (
  SELECT vin, dte AS day, CAST(trunc(miles) AS INTEGER) AS miles, CAST(trunc(hours) AS INTEGER) AS hours
  FROM daily_usage WHERE dte >= {DAY_MIN})"""
TELEMETRY = """telemetry AS (
  SELECT p.vin, p.day, bp0, bp1, bp2, bp3, bp4, tq0, tq1, tq2, tq3, tq4, hp0, hp1, hp2, hp3, hp4, miles, hours
  FROM pressure p JOIN torque t USING (vin, day) JOIN power w USING (vin, day) JOIN usage u USING (vin, day))"""
TELEMETRY_CTES = (ENGINE_USABLE, TORQUE, POWER, PRESSURE_TOTALS, PRESSURE, USAGE, TELEMETRY)

DAYS = f"""days AS (
  SELECT t.*, c.cohort, {_days('CAST(t.day AS TIMESTAMP)', 'c.anchor')} AS t_diff
  FROM telemetry t JOIN cohorts c ON t.vin = c.vin
  WHERE c.anchor IS NOT NULL AND {_days('CAST(t.day AS TIMESTAMP)', 'c.anchor')} BETWEEN -15 AND 0)"""
PAIRS = """pairs AS (
  SELECT d.vin, d.day, f.spn, f.fault_ts, f.t_diff, pow(0.95, -f.t_diff) AS weight
  FROM (SELECT DISTINCT vin, day FROM days) d JOIN preselected f ON d.vin = f.vin
  WHERE f.fault_ts <= CAST(d.day AS TIMESTAMP))"""
COUNTS = f"""counts AS (
  SELECT d.vin, d.day, d.cohort,
  {', '.join(f"coalesce(sum(p.weight) FILTER (WHERE p.spn = '{c}'), 0)::DOUBLE AS {c}" for c in CODE_LIST)}
  FROM (SELECT DISTINCT vin, day, cohort FROM days) d
  LEFT JOIN pairs p ON d.vin = p.vin AND d.day = p.day
  GROUP BY d.vin, d.day, d.cohort)"""
FEATURES = f"""features AS (
  SELECT d.vin, d.day, d.cohort, d.t_diff, bp0, bp1, bp2, bp3, bp4, tq0, tq1, tq2, tq3, tq4,
         hp0, hp1, hp2, hp3, hp4, miles, hours, tr.mdl_7_cd, substr(tr.mdl_7_cd, 1, 2) AS model_mjr,
         tr.engine_hp, tr.trans_fwd_gears, tr.def_tanks_gallons,
         {', '.join(f"coalesce(k.{c}, 0) AS {c}" for c in CODE_LIST)}
  FROM days d JOIN trucks tr ON d.vin = tr.vin
  LEFT JOIN counts k ON d.vin = k.vin AND d.day = k.day)"""
FEATURE_CTES = COHORT_CTES + FAULT_CTES + TELEMETRY_CTES + (DAYS, PAIRS, COUNTS, FEATURES)


QUALIFYING_CLAIMS_SQL = _with(QUALIFYING) + "SELECT * FROM qualifying"
FAILURE_DATE_PER_TRUCK_SQL = _with(QUALIFYING, FAILED) + "SELECT vin, fail_date, claims FROM failed"
YOUNG_TRUCKS_SQL = (
    f"SELECT vin, trk_build_date, {_days(AS_OF, 'trk_build_date')} AS dis FROM trucks "
    f"WHERE trk_build_date IS NOT NULL AND {_days(AS_OF, 'trk_build_date')} < 365"
)
HEALTHY_COHORT_SQL = _with(*COHORT_CTES) + "SELECT vin FROM cohorts WHERE cohort = 'healthy'"
SCORING_COHORT_SQL = _with(*COHORT_CTES) + "SELECT vin FROM cohorts WHERE cohort = 'scoring'"
ASSIGN_COHORTS_SQL = _with(*COHORT_CTES) + "SELECT vin, cohort, anchor FROM cohorts"

USAGE_SINCE_SQL = _with(*COHORT_CTES, USAGE) + "SELECT * FROM usage WHERE vin IN (SELECT vin FROM cohorts)"
TORQUE_HISTOGRAM_SQL = _with(ENGINE_USABLE, TORQUE) + "SELECT * FROM torque"
POWER_HISTOGRAM_SQL = _with(ENGINE_USABLE, POWER) + "SELECT * FROM power"
PRESSURE_SHARES_SQL = _with(PRESSURE_TOTALS, PRESSURE) + "SELECT * FROM pressure"
EMPTY_PRESSURE_DAYS_SQL = _with(PRESSURE_TOTALS) + "SELECT vin, day, bins FROM pressure_totals WHERE total = 0"
DAILY_TELEMETRY_SQL = _with(*TELEMETRY_CTES) + "SELECT * FROM telemetry"

PARSE_FAULT_TIMES_SQL = _with(PARSED) + "SELECT * FROM parsed"
WATCHED_FAULT_EVENTS_SQL = _with(*COHORT_CTES, PARSED, WATCHED) + "SELECT * FROM watched"
PRESELECT_FAULTS_SQL = _with(*COHORT_CTES, *FAULT_CTES) + "SELECT * FROM preselected"
FAULT_CODE_INDICATORS_SQL = _with(*COHORT_CTES, *FAULT_CTES) + (
    "SELECT vin, fault_ts, t_diff, spn, "
    + ", ".join(f"CAST(spn = '{c}' AS INTEGER) AS {c}" for c in CODE_LIST)
    + " FROM preselected"
)
FAULT_ARRIVAL_LAG_SQL = _with(PARSED) + """
SELECT CAST(fault_ts AS DATE) AS fault_day, count(*) AS rows,
       count(*) FILTER (WHERE lag >= 24) AS late_1d, count(*) FILTER (WHERE lag >= 168) AS late_7d,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_hours
FROM (SELECT fault_ts, (epoch_us(received_at) - epoch_us(fault_ts)) / 3600000000.0 AS lag
      FROM parsed WHERE fault_ts IS NOT NULL)
GROUP BY 1"""
FAULT_CODE_TREND_SQL = _with(PARSED) + f"""
SELECT f.model_mjr, p.week_start, p.spn, count(*) AS trucks, sum(p.records) AS faults
FROM (SELECT vin, CAST(date_trunc('week', fault_ts) AS DATE) AS week_start, spn, count(*) AS records
      FROM parsed WHERE spn IN ({CODES}) AND fault_ts IS NOT NULL GROUP BY ALL) p
LEFT JOIN (SELECT vin, min(substr(mdl_7_cd, 1, 2)) AS model_mjr FROM trucks GROUP BY vin) f ON p.vin = f.vin
GROUP BY ALL"""
FAULT_FILTER_FUNNEL_SQL = _with(*COHORT_CTES, PARSED, WATCHED, ANCHORED) + f"""
, flags AS (
  SELECT cohort, vin,
    fault_ts IS NOT NULL AND anchor IS NOT NULL AS p2,
    coalesce(t_diff > -105 AND t_diff < 0, false) AS p3,
    coalesce(device_description IN (SELECT device_description FROM telematics_devices), false) AS p4,
    CASE cohort WHEN 'healthy' THEN coalesce(odometer_miles < 180000, false)
                WHEN 'failed' THEN coalesce(odometer_miles >= 50000, false) ELSE true END AS p5,
    coalesce(fault_status IN ({STATUSES}), false) AS p6,
    coalesce(sa = '0', false) AS p7
  FROM anchored),
steps AS (
  SELECT cohort, vin, 1 AS step, 'watched' AS rule, true AS ok FROM flags
  UNION ALL SELECT cohort, vin, 2, 'parsed', p2 FROM flags
  UNION ALL SELECT cohort, vin, 3, 'window', p2 AND p3 FROM flags
  UNION ALL SELECT cohort, vin, 4, 'device', p2 AND p3 AND p4 FROM flags
  UNION ALL SELECT cohort, vin, 5, 'mileage', p2 AND p3 AND p4 AND p5 FROM flags
  UNION ALL SELECT cohort, vin, 6, 'status', p2 AND p3 AND p4 AND p5 AND p6 FROM flags
  UNION ALL SELECT cohort, vin, 7, 'source', p2 AND p3 AND p4 AND p5 AND p6 AND p7 FROM flags)
SELECT cohort, step, rule, count(*) FILTER (WHERE ok) AS rows, count(DISTINCT vin) FILTER (WHERE ok) AS trucks
FROM steps GROUP BY cohort, step, rule"""

FEATURE_TABLE_SQL = _with(*FEATURE_CTES) + "SELECT * FROM features"
DECAYED_FAULT_COUNTS_SQL = _with(*FEATURE_CTES) + "SELECT * FROM counts"
FAULT_DAY_PAIRS_SQL = _with(*FEATURE_CTES) + "SELECT * FROM pairs"

SOURCES = ["trucks", "warranty_claims", "fault_events", "engine_cells", "backpressure_bins", "daily_usage",
           "fleet_owners"]
DISTINCT_TRUCKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, count(*) AS rows, count(DISTINCT vin) AS trucks FROM {t}" for t in SOURCES
)
APPROX_DISTINCT_TRUCKS_SQL = "SELECT dte, count(*) AS rows, count(DISTINCT vin) AS trucks FROM engine_cells GROUP BY dte"

INPUT_QUALITY_REPORT_SQL = _with(PARSED) + f"""
SELECT 'fault_events' AS source, c.check, c.failing, (SELECT count(*) FROM fault_events) AS rows
FROM (
  SELECT 'time_unreadable' AS check, count(*) FILTER (WHERE fault_ts IS NULL) AS failing FROM parsed
  UNION ALL SELECT 'code_unwatched', count(*) FILTER (WHERE spn IS NULL OR spn NOT IN ({CODES})) FROM fault_events
  UNION ALL SELECT 'device_unlisted', count(*) FILTER (WHERE device_description IS NULL OR device_description NOT IN
      (SELECT device_description FROM telematics_devices WHERE device_description IS NOT NULL)) FROM fault_events
  UNION ALL SELECT 'status_invalid', count(*) FILTER (WHERE fault_status IS NULL OR fault_status NOT IN ({STATUSES}))
      FROM fault_events
  UNION ALL SELECT 'sa_not_engine', count(*) FILTER (WHERE sa IS NULL OR sa <> '0') FROM fault_events) c
UNION ALL
SELECT 'engine_cells', 'out_of_range', count(*) FILTER (WHERE NOT coalesce(engine_speed_rpm_bin > 900
    AND engine_torque_pct > 0 AND engine_torque_pct <= 120 AND avg_hp > 0 AND avg_hp < 400, false)), count(*)
FROM engine_cells
UNION ALL
SELECT 'backpressure_bins', 'out_of_range', count(*) FILTER (WHERE bp_bin IS NULL OR bp_bin >= 400
    OR counts IS NULL OR try_strptime(dte, '%Y-%m-%d') IS NULL), count(*) FROM backpressure_bins
UNION ALL
SELECT 'daily_usage', 'miles_null', count(*) FILTER (WHERE miles IS NULL), count(*) FROM daily_usage
UNION ALL
SELECT 'daily_usage', 'miles_negative', count(*) FILTER (WHERE miles < 0), count(*) FROM daily_usage
UNION ALL
SELECT 'warranty_claims', 'mode_unqualified', count(*) FILTER (WHERE failure_mode IS NULL
    OR failure_mode NOT IN ({MODES})), count(*) FROM warranty_claims
UNION ALL
SELECT 'warranty_claims', 'date_null', count(*) FILTER (WHERE fail_date IS NULL), count(*) FROM warranty_claims
UNION ALL
SELECT 'trucks', 'build_date_null', count(*) FILTER (WHERE trk_build_date IS NULL), count(*) FROM trucks"""

TELEMETRY_COVERAGE_SQL = _with(*FEATURE_CTES) + """
SELECT c.cohort, count(*) AS trucks,
       count(*) FILTER (WHERE c.vin IN (SELECT vin FROM telemetry)) AS with_telemetry,
       count(*) FILTER (WHERE c.vin IN (SELECT vin FROM features)) AS with_features,
       coalesce(sum((SELECT count(*) FROM features f WHERE f.vin = c.vin)), 0) AS feature_rows
FROM cohorts c GROUP BY c.cohort"""

SCORING_STANDIN = """scoring_standin AS (
  SELECT vin, day, max(bp3 + bp4) AS prob, max(miles) AS miles
  FROM features WHERE cohort = 'scoring' GROUP BY vin, day)"""
LABELLED_STANDIN = """labelled_standin AS (
  SELECT vin, day, max(bp3 + bp4) AS prob, max(CASE WHEN cohort = 'failed' THEN 1 ELSE 0 END) AS label
  FROM features WHERE cohort IN ('failed', 'healthy') GROUP BY vin, day)"""
EWMA = """numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY day) AS r FROM scoring_standin),
ewma AS (
  SELECT a.vin, a.day, a.prob, a.miles, a.r,
         sum(pow(0.75, a.r - b.r) * b.prob) / sum(pow(0.75, a.r - b.r)) AS ewma
  FROM numbered a JOIN numbered b ON a.vin = b.vin AND b.r <= a.r
  GROUP BY a.vin, a.day, a.prob, a.miles, a.r)"""
LATEST = """latest AS (
  SELECT vin,
         avg(ewma) FILTER (WHERE r > n - 3) AS prob,
         max(day) AS last_day,
         arg_max_null(miles, day) AS miles,
         count(*) AS rows
  FROM (SELECT *, count(*) OVER (PARTITION BY vin) AS n FROM ewma) GROUP BY vin)"""
STANDIN_CTES = FEATURE_CTES + (SCORING_STANDIN, LABELLED_STANDIN)

ROLLING_MEAN_LABELS_SQL = _with(*STANDIN_CTES) + """
SELECT vin, day, prob, mean7, CAST(round_even(mean7, 0) AS INTEGER) AS label FROM (
  SELECT vin, day, prob,
         avg(prob) OVER (PARTITION BY vin ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean7
  FROM scoring_standin)"""
EWMA_SCORES_SQL = _with(*STANDIN_CTES, EWMA) + "SELECT vin, day, prob, ewma FROM ewma"
LATEST_RISK_PER_TRUCK_SQL = _with(*STANDIN_CTES, EWMA, LATEST) + "SELECT * FROM latest"
RISK_ALERTS_SQL = _with(*STANDIN_CTES, EWMA, LATEST) + "SELECT vin, prob, miles FROM latest WHERE prob >= 0.8"

CELLS = "(VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(label, prediction)"
CONFUSION_MATRIX_SQL = _with(*STANDIN_CTES) + f"""
SELECT g.label, g.prediction, count(s.vin) AS rows
FROM {CELLS}
LEFT JOIN (SELECT vin, label, CAST(prob > 0.5 AS INTEGER) AS prediction FROM labelled_standin) s
  ON s.label = g.label AND s.prediction = g.prediction
GROUP BY g.label, g.prediction"""
CLASSIFICATION_REPORT_SQL = _with(*STANDIN_CTES) + """
, s AS (SELECT label, CAST(prob > 0.5 AS INTEGER) AS prediction FROM labelled_standin),
per AS (
  SELECT c AS cls,
    (SELECT count(*) FROM s WHERE prediction = c AND label = c) AS tp,
    (SELECT count(*) FROM s WHERE prediction = c) AS pred,
    (SELECT count(*) FROM s WHERE label = c) AS support
  FROM (VALUES (0), (1)) AS v(c)),
m AS (
  SELECT cls, CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r, support FROM per),
mf AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS ok FROM s)
SELECT CAST(cls AS VARCHAR) AS name, p AS precision, r AS recall, f AS f1, support FROM mf
UNION ALL SELECT 'accuracy', a, a, a, n FROM (SELECT CASE WHEN n = 0 THEN 0.0 ELSE ok / n END AS a, n FROM tot)
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), (SELECT n FROM tot) FROM mf
UNION ALL SELECT 'weighted avg',
  coalesce(sum(p * support) / nullif(sum(support), 0), 0), coalesce(sum(r * support) / nullif(sum(support), 0), 0),
  coalesce(sum(f * support) / nullif(sum(support), 0), 0), (SELECT n FROM tot) FROM mf"""
SMOOTHED_EVALUATION_SQL = _with(*STANDIN_CTES) + f"""
, preds AS (
  SELECT 'raw' AS mode, label, CAST(prob > 0.5 AS INTEGER) AS prediction FROM labelled_standin
  UNION ALL
  SELECT 'smoothed', label, CAST(round_even(avg(prob) OVER (PARTITION BY vin ORDER BY day
      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS INTEGER) FROM labelled_standin)
SELECT m.mode, g.label, g.prediction, count(p.mode) AS rows
FROM (VALUES ('raw'), ('smoothed')) AS m(mode) JOIN {CELLS} ON true
LEFT JOIN preds p ON p.mode = m.mode AND p.label = g.label AND p.prediction = g.prediction
GROUP BY m.mode, g.label, g.prediction"""
PROBABILITY_HISTOGRAM_SQL = _with(*STANDIN_CTES) + """
, rows_ AS (
  SELECT CAST(label AS VARCHAR) AS grp, prob, 0.0 AS lo, 1.0 AS hi FROM labelled_standin
  UNION ALL
  SELECT 'scoring', prob,
         CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END, CASE WHEN mn = mx THEN mn + 0.5 ELSE mx END
  FROM scoring_standin, (SELECT min(prob) AS mn, max(prob) AS mx FROM scoring_standin)),
groups AS (SELECT grp, count(*) AS n, min(lo) AS lo, min(hi) AS hi FROM rows_ GROUP BY grp),
grid AS (SELECT g.*, b.bin FROM groups g, range(1, 11) AS b(bin)),
binned AS (
  SELECT grp, least(CAST(floor((prob - lo) * 10 / (hi - lo)) AS INTEGER) + 1, 10) AS bin
  FROM rows_ WHERE prob >= lo AND prob <= hi)
SELECT g.grp AS "group", CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lower,
       g.lo + g.bin * (g.hi - g.lo) / 10 AS upper, count(b.grp) AS rows,
       CASE WHEN g.grp <> 'scoring' THEN count(b.grp) / (g.n * (g.hi - g.lo) / 10) END AS density
FROM grid g LEFT JOIN binned b ON b.grp = g.grp AND b.bin = g.bin
GROUP BY g.grp, g.bin, g.lo, g.hi, g.n"""

STREAM_FAULT_INGEST_SQL = _with(PARSED) + (
    "SELECT *, CAST(fault_ts AS DATE) AS fault_day FROM parsed WHERE fault_ts IS NOT NULL")
STREAM_WATCHED_FAULT_COUNTS_SQL = _with(PARSED) + f"""
SELECT vin, CAST(fault_ts AS DATE) AS fault_day, spn, count(*) AS faults, max(received_at) AS last_received
FROM parsed WHERE fault_ts IS NOT NULL AND spn IN ({CODES}) GROUP BY 1, 2, 3"""
MERGE_CLAIM_UPDATES_SQL = _with(QUALIFYING) + """
SELECT vin, arg_max_null(fail_date, claim_seq) AS fail_date, max(claim_seq) AS claim_seq
FROM qualifying WHERE vin IS NOT NULL GROUP BY vin"""

PUBLISH_FLEET_RISK_TABLE_SQL = _with(*STANDIN_CTES, EWMA, LATEST) + """
SELECT l.vin, f.fleetname, l.prob, l.miles
FROM latest l JOIN fleet_owners f ON l.vin = f.vin WHERE l.prob >= 0.8"""
ALERTS_PER_FLEET_SQL = _with(*STANDIN_CTES, EWMA, LATEST) + """
SELECT f.fleetname, count(DISTINCT l.vin) AS trucks, max(l.prob) AS max_prob
FROM latest l JOIN fleet_owners f ON l.vin = f.vin WHERE l.prob >= 0.8 GROUP BY f.fleetname"""

M1 = ["miles", "hours", "bp0", "bp1", "bp2", "bp3", "bp4", "tq0", "tq1", "tq2", "tq3", "tq4", *CODE_LIST]
TRAINING = f"""training AS (
  SELECT *, CASE WHEN cohort = 'failed' THEN 1 ELSE 0 END AS label, CAST(engine_hp AS VARCHAR) AS engine_hp_cat
  FROM features WHERE cohort IN ('failed', 'healthy') AND {' AND '.join(f'{c} IS NOT NULL' for c in M1)})"""
SCORING = "scoring AS (SELECT *, CAST(engine_hp AS VARCHAR) AS engine_hp_cat FROM features WHERE cohort = 'scoring')"
STATS = f"""stats AS (
  SELECT {', '.join(f'median({c}) AS med_{c}, avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}' for c in M1)}
  FROM training)"""
MODEL_CTES = FEATURE_CTES + (TRAINING, SCORING, STATS)
FEATURE_NAMES = [
    "vin", "day", "cohort", "t_diff", "bp0", "bp1", "bp2", "bp3", "bp4", "tq0", "tq1", "tq2", "tq3", "tq4",
    "hp0", "hp1", "hp2", "hp3", "hp4", "miles", "hours", "mdl_7_cd", "model_mjr", "engine_hp", "trans_fwd_gears",
    "def_tanks_gallons", *CODE_LIST,
]


def _impute(c: str) -> str:
    return f"coalesce(CAST(s.{c} AS DOUBLE), st.med_{c})"


def _scale(c: str) -> str:
    return f"({_impute(c)} - st.mean_{c}) / CASE WHEN coalesce(st.sd_{c}, 0) = 0 THEN 1 ELSE st.sd_{c} END"


BALANCED_CLASS_WEIGHTS_SQL = _with(*MODEL_CTES) + """
SELECT label, count(*) AS rows,
       (SELECT count(*) FROM training) / ((SELECT count(DISTINCT label) FROM training) * count(*)) AS weight
FROM training GROUP BY label"""
MEDIAN_IMPUTE_SQL = _with(*MODEL_CTES) + "SELECT " + ", ".join(
    f"{_impute(c)} AS {c}" if c in M1 else f"s.{c}" for c in FEATURE_NAMES) + " FROM scoring s, stats st"
STANDARDIZE_FEATURES_SQL = _with(*MODEL_CTES) + "SELECT " + ", ".join(
    f"{_scale(c)} AS {c}" if c in M1 else f"s.{c}" for c in FEATURE_NAMES) + " FROM scoring s, stats st"
TRAINING_MODES = """modes AS (
  SELECT (SELECT model_mjr FROM training WHERE model_mjr IS NOT NULL GROUP BY model_mjr
          ORDER BY count(*) DESC, model_mjr LIMIT 1) AS mode_mjr,
         (SELECT engine_hp_cat FROM training WHERE engine_hp_cat IS NOT NULL GROUP BY engine_hp_cat
          ORDER BY count(*) DESC, engine_hp_cat LIMIT 1) AS mode_hp)"""
MODE_IMPUTE_SQL = _with(*MODEL_CTES, TRAINING_MODES) + "SELECT " + ", ".join(
    "coalesce(s.model_mjr, m.mode_mjr) AS model_mjr" if c == "model_mjr" else f"s.{c}" for c in FEATURE_NAMES
) + ", coalesce(s.engine_hp_cat, m.mode_hp) AS engine_hp_cat FROM scoring s, modes m"

SCREEN_FAULT_CODES_SQL = _with(*COHORT_CTES, PARSED, f"""reported AS (
  SELECT DISTINCT p.spn, c.cohort, p.vin
  FROM parsed p JOIN cohorts c ON p.vin = c.vin
  WHERE p.spn IS NOT NULL AND c.cohort IN ('failed', 'healthy')
    AND {_days('p.fault_ts', 'c.anchor')} > -105 AND {_days('p.fault_ts', 'c.anchor')} < 0
    AND device_description IN (SELECT device_description FROM telematics_devices)
    AND fault_status IN ({STATUSES}) AND sa = '0'
    AND CASE c.cohort WHEN 'healthy' THEN odometer_miles < 180000 ELSE odometer_miles >= 50000 END)""",
    """sizes AS (
  SELECT count(*) FILTER (WHERE cohort = 'failed') AS failed, count(*) FILTER (WHERE cohort = 'healthy') AS healthy
  FROM cohorts WHERE anchor IS NOT NULL)""",
    """counted AS (
  SELECT spn, count(*) FILTER (WHERE cohort = 'failed') AS failed_trucks, count(*) FILTER (WHERE cohort = 'healthy') AS healthy_trucks
  FROM reported GROUP BY spn)""",
    """shares AS (
  SELECT c.*, coalesce(failed_trucks / nullif(failed, 0), 0)::DOUBLE AS failed_share,
         coalesce(healthy_trucks / nullif(healthy, 0), 0)::DOUBLE AS healthy_share
  FROM counted c, sizes)""") + f"""
SELECT *, failed_share / nullif(healthy_share, 0) AS lift, spn IN ({CODES}) AS watched FROM shares"""

MISSPELT_FAILURE_MODES_SQL = _with(*COHORT_CTES, f"""modes AS (SELECT unnest([{MODES}]) AS likely_mode)""",
    """plain AS (
  SELECT *, translate(regexp_replace(failure_mode, '[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS letters
  FROM warranty_claims)""") + f"""
SELECT p.claim_seq, p.vin, p.failure_mode, m.likely_mode, c.cohort
FROM plain p JOIN modes m ON p.letters = lower(replace(m.likely_mode, ' ', '')) LEFT JOIN cohorts c ON p.vin = c.vin
WHERE p.failure_mode NOT IN ({MODES})"""

FORECAST_VALVE_FAILURES_SQL = _with(QUALIFYING, FAILED, """built AS (
  SELECT vin, min(trk_build_date) AS start, min(mdl_7_cd)[1:2] AS model_mjr FROM trucks GROUP BY vin)""",
    f"""lives AS (
  SELECT b.model_mjr, coalesce(f.fail_date <= {AS_OF}, false) AS fails,
         {_days(f"CASE WHEN f.fail_date <= {AS_OF} THEN f.fail_date ELSE {AS_OF} END", 'b.start')} AS age
  FROM built b LEFT JOIN failed f ON b.vin = f.vin
  WHERE b.start IS NOT NULL AND (f.vin IS NULL OR f.fail_date IS NOT NULL))""",
    """observed AS (SELECT * FROM lives WHERE age >= 0)""",
    """steps AS (
  SELECT d.model_mjr, d.age, 1 - count(*) FILTER (WHERE o.fails AND o.age = d.age) / count(*) AS kept
  FROM (SELECT DISTINCT model_mjr, age FROM observed WHERE fails) d
  JOIN observed o ON o.model_mjr IS NOT DISTINCT FROM d.model_mjr AND o.age >= d.age
  GROUP BY d.model_mjr, d.age)""",
    """points AS (
  SELECT o.model_mjr, o.age, o.trucks, m.month, coalesce(product(s.kept), 1) AS passed
  FROM (SELECT model_mjr, age, count(*) AS trucks FROM observed WHERE NOT fails GROUP BY ALL) o
  CROSS JOIN range(0, 7) m(month)
  LEFT JOIN steps s ON s.model_mjr IS NOT DISTINCT FROM o.model_mjr AND s.age <= o.age + 30 * m.month
  GROUP BY ALL)""") + """
SELECT a.model_mjr, b.month::INTEGER AS month, sum(a.trucks)::BIGINT AS trucks,
       sum(a.trucks * (p.passed - b.passed) / a.passed) AS expected_failures
FROM points a
JOIN points b ON b.model_mjr IS NOT DISTINCT FROM a.model_mjr AND b.age = a.age AND b.month > 0
JOIN points p ON p.model_mjr IS NOT DISTINCT FROM a.model_mjr AND p.age = a.age AND p.month = b.month - 1
WHERE a.month = 0 GROUP BY a.model_mjr, b.month"""

BUCKETED_TELEMETRY_SQL = DAILY_TELEMETRY_SQL
