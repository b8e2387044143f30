"""Reference SQL (DuckDB dialect) stating what each batch job returns.

The statements run over the stored tables registered as views under their
own names (payments, tx_stream, decision_log, scoring_runs, rule_sets,
column_contract). They are written for clarity, not speed, and serve as an
independent statement of the results in tests.
"""

from __future__ import annotations

from paysift.config import SWEEP_THRESHOLDS

# H: first arrival (lowest seq) of every transaction, cleaned.
STORED_HISTORY_CTE = """
h AS (
    SELECT tx_id, seq, event_time, user_id,
           coalesce(amount_usd, 0.0) AS amount_usd, country,
           coalesce(lat, 0.0) AS lat, coalesce(lon, 0.0) AS lon,
           CASE WHEN device_id IS NULL OR device_id = '' THEN 'unknown_device' ELSE device_id END AS device_id,
           CASE WHEN ip IS NULL OR ip = '' THEN '0.0.0.0' ELSE ip END AS ip,
           is_fraud, fraud_type
    FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS _rn FROM payments)
    WHERE _rn = 1
)"""

# Per-user state read before each H row.
USER_PRIOR_CTE = STORED_HISTORY_CTE + """,
u AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY seq) AS _urn,
           lag(lat) OVER (PARTITION BY user_id ORDER BY seq) AS _plat,
           lag(lon) OVER (PARTITION BY user_id ORDER BY seq) AS _plon,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY seq) AS _ptime,
           lag(country) OVER (PARTITION BY user_id ORDER BY seq) AS _pcountry,
           list(amount_usd) OVER (PARTITION BY user_id ORDER BY seq
                                  ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING) AS _recent,
           CAST(row_number() OVER (PARTITION BY user_id, device_id ORDER BY seq) = 1 AS INTEGER) AS is_new_device,
           CAST(row_number() OVER (PARTITION BY user_id, ip ORDER BY seq) = 1 AS INTEGER) AS is_new_ip
    FROM h
),
p AS (
    SELECT *,
           CASE WHEN _urn = 1 THEN lat ELSE _plat END AS prev_lat,
           CASE WHEN _urn = 1 THEN lon ELSE _plon END AS prev_lon,
           CASE WHEN _urn = 1 THEN event_time ELSE _ptime END AS prev_time,
           CASE WHEN _urn = 1 THEN country ELSE _pcountry END AS prev_country,
           CASE WHEN _urn = 1 THEN amount_usd
                ELSE list_reduce(_recent, lambda a, x: (a + x) / 2) END AS amount_level,
           CAST(coalesce(sum(is_new_device) OVER (PARTITION BY user_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS device_switch_count,
           CAST(coalesce(sum(is_new_ip) OVER (PARTITION BY user_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS ip_switch_count,
           sum(CAST(round(amount_usd * 100) AS HUGEINT)) OVER (PARTITION BY country ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _csum,
           count(*) OVER (PARTITION BY country ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _ccnt
    FROM u
),
g AS (
    SELECT *,
           6371.0 * (2 * atan2(sqrt(_a), sqrt(1 - _a))) AS _dist,
           greatest(abs(epoch_us(event_time) - epoch_us(prev_time)) / 1e6 / 3600.0, 0.0001) AS elapsed_hours,
           CASE WHEN _ccnt > 0 THEN _csum / (_ccnt * 100.0) ELSE amount_usd END AS _cmean
    FROM (SELECT *,
                 least(sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2)
                       + cos(radians(prev_lat)) * cos(radians(lat))
                         * (sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2)), 1.0) AS _a
          FROM p)
),
e AS (
    SELECT *,
           CASE WHEN amount_level > 0 THEN round(amount_usd / amount_level, 2) ELSE 1.0 END AS amount_ratio,
           round(_dist, 2) AS geo_distance,
           round(_dist / elapsed_hours, 2) AS geo_speed,
           CAST(_dist / elapsed_hours > 900 AS INTEGER) AS impossible_travel,
           CASE WHEN country IS NOT DISTINCT FROM prev_country THEN 0 ELSE 1 END AS country_change,
           CASE WHEN _ccnt > 0
                THEN sign(_csum) * ((2 * abs(_csum) * 100 + _ccnt * 100) // (2 * _ccnt * 100)) / 100.0
                ELSE round(amount_usd, 2) END AS country_avg_amount,
           CASE WHEN _ccnt > 0 AND _csum > 0
                THEN sign(round(amount_usd * 100))
                     * ((2 * abs(CAST(round(amount_usd * 100) AS HUGEINT)) * _ccnt * 100 + _csum) // (2 * _csum)) / 100.0
                ELSE 1.0 END AS user_country_ratio
    FROM g
)"""

ENRICHED_SELECT = """tx_id, seq, event_time, user_id, amount_usd, country, lat, lon, device_id, ip,
       is_fraud, fraud_type, amount_ratio, geo_distance, geo_speed, impossible_travel,
       is_new_device, is_new_ip, device_switch_count, ip_switch_count, country_change,
       country_avg_amount, user_country_ratio"""

RISK_SCORE_EXPR = """CAST(least(100,
           CASE WHEN geo_speed > 1050.0 THEN 70 ELSE 0 END
         + CASE WHEN amount_ratio > 3.0 THEN 20 ELSE 0 END
         + CASE WHEN is_new_device = 1 THEN 20 ELSE 0 END) AS INTEGER)"""

VERDICT_EXPR = """CASE WHEN risk_score >= 60 THEN 'BLOCK'
            WHEN risk_score >= 31 THEN 'CHALLENGE_OTP' ELSE 'ALLOW' END"""

CLEAN_PAYMENTS_SQL = """
SELECT tx_id, seq, coalesce(amount_usd, 0.0) AS amount_usd,
       coalesce(lat, 0.0) AS lat, coalesce(lon, 0.0) AS lon,
       CASE WHEN device_id IS NULL OR device_id = '' THEN 'unknown_device' ELSE device_id END AS device_id,
       CASE WHEN ip IS NULL OR ip = '' THEN '0.0.0.0' ELSE ip END AS ip
FROM payments"""

PREV_EVENT_SQL = f"WITH {USER_PRIOR_CTE} SELECT tx_id, prev_lat, prev_lon, prev_time, prev_country FROM e"

AMOUNT_FEATURES_SQL = f"WITH {USER_PRIOR_CTE} SELECT tx_id, amount_level, amount_ratio FROM e"

GEO_FEATURES_SQL = (f"WITH {USER_PRIOR_CTE} SELECT tx_id, geo_distance, elapsed_hours, geo_speed, "
                    "impossible_travel FROM e")

IDENTITY_FEATURES_SQL = (f"WITH {USER_PRIOR_CTE} SELECT tx_id, is_new_device, is_new_ip, "
                         "device_switch_count, ip_switch_count FROM e")

COUNTRY_CHANGE_SQL = f"WITH {USER_PRIOR_CTE} SELECT tx_id, country_change FROM e"

COUNTRY_FEATURES_SQL = f"WITH {USER_PRIOR_CTE} SELECT tx_id, country_avg_amount, user_country_ratio FROM e"

TX_ENRICHED_SQL = f"WITH {USER_PRIOR_CTE} SELECT {ENRICHED_SELECT} FROM e"

SCORED_CTE = USER_PRIOR_CTE + f""",
s AS (SELECT *, {RISK_SCORE_EXPR} AS risk_score FROM e)"""

TX_SCORED_SQL = f"WITH {SCORED_CTE} SELECT tx_id, risk_score, {VERDICT_EXPR} AS verdict FROM s"

RULE_HITS_SQL = f"""WITH {USER_PRIOR_CTE}
SELECT tx_id, geo_speed > 1050.0 AS speed_hit, amount_ratio > 3.0 AS amount_hit,
       is_new_device = 1 AS device_hit
FROM e"""

REASON_CODES_SQL = f"""WITH {SCORED_CTE}
SELECT tx_id, risk_score,
       list_filter([CASE WHEN geo_speed > 1050.0 THEN 'IMPOSSIBLE_TRAVEL' END,
                    CASE WHEN amount_ratio > 3.0 THEN 'AMOUNT_SPIKE' END,
                    CASE WHEN is_new_device = 1 THEN 'NEW_DEVICE' END], lambda x: x IS NOT NULL) AS reason_codes
FROM s"""

RULE_BASELINE_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT count(*) FILTER (WHERE is_fraud = 1 AND risk_score >= 60) AS tp,
             count(*) FILTER (WHERE is_fraud = 1 AND risk_score < 60) AS fn,
             count(*) FILTER (WHERE (is_fraud IS DISTINCT FROM 1) AND risk_score >= 60) AS fp
      FROM s)
SELECT CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       'v1.0' AS rule_version
FROM c"""

VERDICT_COUNTS_SQL = f"""WITH {SCORED_CTE}
SELECT {VERDICT_EXPR} AS verdict, count(*) AS transactions FROM s GROUP BY 1"""

USER_STATE_SQL = f"""WITH {USER_PRIOR_CTE}
SELECT user_id,
       arg_max(lat, seq) AS last_lat, arg_max(lon, seq) AS last_lon,
       arg_max(event_time, seq) AS last_time, arg_max({{'c': country}}, seq).c AS last_country,
       arg_max((amount_level + amount_usd) / 2, seq) AS avg_amount,
       list(device_id ORDER BY seq) FILTER (WHERE is_new_device = 1) AS devices,
       list(ip ORDER BY seq) FILTER (WHERE is_new_ip = 1) AS ips,
       CAST(sum(is_new_device) AS BIGINT) AS device_switch_count,
       CAST(sum(is_new_ip) AS BIGINT) AS ip_switch_count
FROM e GROUP BY user_id"""

COUNTRY_STATE_SQL = f"""WITH {STORED_HISTORY_CTE}
SELECT country, sum(CAST(round(amount_usd * 100) AS HUGEINT)) / 100.0 AS total_amount, count(*) AS tx_count
FROM h GROUP BY country"""

# Evaluation pairs: a run's decisions joined to the latest stored version.
PAIRS_CTE = """
latest AS (
    SELECT tx_id, arg_max({'f': is_fraud, 'a': amount_usd, 't': fraud_type}, seq) AS r
    FROM payments GROUP BY tx_id
),
pairs AS (
    SELECT d.tx_id, d.run_id, l.r.f AS y_true, CAST(coalesce(d.risk_score, 0) AS INTEGER) AS risk_score,
           coalesce(l.r.a, 0.0) AS amount, l.r.t AS fraud_type
    FROM decision_log d JOIN latest l ON d.tx_id = l.tx_id
)"""

EVAL_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT tx_id, y_true, risk_score, amount FROM pairs WHERE run_id = 2002"""


def _metrics_select(t: str) -> str:
    return f"""CAST({t} AS INTEGER) AS threshold, TP, FP, TN, FN,
       CASE WHEN TP + FP > 0 THEN round(TP / (TP + FP), 4) ELSE 0.0 END AS precision,
       CASE WHEN TP + FN > 0 THEN round(TP / (TP + FN), 4) ELSE 0.0 END AS recall,
       CASE WHEN FP + TN > 0 THEN round(FP / (FP + TN), 4) ELSE 0.0 END AS false_positive_rate,
       CASE WHEN FN + TP > 0 THEN round(FN / (FN + TP), 4) ELSE 0.0 END AS false_negative_rate,
       round((TP + FN) / n, 4) AS fraud_rate,
       round((TP + FP) / n, 4) AS alert_rate,
       round(loss, 2) AS expected_loss_usd,
       round(FP * 2.0, 2) AS review_cost_usd,
       round(loss + FP * 2.0, 2) AS total_cost_usd"""


def _cells(t: str, src: str = "pairs") -> str:
    return f"""SELECT {t} AS t, count(*) AS n,
           count(*) FILTER (WHERE y_true = 1 AND risk_score >= {t}) AS TP,
           count(*) FILTER (WHERE y_true = 0 AND risk_score >= {t}) AS FP,
           count(*) FILTER (WHERE y_true = 0 AND risk_score < {t}) AS TN,
           count(*) FILTER (WHERE y_true = 1 AND risk_score < {t}) AS FN,
           coalesce(sum(amount) FILTER (WHERE y_true = 1 AND risk_score < {t}), 0.0) AS loss
    FROM {src}"""


SWEEP_CTE = PAIRS_CTE + """,
run AS (SELECT * FROM pairs WHERE run_id = 2002),
cells AS (
""" + "\n    UNION ALL\n".join(_cells(str(t), "run") for t in SWEEP_THRESHOLDS) + """
),
sweep AS (SELECT """ + _metrics_select("t") + """ FROM cells WHERE n > 0)"""

THRESHOLD_SWEEP_SQL = f"WITH {SWEEP_CTE} SELECT * FROM sweep"

BEST_THRESHOLD_SQL = f"""WITH {SWEEP_CTE}
SELECT * FROM sweep ORDER BY total_cost_usd, threshold LIMIT 1"""

THRESHOLD_PAIR_SQL = f"""WITH {SWEEP_CTE}
SELECT threshold AS high_risk_threshold,
       CAST(trunc(threshold * 0.7::DOUBLE) AS INTEGER) AS medium_risk_threshold
FROM sweep ORDER BY total_cost_usd, threshold LIMIT 1"""

THRESHOLD_TUNE_SQL = f"""WITH {SWEEP_CTE}
SELECT threshold AS high_risk_threshold,
       CAST(trunc(threshold * 0.7::DOUBLE) AS INTEGER) AS medium_risk_threshold, total_cost_usd
FROM sweep ORDER BY total_cost_usd, threshold LIMIT 1"""

LOSS_BY_FRAUD_TYPE_SQL = f"""WITH {PAIRS_CTE}
SELECT fraud_type, count(*) AS frauds,
       count(*) FILTER (WHERE risk_score >= 60) AS caught,
       count(*) FILTER (WHERE risk_score < 60) AS missed,
       round(coalesce(sum(amount) FILTER (WHERE risk_score < 60), 0.0), 2) AS missed_amount_usd,
       count(*) FILTER (WHERE risk_score >= 60) / count(*) AS recall
FROM pairs WHERE run_id = 2002 AND y_true = 1 GROUP BY fraud_type"""


def _grid_rows() -> str:
    parts = []
    for high in SWEEP_THRESHOLDS:
        for medium in range(20, high, 5):
            parts.append(f"""SELECT {high} AS high, {medium} AS medium,
           round(coalesce(sum(amount) FILTER (WHERE y_true = 1 AND risk_score < {high}), 0.0)
                 + 2.0 * count(*) FILTER (WHERE y_true = 0 AND risk_score >= {high}), 2) AS total_cost_usd,
           count(*) FILTER (WHERE risk_score >= {high}) AS blocked,
           count(*) FILTER (WHERE risk_score >= {medium} AND risk_score < {high}) AS challenged,
           count(*) FILTER (WHERE risk_score >= {medium} AND risk_score < {high}) / count(*) AS challenge_rate,
           count(*) AS n
    FROM run""")
    return "\n    UNION ALL\n".join(parts)


CUTOFF_GRID_SQL = f"""WITH {PAIRS_CTE},
run AS (SELECT * FROM pairs WHERE run_id = 2002),
grid AS (
{_grid_rows()}
)
SELECT high, medium, total_cost_usd, blocked, challenged, challenge_rate FROM grid WHERE n > 0"""

EVALUATE_RUN_SQL = f"""WITH {PAIRS_CTE},
run AS (SELECT * FROM pairs WHERE run_id = 2002),
cells AS ({_cells("60", "run")})
SELECT r.run_id, r.experiment_name, r.rule_version, r.run_number,
       CAST(60 AS INTEGER) AS threshold,
       CASE WHEN n > 0 THEN TP END AS TP, CASE WHEN n > 0 THEN FP END AS FP,
       CASE WHEN n > 0 THEN TN END AS TN, CASE WHEN n > 0 THEN FN END AS FN,
       CASE WHEN n > 0 THEN CASE WHEN TP + FP > 0 THEN round(TP / (TP + FP), 4) ELSE 0.0 END END AS precision,
       CASE WHEN n > 0 THEN CASE WHEN TP + FN > 0 THEN round(TP / (TP + FN), 4) ELSE 0.0 END END AS recall,
       CASE WHEN n > 0 THEN CASE WHEN FP + TN > 0 THEN round(FP / (FP + TN), 4) ELSE 0.0 END END AS false_positive_rate,
       CASE WHEN n > 0 THEN CASE WHEN FN + TP > 0 THEN round(FN / (FN + TP), 4) ELSE 0.0 END END AS false_negative_rate,
       CASE WHEN n > 0 THEN round((TP + FN) / n, 4) END AS fraud_rate,
       CASE WHEN n > 0 THEN round((TP + FP) / n, 4) END AS alert_rate,
       CASE WHEN n > 0 THEN round(loss, 2) END AS expected_loss_usd,
       CASE WHEN n > 0 THEN round(FP * 2.0, 2) END AS review_cost_usd,
       CASE WHEN n > 0 THEN round(loss + FP * 2.0, 2) END AS total_cost_usd,
       CASE WHEN n > 0 THEN NULL ELSE 'No matching data between features and scoring' END AS error
FROM scoring_runs r JOIN cells ON r.run_id = 2002"""

RUN_SCORECARD_SQL = f"""WITH {PAIRS_CTE},
t AS (SELECT p.*, r.high_risk_threshold AS thr FROM pairs p JOIN scoring_runs r ON p.run_id = r.run_id),
cells AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE y_true = 1 AND risk_score >= thr) AS TP,
           count(*) FILTER (WHERE y_true = 0 AND risk_score >= thr) AS FP,
           count(*) FILTER (WHERE y_true = 0 AND risk_score < thr) AS TN,
           count(*) FILTER (WHERE y_true = 1 AND risk_score < thr) AS FN,
           coalesce(sum(amount) FILTER (WHERE y_true = 1 AND risk_score < thr), 0.0) AS loss
    FROM t GROUP BY run_id
)
SELECT r.run_id, r.rule_version, CAST(r.high_risk_threshold AS INTEGER) AS threshold,
       c.TP, c.FP, c.TN, c.FN,
       CASE WHEN c.n > 0 THEN CASE WHEN TP + FP > 0 THEN round(TP / (TP + FP), 4) ELSE 0.0 END END AS precision,
       CASE WHEN c.n > 0 THEN CASE WHEN TP + FN > 0 THEN round(TP / (TP + FN), 4) ELSE 0.0 END END AS recall,
       CASE WHEN c.n > 0 THEN CASE WHEN FP + TN > 0 THEN round(FP / (FP + TN), 4) ELSE 0.0 END END AS false_positive_rate,
       CASE WHEN c.n > 0 THEN CASE WHEN FN + TP > 0 THEN round(FN / (FN + TP), 4) ELSE 0.0 END END AS false_negative_rate,
       CASE WHEN c.n > 0 THEN round((TP + FN) / c.n, 4) END AS fraud_rate,
       CASE WHEN c.n > 0 THEN round((TP + FP) / c.n, 4) END AS alert_rate,
       CASE WHEN c.n > 0 THEN round(loss, 2) END AS expected_loss_usd,
       CASE WHEN c.n > 0 THEN round(FP * 2.0, 2) END AS review_cost_usd,
       CASE WHEN c.n > 0 THEN round(loss + FP * 2.0, 2) END AS total_cost_usd,
       CASE WHEN c.n > 0 THEN NULL ELSE 'No matching data between features and scoring' END AS error
FROM scoring_runs r LEFT JOIN cells c ON r.run_id = c.run_id"""

VERDICT_MIX_SQL = """
SELECT run_id, verdict, count(*) AS decisions,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM decision_log GROUP BY run_id, verdict"""

SCORE_DISTRIBUTION_SQL = """
SELECT run_id, CAST(to_timestamp(epoch_us(decided_at) / 1e6) AT TIME ZONE 'UTC' AS DATE) AS day,
       risk_score, count(*) AS decisions
FROM decision_log GROUP BY ALL"""

MATCH_COUNTS_SQL = """
WITH ids AS (SELECT DISTINCT tx_id FROM payments)
SELECT d.run_id, count(*) AS decisions, count(i.tx_id) AS matched,
       count(*) - count(i.tx_id) AS unmatched, (SELECT count(*) FROM ids) AS features
FROM decision_log d LEFT JOIN ids i ON d.tx_id = i.tx_id GROUP BY d.run_id"""

VERDICT_SHIFT_SQL = f"""WITH {SCORED_CTE}
SELECT d.verdict AS logged_verdict, {VERDICT_EXPR.replace('risk_score', 's.risk_score')} AS new_verdict,
       count(*) AS decisions
FROM decision_log d JOIN s ON d.tx_id = s.tx_id
WHERE d.run_id = 2002 GROUP BY ALL"""

EFFECTIVE_RULES_SQL = """
SELECT rule_version, experiment_name,
       coalesce(CAST(geo_speed_limit AS DOUBLE), 900.0) AS geo_speed_limit,
       coalesce(CAST(amount_ratio_limit AS DOUBLE), 5.0) AS amount_ratio_limit,
       CAST(coalesce(w_impossible_travel, 0) AS INTEGER) AS w_impossible_travel,
       CAST(coalesce(w_new_device, 0) AS INTEGER) AS w_new_device,
       CAST(coalesce(w_high_risk_merchant, 0) AS INTEGER) AS w_high_risk_merchant
FROM rule_sets"""

NEXT_RUN_NUMBER_SQL = """
WITH wanted AS (
    SELECT DISTINCT replace(experiment_name, ' ', '_') AS experiment, replace(rule_version, '.', '_') AS version
    FROM (SELECT DISTINCT experiment_name, rule_version FROM rule_sets)
),
done AS (
    SELECT replace(experiment_name, ' ', '_') AS experiment, replace(rule_version, '.', '_') AS version,
           max(run_number) AS last
    FROM scoring_runs GROUP BY 1, 2
)
SELECT w.experiment, w.version, CAST(coalesce(d.last, 0) + 1 AS INTEGER) AS next_run_number
FROM wanted w LEFT JOIN done d ON w.experiment = d.experiment AND w.version = d.version"""

# Name of each job -> its reference statement.
_CODES = """list_filter([CASE WHEN geo_speed > 1050 THEN 'IMPOSSIBLE_TRAVEL' END, CASE WHEN amount_ratio > 3 THEN 'AMOUNT_SPIKE' END,
       CASE WHEN is_new_device = 1 THEN 'NEW_DEVICE' END], lambda x: x IS NOT NULL)"""

ALERT_CASES_SQL = f"""WITH {SCORED_CTE},
alerts AS (SELECT user_id, seq, event_time, amount_usd, risk_score, {_CODES} AS codes FROM s WHERE risk_score >= 31),
begun AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
          FROM alerts WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS case_number FROM begun)
SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alerts,
       count(*) FILTER (WHERE risk_score >= 60) AS blocked, round(sum(amount_usd), 2) AS amount_usd,
       list_sort(list_distinct(flatten(list(codes)))) AS reason_codes
FROM numbered GROUP BY user_id, case_number"""

COST_BASED_VERDICTS_SQL = f"""WITH {SCORED_CTE}, {PAIRS_CTE},
labelled AS (SELECT * FROM pairs WHERE run_id = 2002 AND y_true IN (0, 1)),
shares AS (SELECT risk_score, avg(y_true) AS share FROM labelled GROUP BY risk_score),
losses AS (SELECT s.tx_id, CAST(s.risk_score AS INTEGER) AS risk_score,
                  coalesce(share, (SELECT avg(y_true) FROM labelled), 0.0) AS fraud_share, amount_usd
           FROM s LEFT JOIN shares ON s.risk_score = shares.risk_score)
SELECT tx_id, risk_score, fraud_share, round(fraud_share * amount_usd, 6) AS expected_loss_usd,
       NOT isnan(amount_usd) AND round(fraud_share * amount_usd, 6) > 2.0 AS flagged
FROM losses"""

THRESHOLD_SWEEP_BY_RUN_SQL = f"""WITH {PAIRS_CTE},
thresholds AS (SELECT unnest(range(30, 91, 5)) AS t),
cells AS (
    SELECT run_id, t, count(*) AS n,
           count(*) FILTER (WHERE y_true = 1 AND risk_score >= t) AS TP, count(*) FILTER (WHERE y_true = 0 AND risk_score >= t) AS FP,
           count(*) FILTER (WHERE y_true = 0 AND risk_score < t) AS TN, count(*) FILTER (WHERE y_true = 1 AND risk_score < t) AS FN,
           coalesce(sum(amount) FILTER (WHERE y_true = 1 AND risk_score < t), 0.0) AS loss
    FROM pairs, thresholds WHERE y_true IN (0, 1) GROUP BY run_id, t)
SELECT run_id, {_metrics_select("t")} FROM cells"""

TUNED_SCORING_SQL = f"""WITH {SCORED_CTE}, {SWEEP_CTE},
best AS (SELECT threshold FROM sweep ORDER BY total_cost_usd, threshold LIMIT 1),
pair AS (SELECT coalesce(max(threshold), 80) AS high, coalesce(max(CAST(trunc(threshold * 0.7::DOUBLE) AS INTEGER)), 50) AS medium FROM best)
SELECT tx_id, CAST(risk_score AS INTEGER) AS risk_score,
       CASE WHEN risk_score >= high THEN 'BLOCK' WHEN risk_score >= medium THEN 'CHALLENGE_OTP' ELSE 'ALLOW' END AS verdict,
       high AS high_risk_threshold, medium AS medium_risk_threshold
FROM s, pair"""

_USES_CTE = """
uses AS (
    SELECT DISTINCT device_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id
    FROM (SELECT tx_id, user_id, device_id, event_time, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS rn FROM payments
          UNION ALL
          SELECT tx_id, user_id, device_id, event_time, row_number() OVER (PARTITION BY tx_id ORDER BY seq) FROM wallet_payments)
    WHERE rn = 1 AND device_id NOT IN ('', 'unknown_device')),
shared AS (SELECT * FROM uses WHERE (device_id, day) IN (SELECT (device_id, day) FROM uses GROUP BY device_id, day HAVING count(*) >= 3)),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM shared a JOIN shared b ON a.device_id = b.device_id AND a.day = b.day)"""

MULE_RINGS_SQL = f"""WITH RECURSIVE {_USES_CTE},
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
rings AS (SELECT a AS user_id, min(b) AS ring_id FROM reach GROUP BY a)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS accounts,
       (SELECT count(DISTINCT device_id) FROM shared JOIN rings r ON shared.user_id = r.user_id WHERE r.ring_id = rings.ring_id) AS devices
FROM rings"""

_LATEST_CTE = """
latest AS (SELECT tx_id, user_id, is_fraud, fraud_type, CASE WHEN amount_usd IS NULL OR isnan(amount_usd) THEN 0.0 ELSE amount_usd END AS amount
           FROM payments QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq DESC) = 1)"""

ATTACK_LOSSES_SQL = f"""WITH {SCORED_CTE}, {_LATEST_CTE},
frauds AS (SELECT s.user_id, s.event_time, s.seq, s.risk_score >= 60 AS blocked, latest.amount, latest.fraud_type
           FROM s JOIN latest ON s.tx_id = latest.tx_id WHERE latest.is_fraud = 1),
begun AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
          FROM frauds WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS attack FROM begun),
known AS (SELECT *, min(event_time) FILTER (WHERE blocked) OVER (PARTITION BY user_id, attack) AS first_block FROM numbered)
SELECT user_id, min(event_time) AS attack_start, max(event_time) AS attack_end,
       list_sort(list_distinct(list(fraud_type))) AS fraud_types, count(*) AS frauds, round(sum(amount), 2) AS amount_usd,
       any_value(first_block) AS first_block, count(*) FILTER (WHERE first_block IS NULL OR event_time < first_block) AS passed,
       round(coalesce(sum(amount) FILTER (WHERE first_block IS NULL OR event_time < first_block), 0.0), 2) AS passed_amount_usd
FROM known GROUP BY user_id, attack"""

CHALLENGER_TEST_SQL = f"""WITH {_LATEST_CTE},
newest AS (SELECT d.run_id, d.tx_id, coalesce(risk_score, 0) >= high_risk_threshold AS flagged
           FROM decision_log d JOIN scoring_runs r ON d.run_id = r.run_id
           QUALIFY row_number() OVER (PARTITION BY d.run_id, d.tx_id ORDER BY decided_at DESC, coalesce(risk_score, 0) DESC) = 1),
costs AS (SELECT run_id, n.tx_id, user_id, CASE WHEN is_fraud = 1 AND NOT flagged THEN amount WHEN is_fraud = 0 AND flagged THEN 2.0 ELSE 0.0 END AS cost
          FROM newest n JOIN latest ON n.tx_id = latest.tx_id WHERE is_fraud IN (0, 1)),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.user_id, a.cost AS cost_a, b.cost AS cost_b
          FROM costs a JOIN costs b ON a.tx_id = b.tx_id AND a.run_id < b.run_id),
means AS (SELECT *, avg(cost_b - cost_a) OVER (PARTITION BY run_a, run_b) AS m FROM pairs),
accounts AS (SELECT run_a, run_b, any_value(m) AS m, count(*) AS n, sum(cost_a) AS cost_a, sum(cost_b) AS cost_b, sum(cost_b - cost_a - m) AS s
             FROM means GROUP BY run_a, run_b, user_id),
tests AS (SELECT run_a, run_b, CAST(sum(n) AS BIGINT) AS payments, count(*) AS accounts, sum(cost_a) AS cost_a, sum(cost_b) AS cost_b,
                 any_value(m) AS m, CASE WHEN count(*) > 1 THEN sqrt(sum(s * s)) / sum(n) END AS error
          FROM accounts GROUP BY run_a, run_b)
SELECT run_a, run_b, payments, accounts, round(cost_a, 2) AS cost_a_usd, round(cost_b, 2) AS cost_b_usd, round(m, 6) AS mean_difference,
       round(error, 6) AS std_error, coalesce(abs(m) > 1.96 * error, false) AS significant
FROM tests"""

FRAUD_PROXIMITY_SQL = f"""WITH RECURSIVE {_USES_CTE}, {_LATEST_CTE},
frauds AS (SELECT DISTINCT user_id FROM latest WHERE is_fraud = 1),
reach AS (SELECT user_id, 0 AS hops, user_id AS fraud FROM frauds
          UNION
          SELECT links.b, hops + 1, fraud FROM reach JOIN links ON reach.user_id = links.a WHERE hops < 12 AND links.b NOT IN (SELECT user_id FROM frauds))
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops, arg_min(fraud, (hops, fraud)) AS nearest_fraud_account
FROM reach GROUP BY user_id"""

RULE_TUNING_SQL = f"""WITH {SCORED_CTE},
history AS (SELECT coalesce(geo_speed, 0) AS speed, coalesce(amount_ratio, 0) AS ratio, is_new_device = 1 AS device, is_fraud,
                   CASE WHEN isnan(amount_usd) THEN 0.0 ELSE amount_usd END AS amount FROM s WHERE is_fraud IN (0, 1)),
limits AS (SELECT 100.0::DOUBLE + 50 * i AS geo_speed_limit, 1.0::DOUBLE + 0.5 * j AS amount_ratio_limit FROM range(29) a(i), range(19) b(j)),
cells AS (SELECT geo_speed_limit, amount_ratio_limit, coalesce(speed > geo_speed_limit AND NOT isnan(speed), false) AS fast,
                 coalesce(ratio > amount_ratio_limit AND NOT isnan(ratio), false) AS large, coalesce(device, false) AS fresh,
                 count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) FILTER (WHERE is_fraud = 0) AS others,
                 coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) AS amount
          FROM limits LEFT JOIN history ON true GROUP BY ALL),
weights AS (SELECT 10 * i AS w_impossible_travel, 10 * j AS w_new_device, 10 * k AS w_high_risk_merchant FROM range(11) a(i), range(11) b(j), range(11) c(k)),
tried AS (SELECT geo_speed_limit, amount_ratio_limit, w_impossible_travel, w_new_device, w_high_risk_merchant,
                 fast::INT * w_impossible_travel + fresh::INT * w_new_device + large::INT * w_high_risk_merchant >= 60 AS flagged, frauds, others, amount
          FROM cells, weights),
costs AS (SELECT geo_speed_limit, amount_ratio_limit, w_impossible_travel, w_new_device, w_high_risk_merchant,
                 CAST(coalesce(sum(frauds) FILTER (WHERE flagged), 0) AS BIGINT) AS TP, CAST(coalesce(sum(others) FILTER (WHERE flagged), 0) AS BIGINT) AS FP,
                 round(coalesce(sum(amount) FILTER (WHERE NOT flagged), 0.0) + 2.0 * coalesce(sum(others) FILTER (WHERE flagged), 0), 2) AS total_cost_usd
          FROM tried GROUP BY ALL),
best AS (SELECT * FROM costs QUALIFY row_number() OVER (PARTITION BY geo_speed_limit, amount_ratio_limit
                                                        ORDER BY total_cost_usd, w_impossible_travel, w_new_device, w_high_risk_merchant) = 1)
SELECT *, row_number() OVER (ORDER BY total_cost_usd, geo_speed_limit, amount_ratio_limit) = 1 AS cheapest FROM best"""

REFERENCE_SQL = {
    "attack_losses": ATTACK_LOSSES_SQL,
    "challenger_test": CHALLENGER_TEST_SQL,
    "fraud_proximity": FRAUD_PROXIMITY_SQL,
    "rule_tuning": RULE_TUNING_SQL,
    "alert_cases": ALERT_CASES_SQL,
    "cost_based_verdicts": COST_BASED_VERDICTS_SQL,
    "threshold_sweep_by_run": THRESHOLD_SWEEP_BY_RUN_SQL,
    "tuned_scoring": TUNED_SCORING_SQL,
    "mule_rings": MULE_RINGS_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "prev_event": PREV_EVENT_SQL,
    "amount_features": AMOUNT_FEATURES_SQL,
    "geo_features": GEO_FEATURES_SQL,
    "identity_features": IDENTITY_FEATURES_SQL,
    "country_change": COUNTRY_CHANGE_SQL,
    "country_features": COUNTRY_FEATURES_SQL,
    "user_state": USER_STATE_SQL,
    "country_state": COUNTRY_STATE_SQL,
    "tx_enriched": TX_ENRICHED_SQL,
    "tx_scored": TX_SCORED_SQL,
    "rule_hits": RULE_HITS_SQL,
    "reason_codes": REASON_CODES_SQL,
    "rule_baseline": RULE_BASELINE_SQL,
    "verdict_counts": VERDICT_COUNTS_SQL,
    "eval_pairs": EVAL_PAIRS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "threshold_pair": THRESHOLD_PAIR_SQL,
    "threshold_tune": THRESHOLD_TUNE_SQL,
    "loss_by_fraud_type": LOSS_BY_FRAUD_TYPE_SQL,
    "cutoff_grid": CUTOFF_GRID_SQL,
    "evaluate_run": EVALUATE_RUN_SQL,
    "run_scorecard": RUN_SCORECARD_SQL,
    "verdict_mix": VERDICT_MIX_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "match_counts": MATCH_COUNTS_SQL,
    "verdict_shift": VERDICT_SHIFT_SQL,
    "effective_rules": EFFECTIVE_RULES_SQL,
    "next_run_number": NEXT_RUN_NUMBER_SQL,
}


# Stream messages decoded with the JSON functions of the SQL engine.
_JSON_FIELDS = ("tx_id", "timestamp", "user_id", "amount_usd", "country", "lat", "lon",
                "device_id", "ip", "is_fraud", "fraud_type")


def _json_kind_and_text() -> str:
    parts = []
    for f in _JSON_FIELDS:
        parts.append(f"CASE WHEN is_obj THEN try(json_type(data, '$.{f}')) END AS k_{f}")
        parts.append(f"CASE WHEN is_obj THEN try(data->>'$.{f}') END AS s_{f}")
    return ",\n           ".join(parts)


def _as_string(f: str) -> str:
    return f"CASE WHEN k_{f} = 'VARCHAR' THEN s_{f} END"


def _as_number(f: str) -> str:
    return (f"CASE WHEN k_{f} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s_{f} AS DOUBLE) "
            f"WHEN k_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(s_{f} AS DOUBLE) END")


def _as_integer(f: str) -> str:
    return (f"CASE WHEN k_{f} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_{f} AS INTEGER) "
            f"WHEN k_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST(s_{f} AS INTEGER) END")


_AS_TIMESTAMP = """CASE WHEN k_timestamp = 'VARCHAR'
                 AND regexp_full_match(s_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(s_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN s_timestamp
                                   ELSE s_timestamp || '+00:00' END AS TIMESTAMPTZ)
                WHEN k_timestamp IN ('UBIGINT', 'BIGINT')
                THEN make_timestamp(CAST(s_timestamp AS BIGINT) * 1000) AT TIME ZONE 'UTC' END"""

DECODED_CTE = f"""
m AS (
    SELECT entry_id, seq, received_at, data, coalesce(try(json_type(data)) = 'OBJECT', false) AS is_obj
    FROM tx_stream
),
raw AS (
    SELECT entry_id, seq, data, is_obj,
           {_json_kind_and_text()}
    FROM m
),
decoded AS (
    SELECT entry_id, seq, data, is_obj,
           {_as_string("tx_id")} AS tx_id,
           {_AS_TIMESTAMP} AS event_time,
           {_as_string("user_id")} AS user_id,
           {_as_number("amount_usd")} AS amount_usd,
           {_as_string("country")} AS country,
           {_as_number("lat")} AS lat,
           {_as_number("lon")} AS lon,
           {_as_string("device_id")} AS device_id,
           {_as_string("ip")} AS ip,
           {_as_integer("is_fraud")} AS is_fraud,
           {_as_string("fraud_type")} AS fraud_type
    FROM raw
),
checked AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN tx_id IS NULL OR tx_id = '' THEN 'missing_tx_id'
                WHEN user_id IS NULL OR trim(user_id) = '' THEN 'missing_user_id'
                WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
    FROM decoded
)"""

TX_PARSE_SQL = f"""WITH {DECODED_CTE}
SELECT entry_id, tx_id, seq, event_time, user_id, amount_usd, country, lat, lon, device_id, ip,
       is_fraud, fraud_type
FROM checked WHERE reason IS NULL"""

TX_QUARANTINE_SQL = f"""WITH {DECODED_CTE}
SELECT entry_id, seq, reason, data FROM checked WHERE reason IS NOT NULL"""

MERGED_CTE = DECODED_CTE + """,
merged AS (
    SELECT tx_id, seq, event_time, user_id, amount_usd, country, lat, lon, device_id, ip,
           is_fraud, fraud_type, 'stored' AS origin
    FROM payments
    UNION ALL
    SELECT tx_id, seq, event_time, user_id, amount_usd, country, lat, lon, device_id, ip,
           is_fraud, fraud_type, 'new' AS origin
    FROM checked WHERE reason IS NULL
),
kept AS (
    SELECT * EXCLUDE (_rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY origin = 'new', seq) AS _rn FROM merged)
    WHERE _rn = 1
),
capped AS (
    SELECT * EXCLUDE (_from_end)
    FROM (SELECT *, row_number() OVER (ORDER BY origin = 'new' DESC, seq DESC) AS _from_end FROM kept)
    WHERE _from_end <= 400000
)"""

MERGE_UNION_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

DEDUP_KEEP_FIRST_SQL = f"WITH {MERGED_CTE} SELECT * FROM kept"

TAIL_CAP_SQL = f"WITH {MERGED_CTE} SELECT * FROM capped"

WINDOW_SYNC_SQL = TAIL_CAP_SQL

SNAPSHOT_PUBLISH_SQL = f"WITH {MERGED_CTE} SELECT true AS sync_status, count(*) AS record_count FROM capped"

REFERENCE_SQL.update({
    "tx_parse": TX_PARSE_SQL,
    "tx_quarantine": TX_QUARANTINE_SQL,
    "merge_union": MERGE_UNION_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "tail_cap": TAIL_CAP_SQL,
    "window_sync": WINDOW_SYNC_SQL,
    "snapshot_publish": SNAPSHOT_PUBLISH_SQL,
})
