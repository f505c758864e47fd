"""Straightforward DuckDB SQL reference implementations of the exact reports, run against a dataset's tables."""

from civiclake.layers.duckdb_sql import HOURS, MEAN_HOURS

PERIOD_ROLLUP = " UNION ALL ".join(f"""
    SELECT '{period}' AS period_type, date_trunc('{period}', dt_created)::DATE AS period_start, nm_agency,
           nm_complaint_type, count(DISTINCT id_service_request) AS qt_service_requests, count(dt_closed) AS qt_closed,
           {MEAN_HOURS} AS vl_hours_difference_create_close_mean
    FROM silver_requests GROUP BY ALL""" for period in ("week", "month"))

_DIMENSIONS = (
    "nm_agency, nm_complaint_type, cd_borough, nm_open_data_channel_type, nm_status"
)
DIMENSION_TOTALS = f"""
    SELECT grouping({_DIMENSIONS})::INT AS total_level, {_DIMENSIONS},
           count(DISTINCT id_service_request) AS qt_service_requests,
           {MEAN_HOURS} AS vl_hours_difference_create_close_mean
    FROM silver_requests GROUP BY CUBE ({_DIMENSIONS}) HAVING count(*) > 0"""

TOP_COMPLAINTS = """
    SELECT month_start, cd_borough, row_number() OVER (area ORDER BY ids DESC, nm_complaint_type)::INT AS place,
           nm_complaint_type, ids AS qt_service_requests, ids / sum(ids) OVER area AS share
    FROM (
        SELECT date_trunc('month', dt_created)::DATE AS month_start, cd_borough, nm_complaint_type,
               count(DISTINCT id_service_request) AS ids
        FROM silver_requests WHERE id_service_request IS NOT NULL AND nm_complaint_type IS NOT NULL GROUP BY ALL)
    WINDOW area AS (PARTITION BY month_start, cd_borough)
    QUALIFY place <= 10"""

ROLLING_WEEK_TREND = f"""
    WITH days AS (SELECT DISTINCT nm_agency, dt_created::DATE AS dt_reference FROM silver_requests),
    aged AS (
        SELECT days.*, dt_reference - dt_created::DATE AS age, {HOURS} AS hours
        FROM days JOIN silver_requests s ON s.nm_agency IS NOT DISTINCT FROM days.nm_agency
        WHERE dt_created::DATE BETWEEN dt_reference - 13 AND dt_reference)
    SELECT nm_agency, dt_reference, count(*) FILTER (age = 0) AS requests, count(*) FILTER (age < 7) AS requests_7d,
           count(*) FILTER (age >= 7) AS previous_7d, requests_7d / nullif(previous_7d, 0) AS week_ratio,
           avg(hours) FILTER (age < 7) AS mean_hours_7d
    FROM aged GROUP BY nm_agency, dt_reference"""

CHANNEL_MIX = f"""
    SELECT date_trunc('week', dt_created)::DATE AS week_start, cd_borough, nm_open_data_channel_type,
           count(*) AS requests,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start, cd_borough) AS share, {MEAN_HOURS} AS mean_hours
    FROM silver_requests GROUP BY week_start, cd_borough, nm_open_data_channel_type"""

HOUR_OF_WEEK_PROFILE = """
    WITH slots AS (
        SELECT nm_agency, (isodow(dt_created) - 1) * 24 + hour(dt_created) AS slot, 1 AS weight FROM silver_requests
        UNION ALL
        SELECT nm_agency, unnest(range(168)), 0 FROM (SELECT DISTINCT nm_agency FROM silver_requests))
    SELECT nm_agency, (slot // 24 + 1)::INT AS day_of_week, mod(slot, 24)::INT AS hour_of_day,
           sum(weight)::BIGINT AS requests, sum(weight) / sum(sum(weight)) OVER (PARTITION BY nm_agency) AS share
    FROM slots GROUP BY nm_agency, slot"""

VOLUME_SPIKES = """
    WITH daily AS (
        SELECT nm_complaint_type, dt_created::DATE AS dt_reference, count(*) AS requests
        FROM silver_requests GROUP BY ALL),
    judged AS (
        SELECT d.*, coalesce(sum(b.requests), 0) AS total, coalesce(sum(b.requests * b.requests), 0) AS squares
        FROM daily d LEFT JOIN daily b ON b.nm_complaint_type IS NOT DISTINCT FROM d.nm_complaint_type
             AND b.dt_reference BETWEEN d.dt_reference - 14 AND d.dt_reference - 1
        WHERE d.requests >= 5 AND d.dt_reference >= (SELECT min(dt_reference) + 14 FROM daily) GROUP BY ALL)
    SELECT nm_complaint_type, dt_reference, requests, total / 14 AS baseline_mean,
           sqrt(14 * squares - total * total) / 14 AS baseline_sd
    FROM judged WHERE 14 * requests - total > 3 * sqrt(14 * squares - total * total)"""

RESOLUTION_PERCENTILES = f"""
    SELECT nm_agency, nm_complaint_type, n AS qt_closed, hours[(50 * n + 99) // 100] AS p50_hours,
           hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours, hours[n] AS max_hours
    FROM (
        SELECT nm_agency, nm_complaint_type, count(*) AS n, list_sort(list({HOURS})) AS hours
        FROM silver_requests WHERE dt_closed IS NOT NULL GROUP BY ALL)"""

BOARD_SERVICE_GAP = f"""
    SELECT cd_community_board, count(*) AS qt_closed, avg(hours) AS mean_hours, avg(expected) AS expected_hours,
           avg(hours) / nullif(avg(expected), 0) AS hours_ratio
    FROM (
        SELECT cd_community_board, {HOURS} AS hours, avg({HOURS}) OVER (PARTITION BY nm_complaint_type) AS expected
        FROM silver_requests WHERE dt_closed >= dt_created)
    GROUP BY ALL"""

CLOSURE_CURVE = """
    WITH spans AS (
        SELECT nm_agency, dt_closed,
               coalesce(epoch_us(dt_closed), epoch_us(dt_process)) - epoch_us(dt_created) AS micros
        FROM silver_requests),
    aged AS (SELECT *, (micros // 86400000000)::INT AS age_days FROM spans WHERE micros >= 0),
    steps AS (
        SELECT nm_agency, age_days, at_risk, count(dt_closed) AS closed
        FROM (SELECT *, count(*) OVER (PARTITION BY nm_agency ORDER BY age_days DESC) AS at_risk FROM aged)
        GROUP BY ALL HAVING closed > 0)
    SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY nm_agency ORDER BY age_days) AS still_open FROM steps"""

OPEN_BACKLOG = """
    SELECT nm_agency, dt_reference, count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
           (sum(sum(change)) OVER (PARTITION BY nm_agency ORDER BY dt_reference))::BIGINT AS backlog
    FROM (
        SELECT nm_agency, dt_created::DATE AS dt_reference, 1 AS change FROM silver_requests
        UNION ALL
        SELECT nm_agency, greatest(dt_created, dt_closed)::DATE, -1 FROM silver_requests WHERE dt_closed IS NOT NULL)
    GROUP BY nm_agency, dt_reference"""

_SILVER_WITH_AS_OF_TIME = (
    "SELECT *, max(dt_created) OVER () AS latest FROM silver_requests"
)

BACKLOG_AGING = f"""
    SELECT nm_agency, cd_borough,
           CASE WHEN age = 0 THEN '0' WHEN age < 7 THEN '1-6' WHEN age < 30 THEN '7-29' ELSE '30+' END AS age_band,
           count(*) AS open_requests, min(dt_created) AS oldest_created
    FROM (SELECT *, date_diff('microsecond', dt_created, latest) // 86400000000 AS age FROM ({_SILVER_WITH_AS_OF_TIME}))
    WHERE dt_closed IS NULL GROUP BY ALL"""

DUE_DATE_COMPLIANCE = f"""
    SELECT nm_agency, nm_complaint_type, count(*) FILTER (dt_closed <= dt_due) AS on_time,
           count(*) FILTER (dt_closed > dt_due) AS closed_late,
           count(*) FILTER (dt_closed IS NULL AND dt_due < latest) AS overdue,
           count(*) - on_time - closed_late - overdue AS not_yet_due,
           on_time / nullif(on_time + closed_late + overdue, 0) AS on_time_rate
    FROM ({_SILVER_WITH_AS_OF_TIME}) WHERE dt_due IS NOT NULL GROUP BY nm_agency, nm_complaint_type"""

_OBSERVATIONS = """
    SELECT unique_key, status, agency, coalesce(resolution_action_updated_date, created_date) AS seen
    FROM bronze_requests WHERE unique_key IS NOT NULL AND seen IS NOT NULL"""

STATUS_HISTORY = f"""
    SELECT unique_key, row_number() OVER request::INT AS version, status, seen AS valid_from,
           lead(seen) OVER request AS valid_to
    FROM (
        FROM (SELECT unique_key, seen, min(status) AS status FROM ({_OBSERVATIONS}) WHERE status IS NOT NULL GROUP BY ALL)
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY unique_key ORDER BY seen))
    WINDOW request AS (PARTITION BY unique_key ORDER BY seen)"""

STATUS_TRANSITIONS = f"""
    WITH periods AS ({STATUS_HISTORY})
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves, count(DISTINCT a.unique_key) AS requests,
           avg(date_diff('microsecond', a.valid_from, b.valid_from)) / 3.6e9 AS mean_hours,
           count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share
    FROM periods a JOIN periods b ON a.unique_key = b.unique_key AND a.version + 1 = b.version
    GROUP BY a.status, b.status"""

AGENCY_HANDOFFS = f"""
    SELECT first_agency, last_agency, count(*) AS requests,
           count(*) / sum(count(*)) OVER (PARTITION BY first_agency) AS share
    FROM (
        SELECT first(agency ORDER BY seen, agency) AS first_agency,
               first(agency ORDER BY seen DESC, agency) AS last_agency
        FROM ({_OBSERVATIONS}) WHERE agency IS NOT NULL GROUP BY unique_key)
    GROUP BY first_agency, last_agency"""

COMPLAINT_EPISODES = """
    WITH paused AS (
        SELECT *, dt_created > lag(dt_created) OVER (PARTITION BY cd_bbl, nm_complaint_type ORDER BY dt_created)
                               + INTERVAL 24 HOUR AS starts
        FROM silver_requests
        WHERE id_service_request IS NOT NULL AND cd_bbl IS NOT NULL AND nm_complaint_type IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cd_bbl, nm_complaint_type ORDER BY dt_created)
               AS episode
        FROM paused)
    SELECT cd_bbl, nm_complaint_type, min(dt_created) AS first_created, max(dt_created) AS last_created,
           count(DISTINCT id_service_request) AS requests,
           count(DISTINCT id_service_request) FILTER (dt_closed IS NULL) AS open_requests
    FROM numbered GROUP BY cd_bbl, nm_complaint_type, episode HAVING requests > 1"""

RECURRENCE_AFTER_CLOSE = """
    SELECT nm_agency, nm_complaint_type, count(*) AS closings, count(*) FILTER (hours <= 720) AS recurred,
           recurred / closings AS recurrence_rate, avg(hours) FILTER (hours <= 720) AS mean_hours_to_recur
    FROM (
        SELECT c.nm_agency, c.nm_complaint_type, date_diff('microsecond', c.dt_closed, r.dt_created) / 3.6e9 AS hours
        FROM (FROM silver_requests
              WHERE cd_bbl IS NOT NULL AND nm_complaint_type IS NOT NULL AND dt_closed >= dt_created) c
        ASOF LEFT JOIN silver_requests r
        ON r.cd_bbl = c.cd_bbl AND r.nm_complaint_type = c.nm_complaint_type AND c.dt_closed < r.dt_created)
    GROUP BY nm_agency, nm_complaint_type"""

_LOCATED_REQUESTS = """
    SELECT *, vl_x_coordinate_state_plane::BIGINT AS x, vl_y_coordinate_state_plane::BIGINT AS y
    FROM silver_requests WHERE x IS NOT NULL AND y IS NOT NULL"""

_REPORTS_AND_LINKS = f"""
    reports AS MATERIALIZED (
        SELECT id_service_request AS id, dt_created, epoch_us(dt_created) AS t, x, y, nm_complaint_type AS kind
        FROM ({_LOCATED_REQUESTS}) WHERE id IS NOT NULL AND kind IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt_created, x, y, kind) = 1),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS earlier_id, a.t - b.t AS micros, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS feet
        FROM reports a JOIN reports b ON a.kind = b.kind AND b.t BETWEEN a.t - 3600000000 AND a.t
        WHERE (b.t < a.t OR b.id < a.id) AND feet <= 300)"""

NEARBY_DUPLICATES = f"""
    WITH {_REPORTS_AND_LINKS}
    SELECT id AS id_service_request, earlier_id, micros / 1e6 AS seconds_apart, feet AS feet_apart
    FROM links QUALIFY row_number() OVER (PARTITION BY id ORDER BY micros, earlier_id DESC) = 1"""

INCIDENT_CLUSTERS = f"""
    WITH RECURSIVE {_REPORTS_AND_LINKS},
    edges AS MATERIALIZED (SELECT id AS a, earlier_id AS b FROM links UNION ALL SELECT earlier_id, id FROM links),
    reached(origin, id) AS (
        SELECT id, id FROM reports ANTI JOIN edges ON a = id AND b < a
        UNION SELECT origin, b FROM reached JOIN edges ON a = id WHERE b > origin)
    SELECT id AS id_service_request, incident_id, count(*) OVER incident AS incident_reports,
           min(dt_created) OVER incident AS incident_start
    FROM reports JOIN (SELECT id, min(origin) AS incident_id FROM reached GROUP BY id) USING (id)
    WINDOW incident AS (PARTITION BY incident_id)"""

BOROUGH_FROM_ZIP = """
    WITH judged AS (
        SELECT *, coalesce(cd_borough NOT IN ('', 'Unspecified', 'N/A'), false) AS known FROM silver_requests),
    proposals AS (
        SELECT cd_incident_zip, cd_borough AS proposed_borough,
               count(*) / sum(count(*)) OVER (PARTITION BY cd_incident_zip) AS support
        FROM judged WHERE known GROUP BY cd_incident_zip, cd_borough
        QUALIFY row_number() OVER (PARTITION BY cd_incident_zip ORDER BY count(*) DESC, cd_borough) = 1)
    SELECT id_service_request, cd_incident_zip, cd_borough, proposed_borough, support
    FROM judged LEFT JOIN proposals USING (cd_incident_zip) WHERE NOT known"""

_REQUESTS_WITH_CELLS = f"""
    SELECT floor(x / 1000)::INT AS cell_x, floor(y / 1000)::INT AS cell_y, nm_complaint_type FROM ({_LOCATED_REQUESTS})"""
_CELL_COUNTS = f"SELECT cell_x, cell_y, count(*) AS requests FROM ({_REQUESTS_WITH_CELLS}) GROUP BY ALL"
_ADJACENCY_CONDITION = "b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1"

GRID_DENSITY = f"""
    WITH cells AS ({_CELL_COUNTS}),
    leaders AS (
        SELECT cell_x, cell_y, first(nm_complaint_type ORDER BY n DESC, nm_complaint_type) AS top_complaint_type
        FROM (SELECT *, count(*) AS n FROM ({_REQUESTS_WITH_CELLS}) WHERE nm_complaint_type IS NOT NULL GROUP BY ALL) GROUP BY ALL)
    FROM (SELECT a.*, sum(b.requests)::BIGINT AS requests_around FROM cells a JOIN cells b ON {_ADJACENCY_CONDITION} GROUP BY ALL)
    LEFT JOIN leaders USING (cell_x, cell_y)"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE dense AS MATERIALIZED (FROM ({_CELL_COUNTS}) QUALIFY requests > avg(requests) OVER ()),
    reached(origin_x, origin_y, cell_x, cell_y, requests) AS (
        SELECT cell_x, cell_y, * FROM dense
        UNION SELECT origin_x, origin_y, b.* FROM reached a JOIN dense b ON {_ADJACENCY_CONDITION})
    SELECT d.*, min(r.cell_x) AS region_x, first(r.cell_y ORDER BY r.cell_x, r.cell_y) AS region_y,
           count(*) AS region_cells, sum(r.requests)::BIGINT AS region_requests
    FROM dense d JOIN reached r ON d.cell_x = origin_x AND d.cell_y = origin_y GROUP BY ALL"""
