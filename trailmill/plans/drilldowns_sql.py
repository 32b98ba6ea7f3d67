"""DuckDB reference queries for the drill-down jobs."""

from trailmill.plans.shared_sql import (
    DURATION,
    STEPS_CTE,
    USER_TOTALS_CTE,
    YEAR,
    cell,
    valid_position_sql,
)

_STEP_COLUMNS = "id AS point_id, prev_id AS prev_point_id, activity_id"

SCAN_TABLE = "SELECT * FROM trackpoints"

COUNT_ROWS = "SELECT 'TrackPoint' AS table_name, count(*) AS n_rows FROM trackpoints"

STACK_RESULTS = """
    SELECT 'User' AS table_name, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
    FROM gps_users
    UNION ALL SELECT 'Activity', count(*), min(id)::VARCHAR, max(id)::VARCHAR FROM activities
    UNION ALL SELECT 'TrackPoint', count(*), min(id)::VARCHAR, max(id)::VARCHAR FROM trackpoints"""

FILTER_ACTIVITIES = """
    SELECT * FROM activities WHERE user_id = '112' AND transportation_mode = 'walk'"""

FILTER_LABELED = "SELECT * FROM activities WHERE transportation_mode IS NOT NULL"

DISTINCT_USERS = "SELECT DISTINCT user_id FROM activities"

COUNT_BY_KEY = "SELECT user_id, count(*) AS n_activities FROM activities GROUP BY ALL"

COUNT_BY_USER_MODE = f"""
    SELECT user_id, transportation_mode, count(*) AS n_activities
    FROM ({FILTER_LABELED}) GROUP BY ALL"""

SORT_MULTI_KEY = (
    f"{COUNT_BY_USER_MODE} ORDER BY user_id, n_activities DESC, transportation_mode"
)

FIRST_PER_GROUP = f"""
    SELECT DISTINCT ON (transportation_mode) * FROM ({COUNT_BY_USER_MODE})
    ORDER BY transportation_mode, n_activities DESC, user_id"""

ARG_MAX = f"""
    SELECT transportation_mode, count(*) AS n_activities FROM ({FILTER_LABELED})
    GROUP BY ALL ORDER BY n_activities DESC, transportation_mode LIMIT 1"""

START_YEAR = f"SELECT id AS activity_id, {YEAR} AS year FROM activities"

ELAPSED_TIME = f"""
    SELECT id AS activity_id, {DURATION} AS seconds, floor({DURATION} / 60)::BIGINT AS minutes
    FROM activities"""

TOP_K = f"{ELAPSED_TIME} WHERE seconds IS NOT NULL ORDER BY seconds DESC, id LIMIT 20"

DURATION_BY_YEAR = f"""
    SELECT {YEAR} AS year, count(*) AS n_activities, sum({DURATION})::BIGINT AS seconds
    FROM activities WHERE start_date_time IS NOT NULL GROUP BY ALL"""

WHOLE_HOURS = f"""
    SELECT year, floor(seconds / 3600)::BIGINT AS total_hours,
           (total_hours % 24 + 24) % 24 AS hours_beyond_days
    FROM ({DURATION_BY_YEAR})"""

JOIN_POINTS_ACTIVITIES = """
    SELECT trackpoints.*, user_id FROM trackpoints JOIN activities ON activities.id = activity_id"""

SEMI_JOIN_POINTS = f"""
    SELECT * FROM trackpoints WHERE activity_id IN (SELECT id FROM ({FILTER_ACTIVITIES}))"""

SNAP_TO_GRID = f"""
    SELECT id AS point_id, {cell("lat", 1000)} AS cell_lat, {cell("lon", 1000)} AS cell_lon
    FROM trackpoints WHERE {valid_position_sql()}"""

FILTER_GRID_CELL = f"""
    SELECT * FROM trackpoints WHERE {cell("lat", 1000)} = 39916 AND {cell("lon", 1000)} = 116397"""

JOIN_CELL_VISITS = f"""
    SELECT id AS activity_id, user_id FROM activities
    WHERE id IN (SELECT activity_id FROM ({FILTER_GRID_CELL}))"""

STEP_DISTANCE = f"WITH {STEPS_CTE} SELECT {_STEP_COLUMNS}, step_km FROM steps WHERE step_km IS NOT NULL"

FILTER_VALID_ASCENTS = f"""
    WITH {STEPS_CTE} SELECT {_STEP_COLUMNS}, altitude_change FROM steps WHERE altitude_change > 0"""

FILTER_TIME_GAPS = f"WITH {STEPS_CTE} SELECT {_STEP_COLUMNS}, step_seconds FROM steps WHERE step_seconds >= 300"

SUM_PATH_LENGTH = f"""
    WITH {STEPS_CTE}
    SELECT activity_id, coalesce(sum(step_km), 0) AS distance_km FROM steps GROUP BY ALL"""

SUM_ASCENT = f"""
    WITH {USER_TOTALS_CTE} SELECT user_id, altitude_gain FROM user_totals WHERE altitude_gain > 0"""

COUNT_GAPS = f"""
    WITH {USER_TOTALS_CTE}
    SELECT user_id, n_gaps, n_invalid_activities FROM user_totals WHERE n_gaps > 0"""
