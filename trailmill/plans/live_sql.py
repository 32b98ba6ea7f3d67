"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from trailmill.plans.shared_sql import cell, km, seconds, valid_position_sql

_FIXES = f"""
    fixes AS (SELECT DISTINCT * FROM point_feed),
    usable AS MATERIALIZED (FROM fixes WHERE date_time IS NOT NULL AND {valid_position_sql()}),
    paired AS (
        SELECT *, lag(fixes) OVER (PARTITION BY user_id, track_id ORDER BY fix_id) AS prev
        FROM fixes)"""

STREAM_STORE_FIXES = f"""
    WITH {_FIXES}
    SELECT * EXCLUDE (received_at), {seconds("date_time", "received_at")} AS delay_seconds,
           CASE WHEN fix_id NOT IN (SELECT fix_id FROM usable) THEN 'rejected'
                WHEN delay_seconds > 3600 THEN 'late' ELSE 'stored' END AS destination
    FROM fixes"""

STREAM_LATEST_POSITION = f"""
    WITH {_FIXES}
    SELECT DISTINCT ON (user_id) user_id, fix_id, track_id, lat, lon, date_time
    FROM usable ORDER BY user_id, date_time DESC, fix_id DESC"""

STREAM_TRACK_TOTALS = f"""
    WITH {_FIXES}
    SELECT user_id, track_id, count(*) AS n_fixes,
           sum(if({valid_position_sql()} AND {valid_position_sql("prev.")}, {km("prev.", "")}, 0)) AS distance_km,
           sum(greatest(nullif(altitude, -777)::BIGINT - nullif(prev.altitude, -777), 0))::BIGINT
               AS ascent_feet
    FROM paired GROUP BY ALL"""

STREAM_GAP_ALERTS = f"""
    WITH {_FIXES}
    SELECT fix_id, prev.fix_id AS prev_fix_id, user_id, track_id, prev.date_time AS gap_start,
           date_time AS gap_end, {seconds("gap_start", "gap_end")} AS gap_seconds
    FROM paired WHERE gap_seconds >= 300"""

STREAM_USER_SESSIONS = f"""
    WITH {_FIXES},
    timed AS (FROM fixes WHERE date_time IS NOT NULL),
    openings AS (
        SELECT user_id, date_time AS session_start FROM timed
        WINDOW w AS (PARTITION BY user_id ORDER BY date_time)
        QUALIFY coalesce({seconds("lag(date_time) OVER w", "date_time")} >= 300, true))
    SELECT timed.user_id, session_start, max(date_time) AS session_end, count(*) AS n_fixes,
           count(DISTINCT track_id) AS n_tracks
    FROM timed ASOF JOIN openings ON openings.user_id = timed.user_id AND session_start <= date_time
    GROUP BY ALL"""

STREAM_CELL_TRAFFIC = f"""
    WITH {_FIXES}
    SELECT time_bucket(INTERVAL 15 MINUTE, date_time) - to_minutes(earlier) AS window_start,
           {cell("lat", 100)} AS cell_lat, {cell("lon", 100)} AS cell_lon, count(*) AS n_fixes,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM usable) GROUP BY ALL"""

STREAM_PLACE_VISITORS = f"""
    WITH {_FIXES},
    sites AS MATERIALIZED (FROM places WHERE {valid_position_sql()} AND NOT isnan(radius_m))
    SELECT place_id, user_id, date_time::DATE AS day, count(*) AS n_fixes,
           min(date_time) AS first_seen, max(date_time) AS last_seen
    FROM usable f JOIN sites s ON {km("s.", "f.")} * 1000 <= radius_m GROUP BY ALL"""

STREAM_POINTS_BY_MODE = """
    SELECT transportation_mode, count(DISTINCT a.id) AS n_activities,
           count(DISTINCT user_id) AS n_users, count(*) AS n_points
    FROM activities a JOIN trackpoints ON a.id = activity_id
    WHERE transportation_mode IS NOT NULL GROUP BY ALL"""
