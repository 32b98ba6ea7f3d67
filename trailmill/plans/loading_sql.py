"""DuckDB reference queries for the ingestion jobs."""

from trailmill.plans import reports_sql
from trailmill.plans.shared_sql import (
    DELIVERY_USERS_CTE,
    LABELS_CTE,
    LABELED_IDS_CTE,
    LOADED_FILES_CTE,
    MATCHED_LABELS_CTE,
    TOKENS,
    stem,
)

INGEST_DATASET = f"""
    WITH {MATCHED_LABELS_CTE}, {DELIVERY_USERS_CTE}
    SELECT user_id, file_name, activity_id, has_labels, transportation_mode, start_date_time,
           end_date_time, n_points
    FROM matched JOIN new_users USING (user_id)"""

INGEST_TRACKPOINTS = f"""
    WITH {LOADED_FILES_CTE}
    SELECT user_id, file_name, seq, id AS point_id, activity_id, lat, lon, altitude, date_days,
           date_time
    FROM loaded_points"""

INGEST_RESUME = f"""
    WITH {MATCHED_LABELS_CTE}, {DELIVERY_USERS_CTE}
    SELECT user_id, has_labels, count(activity_id) AS n_activities,
           count(transportation_mode) AS n_with_mode, coalesce(sum(n_points), 0)::BIGINT AS n_points
    FROM new_users LEFT JOIN matched USING (user_id) GROUP BY ALL"""

INGEST_UNTIL_USER = f"SELECT * FROM ({INGEST_RESUME}) WHERE user_id < '112'"

INGEST_MERGE_DELIVERY = f"""
    WITH {LOADED_FILES_CTE}, {LABELED_IDS_CTE}, {DELIVERY_USERS_CTE},
    arriving AS (
        SELECT user_id, count(*) FILTER (NOT is_stored) AS n_added,
               count(*) FILTER (is_stored) AS n_skipped,
               sum(n_points) FILTER (NOT is_stored) AS new_points
        FROM (SELECT *, EXISTS (FROM activities a WHERE a.user_id = f.user_id
                                AND a.start_date_time = f.start_date_time
                                AND a.end_date_time = f.end_date_time) AS is_stored
              FROM loaded f)
        GROUP BY user_id),
    owned AS (
        SELECT user_id, count(DISTINCT a.id) AS old_activities, count(p.id) AS old_points
        FROM activities a LEFT JOIN trackpoints p ON p.activity_id = a.id GROUP BY user_id),
    everyone AS (
        SELECT id AS user_id, bool_or(has_labels) AS has_labels
        FROM (FROM gps_users UNION ALL SELECT user_id, has_labels FROM new_users) GROUP BY id)
    SELECT user_id, user_id NOT IN (SELECT id FROM gps_users) AS is_new, has_labels,
           coalesce(n_added, 0) AS n_added, coalesce(n_skipped, 0) AS n_skipped,
           coalesce(old_activities, 0) + coalesce(arriving.n_added, 0) AS n_activities,
           (coalesce(old_points, 0) + coalesce(new_points, 0))::BIGINT AS n_points
    FROM everyone LEFT JOIN arriving USING (user_id) LEFT JOIN owned USING (user_id)"""

INGEST_AND_REPORT = f"""
    WITH {MATCHED_LABELS_CTE}, {DELIVERY_USERS_CTE},
    gps_users AS (SELECT user_id AS id, has_labels FROM new_users),
    activities AS (
        SELECT activity_id AS id, user_id, transportation_mode, start_date_time, end_date_time
        FROM matched),
    trackpoints AS (SELECT id, activity_id, lat, lon, altitude, date_time FROM loaded_points)
    SELECT * FROM ({reports_sql.FULL_REPORT})"""

SCAN_TRAJECTORIES = f"""
    SELECT user_id, file_name,
           (row_number() OVER (PARTITION BY user_id, file_name ORDER BY line_no) - 7)::INT AS seq,
           {stem("file_name")} AS file_stem, {TOKENS} AS tokens, len(tokens)::INT AS n_tokens
    FROM trajectory_lines QUALIFY seq >= 0"""

DISCOVER_USERS = f"""
    WITH {LABELED_IDS_CTE}, {DELIVERY_USERS_CTE}
    SELECT user_id, is_listed, has_label_file, has_labels, n_files FROM new_users"""

EXPORT_DELIVERY = DISCOVER_USERS

SCREEN_TRAJECTORY_FILES = f"""
    WITH {LOADED_FILES_CTE},
    faults AS (
        SELECT user_id, file_name, 'malformed' AS status, count(*) AS n_bad_lines,
               min(line_no) AS first_bad_line_no, arg_min(line_text, line_no) AS first_bad_text
        FROM typed WHERE is_bad GROUP BY user_id, file_name)
    SELECT user_id, file_name, n_points AS n_data_lines, status, n_bad_lines, first_bad_line_no,
           first_bad_text
    FROM files LEFT JOIN faults USING (user_id, file_name, status)"""

DEDUPE_LABELS = f"""
    WITH {LABELS_CTE}
    SELECT user_id, label_key, line_no, end_date_time, transportation_mode, n_replaced
    FROM last_labels"""

MATCH_LABELS = f"""
    WITH {MATCHED_LABELS_CTE}
    SELECT user_id, file_name,
           CASE WHEN NOT is_listed THEN 'not_listed' WHEN label_line_no IS NULL THEN 'no_label'
                WHEN end_offset_seconds IS NULL THEN 'bad_end'
                WHEN end_offset_seconds <> 0 THEN 'end_differs' ELSE 'matched' END AS outcome,
           label_line_no, end_offset_seconds, transportation_mode
    FROM matched"""

LABEL_POINTS_BY_INTERVAL = f"""
    WITH {LOADED_FILES_CTE}, {LABELED_IDS_CTE}, {LABELS_CTE}
    SELECT p.user_id, file_name, p.line_no, date_time, max(l.line_no) AS label_line_no,
           arg_max(transportation_mode, l.line_no) AS transportation_mode
    FROM loaded_points p LEFT JOIN all_labels l
      ON l.user_id = p.user_id AND date_time BETWEEN start_date_time AND end_date_time
    WHERE p.user_id IN (FROM listed) GROUP BY ALL"""

ASSIGN_IDS = f"""
    WITH {LOADED_FILES_CTE}
    SELECT user_id, file_name, activity_id, min(id) AS first_point_id, max(id) AS last_point_id
    FROM loaded_points GROUP BY ALL"""
