"""DuckDB reference queries for the individual ingestion stages."""

from trailmill.plans.shared_sql import (
    DELIVERY_USERS_CTE,
    LABELS_CTE,
    LABELED_IDS_CTE,
    LOADED_FILES_CTE,
    MATCHED_LABELS_CTE,
    TOKENS,
    parse_timestamp_sql,
    stem,
)

SCAN_LABELS = f"WITH {LABELS_CTE} SELECT * FROM all_labels"

SCAN_LABELED_IDS = f"WITH {LABELED_IDS_CTE} SELECT * FROM listed"

LABEL_KEYS = f"WITH {LABELS_CTE} SELECT user_id, line_no, label_key FROM all_labels"

PATH_KEYS = f"""
    SELECT DISTINCT folder_path, user_id, file_name, {stem("file_name")} AS file_stem
    FROM trajectory_lines
    FULL JOIN (SELECT folder_path, split_part(folder_path, '/', 2) AS user_id FROM dataset_folders
               WHERE regexp_full_match(folder_path, 'Data/[^/]+/Trajectory')) USING (user_id)
"""

TOKENIZE_LINES = (
    f"SELECT user_id, file_name, line_no, {TOKENS} AS tokens FROM trajectory_lines"
)

PARSE_TIMESTAMPS = f"""
    SELECT user_id, file_name, (line_no - 7)::INT AS seq,
           {parse_timestamp_sql("tokens[6]", "tokens[7]")} AS date_time
    FROM ({TOKENIZE_LINES}) WHERE line_no > 6"""

PROJECT_TRACKPOINTS = f"""
    WITH {LOADED_FILES_CTE}
    SELECT user_id, file_name, line_no, lat, lon, altitude, date_days, date_time
    FROM typed WHERE line_no > 6 AND NOT is_bad"""

ROUND_ALTITUDE = f"""
    SELECT user_id, file_name, line_no, altitude, altitude <> -777 AS is_valid
    FROM ({PROJECT_TRACKPOINTS})"""

FILTER_MAX_POINTS = """
    SELECT user_id, file_name, count(*) FILTER (line_no > 6) AS n_data_lines
    FROM trajectory_lines GROUP BY ALL HAVING n_data_lines <= 2500"""

FILTER_USERS_BEFORE = f"""
    WITH {LABELED_IDS_CTE}, {DELIVERY_USERS_CTE} SELECT user_id, n_files FROM new_users WHERE user_id < '112'"""

FLAG_LABELED_USERS = f"WITH {LABELED_IDS_CTE}, {DELIVERY_USERS_CTE} SELECT user_id AS id, has_labels FROM new_users"

ACTIVITY_BOUNDS = f"""
    WITH {LOADED_FILES_CTE} SELECT user_id, file_name, n_points, start_date_time, end_date_time FROM loaded"""

WRITE_USERS = FLAG_LABELED_USERS

WRITE_ACTIVITIES = f"""
    WITH {MATCHED_LABELS_CTE}
    SELECT activity_id AS id, user_id, transportation_mode, start_date_time, end_date_time
    FROM matched"""

WRITE_TRACKPOINTS = f"""
    WITH {LOADED_FILES_CTE}
    SELECT id, activity_id, lat, lon, altitude, date_days, date_time FROM loaded_points"""
