"""Expected results of the maintenance jobs, expressed in DuckDB SQL."""

from trailmill.plans.reports_sql import TABLE_COUNTS
from trailmill.plans.shared_sql import (
    DELIVERY_USERS_CTE,
    LABELED_IDS_CTE,
    LOADED_FILES_CTE,
    STEPS_CTE,
    seconds,
)

_ACTIVITY_COLUMNS = "user_id, transportation_mode, start_date_time, end_date_time"
_VALID_EDITS_CTE = """
    valid_edits AS (
        SELECT DISTINCT * FROM activity_edits
        WHERE user_id IN (SELECT id FROM gps_users)
          AND coalesce(length(transportation_mode), 0) <= 40)"""
_ACTIVITY_RULES = {
    "user_id_null": "user_id IS NULL",
    "user_id_too_long": "length(user_id) > 3",
    "mode_too_long": "length(transportation_mode) > 40",
}


def _build_violation_count_queries(table: str, key: str, **rules: str) -> list[str]:
    ranked_subquery = (
        f"(SELECT *, row_number() OVER (PARTITION BY {key}) AS copy_no FROM {table})"
    )
    rules |= {
        "key_null": f"{key} IS NULL",
        "key_repeated": f"{key} IS NOT NULL AND copy_no > 1",
    }
    return [f"""SELECT '{table}' AS table_name, '{rule}' AS rule,
                   count(*) FILTER ({violation_condition}) AS n_violations, count(*) AS n_rows
            FROM {ranked_subquery}""" for rule, violation_condition in rules.items()]


FIND_ORPHANS = """
    SELECT 'activities' AS table_name, id AS row_id, user_id AS missing_parent
    FROM activities WHERE user_id NOT IN (SELECT id FROM gps_users)
    UNION ALL SELECT 'trackpoints', id, activity_id::VARCHAR FROM trackpoints
    WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT id FROM activities)"""

CHECK_CONSTRAINTS = " UNION ALL ".join(
    _build_violation_count_queries(
        "gps_users",
        "id",
        has_labels_null="has_labels IS NULL",
        user_id_too_long="length(id) > 3",
    )
    + _build_violation_count_queries("activities", "id", **_ACTIVITY_RULES)
    + _build_violation_count_queries("trackpoints", "id")
    + _build_violation_count_queries("activity_edits", "edit_id", **_ACTIVITY_RULES)
)

AUDIT_ACTIVITY_TIMES = f"""
    WITH {STEPS_CTE},
    evidence AS (
        SELECT activity_id, first(date_time ORDER BY id) AS first_time,
               last(date_time ORDER BY id) AS last_time,
               count(*) FILTER (step_seconds < 0) AS n_backward,
               count(*) FILTER (NOT isnan(date_days) AND abs(
                   date_days * 86400 - {seconds("TIMESTAMP '1899-12-30'", "date_time")}) > 1.5)
                   AS n_wrong_days
        FROM steps GROUP BY activity_id),
    checked AS (FROM activities JOIN evidence ON id = activity_id)
    SELECT id AS activity_id, 'no_points' AS problem, 1::BIGINT AS n_cases
    FROM activities ANTI JOIN evidence ON id = activity_id
    UNION ALL SELECT id, 'ends_before_start', 1 FROM activities
    WHERE end_date_time < start_date_time
    UNION ALL SELECT id, 'start_differs', 1 FROM checked
    WHERE start_date_time IS DISTINCT FROM first_time
    UNION ALL SELECT id, 'end_differs', 1 FROM checked
    WHERE end_date_time IS DISTINCT FROM last_time
    UNION ALL SELECT id, 'time_runs_back', n_backward FROM checked WHERE n_backward > 0
    UNION ALL SELECT id, 'day_number_differs', n_wrong_days FROM checked WHERE n_wrong_days > 0"""

DUPLICATE_RECORDINGS = """
    WITH recordings AS (
        SELECT activity_id, user_id, list((lat, lon, altitude, date_time) ORDER BY p.id) AS points
        FROM trackpoints p JOIN activities a ON a.id = activity_id GROUP BY ALL)
    SELECT activity_id, min(activity_id) OVER w AS original_id, len(points) AS n_points,
           count(*) OVER w AS n_copies, user_id = arg_min(user_id, activity_id) OVER w AS same_user
    FROM recordings WINDOW w AS (PARTITION BY points) QUALIFY activity_id <> original_id"""

APPEND_ROWS = f"""
    WITH {_VALID_EDITS_CTE}
    SELECT *, false AS is_new FROM activities
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM activities) + row_number() OVER (ORDER BY edit_id),
           {_ACTIVITY_COLUMNS}, true
    FROM valid_edits WHERE activity_id IS NULL"""

UPSERT_ACTIVITIES = f"""
    WITH {_VALID_EDITS_CTE},
    winners AS (
        SELECT DISTINCT ON (activity_id) * FROM valid_edits WHERE activity_id IS NOT NULL
        ORDER BY activity_id, edited_at DESC, edit_id DESC)
    SELECT *, 'kept' AS outcome FROM activities ANTI JOIN winners ON id = activity_id
    UNION ALL
    SELECT activity_id, {_ACTIVITY_COLUMNS},
           if(activity_id IN (SELECT id FROM activities), 'updated', 'inserted')
    FROM winners"""

CASCADE_DELETE = """
    WITH lost_users AS (SELECT id FROM gps_users SEMI JOIN delete_requests ON id = user_id),
    lost_activities AS (
        SELECT id, EXISTS (FROM delete_requests WHERE activity_id = id) AS is_named FROM activities
        WHERE id IN (SELECT activity_id FROM delete_requests) OR user_id IN (FROM lost_users))
    SELECT 'gps_users' AS table_name, id AS row_id, 'requested' AS cause FROM lost_users
    UNION ALL SELECT 'activities', id::VARCHAR, if(is_named, 'requested', 'cascade')
    FROM lost_activities
    UNION ALL SELECT 'trackpoints', id::VARCHAR, 'cascade' FROM trackpoints
    WHERE activity_id IN (SELECT id FROM lost_activities)"""

REPAIR_ACTIVITY_TIMES = """
    SELECT a.id, user_id, transportation_mode, first(date_time ORDER BY p.id) AS start_date_time,
           last(date_time ORDER BY p.id) AS end_date_time
    FROM activities a JOIN trackpoints p ON a.id = activity_id
    GROUP BY ALL
    EXCEPT SELECT * FROM activities"""

COMPACT_STORE = TABLE_COUNTS

TABLE_LIFECYCLE = """
    WITH sizes AS (
        SELECT 'gps_users' AS table_name, count(*) AS size FROM gps_users
        UNION ALL SELECT 'activities', count(*) FROM activities
        UNION ALL SELECT 'trackpoints', count(*) FROM trackpoints)
    SELECT unnest(['created', 'loaded', 'created_again', 'dropped', 'dropped_again']) AS stage,
           table_name, unnest([true, true, true, false, false]) AS is_listed,
           unnest([0, size, size, NULL, NULL]) AS n_rows
    FROM sizes"""

JDBC_ROUNDTRIP = f"""
    SELECT p.id AS point_id, p.* EXCLUDE (id), {_ACTIVITY_COLUMNS}, has_labels
    FROM trackpoints p LEFT JOIN activities a ON a.id = activity_id
    LEFT JOIN gps_users u ON u.id = user_id"""

DROP_AND_RELOAD_STORE = f"""
    WITH {LOADED_FILES_CTE}, {LABELED_IDS_CTE}, {DELIVERY_USERS_CTE},
    sizes AS (
        SELECT 'gps_users' AS table_name, count(*) AS size,
               (SELECT count(*) FROM delivered) AS new_size FROM gps_users
        UNION ALL SELECT 'activities', count(*), (SELECT count(*) FROM loaded) FROM activities
        UNION ALL
        SELECT 'trackpoints', count(*), (SELECT count(*) FROM loaded_points) FROM trackpoints),
    stages AS (
        SELECT unnest(['stored', 'points_dropped', 'all_dropped', 'reloaded']) AS stage, table_name,
               unnest([size, if(table_name = 'trackpoints', NULL, size), NULL, new_size]) AS n_rows
        FROM sizes)
    SELECT stage, table_name, n_rows IS NOT NULL AS is_listed, n_rows FROM stages"""

EXPORT_TO_DATABASE = """
    WITH judged AS (
        SELECT id, CASE WHEN user_id NOT IN (SELECT id FROM gps_users) THEN 'unknown_user'
                        WHEN length(transportation_mode) > 40 THEN 'mode_too_long'
                        ELSE 'exported' END AS outcome
        FROM activities)
    SELECT 'User' AS table_name, id AS row_id, 'exported' AS outcome FROM gps_users
    UNION ALL SELECT 'Activity', id::VARCHAR, outcome FROM judged
    UNION ALL
    SELECT 'TrackPoint', p.id::VARCHAR,
           CASE WHEN activity_id IS NOT NULL AND outcome IS NULL THEN 'unknown_activity'
                WHEN outcome <> 'exported' THEN 'activity_rejected'
                WHEN NOT (isfinite(lat) AND isfinite(lon) AND isfinite(date_days)) THEN 'not_finite'
                ELSE 'exported' END
    FROM trackpoints p LEFT JOIN judged ON judged.id = activity_id"""

_FIX_COLUMNS = "lat, lon, altitude, date_time"

RECONCILE_DELIVERY = f"""
    WITH {LOADED_FILES_CTE},
    lines AS MATERIALIZED (
        SELECT activity_id AS file_id, seq, {_FIX_COLUMNS},
               row_number() OVER (PARTITION BY activity_id, {_FIX_COLUMNS} ORDER BY seq) AS nth
        FROM loaded_points),
    points AS MATERIALIZED (
        SELECT activity_id, row_number() OVER (PARTITION BY activity_id ORDER BY id) - 1 AS seq,
               {_FIX_COLUMNS}, row_number() OVER (PARTITION BY activity_id, {_FIX_COLUMNS} ORDER BY id) AS nth
        FROM trackpoints),
    matches AS (
        SELECT file_id, activity_id, count(*) AS n, count(*) FILTER (l.seq = p.seq) AS n_in_place
        FROM lines l JOIN points p USING ({_FIX_COLUMNS}, nth) GROUP BY ALL),
    compared AS (
        SELECT f.user_id, file_name, a.id, n_points AS n_lines, coalesce(n, 0) AS n_matched,
               coalesce(n_in_place, 0) AS n_in_place,
               (SELECT count(*) FROM points WHERE points.activity_id = a.id) AS n_stored
        FROM loaded f LEFT JOIN activities a USING (user_id, start_date_time, end_date_time)
        LEFT JOIN matches m ON m.file_id = f.activity_id AND m.activity_id = a.id)
    SELECT user_id, file_name,
           CASE WHEN id IS NULL THEN 'missing' WHEN n_stored = 0 THEN 'no_points'
                WHEN n_in_place = greatest(n_lines, n_stored) THEN 'identical'
                ELSE 'differs' END AS status,
           id AS activity_id, n_lines,
           n_lines - n_matched AS n_lost, n_stored - n_matched AS n_extra
    FROM compared
    QUALIFY row_number() OVER (
        PARTITION BY user_id, file_name ORDER BY status <> 'identical', n_lost + n_extra, id) = 1"""
