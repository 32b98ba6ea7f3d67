"""DuckDB reference queries for the report jobs."""

from trailmill.plans.shared_sql import DURATION, STEPS_CTE, USER_TOTALS_CTE, YEAR, cell

TABLE_COUNTS = """
    SELECT 'User' AS table_name, count(*) AS n_rows FROM gps_users
    UNION ALL SELECT 'Activity', count(*) FROM activities
    UNION ALL SELECT 'TrackPoint', count(*) FROM trackpoints"""

AVG_ACTIVITIES_PER_USER = """
    SELECT count(*) / nullif((SELECT count(*) FROM gps_users), 0) AS avg_activities
    FROM activities"""

TOP_USERS_BY_ACTIVITIES = """
    SELECT user_id, count(*) AS n_activities FROM activities
    GROUP BY user_id ORDER BY n_activities DESC, user_id LIMIT 20"""

USERS_BY_MODE = (
    "SELECT DISTINCT user_id FROM activities WHERE transportation_mode = 'taxi'"
)

ACTIVITIES_BY_MODE = """
    SELECT transportation_mode, count(*) AS n_activities FROM activities
    WHERE transportation_mode IS NOT NULL GROUP BY ALL"""

YEAR_MOST_ACTIVITIES = f"""
    SELECT {YEAR} AS year, count(*) AS n_activities FROM activities
    WHERE start_date_time IS NOT NULL GROUP BY ALL ORDER BY n_activities DESC, year LIMIT 1"""

YEAR_MOST_HOURS = f"""
    SELECT {YEAR} AS year, ((sum({DURATION}) % 86400 + 86400) % 86400 // 3600)::BIGINT AS hours
    FROM activities WHERE {DURATION} IS NOT NULL GROUP BY ALL ORDER BY hours DESC, year LIMIT 1"""

YEAR_MOST_TOTAL_HOURS = f"""
    SELECT *, year = (SELECT year FROM ({YEAR_MOST_ACTIVITIES})) AS also_most_activities
    FROM (SELECT {YEAR} AS year, floor(sum({DURATION}) / 3600)::BIGINT AS hours
          FROM activities WHERE {DURATION} IS NOT NULL GROUP BY ALL)
    ORDER BY hours DESC, year LIMIT 1"""

DISTANCE_TRAVELED = f"""
    WITH {STEPS_CTE}
    SELECT round_even(coalesce(sum(step_km), 0), 3) AS distance_km
    FROM steps JOIN activities ON activities.id = activity_id
    WHERE user_id = '112' AND transportation_mode = 'walk'"""

DISTANCE_TRAVELED_IN_YEAR = f"{DISTANCE_TRAVELED} AND {YEAR} = 2008"

TOP_USERS_BY_ASCENT = f"""
    WITH {USER_TOTALS_CTE}
    SELECT user_id, altitude_gain FROM user_totals WHERE altitude_gain > 0
    ORDER BY altitude_gain DESC, user_id LIMIT 20"""

TOP_USERS_BY_ASCENT_METERS = f"""
    SELECT user_id, altitude_gain * 0.3048::DOUBLE AS altitude_gain_m
    FROM ({TOP_USERS_BY_ASCENT})"""

GAPS_PER_USER = (
    f"WITH {USER_TOTALS_CTE} SELECT user_id, n_gaps FROM user_totals WHERE n_gaps > 0"
)

INVALID_ACTIVITIES_PER_USER = f"""
    WITH {USER_TOTALS_CTE} SELECT user_id, n_invalid_activities FROM user_totals WHERE n_gaps > 0"""

USERS_AT_LOCATION = f"""
    SELECT DISTINCT user_id FROM trackpoints JOIN activities ON activities.id = activity_id
    WHERE {cell("lat", 1000)} = 39916 AND {cell("lon", 1000)} = 116397"""

MOST_USED_MODE = """
    SELECT DISTINCT ON (user_id) user_id, transportation_mode, count(*) AS n_activities
    FROM activities WHERE transportation_mode IS NOT NULL GROUP BY ALL
    ORDER BY user_id, n_activities DESC, transportation_mode"""

FULL_REPORT = f"""
    SELECT '1' AS task, table_name AS item, NULL::VARCHAR AS detail, n_rows::DOUBLE AS amount
    FROM ({TABLE_COUNTS})
    UNION ALL SELECT '2', '', NULL, avg_activities FROM ({AVG_ACTIVITIES_PER_USER})
    UNION ALL SELECT '3', user_id, NULL, n_activities FROM ({TOP_USERS_BY_ACTIVITIES})
    UNION ALL SELECT '4', user_id, NULL, 1 FROM ({USERS_BY_MODE})
    UNION ALL SELECT '5', transportation_mode, NULL, n_activities FROM ({ACTIVITIES_BY_MODE})
    UNION ALL SELECT '6a', year::VARCHAR, NULL, n_activities FROM ({YEAR_MOST_ACTIVITIES})
    UNION ALL SELECT '6b', year::VARCHAR, NULL, hours FROM ({YEAR_MOST_HOURS})
    UNION ALL SELECT '7', '', NULL, distance_km FROM ({DISTANCE_TRAVELED})
    UNION ALL SELECT '8', user_id, NULL, altitude_gain FROM ({TOP_USERS_BY_ASCENT})
    UNION ALL SELECT '9', user_id, NULL, n_gaps FROM ({GAPS_PER_USER})
    UNION ALL SELECT '10', user_id, NULL, 1 FROM ({USERS_AT_LOCATION})
    UNION ALL SELECT '11', user_id, transportation_mode, n_activities FROM ({MOST_USED_MODE})"""

SQL_QUERY = f"""
    SELECT {YEAR} AS year, count(*) AS n_activities, count(DISTINCT user_id) AS n_users,
           count(transportation_mode) AS n_with_mode, sum(size)::BIGINT AS n_points
    FROM (SELECT *, (SELECT count(*) FROM trackpoints WHERE activity_id = a.id) AS size
          FROM activities a)
    WHERE year >= 2008 AND size >= 100 AND user_id IN (SELECT id FROM gps_users WHERE has_labels)
    GROUP BY ALL"""
