"""DuckDB reference queries for the movement jobs."""

from trailmill.plans.shared_sql import (
    DURATION,
    VALID_POINTS_CTE,
    STEPS_CTE,
    YEAR,
    round_half_even_sql,
    km,
    seconds,
    valid_position_sql,
)

POINT_STEPS = f"""
    WITH {STEPS_CTE}
    SELECT id AS point_id, activity_id, seq, prev_id AS prev_point_id, step_km, step_seconds,
           altitude_change
    FROM steps"""

ACTIVITY_SUMMARY = f"""
    WITH {STEPS_CTE}
    SELECT a.id AS activity_id, user_id, transportation_mode, count(steps.id) AS n_points,
           {DURATION} AS duration_seconds, coalesce(sum(step_km), 0) AS distance_km,
           sum(greatest(altitude_change, 0))::BIGINT AS ascent_feet,
           count(*) FILTER (step_seconds >= 300) AS n_gaps,
           min(lat) FILTER {valid_position_sql()} AS min_lat, max(lat) FILTER {valid_position_sql()} AS max_lat,
           min(lon) FILTER {valid_position_sql()} AS min_lon, max(lon) FILTER {valid_position_sql()} AS max_lon
    FROM activities a LEFT JOIN steps ON a.id = steps.activity_id GROUP BY ALL"""

DISTANCE_ROLLUP = f"""
    WITH {STEPS_CTE}
    SELECT CASE grouping(user_id, transportation_mode, year)
               WHEN 0 THEN 'user_mode_year' WHEN 3 THEN 'user' WHEN 4 THEN 'mode_year'
               WHEN 5 THEN 'mode' ELSE 'total' END AS level,
           user_id, transportation_mode, year, count(DISTINCT a.id) AS n_activities,
           coalesce(sum(step_km), 0) AS distance_km
    FROM (SELECT *, {YEAR} AS year FROM activities) a LEFT JOIN steps ON a.id = activity_id
    GROUP BY GROUPING SETS ((user_id, transportation_mode, year), (user_id),
                            (transportation_mode, year), (transportation_mode), ())"""

SPLIT_TRIPS_AT_GAPS = f"""
    WITH {STEPS_CTE},
    numbered AS (
        SELECT *, (1 + count(*) FILTER (step_seconds >= 300)
                       OVER (PARTITION BY activity_id ORDER BY id))::INT AS trip_no
        FROM steps)
    SELECT activity_id, trip_no, min(id) AS first_point_id, max(id) AS last_point_id,
           first(date_time ORDER BY id) AS start_time, last(date_time ORDER BY id) AS end_time,
           count(*) AS n_points,
           coalesce(sum(if(step_seconds >= 300, 0, step_km)), 0) AS distance_km
    FROM numbered GROUP BY ALL"""

CLEAN_TRACKPOINTS = f"""
    WITH {VALID_POINTS_CTE},
    usable AS (FROM located WHERE date_time IS NOT NULL),
    fresh AS (
        SELECT id, lat, lon, lag(lat) OVER w AS a_lat, lag(lon) OVER w AS a_lon,
               lead(lat) OVER w AS b_lat, lead(lon) OVER w AS b_lon
        FROM usable p
        WHERE NOT EXISTS (FROM usable q WHERE q.activity_id = p.activity_id AND q.id < p.id
                          AND q.date_time >= p.date_time)
        WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
    spikes AS (
        SELECT id FROM fresh WHERE a_lat IS NOT NULL AND b_lat IS NOT NULL
        AND {km("a_", "")} > 1 AND {km("b_", "")} > 1 AND {km("a_", "b_")} <= 1)
    SELECT id AS point_id, activity_id,
           CASE WHEN activity_id IS NULL THEN 'no_activity'
                WHEN id NOT IN (SELECT id FROM usable) THEN 'invalid'
                WHEN id NOT IN (SELECT id FROM fresh) THEN 'stale'
                WHEN id IN (FROM spikes) THEN 'spike' ELSE 'kept' END AS verdict
    FROM trackpoints"""

FILL_INVALID_ALTITUDES = f"""
    WITH numbered AS (
        SELECT id, activity_id, nullif(altitude, -777) AS feet,
               row_number() OVER (PARTITION BY activity_id ORDER BY id) AS i
        FROM trackpoints WHERE activity_id IS NOT NULL),
    known AS (FROM numbered WHERE feet IS NOT NULL)
    SELECT n.id AS point_id, n.activity_id,
           coalesce(n.feet,
                    {round_half_even_sql("(a.feet * (b.i - n.i) + b.feet * (n.i - a.i)) / (b.i - a.i)")},
                    a.feet, b.feet)::INT AS altitude,
           CASE WHEN n.feet IS NOT NULL THEN 'measured'
                WHEN a.feet IS NOT NULL AND b.feet IS NOT NULL THEN 'interpolated'
                WHEN a.feet IS NULL AND b.feet IS NULL THEN 'unknown' ELSE 'carried' END AS origin
    FROM numbered n
    ASOF LEFT JOIN known a ON a.activity_id = n.activity_id AND a.i < n.i
    ASOF LEFT JOIN known b ON b.activity_id = n.activity_id AND b.i > n.i"""

RESAMPLE_TRACKS = f"""
    WITH {VALID_POINTS_CTE},
    kept AS (
        SELECT DISTINCT ON (activity_id, date_time) * FROM located WHERE date_time IS NOT NULL
        ORDER BY activity_id, date_time, id),
    legs AS (
        SELECT *, lead(date_time) OVER w AS next_time, lead(lat) OVER w - lat AS north,
               lead(lon) OVER w - lon AS east
        FROM kept WINDOW w AS (PARTITION BY activity_id ORDER BY date_time)),
    ticks AS (
        SELECT *, unnest(range(date_trunc('minute', date_time), next_time, INTERVAL 1 MINUTE)) AS t
        FROM legs WHERE {seconds("date_time", "next_time")} < 300),
    filled AS (
        SELECT *, {seconds("date_time", "t")} / {seconds("date_time", "next_time")} AS part,
               lon + part * if(abs(east) > 180, east - 360 * sign(east), east) AS x
        FROM ticks WHERE t > date_time)
    SELECT activity_id, date_time AS minute_time, lat, lon, true AS is_measured
    FROM kept WHERE second(date_time) = 0
    UNION ALL
    SELECT activity_id, t, lat + part * north, x - 360 * floor((x + 180) / 360), false
    FROM filled"""

STAY_POINTS = f"""
    WITH RECURSIVE {VALID_POINTS_CTE},
    p AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS i,
               count(*) OVER (PARTITION BY activity_id) AS n
        FROM located WHERE date_time IS NOT NULL),
    runs AS (
        SELECT a.id, coalesce(min(b.i) - 1, any_value(a.n)) AS j
        FROM p a LEFT JOIN p b
          ON a.activity_id = b.activity_id AND b.i > a.i AND {km("a.", "b.")} > 0.2
        GROUP BY a.id),
    long_runs AS MATERIALIZED (
        SELECT a.activity_id, a.id AS first_point_id, b.id AS last_point_id, a.lat, a.lon,
               a.date_time AS arrived_at, b.date_time AS left_at, b.i - a.i + 1 AS n_points
        FROM runs JOIN p a USING (id) JOIN p b ON b.activity_id = a.activity_id AND b.i = j
        WHERE {seconds("a.date_time", "b.date_time")} >= 1200),
    stays AS (
        SELECT min(first_point_id) AS anchor FROM long_runs GROUP BY activity_id
        UNION ALL
        SELECT min(later.first_point_id)
        FROM stays JOIN long_runs stay ON stay.first_point_id = anchor
        JOIN long_runs later
          ON later.activity_id = stay.activity_id AND later.first_point_id > stay.last_point_id
        GROUP BY stay.activity_id)
    SELECT * FROM long_runs WHERE first_point_id IN (FROM stays)"""

OVERLAPPING_ACTIVITIES = """
    SELECT a.id AS activity_a, b.id AS activity_b, a.user_id,
           date_diff('second', greatest(a.start_date_time, b.start_date_time),
                     least(a.end_date_time, b.end_date_time)) AS overlap_seconds,
           coalesce(a.transportation_mode <> b.transportation_mode, false) AS modes_conflict
    FROM activities a JOIN activities b ON a.user_id = b.user_id AND a.id < b.id
    WHERE a.start_date_time < a.end_date_time AND b.start_date_time < b.end_date_time
      AND overlap_seconds > 0"""

RECORDED_TIME_PER_DAY = """
    SELECT user_id, moment::DATE AS day, count(DISTINCT id) AS n_activities,
           count(*) AS summed_seconds, count(DISTINCT moment) AS covered_seconds
    FROM (SELECT id, user_id,
                 unnest(range(start_date_time, end_date_time, INTERVAL 1 SECOND)) AS moment
          FROM activities WHERE start_date_time < end_date_time)
    GROUP BY ALL"""

MODE_TRANSITIONS = f"""
    WITH neighbours AS (
        SELECT user_id, transportation_mode AS from_mode,
               lead(transportation_mode) OVER w AS to_mode,
               {seconds("end_date_time", "lead(start_date_time) OVER w")} AS wait
        FROM activities WHERE start_date_time IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY start_date_time, id))
    SELECT from_mode, to_mode, count(*) AS n_transitions, count(DISTINCT user_id) AS n_users,
           avg(wait) AS avg_wait_seconds,
           count(*) / sum(count(*)) OVER (PARTITION BY from_mode) AS share
    FROM neighbours WHERE from_mode IS NOT NULL AND to_mode IS NOT NULL AND wait BETWEEN 0 AND 1800
    GROUP BY from_mode, to_mode"""
