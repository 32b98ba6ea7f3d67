"""DuckDB reference queries for the geography jobs, using brute-force pairwise comparisons."""

from trailmill.plans.shared_sql import (
    DURATION,
    VALID_POINTS_CTE,
    STEPS_CTE,
    cell,
    km,
    seconds,
    valid_position_sql,
)

_USER_POINTS_CTE = f"""{VALID_POINTS_CTE},
    owned AS MATERIALIZED (
        SELECT located.*, user_id FROM located JOIN activities ON activities.id = activity_id)"""

_TRIP_ENDS_CTE = f"""{VALID_POINTS_CTE},
    ends AS MATERIALIZED (
        SELECT DISTINCT ON (activity_id) * FROM located ORDER BY activity_id, id DESC)"""

_SITES_CTE = f"sites AS MATERIALIZED (FROM places WHERE {valid_position_sql()})"

# Each encounter appears in both directions: (a, b) and (b, a).
_ENCOUNTERS_CTE = f"""{_USER_POINTS_CTE},
    meetings AS MATERIALIZED (
        SELECT a.user_id AS user_a, b.user_id AS user_b, a.activity_id AS activity_a,
               b.activity_id AS activity_b, greatest(a.date_time, b.date_time) AS met
        FROM owned a JOIN owned b ON b.date_time BETWEEN a.date_time - INTERVAL 60 SECOND
                                                     AND a.date_time + INTERVAL 60 SECOND
        WHERE a.user_id <> b.user_id AND {km("a.", "b.")} <= 0.1)"""

# Connected components, labelled by minimum node ID. `links` must hold each edge in both directions.
_COMPONENTS_CTE = """
    components(node, component) USING KEY (node) AS (
        SELECT DISTINCT src, src FROM links
        UNION ALL
        SELECT dst, min(offer.component)
        FROM components offer JOIN links ON src = offer.node
        JOIN recurring.components known ON known.node = dst
        WHERE offer.component < known.component GROUP BY dst)"""

CELL_HEATMAP = f"""
    SELECT decimals, {cell("lat", "scale")} AS cell_lat, {cell("lon", "scale")} AS cell_lon,
           count(*) AS n_points, count(DISTINCT a.id) AS n_activities,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest([1, 2, 3]) AS decimals, unnest([10, 100, 1000]) AS scale
          FROM trackpoints WHERE {valid_position_sql()})
    LEFT JOIN activities a ON a.id = activity_id GROUP BY ALL"""

ORIGIN_DESTINATION_FLOWS = f"""
    WITH {VALID_POINTS_CTE},
    trips AS (
        SELECT activity_id,
               arg_min({cell("lat", 100)}, id) AS from_lat,
               arg_min({cell("lon", 100)}, id) AS from_lon,
               arg_max({cell("lat", 100)}, id) AS to_lat, arg_max({cell("lon", 100)}, id) AS to_lon
        FROM located GROUP BY activity_id HAVING count(*) >= 2)
    SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS n_trips,
           count(DISTINCT user_id) AS n_users,
           median({DURATION}) FILTER ({DURATION} >= 0) AS median_seconds
    FROM trips JOIN activities ON id = activity_id GROUP BY ALL"""

ROAD_SPEED_BY_HOUR = f"""
    WITH {STEPS_CTE},
    hourly AS (
        SELECT {cell("prev_lat", 100)} AS cell_lat, {cell("prev_lon", 100)} AS cell_lon,
               hour(prev_time)::INT AS hour_of_day, count(*) AS n_steps, sum(step_km) AS km,
               sum(step_seconds) / 3600 AS hours
        FROM steps JOIN activities a ON a.id = activity_id
        WHERE transportation_mode IN ('car', 'taxi', 'bus') AND step_km IS NOT NULL
          AND step_seconds BETWEEN 1 AND 299
        GROUP BY ALL)
    SELECT cell_lat, cell_lon, hour_of_day, n_steps, km / hours AS speed_kmh,
           speed_kmh / nullif(sum(km) OVER w / sum(hours) OVER w, 0) AS speed_ratio
    FROM hourly WINDOW w AS (PARTITION BY cell_lat, cell_lon)"""

USER_HOME_RANGE = f"""
    WITH {_USER_POINTS_CTE},
    timed AS (FROM owned WHERE date_time IS NOT NULL),
    cells AS (
        SELECT user_id, {cell("lat", 1000)} AS cell_lat, {cell("lon", 1000)} AS cell_lon,
               count(DISTINCT date_time::DATE) AS n_days, count(*) AS n_points
        FROM timed GROUP BY ALL),
    bases AS (
        SELECT DISTINCT ON (user_id) *, count(*) OVER (PARTITION BY user_id) AS n_cells,
               cell_lat / 1000 AS base_lat, cell_lon / 1000 AS base_lon
        FROM cells ORDER BY user_id, n_days DESC, n_points DESC, cell_lat, cell_lon)
    SELECT user_id, cell_lat, cell_lon, n_days, n_cells,
           sqrt(avg(pow({km("base_", "")}, 2))) AS rms_km, max({km("base_", "")}) AS max_km
    FROM bases JOIN timed USING (user_id) GROUP BY ALL"""

PLACE_VISITORS = f"""
    WITH {_USER_POINTS_CTE}, {_SITES_CTE}
    SELECT place_id, user_id, count(*) AS n_points, count(DISTINCT activity_id) AS n_activities,
           min(date_time) AS first_seen, max(date_time) AS last_seen
    FROM owned p JOIN sites s ON {km("s.", "p.")} * 1000 <= radius_m AND NOT isnan(radius_m)
    GROUP BY ALL"""

PLACE_BOUNDARY_VISITS = f"""
    WITH {VALID_POINTS_CTE},
    p AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS i FROM located),
    edges AS MATERIALIZED (
        FROM (SELECT place_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
              FROM places WHERE len(boundary) >= 3)
        QUALIFY bool_and(coalesce({valid_position_sql("a.")}, false)) OVER (PARTITION BY place_id)),
    inside AS (
        SELECT place_id, activity_id, id, i, date_time
        FROM p JOIN edges ON p.lat >= least(a.lat, b.lat) AND p.lat < greatest(a.lat, b.lat)
        WHERE p.lon < a.lon + (b.lon - a.lon) * ((p.lat - a.lat) / (b.lat - a.lat))
        GROUP BY ALL HAVING count(*) % 2 = 1),
    runs AS (
        SELECT *, i - row_number() OVER (PARTITION BY place_id, activity_id ORDER BY i) AS run
        FROM inside)
    SELECT place_id, min(id) AS first_point_id, activity_id, max(id) AS last_point_id,
           first(date_time ORDER BY id) AS entered_at, last(date_time ORDER BY id) AS left_at,
           count(*) AS n_points
    FROM runs GROUP BY place_id, activity_id, run"""

NEAREST_PLACE_TO_TRIP_END = f"""
    WITH {_TRIP_ENDS_CTE}, {_SITES_CTE},
    chosen AS (
        SELECT activity_id, id,
               (SELECT min({{'m': {km("s.", "e.")} * 1000, 'place': place_id, 'radius': radius_m}})
                FROM sites s) AS nearest
        FROM ends e)
    SELECT activity_id, id AS point_id, nearest.place AS place_id, nearest.m AS distance_m,
           coalesce(nearest.m <= nearest.radius AND NOT isnan(nearest.radius), false)
               AS within_radius
    FROM chosen WHERE nearest IS NOT NULL"""

TRIP_END_CLUSTERS = f"""
    WITH RECURSIVE {_TRIP_ENDS_CTE},
    near AS MATERIALIZED (
        SELECT a.activity_id AS src, b.activity_id AS dst
        FROM ends a JOIN ends b ON {km("a.", "b.")} <= 0.1),
    cores AS (SELECT src FROM near GROUP BY src HAVING count(*) >= 4),
    links AS MATERIALIZED (FROM near WHERE src IN (FROM cores) AND dst IN (FROM cores)),
    {_COMPONENTS_CTE}
    SELECT src AS activity_id,
           CASE WHEN count(*) >= 4 THEN 'core' WHEN count(component) > 0 THEN 'border'
                ELSE 'noise' END AS role,
           min(component) AS cluster_id
    FROM near LEFT JOIN components ON node = dst GROUP BY src"""

CLOSE_ENCOUNTERS = f"""
    WITH {_ENCOUNTERS_CTE}
    SELECT user_a, user_b, count(DISTINCT (activity_a, activity_b)) AS n_activity_pairs,
           min(met) AS first_met, max(met) AS last_met
    FROM meetings WHERE user_a < user_b GROUP BY ALL"""

ENCOUNTER_GROUPS = f"""
    WITH RECURSIVE {_ENCOUNTERS_CTE},
    links AS MATERIALIZED (
        SELECT user_a AS src, user_b AS dst FROM meetings
        UNION SELECT user_id, user_id FROM activities),
    {_COMPONENTS_CTE}
    SELECT node AS user_id, component AS group_id,
           count(*) OVER (PARTITION BY component) AS group_size,
           (SELECT count(*) - 1 FROM links WHERE src = node) AS n_contacts
    FROM components"""

CONTACT_CHAIN = f"""
    WITH RECURSIVE {_ENCOUNTERS_CTE},
    reached(user_id, since) AS (
        SELECT '112', '-infinity'::TIMESTAMP
        UNION
        SELECT user_b, min(met) FROM reached JOIN meetings ON user_a = user_id AND met >= since
        GROUP BY user_b)
    SELECT user_id, min(since) AS reached_at,
           user_id IN (SELECT user_b FROM meetings WHERE user_a = '112') AS met_source
    FROM reached WHERE user_id <> '112' GROUP BY user_id"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE {_USER_POINTS_CTE},
    busy AS MATERIALIZED (
        SELECT {cell("lat", 1000)} AS y, {cell("lon", 1000)} AS x,
               count(DISTINCT user_id) AS n_users
        FROM owned GROUP BY ALL HAVING n_users >= 3),
    links AS MATERIALIZED (
        SELECT [a.y, a.x] AS src, [b.y, b.x] AS dst
        FROM busy a JOIN busy b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) <= 1),
    {_COMPONENTS_CTE}
    SELECT y AS cell_lat, x AS cell_lon, n_users, component[1] AS region_lat,
           component[2] AS region_lon, count(*) OVER (PARTITION BY component) AS region_size
    FROM busy JOIN components ON node = [y, x]"""

CELL_RANK = f"""
    WITH RECURSIVE {VALID_POINTS_CTE},
    cells AS (
        SELECT activity_id, id, [{cell("lat", 1000)}, {cell("lon", 1000)}] AS src FROM located),
    moves AS (
        SELECT src, lead(src) OVER (PARTITION BY activity_id ORDER BY id) AS dst
        FROM cells QUALIFY src <> dst),
    shares AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM moves),
    nodes AS MATERIALIZED (
        SELECT node, count(*) OVER () AS n, node NOT IN (SELECT src FROM shares) AS is_dead_end
        FROM (SELECT src AS node FROM shares UNION SELECT dst FROM shares)),
    ranks AS (
        SELECT *, 0 AS step, 1 / n AS score FROM nodes
        UNION ALL
        SELECT node, n, is_dead_end, step + 1,
               0.15 / n + 0.85 * (coalesce(received, 0)
                                  + sum(if(is_dead_end, score, 0)) OVER () / n)
        FROM ranks LEFT JOIN (SELECT dst, sum(score * share) AS received
                              FROM ranks JOIN shares ON src = node GROUP BY dst) ON dst = node
        WHERE step < 20)
    SELECT node[1] AS cell_lat, node[2] AS cell_lon, score FROM ranks WHERE step = 20"""

TRAVEL_TIME_TO_CENTRE = f"""
    WITH RECURSIVE {VALID_POINTS_CTE},
    p AS (
        SELECT *, [{cell("lat", 100)}, {cell("lon", 100)}] AS src
        FROM located WHERE date_time IS NOT NULL),
    links AS MATERIALIZED (
        SELECT src, dst, min(cost) AS cost
        FROM (SELECT src, arg_max(src, id) OVER w AS dst,
                     {seconds("date_time", "arg_max(date_time, id) OVER w")} AS cost
              FROM p WINDOW w AS (PARTITION BY activity_id))
        WHERE src <> dst AND cost > 0 GROUP BY ALL),
    best(node, way) USING KEY (node) AS (
        SELECT [3992, 11640]::BIGINT[], [0, 0]::BIGINT[]
        UNION ALL
        SELECT src, offer
        FROM (SELECT src, min([way[1] + cost, way[2] + 1]) AS offer
              FROM best JOIN links ON dst = node GROUP BY src)
        LEFT JOIN recurring.best known ON known.node = src
        WHERE known.way IS NULL OR offer < known.way)
    SELECT node[1] AS cell_lat, node[2] AS cell_lon, way[1] AS total_seconds, way[2]::INT AS n_links
    FROM best"""

FREQUENT_ROUTES = f"""
    WITH {_USER_POINTS_CTE},
    entries AS (
        SELECT *, {cell("lat", 100)} || ':' || {cell("lon", 100)} AS district FROM owned
        WINDOW w AS (PARTITION BY activity_id ORDER BY id)
        QUALIFY district IS DISTINCT FROM lag(district) OVER w),
    paths AS (
        SELECT activity_id, user_id, list(district ORDER BY id) AS path FROM entries GROUP BY ALL),
    frequent AS MATERIALIZED (
        SELECT path[head:tail] AS cells, array_to_string(cells, '>') AS route,
               count(DISTINCT user_id) AS n_users, count(DISTINCT activity_id) AS n_activities
        FROM paths, generate_series(1, len(path)) heads(head),
             generate_series(head + 2, len(path)) tails(tail)
        WHERE list_unique(cells) = len(cells) GROUP BY ALL HAVING n_users >= 5)
    SELECT route, len(cells)::INT AS n_cells, n_users, n_activities,
           NOT EXISTS (FROM frequent longer WHERE longer.route <> own.route
                       AND contains('>' || longer.route || '>', '>' || own.route || '>')
                       ) AS is_maximal
    FROM frequent own"""

EXPORT_TRACKS_GEOJSON = f"""
    WITH {VALID_POINTS_CTE},
    steps AS (
        SELECT activity_id, id, lat, lon, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
               coalesce(abs(lon - prev_lon) > 180, false) AS is_cut
        FROM located WINDOW w AS (PARTITION BY activity_id ORDER BY id)
        QUALIFY count(*) OVER (PARTITION BY activity_id) > 1),
    parts AS (
        SELECT *, 1 + sum(is_cut::INT) OVER (PARTITION BY activity_id ORDER BY id) AS part_no,
               180 - abs(prev_lon) AS lead_in, lead_in + (180 - abs(lon)) AS span,
               if(span = 0, prev_lat, prev_lat + (lat - prev_lat) * lead_in / span) AS cut_lat
        FROM steps),
    positions AS (
        SELECT activity_id, part_no, id, 1 AS turn, lon, lat FROM parts
        UNION ALL
        SELECT activity_id, part_no - unnest([1, 0]), id, 0, unnest([180, -180]) * sign(prev_lon),
               cut_lat
        FROM parts WHERE is_cut)
    SELECT activity_id, part_no::INT AS part_no,
           row_number() OVER (PARTITION BY activity_id, part_no ORDER BY p.id, turn)::INT
               AS position_no,
           lon, lat, user_id, transportation_mode, start_date_time, end_date_time
    FROM positions p JOIN activities a ON a.id = activity_id"""

# All columns of ``publish_masked_tracks`` except the track code, which is randomly generated.
MASKING_VERDICTS = f"""
    WITH {_USER_POINTS_CTE},
    usable AS MATERIALIZED (FROM owned WHERE date_time IS NOT NULL),
    ends AS MATERIALIZED (
        FROM usable WINDOW w AS (PARTITION BY activity_id)
        QUALIFY id = min(id) OVER w OR id = max(id) OVER w),
    away AS (
        SELECT id, user_id, {cell("lat", 1000)} AS cell_lat, {cell("lon", 1000)} AS cell_lon,
               date_trunc('hour', date_time) AS hour_start
        FROM usable p ANTI JOIN ends e ON e.user_id = p.user_id AND {km("p.", "e.")} * 1000 <= 200),
    published AS (
        FROM away QUALIFY count(DISTINCT user_id) OVER (PARTITION BY cell_lat, cell_lon) >= 5)
    SELECT id AS point_id,
           CASE WHEN id NOT IN (SELECT id FROM usable) THEN 'unusable'
                WHEN id NOT IN (SELECT id FROM away) THEN 'near_end'
                WHEN hour_start IS NULL THEN 'rare_cell' ELSE 'published' END AS verdict,
           cell_lat, cell_lon, hour_start
    FROM trackpoints LEFT JOIN published USING (id)"""
