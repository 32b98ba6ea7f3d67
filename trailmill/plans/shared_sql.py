"""DuckDB expressions and CTEs shared by the ``_sql`` modules."""

# Unicode White_Space characters, for use inside a regex character class.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid_position_sql(prefix: str = "") -> str:
    return f"({prefix}lat BETWEEN -90 AND 90 AND {prefix}lon BETWEEN -180 AND 180)"


def km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between lat/lon columns prefixed ``a`` and ``b``."""
    return (
        f"(2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({b}lat - {a}lat) / 2), 2)"
        f" + cos(radians({a}lat)) * cos(radians({b}lat))"
        f" * pow(sin(radians({b}lon - {a}lon) / 2), 2)))))"
    )


def round_half_even_sql(value: str) -> str:
    return f"if(({value}) - floor({value}) = 0.5, 2 * round(({value}) / 2), round({value}))"


def cell(degrees: str, scale: int | str) -> str:
    return f"TRY_CAST({round_half_even_sql(f'{degrees} * {scale}')} AS BIGINT)"


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def stem(file_name: str) -> str:
    return rf"regexp_replace({file_name}, '\.[^.]*$', '')"


def parse_timestamp_sql(date: str, time: str) -> str:
    """Return SQL that parses date and time tokens into a timestamp, or null if either is invalid."""
    parts = [f"regexp_split_to_array({date}, '[-/]')[{n}]::BIGINT" for n in (1, 2, 3)]
    parts += [f"string_split({time}, ':')[{n}]::BIGINT" for n in (1, 2, 3)]
    return f"""CASE WHEN regexp_full_match({date}, '[0-9]{{4}}([-/][0-9][0-9]?){{2}}')
        AND {date} NOT LIKE '0000%'
        AND regexp_full_match({time}, '([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){{2}}')
        THEN TRY(make_timestamp({", ".join(parts)})) END"""


def _parse_number_sql(token: str) -> str:
    value = f"TRY_CAST({token} AS DOUBLE)"
    return f"if(regexp_full_match({token}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


TOKENS = f"regexp_extract_all(line_text, '[^,{_WHITESPACE_CHARS}]+')"
DURATION = seconds("start_date_time", "end_date_time")
YEAR = "year(start_date_time)::INT"

# Each point's distance, elapsed time and altitude change from the previous point in its activity.
STEPS_CTE = f"""
    pairs AS (
        SELECT *, (row_number() OVER w - 1)::INT AS seq, lag(id) OVER w AS prev_id,
               lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
               lag(altitude) OVER w AS prev_altitude, lag(date_time) OVER w AS prev_time
        FROM trackpoints WHERE activity_id IS NOT NULL
        WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
    steps AS (
        SELECT *, CASE WHEN {valid_position_sql()} AND {valid_position_sql("prev_")} THEN {km("prev_", "")} END AS step_km,
               {seconds("prev_time", "date_time")} AS step_seconds,
               nullif(altitude, -777)::BIGINT - nullif(prev_altitude, -777) AS altitude_change
        FROM pairs)"""

# Per-user altitude gain, gap count and number of activities with a gap.
USER_TOTALS_CTE = f"""{STEPS_CTE},
    user_totals AS (
        SELECT user_id, sum(greatest(altitude_change, 0))::BIGINT AS altitude_gain,
               count(*) FILTER (step_seconds >= 300) AS n_gaps,
               count(DISTINCT activity_id) FILTER (step_seconds >= 300) AS n_invalid_activities
        FROM steps JOIN activities ON activities.id = activity_id GROUP BY user_id)"""

# Points with a non-null activity id and valid coordinates.
VALID_POINTS_CTE = f"""
    located AS MATERIALIZED (
        SELECT * FROM trackpoints WHERE activity_id IS NOT NULL AND {valid_position_sql()})"""

# A delivery's parsed lines, per-file validation status, and accepted files and points with ids.
LOADED_FILES_CTE = f"""
    split AS MATERIALIZED (SELECT *, {TOKENS} AS t FROM trajectory_lines),
    numbers AS MATERIALIZED (
        SELECT user_id, file_name, line_no, line_text, {_parse_number_sql("t[1]")} AS lat,
               {_parse_number_sql("t[2]")} AS lon, {_parse_number_sql("t[4]")} AS feet, {_parse_number_sql("t[5]")} AS date_days,
               {parse_timestamp_sql("t[6]", "t[7]")} AS date_time
        FROM split),
    typed AS (
        SELECT *, TRY_CAST({round_half_even_sql("feet")} AS INT) AS altitude,
               line_no > 6 AND (lat IS NULL OR lon IS NULL OR altitude IS NULL
                                OR date_days IS NULL OR date_time IS NULL) AS is_bad
        FROM numbers),
    files AS (
        SELECT user_id, file_name, count(*) FILTER (line_no > 6) AS n_points,
               CASE WHEN n_points > 2500 THEN 'oversized' WHEN n_points = 0 THEN 'empty'
                    WHEN bool_or(is_bad) THEN 'malformed' ELSE 'accepted' END AS status,
               first(date_time ORDER BY line_no) FILTER (line_no > 6) AS start_date_time,
               last(date_time ORDER BY line_no) AS end_date_time
        FROM typed GROUP BY user_id, file_name),
    loaded AS (
        SELECT *, row_number() OVER (ORDER BY user_id, file_name) AS activity_id
        FROM files WHERE status = 'accepted'),
    loaded_points AS (
        SELECT typed.*, activity_id, row_number() OVER (ORDER BY activity_id, line_no) AS id,
               (row_number() OVER (PARTITION BY activity_id ORDER BY line_no) - 1)::INT AS seq
        FROM typed JOIN loaded USING (user_id, file_name) WHERE line_no > 6)"""

LABELED_IDS_CTE = f"""
    listed AS (
        SELECT DISTINCT regexp_replace(
            line_text, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS user_id
        FROM labeled_ids)"""

# All parsed labels, and labels deduplicated by user and label key, keeping the last occurrence.
LABELS_CTE = f"""
    all_labels AS (
        SELECT user_id, line_no, replace(t[1], '/', '') || replace(t[2], ':', '') AS label_key,
               {parse_timestamp_sql("t[1]", "t[2]")} AS start_date_time,
               {parse_timestamp_sql("t[3]", "t[4]")} AS end_date_time, t[5] AS transportation_mode
        FROM (SELECT *, {TOKENS} AS t FROM label_lines) WHERE line_no > 1 AND len(t) >= 5),
    last_labels AS (
        SELECT *, count(*) OVER w - 1 AS n_replaced FROM all_labels
        WINDOW w AS (PARTITION BY user_id, label_key) QUALIFY line_no = max(line_no) OVER w)"""

# The users in a delivery. Must follow LABELED_IDS_CTE in the WITH clause.
DELIVERY_USERS_CTE = """
    delivered AS (
        SELECT user_id, user_id IN (FROM listed) AS is_listed,
               user_id IN (SELECT user_id FROM label_lines) AS has_label_file,
               (SELECT count(DISTINCT file_name) FROM trajectory_lines l
                WHERE l.user_id = u.user_id) AS n_files
        FROM (SELECT user_id FROM trajectory_lines
              UNION SELECT split_part(folder_path, '/', 2) FROM dataset_folders
              WHERE regexp_full_match(folder_path, 'Data/[^/]+/Trajectory')) u),
    new_users AS (SELECT *, is_listed AND has_label_file AS has_labels FROM delivered)"""

# Loaded files left-joined to their candidate label. The mode is set only if the end times match.
MATCHED_LABELS_CTE = f"""{LOADED_FILES_CTE}, {LABELED_IDS_CTE}, {LABELS_CTE},
    matched AS (
        SELECT f.*, f.user_id IN (FROM listed) AS is_listed, l.line_no AS label_line_no,
               {seconds("f.end_date_time", "l.end_date_time")} AS end_offset_seconds,
               CASE WHEN f.end_date_time = l.end_date_time THEN l.transportation_mode END
                   AS transportation_mode
        FROM loaded f LEFT JOIN (FROM last_labels WHERE user_id IN (FROM listed)) l
          ON l.user_id = f.user_id AND l.label_key = {stem("f.file_name")})"""
