"""DuckDB reference SQL for the queries on the stations table."""

LANDMARK_DOCK_STATS = """
    SELECT landmark, count(*) AS station_count,
        sum(dockcount)::BIGINT AS total_docks, avg(dockcount) AS mean_docks
    FROM stations GROUP BY 1"""

STATION_DERIVED_COLUMNS = """
    SELECT id, name AS station_name, 'STATION' AS kind,
        try_cast(id::HUGEINT + 1 AS BIGINT) AS next_id, id || 'test' AS id_text,
        id % 8 AS id_remainder, try_cast(trunc(lon) AS INT) AS whole_lon
    FROM stations"""

STATION_RELABEL = """
    SELECT id, if(id IN (2, 3), 'new name if id is ' || id, name) AS name,
        if(id IN (2, 3), 'new name if id is ' || id, NULL) AS new_label
    FROM stations"""

STATIONS_BY_NAME_LENGTH = """
    SELECT row_number() OVER (
            ORDER BY length(name) DESC NULLS LAST, id NULLS FIRST, name
        ) AS row_no,
        id, name, length(name)::INT AS name_length
    FROM stations ORDER BY row_no"""
