"""DuckDB reference SQL for the queries on the people and tokens tables."""

PERSON_RECORDS = "SELECT id, name, age FROM people"

PEOPLE_KEYED_CSV_EXPORT = PERSON_RECORDS

PEOPLE_CLEANUP = """
    SELECT id, coalesce(name, 'UNKNOWN') AS name_filled,
        if(name = '', 'UNKNOWN', name) AS name_replaced,
        coalesce(age, 2) AS age, if(NOT isnan(height), height, 0) AS height
    FROM people"""

DROP_INCOMPLETE_PEOPLE = """
    SELECT * FROM people WHERE name IS NOT NULL AND age IS NOT NULL AND NOT isnan(height)"""

DROP_EMPTY_PEOPLE = """
    SELECT * FROM people WHERE name IS NOT NULL OR age IS NOT NULL OR NOT isnan(height)"""

DROP_UNMEASURED_PEOPLE = (
    "SELECT * FROM people WHERE age IS NOT NULL AND NOT isnan(height)"
)

ROW_SHAPE_LABELS = """
    SELECT id,
        if(name IS NULL OR age IS NULL OR height IS NULL, 'don''t know', 'test') AS shape_label
    FROM people"""

TOKEN_NAME_COUNTS = """
    SELECT name, count(name) AS name_count, count(*) AS row_count FROM tokens GROUP BY 1"""

PRODUCT_SCORE_SUMS = "SELECT product_id, sum(score) AS score_sum FROM tokens GROUP BY 1"
