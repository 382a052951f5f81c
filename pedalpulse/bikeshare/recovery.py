"""Recovery of missing or unlisted terminal ids from the station names recorded on trips."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import get_distinct_station_ids
from pedalpulse.bikeshare.trips import TRIP_ENDPOINTS, join_route_endpoints
from pedalpulse.functions.user_defined import register_scalar_udf
from pedalpulse.session import prepare_python_workers
from pedalpulse.storage import materialize


def letters_and_numbers(name: str) -> str:
    """Normalise a name to case-folded alphanumeric characters without accents."""
    normalized = unicodedata.normalize("NFKD", name).casefold()
    return "".join(char for char in normalized if unicodedata.category(char)[0] in "LN")


def recover_terminals(
    trips: DataFrame,
    stations: DataFrame,
    normalize_name: Callable[[str], str | None] = letters_and_numbers,
) -> DataFrame:
    """Return each trip's id and both terminals, marked ``listed``, ``recovered`` or ``unresolved``.

    ``normalize_name`` maps a station name to a join key. An unlisted terminal is replaced if its
    key matches exactly one distinct station id. A null or empty key never matches.

    ``normalize_name`` remains registered as the SQL UDF ``match_form``. It is called once per
    station and once per distinct name that needs recovery, not once per trip.
    """
    spark = trips.sparkSession
    prepare_python_workers(spark)
    register_scalar_udf(spark, "match_form", normalize_name, "string")
    joined = join_route_endpoints(trips, get_distinct_station_ids(stations, "id"))
    unmatched_names = (
        F.when(F.col(f"{endpoint}_id").isNull(), F.col(f"{endpoint}_station"))
        for endpoint in TRIP_ENDPOINTS
    )
    terminal_lookup = spark.sql(
        """
        WITH wanted AS (SELECT name, match_form(name) AS form FROM {names}),
        listed AS (SELECT id, match_form(name) AS form FROM {stations})
        SELECT name, id FROM wanted
        JOIN (SELECT form, min(id) AS id FROM listed GROUP BY form HAVING min(id) = max(id))
        USING (form) WHERE form <> ''
        """,
        names=joined.select(
            F.explode(F.array(*unmatched_names)).alias("name")
        ).distinct(),
        stations=stations,
    )
    terminal_lookup = materialize(terminal_lookup, "recovered-terminals")

    output_cols = []
    for endpoint in TRIP_ENDPOINTS:
        name_col = f"{endpoint}_station"
        listed_id = F.col(f"{endpoint}_id")
        recovered_id = F.col(f"{endpoint}_match")
        joined = joined.join(
            terminal_lookup.toDF(name_col, f"{endpoint}_match"), name_col, "left"
        )
        status = F.when(listed_id.isNotNull(), "listed").when(
            recovered_id.isNotNull(), "recovered"
        )
        output_cols.append(
            F.coalesce(listed_id, recovered_id, f"{endpoint}_terminal").alias(
                f"{endpoint}_terminal"
            )
        )
        output_cols.append(status.otherwise("unresolved").alias(f"{endpoint}_status"))
    return joined.select("id", *output_cols)
