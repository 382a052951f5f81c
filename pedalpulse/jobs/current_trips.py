"""A trip table upserted from successive CSV deliveries, which may include corrected trips."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pedalpulse.operators.partitioning import build_range_predicates
from pedalpulse.schemas import DELIVERED_TRIP, TRIP, record
from pedalpulse.sources.csv_records import TRIP_CSV, parse_csv
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.sources.lines import extract_archived_lines, read_lines
from pedalpulse.sources.quarantine import (
    BAD,
    GOOD,
    REJECT_COLUMNS,
    STATUS,
    build_status_schema,
    with_status,
)

_TRIP_CSV_WITH_REQUIRED_ID = replace(TRIP_CSV, required=frozenset({"id"}))

# Trips and rejected lines share one table, so a delivery is read once and committed atomically.
# Trips are keyed by id alone, and rejected lines by file, rejection reason and raw text.
_STORED_SCHEMA = record(build_status_schema(DELIVERED_TRIP), copies=LongType())
_UPSERT_KEYS = ["id", STATUS, *REJECT_COLUMNS]
_TRIP_KEY_VALUES = {STATUS: GOOD, **dict.fromkeys(REJECT_COLUMNS)}


class CurrentTrips:
    """The latest delivered version of every trip id, stored at ``path``.

    Each row is versioned by its position in the delivery sequence, so merges are idempotent:
    deliveries can be applied in any order or grouping, or replayed after an interruption. The
    delivery number determines which version is latest, never the file modification time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, _STORED_SCHEMA, _UPSERT_KEYS, ["arrival"])

    def apply(
        self, source: str, separator: str = ",", delivery: int | None = None
    ) -> None:
        """Upsert new and corrected trips from ``source``.

        The delivery number is parsed from the file name, e.g. ``002.csv``, unless ``delivery`` is set.
        """
        lines = read_lines(
            self._spark, source, header=TRIP_CSV.header, delivery=delivery
        )
        self._merge(lines, separator)

    def backfill(
        self, archive: DataFrame, steps: int = 2, separator: str = ","
    ) -> None:
        """Upsert archived lines in ``steps`` separately committed batches, oldest files first."""
        for file_predicate in build_range_predicates(archive, "file_id", steps):
            self._merge(
                extract_archived_lines(
                    archive.where(file_predicate), header=TRIP_CSV.header
                ),
                separator,
            )

    def trips(self) -> DataFrame:
        """Return one typed trip per id."""
        return self._table.read(**_TRIP_KEY_VALUES).select(*TRIP.names)

    def rejects(self) -> DataFrame:
        """Return lines that are malformed or lack an id, with their occurrence count per file."""
        return (
            self._table.read()
            .where(F.col(STATUS) == BAD)
            .select(*REJECT_COLUMNS, "copies")
        )

    def _merge(self, lines: DataFrame, separator: str) -> None:
        parsed = with_status(
            parse_csv(lines, _TRIP_CSV_WITH_REQUIRED_ID, separator), DELIVERED_TRIP
        )
        is_valid = F.col(STATUS) == GOOD
        updates = parsed.withColumn("copies", (~is_valid).cast("long"))
        # Defer the shuffle for trips until read time. Count rejected lines now, since a replayed
        # file would otherwise inflate their counts.
        self._table.merge(updates, defer=is_valid, reduce=_count_bad_line_occurrences)


def _count_bad_line_occurrences(bad_lines: DataFrame) -> DataFrame:
    lines = bad_lines.drop("copies")
    return lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
