"""An append-only Parquet table with exactly-once writes per batch id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.storage import Location, draft_of


class BatchLog:
    """Stores each batch in a ``batch=N`` partition that is visible only once fully written."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        if self._root.child("_spark_metadata").exists():
            raise FileExistsError(
                f"{path} is another kind of table: a file sink wrote it"
            )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return the stored rows."""
        batch_dir = self._root.child(f"batch={batch_id}")
        if not batch_dir.exists():
            with draft_of(self._spark, batch_dir.path) as staging_path:
                df.write.parquet(staging_path)
        return self._spark.read.schema(self._schema).parquet(batch_dir.path)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        if not self._root.exists():
            return create_local_dataframe(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema).parquet(self._root.path).drop("batch")
        )
