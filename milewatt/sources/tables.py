"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.sources.schemas import SCHEMAS, SERIES_TABLES, SURVEY_TABLES
from milewatt.sources.store import Store

FILES_PER_BATCH = 1000


class Tables:
    """Access the tables at a location by name: ``Tables(spark, location)["trips"]``.

    The location is either the target of a load, or a folder with one ``<table>.parquet`` file or folder per table.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._store = Store(spark, location)

    def __getitem__(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if name in self._store:
            return self._store.read(name).selectExpr(*schema.columns)
        return self.spark.read.schema(schema.ddl).parquet(
            f"{self._store.root}/{name}.parquet"
        )

    def survey(self) -> dict[str, DataFrame]:
        """Return the households, vehicles, persons and trips tables."""
        return {table.name: self[table.name] for table in SURVEY_TABLES}

    def series(self) -> dict[str, DataFrame]:
        """Return the three energy series tables."""
        return {table.name: self[table.name] for table in SERIES_TABLES}

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read ``<name>.parquet`` as a stream that picks up new Parquet files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name].ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming source accepts a single file only as a glob. This glob matches either a file or a folder.
        return reader.parquet(f"{self._store.root}/{{{name}.parquet}}")
