"""A travel table partitioned by month, so that each month can be read or overwritten independently."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milewatt.sources.store import Store

_MONTH_PATTERN = "[0-9]{6}"
_DEFAULT_PARTITION = "other"


class MonthTable:
    """The table ``name`` at ``root``. Each write is published atomically and registers a temp view of that name.

    Rows are partitioned by a derived ``month`` column to allow partition pruning: ``tdaydate`` if it is six digits,
    otherwise 'other'. ``tdaydate`` stays in the data files because partition paths can't distinguish null from ''.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._root = root
        self.name = name

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises ``FileExistsError`` if it already exists."""
        store = Store(self._spark, self._root)
        if self.name in store:
            raise FileExistsError(f"{self._root} already has a table {self.name!r}")
        self._publish(store, df, keep=[])

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table's schema."""
        store = self._open_for(df)
        self._publish(store, df, keep=store.parts(self.name))

    def replace_month(self, month: str, df: DataFrame) -> None:
        """Overwrite the partition for ``month``. All rows must belong to that month; an empty ``df`` clears it."""
        if not re.fullmatch(_MONTH_PATTERN, month):
            raise ValueError(f"{month!r} is not a YYYYMM month")
        store = self._open_for(df)
        if not df.filter(~col("tdaydate").eqNullSafe(month)).isEmpty():
            raise ValueError(f"Some of the rows are not of month {month}")
        self._publish(
            store,
            df,
            [
                part
                for part in store.parts(self.name)
                if not part.endswith(f"/month={month}")
            ],
        )

    def read(self, month: str | None = None) -> DataFrame:
        """Read the whole table or a single month, without the derived partition column."""
        df = Store(self._spark, self._root).read(self.name)
        return (df if month is None else df.filter(col("month") == month)).drop("month")

    def _open_for(self, df: DataFrame) -> Store:
        store = Store(self._spark, self._root)
        store.check_schema(self.name, self._filed(df))
        return store

    @staticmethod
    def _filed(df: DataFrame) -> DataFrame:
        tdaydate = col("tdaydate")
        return df.withColumn(
            "month",
            when(tdaydate.rlike(rf"^{_MONTH_PATTERN}\z"), tdaydate).otherwise(
                _DEFAULT_PARTITION
            ),
        )

    def _publish(self, store: Store, df: DataFrame, keep: list[str]) -> None:
        # Write without repartitioning: shuffling by month would send all of a month's rows to a single task.
        store.write(self.name, self._filed(df), keep, partition_by="month")
        store.publish()
        store.read(self.name).createOrReplaceTempView(self.name)
