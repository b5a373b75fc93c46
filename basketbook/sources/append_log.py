"""An append-only table partitioned by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.sources.stored import LOAD_COLUMN, StoredTable

_COMPACTED_SUFFIX = "-folded"


class AppendLog:
    """An append-only log of loads, with files sorted by `key` to enable data skipping.

    Once `loads_per_folder` uncompacted loads accumulate, they are compacted into one partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: str, loads_per_folder: int = 64
    ) -> None:
        self._table = StoredTable(spark, location, LOAD_COLUMN)
        self._key = key
        self._loads_per_folder = loads_per_folder

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows of a load, unless that load has already been written."""
        self._table.append(df.sortWithinPartitions(self._key), load_id)
        uncompacted_loads = [
            name
            for name in self._loads_before(load_id)
            if not name.endswith(_COMPACTED_SUFFIX)
        ]
        if len(uncompacted_loads) >= self._loads_per_folder:
            name = uncompacted_loads[-1] + _COMPACTED_SUFFIX
            uncompacted_df = self._table.read(uncompacted_loads)
            compacted_df = (
                uncompacted_df.repartitionByRange(self._key, *uncompacted_df.columns)
                .sortWithinPartitions(self._key)
                .withColumn(LOAD_COLUMN, F.lit(name))
            )
            self._table.replace_partitions(
                compacted_df, [*uncompacted_loads, name], balanced=True
            )

    def of(self, load_id: str) -> DataFrame:
        """Return the rows appended by `load_id`, which must be the latest load."""
        return self._table.read([load_id]).drop(LOAD_COLUMN)

    def before(self, load_id: str) -> DataFrame | None:
        """Return the rows of all loads before `load_id`, or None if there are no earlier loads."""
        earlier_loads = self._loads_before(load_id)
        return (
            self._table.read(earlier_loads).drop(LOAD_COLUMN) if earlier_loads else None
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Return all rows, or an empty DataFrame with the DDL `schema` if nothing was appended."""
        return self._table.read_or_empty(schema).drop(LOAD_COLUMN)

    def _loads_before(self, load_id: str) -> list[str]:
        return [name for name in self._table.stored_loads() if name < load_id]
