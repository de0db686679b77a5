"""Read access to a directory of Parquet tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayline.errors import ConfigError
from quayline.sources.locations import Location

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with an explicit schema. The read fails on a column type mismatch."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{_SUFFIX}"

    def views(self, *names: str) -> dict[str, Callable[[], DataFrame]]:
        """Return lazy loaders for the named tables (all by default), for use as SQL views."""
        if not names:
            entries = Location(self.spark, self.folder).names()
            names = tuple(
                name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)
            )
        if not names:
            raise ConfigError(f"there are no tables in {self.folder}")
        return {name: partial(self.__getitem__, name) for name in names}
