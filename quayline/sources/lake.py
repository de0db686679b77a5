"""Storage layout of the data lake that jobs write to."""

from uuid import uuid4

from pyspark.sql import SparkSession

from quayline.sources.landing import LandingArea
from quayline.sources.locations import Location, folder_name, scratch
from quayline.sources.warehouse import Warehouse


class Lake:
    """The landing area, warehouse, models, stream inputs and checkpoints under one shared root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.landing = LandingArea(self.root / "landing")
        self.warehouse = Warehouse(self.root / "warehouse")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's checkpoint directory."""
        return cls(spark, scratch(spark, "lake").path)

    def new_model_path(self, model_name: str) -> str:
        """Return a unique path for a new version of a trained model."""
        return (self.root / "models" / folder_name(model_name) / uuid4().hex).path

    def inbox(self, stream_name: str) -> Location:
        """Return the input directory for a stream."""
        return self.root / "inboxes" / folder_name(stream_name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return (self.root / "checkpoints" / folder_name(stream_name)).path
