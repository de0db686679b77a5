from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from quayline import Lake, build_session
from quayline.frames import literal_rows
from tests.tables import get_data_folder

# The tests are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Some tests repeatedly discard a job's shuffle output, forcing stage retries.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
