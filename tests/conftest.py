import os
import uuid

import pytest

from pollmood import schemas
from pollmood.operators.scoring import LexiconScorer
from pollmood.session import build_session
from pollmood.sources.catalog import Namespace
from tests.awkward_tables import write_tables
from tests.support import LEXICON


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, schemas.LEXICON)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return LexiconScorer(lexicon)


@pytest.fixture
def new_catalog(spark, tmp_path):
    """Return a factory that opens the test's table folder in a fresh namespace, simulating a new process."""
    return lambda: Namespace(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables")
    )


@pytest.fixture
def namespace(new_catalog):
    return new_catalog()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_option(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
