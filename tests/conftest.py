import os
import subprocess
import sys
from contextlib import ExitStack

import pytest

from shelfcast.features.preprocessor import TrainingSet
from shelfcast.functions.folds import VALIDATION_AND_FULL_FIT
from shelfcast.session import build_session
from shelfcast.sources.tables import read_inputs
from shelfcast.workspace import changed_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path to the smallest supplied test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **made_up.odd_tables())


@pytest.fixture(scope="session")
def odd_training(spark, odd_tables) -> TrainingSet:
    train_df, test_df = read_inputs(spark, odd_tables)
    return TrainingSet.build(train_df, test_df, [200, "auto"], VALIDATION_AND_FULL_FIT)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
