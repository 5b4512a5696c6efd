import random

import pytest

from cuadre.session import configure_session


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that splits small inputs across multiple tasks and Arrow batches, with auto-broadcast off."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture
def draw():
    return random.Random(11)
