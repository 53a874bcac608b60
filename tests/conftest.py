import os
import time
from contextlib import contextmanager
from unittest import mock

import pytest
from tillwright.session import build_session, using_settings
from tillwright.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark returns timestamps to Python in the local time zone, but the tests specify them in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs use all shuffle partitions, as large inputs do."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stop_before():
    """Inject a failure just before a job publishes a path containing the given substring, and assert that it fails."""

    @contextmanager
    def inject_failure(path_substring):
        original_publish = files.publish

        def failing_publish(spark, staging_path, target_path):
            if path_substring in target_path:
                raise RuntimeError("stopped by the test")
            original_publish(spark, staging_path, target_path)

        with mock.patch.object(files, "publish", failing_publish), pytest.raises(
            Exception
        ) as exc_info:
            yield
        assert "stopped by the test" in f"{exc_info.value} {exc_info.value!r}"

    return inject_failure
