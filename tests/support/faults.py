"""Fault injection that fails a job at a chosen write to simulate a node failure."""

import contextlib
from unittest import mock

import pytest

from tripledger.sources import stored


@contextlib.contextmanager
def stopped_before(table):
    """Inject and expect a failure after a batch of `table` is written, before it is published."""
    original_publish = stored.publish_folder

    def publish_or_fail(spark, staging_path, target_path):
        if f"/{table}/batch=" in target_path:
            raise RuntimeError("stopped by the test")
        original_publish(spark, staging_path, target_path)

    with mock.patch.object(stored, "publish_folder", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
