"""Fixtures that make a few kilobytes of text span multiple blocks and shards."""

import pytest

from trailmill.llm.corpus import BLOCK_BYTES_SETTING
from trailmill.llm.exchange import FAN_OUT_SETTING
from trailmill.session import using_settings


@pytest.fixture
def small_blocks(spark):
    with using_settings(
        spark, {BLOCK_BYTES_SETTING: 20_000, "spark.sql.shuffle.partitions": 2}
    ):
        yield


@pytest.fixture
def relayed(spark, small_blocks):
    """Limit the fan-out so that exchanges with more than four blocks are routed through relays."""
    with using_settings(spark, {FAN_OUT_SETTING: 4}):
        yield
