"""Spreading small inputs over task slots, without piling copies onto one task."""

from __future__ import annotations

import pytest

from termlens.plans.common import spread


@pytest.fixture(autouse=True)
def asked_for(spark):
    spark.conf.set("termlens.spreadInput", "true")
    yield
    spark.conf.unset("termlens.spreadInput")


def test_spread_is_off_unless_asked_for(spark):
    spark.conf.unset("termlens.spreadInput")
    df = spark.range(10).coalesce(1)
    assert spread(df) is df


def test_spread_leaves_parallel_input_alone(spark):
    slots = spark.sparkContext.defaultParallelism
    df = spark.range(1000).repartition(slots * 2)
    assert spread(df) is df


def test_spread_balances_identical_rows(spark):
    slots = spark.sparkContext.defaultParallelism
    copies = spark.createDataFrame([("same review",)] * 4000, "text string").coalesce(1)
    sizes = [len(p) for p in spread(copies).rdd.glom().collect()]
    assert len(sizes) == slots
    # Hash spreading would put every copy into one task; round-robin keeps each near 1/slots.
    assert max(sizes) <= 1.05 * 4000 / slots
