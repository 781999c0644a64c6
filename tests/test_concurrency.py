"""Test that concurrent jobs inherit the caller's local properties and are isolated from each other."""

from threading import Barrier

from martmill.operators.concurrency import map_concurrently


def test_local_properties_are_inherited_and_isolated_per_thread(spark):
    sc, names = spark.sparkContext, ["a", "b", "c"]
    barrier = Barrier(len(names), timeout=30)

    def set_and_read_properties(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.own"), sc.getLocalProperty("test.inherited")

    sc.setLocalProperty("test.inherited", "caller")
    try:
        assert map_concurrently(spark, set_and_read_properties, names) == [
            (name, "caller") for name in names
        ]
    finally:
        sc.setLocalProperty("test.inherited", None)
    assert sc.getLocalProperty("test.own") is None
