"""Settings that follow the size of the input."""

from cohortlab.session import INPUT_PER_PARTITION, deal_finely


def test_shuffle_partitions_grow_with_the_input(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        for size, partitions in ((1, before), (99.5 * INPUT_PER_PARTITION, "100"), (1, "100")):
            deal_finely(spark, int(size))
            assert spark.conf.get(name) == partitions
    finally:
        spark.conf.set(name, before)
