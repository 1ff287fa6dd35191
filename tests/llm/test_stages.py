"""What intermediate steps leave on the disks."""

from pyspark.sql import functions as F

from matchlens.llm.bitmaps import bitmap_of
from matchlens.llm.stages import stored


def shuffled(spark):
    """Names of all shuffle files on this machine's disks."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in files.mkString("\n").split("\n") if "shuffle_" in path}


def test_finished_steps_leave_no_shuffles(spark):
    numbers = spark.range(1000).select(F.xxhash64("id").alias("number"))
    before = shuffled(spark)
    kept = stored(numbers.repartition(3, "number"), "numbers")
    bitmap_of(numbers.repartition(3, "number").distinct(), "number")
    assert shuffled(spark) <= before
    assert kept.count() == 1000
    numbers.repartition(3, "number").write.format("noop").mode("overwrite").save()
    assert not shuffled(spark) <= before  # other queries keep theirs
