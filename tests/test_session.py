"""Files of finished steps are deleted while the job goes on."""

from __future__ import annotations

import gc
import time

from mizan.session import checkpoint_dir, free_unused_files


def test_shuffle_files_of_a_finished_step_are_freed(spark):
    checkpoint_dir(spark)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(f) for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    kept = spark.range(1000).repartition(7).checkpoint()
    made = files() - before
    assert made
    for _ in range(40):
        gc.collect()
        free_unused_files(spark)
        if not made & files():
            break
        time.sleep(0.5)
    assert not made & files()
    assert kept.count() == 1000
