from pyspark.sql import functions as F

from ledgerline.operators import dataflow as D
from ledgerline.session import run_folder, scratch_root


def test_scratch_root_and_checkpoint(spark):
    root = scratch_root(spark)
    assert root
    assert run_folder(spark, "x").startswith(root)
    # checkpoint() works, so ranked sorts can cut their lineage.
    df = spark.range(10).select((F.col("id") % 3).alias("k"), "id")
    ranks = [r["rank"] for r in D.ranked_sort(df, [F.col("k"), F.col("id")]).orderBy("rank").collect()]
    assert ranks == list(range(1, 11))
