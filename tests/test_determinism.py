"""Results depend on line order as data, never on how rows are stored or partitioned."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from orderfeed.plans import line_jobs as LJ
from orderfeed.plans import order_jobs as OJ
from orderfeed.sources.tables import SCHEMAS

from .compare import assert_same, spark_rows


def test_shuffled_storage_gives_the_same_results(spark, sf001, tmp_path):
    shuffled = tmp_path / "tables"
    shuffled.mkdir()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        if not path.endswith("staged_lines.parquet"):
            shutil.copy(path, shuffled / os.path.basename(path))
    staged = spark.read.schema(SCHEMAS["staged_lines"]).parquet(os.path.join(sf001, "staged_lines.parquet"))
    staged.orderBy(F.rand(11)).repartition(7).write.parquet(str(shuffled / "staged_lines.parquet"))
    for job in [OJ.nested_orders, OJ.order_items, OJ.route_shipping, LJ.split_lines, OJ.shipping_summary]:
        assert_same(spark_rows(job(spark, str(shuffled))), spark_rows(job(spark, sf001)))
