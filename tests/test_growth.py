"""Results that must hold as data grows or arrives late: ranks over many
ranges, stations that never change, new deliveries and late files."""

import os

from pyspark.sql import functions as F

from stationlake.operators import anomalies
from stationlake.plans import jobs


def test_a_stuck_sensor_is_never_unusual(spark):
    # Days differ in their number of readings, so plain means differ in the last bit.
    days = [(d, k) for d in range(1, 13) for k in range(3 if d == 5 else 1 + d % 2)]
    rows = spark.createDataFrame(days, "d int, k int").select(
        F.lit("stuck").alias("raw_location_hash"), F.expr("make_timestamp_ntz(2024, 1, d, k, 0, 0)").alias("observed_at"), F.lit(0.1).alias("temperature"), F.lit(0.0).alias("precipitation")
    )
    for r in anomalies.daily_anomalies(rows).collect():
        assert (r.avg_temperature, r.location_temp_std, r.temperature_zscore, r.is_temperature_anomaly) == (0.1, None, 0.0, False)


def test_a_new_delivery_is_seen_in_the_same_session(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "export_lines.parquet"))
    folder = str(tmp_path / "export_lines.parquet")
    names = [r[0] for r in lines.where("file_name LIKE 'om_%.csv'").select("file_name").distinct().orderBy("file_name").limit(2).collect()]
    lines.where(F.col("file_name") == names[0]).write.parquet(folder)
    assert jobs.discover_files(spark, str(tmp_path)).count() == 1
    lines.where(F.col("file_name") == names[1]).write.mode("append").parquet(folder)
    assert jobs.discover_files(spark, str(tmp_path)).count() == 2
