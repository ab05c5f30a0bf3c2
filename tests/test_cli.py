import os

import pytest

from slotyard.__main__ import available, main
from tests.support import data_dir


def test_every_report_is_available():
    names = available()
    assert {"csv_scan", "missing_slots", "metrics_job", "batch_etl", "stream_metrics"} <= set(names)


def test_writes_a_report(spark, tmp_path):
    target = str(tmp_path / "out")
    main(["missing_slots", data_dir("sf0.01"), "--output", target])
    written = spark.read.parquet(target)
    assert written.columns == ["feed_id", "slot_ts", "batch_hour", "file_name"]
    assert written.count() > 0


def test_runs_with_one_batch_id_append_once(spark, tmp_path):
    for batch in ("2030031209", "2030031209", "2030031210"):
        main(["metrics_job", data_dir("sf0.001"), "--warehouse", str(tmp_path / "wh"), "--batch-id", batch])
    for table in ("min_max", "average"):
        assert spark.read.parquet(str(tmp_path / "wh" / table)).count() == 2


def test_runs_append_to_a_catalog_database(spark, tmp_path):
    name = f"metrics_{os.getpid()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    for options in ([], [], ["--batch-id", "1"], ["--batch-id", "1"]):
        main(["metrics_job", data_dir("sf0.001"), "--database", name, *options])
    assert spark.table(f"{name}.min_max").count() == spark.table(f"{name}.average").count() == 3
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_a_chosen_range_gives_its_slots_alone(spark, tmp_path):
    hour = ["--start", "2030-03-12 09:00", "--end", "2030-03-12 10:00"]
    main(["batch_completeness", data_dir("sf0.01"), *hour, "--output", str(tmp_path / "out")])
    hours = spark.read.parquet(str(tmp_path / "out")).select("batch_hour").distinct().collect()
    assert [str(row.batch_hour) for row in hours] == ["2030-03-12 09:00:00"]


def test_an_option_that_a_report_lacks_is_an_error():
    with pytest.raises(SystemExit):
        main(["csv_scan", data_dir("sf0.001"), "--warehouse", "wh"])
