"""The command line runs a job and prints its result."""

from churnlens.__main__ import main
from churnlens.schemas import TABLES
from support import data_dir


def test_quality_job_prints_a_table(spark, capsys):
    main(["quality", data_dir("odd"), "--rows", "10"])
    out = capsys.readouterr().out
    assert "table_name" in out and "feature_usage" in out


def test_feature_adoption_job(spark, capsys):
    main(["feature-adoption", data_dir("sf0.001")])
    assert "feature_name" in capsys.readouterr().out


def test_build_from_prefixed_csv_exports(spark, capsys, store_root):
    """The exports are made up for the test."""
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.write.option("header", True).option("escape", '"').csv(f"{store_root}/export_{table}.csv")
    main(["build", store_root, "--csv", "export_", "--rows", "3"])
    assert "mrr_per_seat" in capsys.readouterr().out
