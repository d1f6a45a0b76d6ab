"""Jobs write where their caller says, and a second run adds to the first."""

from smogline import jobs


def test_etl_adds_to_the_named_table(spark, sf0001, scratch):
    for runs in (1, 2):
        status = jobs.etl_entry(spark, sf0001, f"{scratch}/table", f"{scratch}/clean").first()
        assert (status["status"], status["message"]) == (200, "ok") and status["rows_appended"] > 0
        assert spark.read.parquet(f"{scratch}/table").count() == runs * status["rows_appended"]
    assert spark.read.text(f"{scratch}/clean/snapshot/*").count() >= status["rows_appended"]
