"""Batch jobs write their tables, and the written tables read back equal."""

import tempfile

from pulsefold.plans import health, ingest, publish, registry


def test_ingest_and_publish_write_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="publish-")
    publish.ingest_reports(spark, small_dir, out)
    publish.validate_registry(spark, small_dir, out)
    publish.publish_health(spark, small_dir, f"{out}/health")
    assert spark.read.parquet(f"{out}/reports").count() == ingest.decode_reports(spark, small_dir).count()
    assert spark.read.parquet(f"{out}/rejects").count() == ingest.report_rejects(spark, small_dir).count()
    assert spark.read.parquet(f"{out}/unseeded").count() == registry.unseeded_reports(spark, small_dir).count()
    assert spark.read.parquet(f"{out}/registry_issues").count() == registry.registry_issues(spark, small_dir).count()
    written = {tuple(r) for r in spark.read.parquet(f"{out}/health").collect()}
    assert written == {tuple(r) for r in health.encode_health_records(spark, small_dir).collect()}
