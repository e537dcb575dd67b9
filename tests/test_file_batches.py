"""Tests that Python decodes bounded batches regardless of how many files a task reads. All files are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, rpad

from countrymart.audits.sources import audit_files
from countrymart.plans import staging
from countrymart.sources import decoders, population_xml
from countrymart.sources.files import extract
from countrymart.sources.store import TableStore
from tests.made_up_files import build_population_xml
from tests.support import create_table_df

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def delivery(spark, monkeypatch):
    """Build 6 MB of single-record files per core and patch the decoder to fail on batches of 3 MB or more."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes >= 3 << 20:
            raise ValueError(f"A batch holds {batch.nbytes} bytes")
        return batch

    size_check_udf = arrow_udf(check_batch_size, "binary")
    monkeypatch.setattr(
        population_xml,
        "xml_records",
        lambda file_bytes: decoders.xml_records(size_check_udf(file_bytes)),
    )
    return spark.range(24 * spark.sparkContext.defaultParallelism).select(
        col("id").alias("file_id"),
        lit("xml").alias("file_kind"),
        lit("padded.xml").alias("file_name"),
        rpad(
            lit(build_population_xml([("Alba", "ALB", 2020, 1)])), 256 << 10, lit(b" ")
        ).alias("file_bytes"),
    )


def test_staging_decodes_in_small_batches_and_preserves_session_config(
    spark, delivery, tmp_path
):
    original_limit = spark.conf.get(BATCH_SETTING)
    staged = staging.stage_files(
        delivery,
        create_table_df(spark, "country_aliases", []),
        TableStore(spark, tmp_path),
    )
    assert staged.read("population").count() == delivery.count()
    assert spark.conf.get(BATCH_SETTING) == original_limit


def test_extract_decodes_in_small_batches(spark, delivery):
    assert extract(spark, delivery, ["xml"]).population().count() == delivery.count()


def test_audit_decodes_in_small_batches(delivery):
    assert (
        audit_files(delivery).filter("readable AND row_count = 1").count()
        == delivery.count()
    )
