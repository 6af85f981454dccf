"""Tests for exporting and ingesting metric pages."""

from grainmill.streaming.call_log import export_serving_metrics
from grainmill.streaming.ingestion import ingest_scrapes
from tests import brute_force
from tests.support import assert_same_rows


def test_pages_are_ingested_atomically(spark, any_data):
    assert_same_rows(
        ingest_scrapes(spark, any_data), brute_force.scraped_samples(any_data)
    )
