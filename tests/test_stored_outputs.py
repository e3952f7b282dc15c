"""Tests for the side outputs that queries write to the shared checkpoint directory."""

from pathlib import Path

import pytest
from matinee.plans import ingest
from tests.support import collect_sorted_rows


def write_output(spark, label):
    (path,) = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"matinee-{label}-*")
    return str(path)


def test_quarantine_counts_match_reported_rejections(spark, tables):
    report = ingest.rating_integrity_report(spark, tables.folder)
    quarantine_groups = spark.read.parquet(write_output(spark, "quarantine")).groupBy(
        "source_name", "verdict"
    )
    rejected = report.filter("verdict <> 'ok'").drop("user_count")
    assert (
        collect_sorted_rows(quarantine_groups.count())
        == collect_sorted_rows(rejected)
        != []
    )
