"""Tests that a scratch directory is deleted when the scope that created it exits."""

from grainmill.sources import files
from grainmill.sources.scratch import create_scratch_dir, scratch_scope


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        inner_dir = create_scratch_dir(spark)
        files.write_text(spark, f"{inner_dir}/note.txt", "kept for a while")
        assert spark.read.text(inner_dir).first().value == "kept for a while"
    assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)
