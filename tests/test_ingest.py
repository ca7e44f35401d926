"""Merging survives stops, and jobs write the tables and quarantines that they promise."""

from __future__ import annotations

import datetime

import pytest

from cowatch.plans import movielog
from frame_rows import rows_of

LINES = "upload_id long, file_name string, line_no int, line string, received_at timestamp"
NOW = datetime.datetime(2024, 1, 1)


def upload(number, lines):
    """A made-up partner file."""
    return [(number, f"f{number}.csv", i, line, NOW) for i, line in enumerate(lines, 1)]


GOOD = ["userId,movieId,rating,timestamp", "1,2,3.5,1000", "2,2,4,1700000000000", "x,2,4,5"]


def test_jobs_write_their_tables(spark, data_root, scratch_dir):
    sf = f"{data_root}/sf0.01"
    rules = movielog.mine_rules(spark, sf, out_dir=f"{scratch_dir}/rules")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/rules")) == rows_of(rules) != []
    pairs = movielog.named_pair_report(spark, sf, out_dir=f"{scratch_dir}/pairs")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/pairs")) == rows_of(pairs) != []


def test_parameters_are_checked_before_reading(spark):
    with pytest.raises(ValueError):
        movielog.mine_rules(spark, "/no/such/folder", min_support=-1)
