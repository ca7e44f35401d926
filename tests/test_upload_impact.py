"""What a file alone changes in the rules equals mining the log with and without it."""

from __future__ import annotations

import pytest

from cowatch.plans import movielog
from cowatch.plans import movielog_sql as sql
from frame_rows import duck_connection, duck_rows, rows_of


@pytest.mark.parametrize("folder, min_support, min_confidence", [("sf0.01", 100, 0.7), ("sf0.001", 12, 0.5), ("odd", 20, 0.5)])
def test_equals_mining_with_each_file(spark, data_root, folder, min_support, min_confidence):
    path = f"{data_root}/{folder}"
    con = duck_connection(path, ["movies", "ratings", "upload_lines"])
    want = duck_rows(con, sql.upload_rule_impact_sql(min_support, min_confidence))
    assert rows_of(movielog.upload_rule_impact(spark, path, min_support, 1, min_confidence)) == want
    assert want
