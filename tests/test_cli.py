"""The command-line job on small CSV files made up for the test."""

from __future__ import annotations

from cowatch.__main__ import main
from cowatch.plans.movielog import RULES_SCHEMA
from cowatch.sources.sinks import read_exported_csv


def test_cli_writes_ranked_rules(spark, tmp_path, capsys):
    (tmp_path / "m.csv").write_text('movieId,title\n10,A\n20,"B, the"\n30,C\n')
    (tmp_path / "r.csv").write_text("userId,movieId\n1,10\n1,20\n2,10\n2,20\n3,10\n3,30\n")
    out = str(tmp_path / "out")
    main(["--catalog", str(tmp_path / "m.csv"), "--log", str(tmp_path / "r.csv"), "--num-items", "3",
          "--min-support", "2", "--min-confidence", "0.5", "--out", out, "--show", "5"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert lines[0] == "If a user watches 'B, the', they also watch 'A' with confidence 1.00 (support=2)"
    rows = sorted(tuple(r) for r in read_exported_csv(spark, out, RULES_SCHEMA).collect())
    assert rows == [(10, 20, "A", "B, the", 2 / 3, 2), (20, 10, "B, the", "A", 1.0, 2)]
