"""The command-line entry point runs jobs and named queries."""

from starforge.__main__ import find_query, main
from tests.conftest import data_dir


def test_query_to_parquet(spark, tmp_path, capsys):
    out = tmp_path / "share"
    main(["query", "emissions_top_share", "--source", data_dir("sf0.001"), "--out", str(out)])
    assert spark.read.parquet(str(out)).columns == ["top10_pct"]
    main(["refresh", "--source", data_dir("sf0.001"), "--root", str(tmp_path / "wh")])
    printed = capsys.readouterr().out.splitlines()
    assert sum(1 for line in printed if line.startswith(("bronze", "silver", "gold"))) == 15


def test_unknown_query_is_refused():
    try:
        find_query("no_such_query")
    except SystemExit as exc:
        assert "no_such_query" in str(exc)
    else:
        raise AssertionError("expected SystemExit")
