"""The command line lists and prints reports."""

from hubpulse.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "weekly_star_momentum" in names and "gold_build" in names


def test_report(spark, data_root, capsys):
    assert main(["report", "audit_actor_bots", "--folder", f"{data_root}/sf0.001"]) == 0
    out = capsys.readouterr().out
    assert "actors" in out and "bots" in out
