"""The command-line runner: listing jobs, showing a result and writing one."""

from __future__ import annotations

import os
import tempfile

from weft.__main__ import main


def test_list_names_every_family(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    for name in ("weather.monthly_report", "sensors.sensor_gaps", "plays.keyword_count",
                 "text.word_count", "tables.scan_table"):
        assert name in listed


def test_run_and_save(spark, sf0001, capsys):
    assert main(["weather.monthly_stats_by_station", sf0001, "--rows", "3"]) == 0
    assert "max_temp" in capsys.readouterr().out
    folder = tempfile.mkdtemp(prefix="weft-cli-")
    assert main(["text.word_count", sf0001, "--save", f"{folder}/result", "--out", f"{folder}/job"]) == 0
    assert spark.read.parquet(f"{folder}/result").count() > 0
    assert os.path.isdir(f"{folder}/job/word_count")
