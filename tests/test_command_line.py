"""Tests for running jobs from the command line."""

import pytest

from tests.support import highway, line, write_source
from trailweave.__main__ import main
from trailweave.jobs import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_cli_options(spark, tmp_path, output):
    ways = [
        highway(i, line((-100 * i, 0), (-100 * i, 9)), highway="cycleway")
        for i in range(3)
    ]
    source = write_source(tmp_path, highways=ways, roads=[])
    save_path = str(tmp_path / "saved")
    options = [
        "--window",
        "-150",
        "0",
        "-50.5",
        "5",
        "--zooms",
        "9",
        "12",
        "--save",
        save_path,
    ]
    main(["facility_layer_window", source, "--output", output, *options])
    assert spark.read.parquet(save_path).select("zoom", "osm_id").collect() == [(12, 1)]
