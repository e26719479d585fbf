import inspect

import pytest

from quaystar.cli import main
from quaystar.jobs import all_jobs
from quaystar.settings import Settings


def test_every_job_is_listed_and_has_a_description(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    for name, job in all_jobs().items():
        assert f"  {name} " in listing and inspect.getdoc(job).splitlines()[0].endswith(
            "."
        )


def test_options_override_environment_variables():
    env = {
        "QUAYSTAR_WAREHOUSE": "a",
        "QUAYSTAR_STRICT": "True",
        "QUAYSTAR_KEY_FLOOR": "7",
    }
    assert Settings.from_env(env, warehouse="b") == Settings(
        warehouse="b", strict=True, key_floor=7
    )
    with pytest.raises(ValueError):
        Settings.from_env({"QUAYSTAR_STRICT": "maybe"})


def test_cli_runs_load_and_forecast_jobs(spark, harbour, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("QUAYSTAR_WAREHOUSE", f"{tmp_path}/star")
    assert main(["growth_forecast"]) == 1
    assert "no warehouse" in capsys.readouterr().err
    assert (
        main(
            [
                "load_voyage_feed",
                "--voyage-feed",
                f"{harbour}/voyages.csv",
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert main(["growth_forecast", "--result", f"{tmp_path}/forecast"]) == 0
    assert "voyages_5_years" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/forecast").first().voyages_5_years == 15
