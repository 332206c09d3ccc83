"""End-to-end CLI tests, from loading the seven CSV files to generating a report."""

import pytest

from milewatt.cli import main
from milewatt.plans.catalog import JOBS
from milewatt.sources.delimited import read_lines
from tests.support import collect_sorted_rows

FILES = {
    "households": "HOUSEID,TDAYDATE\nH,200803\n",
    "vehicles": "HOUSEID,VEHID,TDAYDATE,EPATMPG\nH,01,200803,20\n",
    "persons": "HOUSEID,PERSONID\nH,01\n",
    "trips": "HOUSEID,PERSONID,TDTRPNUM,VEHID,TDAYDATE,TRPMILES\nH,01,01,01,200803,40\n",
    "electric-co2": "Code,Month,Value,Place,Label,Unit\nTXEIEUS,200803,190,1,Power,Mt\n",
    "transport-co2": "Code,Month,Value,Place,Label,Unit\nTEACEUS,200803,160,1,Transport,Mt\n",
    "generation": "Code,Month,Value,Place,Label,Unit\nELETPUS,200803,325000,1,All plants,GWh\n",
}


def test_load_report_and_export_end_to_end(spark, tmp_path, target, capsys):
    file_args = []
    for name, text in FILES.items():
        (tmp_path / f"{name}.CSV").write_text(text)
        file_args += [f"--{name}", str(tmp_path / f"{name}.CSV")]
    main(["load", target, "--strict", *file_args])
    assert "energy_catalog" in capsys.readouterr().out

    question_args = [
        "--question",
        "plugin_hybrid_scenario",
        "--question",
        "transport_co2_share",
    ]
    main(["report", target, *question_args, "--target", str(tmp_path / "report")])
    stdout = capsys.readouterr().out
    assert stdout.splitlines()[:7] == [
        "transport_co2_share",
        "Household vehicles in month: 200803 attributes 40.48% of total transportation CO2 emission",
        "plugin_hybrid_scenario",
        "Plug-in hybrids with 20 mile electric range:",
        "The difference in CO2 emission (million metric tons) is 32.381366 in 200803| a 50.00% change",
        "-----------------------------",
        "Plug-in hybrids with 40 mile electric range:",
    ]
    assert [
        file.read_text() for file in (tmp_path / "report" / "document").glob("part-*")
    ] == [stdout]

    main(
        [
            "run",
            "person_daily_miles",
            target,
            "--output",
            str(tmp_path / "miles"),
            "--format",
            "text",
        ]
    )
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "miles"))) == [
        ("H\t01\t1\t1\t40.00000\t40.00000\t",)
    ]

    with pytest.raises(SystemExit, match="already holds"):
        main(["load", target, *file_args[:2]])


def test_error_message_lists_missing_tables(spark, target):
    with pytest.raises(SystemExit, match="electric_co2.parquet"):
        main(["run", "grid_intensity", target])


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [
        name for name, description in listed_jobs if description.endswith(".")
    ] == list(JOBS)


@pytest.mark.parametrize(
    "arguments",
    [
        ["load", "somewhere"],
        ["report", "somewhere", "--question", "fuel_price"],
        ["run", "fuel_price", "somewhere"],
        ["run", "grid_intensity", "somewhere", "--target", "elsewhere"],
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
