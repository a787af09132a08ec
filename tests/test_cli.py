"""Tests for the CLI: store lifecycle commands and help output."""

from pathlib import Path

import pytest

from wakeline.cli import main
from wakeline.queries.catalog import discover_queries
from wakeline.storage import tables


def test_adopt_load_and_maintenance_commands(store, awkward_folder, capsys):
    def run_cli(*args):
        main([*args, "--store", store.root])
        return capsys.readouterr().out

    run_cli("adopt", awkward_folder)
    countries_path = f"{awkward_folder}/country_codes.parquet"
    run_cli(
        "load", f"{awkward_folder}/ais_reports.parquet", "--countries", countries_path
    )
    run_cli("compact")
    run_cli("repair")
    run_cli("expire", "--before", "2024-03-27")

    check_output = run_cli("check").replace(" ", "")
    assert "|repeated_message|0|" in check_output
    assert "|trajectory_out_of_order|0|" in check_output
    assert min(store.snapshot().days(tables.MESSAGE)) == "2024-03-27"

    obsolete_dirs = run_cli("obsolete").split()
    live_files = [
        file for table in tables.CORE_TABLES for file in store.read(table).inputFiles()
    ]
    assert obsolete_dirs and all(Path(folder).is_dir() for folder in obsolete_dirs)
    assert not any(
        f"{folder}/" in file for folder in obsolete_dirs for file in live_files
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )
