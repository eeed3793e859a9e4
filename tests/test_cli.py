"""Test the CLI and the configuration file."""

from __future__ import annotations

from pathlib import Path

import pytest

from millgain.cli import main
from millgain.config import ConfigError, SiteConfig
from millgain.sources.store import Store
from tests.compare import to_multiset
from tests.plants import EXAMPLE_REPORT, at, report_row, worked_example

EXAMPLE_CONFIG = Path(__file__).parent.parent / "millgain.example.toml"


def stored(spark, store_dir: Path, table: str):
    return spark.read.parquet(*Store(spark, str(store_dir)).paths(table))


@pytest.fixture
def site(spark, example_dir, tmp_path, monkeypatch) -> Path:
    """Set up a working directory configured for the worked example and return the store root."""
    (tmp_path / "millgain.toml").write_text(
        f"data = '{example_dir}'\nstore = '{tmp_path}/stores'"
    )
    monkeypatch.chdir(tmp_path)
    return tmp_path / "stores"


def test_no_arguments_runs_scheduled_refresh(spark, site):
    main([])
    main(["show", "report", "report", "--output", str(site / "export")])
    assert to_multiset(spark.read.parquet(str(site / "export"))) == to_multiset(
        EXAMPLE_REPORT
    )


def test_refresh_accepts_start_and_block_minutes(spark, site):
    main(["refresh", "--start", "2024-01-02 01:00", "--block-minutes", "30"])
    assert (
        stored(spark, site / "report", "report").orderBy("slot").first()["caso2mun"]
        == 15
    )


def test_onboard_backfills_newly_registered_mills(spark, site):
    registry = "\nmills = [{ n_molino = 1, label = 'M1', tag = 'T1.FEED' }]"
    Path("earlier.toml").write_text(Path("millgain.toml").read_text() + registry)
    main(["--config", "earlier.toml", "refresh"])
    main(["onboard"])
    assert to_multiset(stored(spark, site / "report", "report")) == to_multiset(
        EXAMPLE_REPORT
    )


def test_archives_old_landed_readings(spark, site, folder_of):
    tables = worked_example()
    tables["runs"] += [(at("00:00", day=5),)]
    Path("millgain.toml").write_text(
        f"data = '{folder_of(**tables)}'\nstore = '{site}'"
    )
    main(["land", "monday"])
    main(["archive"])
    archived = stored(spark, site / "landing", "archived_readings").collect()
    assert {row.ts for row in archived} == {at("00:59"), at("02:15"), at("03:31")}


@pytest.mark.parametrize(
    "arguments",
    [
        ["refresh", "--start", "noon"],
        ["refresh", "--block-minutes", "0"],
        ["--config", "nowhere"],
    ],
)
def test_invalid_arguments_exit_without_writing(site, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert not site.exists()


@pytest.mark.parametrize(
    ("arguments", "store", "table"),
    [
        (["backfill", "--stretches", "1"], "report", "report"),
        (["land", "monday"], "landing", "readings"),
        (["merge-actions", "monday"], "actions", "rejected_actions"),
        (["downsample"], "summaries", "summaries"),
        (["restate"], "gains", "gains"),
    ],
)
def test_each_job_populates_output_table(spark, site, arguments, store, table):
    main(arguments)
    assert not stored(spark, site / store, table).isEmpty()


def test_imports_report_and_refreshes_with_corrected_readings(spark, site, folder_of):
    historical_row = report_row(at("00:00", day=-30), 1.0)
    correction = (at("02:40"), "T13.FEED", 900.0, at("09:00"))
    data_dir = folder_of(
        **worked_example(), report=[historical_row], late_readings=[correction]
    )
    Path("millgain.toml").write_text(
        f"data = '{data_dir}'\nstore = '{site}'\ncorrected_readings = true"
    )
    for arguments in (
        ["import-report"],
        ["import-report"],
        ["merge-late", "monday"],
        [],
        ["migrate"],
    ):
        main(arguments)
    corrected_row = report_row(at("00:00"), caso1m1=20.0, caso2m9=-26.0, caso2mun=50.0)
    assert to_multiset(stored(spark, site / "report", "report")) == to_multiset(
        [historical_row, corrected_row, *EXAMPLE_REPORT[1:]]
    )
    assert stored(spark, site / "long-report", "long_report").count() == 26


def test_ingests_batch_and_reclaims_storage(spark, site, folder_of):
    tables = worked_example()
    tables["actions"] = [
        (action_id, *row[1:]) for action_id, row in enumerate(tables["actions"])
    ]
    main(["ingest", "monday", folder_of(**tables)])
    main(["reclaim", "report", "--grace-hours", "0"])
    assert to_multiset(stored(spark, site / "report", "report")) == to_multiset(
        EXAMPLE_REPORT
    )
    with pytest.raises(SystemExit, match="holds no readings"):
        main(["ingest", "tuesday", str(site)])


def test_streaming_job_processes_files_in_micro_batches(spark, site, example, tmp_path):
    example.readings.repartition(2).write.parquet(
        str(tmp_path / "inbox" / "input_tags.parquet")
    )
    main(["stream", "board", str(tmp_path / "inbox"), "--max-files", "1"])
    assert Store(spark, str(site / "live-board")).marks == {"last_batch": 1}
    assert stored(spark, site / "live-board", "board").count() == 15


def test_lists_and_runs_queries(spark, example_dir, tmp_path, capsys):
    main(["list"])
    assert "mill_gain " in capsys.readouterr().out
    main(["query", "distinct_runs", example_dir, "--output", str(tmp_path / "runs")])
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 6


def test_example_config_reads_credentials_from_environment(monkeypatch):
    monkeypatch.delenv("PLANT_DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="PLANT_DB_PASSWORD"):
        SiteConfig.load(str(EXAMPLE_CONFIG))
    # Dummy password.
    monkeypatch.setenv("PLANT_DB_PASSWORD", "swordfish")
    config = SiteConfig.load(str(EXAMPLE_CONFIG))
    assert config.databases.output.properties["password"] == "swordfish"
    assert config.settings == type(config.settings)()
    assert config.mills.numbers == [1, 13]
