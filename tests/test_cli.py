"""End-to-end CLI tests, from file ingestion to balance lookup."""

import pytest

from girowatch.cli import main
from tests.support import assert_rows, write_files


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def girowatch(spark, home):
    """Publish the user and transfer logs, then return a CLI runner that expands ``~`` to the test directory."""

    def run_command(command: str) -> None:
        main([arg.replace("~", str(home)) for arg in command.split()], spark)

    write_files(home / "user_files", users=["Bob;Lyon", "Ann;Metz"])
    write_files(
        home / "transfer_files",
        monday=["Bob;Ann;16000;Lyon;1000", "Bob;Ann;12;Nice;9000", "short"],
    )
    run_command("publish-users ~/user_files ~/users")
    run_command(
        "publish-transfers ~/transfer_files ~/transfers --time-field 4 --quarantine ~/quarantine"
    )
    return run_command


def test_peek_prints_keys_and_values(girowatch, capsys):
    girowatch("peek ~/transfers --count 1")
    assert capsys.readouterr().out.startswith('Bob, {"amount":16000.0,"debtor":"Ann"')


def test_tail_prints_each_record_once(girowatch, capsys):
    for _ in range(2):
        girowatch("tail ~/transfers --progress ~/progress")
    assert [line[:17] for line in capsys.readouterr().out.splitlines()] == [
        'Bob, {"amount":16',
        'Bob, {"amount":12',
    ]


def test_alert_commands_write_expected_alerts(spark, home, girowatch):
    girowatch("big-amounts ~/transfers ~/big --threshold 11 --progress ~/progress")
    girowatch("bursts ~/transfers ~/bursts --window 60 --progress ~/progress")
    girowatch("locations ~/transfers ~/users ~/enriched ~/away --progress ~/progress")
    assert spark.read.parquet(f"{home}/big").count() == 2
    assert_rows(
        spark.read.parquet(f"{home}/bursts/changes").select("rec_key", "operations"),
        [("Bob", 2)],
    )
    assert_rows(
        spark.read.parquet(f"{home}/away").select("banktransfer_location", "user_city"),
        [("Nice", "Lyon")],
    )


def test_balance_commands_update_and_query_view(girowatch, capsys):
    girowatch("balances ~/transfers ~/view --progress ~/progress")
    girowatch("balance ~/view Ann")
    assert capsys.readouterr().out == "-16012.00\n"
    with pytest.raises(SystemExit, match="no balance for 'Eve'"):
        girowatch("balance ~/view Eve")


def test_compact_lists_earlier_batch_directories_without_deleting_them(
    home, girowatch, capsys
):
    girowatch("publish-users ~/user_files ~/compacted")
    girowatch("compact ~/compacted --users")
    assert capsys.readouterr().out == f"{home}/compacted/batch=0\n"
    assert (home / "compacted" / "batch=0").exists()
