import re
from datetime import UTC, date, datetime

import pytest

from feedgauge import cli
from feedgauge.sources.schemas import FEED_LOG
from tests.builders import append_parquet_file, view
from tests.compare import collect_sorted_rows


def run_cli(spark, command):
    cli.run(spark, cli.build_parser().parse_args(command.split()))


@pytest.fixture
def feed(tmp_path):
    events = [
        view("2023-07-01 10:00", user, country=country)
        for user, country in enumerate("AABC")
    ]
    return append_parquet_file(tmp_path / "feed", events, FEED_LOG)


@pytest.mark.parametrize(
    ("prefix", "functions"), [([], cli.JOBS), (["analysis"], cli.analyses())]
)
def test_every_command_is_listed_and_has_help(prefix, functions, capsys):
    parser = cli.build_parser()

    def help_of(*command):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*prefix, *command, "--help"])
        return capsys.readouterr().out

    listing = help_of()
    for function in functions:
        name = function.__name__.replace("_", "-")
        assert name in listing
        assert function.__doc__.split()[0] in help_of(name)


def test_the_catalogue_lists_every_analysis(pytestconfig):
    catalogue = (pytestconfig.rootpath / "docs" / "analyses.md").read_text()
    assert re.findall(r"(?m)^\| `(\w+)`", catalogue) == [
        analysis.__name__ for analysis in cli.analyses()
    ]


def test_an_analysis_can_be_saved(spark, odd_dir, tmp_path):
    run_cli(
        spark,
        f"--save {tmp_path}/tests analysis linearized-test --data-dir {odd_dir} --pairs 1,2 3,4",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tests").select("group_a", "group_b")
    ) == [(1, 2), (3, 4)]


def test_commands_run_as_of_now_unless_told_otherwise():
    def clock(command):
        return (
            cli.build_parser()
            .parse_args(f"analysis {command} --data-dir folder".split())
            .as_of
        )

    began = datetime.now(UTC)
    assert began.date() <= clock("daily-kpi-report") <= datetime.now(UTC).date()
    assert began <= clock("anomaly-alert-run") <= datetime.now(UTC)
    assert clock("daily-kpi-report --as-of 2023-07-01") == date(2023, 7, 1)


def test_settings_are_given_option_by_option(spark, feed, tmp_path, capsys):
    options = "--as-of 2023-07-01T12:00 --only-countries A B"
    run_cli(
        spark, f"refresh-today-dashboard --feed {feed} --output {tmp_path} {options}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/totals").select("users")
    ) == [(3,), (3,)]
    assert "organic" in capsys.readouterr().out


def test_options_can_come_from_a_file(spark, feed, tmp_path):
    (tmp_path / "options").write_text("--days=2023-07-01..\n--group-count=1\n")
    run_cli(spark, f"split-users --feed {feed} --output {tmp_path} @{tmp_path}/options")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/assignment")) == [
        (user, 0) for user in range(4)
    ]


def test_a_streaming_job_runs_until_it_has_caught_up(spark, feed, tmp_path):
    run_cli(
        spark,
        f"start-new-users --feed {feed} --target {tmp_path}/cohorts --state {tmp_path}/state",
    )
    assert spark.read.parquet(f"{tmp_path}/cohorts/slot-1").first().new_users == 4


@pytest.mark.parametrize(
    ("options", "complaint"),
    [("", "required: --days"), ("--days June", "invalid date_range")],
)
def test_bad_options_are_explained(options, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            f"split-users --feed f --output o {options}".split()
        )
    assert complaint in capsys.readouterr().err
