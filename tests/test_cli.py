"""End-to-end CLI tests, from file ingestion to SQL queries. All input files are synthetic."""

from uuid import uuid4

import pytest

from casechatter.cli import main
from casechatter.plans.reports import LAYOUTS
from tests.support.rows import write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command against the test's data lake and parses the printed table rows.

    Each call uses a fresh catalog database to simulate a new Spark application.
    """

    def run_command(command: str, **options) -> list[list[str]]:
        options |= {"lake": tmp_path / "lake", "database": f"cli_{uuid4().hex}"}
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


@pytest.fixture
def report_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "reports",
        {"01-05-2021.csv": [LAYOUTS[1].header, ",Germany,,200,3,50"]},
    )


@pytest.fixture
def tweet_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "tweets",
        {"feed/2021/01/05/a.txt": ["1;'Bleibt gesund';DE;2;3;['Masken']"]},
    )


def test_downstream_jobs_read_tables_written_by_upstream_jobs(
    run, report_folder, tweet_folder, tmp_path
):
    reissue_folder = write_files(
        tmp_path / "reissues", {"01-05-2021.csv": [LAYOUTS[1].header, ",DEU,,210"]}
    )
    run("load-reports", report_folder=report_folder, start="2021-01-05")
    run("merge-reissues", report_folder=reissue_folder, issue_no=1)
    run("stream-tweets", tweet_folder=tweet_folder)
    run("compact-tweets", start="2021-01-05")
    run("summarise-tweets", start="2021-01-05", tweet_table="compact_tweets")
    run("join-week", day="2021-01-06")
    assert run(
        "sql", statement="SELECT country, tweets, confirmed FROM weekly_join"
    ) == [["DE", "1", "210"]]


def test_streaming_summaries_update_with_late_arriving_tweets(
    run, tweet_folder, tmp_path
):
    for late_files in (
        {},
        {"feed/2021/01/04/late.txt": ["1;'Bleibt gesund';DE;2;3;['Masken']"]},
    ):
        write_files(tmp_path / "tweets", late_files)
        run("stream-tweets", tweet_folder=tweet_folder)
        run("stream-summaries")
    from_clause = "unique_tweets NATURAL JOIN live_top_tags NATURAL JOIN tag_activity"
    rows = run(
        "sql", statement=f"SELECT day, deliveries, hashtag, tweets FROM {from_clause}"
    )
    assert rows == [["2021-01-04", "2", "masken", "2"]]


def test_load_states_stream_reports_and_parse_tweets_populate_tables(
    run, report_folder, tweet_folder
):
    run("load-states", report_folder=report_folder, start="2021-01-05")
    run("stream-reports", report_folder=report_folder)
    run("parse-tweets", tweet_folder=tweet_folder, start="2021-01-05")
    from_clause = "state_totals NATURAL JOIN live_report_totals JOIN parsed_tweets USING (country)"
    assert run(
        "sql", statement=f"SELECT country, confirmed, tweet FROM {from_clause}"
    ) == [["DE", "200", "Bleibt gesund"]]


def test_retry_and_restart_load_late_arriving_reports(run, tweet_folder, tmp_path):
    folders = {
        "report_folder": write_files(tmp_path / "reports", {}),
        "tweet_folder": tweet_folder,
    }
    run("expect-reports", publisher="desk", start="2021-01-04")
    run("run-day", day="2021-01-05", **folders)
    write_files(
        tmp_path / "reports",
        {
            f"desk/01-0{day}-2021.csv": [LAYOUTS[1].header, f",DE,,{day}"]
            for day in (3, 4, 5)
        },
    )
    run("retry-reports", report_folder=folders["report_folder"])
    run("restart", **folders)
    assert run(
        "sql", statement="SELECT confirmed FROM country_totals ORDER BY day"
    ) == [["4"], ["5"]]


def test_command_raises_when_job_fails(run, tweet_folder, tmp_path):
    with pytest.raises(ExceptionGroup):
        run(
            "run-day",
            report_folder=tmp_path / "absent",
            tweet_folder=tweet_folder,
            day="2021-01-05",
        )


def test_named_query_writes_results_to_parquet(run, small_dataset, tmp_path):
    assert (
        len(run("query", name="world_daily_totals", data_folder=small_dataset, rows=3))
        == 3
    )
    assert list((tmp_path / "lake" / "results").glob("world_daily_totals_*/*.parquet"))


def test_exits_when_required_option_is_missing(run):
    with pytest.raises(SystemExit):
        run("join-week")
