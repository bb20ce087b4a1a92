import pytest

from featureworks import cli
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: cli.main([*map(str, args), "--output", warehouse.root], spark)


@pytest.fixture
def export(small_data, tmp_path):
    def export_csv(query, name, header):
        run_sql(
            small_data,
            f"COPY ({query}) TO '{tmp_path / name}' (HEADER {header}); SELECT 1",
        )
        return tmp_path / name

    return export_csv


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    assert all(command.__name__.replace("_", "-") in usage for command in cli.COMMANDS)


def test_card_pipeline_can_be_stopped_refreshed_and_queried(
    run, export, warehouse, capsys
):
    initial_csv = export(
        "FROM card_transactions WHERE month(tx_datetime) < 9",
        "early.csv.gz",
        header=False,
    )
    incremental_csv = export(
        "FROM card_transactions WHERE month(tx_datetime) = 9",
        "late.csv.gz",
        header=False,
    )
    date_args = ["--training-start", "2019-05-25", "--score-after", "2019-07-15"]
    run("card-fraud", "--files", initial_csv, *date_args, "--stop-after", "features")
    assert "stages run: load, features" in capsys.readouterr().out
    run("card-refresh", "--files", incremental_csv, "--delivery-id", "september")
    run(
        "sql",
        "--query",
        "SELECT DISTINCT month(tx_datetime) AS month FROM {features}",
        "--into",
        "months",
    )
    assert_rows_equal(warehouse.read("months"), zip(range(4, 10)))


def test_customer_spend_runs_end_to_end(run, export, warehouse):
    run(
        "customer-spend",
        "--files",
        export("FROM shop_customers", "customers.csv", header=True),
    )
    assert (
        warehouse.read("spend_predictions").count()
        == warehouse.read("shop_customers").count()
        > 0
    )


def test_analyse_stores_result_under_query_name(run, warehouse, small_data):
    run(
        "analyse",
        "--subject",
        "passengers",
        "--name",
        "passenger_null_profile",
        "--data",
        small_data,
    )
    assert warehouse.read("passenger_null_profile").count() == 12


def test_pii_scan_accepts_extra_pattern_and_does_not_print_pii(
    run, warehouse, tmp_path, capsys
):
    # The posts and their PII are synthetic.
    (tmp_path / "posts.txt").write_text(
        "tweet_id,text\n1,call 555-0100\n2,badge EMP-7\n3,hello\\, world\n"
    )
    run("pii-scan", "--files", tmp_path / "posts.txt", "--extra-pattern", "EMP-[0-9]")
    assert_rows_equal(warehouse.read("posts_with_pii").select("tweet_id"), [(1,), (2,)])
    assert "555-0100" not in capsys.readouterr().out
