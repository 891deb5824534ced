"""Tests for the CLI using small synthetic input files."""

import pytest

from tests.compare import assert_same_rows
from tests.odd_rows import CUSTOMER_HEADER, TODAY
from tillhouse import cli
from tillhouse.errors import InvalidInputError
from tillhouse.tables.namespace import Warehouse

FILES = {
    "sales": "1,06-26-2011,7,40.33,Games,,Alton,North,cash\n2,02-30-2011,7,1,Games,Dice,Alton,North,cash\n",
    "orders": '{"customerid": 7, "products": [{"productcategory": "Furniture", "productid": "34P"}, {}]}\n',
    "consumers": f"{CUSTOMER_HEADER}\n7,Al,Ng,45,\n7,Al,Ng,44,Cook\n",
    "events": "txnno,dt,hour,long,lat\n1,2022-05-01,7:08:09,77.5,13\n1,2025-01-01,,,\n1,2019-01-01,,,\n",
}
CURATED_COUNTS = {
    "consumer_full_load": 1,
    "trans_online_part": 2,
    "trans_online_part_furniture": 1,
    "trans_pos_part_cluster": 1,
    "trans_mobile_autopart_2021": 0,
    "trans_mobile_autopart_2022": 1,
    "trans_mobile_autopart_2023": 1,
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command against the test's sandbox warehouse and returns its report."""
    warehouse = Warehouse.sandbox(spark)

    def run_command(command, *args):
        output_path = str(tmp_path / f"report-{command}")
        database_args = [
            "--raw",
            warehouse.raw.name,
            "--curated",
            warehouse.curated.name,
        ]
        cli.main(
            [
                command,
                *args,
                *database_args,
                "--clock",
                "2023-09-10 10:23:10",
                "--output",
                output_path,
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def locations(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    return [f"--{name}={tmp_path / name}" for name in FILES]


def test_land_then_curate(run, locations):
    assert run("land", *locations).groupBy().sum(
        "files_loaded", "row_count"
    ).first() == (4, 8)
    assert_same_rows(run("curate", "--run-id", "nightly"), CURATED_COUNTS.items())


def test_land_and_curate_in_one_command(run, locations):
    assert_same_rows(run("land-and-curate", *locations), CURATED_COUNTS.items())


def test_strict_mode_raises_on_invalid_input(run, locations, tmp_path):
    with pytest.raises(InvalidInputError, match="hold sales with an invalid date[.]"):
        run("land-and-curate", *locations, "--strict")
    with pytest.raises(InvalidInputError, match="of cust_ext cannot be loaded"):
        run("load-customers", str(tmp_path / "consumers"), "--strict")


def test_load_customers(run, tmp_path):
    (tmp_path / "customers_20230910").write_text(FILES["consumers"])
    report = run("load-customers", str(tmp_path / "customers_*"))
    assert_same_rows(report, [("history", TODAY, 2), ("current", TODAY, 2)])


def test_queries_are_listed_and_run_by_name(spark, mixed_dir, capsys):
    cli.main(["list"])
    assert "curate_pos: The curated sales" in capsys.readouterr().out
    cli.main(["query", "mobile_routing_audit", mixed_dir])
    assert "clamped" in capsys.readouterr().out
