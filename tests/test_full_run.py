"""End-to-end tests of the ETL pipeline and its CLI. All test data is synthetic."""

import json
import time
from pathlib import Path

import pytest

from tests.comparison import values
from tillstar.cli import main
from tillstar.normalized.store import NormalizedStore
from tillstar.plans.audit import RunAudit
from tillstar.plans.full_run import run_etl
from tillstar.plans.settings import RunSettings
from tillstar.storage.tables import Load
from tillstar.warehouse import loader
from tillstar.warehouse.star import Warehouse

CSV_FILES = {
    "Customers_1.csv": "CustomerID,FirstName,LastName,Email,Phone,City,Country\n07,Zoë,Sol,,,,\n",
    "catalog.csv": "product_id,product_name,category,price,stock\n1,Kite,Toys,1.005,3\n",
    "orders.csv": "OrderID,CustomerID,OrderDate,Status\n1,7,1/6/1996,New\n0,7,,\n2,7\n",
    "order_details.csv": "OrderID,ProductID,Quantity,TotalPrice\n1,1,2,2.01\n1,1,1,1\n",
    "notes.csv": "Note,Shift,Note\na,,b\n",
}
ENDPOINTS = {
    "comments": [
        {"id": 1, "postId": "2", "name": "n", "email": "e", "body": "b", "x": 0},
        {},
    ],
    "hours": [{"open": [{"day": None}], "store": "Ñu"}],
}


@pytest.fixture
def settings(tmp_path) -> dict:
    sources = {"csv": CSV_FILES, "api": ENDPOINTS, "sql": {"a.sql": "SELECT 1 AS n"}}
    for folder, contents in sources.items():
        (tmp_path / folder).mkdir()
        for name, content in contents.items():
            text = content if isinstance(content, str) else json.dumps(content)
            (tmp_path / folder / name).write_text(text, "utf-8")
    return {
        "target": str(tmp_path / "target"),
        "csv_folder": str(tmp_path / "csv"),
        "csv_routes": {"catalog.csv": "products"},
        "query_folder": str(tmp_path / "sql"),
        "api_base_url": (tmp_path / "api").as_uri(),
        "api_endpoints": ["/comments", "/hours", "/gone"],
        "retry": {"max_attempts": 2, "delay_seconds": 0},
        "calendar": {"first_day": "1996-01-01", "last_day": "1996-12-31"},
    }


def documents(folder: Path) -> list[dict]:
    parts = folder.glob("part-*")
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text("utf-8").splitlines()
    ]


def test_interrupted_run_can_be_restarted_and_reported_on(
    spark, tmp_path, settings, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    target = Path(settings["target"])
    settings_file = tmp_path / "settings.json"
    monkeypatch.setenv("WAREHOUSE", str(target))
    settings_file.write_text(json.dumps(settings | {"target": "$WAREHOUSE"}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loader, "load_facts", interrupt)
        main(["run", str(settings_file)], spark)
    assert main(["run", str(settings_file)], spark) == 0

    exports = {
        path.name.partition("=")[2]: documents(path)
        for path in target.glob("exports/*=*")
    }
    assert {name: len(rows) for name, rows in exports.items() if "order" in name} == {
        "csv_orders.csv": 1,
        "csv_order_details.csv": 2,
    }
    assert exports["csv_catalog.csv"] == [
        {
            "product_id": 1,
            "product_name": "Kite",
            "category": "Toys",
            "price": 1.01,
            "stock": 3,
        }
    ]
    assert exports["csv_notes.csv"] == [{"Note": "b", "Shift": ""}]
    assert exports["api__hours"] == ENDPOINTS["hours"]
    assert exports["api__comments"] == [
        {"id": 1, "post_id": 2, "name": "n", "email": "e", "body": "b"}
    ]
    assert exports["sql_a.sql"] == [{"n": 1}]
    assert documents(target / "etl_summary.json") == [
        {"csv_records": 6, "sql_records": 1, "api_records": 2, "total_records": 9}
    ]

    lines_df = (
        NormalizedStore(spark, str(target / "normalized")).tables["order_lines"].read()
    )
    assert values(lines_df.selectExpr("quantity", "string(unit_price)")) == [
        (2, "1.01")
    ]
    warehouse = Warehouse(spark, str(target))
    assert values(warehouse.facts.read(), "date_key", "quantity") == [(6, 1), (6, 2)]
    assert values(
        warehouse.staging.read("comments").select("processed").distinct()
    ) == [(True,)]

    capsys.readouterr()
    assert main(["job", "sales_by_month", str(target)], spark) == 0
    assert "|January 1996|2         |3.01" in capsys.readouterr().out


def test_failed_source_does_not_block_other_sources(spark, tmp_path, settings):
    overrides = {"api_responses": str(tmp_path / "absent"), "derive_unit_price": False}
    result = run_etl(spark, RunSettings.from_json(json.dumps(settings | overrides)))
    assert list(result.failures) == ["api"]
    assert values(result.summary) == [(6, 1, 0, 7)]
    assert values(result.warehouse.facts.read(), "unit_price") == [(0,), (0,)]
    quarantined_df = spark.read.parquet(str(tmp_path / "target" / "quarantine"))
    assert values(quarantined_df, "source_file", "reasons.rule") == [
        ("orders.csv", ["out_of_range"]),
        ("orders.csv", ["ragged"]),
    ]


def test_late_arriving_order_line_is_recovered_and_queryable(spark, tmp_path, settings):
    def run_query(sql: str) -> list[tuple]:
        output = str(tmp_path / f"result-{hash(sql)}")
        assert main(["sql", settings["target"], sql, "--output", output], spark) == 0
        return values(spark.read.parquet(output))

    run_etl(spark, RunSettings.from_json(json.dumps(settings)))
    late_dir = tmp_path / "late"
    late_dir.mkdir()
    (late_dir / "products.csv").write_text(
        "ProductID,ProductName,Category,Price,Stock\n2,Top,Toys,4,1"
    )
    (late_dir / "order_details.csv").write_text(
        "OrderID,ProductID,Quantity,TotalPrice\n1,2,5,20"
    )
    run_etl(spark, RunSettings(settings["target"], str(late_dir)))
    assert run_query("SELECT product_id, reason FROM fact_rejects") == [(2, "no_order")]
    assert run_query("SELECT endpoint FROM failed_fetches") == [("/gone",)]
    assert run_query("SELECT step, count(*) FROM quarantine GROUP BY step") == [
        ("ingest", 3)
    ]

    assert main(["recover", settings["target"]], spark) == 0
    units_sold_sql = """SELECT product_name, year, sum(quantity) AS units FROM fact_sales
        JOIN dim_product USING (product_key) JOIN dim_date USING (date_key) GROUP BY ALL"""
    assert run_query(units_sold_sql) == [("Kite", 1996, 3), ("Top", 1996, 5)]
    with pytest.raises(SystemExit, match="2"):
        main(["recover", str(late_dir)], spark)


def test_each_run_appends_audit_rows_and_skipped_file_sets_exit_code(
    spark, tmp_path, settings
):
    (tmp_path / "sql" / "b.sql").write_text("SELECT * FROM nowhere")
    (tmp_path / "csv" / "orders_2.csv").write_text(
        "OrderID,CustomerID,OrderDate,Status\n3,7,," + "x" * 51
    )
    # Intentionally invalid UTF-8.
    (tmp_path / "csv" / "latin.csv").write_bytes(b"x\ncaf\xe9\n")
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    assert main(["run", str(tmp_path / "settings.json"), "--name", "one"], spark) == 1
    run_etl(
        spark,
        RunSettings(settings["target"], query_folder=settings["query_folder"]),
        Load("two"),
    )

    audit = RunAudit(spark, settings["target"])
    assert values(audit.counts.read().drop("run_at")) == [
        ("one", "api", "/comments", 2, 1, 1, 1, 0, 0, 0),
        ("one", "api", "/gone", 0, 0, 0, 0, 0, 0, 1),
        ("one", "api", "/hours", 1, 1, 0, 0, 0, 1, 0),
        ("one", "csv", "Customers_1.csv", 1, 1, 0, 1, 0, 0, 0),
        ("one", "csv", "catalog.csv", 1, 1, 0, 1, 0, 0, 0),
        ("one", "csv", "notes.csv", 1, 1, 0, 0, 0, 1, 0),
        ("one", "csv", "order_details.csv", 2, 2, 0, 2, 0, 0, 0),
        ("one", "csv", "orders.csv", 3, 1, 2, 1, 0, 0, 0),
        ("one", "csv", "orders_2.csv", 1, 1, 0, 0, 1, 0, 0),
        ("one", "sql", "a.sql", 1, 1, 0, 0, 0, 1, 0),
        ("one", "sql", "b.sql", 0, 0, 0, 0, 0, 0, 1),
        ("two", "sql", "a.sql", 1, 1, 0, 0, 0, 1, 0),
        ("two", "sql", "b.sql", 0, 0, 0, 0, 0, 0, 1),
    ]
    reasons = dict(values(audit.problems.read_loads(["one"]), "source_name", "reason"))
    assert "nowhere" in reasons.pop("b.sql")
    assert reasons == {"/gone": "no_answer", "latin.csv": "unreadable_file"}


def test_source_unit_price_can_override_derived_price(spark, tmp_path, settings):
    lines_csv = (
        "OrderID,ProductID,Quantity,TotalPrice,Price\n1,1,2,8,5\n1,1,2,8,\n1,1,2,8,-1\n"
    )
    (tmp_path / "csv" / "order_details.csv").write_text(lines_csv)
    overrides = {"api_base_url": None, "delivered_unit_price": True}
    result = run_etl(spark, RunSettings.from_json(json.dumps(settings | overrides)))
    assert values(result.warehouse.facts.read(), "unit_price") == [(4,), (5,)]


def test_list_command_describes_every_job(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert all(descriptions.values())
    assert {"job load_warehouse", "job customer_churn", "stream fact_load"} <= set(
        descriptions
    )


@pytest.mark.parametrize(
    "line", ["job nothing data", "job kpi_summary data --target x", "run x"]
)
def test_invalid_cli_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
