"""End-to-end ETL tests: resuming runs, running against databases, and the CLI."""

import logging
from dataclasses import replace
from types import SimpleNamespace
from uuid import uuid4

import pytest

from martmill import cli
from martmill.plans import etl
from martmill.plans.drill import SimulatedOutageError, FaultInjectingStore
from martmill.plans.settings import get_default_home, open_targets
from martmill.plans.verification import VerificationError, verify_targets
from martmill.publishing.marts import MARTS, PRODUCT_QUALITY, STORE_SALES, TIME_SALES
from martmill.schemas import WAREHOUSE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    computed_frames,
    make_csv_text,
    list_data_files,
    make_df,
    count_table_scans,
    make_raw_df,
    make_sale,
)

SALES = [
    make_sale(),
    make_sale(id=2, sale_total_price=1.0),
    make_sale(id=3, sale_date=None),
]
EXPECTED_SUMMARY = [
    ("raw_sales", 3, 19.0),
    ("fact_sales", 2, 10.0),
    *[(m.name, 1, 10.0) for m in MARTS],
]


def test_distributed_run_avoids_redundant_scans(spark, folder, distributed, caplog):
    raw_df = folder.save("raw", make_raw_df(spark, *SALES))
    targets = open_targets(folder, env={})
    with computed_frames(spark) as frames, caplog.at_level(logging.INFO, "martmill"):
        assert_same_rows(
            etl.summarize_run(raw_df, targets, etl.run_etl(raw_df, targets)),
            EXPECTED_SUMMARY,
        )
    # Scans: totals (1), dimension column sets (7), hot key detection (1), dimension lookups (1).
    assert count_table_scans(frames, "raw") == 10
    # Scans: integrity check (6 ID columns, 2 for hot keys, 1 row-level) and marts (5).
    assert count_table_scans(frames, "fact_sales") == 14
    assert {"Source rows: 3", "Fact rows: 2"} <= set(caplog.messages)


@pytest.mark.parametrize("copies", [0, 2])
def test_run_without_amounts_reports_null_revenue(spark, folder, copies):
    raw_df = make_raw_df(
        spark, *[make_sale(id=None, sale_total_price=None), {}] * copies
    )
    targets = open_targets(folder, env={})
    summary_df = etl.summarize_run(raw_df, targets, etl.run_etl(raw_df, targets))
    mart_rows = [(mart.name, min(copies, 1), None) for mart in MARTS]
    expected = [
        ("raw_sales", 2 * copies, None),
        ("fact_sales", copies, None),
        *mart_rows,
    ]
    assert_same_rows(summary_df, expected)
    assert summary_df.schema == etl.summarize_run(raw_df, targets).schema


def test_resumed_run_skips_completed_steps(spark, folder, caplog):
    raw_df = make_raw_df(spark, *SALES)
    targets = open_targets(folder, env={})
    failing_stores = {
        **targets.stores,
        "keyed": FaultInjectingStore(targets.stores["keyed"], TIME_SALES),
    }
    with pytest.raises(SimulatedOutageError):
        etl.run_etl(raw_df, replace(targets, stores=failing_stores), "nightly")
    assert not etl.last_run(targets).succeeded
    assert TIME_SALES.name in targets.stores["sorted"].tables()
    assert TIME_SALES.name not in targets.stores["keyed"].tables()

    files_before = list_data_files(folder.root)
    with caplog.at_level(logging.INFO, "martmill"):
        etl.run_etl(raw_df, targets, "nightly")
    assert etl.last_run(targets).succeeded
    assert all(
        TIME_SALES.name in file.parts
        for file in files_before ^ list_data_files(folder.root)
    )
    assert "Published report_time_sales: 1 rows" in caplog.messages
    assert_same_rows(etl.summarize_run(raw_df, targets), EXPECTED_SUMMARY)


def run_etl_with_outage(raw_df, targets, run_id, **failing_marts):
    failing_stores = {
        name: FaultInjectingStore(targets.stores[name], m)
        for name, m in failing_marts.items()
    }
    with pytest.raises(SimulatedOutageError):
        etl.run_etl(
            raw_df,
            replace(targets, stores={**targets.stores, **failing_stores}),
            run_id,
        )


def test_resumed_run_copies_published_mart_without_scanning_fact_table(
    spark, folder, caplog
):
    unrated_sale = make_sale(
        id=None, sale_product_id=2, product_name=None, product_rating=None
    )
    raw_df = make_raw_df(spark, *SALES, unrated_sale, unrated_sale)
    targets = open_targets(folder, env={})
    with caplog.at_level(logging.INFO, "martmill"):
        run_etl_with_outage(raw_df, targets, "nightly", keyed=PRODUCT_QUALITY)
        with computed_frames(spark) as frames:
            etl.run_etl(raw_df, targets, "nightly")
    assert count_table_scans(frames, "fact_sales") == 0
    assert "Published report_product_sales: 2 rows" in caplog.messages
    assert "Published report_product_quality: 2 rows" in caplog.messages

    sorted_store, keyed_store = targets.stores.values()
    valid_row = (1, "Ball", "Toys", 4.300000190734863, None, 4, 10.0, 0.0)
    null_key_row = (2, None, "Toys", None, None, 4, 18.0, 0.0)
    assert_same_rows(sorted_store.read(PRODUCT_QUALITY), [valid_row, null_key_row])
    assert_same_rows(keyed_store.read(PRODUCT_QUALITY), [valid_row])
    assert_same_rows(keyed_store.rejected(PRODUCT_QUALITY), [null_key_row])


def test_resumed_run_does_not_copy_stale_or_incomplete_marts(spark, folder):
    raw_df = make_raw_df(spark, *SALES)
    targets = open_targets(folder, env={})
    sorted_store = targets.stores["sorted"]
    sorted_store.replace(TIME_SALES, make_df(spark, [(1999, 1)], TIME_SALES.schema))
    run_etl_with_outage(
        raw_df, targets, "nightly", sorted=TIME_SALES, keyed=STORE_SALES
    )
    incomplete_writer = sorted_store.folder.writer(
        STORE_SALES.name, make_df(spark, [], STORE_SALES.schema)
    )
    incomplete_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    incomplete_writer.save(mode="overwrite")

    etl.run_etl(raw_df, targets, "nightly")
    for store in targets.stores.values():
        assert_same_rows(store.read(TIME_SALES), [(2024, 5, 2, 10.0, 5.0, 10.0)])
        assert_same_rows(
            store.read(STORE_SALES), [("Corner", "Ashby", "Arland", 2, 10.0, 5.0, 1)]
        )


def test_verification_reports_corruption_and_republishing_repairs_stores(spark, folder):
    targets = open_targets(folder, env={})
    etl.run_etl(make_raw_df(spark, *SALES), targets)
    sorted_store, keyed_store = targets.stores.values()
    keyed_store.upsert(TIME_SALES, make_df(spark, [(1999, 1)], TIME_SALES.schema))
    sorted_store.replace(STORE_SALES, make_df(spark, [], STORE_SALES.schema))
    targets.warehouse.save(
        "dim_brand", make_df(spark, [], WAREHOUSE_SCHEMAS["dim_brand"])
    )

    with pytest.raises(VerificationError) as exc_info:
        verify_targets(targets)
    assert str(exc_info.value).split("; ") == [
        "dim_product.brand_id has 1 broken rows",
        "report_store_sales has no rows in the sorted store",
        "report_time_sales differs between the stores in 1 rows",
    ]
    etl.run_publication(targets)
    assert (
        keyed_store.read(TIME_SALES).count()
        == sorted_store.read(STORE_SALES).count()
        == 1
    )


def test_cli_end_to_end(spark, tmp_path):
    def run_cli(*args):
        return cli.main(["--home", str(tmp_path / "home"), *map(str, args)])

    def query_total_revenue():
        output_path = tmp_path / uuid4().hex
        statement = "SELECT sum(total_revenue) FROM report_time_sales"
        assert (
            run_cli("sql", statement, "--store", "keyed", "--output", output_path) == 0
        )
        return spark.read.parquet(str(output_path)).first()[0]

    (tmp_path / "first.csv").write_text(make_csv_text(*SALES))
    (tmp_path / "streamed.csv").write_text(
        make_csv_text(make_sale(sale_total_price=20.0))
    )
    (tmp_path / "june.csv").write_text(
        make_csv_text(make_sale(sale_customer_id=2, sale_total_price=300.0))
    )

    assert run_cli("verify") == 1
    assert run_cli("load", tmp_path / "first.csv") == 0
    assert run_cli("ingest", tmp_path / "stream*.csv") == 0
    assert run_cli("run") == 0
    assert query_total_revenue() == 30.0

    assert run_cli("load", tmp_path / "june.csv", "--name", "june") == 0
    assert run_cli("add", "june") == 0
    assert run_cli("add", "initial") == 0
    assert query_total_revenue() == 330.0
    assert run_cli("verify") == 0
    assert run_cli("quarantine") == 0
    assert (
        spark.read.parquet(str(tmp_path / "home/raw/rejected_sales")).first().bad_date
    )
    assert run_cli("export", "graph", tmp_path / "graph") == 0
    assert list_data_files(tmp_path / "graph" / "edges")


def test_cli_runs_query_by_name(spark, odd_data, capsys):
    assert cli.main(["query", "revenue_by_category", odd_data]) == 0
    assert "Food" in capsys.readouterr().out


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    assert cli.main(["--home", str(tmp_path), "run"]) == 1
    assert cli.main(["--home", str(tmp_path), "publish"]) == 1
    assert (
        cli.main(
            ["--home", str(tmp_path), "load", str(tmp_path), "--name", "../escape"]
        )
        == 1
    )


def test_default_home_rejects_local_filesystem_on_cluster():
    def make_fake_session(master, warehouse_dir):
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    assert (
        get_default_home(make_fake_session("yarn", "hdfs:/tables"))
        == "hdfs:/tables/martmill"
    )
    assert (
        get_default_home(make_fake_session("local[2]", "file:/tables"))
        == "file:/tables/martmill"
    )
    with pytest.raises(ValueError, match="MARTMILL_HOME"):
        get_default_home(make_fake_session("yarn", "file:/tables"))
