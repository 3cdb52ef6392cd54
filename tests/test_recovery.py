"""Test failure recovery and idempotency: restarted or rerun jobs produce the same tables."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marginbook import STANDARD, Books, jobs, upkeep
from marginbook.cli import JOBS, main
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.storage.files import Folder
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.table import range_partition
from marginbook.streaming.banded import LedgerUpdater
from marginbook.streaming.flat import LineDeduplicator, DailyRevenueAggregator
from marginbook.upkeep.closes import MonthlyCloses
from marginbook.upkeep.deliveries import DeliveredLines
from marginbook.upkeep.history import Backfill
from marginbook.upkeep.reissues import EXPORTED_LINE, merge_exports
from marginbook.upkeep.star import StarSchema
from tests import samples
from tests.samples import (
    cost,
    credit,
    customer,
    delivered_file,
    register_entry,
    export,
    product,
    rate,
    sale,
)
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    run_sql_definition,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write two input batches; the second contains duplicate, new and corrected records."""
    headers = (customer("C1", "Acme"), product("HWR/1"))
    first_batch = [
        sale(10_001),
        sale(10_002, date_text="02/10/2020"),
        sale(10_003, date_text=None),
    ]
    second_batch = [
        sale(10_001),
        sale(10_001, "300", date_text="02/12/2020"),
        sale(10_004, "oops"),
    ]
    next_year = {"received_at": datetime(2021, 1, 1)}
    return samples.write_inputs(
        tmp_path_factory.mktemp("deliveries"),
        report_rows=[
            *export(1, *headers, *first_batch),
            *export(2, *headers, *second_batch),
        ],
        flat_sales=[*first_batch, *({**row, **next_year} for row in second_batch)],
        usd_register=[
            register_entry(10_004, "5"),
            register_entry(10_001, "114.5", **next_year),
        ],
        exchange_rates=[rate("02/11/2020", "80")],
        cost_updates=[
            cost("HWR/1", "4"),
            {**cost("HWR/1", "5"), **next_year},
            cost(None, "1"),
        ],
        csv_exports=[delivered_file(samples.EXAMPLE_MONTH["report_rows"])] * 2,
    )


@contextmanager
def fail_before_commit(table: str, version: int):
    """Inject a failure just before ``table`` commits ``version`` and assert that it is raised."""
    create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table) and name == f"commits/{version:012d}.json":
            raise OSError("power cut")
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


def test_watch_ingests_old_files_and_quarantines_late_lines(spark, source, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "live")
    landing.mkdir()
    batches = [[sale(10_001)], [sale(10_001), sale(10_002, date_text="1/1/2020"), {}]]
    for file_no, rows in enumerate(batches):
        staging_dir = Path(
            samples.write_inputs(tmp_path / f"in{file_no}", flat_sales=rows)
        )
        landed_file = (staging_dir / "flat_sales.parquet").rename(
            landing / f"{file_no}.parquet"
        )
        if file_no:
            os.utime(landed_file, (0, 0))
        options = [
            "--source",
            source,
            "--output",
            output,
            "--landing",
            f"flat_sales={landing}",
        ]
        assert main(["watch", "daily_takings", *options]) == 0
    aggregator = DailyRevenueAggregator(Books(spark, source), output)
    assert_rows_equal(
        aggregator.set_aside.read().select("txn_no"), [(10_002,), (None,)]
    )
    revenue_df = aggregator.result().select("line_count", "late_lines", "usd_value")
    assert_rows_equal(revenue_df, [(1, 0, 1.25), (0, 1, None)])


def _ingest_file(job, folder: Path, file_no: int, **inputs: list[dict]) -> None:
    """Add one file to the landing directory of the job's only stream, then run the job."""
    [name] = inputs
    (folder / "landing").mkdir(exist_ok=True)
    staging_dir = Path(samples.write_inputs(folder / f"in{file_no}", **inputs))
    (staging_dir / f"{name}.parquet").rename(folder / f"landing/{file_no}.parquet")
    job.start({name: str(folder / "landing")}).awaitTermination()


@contextmanager
def _hide_partitions(folders: list[Path]):
    """Temporarily hide stored partitions so that any attempt to read or rewrite them fails."""
    assert folders
    hidden = [folder.rename(folder.with_name(f"_{folder.name}")) for folder in folders]
    yield
    for folder, original_path in zip(hidden, folders, strict=True):
        folder.rename(original_path)


def test_split_export_preserves_headers_and_skips_unaffected_partitions(
    spark, source, tmp_path
):
    updater = LedgerUpdater(Books(spark, source), str(tmp_path / "live"))
    first_batch = [
        customer("C1", "Acme"),
        product("HWR/1"),
        sale(10_001),
        sale(99_000),
        credit(7, "8"),
    ]
    rows = export(
        1, *first_batch, sale(10_001, "300"), credit(7, "16"), sale(99_001), step=10
    )
    _ingest_file(updater, tmp_path, 0, report_rows=rows[:5])
    credit_files = updater.ledger.read(["credit-2020-11"]).inputFiles()
    with _hide_partitions(list(tmp_path.glob("live/*/data/*/part=1"))):
        _ingest_file(updater, tmp_path, 1, report_rows=rows[5:7])
    _ingest_file(updater, tmp_path, 2, report_rows=rows)

    assert set(credit_files) < set(updater.ledger.read(["credit-2020-11"]).inputFiles())
    ledger_df = updater.ledger.read().select("account_no", "product_id", "line_income")
    assert_rows_equal(
        ledger_df,
        [("C1", "HWR/1", usd) for usd in (25.0, 75.0, 1.25, 1.25, -0.1, -0.2)],
    )
    with pytest.raises(
        Exception, match="export 1 goes on at line 15, but line 71 has arrived"
    ):
        _ingest_file(
            updater, tmp_path, 3, report_rows=export(1, product("HWR/2"), first=15)
        )


def test_late_flat_line_prunes_partitions_by_month_and_document(
    spark, source, tmp_path
):
    deduplicator = LineDeduplicator(Books(spark, source), str(tmp_path / "live"))
    rows = [sale(10_001), sale(99_000), sale(10_002, date_text="1/1/2020")]
    _ingest_file(deduplicator, tmp_path, 0, flat_sales=rows)
    partition_dirs = tmp_path.glob("live/distinct_lines/data/*/part=*")
    with _hide_partitions(
        [folder for folder in partition_dirs if folder.name != "part=2020-11-0"]
    ):
        _ingest_file(deduplicator, tmp_path, 1, flat_sales=[sale(10_001), sale(10_003)])
    assert_rows_equal(
        deduplicator.result().select("txn_no"),
        [(10_001,), (10_002,), (10_003,), (99_000,)],
    )


def test_backfill_resumes_from_persisted_state(spark, source, tmp_path, monkeypatch):
    def create_backfill() -> Backfill:
        return Backfill(Books(spark, source), OutputFolder(spark, str(tmp_path)))

    with fail_before_commit("monthly_ledger", version=2):
        create_backfill().resume(months_per_load=2)

    monkeypatch.setattr(
        Books, "lines", property(lambda _: pytest.fail("flattened again"))
    )
    backfill = create_backfill()
    assert backfill.pending() == ["2020-12", "undated"]
    october_files = backfill.table.read(["2020-10"]).inputFiles()
    backfill.resume(months_per_load=2)
    backfill.load(["2020-11"])
    assert backfill.table.read(["2020-10"]).inputFiles() == october_files
    assert_rows_equal(
        backfill.table.read().drop("sale_month"),
        run_sql_definition(source, "sales_ledger"),
    )


def test_failed_month_close_preserves_previous_close(spark, source, tmp_path):
    closes = MonthlyCloses(OutputFolder(spark, str(tmp_path)))
    with fail_before_commit("close_figures", version=2):
        upkeep.next_month_close(spark, source, output=str(tmp_path))
    assert closes.last_month() == "2020-11"
    assert_rows_equal(closes.ledger().groupBy("currency").count(), [("RTGS", 4)])
    november_files = closes.figures.read().inputFiles()

    for _ in range(2):
        figures_df = upkeep.next_month_close(spark, source, output=str(tmp_path))
    assert_matches_definition(figures_df, source, "next_month_close")
    assert closes.figures.last_commit().version == 2
    assert closes.figures.read(["2020-11"]).inputFiles() == november_files
    assert_rows_equal(
        closes.ledger().groupBy("currency").count(), [("RTGS", 2), ("USD", 2)]
    )
    assert (
        closes.rejected_lines.read().count()
        == closes.rejected_updates.read().count()
        == 1
    )


def test_surrogate_keys_are_stable_after_failed_load(spark, awkward_source, tmp_path):
    star = StarSchema(OutputFolder(spark, str(tmp_path)))
    with fail_before_commit("facts", version=2):
        upkeep.sales_star_schema(spark, awkward_source, output=str(tmp_path))
    partial_totals = star.totals().collect()
    assert (
        sum(member.line_count for member in partial_totals)
        == 5 * star.facts.read().count()
    )
    assert star.dimension("day").count() == sum(
        member.dimension == "day" for member in partial_totals
    )

    for _ in range(2):
        totals_df = upkeep.sales_star_schema(
            spark, awkward_source, output=str(tmp_path), loads=1
        )
    assert star.facts.last_commit().version == 2
    assert_matches_definition(
        totals_df.drop("member_key"), awkward_source, "dimension_member_totals"
    )
    keys = {member[:3] for member in totals_df.collect()}
    assert {member[:3] for member in partial_totals} < keys
    assert len({key for _, _, key in keys}) == len(keys)


def test_dimension_upsert_updates_name_and_keeps_surrogate_key(spark, tmp_path):
    members = []
    for name in ("Acme", "Zenith"):
        rows = export(1, customer("C1", name), sale(10_001))
        source = samples.write_inputs(tmp_path / name, report_rows=rows)
        totals_df = upkeep.sales_star_schema(
            spark, source, output=str(tmp_path / "out")
        )
        members += totals_df.filter("dimension = 'customer'").collect()
    assert [member.member_name for member in members] == ["Acme", "Zenith"]
    assert members[0].member_key == members[1].member_key


def test_schema_evolution_resolves_new_columns_by_name(spark, tmp_path):
    header = "Transaction Number,Date,Location,Sales Amount,Sales Returns,Product id"
    line = "IN0000010001,2 Nov 20,HQ,100,0,HWR/1"
    files = [
        f"{header}\n{line}",
        f"{header},Till no.,tillno,7\n{line},4,x,y\n{line},NA,x,y",
    ]
    source = samples.write_inputs(
        tmp_path / "in", csv_exports=list(map(delivered_file, files))
    )
    lines = DeliveredLines(OutputFolder(spark, str(tmp_path / "out")))
    with fail_before_commit("delivered_lines", version=2):
        upkeep.consolidate_deliveries(spark, source, output=str(tmp_path / "out"))
    assert_rows_equal(
        lines.read("TillNo").select("first_file_id", "TillNo"), [(1, None)]
    )
    result_df = upkeep.consolidate_deliveries(
        spark, source, output=str(tmp_path / "out")
    )
    assert_rows_equal(
        result_df.select("first_file_id", "extra_cells"), [(1, []), (2, ["tillno=4"])]
    )
    assert_rows_equal(
        lines.read("TillNo").select("first_file_id", "TillNo"), [(1, None), (2, "4")]
    )


def test_each_file_is_posted_exactly_once(spark, source, tmp_path):
    with fail_before_commit("finished_files", version=2):
        jobs.ledger_per_export_file(
            spark, source, output=str(tmp_path), files_per_load=1
        )
    for _ in range(2):
        totals_df = jobs.ledger_per_export_file(spark, source, output=str(tmp_path))
        assert_matches_definition(totals_df, source, "ledger_per_export_file")
    written_df = spark.read.csv(str(tmp_path / "file_ledger"), header=True)
    assert_rows_equal(written_df.groupBy("file_id").count(), [("1", 7), ("2", 7)])


def test_export_merge_is_order_independent_and_idempotent(spark, source, tmp_path):
    table = OutputFolder(spark, str(tmp_path)).table(
        "lines", EXPORTED_LINE, range_partition("txn_no")
    )
    report_df = Books(spark, source).report_rows
    for export_id in (2, 1, 2):
        merge_exports(table, report_df.filter(col("export_id") == export_id), STANDARD)
    assert_matches_definition(
        cast_decimals_to_double(table.read()), source, "reissued_export_upsert"
    )


@pytest.mark.parametrize(
    "name",
    ["cost_master_upsert", "ledger_cost_restatement", "late_register_restatement"],
)
def test_job_is_idempotent(spark, source, tmp_path, name):
    JOBS[name](spark, source, output=str(tmp_path))
    result_df = JOBS[name](spark, source, output=str(tmp_path))
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, source, name)
