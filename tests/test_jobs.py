"""Every dataset that the batch jobs write holds what the single queries give."""

from paylens.plans import cleaning, jobs, reporting
from paylens.plans.storage import mapped_read_schema
from paylens.sources.files import read_parquet
from tests.compare import assert_same_rows


def test_the_cleaning_pipeline_writes_its_five_datasets(spark, tiny_dir, scratch):
    report = jobs.batch_etl(spark, tiny_dir, scratch).collect()
    expected = {"valid_transactions": cleaning.mapped_rows, "error_records": cleaning.rejected_rows, "unmapped_records": cleaning.unmapped_rows,
                "customer_summary": reporting.customer_summary, "province_top_three": reporting.top_customers_by_province}
    assert {r.dataset for r in report} == set(expected) and all(r.match for r in report)
    for name, query in expected.items():
        rows = query(spark, tiny_dir)
        written = read_parquet(spark, f"{scratch}/{name}", mapped_read_schema() if name == "valid_transactions" else None)
        if name == "valid_transactions":  # a folder cannot tell an empty province from none
            rows = rows.replace("", None, ["province"])
        assert_same_rows(written.select(*rows.columns).collect(), rows.collect(), rows.columns)


def test_the_join_audit_writes_both_halves(spark, tiny_dir, scratch):
    audit = jobs.join_audit_job(spark, tiny_dir, scratch).first()
    mapped, unmapped = (spark.read.parquet(f"{scratch}/{name}_orders") for name in ("mapped", "unmapped"))
    assert (mapped.count(), unmapped.count()) == (audit.mapped_rows, audit.unmapped_rows)
    assert unmapped.columns == jobs.UNMAPPED_ORDER_COLUMNS
    customers = {r.customer_id for r in spark.read.parquet(f"{tiny_dir}/customer_records.parquet").collect()}
    assert {r.customer_id for r in mapped.collect()} <= customers
    assert not {r.customer_id for r in unmapped.collect()} & customers
