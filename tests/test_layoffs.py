from datetime import date

from ledgerloom.plans.layoffs import jobs
from tests.building import column, write_source_table, collect_sorted_tuples


def report(company, date_added=None, **overrides):
    return {
        "company": company,
        "total_laid_off": 10,
        "date_added": date_added,
    } | overrides


def test_clean_layoffs_reports_duplicates_and_is_idempotent(spark, tmp_path):
    reports = [report("Acme", country="UAE")] * 3 + [
        report("Blank", total_laid_off=None, percentage_laid_off="n/a")
    ]
    data_dir = write_source_table(tmp_path / "in", "layoff_reports", reports)
    raw_bytes = (tmp_path / "in/layoff_reports.parquet").read_bytes()
    for _ in range(2):
        result = jobs.clean_layoffs(spark, data_dir, str(tmp_path / "out"))
        assert column(result.rows, "country") == ["United Arab Emirates"] * 3
        assert result.report == {"repeated_reports": 1, "surplus_copies": 2}
    assert (tmp_path / "in/layoff_reports.parquet").read_bytes() == raw_bytes


def test_merge_layoffs_deduplicates_after_cleaning(spark, tmp_path):
    date_added = date(2024, 1, 1)
    first_batch = [
        report("Acme", date_added, country="UAE"),
        report(None),
        report(None),
    ]
    first_dir = write_source_table(tmp_path / "first", "layoff_reports", first_batch)
    second_batch = [
        report("Acme", date_added, country="United Arab Emirates"),
        report(None),
        report("Zed", date_added),
    ]
    second_dir = write_source_table(tmp_path / "second", "layoff_reports", second_batch)
    snapshots = [
        collect_sorted_tuples(
            jobs.merge_layoffs(spark, batch_dir, str(tmp_path / "out")).rows
        )
        for batch_dir in (first_dir, second_dir, first_dir)
    ]
    assert [len(rows) for rows in snapshots] == [2, 3, 3]
    assert snapshots[2] == snapshots[1]
