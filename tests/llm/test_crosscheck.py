"""Test the corpus reports against reference SQL queries run in DuckDB."""

from collections import Counter

import duckdb
import pytest

from ledgermend.llm.crosscheck import ARCHIVED_PAGES_SQL, CONTAMINATION_SQL
from ledgermend.llm.queries import archive_pages, report_contamination

REFERENCE_SQL = {
    report_contamination: CONTAMINATION_SQL,
    archive_pages: ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, any_corpus, report):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{any_corpus}/{name}.parquet").create_view(name)
        sql_result = conn.sql(REFERENCE_SQL[report])
        expected_columns = sql_result.columns
        expected_rows = Counter(sql_result.fetchall())
    actual_df = report(spark, any_corpus)
    assert actual_df.columns == expected_columns
    assert Counter(map(tuple, actual_df.collect())) == expected_rows
