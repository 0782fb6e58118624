"""Spark data source for web archives (WARC 1.1, ISO 28500), with helpers for archived pages."""

from ledgermend.llm.warc.pages import page_records, resolve_revisits
from ledgermend.llm.warc.source import WarcDataSource, read_warc, write_warc

__all__ = [
    "WarcDataSource",
    "page_records",
    "read_warc",
    "resolve_revisits",
    "write_warc",
]
