"""Sources and sinks: dump scans, the record parser, count lists and report files."""

from revscope.sources.counts import (
    read_external_article_counts,
    read_external_editor_counts,
    read_lines,
    read_saved_reports,
)
from revscope.sources.dump import (
    DUMP_SCHEMA,
    malformed_records,
    parse_revisions,
    read_dump_table,
    read_dump_text,
)
from revscope.sources.report_files import (
    read_csv,
    read_tuple_text,
    write_csv,
    write_tuple_text,
    write_wide_csv,
)

__all__ = [
    "DUMP_SCHEMA",
    "malformed_records",
    "parse_revisions",
    "read_csv",
    "read_dump_table",
    "read_dump_text",
    "read_external_article_counts",
    "read_external_editor_counts",
    "read_lines",
    "read_saved_reports",
    "read_tuple_text",
    "write_csv",
    "write_tuple_text",
    "write_wide_csv",
]
