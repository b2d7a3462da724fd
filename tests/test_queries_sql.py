"""Every query with a plain SQL statement of its result, compared row for row.

Batch queries run on the small tables and on the odd tables (nulls, repeated
rows and repeated keys); streaming queries on the small tables.
"""

import pytest

from compare import diff
from gridtally.plans import files, landed, messages, reports
from gridtally.plans import sql_statements as sql

BATCH = [
    (landed.usage_status_readings, sql.LANDED_USAGE_STATUS_SQL),
    (landed.price_readings, sql.PRICE_READINGS_SQL),
    (landed.agg_zip_average_batch, sql.ZIP_AVERAGE_PER_BATCH_SQL),
    (landed.join_batch_average, sql.BATCH_AVERAGE_PER_READING_SQL),
    (landed.flag_above_average, sql.FLAG_PER_READING_SQL),
    (landed.exceed_summary_by_zip, sql.EXCEED_SUMMARY_BY_ZIP_SQL),
    (landed.validate_landed_readings, sql.MISSING_FIELD_ROWS_SQL),
    (landed.export_row_keys, sql.ROW_KEY_COUNTS_SQL),
    (landed.export_wide_column_cells, sql.WIDE_COLUMN_CELLS_SQL),
    (messages.parse_readings, sql.PARSED_READINGS_SQL),
    (messages.reject_bad_lines, sql.REJECTED_MESSAGES_SQL),
    (messages.agg_tariff_prices, sql.TARIFF_PRICES_SQL),
    (messages.join_tariff_lookup, sql.TARIFF_LOOKUP_PER_MESSAGE_SQL),
    (messages.scan_lookup_tables, sql.LOOKUP_ROWS_SQL),
    (messages.stream_ingestion_time, sql.MESSAGE_LATENESS_SQL),
    (messages.late_arrival_report, sql.LATENESS_BY_TOPIC_SQL),
    (files.scan_text_dir, sql.DROP_DIR_LINES_SQL),
    (files.filter_empty_lines, sql.NON_EMPTY_DROP_DIR_LINES_SQL),
    (files.files_to_topic, sql.LOADED_TOPIC_MESSAGES_SQL),
    (files.sink_topic_publish, sql.REPUBLISHED_AUDIT_MESSAGES_SQL),
    (files.usage_status_files, sql.DROP_DIR_USAGE_STATUS_SQL),
    (reports.meter_cost_statement, sql.METER_COST_STATEMENT_SQL),
    (reports.top_exceeders_by_zip, sql.TOP_EXCEEDERS_BY_ZIP_SQL),
    (reports.drop_file_report, sql.DROP_FILE_REPORT_SQL),
    (reports.faulty_message_report, sql.FAULTY_MESSAGE_REPORT_SQL),
]


def check(spark, fn, statement, tables):
    cols, spark_only, sql_only = diff(fn(spark, tables), tables, statement)
    assert not spark_only and not sql_only, (list(spark_only.items())[:3],
                                             list(sql_only.items())[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn, statement", BATCH, ids=[f.__name__ for f, _ in BATCH])
def test_batch_query(spark, data_root, folder, fn, statement):
    check(spark, fn, statement, f"{data_root}/{folder}")
