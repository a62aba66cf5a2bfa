"""Written rate files hold each record's date and its parts."""

import csv
import os

from ledgerwash import jobs


def test_split_dates_fill_month_day_and_year(spark):
    rows = jobs.split_column_date_outputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    files = {}
    for r in rows:
        files.setdefault((r.folder, r.file_name, r.arrived_at), {})[r.line_no] = r.text
    assert files
    records = 0
    for lines in files.values():
        assert sorted(lines) == list(range(1, len(lines) + 1))
        header, *body = csv.reader([lines[k] for k in sorted(lines)], delimiter="\t")
        assert sorted(x for x in header if x in ("day", "month", "year")) == ["day", "month", "year"]
        for cells in body:
            record = dict(zip(header, cells, strict=True))
            parts = record["date"].split("/") if record["date"] else ["", "", ""]
            assert [record["month"], record["day"], record["year"]] == parts
            records += 1
    assert records
