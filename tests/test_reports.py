"""Failure reasons from made-up responses of every form."""

import datetime as dt

from ledgerwash.operators import reports


def test_failure_reasons_of_every_response_form(spark):
    at = dt.datetime(2021, 3, 9)
    responses = [
        "[{'a_': 'bad a'}, {'b': \"b isn't {set}: 'x'\"}, {'a_': 'again'}]", '[{"a_": "bad a"}]',
        "Unable to apply the rule strip on column c on column d", "[{'a': 'b'} tail", "", "Other",
    ]
    rows = [(at, 7, 400, x) for x in responses] + [(at, 7, 200, "fine"), (at, None, 500, None)]
    runs = spark.createDataFrame(rows, "entry_date timestamp, dest_file_id bigint, status int, response string")
    got = {(r.dest_file_id, r.reason): (r.runs, round(r.share * 6, 9)) for r in reports.failure_reasons(runs).collect()}
    assert got == {
        (7, "a_"): (2, 2), (7, "b"): (1, 1), (7, "strip on c on column d"): (1, 1), (7, "[{'a': 'b'} tail"): (1, 1),
        (7, ""): (1, 1), (7, "Other"): (1, 1), (None, None): (1, 6),
    }
