"""Payload decoding: list and object forms, numbers, nulls, escapes and bad bodies."""

import json

from ledgerwash.sources.payloads import scan_json_columns


def _requests(spark, bodies):
    rows = [(i, 1, "RPT", "FXRATE", "EBX", "APPS", None, 1, None, b) for i, b in enumerate(bodies, 1)]
    schema = ("request_id bigint, client_id bigint, aid string, type string, sid string, cid string, erp_id bigint, "
              "user_id bigint, received_at timestamp, filedata string")
    # Each body is listed twice, as a retried request would be.
    return spark.createDataFrame(rows + rows, schema)


def test_decoding_cases(spark):
    # Made-up payload bodies for the test, including malformed ones.
    bodies = [
        '{"a": ["x", 1.50, 2, null], "b": ["\\u00e9", "y", "z", "w"]}',
        '{"a": {"0": "p", "2": 3.0}, "b": {"1": "q"}}',
        '{"a": ["1", "2"], "b": ["1"]}',
        '[1, 2]',
        'not json',
        '{"a": "scalar"}',
    ]
    got = {(r["request_id"], r["record_no"], r["column_name"]): r["value"] for r in scan_json_columns(_requests(spark, bodies)).collect()}
    want = {
        (1, 0, "a"): "x", (1, 1, "a"): "1.5", (1, 2, "a"): "2", (1, 3, "a"): None,
        (1, 0, "b"): "é", (1, 1, "b"): "y", (1, 2, "b"): "z", (1, 3, "b"): "w",
        (2, 0, "a"): "p", (2, 1, "a"): None, (2, 2, "a"): "3",
        (2, 0, "b"): None, (2, 1, "b"): "q", (2, 2, "b"): None,
    }
    assert got == want


def test_numbers_gaps_and_repeated_names(spark):
    # Made-up payload bodies for the test.
    bodies = [
        '{"a": [1e-05, 1.5e3, -2.5E-7, 1.25e20, "1.0E-5", "7.0", 12.5e0, true]}',
        '{"a": ["x"], "b": {"0": "p", "5": "q"}}',
        '{"a": {"2147483647": "far", "99999999999": "no index", "01": "no index"}}',
        '{"a": ["first"], "a": ["last"]}',
        '{"a": ["fine"]}',
    ]
    got = {}
    for r in scan_json_columns(_requests(spark, bodies)).collect():
        key = (r["request_id"], r["record_no"], r["column_name"])
        assert key not in got
        got[key] = r["value"]
    numbers = ["0.00001", "1500", "-0.00000025", "125000000000000000000", "1.0E-5", "7.0", "12.5", "true"]
    assert got == {(1, i, "a"): x for i, x in enumerate(numbers)} | {
        (2, 0, "a"): "x", (2, 0, "b"): "p", (2, 5, "a"): None, (2, 5, "b"): "q",
        (3, 2147483647, "a"): "far", (4, 0, "a"): "last", (5, 0, "a"): "fine",
    }


def test_large_payload_is_decoded_whole(spark):
    n = 20000
    body = json.dumps({"a": [str(i) for i in range(n)], "b": {str(i): i for i in range(0, n, 2)}})
    cells = scan_json_columns(_requests(spark, [body]))
    assert cells.count() == 2 * n
    assert cells.filter("column_name = 'b' AND value IS NULL").count() == n // 2
    assert cells.filter("column_name = 'a' AND record_no = 19999").first()["value"] == "19999"
