"""The table of current rates: which delivery wins, and repeated runs."""

import datetime as dt
import os
import random
import re
import tempfile

from ledgerwash import jobs
from ledgerwash.operators.mapping import feed_specs, materialize_spec
from ledgerwash.plans import rate_table as RT
from ledgerwash.sources.tables import Tables

RATES = "client_id long, rate_date date, fromcurrency string, tocurrency string, typeid string, exchangerate double, delivered_at timestamp, source string, place struct<line_no: int, sub: int>"


def _made_up(n=300):
    draw = random.Random(3)
    day = lambda k: dt.datetime(2020, 1, 1 + k)
    return [(draw.randrange(2), day(draw.randrange(2)).date(), "USD", draw.choice(["EUR", "eur", None]), draw.choice(["M", None]), float(i), day(draw.randrange(5)), draw.choice(["a", "b", "é", "\U0001f4b1"]), (i, 0)) for i in range(n)]


def test_latest_delivery_wins_in_any_order(spark):
    rows = _made_up()
    want = {}
    for r in sorted(rows, key=lambda r: (r[6], r[7], r[8])):
        want[r[:5]] = r[5:8]
    for shuffled in (rows, rows[::-1]):
        store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for part in (shuffled[:100], shuffled[100:], shuffled[:50]):
            table = RT.update_rates(spark.createDataFrame(part, RATES), store)
        # Deliveries cut apart by the runs keep their later part; only whole ones are compared.
        table = RT.update_rates(spark.createDataFrame(rows, RATES), store)
        assert {tuple(r)[:5]: tuple(r)[5:] for r in table.collect()} == want


def test_repeated_run_leaves_the_table_alone(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rates = spark.createDataFrame(_made_up(), RATES)
    RT.update_rates(rates, store)
    RT.update_rates(rates, store)
    assert [x for x in os.listdir(f"{store}/{RT.TABLE}.versions")] == ["v=1"]


def test_rates_of_files_equal_their_written_output(spark):
    """Cleansed values are those of the clean text; days and rates are read from the raw cells beside it."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, root)
    spec = materialize_spec(feed_specs(t.feeds, t.column_maps, t.rulesets, t.ruleset_columns, t.transform_rules))
    kind = {r.dest_file_id for r in t.dest_types.collect() if r.dest_short == "FXRATE"}
    client = {r.settings_id: r.client_id for r in t.feeds.collect() if r.dest_file_id in kind}
    accepted = {(r.folder, r.file_name, r.arrived_at): client[r.settings_id] for r in jobs.run_files(spark, root).collect() if r.status == 200 and r.settings_id in client}
    raw = {}
    for r in jobs.conform_layout(spark, root).where("dest_column IN ('date', 'exchangerate')").collect():
        raw.setdefault((r.folder, r.file_name, r.arrived_at), {}).setdefault(r.record_no, {})[r.dest_column] = r.value
    lines = {}
    for r in sorted(jobs.file_outputs(spark, root).where("output_name LIKE 'FX%'").collect(), key=lambda r: r.line_no):
        lines.setdefault((r.folder, r.output_name, r.arrived_at), []).append(r.text.split("\t"))
    want = []
    for key, owner in accepted.items():
        header, *records = lines[key]
        for no, cells in enumerate(records, 1):
            own, clean = raw[key][no], dict(zip(header, cells))
            found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", own["date"] or "")
            if found and own["exchangerate"] is not None:
                month, day, year = map(int, found.groups())
                want.append((owner, dt.date(year, month, day), *(clean[x] for x in ("fromcurrency", "tocurrency", "typeid")), float(own["exchangerate"]), key[2], key[1]))
    got = RT.file_rates(t.extract_lines, t.feeds, t.dest_types, t.erp_clients, spec).drop("place").na.fill("")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_records_are_parsed_once_though_unreadable_rates_are_dropped(spark):
    spec = "array(named_struct('dest', 'date'), named_struct('dest', 'exchangerate')) AS layout"
    outs = "array(named_struct('k', 0, 's', 'x', 'd', 0D), named_struct('k', 0, 's', 'x', 'd', 0D)) AS outs"
    texts = spark.sparkContext.parallelize([(1, "1/2/2020,1.5"), (1, "1/2/2020,x"), (1, "?,1.5")], 1).toDF("settings_id bigint, text string")
    feeds = spark.createDataFrame([(1, 7)], "settings_id bigint, client_id bigint")
    rates = RT._rates(texts.selectExpr("settings_id", "split(text, ',') AS cells", spec, outs), feeds, "TIMESTAMP'2020-01-03 00:00:00'", "'f'", "0")
    assert [(r["client_id"], str(r["rate_date"]), r["exchangerate"]) for r in rates.collect()] == [(7, "2020-01-02", 1.5)]
    assert rates._jdf.queryExecution().optimizedPlan().toString().count("split(text") == 1
