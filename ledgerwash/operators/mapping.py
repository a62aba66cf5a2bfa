"""Feed specs and column mapping.

A feed's mapping lists (source column, destination column) pairs in output
order; a source of ``[BLANK]`` makes an all-null destination, and a source
missing from a file's header reads as null.  ``feed_specs`` turns the catalog
into one row per feed holding its destination layout, its checks (positions
in that layout), its unique key, its rule lists and its fixed failures, as
arrays.  The spec is joined to files and requests, not to records: where a header
holds each layout column is found once per file, so binding a record takes
array lookups only, and one plan serves every feed and every header variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import checks as V
from ..functions import patterns as P
from ..functions import rules as R
from ..sources.tables import FILE_KEY
from .catalog import first_per_key, rule_steps, unique_key_names

CHECK_TYPE = "array<struct<ci:int,pos:int,kind:string,n:int,req:boolean,key:string,msg:string>>"

#: The kind of check that fails whatever a unit's records hold.
ABSENT = "absent"


def json_text(c: Column) -> Column:
    """``c`` as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]\z", 1)


def layouts(column_maps: DataFrame) -> DataFrame:
    """Per feed: its destination layout, ordered by ordinal then detail id."""
    return column_maps.groupBy("settings_id").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "detail_id", "dest_column", "source_column"))).alias("_l")
    ).select(
        "settings_id",
        F.transform("_l", lambda x: F.struct(x["dest_column"].alias("dest"), x["source_column"].alias("src"))).alias("layout"),
    )


def feed_specs(
    feeds: DataFrame, column_maps: DataFrame, rulesets: DataFrame, ruleset_columns: DataFrame, transform_rules: DataFrame
) -> DataFrame:
    """One row per feed with a mapping: everything needed to check and cleanse its records."""
    lay = layouts(column_maps)
    f = feeds.select("settings_id", "ruleset_id").join(lay, "settings_id", "inner")
    dests = F.transform("layout", lambda x: x["dest"])

    # Checks: first row per column name, positioned in the layout.  Of columns that the
    # layout lacks, those of type string fail their type check; others have no checks.
    fp = first_per_key(ruleset_columns)
    rank = Window.partitionBy("ruleset_id").orderBy("ordinal", "rule_schema_id")
    fp = fp.withColumn("_r", F.row_number().over(rank))
    fc = f.select("settings_id", "ruleset_id", dests.alias("_dests")).join(fp, "ruleset_id", "inner")
    fc = fc.withColumn("pos", (F.array_position("_dests", F.col("column_name")) - 1).cast("int"))
    name = F.col("column_name")
    t = F.lower(F.col("column_type"))
    absent = fc.filter((F.col("pos") < 0) & (t == "string")).select("settings_id", F.struct(
        (F.col("_r") * 4 + 3).cast("int").alias("ci"), F.col("pos"), F.lit(ABSENT).alias("kind"), F.lit(0).alias("n"), F.lit(False).alias("req"),
        F.concat(name, F.lit("_")).alias("key"), F.concat(F.lit("Invalid type for "), name, F.lit(" expected string.")).alias("msg")).alias("c"))
    fc = fc.filter(F.col("pos") >= 0)
    entries = F.array(
        F.when(F.col("required") == 1, F.struct(
            (F.col("_r") * 4 + 1).cast("int").alias("ci"), F.col("pos"), F.lit("required").alias("kind"),
            F.lit(0).alias("n"), F.lit(True).alias("req"), name.alias("key"),
            F.concat(name, F.lit(" is required.")).alias("msg"))),
        F.when(F.col("column_length") > 0, F.struct(
            (F.col("_r") * 4 + 2).cast("int").alias("ci"), F.col("pos"), F.lit("length").alias("kind"),
            F.col("column_length").cast("int").alias("n"), (F.col("required") == 1).alias("req"),
            F.concat(name, F.lit("_length")).alias("key"),
            F.concat(name, F.lit(" length greater than "), F.col("column_length").cast("string")).alias("msg"))),
        F.when(t.isin("currency", "numeric", "date"), F.struct(
            (F.col("_r") * 4 + 3).cast("int").alias("ci"), F.col("pos"), t.alias("kind"),
            F.lit(0).alias("n"), (F.col("required") == 1).alias("req"),
            F.concat(name, F.lit("_")).alias("key"), V.type_message(name, F.col("column_type")).alias("msg"))),
    )
    checks = (
        fc.select("settings_id", F.explode(F.array_compact(entries)).alias("c"))
        .union(absent)
        .groupBy("settings_id")
        .agg(F.array_sort(F.collect_list("c")).alias("checks"))
    )
    ccy = (
        fc.filter((F.col("column_name") == P.DEFAULT_CURRENCY_COLUMN) & (F.col("column_length") > 0))
        .select("settings_id", F.lit(True).alias("ccy_default"))
    )

    # Unique key: layout positions of the key names (-1 when absent, which reads as null).
    keys = f.select("settings_id", "ruleset_id", dests.alias("_dests")).join(
        rulesets.select("ruleset_id", unique_key_names(F.col("uniq_flds")).alias("_k")), "ruleset_id", "inner"
    ).filter(F.size("_k") > 0).select(
        "settings_id", F.transform("_k", lambda k: (F.array_position(F.col("_dests"), k) - 1).cast("int")).alias("key_pos")
    )

    # Rule lists per destination column, and each step's failure message.
    steps = rule_steps(ruleset_columns, transform_rules)
    fs = f.select("settings_id", "ruleset_id", dests.alias("_dests")).join(steps, "ruleset_id", "inner")
    chains = fs.groupBy("settings_id", "column_name").agg(
        F.array_sort(F.collect_list(F.struct("idx", "rule"))).alias("chain"),
        F.first("_dests").alias("_dests"),
    )
    chain_map = chains.groupBy("settings_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "chain"))).alias("_cm"))
    rules_absent = (
        fs.filter(F.array_position("_dests", F.col("column_name")) == 0)
        .groupBy("settings_id")
        .agg(F.min("idx").alias("_absent_fail"))
    )
    messages = fs.groupBy("settings_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "idx", F.concat(F.lit("Unable to apply the rule "), F.col("rule"), F.lit(" on column "), F.col("column_name"))
        ))).alias("step_messages")
    )

    spec = (
        f.join(checks, "settings_id", "left")
        .join(ccy, "settings_id", "left")
        .join(keys, "settings_id", "left")
        .join(chain_map, "settings_id", "left")
        .join(rules_absent, "settings_id", "left")
        .join(messages, "settings_id", "left")
    )
    chain_of = lambda x: F.coalesce(F.col("_cm")[x["dest"]], F.array().cast("array<struct<idx:int,rule:string>>"))
    spec = spec.withColumn("chains", F.transform("layout", chain_of))
    # Only make_to_decimal can fail on a value; the steps after a column's last
    # one cannot, so the verdict pass folds each list only up to there.
    spec = spec.withColumn("dyn_chains", F.expr(
        "transform(chains, ch -> slice(ch, 1, coalesce(array_max(transform(sequence(1, greatest(size(ch), 1)), "
        "i -> CASE WHEN i <= size(ch) AND ch[i - 1].rule = 'make_to_decimal' THEN i END)), 0)))"
    ))
    null_fail = F.expr(f"array_min(transform(chains, ch -> {R.chain_sql('CAST(NULL AS STRING)', 'ch')}.fail))")
    spec = spec.select(
        "settings_id",
        "ruleset_id",
        "layout",
        F.coalesce("checks", F.array().cast(CHECK_TYPE)).alias("checks"),
        F.coalesce("ccy_default", F.lit(False)).alias("ccy_default"),
        "key_pos",
        "chains",
        "dyn_chains",
        F.least(null_fail, F.col("_absent_fail")).alias("static_fail"),
        "step_messages",
    )
    return spec


#: Feed specs up to this number are computed once and kept in the plan.
LOCAL_SPECS = 10_000


def materialize_spec(spec: DataFrame) -> DataFrame:
    """The feed specs as a small local table, so that its many uses don't repeat the catalog joins.

    A larger catalog stays a distributed table and is joined as one.
    """
    rows = spec.limit(LOCAL_SPECS + 1).collect()
    return spec if len(rows) > LOCAL_SPECS else spec.sparkSession.createDataFrame(rows, spec.schema)


def bind_cells_sql(header: str, fields: str, layout: str) -> str:
    """Cells of one record in the destination layout: by source name; [BLANK] or absent is null."""
    return (
        f"transform({layout}, l -> CASE WHEN l.src = {R.sql_str(P.BLANK_SOURCE)} THEN CAST(NULL AS STRING) "
        f"ELSE get({fields}, CAST(array_position({header}, l.src) - 1 AS INT)) END)"
    )


def bind_cells(header: str, fields: str, layout: str) -> Column:
    return F.expr(bind_cells_sql(header, fields, layout))


def defaulted_cells_sql(cells: str, layout: str, ccy_default: str) -> str:
    cur = R.sql_str(P.DEFAULT_CURRENCY)
    return (
        f"zip_with({cells}, {layout}, (v, l) -> CASE WHEN v IS NULL AND {ccy_default} AND l.dest = {R.sql_str(P.DEFAULT_CURRENCY_COLUMN)} "
        f"THEN {cur} ELSE v END)"
    )


def violations_sql(cells: str, dcells: str, checks: str) -> str:
    """Ids of the checks a record breaks."""
    raw, val = f"get({cells}, c.pos)", f"get({dcells}, c.pos)"
    bad = (
        f"CASE c.kind WHEN 'currency' THEN {V.currency_sql(val)} WHEN 'length' THEN {V.length_sql(val, 'c.n')} WHEN 'required' THEN {V.required_sql(raw)} "
        f"WHEN 'numeric' THEN {V.numeric_sql(val, 'c.req')} WHEN 'date' THEN {V.date_sql(val)} ELSE false END"
    )
    return f"transform(filter({checks}, c -> {bad}), c -> c.ci)"


def source_positions_sql(header: str, layout: str) -> str:
    """1-based header position of each layout column's source; 0 for [BLANK] or absent."""
    return (
        f"transform({layout}, l -> CASE WHEN l.src = {R.sql_str(P.BLANK_SOURCE)} THEN 0 "
        f"ELSE CAST(array_position({header}, l.src) AS INT) END)"
    )


#: What a record needs of a check; its texts are needed once for each unit only.
RECORD_CHECK = "transform(checks, c -> named_struct('ci', c.ci, 'pos', c.pos, 'kind', c.kind, 'n', c.n, 'req', c.req))"

#: What a record needs of its feed's spec.
RECORD_SPEC = ("layout", "checks", "ccy_default", "key_pos", "chains", "dyn_chains")


def with_spec(units: DataFrame, spec: DataFrame) -> DataFrame:
    """Per unit (file or request), its feed's spec and ``src_idx``, where its ``header`` holds each layout column's source.

    Both are looked up once for each unit, not for each record.  Units without a feed have nulls.
    """
    slim = spec.select("settings_id", *RECORD_SPEC).withColumn("checks", F.expr(RECORD_CHECK))
    return units.join(slim, "settings_id", "left").withColumn(
        "src_idx", F.expr(source_positions_sql("header", "layout"))
    ).drop("header")


def bind_records(records: DataFrame, outputs: bool = False) -> DataFrame:
    """Records (see ``with_spec``) with layout cells, check violations, key tuple and the
    first rule step that fails on a value; with ``outputs`` also the cleansed values.  Records of
    units without a feed have empty facts."""
    # Fields and cells are bound to names of their own: used inside an inner function, the whole line would be split again for each column.
    r = records.withColumn("cells", F.expr("transform(array(fields), f -> transform(src_idx, i -> CASE WHEN i > 0 THEN get(f, i - 1) END))[0]"))
    r = r.withColumns({
        "dcells": F.expr(defaulted_cells_sql("cells", "layout", "ccy_default")),
        "key": F.expr("CASE WHEN key_pos IS NOT NULL THEN transform(array(cells), v -> transform(key_pos, p -> get(v, p)))[0] END"),
    })
    r = r.withColumn("viol", F.expr(violations_sql("cells", "dcells", "checks")))
    if outputs:
        r = r.withColumn("outs", F.expr(f"zip_with(dcells, chains, (v, ch) -> {R.chain_sql('v', 'ch', parts=True)})"))
        return r.withColumn("dyn_fail", F.expr("array_min(transform(outs, o -> o.fail))"))
    fails = f"zip_with(dcells, dyn_chains, (v, ch) -> CASE WHEN size(ch) > 0 AND NOT {R.surely_read_sql('v', 'ch')} THEN {R.chain_sql('v', 'ch')}.fail END)"
    return r.withColumn("dyn_fail", F.expr(f"array_min({fails})"))


def map_columns(numbered: DataFrame, column_maps: DataFrame) -> DataFrame:
    """Long form: each mapped, present source cell under its destination name."""
    pairs = numbered.select(*FILE_KEY, "settings_id", "record_no", "header", "fields", F.posexplode("header").alias("_p", "src"))
    pairs = pairs.filter(F.array_position(F.col("header"), F.col("src")) == F.col("_p") + 1)
    m = column_maps.filter(F.col("source_column") != P.BLANK_SOURCE).select("settings_id", F.col("source_column").alias("src"), "dest_column")
    return pairs.join(m, ["settings_id", "src"], "inner").select(
        *FILE_KEY, "record_no", "dest_column", F.get(F.col("fields"), F.col("_p").cast("int")).alias("value")
    )


def conform_layout(numbered: DataFrame, column_maps: DataFrame) -> DataFrame:
    r = numbered.join(layouts(column_maps), "settings_id", "inner")
    r = r.withColumn("cells", bind_cells("header", "fields", "layout"))
    return r.select(
        *FILE_KEY, "record_no", F.posexplode(F.arrays_zip(F.col("layout"), F.col("cells"))).alias("_p", "_z")
    ).select(
        *FILE_KEY, "record_no", (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_z.layout.dest").alias("dest_column"), F.col("_z.cells").alias("value"),
    )


def fill_missing_source(file_headers: DataFrame, column_maps: DataFrame) -> DataFrame:
    """Destinations whose mapped source is absent from the file's header (per routed file)."""
    m = column_maps.filter(F.col("source_column") != P.BLANK_SOURCE).select("settings_id", "source_column", "dest_column")
    j = file_headers.join(m, "settings_id", "inner")
    return j.filter(F.array_position(F.col("header"), F.col("source_column")) == 0).select(*FILE_KEY, "dest_column", "source_column")


def blank_columns(feeds: DataFrame, column_maps: DataFrame) -> DataFrame:
    return (
        column_maps.filter(F.col("source_column") == P.BLANK_SOURCE)
        .join(feeds, "settings_id", "left_semi")
        .select("settings_id", "dest_column", "ordinal")
    )


def check_string(routed: DataFrame, feeds: DataFrame, column_maps: DataFrame, ruleset_columns: DataFrame) -> DataFrame:
    """Per routed file and string-typed checked column: whether the layout lacks it."""
    fp = first_per_key(ruleset_columns).filter(F.lower("column_type") == "string").select("ruleset_id", "column_name")
    mapped = column_maps.select("settings_id", F.col("dest_column").alias("column_name")).distinct().withColumn("_m", F.lit(True))
    per_feed = (
        feeds.select("settings_id", "ruleset_id")
        .join(fp, "ruleset_id", "inner")
        .join(mapped, ["settings_id", "column_name"], "left")
        .select("settings_id", "column_name", F.col("_m").isNull().alias("fails"))
    )
    return routed.join(per_feed, "settings_id").select(*FILE_KEY, "column_name", "fails")


# ---- reference SQL (DuckDB), used as test oracles --------------------------------------

BLANK_COLUMNS_SQL = """
SELECT m.settings_id, m.dest_column, m.ordinal FROM column_maps m
WHERE m.source_column = '[BLANK]' AND m.settings_id IN (SELECT settings_id FROM feeds)
"""
