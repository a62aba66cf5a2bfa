"""Rules on a text's shape, and robust outliers among its statistics.

Some texts fail by rule.  The others become vectors of transformed statistics.  For each
language and source, the minimum covariance determinant gives their centre and spread: of all
subsets with most of the documents, the one with the tightest covariance.  It is found
by concentration steps, each of which keeps the documents nearest to the last estimate.  A
document far from the centre by its Mahalanobis distance is rejected.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: The statistics, and the standard deviation that each has at least: rare marks alone make no outlier.
FEATURES = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.1),
    "symbols": ("sqrt(n_symbols / (n_words + 20))", 0.1),
    "capitals": ("sqrt(n_capitals / (n_words + 20))", 0.15),
    "repeats": ("sqrt((n_repeat_words + n_dup_lines) / (n_words + 20))", 0.1),
}
#: The subset's share of a group, and the factor that makes its covariance fit a normal distribution in four dimensions.
SUBSET, CONSISTENT = 0.75, 1.49


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, capitals, repeated lines and words in repeated 8-word windows.

    A null text has none.  Columns other than doc_id, lang, source and text are ignored.
    """
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "lang", "source", "coalesce(text, '') as text")
    rows = rows.selectExpr(
        "doc_id", "lang", "source",
        f"length(text) - regexp_count(text, r'{SPACE}') as word_chars",
        f"regexp_count(text, '{SYMBOLS}') as n_symbols",
        "regexp_count(text, '[A-Z]') as n_capitals",
        r"filter(split(text, '\n', -1), x -> x rlike r'[^\x20\x09-\x0D]') as lines",
        f"transform(filter(split(text, r'{SPACE}+'), x -> x <> ''), x -> xxhash64(x)) as w",
    )
    rows = rows.selectExpr("*", "transform(w, (x, i) -> xxhash64(x, get(w, i + 1))) as two")
    rows = rows.selectExpr("*", "transform(two, (x, i) -> xxhash64(x, get(two, i + 2))) as four")
    rows = rows.selectExpr("*", "transform(slice(four, 1, greatest(size(four) - 7, 0)), (x, i) -> xxhash64(x, four[i + 4])) as eight")
    # Only texts with an equal pair of windows need to know where these stand.
    rows = rows.selectExpr("*", "if(size(array_distinct(eight)) < size(eight), sort_array(transform(eight, (x, i) -> struct(x as x, i as i))), null) as sorted")
    rows = rows.selectExpr("*", "sort_array(transform(filter(sorted, (e, i) -> e.x <=> get(sorted, i - 1).x or e.x <=> get(sorted, i + 1).x), e -> e.i)) as starts")
    return rows.selectExpr(
        "doc_id", "lang", "source", "cast(size(w) as long) as n_words", "cast(word_chars as long) as word_chars",
        "cast(n_symbols as long) as n_symbols", "cast(n_capitals as long) as n_capitals",
        "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines",
        "coalesce(aggregate(transform(starts, (x, i) -> least(coalesce(get(starts, i + 1) - x, 8), 8)), 0L, (a, x) -> a + x), 0L) as n_repeat_words",
    )


def _names(kind: str) -> list[str]:
    return [f"{kind}{i}{j}" for i, j in combinations_with_replacement(range(len(FEATURES)), 2)]


def _estimates(moments: DataFrame, factor: float) -> DataFrame:
    """Each group's centre and the Cholesky factor of its covariance, from counts, sums and sums of products."""
    d = len(FEATURES)
    least = [x for _, x in FEATURES.values()]
    table = moments.selectExpr("team", *[f"s{i} / n as m{i}" for i in range(d)], *[f"{factor} * (p{i}{j} / n - s{i} * s{j} / n / n){f' + {least[i] ** 2}' * (i == j)} as c{i}{j}" for i, j in combinations_with_replacement(range(d), 2)])
    for j in range(d):
        own = "".join(f" - l{j}{k} * l{j}{k}" for k in range(j))
        table = table.withColumn(f"l{j}{j}", F.expr(f"sqrt(greatest(c{j}{j}{own}, {least[j] ** 2 / 100}))"))
        below = {f"l{i}{j}": F.expr(f"(c{j}{i}{''.join(f' - l{i}{k} * l{j}{k}' for k in range(j))}) / l{j}{j}") for i in range(j + 1, d)}
        table = table.withColumns(below) if below else table
    return table.select("team", *[f"m{i}" for i in range(d)], *[f"l{i}{j}" for j, i in combinations_with_replacement(range(d), 2)])


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    rows = vectors.join(estimates, "team", "left")
    for i in range(len(FEATURES)):
        rows = rows.withColumn(f"z{i}", F.expr(f"(x{i} - m{i}{''.join(f' - l{i}{k} * z{k}' for k in range(i))}) / l{i}{i}"))
    return rows.select(*vectors.columns, reduce(lambda a, b: a + b, [F.col(f"z{i}") ** 2 for i in range(len(FEATURES))]).alias("distance"))


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the share SUBSET of each group that is nearest to the old ones.

    Distances are cut into narrow bins, whose moments are added up; a group is never sorted or gathered.
    """
    d = len(FEATURES)
    binned = _distances(vectors, estimates).withColumn("bin", F.expr("cast(floor(16 * ln(distance + 0.01)) as int)"))
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(d)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in combinations_with_replacement(range(d), 2)]
    bins = binned.groupBy("team", "bin").agg(F.count("*").alias("n"), *sums)
    bins = bins.selectExpr("*", "sum(n) over (partition by team order by bin) - n as before", "sum(n) over (partition by team) as rows")
    names = ["n", *[f"s{i}" for i in range(d)], *_names("p")]
    return _estimates(bins.where(f"before < {SUBSET} * rows").groupBy("team").agg(*[F.sum(x).alias(x) for x in names]), CONSISTENT)


def judge(documents: DataFrame, limit: float = 30.0, least_rows: int = 200, steps: int = 3) -> DataFrame:
    """A verdict on each document: the statistics, base_failed, distance and kept.

    ``documents`` needs doc_id, text, lang and source.  Texts of under 20 words, or with over 30 % of the words in repeated
    windows, fail.  Others are kept up to a squared distance of ``limit``.  A language and source with
    under ``least_rows`` texts is judged by the estimate of its whole language, or if that is small, of all texts.
    Null languages or sources count as empty names.  Each input row gets a row.
    """
    statistics = text_statistics(documents).selectExpr("*", "n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed")
    statistics = stored(statistics.selectExpr("*", "coalesce(lang, '') as l", "coalesce(source, '') as s", *[f"{x} as x{i}" for i, (x, _) in enumerate(FEATURES.values())]), "text-statistics")
    teams = statistics.groupBy("l", "s").agg(F.expr("count_if(not base_failed)").alias("own"))
    teams = teams.selectExpr("l", "s", f"case when own >= {least_rows} then to_json(array(l, s)) when sum(own) over (partition by l) >= {least_rows} then to_json(array(l)) else '[]' end as team")
    teams = stored(teams, "teams")
    vectors = statistics.join(teams, ["l", "s"])
    # Every text counts in each estimate that covers it and that some language and source is judged by.
    covered = teams.selectExpr("l", "s", "explode(array(to_json(array(l, s)), to_json(array(l)), '[]')) as team")
    covered = stored(covered.join(teams.select("team").distinct(), "team", "left_semi"), "teams")
    good = statistics.where("not base_failed").join(covered, ["l", "s"]).select("team", *[f"x{i}" for i in range(len(FEATURES))])

    # Medians and quartiles start the search.
    quartiles = good.groupBy("team").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(len(FEATURES))])
    spread = [f"q{i}[1] as s{i}" for i in range(len(FEATURES))]
    product = [f"q{i}[1] * q{j}[1]{f' + pow((q{i}[2] - q{i}[0]) / 1.35, 2)' * (i == j)} as p{i}{j}" for i, j in combinations_with_replacement(range(len(FEATURES)), 2)]
    estimates = stored(_estimates(quartiles.selectExpr("team", "1D as n", *spread, *product), 1.0), "estimates")
    for _ in range(steps):
        estimates = stored(_concentrated(good, estimates), "estimates")
    judged = _distances(vectors, estimates)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.selectExpr(*columns, f"not base_failed and distance <= {limit} as kept", "distance")
