"""The language of web pages, by Bayesian fusion of what the text, the markup and the address say.

The text gives a likelihood for each language, from letter triples of known texts.  The language that
the page declares counts as much as such declarations agree with the texts over all pages.  The
host gives the prior: its pages' languages, smoothed by those of its address suffix, which are
smoothed by those of all pages.  All these tables are grouped sums of the texts' evidence.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.functions.rules import sql_str
from ledgerwash.llm.shingles import slices, text_bytes
from ledgerwash.llm.tables import stored
from ledgerwash.llm.url_filter import split_url

TRIPLES = 1 << 14
#: How much a letter triple counts: neighbouring triples aren't independent.
WEIGHT = 0.2

_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.IGNORECASE)
_HIDDEN = re.compile(r"<(script|style|nav|head|header|footer)\b.*?</\1\s*>|<!--.*?-->", re.IGNORECASE | re.DOTALL)
_TAG = re.compile(r"<[^>]*>")


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number under TRIPLES for every three bytes in a row, and each text's bounds among them."""
    data, bounds = text_bytes(texts)
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    x = np.concatenate((x, np.zeros(2, np.uint32)))
    return ((x[:-2] * 40503 + x[1:-1] * 60493 + x[2:] * 27407) >> 3) & (TRIPLES - 1), bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch):
            triples, bounds = _triples(part.column("text"))
            for lang, a, b in zip(part.column("lang").to_pylist(), bounds[:-1], bounds[1:]):
                sums[lang] = sums.get(lang, 0) + np.bincount(triples[a:b], minlength=TRIPLES)
    yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([x.astype("<i8").tobytes() for x in sums.values()], pa.binary())], names=["lang", "counts"])


def letter_model(documents: DataFrame, most: int = 8000) -> dict[str, np.ndarray]:
    """Log probabilities of letter triples in each language, from up to ``most`` texts drawn by a hash of doc_id."""
    known = documents.where("lang is not null and text is not null")
    drawn = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sums: dict[str, np.ndarray] = {}
    for row in known.select("doc_id", "lang", "text").join(F.broadcast(drawn), "doc_id").select("lang", "text").mapInArrow(_counted, "lang string, counts binary").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts, "<i8")
    return {lang: np.log((x + 0.5) / (x.sum() + 0.5 * TRIPLES)) for lang, x in sorted(sums.items())}


def visible_text(page: str | None) -> str:
    """The page's text without scripts, styles, menus and tags."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page or "")))


def _evidence(model: dict[str, np.ndarray]):
    table = np.stack(list(model.values()), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                pages, hosts = part.column("html").to_pylist(), [split_url(x)[0] for x in part.column("url").to_pylist()]
                triples, bounds = _triples(pa.array([visible_text(x) for x in pages], pa.string()))
                scores = np.stack([table[triples[a:b]].sum(axis=0) for a, b in zip(bounds[:-1], bounds[1:])]) * WEIGHT
                declared = [m[1].lower() if (m := _DECLARED.search(x or "")) else "" for x in pages]
                columns = [pa.array(hosts), pa.array([x.rpartition(".")[2] for x in hosts]), pa.array(declared), pa.array(list(scores - scores.max(axis=1, keepdims=True)), pa.list_(pa.float64()))]
                yield pa.record_batch([part.column("page_id"), *columns], names=["page_id", "host", "suffix", "declared", "text"])

    return run


def identify(pages: DataFrame, documents: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """Each page's language: page_id, lang, probability, and what text_lang and declared alone say.

    ``pages`` needs page_id, url and html, ``documents`` doc_id, text and lang; other columns are ignored.  A page
    without text has only its declaration and address to go by; without these too, it gets
    the most common language.  Repeated rows give repeated results.  Without any text of known
    language, lang is null.
    """
    model = letter_model(documents)
    if not model:
        return pages.selectExpr("cast(page_id as long) as page_id", "cast(null as string) as lang", "cast(null as double) as probability", "cast(null as string) as text_lang", "cast(null as string) as declared")
    langs, n = list(model), len(model)
    # All languages' numbers are kept in arrays, so that the plan hardly grows with their count.
    names = f"array({', '.join(map(sql_str, langs))})"
    schema = "page_id long, host string, suffix string, declared string, text array<double>"
    rows = stored(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_evidence(model), schema), "page-evidence")
    rows = rows.selectExpr("*", "aggregate(text, 0D, (a, x) -> a + exp(x)) as total").selectExpr("*", "transform(text, x -> exp(x) / total) as p").drop("total")

    sums = lambda by, name: rows.groupBy(*by).agg(F.array(*[F.sum(F.col("p")[i]) for i in range(n)]).alias(name), F.count("*").alias(f"{name}_rows"))
    everywhere = sums([], "all").first()
    share = f"array({', '.join(f'{((x or 0) + 1) / (everywhere.all_rows + n)!r}D' for x in everywhere['all'])})"
    joined = rows.join(sums(["suffix"], "suffixes"), "suffix").join(sums(["host"], "hosts"), "host").join(sums(["declared"], "said"), "declared")
    # A page's own evidence doesn't count for its host or its declaration a second time.
    near = lambda name, below: f"transform({below}, (x, i) -> ({name}[i] - p[i] + {smoothing} * x) / ({name}_rows - 1 + {smoothing}))"
    joined = joined.selectExpr("*", f"{share} as share").selectExpr("*", f"{near('suffixes', 'share')} as by_suffix", f"{near('said', 'share')} as by_declared")
    joined = joined.selectExpr("*", f"{near('hosts', 'by_suffix')} as prior")
    # P(declared | language) is in proportion to P(language | declared) / P(language).
    fused = "transform(text, (x, i) -> x + ln(greatest(prior[i], 1e-9)) + if(declared = '', 0, ln(greatest(by_declared[i], 1e-9) / share[i])))"
    best = joined.selectExpr("page_id", "declared", "text", f"{fused} as score").selectExpr("*", "array_max(score) as top")
    return best.selectExpr(
        "page_id", f"{names}[array_position(score, top) - 1] as lang", "1 / aggregate(score, 0D, (a, x) -> a + exp(x - top)) as probability",
        f"if(array_min(text) = 0, null, {names}[array_position(text, array_max(text)) - 1]) as text_lang", "nullif(declared, '') as declared",
    )
