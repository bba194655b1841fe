"""Judge URLs by rules and, where none fits, by two character language models.

A rule is a host with a path beginning.  URLs that rules allow or block are the
examples for two smoothed variable-order Markov models; any other URL is judged
by the difference of its log-likelihoods under them, per character, against a
threshold calibrated on examples that the models did not count.  The models are a
table of exact counts, which grows with what the examples hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from chainlens.llm.common import written

#: Longest context in characters.
MAX_ORDER = 5
#: A sequence is common if it makes up at least one in so many of all, which also bounds how many are common.
COMMON = 1 << 16
#: Weight of the shorter context's estimate, in observations.
BACKOFF = 2.0
#: One example in so many calibrates the threshold instead of being counted.
CALIBRATION = 5
_BINS = np.linspace(-4, 4, 401)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without "://"."""
    text = F.coalesce(url, F.lit(""))
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, lower), F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of rules ((host and path beginning, verdict)) that fits: struct of size, rule, verdict; or null.

    A rule's host covers its subdomains.  Of equally long rules the last in alphabetical order counts.
    """
    fits = []
    for rule, verdict in rules:
        domain, _, beginning = rule.partition("/")
        on_host = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(on_host & F.startswith(path, F.lit("/" + beginning)),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _sequences(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character: its URL, and the character with the MAX_ORDER before it as one number."""
    pad = b"\0" * MAX_ORDER
    data = np.frombuffer(b"".join(pad + u for u in urls) or b"", np.uint8).astype(np.int64)
    sizes = np.array([len(u) for u in urls], np.int64)
    starts = np.cumsum(sizes + MAX_ORDER) - sizes
    url = np.repeat(np.arange(len(urls)), sizes)
    at = np.arange(len(url)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[url]
    sequence = np.zeros(len(at), np.int64)
    for back in range(MAX_ORDER + 1):
        sequence |= data[at - back] << (8 * back)
    return url, sequence


def _bytes(column: pa.Array) -> list[bytes]:
    return [u.encode() for u in column.to_pylist()]


def _uses(urls: DataFrame) -> DataFrame:
    """How often each sequence occurs in urls (url), counted per batch: sequence, uses."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, uses = np.unique(_sequences(_bytes(batch.column(0)))[1], return_counts=True)
            yield pa.record_batch({"sequence": sequence, "uses": uses.astype(np.int64)})

    return urls.select("url").mapInArrow(count, "sequence long, uses long")


@dataclass
class UrlModel:
    """Table of the sequences in accepted and rejected URLs, with their exact counts."""

    counts: DataFrame
    threshold: float = 0.0

    def gains(self, urls: DataFrame) -> DataFrame:
        """Every sequence in urls with its uses there and its log-likelihood if accepted less that if rejected.

        Sequences that end alike share the estimate of their common end.  A context has at most 256 next
        characters and an end at most 256 characters before it, so no group or key of a join is large.
        """
        asked = _uses(urls).select("sequence", F.lit(0).alias("accepted"), F.lit(0).alias("rejected"), "uses")
        every = self.counts.withColumn("uses", F.lit(0)).unionByName(asked)
        total = [F.sum(name).alias(name) for name in ("accepted", "rejected", "uses")]
        every = written(every.groupBy("sequence").agg(*total), "url_sequences")
        context = Window.partitionBy(F.shiftright("sequence", 8))
        shorter = None
        for order in range(MAX_ORDER + 1):
            mask = (1 << 8 * (order + 1)) - 1
            level = every.groupBy(F.col("sequence").bitwiseAND(F.lit(mask)).cast("long").alias("sequence")).agg(*total)
            for kind in ("accepted", "rejected"):
                level = level.withColumn(f"{kind}_context", F.sum(kind).over(context))
            if shorter is None:
                level = level.withColumns({"p_accepted": F.lit(1 / 256), "p_rejected": F.lit(1 / 256)})
            else:
                level = level.withColumn("end", F.col("sequence").bitwiseAND(F.lit(mask >> 8)).cast("long")).join(shorter, "end")
            estimate = {f"p_{kind}": (F.col(kind) + BACKOFF * F.col(f"p_{kind}")) / (F.col(f"{kind}_context") + BACKOFF)
                        for kind in ("accepted", "rejected")}
            level = level.withColumns(estimate)
            shorter = level.select(F.col("sequence").alias("end"), "p_accepted", "p_rejected")
        return level.where("uses > 0").select("sequence", "uses", (F.log("p_accepted") - F.log("p_rejected")).alias("gain"))

    def scored(self, urls: DataFrame) -> DataFrame:
        """urls (url and other columns) with score: the mean gain of the URL's sequences, 0 for an empty URL.

        The few sequences that make up most of all URLs are added up where the URL is read; the others are joined.
        """
        gains = written(self.gains(urls), "url_gains")
        uses = gains.agg(F.sum("uses")).first()[0] or 0
        is_common = F.col("uses") * COMMON >= uses
        common = gains.where(is_common).orderBy("sequence").toPandas()
        known, gain = np.r_[common["sequence"].to_numpy(np.int64), -1], np.r_[common["gain"].to_numpy(float), 0.0]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _bytes(batch.column("url"))
                url, sequence = _sequences(own)
                at = np.searchsorted(known[:-1], sequence)
                found = known[at] == sequence
                ends = np.r_[0, np.cumsum(np.bincount(url[~found], minlength=len(own)))]
                columns = dict(zip(batch.schema.names, batch.columns))
                yield pa.record_batch(columns | {
                    "url_size": pa.array([len(u) for u in own], pa.int64()),
                    "url_gain": np.bincount(url[found], gain[at[found]], len(own)).astype(float),
                    "url_rest": pa.LargeListArray.from_arrays(ends, sequence[~found]).cast(pa.list_(pa.int64()))})

        numbered = urls.withColumn("url_row", F.monotonically_increasing_id())
        schema = StructType([*numbered.schema.fields]).add("url_size", "long").add("url_gain", "double") \
            .add("url_rest", ArrayType(LongType()))
        parts = written(numbered.mapInArrow(add, schema), "url_parts")
        rest = parts.select("url_row", F.explode("url_rest").alias("sequence")).join(gains.where(~is_common), "sequence") \
            .groupBy("url_row").agg(F.sum("gain").alias("rest_gain"))
        total = F.col("url_gain") + F.coalesce("rest_gain", F.lit(0.0))
        return parts.join(rest, "url_row", "left") \
            .select(*urls.columns, F.round(total / F.greatest("url_size", F.lit(1)), 9).alias("score"))

    def score(self, urls: list[bytes]) -> np.ndarray:
        """Scores of a few URLs, in their order."""
        rows = self.counts.sparkSession.createDataFrame([(i, u.decode()) for i, u in enumerate(urls)], "place long, url string")
        return np.array([r.score for r in sorted(self.scored(rows).collect(), key=lambda r: r.place)])


def fit(examples: DataFrame) -> UrlModel:
    """Learn from all examples (url, accepted); without examples of both kinds every URL scores 0."""
    held_out = F.pmod(F.crc32("url"), F.lit(CALIBRATION)) == 0
    sides = [_uses(examples.where(~held_out & (F.col("accepted") == side)))
             .select("sequence", (F.col("uses") * int(side)).alias("accepted"), (F.col("uses") * int(not side)).alias("rejected"))
             for side in (True, False)]
    counts = written(sides[0].unionByName(sides[1]).groupBy("sequence")
                     .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "url_counts")
    if not all(counts.agg(F.sum("accepted"), F.sum("rejected")).first()):
        counts = counts.limit(0)
    model = UrlModel(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"bin": np.digitize(batch.column(0).to_numpy(), _BINS), "accepted": batch.column(1)})

    bins = model.scored(examples.where(held_out).select("url", "accepted")).select("score", "accepted") \
        .mapInArrow(place, "bin long, accepted boolean").groupBy("bin", "accepted").count().collect()
    model.threshold = _best_threshold([(r.bin, r.accepted, r["count"]) for r in bins])
    return model


def _best_threshold(bins: list[tuple[int, bool, int]]) -> float:
    """The bin edge that best separates accepted from rejected examples, both weighing the same; nearest to 0 of equals."""
    hist = np.zeros((2, len(_BINS) + 1))
    for at, accepted, n in bins:
        hist[int(accepted), at] += n
    if not hist.sum(1).all():
        return 0.0
    below = np.cumsum(hist / hist.sum(1, keepdims=True), 1)[:, :-1]
    right = np.round(below[0] - below[1], 9)  # edge i: bins up to i lie below it
    best = np.flatnonzero(right == right.max())
    return float(_BINS[best[np.abs(_BINS[best]).argmin()]])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Allow or block every row of pages (page_id, url).

    rules are pairs like ("net/blog", "allow").  Returns page_id, host, path, rule (null where none
    fits), verdict and score (the models' difference, above the threshold for allow).
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                          host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)) \
        .select("page_id", "url", "host", "path", "fit.rule", "fit.verdict")
    model = fit(judged.where("rule is not null").select("url", (F.col("verdict") == "allow").alias("accepted")))
    learned = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return model.scored(judged).select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "score")
