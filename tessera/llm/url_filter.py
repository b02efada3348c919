"""Allow or block URLs by rules, and the rest by two character models.

Rules name a host and a path.  URLs that a rule decides are the examples from
which two variable-order Markov models learn, one for allowed and one for
blocked URLs.  A URL without a rule is judged by the difference of its
log-likelihoods per character, against a threshold calibrated on the examples.
The models are a stored table of exact string counts that grows with the
examples; URLs are scored by joining their strings to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, stored

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 5  # characters of context, at most
SMOOTHING = 4.0
BROADCAST_STRINGS = 1_000
_CALIBRATION_STEPS = 400
_ROWS = 2_000
_SYMBOLS = 257  # 0 stands before a URL begins, 1 to 256 for its bytes
_SIZE = _SYMBOLS ** (ORDER + 1)  # a string's name is its symbols as one number, plus this for each of them


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty when null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return ascii_lower(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host (or a domain above it) and path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, name in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, below = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _strings(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the strings of 0 to ORDER + 1 symbols that end at each byte.

    Returns the names (length x bytes), the URL of each byte and whether the
    byte is one of the URL's own.  Each URL begins behind ``ORDER + 1`` empty
    symbols, so its first strings show that they come first.
    """
    data = [u.encode("utf-8") if u else b"" for u in urls]
    lengths = np.array([len(d) for d in data], np.int64)
    padded = np.frombuffer(b"".join(b"\0" * (ORDER + 1) + d for d in data), np.uint8).astype(np.int64)
    ends = np.cumsum(lengths + ORDER + 1)
    owner = np.repeat(np.arange(len(data)), lengths + ORDER + 1)
    real = np.arange(len(padded)) >= (ends - lengths)[owner] if len(data) else np.zeros(0, bool)
    symbols = np.where(real, padded + 1, 0)
    name = np.zeros(len(padded), np.int64)
    names = [name]
    for size in range(1, ORDER + 2):
        name = np.concatenate([np.zeros(1, np.int64), name])[: len(name)] * _SYMBOLS + symbols
        names.append(name + size * _SIZE)
    return np.stack(names), owner, real


def count_strings(examples: DataFrame) -> DataFrame:
    """``string, allow, block``: how often each string stands in the ``examples`` (``url``, ``decided``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS).to_pandas()
                for model, verdict in enumerate(("allow", "block")):
                    names, _, real = _strings(part["url"][part["decided"] == verdict].tolist())
                    # The byte before a URL counts too: it ends the context of the first one.
                    real[:-1] |= real[1:]
                    found, n = np.unique(names[:, real], return_counts=True)
                    yield pa.record_batch([pa.array(found), pa.array(n * (1 - model)), pa.array(n * model)], ["string", "allow", "block"])

    counts = examples.select("url", "decided").mapInArrow(count, "string bigint, allow bigint, block bigint")
    return stored(counts.groupBy("string").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "url-strings")


def _chance(model: str, less: int) -> Column:
    """Chance of a string's last byte after the others, with ``less`` taken off each count."""
    chance = F.lit(1 / 256)
    for size in range(1, ORDER + 2):
        seen = F.greatest(F.coalesce(F.col(f"{model}_{size}_seen"), F.lit(0)) - less, F.lit(0))
        context = F.greatest(F.coalesce(F.col(f"{model}_{size}_context"), F.lit(0)) - less, seen)
        chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
    return chance


def _differences(longest: DataFrame, counts: DataFrame) -> DataFrame:
    """What each of the ``longest`` strings adds to a URL's score.

    ``free`` holds for any URL; ``allow`` and ``block`` for an example of that
    kind, as if the model had been learned from all other URLs.
    """
    parts = []
    for size in range(1, ORDER + 2):
        seen = F.expr(f"longest % {_SYMBOLS**size} + {size * _SIZE}")
        context = F.expr(f"(longest div {_SYMBOLS}) % {_SYMBOLS ** (size - 1)} + {(size - 1) * _SIZE}")
        parts += [F.struct(F.lit(f"{size}_{k}").alias("part"), x.cast("bigint").alias("string")) for k, x in (("seen", seen), ("context", context))]
    wanted = longest.select("longest", "times", F.inline(F.array(*parts)))
    # Strings of up to two symbols are few whatever the input, and each is part of many others.
    short = F.col("string") < 3 * _SIZE
    found = wanted.where(short).join(F.broadcast(counts.where(short)), "string", "left").unionByName(wanted.where(~short).join(counts.where(~short), "string"))
    names = [f"{size}_{k}" for size in range(1, ORDER + 2) for k in ("seen", "context")]
    sums = [F.sum(F.when(F.col("part") == n, F.col(m))).alias(f"{m}_{n}") for m in ("allow", "block") for n in names]
    table = found.groupBy("longest", "times").agg(*sums)
    logs = {(m, less): F.log(_chance(m, less)) for m in ("allow", "block") for less in (0, 1)}
    kinds = {"free": (0, 0), "allow": (1, 0), "block": (0, 1)}
    # Decimals add up to the same sum in any order.
    return table.select("longest", "times", *((logs["allow", a] - logs["block", b]).cast("decimal(18,9)").alias(k) for k, (a, b) in kinds.items()))


def score_urls(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``decided`` and others) with ``score`` and ``own``.

    ``score`` is the log-likelihood of allowed less blocked, per byte, and 0
    for an empty URL.  The models learn from pages with a ``decided`` verdict;
    ``own`` is the score of such a page without its own strings.
    """
    pages = stored(pages.withColumn("number", F.monotonically_increasing_id()), "url-pages")
    counts = count_strings(pages.where("decided is not null"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                names, owner, real = _strings(part.column(1).to_pylist())
                number = part.column(0).to_numpy()[owner[real]]
                yield pa.record_batch([pa.array(number), pa.array(names[-1, real] - (ORDER + 1) * _SIZE)], ["number", "longest"])

    strings = stored(pages.select("number", "url").mapInArrow(split, "number bigint, longest bigint"), "url-bytes")
    scored = stored(_differences(strings.groupBy("longest").agg(F.count(F.lit(1)).alias("times")), counts), "url-differences")
    # The most frequent strings meet their URLs where these are.
    frequent = F.broadcast(scored.orderBy(F.desc("times"), "longest").limit(BROADCAST_STRINGS))
    rest = strings.join(frequent.select("longest"), "longest", "left_anti").join(scored, "longest")
    sums = strings.join(frequent, "longest").unionByName(rest).groupBy("number").agg(*(F.sum(k).cast("double").alias(f"__{k}") for k in ("free", "allow", "block")))
    length = F.greatest(F.octet_length("url"), F.lit(1))
    own = F.when(F.col("decided") == "allow", F.col("__allow")).when(F.col("decided") == "block", F.col("__block"))
    score, own = (F.coalesce(x / length, F.lit(0.0)) for x in (F.col("__free"), own))
    joined = pages.join(sums, "number", "left").withColumns({"score": score, "own": own})
    return stored(joined.drop("number", "__free", "__allow", "__block"), "url-scores")


def calibrate(scored: DataFrame) -> float:
    """The threshold that parts the examples in ``scored`` (``decided``, ``own``) best; 0 without examples of both kinds.

    Steps part the scores from -4 to 4 evenly; only their counts reach the driver.
    """
    step = F.floor((F.col("own") + 4) / 8 * _CALIBRATION_STEPS)
    step = F.greatest(F.least(step, F.lit(_CALIBRATION_STEPS - 1)), F.lit(0)).cast("int")
    steps = scored.where("decided is not null").groupBy((F.col("decided") == "block").cast("int").alias("kind"), step.alias("step")).count().toArrow()
    found = np.zeros((2, _CALIBRATION_STEPS))
    found[steps["kind"].to_numpy(), steps["step"].to_numpy()] = steps["count"].to_numpy()
    if not found.sum(axis=1).all():
        return 0.0
    share = found / found.sum(axis=1, keepdims=True)
    # Below step k: allowed URLs lost; from it on: blocked URLs let through.
    wrong = np.concatenate([[0], share[0].cumsum()]) + 1 - np.concatenate([[0], share[1].cumsum()])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(best[len(best) // 2] / _CALIBRATION_STEPS * 8 - 4)


def judge_urls(pages: DataFrame, id_column: str = "page_id", url: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``<id_column>, host, path, rule, verdict, score`` of every page.

    The longest rule that fits decides; ``rule`` and its verdict are null-safe
    and other URLs are allowed when their ``score`` reaches the calibrated
    threshold.  Null URLs and those without ``://`` have an empty host and
    path, so no rule fits them; an empty URL scores 0.  When the rules give no
    examples of one kind the threshold is 0.  Repeated pages are judged alike.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("decided", verdict)
    judged = score_urls(rows)
    own = F.when(F.col("score") >= calibrate(judged), F.lit("allow")).otherwise(F.lit("block"))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("decided", own).alias("verdict"), "score")
