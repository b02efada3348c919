"""Find personal data and the terms that give protected entities away.

Patterns find e-mail and IP addresses, card and phone numbers.  Other words of
a text can reveal a find even when it is masked, so the whole corpus is counted:
a term discloses an entity by the share of the entity's information content that
their pointwise mutual information covers.  Terms at or above the threshold
are masked too, wherever they stand.  Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

# Each pattern starts only where a run of its first characters begins, or where
# the last match ended: the same matches as from anywhere, in linear time.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(_PATTERNS)
TERM = "term"

TERM_BUCKETS = 1 << 20
LEAST_TOGETHER = 3
DISCLOSURE = 0.8
_WORD = r"[\p{L}\p{N}]{3,}"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Without leading zeros a part of four digits is above 255.
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(parts, lambda p: F.substring(p, -9, 9).cast("int") <= 255)
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value`` of each match of ``pattern``: code points from 0, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    between = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(done: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"))))

    return F.aggregate(lengths, none, place)


def _finds(text: Column, kind: str) -> Column:
    def span(m: Column) -> Column:
        order = F.lit(KINDS.index(kind)).alias("order")
        return F.struct(m["start"].alias("start"), order, m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))

    return F.transform(F.filter(matches(text, _PATTERNS[kind]), lambda m: _valid(kind, m["value"])), span)


def count_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_patterns(text: Column) -> Column:
    """The valid finds of every kind as an array of ``start, order, end, kind, value``."""
    # A cheap look at the text spares most of them the longer patterns.
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"(?:[0-9][\x20-]?){13}[0-9]"), "phone": text.rlike(r"\+[0-9]")}
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    parts = [F.when(needs[kind], _finds(text, kind)).otherwise(none) for kind in KINDS]
    return F.array_sort(F.concat(*parts))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _terms(text: Column) -> Column:
    """The different words of a text, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(f"({_WORD})"), F.lit(1)), F.lower))


def _places(text: Column, terms: Column, base: Column) -> Column:
    """Spans of every occurrence of ``terms`` in a text that is apart from the finds in ``base``."""
    words = F.regexp_extract_all(text, F.lit(f"({_WORD})"), F.lit(1))
    gaps = F.slice(F.split(text, _WORD, -1), 1, F.size(words))
    steps = F.zip_with(gaps, words, lambda gap, word: F.struct(F.length(gap).alias("gap"), F.length(word).alias("length"), F.lower(word).alias("term")))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["length"]
        span = F.struct(start.alias("start"), F.lit(len(KINDS)).alias("order"), end.alias("end"), F.lit(TERM).alias("kind"), x["term"].alias("value"))
        found = F.when(F.array_contains(terms, x["term"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.filter(placed, lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))


def disclosing_terms(found: DataFrame, least_together: int = LEAST_TOGETHER, disclosure: float = DISCLOSURE) -> DataFrame:
    """Each ``term`` whose mutual information with an entity reaches the threshold.

    With N texts, of which n(e) have the entity, n(t) the term and n(e, t)
    both, the term tells ``log(N n(e,t) / (n(e) n(t)))`` of the entity's
    ``log(N / n(e))``.  Pairs in fewer than ``least_together`` texts are no
    evidence.  Terms are counted in every text, wherever they stand in it.
    """
    entity = F.array_distinct(F.transform("base", lambda b: F.concat_ws(":", b["kind"], F.lower(b["value"]))))
    # Finds make way for a label without letters, so that none of their words counts.
    others = masked(F.col("text"), F.transform("base", lambda b: b.withField("kind", F.lit("-"))))
    holders = found.where(F.size("base") > 0).select("id", "key", entity.alias("entities"), _terms(others).alias("terms"))
    holders = stored(holders.dropDuplicates(["id", "key"]), "entity-texts")
    held = holders.select("id", "key", F.explode("entities").alias("entity"))
    # An entity in fewer texts has no pair in enough of them.
    entities = stored(held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= least_together), "entities")
    recurring = held.join(entities, "entity").groupBy(F.col("id").alias("i"), F.col("key").alias("k")).agg(F.collect_list("entity").alias("recurring"))
    texts = holders.join(recurring, F.col("id").eqNullSafe(F.col("i")) & (F.col("key") == F.col("k")))
    pairs = texts.select("terms", F.explode("recurring").alias("entity")).select("entity", F.explode("terms").alias("term"))
    together = stored(pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= least_together), "term-pairs")
    # Counted first and joined then: a semi join would run on every word of the corpus.
    terms = found.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    # Repeated rows are one text: what the repeats add is taken off again.
    repeated = stored(found.groupBy("id", "key").agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0"), "repeated-texts")
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("key") == F.col("k"))
    again = found.select("id", "key", "text").join(repeated.withColumnsRenamed({"id": "i", "key": "k"}), same).dropDuplicates(["id", "key"])
    surplus = again.select("more", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.sum("more").alias("surplus"))
    terms = terms.join(together.select("term").distinct(), "term", "left_semi").join(surplus, "term", "left")
    terms = terms.select("term", (F.col("n_term") - F.coalesce("surplus", F.lit(0))).alias("n_term"))
    total = found.agg(F.count(F.lit(1)).alias("rows")).crossJoin(repeated.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("more")))
    total = total.select((F.col("rows") - F.col("more")).alias("total"))
    counted = together.join(entities, "entity").join(terms, "term").crossJoin(F.broadcast(total))
    told = F.log(F.col("total") * F.col("both") / F.col("n_entity") / F.col("n_term"))
    enough = (told >= disclosure * F.log(F.col("total") / F.col("n_entity"))) & (F.col("n_entity") < F.col("total"))
    return stored(counted.where(enough).select("term").distinct(), "disclosing-terms")


def sanitise(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    least_together: int = LEAST_TOGETHER,
    disclosure: float = DISCLOSURE,
) -> DataFrame:
    """Personal data and disclosing terms of every text, and the text without them.

    Returns one row per input row: ``<id_column>, base, spans, sanitised``.
    ``base`` has the pattern finds, ``spans`` also every occurrence of a
    disclosing term, in texts with and without finds, each by start.  In
    ``sanitised`` finds are generalised to their kind in brackets and terms
    removed.  Null texts count as empty and have no spans.  Other columns are
    not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(body).alias("key"), body.alias("text"))
    found = rows.withColumn("base", find_patterns(F.col("text")))
    terms = disclosing_terms(found, least_together, disclosure)
    # Most words share no bucket with a disclosing term and are never shuffled.
    bucket = F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int").alias("bucket")
    words = rows.select("id", "key", F.explode(_terms(F.col("text"))).alias("term")).select("*", bucket)
    words = words.join(F.broadcast(terms.select(bucket).distinct()), "bucket", "left_semi")
    hits = words.join(terms, "term").groupBy(F.col("id").alias("i"), F.col("key").alias("k")).agg(F.collect_set("term").alias("terms"))
    joined = found.join(hits, F.col("id").eqNullSafe(F.col("i")) & (F.col("key") == F.col("k")), "left")
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", _places(F.col("text"), F.col("terms"), F.col("base")))))
    placed = joined.select("id", "text", "base", spans.alias("spans"))
    return placed.select(F.col("id").alias(id_column), "base", "spans", masked(F.col("text"), F.col("spans")).alias("sanitised"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with finds replaced by their kind and terms taken out; overlaps once."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        label = F.when((s["kind"] == TERM) | (s["start"] < state["at"]), F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.concat(state["done"], gap, label).alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
