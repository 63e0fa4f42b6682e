"""Personal data in texts: fixed patterns, and terms that give away whose data stands nearby.

Everything here is a DataFrame expression. The second part is information-theoretic: over the
whole corpus it counts in how many different texts a term stands next to a protected value (an
address, a number), and in how many it occurs at all. A term that hardly occurs without the
value discloses it wherever it stands.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.near_copies import group_near_copies
from churnlens.llm.tables import broadcast_if_small, with_computed

KINDS = ("email", "ip", "card", "phone")

#: The patterns, written so that a search takes time in proportion to the text: a run that can't
#: begin a match is not tried again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LETTER = r"[\p{L}\p{N}_]"
TERM = rf"{LETTER}++"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What a disclosing term is replaced with: its kind, if it has one, else nothing.
GENERAL_TERMS = {r"^[0-9]+$": "<number>", r"^\p{Lu}\p{Ll}*$": "<name>"}

_SPANS = "array<struct<kind:string,start:int,end:int,text:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _accepted(kind: str, span: Column) -> Column:
    found = span["text"]
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & passes_luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str, pattern: Column) -> Column:
    """All matches from left to right as (kind, start, end, text), counted in code points from 0, end exclusive."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, i: Column, found: Column, before: Column) -> Column:
        begin = state["at"] + F.length(F.get(before, i))
        end = begin + F.length(F.get(found, i))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), F.get(found, i).alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    both = F.array(F.struct(matches.alias("found"), between.alias("before")))
    spans = F.transform(
        both,
        lambda x: F.aggregate(F.sequence(F.lit(0), F.size(x["found"]) - 1), start, lambda s, i: step(s, i, x["found"], x["before"]), lambda s: s["spans"]),
    )
    return F.when(F.regexp_like(text, pattern), F.get(spans, F.lit(0))).otherwise(F.array().cast(_SPANS))


def _ordered(spans: Column) -> Column:
    """Spans by start, then kind as listed, then end."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.when(s["kind"].isin(*KINDS), F.array_position(kinds, s["kind"])).otherwise(9).alias("b"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), F.lit(0))


def find_pii(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with `base`, the accepted matches of all patterns by start, then kind.

    A null text counts as empty. A match that fails its check (an address part over 255, the
    count of digits, the card's check digit) is dropped without a second try inside it.
    """
    text = F.coalesce("text", F.lit(""))
    found = [F.filter(pattern_spans(text, kind, F.lit(PATTERNS[kind])), partial(_accepted, kind)) for kind in KINDS]
    return with_computed(docs, "base", _ordered(F.concat(*found)))


def disclosing_terms(
    found: DataFrame, near: int = 60, occasions: int = 3, remove_at: float = 0.8, generalise_at: float = 0.5
) -> DataFrame:
    """(term, disclosure, action) for each term that gives away a protected value of `found` (text, base).

    Counted are the different texts with a term within `near` characters of a value. disclosure
    is the pointwise mutual information between term and value as a share of the most that is
    possible; the largest of any value counts. Terms that stand with a value in fewer than
    `occasions` texts disclose nothing, where texts that are nearly the same count as one; nor
    does any term disclose a value that every text holds. Action is `remove` from `remove_at`
    on, else `generalise`.
    """
    begin = lambda s: F.greatest(s["start"] - near, F.lit(0))
    around = F.transform(
        "base",
        lambda s: F.struct(
            F.lower(s["text"]).alias("value"),
            F.concat_ws(" ", F.substring("text", begin(s) + 1, s["start"] - begin(s)), F.substring("text", s["end"] + 1, F.lit(near))).alias("near"),
        ),
    )
    digest = F.md5(F.col("text").cast("binary"))
    seen = found.where(F.size("base") > 0).select(digest.alias("name"), F.explode(around).alias("s")).select("name", "s.value", "s.near").distinct().checkpoint()
    values = seen.select("value", "name").distinct().groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= occasions)
    seen = seen.join(broadcast_if_small(values), "value").checkpoint()
    if seen.isEmpty():
        return seen.select(F.col("near").alias("term"), F.lit(0.0).alias("disclosure"), F.lit("").alias("action"))
    names = broadcast_if_small(seen.select("name").distinct())
    held = found.where(F.size("base") > 0).select(digest.alias("name"), "text").join(names, "name").dropDuplicates(["name"])
    terms = seen.join(group_near_copies(held), "name").select("name", "copies_of", "value", "n_value", F.explode(_terms(F.col("near"))).alias("term")).distinct()
    pairs = terms.groupBy("value", "n_value", "term", "copies_of").agg(F.count("*").alias("texts"))
    pairs = pairs.groupBy("value", "n_value", "term").agg(F.sum("texts").alias("together"), F.count("*").alias("occasions"))
    pairs = broadcast_if_small(pairs.where(F.col("occasions") >= occasions))
    if pairs.isEmpty():
        return pairs.select("term", F.lit(0.0).alias("disclosure"), F.lit("").alias("action"))
    # A text that repeats counts once: each of its rows counts as its share of them.
    copies = found.where("text is not null").groupBy(digest.alias("copied")).agg(F.count("*").alias("rows")).checkpoint()
    total = copies.count()
    shares = found.select("text").join(broadcast_if_small(copies.where("rows > 1")), digest == F.col("copied"), "left")
    everywhere = shares.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"), (1 / F.coalesce("rows", F.lit(1))).alias("share"))
    everywhere = everywhere.join(broadcast_if_small(pairs.select("term").distinct()), "term").groupBy("term").agg(F.round(F.sum("share")).alias("n_term"))
    p_value, p_term, p_both = (F.col(c) / total for c in ("n_value", "n_term", "together"))
    information = F.when(F.col("n_value") < total, F.log(p_both / (p_value * p_term)) / -F.log(p_value))
    scored = pairs.join(everywhere, "term").groupBy("term").agg(F.max(information).alias("disclosure"))
    action = F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")
    return scored.where(F.col("disclosure") >= generalise_at).withColumn("action", action)


def _general(span: Column) -> Column:
    """What stands for a span in a cleaned text."""
    forms = [F.when(span["text"].rlike(pattern), form) for pattern, form in GENERAL_TERMS.items()]
    general = F.when(span["kind"] == "generalise", F.coalesce(*forms, F.lit("")))
    return F.coalesce(general, F.when(span["kind"] == "remove", ""), F.concat(F.lit("<"), span["kind"], F.lit(">")))


def _cleaned(text: Column, spans: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        replaced = F.struct(span["end"].alias("at"), F.concat(state["out"], kept, _general(span)).alias("out"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(state)

    cleaned = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """`docs` (text) with `base`, `spans` and `clean`.

    spans are those of `base` and of disclosing terms (kind `remove` or `generalise`) by start.
    In `clean`, a base span becomes its kind in angle brackets, a disclosing term its general
    form or nothing; of spans that overlap, the first counts. A null text stays null and has no
    spans. All columns of `docs` are kept, but those named like the three new ones are replaced.
    Repeated rows are treated each on its own.
    """
    found = find_pii(docs)
    terms = broadcast_if_small(disclosing_terms(found.select("text", "base")).select("term", "action"))
    if terms.isEmpty():
        found = found.withColumn("spans", F.col("base"))
    else:
        digest = F.md5(F.col("text").cast("binary"))
        listed = found.select(digest.alias("_text"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).join(terms, "term")
        listed = listed.groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct("term", "action"))).alias("_terms"))
        found = found.withColumn("_text", digest).join(broadcast_if_small(listed), "_text", "left")
        # Only the terms listed for a text are searched in it; they hold no signs that a pattern would read.
        anyone = F.concat(F.lit(rf"(?<!{LETTER})(?:"), F.array_join(F.map_keys("_terms"), "|"), F.lit(rf")(?!{LETTER})"))
        words = pattern_spans(F.col("text"), "remove", anyone)
        words = F.transform(words, lambda s: s.withField("kind", F.element_at("_terms", s["text"])))
        words = F.when(F.col("_terms").isNotNull(), words).otherwise(F.array().cast(_SPANS))
        found = with_computed(found, "spans", _ordered(F.concat("base", words))).drop("_text", "_terms")
    return found.withColumn("clean", _cleaned(F.col("text"), F.col("spans")))


def span_digests(found: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts and written forms of what sanitise finds."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
