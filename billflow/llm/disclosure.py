"""Personal data and the terms that give it away.

Mail addresses, network addresses, card numbers and phone numbers are protected
entities. A word may reveal one even after the entity itself is gone: an employer's
nickname that only ever stands in documents with one phone number. How strongly a
term reveals an entity is measured over the whole corpus as their pointwise mutual
information, as a share of the information the entity itself carries: 1 means that
whoever reads the term can infer the entity. Terms above one threshold are
generalised, above a higher one removed, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.storage import likely_matches, saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Possessive quantifiers keep matching linear in the text; a match may start where no
# character of its first run precedes it, or right behind the previous match.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Every match of a kind has this text in it, which is quick to look for.
_MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Names may be short and codes hold digits; how common a word is decides, not its form.
_WORD = r"[\p{L}\p{M}\p{N}]++"
#: A text cut behind each of its words; the end of the text closes the last part.
_UP_TO_WORD = rf"(?s).*?(?:{_WORD}|\z)"


def _is_entity(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return ((kind == "email")
            | ((kind == "ip") & value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            | ((kind == "card") & n.between(13, 19) & F.call_function("luhn_check", digits))
            | ((kind == "phone") & n.between(9, 15)))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The protected entities of every document, with at least one row per document.

    Returns ``row`` (unique per input row), ``doc_id``, ``body`` (fingerprint of the text),
    ``kind``, ``start`` and ``end`` in code points, and ``value``. A document without
    entities has one row whose ``kind`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = F.array(*[F.struct(
        F.lit(kind).alias("kind"),
        F.when(text.contains(_MARKS[kind]), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias("values"),
        F.when(text.contains(_MARKS[kind]), F.split(text, pattern, -1))
        .otherwise(F.array().cast("array<string>")).alias("gaps")) for kind, pattern in _PATTERNS.items()])
    matches = saved(
        # Numbered before the kinds become rows, so that these share their document's number.
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("row", "doc_id", F.xxhash64("text").alias("body"), F.inline(kinds))
        .where((F.size("values") > 0) | (F.col("kind") == KINDS[0]))
        .select("row", "doc_id", "body", "kind", "gaps", F.posexplode_outer("values").alias("n", "value"))
        .select("row", "doc_id", "body", "kind", "n", "value", F.length(F.get("gaps", "n")).alias("gap")), "matches")
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    found = (matches.where("n is not null")
             .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
             .where(_is_entity(F.col("kind"), F.col("value")))
             .select("row", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value"))
    rows = matches.select("row", "doc_id", "body", "kind", "n").where((F.col("kind") == KINDS[0]) & (F.coalesce("n", F.lit(0)) == 0))
    return rows.drop("kind", "n").join(found, "row", "left")


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower))


def _placed_words(texts: DataFrame, entities: DataFrame, wanted: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Every word of the texts whose ``body`` is ``wanted``, once for equal texts.

    Returns ``body``, ``copies`` of the text, ``term``, ``start``, ``end`` and ``hidden``,
    which tells words that an entity covers at least in part. With ``terms``, most other
    words are left out.
    """
    once = (likely_matches(texts, wanted, "body").groupBy("body").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
            .join(wanted, "body", "left_semi"))
    words = (once.select("body", "copies", F.posexplode(F.regexp_extract_all("text", F.lit(_UP_TO_WORD), F.lit(0))).alias("n", "part"))
             .withColumn("end", F.sum(F.length("part")).over(Window.partitionBy("body").orderBy("n")))
             .withColumn("word", F.regexp_extract("part", rf"{_WORD}\z", 0)).where("word != ''")
             .select("body", "copies", F.lower("word").alias("term"), (F.col("end") - F.length("word")).alias("start"), "end",
                     (F.col("end") - 1).alias("place")))
    if terms is not None:
        words = likely_matches(words, terms, "term")
    covers = entities.where("kind is not null").select("body", "start", "end", F.col("start").alias("place")).distinct()
    # Of the entities that start before a word ends, one reaches into the word if the furthest does.
    furthest = F.max(F.when(F.col("term").isNull(), F.col("end"))).over(Window.partitionBy("body").orderBy("place"))
    return (words.unionByName(covers, allowMissingColumns=True)
            .withColumn("hidden", F.coalesce(furthest > F.col("start"), F.lit(False)))
            .where("term is not null").drop("place"))


def revealing_terms(texts: DataFrame, entities: DataFrame, min_texts: int = 3, threshold: float = 0.8) -> DataFrame:
    """Terms that disclose an entity: ``entity``, ``term``, ``disclosure`` (up to 1).

    Terms and entities are counted by the documents that hold them, at any distance; a
    word inside an entity is no term. A pair needs ``min_texts`` different texts as
    evidence, so that a rare word beside a rare number is not taken for a rule.
    ``texts`` has ``text`` and its fingerprint ``body``.
    """
    known = saved(entities.where("kind is not null").select(F.concat_ws(":", "kind", F.lower("value")).alias("entity"), "body", "row")
                  .distinct().groupBy("entity", "body").agg(F.count("*").alias("rows")), "known")
    with_entity = saved(known.groupBy("entity").agg(F.sum("rows").alias("with_entity"), F.count("*").alias("texts"))
                        .where(F.col("texts") >= min_texts).drop("texts"), "with_entity")
    holders = saved(known.join(with_entity, "entity").select("entity", "body", "with_entity"), "holders")

    words = saved(_placed_words(texts, entities, known.select("body").distinct())
                  .groupBy("body", "term").agg(F.first("copies").alias("copies"), F.every("hidden").alias("hidden")), "words")
    beside = words.where("not hidden").join(holders.select("body").distinct(), "body", "left_semi")
    terms = saved(beside.groupBy("term").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts).select("term"), "terms")
    # Documents where a term only stands inside entities are taken off again.
    counted = (texts.select(F.explode(_distinct_words(F.col("text"))).alias("term"), F.lit(1).cast("long").alias("rows"))
               .union(words.where("hidden").select("term", -F.col("copies"))))
    with_term = saved(likely_matches(counted, terms, "term").groupBy("term").agg(F.sum("rows").alias("with_term"))
                      .join(terms, "term", "left_semi"), "with_term")

    information = F.log2(F.lit(float(texts.count())) / F.col("with_entity"))

    def disclosure(both: Column) -> Column:
        return F.when(information > 0, 1 - F.log2(F.col("with_term") / both) / information).otherwise(0.0)

    # Pairs that could not reach the threshold even if they always met are never counted.
    return (beside.join(with_term, "term").join(holders, "body")
            .where(disclosure(F.least("with_term", "with_entity")) >= threshold)
            .groupBy("entity", "term", "with_entity", "with_term").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
            .where(F.col("texts") >= min_texts).withColumn("disclosure", disclosure(F.col("both")))
            .where(F.col("disclosure") >= threshold).select("entity", "term", "disclosure"))


def find_disclosures(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, min_texts: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Everything to hide in each document, one row per input row.

    Returns ``doc_id``, ``body`` (fingerprint of the text) and ``spans``: an array of
    (kind, start, end, action) in order of kind, then start, where kind is email, ip,
    card, phone or term, places are in code points and action is ``replace``,
    ``generalise`` or ``remove``. A null or empty text has no spans. Repeated rows get
    the same spans each.
    """
    entities = saved(find_entities(docs, id_col, text_col), "entities")
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("body"))
    terms = saved(revealing_terms(texts, entities, min_texts, generalise)
                  .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing")
    holding = saved(likely_matches(texts.select("body", F.explode(_distinct_words(F.col("text"))).alias("term")), terms, "term")
                    .join(terms, "term", "left_semi").select("body").distinct(), "holding")

    def listed(kind: Column, action: Column) -> Column:
        order = F.array_position(F.array(*map(F.lit, KINDS)), kind)
        spans = F.array_sort(F.collect_list(F.struct(order.alias("rank"), "start", "end", kind.alias("kind"), action.alias("action"))))
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].cast("long").alias("start"),
                                                     s["end"].cast("long").alias("end"), s["action"].alias("action")))

    # Equal texts share their terms, which are therefore found once and joined to every row.
    of_text = saved(_placed_words(texts, entities, holding, terms).where("not hidden").join(terms, "term").groupBy("body")
                    .agg(listed(F.lit(TERM), F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise")).alias("terms")), "of_text")
    of_row = entities.where("kind is not null").groupBy("row").agg(listed(F.col("kind"), F.lit("replace")).alias("base"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,action:string>>")
    return (entities.select("row", "doc_id", "body").distinct().join(of_row, "row", "left").join(of_text, "body", "left")
            .select("doc_id", "body", F.concat(F.coalesce("base", none), F.coalesce("terms", none)).alias("spans")))


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with its spans hidden: entities and generalised terms become their kind in
    brackets, removed terms disappear. Overlapping spans hide everything they cover."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["action"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("shown"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def hide(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        shown = F.when(span["start"] >= done["at"], span["shown"]).otherwise("")
        return F.struct(F.concat(done["out"], gap, shown).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(by_place, start, hide, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
