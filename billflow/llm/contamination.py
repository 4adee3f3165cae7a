"""Benchmark passages in training documents, found with a positional inverted index.

The index holds, for a term, the documents and word positions where it stands. A
passage is looked up from its rarest terms: their posting lists are shifted by the
terms' offsets in the passage and intersected, which leaves few possible places.
There the remaining terms decide whether the passage occurs word for word (a phrase
match) or with small changes (a proximity match).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.storage import ascii_lower, likely_matches, saved

#: Runs of letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Index terms that are sent to every task; a longer term list is joined by shuffling.
BROADCAST_TERMS = 500_000


def words_in(text: Column) -> Column:
    """The words of a text, A to Z lower-cased; a null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def passages(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every ``length`` consecutive words of an item, or all words of a shorter one.

    Equal passages are one row with the ids of their items.
    """
    words = items.select(F.col(id_col).alias("item_id"), words_in(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(length)).alias("passage"))
            .agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("passage_id", F.xxhash64("passage")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms stand: document, body fingerprint, position (from 0) and term.

    Terms are known by their hashes, which are quicker to look up; the words themselves
    are compared where a passage may stand.
    """
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    return (docs.select("doc_id", "body", F.posexplode("words").alias("position", "word"))
            .select("doc_id", "body", "position", F.xxhash64("word").alias("term")).join(terms, "term"))


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0, min_share: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places where passages of ``items`` occur in ``docs``.

    Returns ``doc_id``, ``body`` (fingerprint of the text, which tells rows of equal id
    apart), ``start`` and ``length`` in words, ``item_ids`` and ``exact``. With ``slop``
    above 0, places also count where ``min_share`` of the passage's distinct words stand, and
    two of the rarer ones are at most that many words out of place to each other; these have
    ``exact`` false, and one place may be reported from several neighbouring starts. Repeated rows give their matches once; empty and null texts give none.
    """
    return _places_of(_split(docs, id_col, text_col), items, length, slop, min_share)


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as words, written once because several steps read them."""
    words = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("body"), words_in(F.col(text_col)).alias("words"))
    return saved(words.withColumn("n_words", F.size("words").cast("long")), "words")


def _exact_starts(texts: DataFrame, sought: DataFrame, frequency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the two rarest terms of a passage stand as far apart as in it, and the passages
    all of whose terms occur."""
    by_rarity = (sought.select("passage_id", F.posexplode("passage").alias("offset", "word"))
                 .withColumn("term", F.xxhash64("word")).join(frequency, "term").groupBy("passage_id")
                 .agg(F.array_sort(F.collect_list(F.struct("frequency", "offset", "term"))).alias("terms")))
    plan = saved(sought.join(by_rarity, "passage_id").where(F.size("terms") == F.size("passage"))
                 .withColumns({"rarest": F.col("terms")[0], "next": F.get("terms", F.lit(1))}).drop("terms"), "lookups")
    index = saved(postings(texts, plan.select("rarest.term").union(plan.where("next is not null").select("next.term"))
                           .distinct()), "postings")

    def shifted(term: str) -> DataFrame:
        wanted = plan.where(F.col(term).isNotNull()).select("passage_id", f"{term}.term", f"{term}.offset")
        return index.join(wanted, "term").select("doc_id", "body", "passage_id",
                                                 (F.col("position") - F.col("offset")).alias("start"))

    first, second = shifted("rarest"), shifted("next").withColumnRenamed("doc_id", "other_id")
    met = (first.join(second, ["body", "passage_id", "start"]).where(F.col("doc_id").eqNullSafe(F.col("other_id")))
           .select("doc_id", "body", "passage_id", "start"))
    single = first.join(plan.where("next is null").select("passage_id"), "passage_id", "left_semi")
    return met.union(single.select(*met.columns)), plan


def _near_starts(texts: DataFrame, sought: DataFrame, frequency: DataFrame, slop: int, min_share: float) -> DataFrame:
    """Where two of a passage's rarest words stand at most ``slop`` words out of place to each other.

    If ``m`` of its distinct words may be missing, the ``m + 2`` rarest are looked up: wherever
    enough words stand, two of these do. Where a single word is enough, its places count.
    """
    ranked = (sought.select("passage_id", F.posexplode("passage").alias("offset", "word"))
              .groupBy("passage_id", F.xxhash64("word").alias("term")).agg(F.collect_list("offset").alias("offsets"))
              .join(frequency, "term", "left").groupBy("passage_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "term", "offsets"))).alias("terms")))
    needed = F.greatest(F.ceil(F.lit(min_share) * F.size("terms")), F.lit(1)).cast("int")
    lookups = saved(ranked.withColumn("agreeing", F.least(needed, F.lit(2)))
                    .select("passage_id", "agreeing", F.explode(F.slice("terms", F.lit(1), F.size("terms") - needed + F.col("agreeing"))).alias("t"))
                    .where("t.frequency > 0").select("passage_id", "agreeing", "t.term", "t.offsets"), "lookups")
    found = (postings(texts, lookups.select("term").distinct()).join(lookups, "term")
             .withColumn("offset", F.explode("offsets")).withColumn("start", (F.col("position") - F.col("offset")).cast("long")))
    near = Window.partitionBy("doc_id", "body", "passage_id").orderBy("start").rangeBetween(-slop, slop)
    return (found.withColumn("others", F.min("term").over(near) != F.max("term").over(near))
            .where(F.col("others") | (F.col("agreeing") == 1)).select("doc_id", "body", "passage_id", "start"))


def _places_of(texts: DataFrame, items: DataFrame, length: int, slop: int, min_share: float) -> DataFrame:
    sought = saved(passages(items, length), "passages")
    # How often each term of the passages stands anywhere in the documents.
    terms = sought.select(F.explode("passage").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    frequency = postings(texts, terms).groupBy("term").agg(F.count("*").alias("frequency"))
    if slop:
        starts, known = _near_starts(texts, sought, frequency, slop, min_share), sought
    else:
        starts, known = _exact_starts(texts, sought, frequency)
    places = saved(starts.distinct().join(known.select("passage_id", "passage", "item_ids"), "passage_id")
                   .groupBy("doc_id", "body")
                   .agg(F.collect_list(F.struct("start", "passage", "item_ids")).alias("places")), "places")

    around = F.slice("words", F.greatest(F.col("place.start") - slop, F.lit(0)) + 1,
                     F.size("place.passage") + 2 * slop)
    distinct_words = F.size(F.array_distinct("place.passage"))
    found = (likely_matches(texts, places, "body").withColumnRenamed("doc_id", "text_id").join(places, "body")
             .where(F.col("text_id").eqNullSafe(F.col("doc_id")))
             .select("doc_id", "body", "words", F.explode("places").alias("place"))
             .withColumn("exact", (F.col("place.start") >= 0) & (F.slice(
                 "words", F.greatest(F.col("place.start"), F.lit(0)) + 1, F.size("place.passage")) == F.col("place.passage")))
             .where(F.col("exact") | (F.lit(slop > 0) & (
                 F.size(F.array_intersect(around, "place.passage")) >= min_share * distinct_words))))
    return found.select("doc_id", "body", F.col("place.start").alias("start"), F.size("place.passage").alias("length"),
                        F.array_sort("place.item_ids").alias("item_ids"), "exact").distinct()


def contamination_report(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an exact match), ``item_ids``
    (sorted as strings) of the items found and ``contaminated``.

    Returns one row per input row. Texts without words have no hits.
    """
    texts = _split(docs, id_col, text_col)
    found = _places_of(texts, items, length, slop=0, min_share=1.0)
    hits = (found.groupBy("doc_id", "body").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(
            F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.transform("item_ids", lambda i: i.cast("string")))))).alias("item_ids"))
        .withColumnRenamed("doc_id", "hit_id"))
    rows = texts.select("doc_id", "body", "n_words")
    hits = saved(hits.withColumnRenamed("body", "hit_body"), "hits")
    same = (F.col("body") == F.col("hit_body")) & F.col("doc_id").eqNullSafe(F.col("hit_id"))
    return rows.join(hits, same, "left").select(
        "doc_id", "body", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))
