"""License mentions in whole texts, by a positional index of rare licence words.

Each licence phrase is a template of words. Its anchors are the template words that fewest
documents hold, measured over the whole corpus. Only documents with an anchor are cut into words;
every anchor there proposes the place where its template would begin, and the template's other
words are checked at their relative positions. A short mandatory phrase that stands whole is a base
mention; a longer template counts when enough of its words stand in place, so that licence texts
with small changes are found too. One word more or less between an anchor and another word does not
matter. The words that tell a licence from its relatives are mandatory: without them in place, all
moved alike, no share of the others is enough. Where a template begins with another one, only the
longer is counted. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Short phrases that name a licence, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Characteristic sentences of licence texts; PRESENT of their words must stand in place, and all marked "!".
TEMPLATES = {
    "permission is hereby granted! free! of charge! to any person obtaining a copy": "mit",
    "licensed under the apache! license version! 2! 0 the license": "apache-2",
    "redistribution! and use in source! and binary! forms with or without modification": "bsd",
    "gnu! general! public! license!": "gpl",
    "gnu lesser! general! public license": "lgpl",
    "gnu library! general! public license": "lgpl",  # its name up to version 2
    "mozilla! public! license! version": "mpl",
    "permission! to use! copy modify and or distribute! this software for any purpose": "isc",
    "this is free and unencumbered! software released into the public! domain!": "unlicense",
    "creative! commons! attribution!": "cc-by",
    "creative! commons! attribution! sharealike!": "cc-by-sa",
    "creative! commons! attribution! noderivatives!": "cc-by-nd",
    "creative! commons! attribution! noncommercial!": "cc-by-nc",
    "creative! commons! attribution! noncommercial! sharealike!": "cc-by-nc-sa",
    "creative! commons! attribution! noncommercial! noderivatives!": "cc-by-nc-nd",
    "all! rights! reserved!": "all-rights-reserved",
}
PRESENT = 0.8
#: Rarest words of a longer template that are looked up.
TEMPLATE_ANCHORS = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone; on pure ASCII texts that is what the faster `lower` does."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, SMALL))


def word_list(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and non-ASCII characters."""
    return F.filter(F.split(lower_ascii(text), SEPARATORS), lambda word: word != "")


def document_counts(docs: DataFrame, templates: list[list[str]]) -> dict[str, int]:
    """How many documents hold each template word, as part of any text."""
    words = sorted({word for template in templates for word in template})
    lowered = docs.select(F.lower("text").alias("text"))
    row = lowered.agg(*(F.count_if(F.contains("text", F.lit(word))).alias(f"w{i}")
                        for i, word in enumerate(words))).first()
    return dict(zip(words, row))


def _proposed(words: list[str], needed: list[int], label: str, base: bool, anchor: str) -> Column:
    """Where each anchor word would begin the template, and the share of its words in place.

    The share is null if one of the words at the places `needed` is missing.
    """
    offset = words.index(anchor)

    def place(spot: Column) -> Column:
        def word_at(i: int, moved: int) -> Column:
            return F.get("words", spot["at"] + (i - offset + moved))

        moves = (0,) if base else (0, 1, -1)
        in_place = [F.coalesce(F.lit(word).isin(*(word_at(i, moved) for moved in moves)), F.lit(False)).cast("int")
                    for i, word in enumerate(words)]
        share = sum(in_place[1:], in_place[0]) / len(words)
        if needed:
            share = F.when(F.greatest(*(F.forall(
                F.array(*(F.coalesce(word_at(i, moved) == words[i], F.lit(False)) for i in needed)), lambda held: held)
                for moved in moves)), share)
        return F.struct((spot["at"] - offset).cast("long").alias("at"), F.lit(label).alias("label"),
                        F.lit(base).alias("base"), share.alias("share"), F.lit(len(words)).alias("size"))

    return F.transform(F.filter("anchors", lambda spot: spot["word"] == anchor), place)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, present: float = PRESENT) -> DataFrame:
    """License mentions of every document `(doc_id, text)`.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of whole phrases; `labels` adds those
    of templates; `score` is the best share of a template's words found in place. A "!" after a
    template's word makes it mandatory. Null and empty texts have no words, no labels and score 0.
    Repeated rows are scanned each.
    """
    wanted = [(phrase.split(), [], label, True) for phrase, label in phrases.items()]
    for phrase, label in templates.items():
        needed = [i for i, word in enumerate(phrase.split()) if word.endswith("!")]
        wanted.append((phrase.replace("!", "").split(), needed, label, False))
    held = document_counts(docs, [words for words, *_ in wanted])
    places, anchors = [], set()
    for words, needed, label, base in wanted:
        rare = sorted({*words}, key=lambda word: (held[word], -len(word), word))
        # A whole phrase has all its words; a changed licence text may lack any one of them.
        rare = rare[:1] if base else [word for word in rare if held[word]][:TEMPLATE_ANCHORS]
        anchors |= {*rare}
        found = F.array_distinct(F.concat(*(_proposed(words, needed, label, base, anchor) for anchor in rare or words[:1])))
        places.append(F.filter(found, lambda place: place["share"] >= F.when(
            place["base"], 1.0).otherwise(present)))
    lowered = F.lower("text")
    candidate = F.lit(False)
    for anchor in sorted(anchors):
        candidate = candidate | F.contains(lowered, F.lit(anchor))
    spots = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                     lambda spot: spot["word"].isin(*sorted(anchors)))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n_words", F.regexp_count("text", F.lit(WORD)).cast("long"))
            .withColumn("words", F.when(candidate, word_list(F.col("text")))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("anchors", spots).withColumn("mentions", F.concat(*places))
            .withColumn("found", F.filter("mentions", lambda place: place["base"] | ~F.exists(
                "mentions", lambda other: ~other["base"] & (other["size"] > place["size"]) & (F.abs(other["at"] - place["at"]) <= 1))))
            .withColumn("base", F.filter("found", lambda place: place["base"])))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["at"]).alias("first_word"),
        F.array_max(F.col("base")["at"]).alias("last_word"), labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
