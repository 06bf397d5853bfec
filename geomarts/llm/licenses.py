"""License notices in documents, by ordered signatures with keyword gates.

Texts are reduced to lower-case words.  A signature's expression runs only in
texts that hold its keyword.  Where detections overlap, one that lies inside
another of the same or a greater strength is dropped.  All steps are Spark
expressions and windows over one document's detections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.license_signatures import BASE_PHRASES, Signature, signatures
from geomarts.runtime import materialize

# Everything in ASCII but digits and lower-case letters separates words; all other characters are part of words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONFIDENCE = (0.95, 0.8, 0.5)


def _words(text: Column) -> Column:
    """Number of words in a piece of a normalised text, that is, of its spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _alone(regex: str) -> str:
    """The expression, matching whole words only."""
    return f"(?<= )(?:{regex})(?= )"


def license_notices(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every document.

    ``n_base`` counts the places of the base phrases; ``first_word`` and ``last_word`` are the smallest
    and largest word at which one starts, counted from 0, or null.  ``labels`` adds those of the surviving
    signatures to ``base_labels``; both are distinct, sorted and comma-joined.  ``score`` is the confidence
    of the strongest detection, 0 without any.  A null text is empty; repeated rows and null ids each
    return a row; other columns are ignored.
    """
    rules = signatures() if rules is None else rules
    base = {phrase: _alone(phrase) for phrase in BASE_PHRASES}
    keywords = sorted({r.keyword for r in rules})
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), GAP, " "))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.concat(F.lit(" "), words, F.lit(" ")).alias("text"),
    )
    # Plain substring tests, far cheaper than expressions, set aside the texts without any keyword.
    anchors = sorted({k.split(" ")[0] for k in [*keywords, *base]})
    gate = reduce(Column.__or__, [F.contains(F.col("text"), F.lit(a)) for a in anchors])
    worded = texts.select(
        "row", "doc_id",
        F.when(F.length("text") > 2, _words(F.col("text")) - 1).otherwise(0).cast("long").alias("n_words"),
        F.when(gate, F.col("text")).alias("text"),
    )
    held = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(F.col("text"), k))
    places = []
    for phrase, regex in base.items():
        parts = F.split("text", regex)
        found = F.contains(F.col("text"), F.lit(f" {phrase} "))
        places.append(F.when(found, F.struct(
            F.lit(BASE_PHRASES[phrase]).alias("label"),
            (F.size(parts) - 1).alias("n"),
            (_words(F.element_at(parts, 1)) - 1).alias("first"),
            (_words(F.col("text")) - 1 - _words(F.element_at(parts, -1)) - phrase.count(" ")).alias("last"),
        )))
    # One narrow row per document; the words stay only where a signature may apply.
    notices = materialize(worded.select(
        "row", "doc_id", "n_words", F.array_compact(F.array(*places)).alias("base"), held.alias("keywords"),
        F.when(F.size(held) > 0, F.col("text")).alias("text"),
    ), "licenses")

    gated = {k: [r for r in rules if r.keyword == k] for k in keywords}
    by_keyword = F.create_map(*[
        part for k, group in gated.items() for part in (F.lit(k), F.array(*[
            F.struct(F.lit(r.order).alias("order"), F.lit(r.label).alias("label"), F.lit(r.strength).alias("strength"),
                     F.lit(_alone(r.regex)).alias("regex")) for r in group
        ]))
    ])
    tried = notices.where("text is not null").select("row", "text", F.explode("keywords").alias("keyword"))
    tried = tried.select("row", "text", F.explode(by_keyword[F.col("keyword")]).alias("rule"))
    matched = tried.where(F.rlike("text", F.col("rule.regex"))).select(
        "row", "rule.order", "rule.label", "rule.strength",
        F.posexplode(F.arrays_zip(
            F.transform(F.split("text", F.col("rule.regex")), _words).alias("before"),
            F.transform(F.regexp_extract_all("text", F.col("rule.regex"), F.lit(0)), _words).alias("inside"),
        )).alias("place", "gap"),
    )
    so_far = Window.partitionBy("row", "order").orderBy("place")
    spans = matched.select(
        "row", "order", "label", "strength",
        (F.sum(F.col("gap.before") + F.coalesce("gap.inside", F.lit(0))).over(so_far) - F.coalesce("gap.inside", F.lit(0)) - 1)
        .alias("start"),
        (F.col("gap.inside") + 1).alias("length"),
    ).where("length is not null").withColumn("end", F.col("start") + F.col("length"))
    # Whatever contains a span comes before it: it starts earlier, or there and ends later, or ranks higher.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "strength", "order").rowsBetween(
        Window.unboundedPreceding, -1
    )
    levels = range(len(CONFIDENCE))
    reach = [F.max(F.when(F.col("strength") <= level, F.col("end"))).over(earlier) for level in levels]
    covered = F.element_at(F.array(*reach), F.col("strength") + 1)
    kept = spans.withColumn("covered", F.coalesce(covered >= F.col("end"), F.lit(False))).where("not covered")
    found = kept.groupBy("row").agg(F.collect_set("label").alias("signed"), F.min("strength").alias("strength"))

    sure = F.coalesce(*[F.when(F.col("strength") == level, F.lit(c)) for level, c in enumerate(CONFIDENCE)], F.lit(0.0))
    base_labels = F.array_sort(F.transform("base", lambda b: b.label))
    return notices.drop("text", "keywords").join(found, "row", "left").select(
        "doc_id", "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda total, b: total + b.n).alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["last"])).cast("long").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("signed", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.greatest(sure, F.when(F.size("base") > 0, F.lit(CONFIDENCE[-1])).otherwise(0.0))
        .alias("score"),
    )
