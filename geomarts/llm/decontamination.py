"""Training documents that hold passages of benchmark items, found by spaced seeds.

A seed hashes the words of a short window that a mask selects and ignores the
others, so a passage is still hit when the ignored words were changed.  The
masks are chosen so that, whichever words of a passage were changed, one of
them fits between the changes.  Seeds of the benchmark are joined with the
seeds at every word of every document.  The words of both sides are then
compared on the alignment of the hit, and the passage counts when enough of a
longer stretch agree.  Hits that follow each other on one alignment are one: only
the first of them is compared, so repetitive texts cost no more than others.

The benchmark's seeds are broadcast in blocks of a bounded number of words, so
a benchmark of any size fits; documents are never shuffled.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items of fewer words must occur unchanged: one other word makes another question of them.
LEAST_CHANGEABLE = 8
# Words that a seed compares, if that takes no more masks than this.
SEED_WORDS = 6
MOST_MASKS = 4
WIDEST_SEARCH = 13
WORDS_PER_BROADCAST = 500_000
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words; ASCII signs and white space separate words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), GAP, " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


@cache
def seed_masks(window: int, changes: int) -> tuple[str, ...]:
    """Masks (1: the word counts, 0: it may differ) of which one fits somewhere in any ``window`` words.

    That holds whichever ``changes`` of the words differ, as long as one is equal.
    """
    parts = changes // 3 + 1  # of so many equal parts, one has its share of the changes at most, which is two or fewer
    window, changes = min(window // parts, WIDEST_SEARCH), changes // parts
    changed = list(combinations(range(window), changes))
    for weight in range(min(SEED_WORDS, window), 1, -1):
        fits = {}
        for span in range(weight, window + 1):
            for inner in combinations(range(1, span - 1), weight - 2):
                mask = (0, *inner, span - 1)
                fits[mask] = {c for c in changed if any(
                    all(start + k not in c for k in mask) for start in range(window - span + 1)
                )}
        left, chosen = set(changed), []
        while left and len(chosen) < MOST_MASKS:
            chosen.append(max(fits, key=lambda mask: len(fits[mask] & left)))
            left -= fits[chosen[-1]]
        if not left:
            return tuple("".join("01"[k in mask] for k in range(mask[-1] + 1)) for mask in chosen)
    return ("1",)


def _masks_in_use(sizes: list[tuple[int, int]]) -> dict[str, Column]:
    """The masks for items of the given windows and numbers of equal words, and which items use each."""
    used: dict[str, list[Column]] = {}
    for window, needed in sizes:
        changes = window - needed
        # Masks for a narrow window serve wider ones too, so documents need one set for each number of changes.
        narrow = min(w for w, n in sizes if w - n == changes) if changes else window
        for mask in seed_masks(narrow, changes):
            used.setdefault(mask, []).append((F.col("window") == window) & (F.col("needed") == needed))
    return {mask: reduce(or_, items) for mask, items in used.items()}


def _seed(hashes: Column, at: Column, mask: str) -> Column:
    """The hash of the words that the mask selects from a position on, counted from 0; null if it does not fit."""
    chosen = [F.get(hashes, at + offset) for offset, bit in enumerate(mask) if bit == "1"]
    return F.when(at + len(mask) <= F.size(hashes), F.xxhash64(F.lit(int(mask, 2)), *chosen))


def _positions(hashes: Column) -> Column:
    return F.sequence(F.lit(0), F.size(hashes) - 1)


def contaminated(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, agreement: float = 0.8) -> DataFrame:
    """``doc_id, item_id, first_word, agreeing`` for every document that holds a passage of a benchmark item.

    A passage is a stretch of ``stretch`` words (the whole item if that is shorter) of which a share of
    ``agreement`` equals the item's words in place.  An item of fewer than ``LEAST_CHANGEABLE`` words is
    found wherever all its words follow each other unchanged, so an item of one word is found in every
    document that has the word.  ``first_word`` is the first such word of the document, from 0, and
    ``agreeing`` the most equal words in one stretch.

    Null and empty texts hold nothing; null ids are left out; repeated rows count once; other columns are
    ignored.  Without matches or without benchmark items the result is empty.
    """
    window = F.least(F.lit(stretch), F.size("item"))
    short = F.size("item") < LEAST_CHANGEABLE
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long"), word_hashes(F.col("text")).alias("item")
    ).where(F.get("item", F.lit(0)) != F.xxhash64(F.lit(""))).select(
        "item_id", "item", F.when(short, F.size("item")).otherwise(window).alias("window"),
        F.when(short, F.size("item")).otherwise(F.ceil(window * agreement)).cast("int").alias("needed"),
    )
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("words")
    )
    sizes = items.groupBy("window", "needed").agg(F.sum(F.size("item"))).collect()  # one row per length up to a stretch
    masks = _masks_in_use(sorted((window, needed) for window, needed, _ in sizes) or [(stretch, stretch)])
    seeded = _seeds(texts, "words", {mask: F.lit(True) for mask in masks}).select(
        "doc_id", "words", "at", "s.*"
    )

    blocks = max(ceil(sum(words for _, _, words in sizes) / WORDS_PER_BROADCAST), 1)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        seeds = _seeds(part, "item", masks).select(
            "item_id", F.col("at").alias("item_at"), F.col("s.seed").alias("seed"), F.col("s.before").alias("item_before")
        )
        # The same seed one word earlier on both sides means that the alignment was met there already.
        first = F.col("before").isNull() | F.col("item_before").isNull() | (F.col("before") != F.col("item_before"))
        hits = seeded.join(F.broadcast(seeds), "seed").where(first).join(F.broadcast(part), "item_id")
        verified = _verified(hits)
        found = verified if found is None else found.unionByName(verified)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("agreeing").alias("agreeing")
    ).where("first_word is not null")


def _seeds(texts: DataFrame, words: str, masks: dict[str, Column]) -> DataFrame:
    """One row per word of each text and mask that applies to it: ``at``, and ``s`` with ``seed`` and ``before``.

    ``before`` is the seed of the same mask one word earlier, null at the first word.
    """
    placed = texts.withColumn("at", F.explode(_positions(F.col(words))))
    seeds = [F.when(uses, F.struct(
        _seed(F.col(words), F.col("at"), mask).alias("seed"),
        F.when(F.col("at") > 0, _seed(F.col(words), F.col("at") - 1, mask)).alias("before"),
    )) for mask, uses in masks.items()]
    return placed.withColumn("s", F.explode(F.array(*seeds))).where("s.seed is not null")


def _verified(hits: DataFrame) -> DataFrame:
    """The first stretch of each alignment that agrees enough (null: none does) and its most equal words."""
    left = F.least("at", "item_at")
    right = F.least(F.size("words") - F.col("at"), F.size("item") - F.col("item_at"))
    around = hits.select(
        "doc_id", "item_id", "window", "needed", (F.col("at") - left).alias("from"),
        F.zip_with(
            F.slice("words", F.col("at") - left + 1, left + right), F.slice("item", F.col("item_at") - left + 1, left + right),
            lambda a, b: (a == b).cast("int"),
        ).alias("equal"),
    ).where(F.size("equal") >= F.col("window"))

    def step(seen: Column, equal: Column) -> Column:
        """One word on: the equal words of the stretch that ends here, the most so far, and the first passing place."""
        count = seen["count"] + equal - F.coalesce(F.get("equal", seen["at"] - F.col("window")), F.lit(0))
        passes = (seen["at"] + 1 >= F.col("window")) & (count >= F.col("needed"))
        return F.struct(
            (seen["at"] + 1).alias("at"), count.alias("count"),
            F.when(passes, F.greatest(seen["most"], count)).otherwise(seen["most"]).alias("most"),
            F.when(seen["place"].isNull() & passes, seen["at"] + 1 - F.col("window")).otherwise(seen["place"]).alias("place"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("count"), F.lit(0).alias("most"), F.lit(None).cast("int").alias("place"))
    best = around.withColumn("best", F.aggregate("equal", start, step))
    return best.select(
        "doc_id", "item_id", (F.col("from") + F.col("best.place")).cast("long").alias("first_word"),
        F.col("best.most").cast("long").alias("agreeing"),
    )
