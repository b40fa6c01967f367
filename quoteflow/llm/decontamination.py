"""Find benchmark passages in documents by winnowing, with DataFrame functions only.

Both sides keep the smallest hash of five consecutive words in every run of nine such hashes.  A
passage of 13 words that a document shares with a benchmark item therefore shares a kept hash.  Kept
hashes are joined, and each hit is extended to the document's windows around it, which count if the
item has the same window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import checkpointed

#: Words of a window; of a hashed sequence; and hashes in a run of which the smallest is kept.
WINDOW, GRAM, RUN = 13, 5, 9
#: What lies between words: everything of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A gram is one long: 34 bits of its hash, then its place, which no text is long enough to exceed.
_PLACE_BITS = 30


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN), "")


def _places(last: Column) -> Column:
    """1 to `last`; none if that is below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _grams(found: Column, width: int) -> Column:
    """Every `width` consecutive words as a long of hash and place; places start at 1."""
    def gram(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(found, i + k) for k in range(-1, width - 1)])
        return F.shiftleft(F.shiftright(hashed, _PLACE_BITS), _PLACE_BITS).bitwiseOR(i.cast("long"))

    return F.transform(_places(F.size(found) - width + 1), gram)


def _winnowed(grams: Column) -> Column:
    """The smallest of each run of grams, the leftmost on a tie, once each."""
    return F.array_distinct(F.transform(_places(F.size(grams) - RUN + 1), lambda i: F.array_min(F.slice(grams, i, RUN))))


def _fingerprints(rows: DataFrame, short: list[int], whole: bool, *more: str) -> DataFrame:
    """(more, width, hash, place): winnowed grams of each text, and grams as long as the items shorter than a window.

    `whole`: rows are items, of which a short one gives only itself.
    """
    def marks(width: int, grams: Column) -> Column:
        return F.transform(grams, lambda g: F.struct(F.lit(width).alias("width"), g.alias("gram")))

    # Grams are a column of their own, or each step of the next expression would compute them again.
    rows = rows.withColumn("_grams", _grams(F.col("_words"), GRAM))
    found = F.concat(marks(WINDOW, _winnowed(F.col("_grams"))), *[marks(n, _grams(F.col("_words"), n)) for n in short])
    if whole:
        found = F.filter(found, lambda m: m["width"] == F.least(F.size("_words"), F.lit(WINDOW)))
    return rows.select(*more, F.explode(found).alias("mark")).select(
        *more, "mark.width", F.shiftright("mark.gram", _PLACE_BITS).alias("hash"),
        F.col("mark.gram").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int").alias("place"))


def _window(start: Column, width: Column | int) -> Column:
    """A window as one long, so that arrays of them are compared and sorted fast: its start, then its width."""
    return start.cast("long") * 16 + width


def _windows(found: Column, windows: Column) -> Column:
    """Each window of a text with 128 bits that stand for its words."""
    def hashed(at: Column) -> Column:
        part = F.slice(found, (at / 16).cast("int"), (at % 16).cast("int"))
        return F.struct(at.alias("at"), (at % 16).alias("width"), F.xxhash64(part).alias("a"), F.xxhash64(F.lit(1), part).alias("b"))

    return F.transform(windows, hashed)


def _covered(windows: Column) -> Column:
    """How many words lie in any of the windows."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, at: Column) -> Column:
        start = F.floor(at / 16)
        end = F.greatest(done["end"], start + at % 16)
        return F.struct((done["n"] + end - F.greatest(done["end"], start)).alias("n"), end.alias("end"))

    return F.aggregate(F.array_sort(windows), nothing, add, lambda done: done["n"])


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (items of which a window occurs, sorted).

    A window is 13 consecutive words of an item, or all words of a shorter one.  A document's word is
    hit if it lies in any occurrence of a window.  `docs` has doc_id, which is unique, and text;
    `items` has item_id and text; other columns are ignored.  Null and blank texts have no words, and
    items without words match nothing.  Equal items count by item_id.  A text that repeats one word
    costs no more than any other of its length.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    short = sorted(r[0] for r in items.where(F.size("_words") < WINDOW).select(F.size("_words")).distinct().collect())  # 12 at most
    wanted = _fingerprints(items, short, True).select("width", "hash").distinct()
    marks = _fingerprints(docs.select("doc_id", words(F.col("text")).alias("_words")), short, False, "doc_id")
    places = marks.join(wanted, ["width", "hash"]).groupBy("doc_id").agg(F.collect_list(F.struct("place", "width")).alias("places"))

    # A window holds a kept hash at one of its first places, so it starts at most so much earlier.
    last = F.size("_words") - WINDOW + 1
    near = F.transform("places", lambda at: F.when(at["width"] < WINDOW, F.array(_window(at["place"], at["width"]))).otherwise(
        F.transform(F.sequence(F.greatest(at["place"] - RUN + 1, F.lit(1)), F.least(at["place"], last)), lambda i: _window(i, WINDOW))))
    joined = docs.join(places, "doc_id", "left").select("doc_id", "places", words(F.col("text")).alias("_words"))
    found = checkpointed(joined.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        _windows(F.col("_words"), F.array_distinct(F.flatten(near))).alias("windows")))
    starts = F.when(F.size("_words") >= WINDOW, F.transform(_places(last), lambda i: _window(i, WINDOW))).otherwise(F.array(_window(F.lit(1), F.size("_words"))))
    known = items.select("item_id", F.explode(_windows(F.col("_words"), starts)).alias("w")).groupBy("w.width", "w.a", "w.b").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    laid = found.select("doc_id", F.explode("windows").alias("w")).groupBy("doc_id", "w.width", "w.a", "w.b").agg(
        F.collect_list("w.at").alias("windows")).join(known, ["width", "a", "b"])
    hits = laid.groupBy("doc_id").agg(
        _covered(F.flatten(F.collect_list("windows"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("item_ids"))
    return found.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
