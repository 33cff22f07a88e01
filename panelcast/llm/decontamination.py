"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are normalized to *templates*: lowercase words, with a typed placeholder for each number,
unit, name and personal pronoun. Sliding windows (n-grams) over the templates are matched with a
hash join. Windows at the same relative offset between an item and a document form an alignment,
which counts only if its substitutions are consistent: each value in the item maps to one value in
the document, and distinct names stay distinct. Only built-in DataFrame functions are used.

Benchmarks and corpora both contain boilerplate. To avoid join fan-out, windows shared by many items
do not pair a document with each of those items; they join only to pairs found by rarer windows.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import ROW_KEY, row_key, stored

WINDOW_WORDS = 8
MIN_WORDS = 13

# A window is common if it occurs in more than this many items.
COMMON_ITEMS = 16

# Placeholder types. A template stores one of these per placeholder and a hash for any other word.
NUMBER, UNIT, NAME, PRONOUN = range(4)

# English cardinal numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion, each with its spellings.
UNITS = """
    mm, cm centimeter centimeters centimetre centimetres, m meter meters metre metres,
    km kilometer kilometers kilometre kilometres, inch inches, ft foot feet, yard yards, mile miles,
    mph, mg, g gram grams, kg kilogram kilograms, oz ounce ounces, lb lbs pound pounds, ton tons,
    tonne tonnes, ml, l liter liters litre litres, cup cups, pint pints, quart quarts,
    gallon gallons, second seconds, minute minutes, hour hours, day days, week weeks, month months,
    year years, $ dollar dollars, € euro euros, £, ¥ yen, cent cents, rupee rupees,
    % percent, ° degree degrees
""".split(",")
UNIT_WORDS = {word: unit.split()[0] for unit in UNITS for word in unit.split()}

# English pronouns that may change when a name is substituted.
PRONOUN_WORDS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

_DIGITS = "[0-9]++(?:[.,/:][0-9]++){0,6}"
_WORD = r"[\p{L}\p{M}]++|" + _DIGITS + r"|\p{N}++|[%°\p{Sc}]"
_SIGN_BEFORE_AMOUNT = f"([$€£¥])({_DIGITS})"
_CAPITALISED = r"^\p{Lu}.*\p{Ll}"
_LOWER_CASE_WORD = r"(?<![\p{L}\p{M}'’])\p{Ll}"

# Maximum size of the pre-join bitmap filter in 64-bit words, regardless of benchmark size.
_BITMAP_WORDS = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return one row per (`doc_id`, `text`) row, listing its matching (`item_id`, `text`) items.

    A document matches an item if consistent alignments or verbatim windows cover `min_words` of the
    item's words (or all of a shorter item) and at least as many document words. Case and
    punctuation are ignored. `contaminated` flags documents with any match, and `matches` lists the
    matches, best first, as (`coverage` of the item, `n_words` matched, `n_changed` placeholders,
    `item_id`). If a document matches only boilerplate shared verbatim by more than `COMMON_ITEMS`
    items, such as an instruction, only the first of those items is reported.

    Texts and items that are null or shorter than `window` words never match, and long texts are not
    truncated. Tied matches are all listed. Null IDs pass through, duplicate rows each get a result,
    and duplicate items count once. Other columns are ignored. An empty benchmark flags nothing, and
    empty input returns no rows.
    """
    match = F.struct("coverage", "n_words", "n_changed", "item_id")
    matches = stored(
        _find_contained_items(docs, benchmark, window, min_words)
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list(match), asc=False).alias("matches"))
    )
    return (
        docs.select("doc_id", *row_key())
        .join(matches, ROW_KEY, "left")
        .select(
            "doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop rows flagged by `find_benchmark_matches`, leaving other rows and the schema intact."""
    flagged = stored(
        _find_contained_items(docs, benchmark, window, min_words).select(ROW_KEY)
    )
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(flagged, ROW_KEY, "left_anti").select("row.*")


def with_template(df: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase `words` and their `template`.

    Capitalised words are treated as names, unless no word starts in lowercase, which makes case
    uninformative. Currency symbols are moved after the amount, for consistency with other units.
    """

    def encode_word(raw_word: Column, word: Column) -> Column:
        return (
            F.when(
                word.isin(*NUMBER_WORDS, *UNIT_WORDS, *PRONOUN_WORDS),
                F.when(word.isin(*NUMBER_WORDS), NUMBER)
                .when(word.isin(*UNIT_WORDS), UNIT)
                .otherwise(PRONOUN),
            )
            .when((word < ":") & (word >= "0"), NUMBER)
            .when((raw_word != word) & raw_word.rlike(_CAPITALISED), NAME)
            .otherwise(F.xxhash64(word))
        )

    text = F.col("text").cast("string")
    text = F.when(text.rlike(_LOWER_CASE_WORD), text).otherwise(F.lower(text))
    text = F.regexp_replace(text, _SIGN_BEFORE_AMOUNT, " $2$1")
    return (
        df.withColumn("written", F.regexp_extract_all(text, F.lit(_WORD), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", encode_word))
        .drop("text", "written")
    )


def _is_placeholder(entry: Column) -> Column:
    return entry.between(NUMBER, PRONOUN)


def _build_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per sliding window, with its position (`at`), join `key` and words (`filled`).

    A window that is mostly placeholders would match any table of numbers or list of names, so it is
    keyed by its words instead of its template.
    """
    last_start = F.size("template") - window
    start = F.col("at")
    entries, words = (
        [F.get(name, start + offset) for offset in range(window)]
        for name in ("template", "words")
    )
    n_placeholders = reduce(
        add, (_is_placeholder(entry).cast("int") for entry in entries)
    )
    key = F.when(2 * n_placeholders > window, F.xxhash64(*words)).otherwise(
        F.xxhash64(*entries)
    )
    return (
        with_template(texts)
        .withColumn(
            "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
        )
        .withColumns({"key": key, "filled": F.slice("words", start + 1, window)})
    )


def _build_item_windows(benchmark: DataFrame, window: int, min_words: int) -> DataFrame:
    """Build windows for each item in its original case, and in lowercase to match uncased copies.

    Each window is also keyed by its words, to match copies with every word capitalised like a name.
    """
    text = F.col("text").cast("string")
    items = benchmark.select("item_id", text).distinct()
    case_variants = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item_hash"),
        F.posexplode(F.array("text", F.lower("text"))).alias("form", "text"),
    )
    return _build_windows(case_variants, window).select(
        F.explode(F.array_distinct(F.array("key", F.xxhash64("filled")))).alias("key"),
        "item_id",
        "item_hash",
        "form",
        F.size("words").alias("item_words"),
        F.least(F.size("words"), F.lit(min_words)).alias("n_needed"),
        F.col("at").alias("item_at"),
        F.col("filled").alias("original"),
        F.slice("template", F.col("at") + 1, window).alias("entry"),
    )


def _flag_candidate_windows(items: DataFrame, window: int) -> DataFrame:
    """Add `leads`, flagging the materialized item windows that can generate candidate pairs.

    All non-common windows qualify. An item's common windows qualify only if they could produce a
    match on their own, and then only for the first of the items with identical common windows.
    """
    is_common = (F.count_distinct("item_hash") > COMMON_ITEMS).alias("common")
    items = items.join(items.groupBy("key").agg(is_common), "key")

    starts = F.col("wording.item_at")
    covered = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + window - 1))
    )
    relative_starts = F.transform(starts, lambda start: start - starts[0])
    signature = F.struct(
        "item_at", F.xxhash64("form", "key", "original", "entry").alias("content")
    )
    representatives = (
        items.filter("common")
        .groupBy("item_id", "item_hash", "n_needed")
        .agg(F.sort_array(F.collect_list(signature)).alias("wording"))
        .filter(F.size(F.array_distinct(covered)) >= F.col("n_needed"))
        .groupBy(F.xxhash64("n_needed", relative_starts, "wording.content"))
        .agg(F.min(F.struct("item_id", "item_hash")).alias("first"))
        .select("first.item_hash", F.lit(True).alias("is_first"))
    )
    is_candidate = ~F.col("common") | F.col("is_first").isNotNull()
    flagged = items.join(representatives, "item_hash", "left").withColumn(
        "leads", is_candidate
    )
    return flagged.drop("common", "is_first")


def _prefilter_by_bitmap(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Drop nearly all non-matching windows before any shuffle, using a fixed-size bitmap."""
    word_index = (
        F.shiftrightunsigned("key", 6)
        .bitwiseAND(_BITMAP_WORDS - 1)
        .alias("filter_word")
    )
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = items.groupBy(word_index).agg(F.bit_or(bit_mask).alias("filter_bits"))
    probed = windows.select("*", word_index).join(F.broadcast(bitmap), "filter_word")
    return probed.filter(bit_mask.bitwiseAND(F.col("filter_bits")) != 0).select(
        windows.columns
    )


def _hits(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Return all window key matches for the document-item pairs found by a `leads` window."""
    windows = stored(_prefilter_by_bitmap(windows, items))
    seed_hits = windows.join(items.filter("leads"), "key")
    candidate_pairs = seed_hits.select(*ROW_KEY, "item_hash").distinct()
    remaining_windows = candidate_pairs.join(items.filter("NOT leads"), "item_hash")
    return seed_hits.unionByName(remaining_windows.join(windows, [*ROW_KEY, "key"]))


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    if not 1 <= window <= min_words:
        raise ValueError(
            f"the window must be from 1 to {min_words} words, not {window}"
        )
    items = stored(
        _flag_candidate_windows(
            stored(_build_item_windows(benchmark, window, min_words)), window
        )
    )
    windows = _build_windows(docs.select(*row_key(), "text"), window)
    hits = _hits(windows.select(*ROW_KEY, "at", "key", "filled"), items)

    # Every collect_set below is bounded: it holds each word of a single item at most twice.
    pair_cols = [*ROW_KEY, "item_id", "item_hash", "item_words", "n_needed"]
    alignments = (
        hits.select(
            *pair_cols,
            "form",
            "item_at",
            (F.col("at") - F.col("item_at")).alias("shift"),
            (F.col("original") == F.col("filled")).alias("verbatim"),
            F.posexplode(F.arrays_zip("entry", "original", "filled")),
        )
        .selectExpr(
            *pair_cols,
            "form",
            "shift",
            "struct(item_at + pos AS at, verbatim, col.*) AS word",
        )
        .groupBy(*pair_cols, "form", "shift")
        .agg(F.collect_set("word").alias("aligned"))
    )
    aligned_words = F.col("aligned")
    matched_words = F.when(
        _placeholders_consistent(aligned_words), aligned_words
    ).otherwise(F.filter(aligned_words, lambda word: word["verbatim"]))
    unchanged_position = F.when(F.col("original") == F.col("filled"), F.col("at"))
    return (
        alignments.select(*pair_cols, "shift", F.inline(matched_words))
        .groupBy(pair_cols)
        .agg(
            F.size(F.collect_set("at")).alias("n_words"),
            F.size(F.collect_set(unchanged_position)).alias("n_unchanged"),
            F.count_distinct(F.col("at") + F.col("shift")).alias("n_own_words"),
        )
        .filter(F.least("n_words", "n_own_words") >= F.col("n_needed"))
        .withColumn("n_changed", F.col("n_words") - F.col("n_unchanged"))
        .withColumn("coverage", F.col("n_words") / F.col("item_words"))
    )


def _placeholders_consistent(aligned_words: Column) -> Column:
    """Check that each original value has one replacement and that distinct names stay distinct.

    All spellings of a unit count as one value, since a substituted number may require the singular.
    """
    canonical_units = F.str_to_map(F.lit(",".join(map(":".join, UNIT_WORDS.items()))))

    def encode_substitution(word: Column) -> Column:
        value = F.coalesce(
            F.try_element_at(canonical_units, word["filled"]), word["filled"]
        )
        return F.concat_ws(" ", word["original"], value)

    def maps_uniquely(field: str, *placeholder_types: int) -> Column:
        placeholders = F.filter(
            aligned_words, lambda word: word["entry"].isin(*placeholder_types)
        )
        pairs = F.transform(placeholders, encode_substitution)
        return F.size(F.array_distinct(pairs)) == F.size(
            F.array_distinct(placeholders[field])
        )

    return maps_uniquely("original", NUMBER, UNIT, NAME) & maps_uniquely("filled", NAME)
