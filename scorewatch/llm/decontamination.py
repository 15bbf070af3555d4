"""Detect benchmark items in documents, including copies with different numbers, names or units.

Texts are normalized into templates that replace those words with typed placeholders. Sliding
windows over the templates are joined on their hashes, and windows that align an item with the same
document offset form a match. A non-verbatim match counts only if each of the item's placeholders
is substituted consistently. Only built-in DataFrame functions are used. A bounded-size Bloom filter
is applied before the join, so few non-matching windows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    select_texts,
)
from scorewatch.operators.joins import salted_join

WINDOW_TOKENS = 8
MIN_MATCH_TOKENS = 13
# A window with fewer literal tokens is too generic as a template and must match verbatim.
MIN_LITERALS = 4
# Maximum Bloom filter size in longs. Ten million item windows give a 5% false positive rate.
FILTER_WORDS = 2**20

NUMBER, UNIT, NAME = 1, 2, 3
# A number with its separators, a run of letters, or a percent or currency sign.
_TOKEN = r"[0-9]+(?:[.,][0-9]+){0,8}|[\p{L}\p{M}]+|[%\p{Sc}]"
# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, speed and money, and proportions.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent degree degrees
""".split()
# Words that are often capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    an the this that these those each every all some it there they we you
    how what which who why when where if then after before at by for from in of on to with
    is are was were do does did can find compute calculate solve given let suppose
""".split()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_match_tokens: int = MIN_MATCH_TOKENS,
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and longest match for each ``doc_id``.

    The longest match is described by ``item_id``, ``matched_tokens`` and ``verbatim``, which are
    null for clean documents. Ties prefer verbatim matches, then the lowest item id. Null or empty
    text is clean, as is every text if the benchmark is empty. Rows with a null id are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """
    texts = deduplicate_by_id(select_texts(docs))
    sort_key = struct(-col("matched_tokens"), ~col("verbatim"), "item_id")
    match_summary = (
        _matches(texts, benchmark, window_tokens, min_match_tokens)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item").alias("n_items"),
            min_by(struct("item_id", "matched_tokens", "verbatim"), sort_key).alias(
                "longest"
            ),
        )
    )
    return (
        texts.select("doc_id")
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "longest.*",
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_match_tokens: int = MIN_MATCH_TOKENS,
) -> DataFrame:
    """Return one row per match between a document and a benchmark item.

    The columns are ``doc_id``, ``item_id``, ``start_token``, ``matched_tokens`` and ``verbatim``.
    A match covers at least ``min_match_tokens`` of an item, or all of a shorter item. Verbatim
    matching ignores case, punctuation and whitespace. Null items and items with fewer than
    ``MIN_LITERALS`` tokens are too short to indicate a leak and never match. Duplicate items are
    reported under their lowest id. Documents are preprocessed as in ``flag_contamination``.
    """
    texts = deduplicate_by_id(select_texts(docs))
    return _matches(texts, benchmark, window_tokens, min_match_tokens).drop("item")


def _matches(
    texts: DataFrame, benchmark: DataFrame, window_tokens: int, min_tokens: int
) -> DataFrame:
    item_windows = checkpoint_and_clean_shuffles(
        _build_item_windows(benchmark, window_tokens)
    )
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [window_tokens]
    templates = _build_templates(texts).withColumn("width", explode(lit(widths)))
    candidates = _apply_bloom_filter(
        _windows(templates, window_tokens), item_windows
    ).select(
        "doc_id",
        "key",
        col("at").alias("found_at"),
        _slice_window("words").alias("fillers"),
    )
    return _verify_alignments(
        salted_join(checkpoint_and_clean_shuffles(candidates), item_windows, ["key"]),
        min_tokens,
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Keep windows whose ``key`` passes a Bloom filter where each item key sets 3 bits of a long."""
    word_index = shiftright("key", 18).bitwiseAND(FILTER_WORDS - 1)
    mask = expr(
        " | ".join(f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = item_windows.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (mask.bitwiseAND(col("bits")) == mask)
    return doc_windows.join(broadcast(bloom_filter), might_contain).select(
        *doc_windows.columns
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``words`` and their ``shapes`` (placeholder type or hash)."""

    def get_shape(token: Column, word: Column) -> Column:
        is_capitalised = (token != word) & token.rlike(r"^\p{Lu}\p{Ll}")
        return (
            when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_capitalised & ~word.isin(SENTENCE_OPENERS), NAME)
            .otherwise(xxhash64(word))
        )

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("shapes", zip_with("tokens", "words", get_shape))
        .drop("text", "tokens")
    )


def _windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with offset ``at`` and hash ``key``."""

    def get_elements(array_col: str) -> Sequence[Column]:
        offsets = range(max_width)
        return [when(col("width") > i, get(array_col, col("at") + i)) for i in offsets]

    shapes = get_elements("shapes")
    n_literals = sum(
        when(~shape.between(NUMBER, NAME), 1).otherwise(0) for shape in shapes
    )
    key = when(n_literals >= MIN_LITERALS, xxhash64("width", *shapes))
    last_start = size("shapes") - col("width")
    windows = templates.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return windows.withColumn(
        "key", key.otherwise(xxhash64("width", *get_elements("words")))
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("at") + 1, col("width")).alias(array_col)


def _build_item_windows(benchmark: DataFrame, window_tokens: int) -> DataFrame:
    """Build windows from the original and lowercased text of each distinct item.

    The lowercased variant has no name placeholders, so it matches copies with different casing.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = distinct_items.select(
        xxhash64("text").alias("item"),
        "item_id",
        explode(array("text", lower("text"))).alias("text"),
    )
    templates = (
        _build_templates(case_variants)
        .withColumns(
            {"tokens": size("words"), "width": least(size("words"), lit(window_tokens))}
        )
        .filter(col("tokens") >= MIN_LITERALS)
    )
    metadata_cols = ("item", "item_id", "tokens", "width", "at", "key")
    windows = _windows(templates, window_tokens)
    return windows.select(
        *metadata_cols, _slice_window("words"), _slice_window("shapes")
    ).distinct()


def _verify_alignments(hits: DataFrame, min_tokens: int) -> DataFrame:
    """Group matched windows by alignment and check match length and substitution consistency.

    Group size is bounded by the number of windows in the item.
    """
    verbatim = (col("words") == col("fillers")).alias("verbatim")
    tokens = hits.select(
        "*", verbatim, posexplode(arrays_zip("shapes", "words", "fillers"))
    )
    position = col("at") + col("pos")

    def count_distinct(value: Column) -> Column:
        return size(collect_set(value))

    n_slots = count_distinct(struct("col.shapes", "col.words"))
    alignments = tokens.groupBy(
        "doc_id", "item", "item_id", col("found_at") - col("at")
    ).agg(
        F.min("found_at").alias("start_token"),
        least(F.min("tokens"), lit(min_tokens)).alias("needed"),
        count_distinct(position).alias("matched_tokens"),
        count_distinct(when(col("verbatim"), position)).alias("copied_tokens"),
        (count_distinct(col("col")) == n_slots).alias("consistent"),
    )
    n_copied = col("copied_tokens")
    match_length = when(col("consistent"), col("matched_tokens")).otherwise(n_copied)
    return alignments.filter(match_length >= col("needed")).select(
        "doc_id",
        "item",
        "item_id",
        "start_token",
        match_length.alias("matched_tokens"),
        (match_length == n_copied).alias("verbatim"),
    )
