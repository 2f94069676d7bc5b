"""Benchmark decontamination that also catches questions with other numbers, names or units.

Texts are reduced to templates, in which those three are typed placeholders. Windows of the
templates are hash-joined, and a passage counts only if its slots are filled consistently: what was
one value in the benchmark item must be one value in the document. Only Spark's built-in functions
are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from advancebook.llm.corpus import (
    join_with_prefilter,
    row_key,
    unique_column_name,
    with_rare_lookup,
)
from advancebook.llm.expressions import indices, let, coalesce_empty
from advancebook.sources.scratch import materialize

# Matches numbers and words; punctuation, symbols and whitespace are ignored.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|\d++(?:[.,]\d++)*+"

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Minimum percentage of a short item's tokens that a document must match.
MIN_ITEM_PERCENT = 90

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, weight, volume, time and money. Only UNIT_NAMES are pluralized with -s.
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart
    gallon second minute hour day week month year cent dollar euro peso rupee degree
""".split()
OTHER_UNITS = (
    "mm cm m km inch inches ft foot feet mg g kg oz lb lbs ml l mph yen percent".split()
)
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS]

# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    the an if how what when where which who why he she it they we you his her their there this that
    each every in on at for after before then find is are
""".split()


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    output_col: str = "leaks",
) -> DataFrame:
    """Add a struct column ``output_col`` describing each document's overlap with the benchmark.

    Its fields are ``contaminated``, the sorted ``item_ids``, ``matched_tokens`` (the maximum over
    items) and ``reparameterised`` (whether a placeholder in a matched item has a different value).

    An item shorter than a window requires an exact token match. An item of ten or more tokens also
    matches when any single non-placeholder word is replaced.

    Null or empty text never matches. Items with identical tokens are deduplicated to the smallest
    id, and null item ids are omitted. Every row is checked, even with a null or duplicate id.
    Other columns pass through, but an existing ``output_col`` is overwritten.

    Args:
        documents: ``doc_id`` and ``text``.
        benchmark: ``item_id`` and ``text``.
        window_size: Length in tokens of the template windows to join on.
        min_tokens: Consistent windows must cover this many tokens of one item, or 90% of it.
    """
    case_variants = materialize(_build_case_variants(benchmark))
    item_windows = materialize(_build_item_windows(case_variants, window_size))
    anchors = materialize(_build_anchors(case_variants, window_size, min_tokens))
    shapes = {
        (window_size, False),
        *map(tuple, anchors.select("width", "literal").distinct().collect()),
    }
    item_hashes = item_windows.select("template_hash").union(
        anchors.select("template_hash")
    )
    keyed = documents.select(
        row_key("text").alias("key"), coalesce_empty("text").alias("text")
    )
    candidates = materialize(
        join_with_prefilter(
            keyed, _find_candidate_documents(keyed, item_hashes, shapes), ["key"]
        )
    )
    windows = candidates.select("key", inline(_build_windows(col("text"), window_size)))
    matches = join_with_prefilter(
        windows, item_windows, ["template_hash", "values_hash"]
    ).unionByName(
        _match_short_items(candidates, anchors, shapes), allowMissingColumns=True
    )
    contamination = (
        _compute_item_coverage(matches)
        .filter(col("covered") >= _required_tokens(min_tokens))
        .groupBy("key")
        .agg(
            sort_array(collect_set("item.id")).alias("item_ids"),
            F.max("covered").alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
    )
    result = col(output_col)
    defaults = {
        "item_ids": array(),
        "matched_tokens": lit(0),
        "reparameterised": lit(False),
    }
    return with_rare_lookup(
        documents, output_col, row_key("text"), contamination
    ).withColumn(
        output_col,
        struct(
            result.isNotNull().alias("contaminated"),
            *(
                coalesce(result[name], default).alias(name)
                for name, default in defaults.items()
            ),
        ),
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``."""
    output_col = unique_column_name(documents, "leaks")
    flagged = detect_contamination(
        documents, benchmark, window_size, min_tokens, output_col
    )
    return flagged.filter(~col(output_col)["contaminated"]).drop(output_col)


def _required_tokens(min_tokens: int) -> Column:
    return least(ceil(col("item.tokens") * MIN_ITEM_PERCENT / 100), lit(min_tokens))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _is_mostly_placeholders(template: Column) -> Column:
    return 4 * F.size(F.filter(template, _is_placeholder)) > 3 * F.size(template)


def _with_template(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to a text's template and lowercase tokens, two arrays of equal length."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        is_capitalised = (token != lowered) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        return (
            when((token < "A") | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNITS), UNIT)
            .when(is_capitalised & ~lowered.isin(SENTENCE_OPENERS), NAME)
            .otherwise(lowered)
        )

    def apply_to_tokens(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: lower(token)),
            lambda values: let(
                zip_with(tokens, values, normalize_token), lambda t: func(t, values)
            ),
        )

    return let(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), apply_to_tokens)


def _build_windows(text: Column, width: int) -> Column:
    """Build sliding windows, each with ``start``, ``template``, ``values`` and two hash join keys.

    A template that is mostly placeholders, such as a row of numbers, is not selective enough on
    its own, so those windows also join on their values.
    """

    def build_window(start: Column, template: Column, values: Column) -> Column:
        template, values = (
            F.slice(tokens, start + 1, width) for tokens in (template, values)
        )
        return struct(
            xxhash64(template).alias("template_hash"),
            when(_is_mostly_placeholders(template), xxhash64(values))
            .otherwise(0)
            .alias("values_hash"),
            start.alias("start"),
            template.alias("template"),
            values.alias("values"),
        )

    def build_all_windows(template: Column, values: Column) -> Column:
        starts = indices(F.size(template) - width + 1)
        return transform(starts, lambda start: build_window(start, template, values))

    return _with_template(text, build_all_windows)


def _build_case_variants(benchmark: DataFrame) -> DataFrame:
    """Return each ``item``'s ``text`` in original and lower case, to match single-case copies."""
    tokens = regexp_extract_all(coalesce_empty("text"), lit(TOKEN_PATTERN), 0)
    items = benchmark.groupBy(tokens.alias("tokens")).agg(F.min("item_id").alias("id"))
    item = struct(
        "id", xxhash64("tokens").alias("hash"), F.size("tokens").alias("tokens")
    )
    text = array_join("tokens", " ")
    return items.select(
        item.alias("item"), explode(array(text, lower(text))).alias("text")
    )


def _build_item_windows(case_variants: DataFrame, width: int) -> DataFrame:
    return (
        case_variants.select("item", inline(_build_windows(col("text"), width)))
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
        .drop("template")
        .distinct()
    )


def _build_anchors(
    case_variants: DataFrame, window_size: int, min_tokens: int
) -> DataFrame:
    """Build anchor hashes for items that are too short for reliable window matching.

    An item shorter than a window is its own anchor. Longer items get an anchor at each end, so a
    substituted word invalidates at most one. Anchors are ``literal`` (hashed by value) for items
    that are shorter than a window or mostly placeholders.
    """
    size = col("item.tokens")
    width = when(size < window_size, size).otherwise(
        least(shiftright(size, 1), lit(window_size))
    )

    def build_anchor_pair(template: Column, values: Column) -> Column:
        is_literal = (size < window_size) | _is_mostly_placeholders(template)
        anchor_tokens = when(is_literal, values).otherwise(template)
        return transform(
            array(lit(0), size - width),
            lambda start: struct(
                xxhash64(F.slice(anchor_tokens, start + 1, width)).alias(
                    "template_hash"
                ),
                start.alias("item_start"),
                width.alias("width"),
                is_literal.alias("literal"),
                template.alias("item_template"),
                values.alias("item_values"),
            ),
        )

    allows_mismatch = (_required_tokens(min_tokens) < size) & (
        size < min_tokens + window_size
    )
    short_items = case_variants.filter(
        size.between(1, window_size - 1) | allows_mismatch
    )
    return short_items.select(
        "item", inline(_with_template(col("text"), build_anchor_pair))
    ).distinct()


def _hash_windows_by_shape(text: Column, shapes: set[tuple[int, bool]]) -> Column:
    """Hash all windows of a text, returning one array per ``(width, is_literal)`` shape."""

    def hash_windows(tokens: Column, width: int) -> Column:
        starts = indices(F.size(tokens) - width + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(tokens, start + 1, width))
        )

    def hash_all_shapes(template: Column, values: Column) -> Column:
        return array(
            *(
                hash_windows(values if is_literal else template, w)
                for w, is_literal in shapes
            )
        )

    return _with_template(text, hash_all_shapes)


def _find_candidate_documents(
    keyed: DataFrame, item_hashes: DataFrame, shapes: set[tuple[int, bool]]
) -> DataFrame:
    """Return the keys of documents that share a window or an anchor with the benchmark.

    This is the only step that tokenizes the whole corpus, so it emits just one hash per window.
    """
    hashes = explode(flatten(_hash_windows_by_shape(col("text"), shapes)))
    windows = keyed.select("key", hashes.alias("template_hash"))
    return (
        join_with_prefilter(windows, item_hashes.distinct(), ["template_hash"])
        .select("key")
        .distinct()
    )


def _match_short_items(
    candidates: DataFrame, anchors: DataFrame, shapes: set[tuple[int, bool]]
) -> DataFrame:
    """Find passages that differ from a short item by at most one non-placeholder word.

    Each passage is returned as one matched window, whose ``template`` is null at the mismatch.
    """
    hashed = candidates.select(
        "key", explode(_hash_windows_by_shape(col("text"), shapes)).alias("hashes")
    )
    windows = hashed.select("key", posexplode("hashes").alias("start", "template_hash"))
    start = col("start") - col("item_start")
    alignment = struct(
        "item", "literal", "item_template", "item_values", start.alias("start")
    )
    hits = join_with_prefilter(windows, anchors, ["template_hash"]).filter(start >= 0)
    alignments = hits.groupBy("key").agg(collect_set(alignment).alias("places"))

    def extract_passages(template: Column, values: Column) -> Column:
        def extract_passage(hit: Column) -> Column:
            span = hit["start"] + 1, hit["item"]["tokens"]
            with_values = hit.withField("values", F.slice(values, *span))
            return with_values.withField("template", F.slice(template, *span))

        return transform("places", extract_passage)

    def compare_tokens(col_name: str) -> Column:
        return zip_with(
            col_name, f"item_{col_name}", lambda actual, expected: actual == expected
        )

    match_mask = when(col("literal"), compare_tokens("values")).otherwise(
        compare_tokens("template")
    )
    mismatches = F.filter("item_template", lambda _, i: ~col("agrees")[i])
    return (
        join_with_prefilter(candidates, alignments, ["key"])
        .select("key", inline(_with_template(col("text"), extract_passages)))
        .filter(F.size("values") == col("item.tokens"))
        .withColumn("agrees", match_mask)
        .filter((F.size(mismatches) <= 1) & ~exists(mismatches, _is_placeholder))
        .withColumn("template", zip_with("agrees", "template", lambda a, t: when(a, t)))
        .withColumns({"item_start": lit(0), "is_whole": lit(True)})
    )


def _compute_item_coverage(matches: DataFrame) -> DataFrame:
    """Count consistently ``covered`` tokens per ``key`` and ``item``, and flag if any ``changed``.

    Windows with the same offset between document and item position form one passage. A passage is
    consistent if each item value maps to a single document value and distinct names stay distinct.
    """
    tokens = matches.select(
        "key",
        "item",
        "item_start",
        "is_whole",
        (col("start") - col("item_start")).alias("distance"),
        posexplode(arrays_zip("template", "item_values", "values")).alias(
            "place", "token"
        ),
    ).filter(col("token.template").isNotNull())
    item_value = col("token.item_values")
    doc_value = col("token.values")
    is_name = col("token.template") == NAME

    def count_distinct(value: Column) -> Column:
        return F.size(collect_set(value))

    passages = tokens.groupBy("key", "item", "distance", "is_whole").agg(
        collect_set(col("item_start") + col("place")).alias("places"),
        F.max(item_value != doc_value).alias("changed"),
        (
            (
                count_distinct(struct(item_value, doc_value))
                == count_distinct(item_value)
            )
            & (
                count_distinct(when(is_name, item_value))
                == count_distinct(when(is_name, doc_value))
            )
        ).alias("consistent"),
    )
    return (
        passages.filter("consistent")
        .groupBy("key", "item")
        .agg(
            F.size(array_distinct(flatten(collect_list("places")))).alias("covered"),
            F.max("changed").alias("changed"),
        )
    )
