"""Detect benchmark contamination in a corpus using a positional inverted index in pure Spark SQL.

1. Index the corpus as postings (term, document, position), with each file sorted by term.
2. Split benchmark items into sliding windows and rank each window's terms by corpus frequency.
3. Intersect the posting lists of the rarest terms, adjusting for their offsets in the window. Posting
   lists of frequent terms are therefore only shuffled when a window has no rarer terms.
4. Verify the remaining candidate positions against the window word by word.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.corpus import document_key, key_by_document, text_or_empty
from tunefold.operators.joins import lookup_join
from tunefold.sources.scratch import stored

WINDOW_WORDS = 10

_WORD_PATTERN = r"[a-zA-Z\x{80}-\x{10FFFF}0-9]+"

# Join postings on buckets of 2**4 positions so a word repeated throughout a document does not cause skew.
_CELL_BITS = 4


def build_benchmark_windows(
    benchmark: DataFrame, size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct ``size``-word windows as ``item_id``, ``phrase`` and its hash ``phrase_id``.

    Items shorter than ``size`` produce a single window. Items with no words produce none.
    """
    items = benchmark.select(
        "item_id", F.transform(_extract_raw_words(), _lower_ascii).alias("words")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    phrase = F.explode(
        F.transform(starts, lambda start: _slice_words(start, F.lit(size)))
    ).alias("phrase")
    windows = items.select("item_id", phrase).filter(F.size("phrase") > 0).distinct()
    return windows.withColumn("phrase_id", F.xxhash64("phrase"))


def build_postings(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build the inverted index: ``term`` (word hash), ``doc_id`` and ``position`` (0-based word offset).

    The result is meant to be persisted. If ``terms`` is given, only those terms are indexed. Each
    partition is sorted independently, like a search index segment, so the build needs no shuffle
    and a frequent term's postings stay spread across partitions.
    """
    words = documents.select(
        "doc_id", F.posexplode(_extract_raw_words()).alias("position", "word")
    )
    postings = words.select(
        F.xxhash64(_lower_ascii(F.col("word"))).alias("term"), "doc_id", "position"
    )
    if terms is not None:
        postings = lookup_join(postings, terms.select("term"), "term", "left_semi")
    return postings.sortWithinPartitions("term")


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    n_lists: int = 2,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Find all window matches: ``document``, ``item_id``, ``start``, ``end`` (word offsets) and ``exact``.

    A proximity match contains the window's words in order with up to ``slop`` intervening words;
    an exact match has none. ``n_lists`` is the number of posting lists intersected per window and
    only affects performance. ``postings`` is an optional prebuilt index of ``documents``.

    Null and empty texts never match. Duplicate rows in either input are counted once.
    """
    windows = stored(build_benchmark_windows(benchmark, window))
    terms = windows.select("phrase_id", F.posexplode("phrase").alias("offset", "word"))
    terms = stored(
        terms.select("phrase_id", "offset", F.xxhash64("word").alias("term")).distinct()
    )
    if postings is None:
        postings = stored(build_postings(documents, terms.select("term").distinct()))
    candidates = stored(
        _intersect_postings(
            postings,
            stored(_select_rarest_terms(terms, postings, n_lists)),
            n_lists,
            slop,
        )
    )

    candidate_docs = lookup_join(
        documents.select(F.struct("doc_id").alias("id"), "doc_id", "text"),
        candidates,
        "id",
    )
    passages = F.transform(
        "places",
        lambda hit: F.struct(
            hit.phrase_id, hit.start, _slice_words(hit.start, hit["size"] + slop)
        ),
    )
    candidate_passages = candidate_docs.select(
        document_key(), "places", _extract_raw_words().alias("words")
    ).select("document", F.inline(passages).alias("phrase_id", "start", "passage"))
    matches = lookup_join(candidate_passages, windows, "phrase_id").withColumn(
        "length", _matched_length()
    )
    return (
        matches.filter(F.col("length").isNotNull())
        .select(
            "document",
            "item_id",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            (F.col("length") == F.size("phrase")).alias("exact"),
        )
        .distinct()
    )


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` for each input row.

    ``n_hit`` is the number of words covered by exact matches. ``items`` lists the ids of items with
    an exact match, sorted as strings, and ``near_items`` those with only proximity matches. Items
    with a null id count towards ``n_hit`` but are not listed.
    """
    item_id = F.col("item_id").cast("string")
    is_exact = F.col("exact")
    covered_positions = F.collect_set(
        F.when(is_exact, F.sequence("start", F.col("end") - 1))
    )
    match_stats = matches.groupBy("document").agg(
        F.size(F.array_distinct(F.flatten(covered_positions))).alias("n_hit"),
        F.sort_array(F.collect_set(F.when(is_exact, item_id))).alias("items"),
        F.sort_array(F.collect_set(item_id)).alias("any_items"),
    )
    word_counts = documents.select(
        document_key(), F.size(_extract_raw_words()).cast("bigint").alias("n_words")
    )
    return word_counts.join(match_stats, "document", "left").select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce(F.array_except("any_items", "items"), F.array()).alias("near_items"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that appear in ``matches``, preserving all input columns."""
    contaminated = stored(matches.select("document").distinct())
    return lookup_join(
        key_by_document(documents), contaminated, "document", "left_anti"
    ).select("row.*")


def _extract_raw_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)


def _lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is faster, but is only safe for pure ASCII words."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def _slice_words(start: Column, size: Column) -> Column:
    """Return an ASCII-lowercased slice of ``words``. Avoids ``slice``, which copies the whole array per call."""
    words = F.transform(
        F.sequence(start, start + size - 1), lambda index: F.get("words", index)
    )
    return F.transform(F.array_compact(words), _lower_ascii)


def _select_rarest_terms(
    terms: DataFrame, postings: DataFrame, n_lists: int
) -> DataFrame:
    """Return the ``size`` and ``rarest`` terms (with offsets) of each phrase whose terms are all indexed."""
    term_counts = lookup_join(terms, postings.groupBy("term").count(), "term", "left")
    ranked_terms = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    phrases = term_counts.groupBy("phrase_id").agg(
        F.count("*").cast("int").alias("size"),
        F.slice(ranked_terms, 1, n_lists).alias("rarest"),
    )
    return phrases.filter(F.col("rarest")[0]["count"].isNotNull())


def _intersect_postings(
    postings: DataFrame, phrases: DataFrame, n_lists: int, slop: int
) -> DataFrame:
    """Intersect the rarest terms' posting lists to get candidate phrase starts (``places``) per ``id``."""
    anchor_term = F.col("rarest")[0]
    entries = postings.select("term", F.struct("doc_id").alias("id"), "position")
    candidates = lookup_join(
        entries.withColumnRenamed("position", "anchor"),
        phrases.withColumn("term", anchor_term.term),
        "term",
    )
    for rank in range(1, n_lists):
        # Phrases with no more terms fall back to the anchor term, so the join keeps all their candidates.
        next_term = F.coalesce(F.get("rarest", rank), anchor_term)
        relative_offset = next_term.offset - anchor_term.offset
        min_position = (
            F.col("anchor")
            + relative_offset
            - F.when(relative_offset < 0, slop).otherwise(0)
        )
        buckets = F.sequence(
            F.shiftright(min_position, _CELL_BITS),
            F.shiftright(min_position + slop, _CELL_BITS),
        )
        probes = candidates.withColumns(
            {"term": next_term.term, "cell": F.explode(buckets)}
        ).alias("wanted")
        term_postings = lookup_join(
            entries,
            phrases.select(next_term.term.alias("term")).distinct(),
            "term",
            "left_semi",
        )
        term_postings = term_postings.withColumn(
            "cell", F.shiftright("position", _CELL_BITS)
        ).alias("listed")
        join_conditions = [
            F.col(f"wanted.{key}") == F.col(f"listed.{key}")
            for key in ("term", "id", "cell")
        ]
        candidates = probes.join(
            term_postings,
            [
                *join_conditions,
                F.col("position").between(min_position, min_position + slop),
            ],
            "left_semi",
        )
    max_start = F.col("anchor") - anchor_term.offset
    starts = candidates.withColumn(
        "start", F.explode(F.sequence(max_start - slop, max_start))
    ).filter(F.col("start") >= 0)
    return starts.groupBy("id").agg(
        F.collect_set(F.struct("phrase_id", "start", "size")).alias("places")
    )


def _matched_length() -> Column:
    """Return the length of the shortest ``passage`` prefix that contains ``phrase`` as a subsequence.

    The result is null if there is no such prefix or the first words differ.
    """
    passage = F.col("passage")

    def advance(n_consumed: Column, word: Column) -> Column:
        distance = F.array_position(
            F.slice(passage, n_consumed + 1, F.size(passage)), word
        )
        return n_consumed + F.nullif(distance, F.lit(0)).cast("int")

    return F.when(
        F.get(passage, 0) == F.col("phrase")[0],
        F.aggregate("phrase", F.lit(0), advance),
    )
