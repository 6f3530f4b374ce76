"""Detect benchmark contamination with a prefix-filtered set join, using only Spark expressions.

Each window of a benchmark item is a set of short shingles, all of which appear in any document that
contains the window. With full overlap required, the prefix filter needs just one token: the
window's rarest shingle in the corpus. Only that shingle is joined to the documents. Its offset in
the window gives the candidate start position, which is then verified by exact word comparison.

The prefix table scales with the benchmark, not the corpus. As long as it can be broadcast, words
are compared in the task that reads them, and no text is shuffled unless the caller selects it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    every,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cardlake.functions.barrier import pushdown_barrier
from cardlake.llm.corpus import (
    DOCUMENT_KEYS,
    store,
    select_texts,
    unnest_extra_columns,
    join_results,
)
from cardlake.operators.joins import lookup
from cardlake.storage.scratch import ScratchScope

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Broadcast threshold for shingle hashes. Windows are broadcast up to the equivalent size in bytes.
# Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000
_HASH_BYTES = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of (`item_id`, `text`) rows.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it falls within an occurrence of a window. Adds or replaces `n_words`,
    `n_hit`, `hit_words` (zero-based positions), `item_ids` (sorted) and `contaminated` (true if
    there are hits and they cover at least `min_hit_percent` of the words). `shingle_words` and
    `max_broadcast_shingles` only affect performance.

    Null and empty texts have no words, so they never match and are not contaminated. Duplicate
    items count once, and items with a null id produce hits but are omitted from `item_ids`. An
    empty benchmark flags nothing. See `cardlake.llm.corpus` for null and duplicate document ids.
    """
    with ScratchScope() as scratch:
        windows = store(_build_benchmark_windows(benchmark, window_words))
        window_shingles = _window_shingles(windows, shingle_words)
        widths, num_shingles = window_shingles.agg(
            collect_set("width"), count_distinct("shingle")
        ).first()
        doc_shingles = _text_shingles(select_texts(docs), widths)
        shingle_hits = _find_shingle_hits(
            doc_shingles,
            window_shingles,
            broadcast=num_shingles <= max_broadcast_shingles,
        )
        if _estimate_size_bytes(windows) <= _HASH_BYTES * max_broadcast_shingles:
            prefixes = scratch.keep(
                _select_rarest_shingles(window_shingles, shingle_hits)
            )
            docs_with_matches = join_results(
                docs, _find_matches(doc_shingles, prefixes)
            )
        else:
            shingle_hits = store(shingle_hits)
            candidates = scratch.keep(
                _find_candidates(
                    shingle_hits,
                    store(_select_rarest_shingles(window_shingles, shingle_hits)),
                )
            )
            docs_with_matches = _verify_candidates(join_results(docs, candidates))

    def get_positions(match: Column) -> Column:
        return sequence(match["start"], match["start"] + match["length"] - 1)

    def union_arrays(arrays: Column) -> Column:
        return coalesce(sort_array(array_distinct(flatten(arrays))), array())

    hit_words = union_arrays(transform("matches", get_positions))
    docs_with_hits = docs_with_matches.withColumn(
        "hit_words", pushdown_barrier(hit_words)
    )
    n_words = zeroifnull("n_words").cast("long")
    n_hit = size("hit_words").cast("long")
    result_columns = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_words": col("hit_words"),
        "item_ids": union_arrays(col("matches.item_ids")),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    }
    return unnest_extra_columns(docs_with_hits, docs, **result_columns)


def extract_words(text_column: str) -> Column:
    """Tokenize a text column into words, lowercasing ASCII only. Null gives an empty array."""
    lowercased = translate(
        coalesce(text_column, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _shingle_hash(words_column: str, start_column: str, width: int) -> Column:
    """Hash `width` words from the start position, or the remaining words if there are fewer."""
    return xxhash64(*(get(words_column, col(start_column) + i) for i in range(width)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` with the `item_ids` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", extract_words("text").alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into one row per `shingle`, with its `offset` and `width`."""
    return (
        windows.withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("offset", explode(sequence(lit(0), size("window") - col("width"))))
        .withColumn("shingle", _shingle_hash("window", "offset", shingle_words))
    )


def _estimate_size_bytes(windows: DataFrame) -> int:
    """Estimate the size of the windows and their item ids from their string representation."""
    serialized = struct("window", "item_ids").cast("string")
    return windows.agg(F.sum(octet_length(serialized))).first()[0] or 0


def _text_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Compute the `shingle` at each word position. Callers must drop `words` before any shuffle."""
    hashes = [_shingle_hash("words", "place", width) for width in sorted(widths) or [1]]
    # There is usually a single width, since only items shorter than a shingle add another.
    shingle = hashes[0] if len(hashes) == 1 else explode(array_distinct(array(*hashes)))
    return (
        texts.select(
            *DOCUMENT_KEYS, pushdown_barrier(extract_words("text")).alias("words")
        )
        .select("*", posexplode("words").alias("place", "word"))
        .select(*DOCUMENT_KEYS, "words", "place", shingle.alias("shingle"))
        .withColumn("n_words", size("words"))
    )


def _find_shingle_hits(
    doc_shingles: DataFrame, window_shingles: DataFrame, broadcast: bool
) -> DataFrame:
    """Return every occurrence of a benchmark `shingle` in the documents."""
    occurrences = doc_shingles.drop("words")
    benchmark_hashes = window_shingles.select("shingle").distinct()
    if broadcast:
        return occurrences.join(F.broadcast(benchmark_hashes), "shingle", "semi")
    return lookup(occurrences, benchmark_hashes, ["shingle"], "semi")


def _select_rarest_shingles(
    window_shingles: DataFrame, shingle_hits: DataFrame
) -> DataFrame:
    """Select the rarest shingle of each window whose shingles all occur in the corpus."""
    frequencies = store(
        shingle_hits.groupBy("shingle").agg(count("*").alias("frequency"))
    )
    # Break ties by lowest offset. A numeric rank, unlike a struct, avoids a sort-based aggregation.
    rank = col("frequency") * size("window") + col("offset")
    return (
        lookup(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("window", "item_ids")
        .agg(
            min_by("shingle", rank).alias("shingle"),
            min_by("offset", rank).alias("offset"),
            every(isnotnull("frequency")).alias("all_seen"),
        )
        .filter("all_seen")
        .drop("all_seen")
    )


def _window_occurs_at(window: Column, start: Column) -> Column:
    """Check whether `window` occurs in `words` at position `start`. Null if `start` is negative."""
    return when(start >= 0, F.slice("words", start + 1, size(window)) == window)


def _find_matches(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `n_words` and the window `matches` for each document with at least one word."""
    start = (col("place") - col("offset")).alias("start")
    match = struct(start, size("window").alias("length"), "item_ids")
    num_partitions = int(
        doc_shingles.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        doc_shingles.join(F.broadcast(prefixes), "shingle", "left")
        .withColumn("match", when(_window_occurs_at(col("window"), start), match))
        # Always keep position 0 so that documents without a match still get a word count.
        .filter((col("place") == 0) | isnotnull("match"))
        # Stop Spark from coalescing these narrow rows into a few tasks with large join tables.
        .repartition(num_partitions, *DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.max("n_words").alias("n_words"), collect_list("match").alias("matches"))
    )


def _find_candidates(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect, per document, the windows whose prefix matches and that fit within its bounds."""
    candidate = struct("start", size("window").alias("length"), "window", "item_ids")
    return (
        lookup(shingle_hits, prefixes, ["shingle"])
        .withColumn("start", col("place") - col("offset"))
        .filter((col("start") >= 0) & (col("start") + size("window") <= col("n_words")))
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_list(candidate).alias("candidates"))
    )


def _verify_candidates(docs: DataFrame) -> DataFrame:
    """Add `n_words` and `matches`, the subset of `candidates` that occur in the document's text."""
    matches = F.filter(
        "candidates",
        lambda candidate: _window_occurs_at(candidate["window"], candidate["start"]),
    )
    tokenized = docs.withColumn("words", pushdown_barrier(extract_words("text")))
    return tokenized.withColumns({"n_words": size("words"), "matches": matches})
