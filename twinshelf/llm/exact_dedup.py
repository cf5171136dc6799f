"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame operations.

The first pass adds each text's hash to a counting Bloom filter and keeps the counters that reach two. The second pass
probes them: a row with any counter below two is guaranteed unique and skips the shuffle. Only the remaining duplicate
candidates are shuffled and compared by SHA-256, so a false positive costs time but never changes the result.

Texts are equal if they are identical after ASCII lower-casing; a null text is treated as empty.
"""

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.documents import nest_in_row_struct, doc_id, text_or_empty
from twinshelf.session import checkpoint, get_task_count

# A hash selects one block of counters and one counter in each of its sectors. At two rows per block, about 0.5% of the
# unique rows are false positives.
SECTORS = 4
SECTOR_BITS = 3
COUNTERS_PER_SECTOR = 1 << SECTOR_BITS
COUNTERS_PER_BLOCK = SECTORS * COUNTERS_PER_SECTOR
ROWS_PER_BLOCK = 2
# Counters are packed into 64-bit words and summed a word at a time.
COUNTER_BITS = 4
COUNTER_LIMIT = (1 << COUNTER_BITS) - 1
COUNTERS_PER_WORD = 64 // COUNTER_BITS

MAX_FILTER_WORDS = 1 << 22
MIN_GROUP_SLICES = 256


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Flag exact duplicates, marking the largest id in each group of equal texts as kept.

    Returns one row per document: doc_id, keep_id, group_size, kept and text_sha256. Null ids sort lowest. Repeated rows
    each count towards `group_size` and get the same `kept` flag. Other columns are ignored, and empty input returns no
    rows.
    """
    digests = checkpoint(docs.select(doc_id().alias("doc_id"), _text_sha256()))
    unique, candidates = split_duplicate_candidates(
        digests, F.xxhash64("text_sha256"), max_filter_words
    )

    # Salt the aggregation and join keys, so that even a skewed group with a third of all rows spreads over many tasks.
    num_salts = max(MIN_GROUP_SLICES, get_task_count(docs.sparkSession))
    candidates = candidates.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(num_salts))
    )
    group_window = Window.partitionBy("text_sha256")
    group_stats = candidates.groupBy("text_sha256", "slice").agg(
        F.max(F.max("doc_id")).over(group_window).alias("keep_id"),
        F.sum(F.count("*")).over(group_window).alias("group_size"),
    )
    grouped = candidates.join(group_stats, ["text_sha256", "slice"]).drop("slice")
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns, regardless of their names.

    Null ids sort lowest, and exactly one row is kept on a tie. Empty input returns no rows.
    """
    # The filter only needs equal texts to share a hash, and full case folding is much cheaper than `translate`.
    casefolded_hash = F.xxhash64(
        F.lower(F.replace(text_or_empty(), F.lit("I"), F.lit("i")))
    )
    unique, candidates = split_duplicate_candidates(
        docs, casefolded_hash, max_filter_words
    )
    deduplicated = (
        nest_in_row_struct(
            candidates, _text_sha256(), F.struct(doc_id()).alias("precedence")
        )
        .groupBy("text_sha256")
        .agg(F.max_by("row", "precedence").alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    df: DataFrame, hash_column: Column, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit hash is guaranteed unique and duplicate candidates, without shuffling either.

    The filter is broadcast, so it is folded into at most `max_filter_words` 64-bit words. Folding only adds false
    positives, which stay rare up to about five duplicated texts per word.
    """
    num_blocks = df.count() // ROWS_PER_BLOCK + 1
    probes = nest_in_row_struct(df, hash_column.alias("hash")).select(
        "row",
        (F.shiftrightunsigned("hash", SECTORS * SECTOR_BITS) % num_blocks).alias(
            "block"
        ),
        _bitwise_or_masks(_counter_bit(sector) for sector in range(SECTORS)).alias(
            "counters"
        ),
    )
    word_index = F.shiftright("block", 1) % max_filter_words
    bits = F.expr(f"shiftleft(counters, {COUNTERS_PER_BLOCK} * CAST(block % 2 AS INT))")
    duplicate_filter = checkpoint(
        _build_duplicate_masks(probes)
        .filter(_all_sectors_nonempty())
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bits).alias("repeated"))
    )
    probed = probes.select("row", word_index.alias("word"), bits.alias("bits")).join(
        F.broadcast(duplicate_filter), "word", "left"
    )
    # With a plain `=`, Spark would infer a null check at the scan, which hashes every text five more times.
    is_candidate = F.expr("(coalesce(repeated, 0) & bits) <=> bits")
    return probed.filter(~is_candidate).select("row.*"), probed.filter(
        is_candidate
    ).select("row.*")


def _build_duplicate_masks(probes: DataFrame) -> DataFrame:
    """Build each `block`'s bitmask of `counters` hit by multiple rows, with all bits set if one may have overflowed."""
    counter_layout = [
        (counter, *divmod(counter * COUNTER_BITS, 64))
        for counter in range(COUNTERS_PER_BLOCK)
    ]

    def sum_packed_counters(word_index: int) -> Column:
        word_counters = (
            (counter, shift)
            for counter, counter_word, shift in counter_layout
            if counter_word == word_index
        )
        increments = " | ".join(
            f"shiftleft(bigint(getbit(counters, {counter})), {shift})"
            for counter, shift in word_counters
        )
        return F.expr(f"try_sum({increments}) AS sums{word_index}")

    duplicate_bits = " | ".join(
        f"shiftleft(bigint((shiftright(sums{word_index}, {shift}) & {COUNTER_LIMIT}) > 1), {counter})"
        for counter, word_index, shift in counter_layout
    )
    mask = f"coalesce(if(hashes <= {COUNTER_LIMIT}, {duplicate_bits}, NULL), {(1 << COUNTERS_PER_BLOCK) - 1})"
    sums = map(sum_packed_counters, range(COUNTERS_PER_BLOCK // COUNTERS_PER_WORD))
    return (
        probes.groupBy("block")
        .agg(F.count("*").alias("hashes"), *sums)
        .selectExpr("block", f"{mask} AS counters")
    )


def _text_sha256() -> Column:
    text = text_or_empty()
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(translated)
    return F.sha2(lowercased, 256).alias("text_sha256")


def _counter_bit(sector: int) -> Column:
    counter_index = f"CAST(shiftright(hash, {sector * SECTOR_BITS}) & {COUNTERS_PER_SECTOR - 1} AS INT)"
    return F.expr(f"shiftleft(1L, {sector * COUNTERS_PER_SECTOR} + {counter_index})")


def _all_sectors_nonempty() -> Column:
    """Check that every sector has a bit set. A block with an empty sector matches no hash and need not be broadcast."""
    masks = (
        ((1 << COUNTERS_PER_SECTOR) - 1) << sector * COUNTERS_PER_SECTOR
        for sector in range(SECTORS)
    )
    return F.least(*(F.col("counters").bitwiseAND(mask) for mask in masks)) > 0


def _bitwise_or_masks(masks: Iterable[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
