"""Group rare spelling variants under much more frequent words at edit distance 1."""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.documents import doc_id, text_or_empty
from twinshelf.llm.edit_neighbours import (
    MAX_FILTER_SLOTS,
    REDUCED_ALPHABET_SIZE,
    find_edit_neighbours,
)
from twinshelf.llm.storage import Workspace

# The ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingVariantConfig:
    """Words need at least `min_length` code points and `min_count` occurrences; a canonical form must be at least
    `min_ratio` times as frequent as its variant.

    `symbols` is the reduced alphabet size, and `max_filter_slots` caps the number of 8-byte slots in the broadcast
    filter. These two settings affect only performance.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10
    symbols: int = REDUCED_ALPHABET_SIZE
    max_filter_slots: int = MAX_FILTER_SLOTS

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.symbols, self.max_filter_slots)
            < 1
            or self.min_ratio <= 1
        ):
            raise ValueError(
                f"min_ratio must be above 1 and all other settings at least 1, got {self}"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a row of doc_id and `word` for each maximal run of at least `min_length` letters, lowercasing only A-Z.

    Null or empty text yields no rows, and runs are never split. Null and duplicate ids get no special handling.
    """
    words = F.explode(
        F.regexp_extract_all(
            text_or_empty(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
        )
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(doc_id().alias("doc_id"), words.alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame, config: SpellingVariantConfig = SpellingVariantConfig()
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n, given one row per `word` occurrence (see `extract_words`).

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is a word's
    neighbour count. Its canonical `form` is its most frequent neighbour, provided that neighbour's count, `form_n`, is
    at least `min_ratio` times its own count `n`; otherwise both are null. Ties go to the first in code-point order.
    Its `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, duplicate rows are all counted, and words are compared without truncation. Other
    columns are ignored, and empty input returns no rows.
    """
    with Workspace(occurrences.sparkSession) as workspace:
        vocabulary = workspace.table(
            occurrences.select(
                F.make_valid_utf8(F.col("word").cast("string")).alias("word")
            )
            .filter(F.length("word") >= config.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= config.min_count)
            .withColumn("id", F.monotonically_increasing_id())
        )
        is_candidate_form = F.col("near.n") >= config.min_ratio * F.col("n")
        best_form = F.min(
            F.when(
                is_candidate_form,
                F.struct((-F.col("near.n")).alias("negated_n"), "near.word"),
            )
        )
        words = workspace.table(
            find_edit_neighbours(vocabulary, config.symbols, config.max_filter_slots)
            .groupBy("id")
            .agg(
                F.first("word").alias("word"),
                best_form["word"].alias("form"),
                F.first("n").alias("n"),
                F.count("near").alias("n_near"),
                (-best_form["negated_n"]).alias("form_n"),
            )
        )
        words_with_roots = words.join(_resolve_roots(workspace, words), "word", "left")
        root = F.coalesce("root", "word").alias("root")
        return workspace.lasting_table(
            words_with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _resolve_roots(workspace: Workspace, words: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping. Counts rise along a chain, so it cannot cycle."""
    links = words.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root"), F.lit(True).alias("moved")
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        updated_cols = F.coalesce("further", "root").alias("root"), F.isnotnull(
            "further"
        ).alias("moved")
        links = workspace.table(
            links.join(next_hops, "root", "left").select("word", *updated_cols)
        )
    return links.drop("moved")
