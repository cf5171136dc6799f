"""Remove every passage that occurs more than once in a corpus, using a sparse suffix array (after Lee et al., 2022).

A window is `min_bytes` consecutive UTF-8 bytes of one text. A byte is removed if any window covering it also occurs
elsewhere, in the same document or another. Windows may overlap, and all are evaluated against the original input.

Sorting one suffix per byte would shuffle forty times the corpus size per step, so prefix doubling runs twice on subsets.
The first pass ranks content-sampled suffixes until they are unique or tied past the threshold, which resolves the
interior of every long repeat. Around the unresolved samples, the second pass ranks a suffix every few bytes, up to the
length of the core shared by a group of neighbouring windows. Windows of equal rank are then distinguished by their few
remaining bytes (the flanks). Only the initial ranks and the flank comparison rely on 64-bit fingerprints.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    mark_duplicate_hashes,
    from_strings,
    bounds_to_row_indices,
    concat_ranges,
    mark_run_starts,
    to_binary,
)
from twinshelf.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    nest_in_row_struct,
    row_key_columns,
    select_texts,
    text_or_empty,
)
from twinshelf.llm.prefix_doubling import (
    POSITION_KEY,
    run_prefix_doubling,
    partner_offsets,
    rank_ties,
)
from twinshelf.llm.storage import Workspace
from twinshelf.llm.suffix_samples import SuffixSampling, compute_fingerprints
from twinshelf.llm.tasks import (
    Columns,
    map_batches,
    map_text_batches,
    split_batches_by_text_size,
)
from twinshelf.operators.frames import MAX_BROADCAST_KEYS
from twinshelf.session import checkpoint

MIN_BYTES = 200


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, the maximal removed `spans` (`start`, `stop`) and the `kept` bytes.

    Null text is treated as empty, and text shorter than a window is unchanged. A duplicate row counts as another
    occurrence of its text. Null ids get no special handling, other columns are ignored and empty input returns no rows.
    """
    df = _with_repeated_spans(
        select_texts(docs, *row_key_columns()), SuffixSampling(min_bytes)
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return df.select(
        "doc_id",
        n_bytes,
        "spans",
        _text_without_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document's `text`, preserving all other columns.

    A character is removed entirely if any of its bytes is, and `n_chars`, if present, is recomputed. Documents whose
    entire text is removed are dropped. Those with no repeats are returned unchanged, even if the text is null or empty.
    """
    df = _with_repeated_spans(
        nest_in_row_struct(
            docs, F.make_valid_utf8(text_or_empty()).alias("text"), *row_key_columns()
        ),
        SuffixSampling(min_bytes),
    )
    df = df.select(
        "row",
        (F.size("spans") > 0).alias("cut"),
        _text_without_spans(whole_characters=True).alias("rest"),
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    return df.select(
        F.inline(
            F.when(~F.col("cut"), F.array("row")).when(
                F.col("rest") != "", F.array(updated_row)
            )
        )
    )


def _with_repeated_spans(df: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Add a `spans` column to rows of `ROW_KEY` and `text`, using a broadcast join only if there are few spans."""
    documents = df.select(*ROW_KEY, "text")
    # A common prefix of this length covers every window that starts between one sample and the next.
    target_bytes = sampling.min_bytes + sampling.max_gap
    with Workspace(df.sparkSession) as workspace:
        seeds = rank_ties(workspace, _sample_suffixes(documents, sampling), ["seed"])
        resolved = run_prefix_doubling(
            workspace, seeds, sampling.seed_bytes, target_bytes, sampling.max_gap
        )
        interior_spans = resolved.select(
            *POSITION_KEY, (F.col("position") + target_bytes).alias("stop")
        )
        flanks = _rank_cores(
            workspace,
            _extract_flanks(
                documents,
                _find_unresolved_samples(workspace, seeds, resolved),
                sampling,
            ),
            sampling,
        )
        spans = checkpoint(
            _merge_spans(
                interior_spans.union(
                    _find_duplicate_windows(workspace, flanks, sampling)
                )
            )
        )
    can_broadcast = (
        spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    ) <= MAX_BROADCAST_KEYS
    joined = df.join(F.broadcast(spans) if can_broadcast else spans, ROW_KEY, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _sample_suffixes(documents: DataFrame, sampling: SuffixSampling) -> DataFrame:
    def sample_batch(batch: pa.RecordBatch) -> Columns:
        data, bounds = from_strings(batch["text"])
        text_idx, starts, gaps = sampling.sample(data, bounds)
        seeds = compute_fingerprints(data, starts, sampling.seed_bytes)
        sample_cols = {
            "position": starts - bounds[text_idx],
            "gap": gaps,
            "seed": seeds,
        }
        return {name: batch[name].take(text_idx) for name in ROW_KEY} | sample_cols

    return map_text_batches(
        documents, sample_batch, f"{ROW_KEY_SCHEMA}, position int, gap int, seed long"
    )


def _find_unresolved_samples(
    workspace: Workspace, seeds: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Collect, per document, the `samples` with a duplicate seed whose windows must be compared individually.

    A sample covers the windows that start in its gap, which are resolved if the previous sample is. One copy of each
    set of identical resolved windows is retained, as it may be the only other occurrence of an unresolved window.
    """
    # The marker row for a resolved sample sorts between that sample and the next.
    by_position = Window.partitionBy(*ROW_KEY).orderBy("position", "first")
    is_neighbour = F.lag("position").over(by_position) == F.col("position") - F.col(
        "gap"
    )
    samples = workspace.table(
        seeds.drop("first")
        .unionByName(resolved.select(*POSITION_KEY, "first"), allowMissingColumns=True)
        .withColumn(
            "first_copy", F.when(is_neighbour, F.lag("first").over(by_position))
        )
        .filter(F.isnull("first") & F.coalesce("first_copy", F.lit(True)))
    )
    unresolved_ranks = workspace.table(
        samples.filter(F.isnull("first_copy")).select("rank").distinct()
    )
    return (
        samples.join(unresolved_ranks, "rank")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("position", "gap")).alias("samples"))
    )


def _extract_flanks(
    documents: DataFrame, unresolved_samples: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Emit the unresolved samples' windows, a group of neighbours per row, and the suffixes needed to rank them.

    A window group row has the `position` of the shared core and the `flanks` around it; its first window starts `lead`
    bytes earlier. A suffix row has a `position` and a `seed`. Cores are at fixed offsets before their sample, so they
    align across all copies of a window. They are nearly as long as a window, so the boundaries of a very common
    passage spread over many keys instead of causing skew.
    """
    flank_bytes = sampling.flank_bytes
    core_bytes = sampling.core_bytes
    offsets = partner_offsets(sampling.part_bytes, core_bytes)

    def extract_flanks_and_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in split_batches_by_text_size(batches):
            data, bounds = from_strings(batch["text"])
            position, gap = (
                field.to_numpy() for field in batch["samples"].flatten().flatten()
            )
            group_counts = -(-gap // flank_bytes)
            sample_idx = bounds_to_row_indices(lengths_to_bounds(group_counts))
            lookback = concat_ranges(0, group_counts) * flank_bytes
            text_idx = bounds_to_row_indices(batch["samples"].offsets.to_numpy())[
                sample_idx
            ]
            core_start, lead = (
                bounds[text_idx] + position[sample_idx] - lookback,
                np.minimum(gap[sample_idx] - lookback, flank_bytes) - 1,
            )
            tail = np.minimum(
                bounds[text_idx + 1] - core_start - core_bytes, flank_bytes
            )

            has_window = lead + tail >= flank_bytes
            core_start, lead, tail = (
                column[has_window] for column in (core_start, lead, tail)
            )
            flank_ranges = np.column_stack(
                [core_start - lead, core_start + core_bytes]
            ), np.column_stack([lead, tail])
            flanks = to_binary(
                data[concat_ranges(*map(np.ravel, flank_ranges))],
                lengths_to_bounds(lead + tail),
            )
            yield _position_key_columns(batch, bounds, core_start) | {
                "lead": lead,
                "flanks": flanks,
            }
            suffixes = np.unique(np.add.outer(core_start, offsets))
            yield _position_key_columns(batch, bounds, suffixes) | {
                "seed": compute_fingerprints(data, suffixes, sampling.part_bytes)
            }

    schema = f"{ROW_KEY_SCHEMA}, position int, lead int, flanks binary, seed long"
    return map_batches(
        documents.join(unresolved_samples, ROW_KEY), extract_flanks_and_suffixes, schema
    )


def _position_key_columns(
    batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray
) -> Columns:
    """Convert byte offsets into a batch's concatenated texts to `POSITION_KEY` columns."""
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    return {name: batch[name].take(text_idx) for name in ROW_KEY} | {
        "position": starts - bounds[text_idx]
    }


def _rank_cores(
    workspace: Workspace, flanks_and_suffixes: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Return the window groups with a duplicate core, with its rank as `core` and the first window's `position`."""
    flanks_and_suffixes = workspace.table(flanks_and_suffixes)
    with Workspace(flanks_and_suffixes.sparkSession) as ranking_workspace:
        seeds = rank_ties(
            ranking_workspace,
            flanks_and_suffixes.filter(F.isnotnull("seed")).select(
                *POSITION_KEY, "seed"
            ),
            ["seed"],
        )
        cores = run_prefix_doubling(
            ranking_workspace, seeds, sampling.part_bytes, sampling.core_bytes
        )
        ranked = flanks_and_suffixes.filter(F.isnull("seed")).join(
            cores.select(*POSITION_KEY, F.col("rank").alias("core")).distinct(),
            POSITION_KEY,
        )
        return workspace.table(
            ranked.withColumn("position", F.col("position") - F.col("lead")).drop(
                "seed"
            )
        )


def _find_duplicate_windows(
    workspace: Workspace, flanks: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Return the spans of windows that duplicate another window with the same core.

    Tasks compare the sorted flanks batch by batch. A batch's first and last cores may continue in other batches, across
    any number of tasks, so their distinct windows are also ranked globally.
    """
    flank_bytes = sampling.flank_bytes

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, bounds = from_strings(batch["flanks"])
            window_counts = np.diff(bounds) - flank_bytes + 1
            row_idx, window_offset = bounds_to_row_indices(
                lengths_to_bounds(window_counts)
            ), concat_ranges(0, window_counts)
            position, core, lead = (
                batch[name].to_numpy()[row_idx] for name in ("position", "core", "lead")
            )
            position = position + window_offset
            window_hash = combine_hashes(
                [
                    lead - window_offset,
                    compute_fingerprints(
                        data, bounds[row_idx] + window_offset, flank_bytes
                    ),
                ]
            ).view(np.int64)
            is_duplicate, is_first = mark_duplicate_hashes(window_hash, core)

            # Windows in the same row overlap, so a row's duplicate windows merge into a single span.
            duplicate_idx = np.flatnonzero(is_duplicate)
            is_span_start = mark_run_starts(row_idx[duplicate_idx])
            starts, ends = (
                duplicate_idx[is_span_start],
                duplicate_idx[np.roll(is_span_start, -1)],
            )
            span_cols = {
                "position": position[starts],
                "stop": position[ends] + sampling.min_bytes,
            }
            yield {
                name: batch[name].take(row_idx[starts]) for name in ROW_KEY
            } | span_cols

            at_boundary = is_first & ((core == core[0]) | (core == core[-1]))
            boundary_cols = {
                "position": position[at_boundary],
                "core": core[at_boundary],
                "window": window_hash[at_boundary],
            }
            yield {
                name: batch[name].take(row_idx[at_boundary]) for name in ROW_KEY
            } | boundary_cols

    schema = f"{ROW_KEY_SCHEMA}, position int, stop int, core long, window long"
    batch_results = workspace.table(
        map_batches(flanks.orderBy("core", *POSITION_KEY), compare_windows, schema)
    )
    cross_batch_duplicates = rank_ties(
        workspace,
        batch_results.filter(F.isnull("stop")).drop("stop"),
        ["core", "window"],
    )
    in_batch_spans = batch_results.filter(F.isnotnull("stop")).select(
        *POSITION_KEY, "stop"
    )
    return in_batch_spans.union(
        cross_batch_duplicates.select(
            *POSITION_KEY, F.col("position") + sampling.min_bytes
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    by_position = Window.partitionBy(*ROW_KEY).orderBy("position", "stop")
    previous_max_stop = F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_a_gap", F.col("position") > previous_max_stop)
        .withColumn("run", F.count_if("after_a_gap").over(by_position))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(
                F.min("position").alias("start"), F.max("stop").alias("stop")
            ).alias("span")
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _text_without_spans(whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `spans` as a string, guaranteed valid UTF-8 only with `whole_characters`."""
    starts = F.array_prepend(F.col("spans.stop"), 0)
    stops = F.array_append(F.col("spans.start"), F.octet_length("text"))

    def align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
        """Return the nearest offset in the given direction that is not a UTF-8 continuation byte."""
        candidates = [offset + direction * distance for distance in range(4)]
        return F.coalesce(
            *(
                F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    def extract_segment(data: Column, start: Column, stop: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(data, start, 1)
            stop = align_to_char_boundary(data, stop, -1)
        return F.substring(data, start + 1, stop - start).cast("string")

    def concat_segments(data: Column) -> Column:
        return F.array_join(
            F.zip_with(
                starts, stops, lambda start, stop: extract_segment(data, start, stop)
            ),
            "",
        )

    # Bind the bytes to a lambda argument so they are copied once rather than once per span.
    remaining_text = F.transform(
        F.array(F.col("text").cast("binary")), concat_segments
    )[0]
    return F.when(F.size("spans") > 0, remaining_text).otherwise(F.col("text"))
