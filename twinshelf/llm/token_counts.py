"""Exact token counts, updated incrementally after edits without re-tokenizing whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. Leaves are split after whitespace, which no
token spans, and every node stores the character and token counts of its subtree. An edit locates the affected leaves
by character offset, re-tokenizes only those, and updates the counts of their ancestors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import lengths_to_bounds, from_lists, to_lists
from twinshelf.llm.documents import select_texts
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.llm.tokenization import WordTokenizer, make_tokenizer_loader

WORDS_PER_LEAF = 16
LEAF_PATTERN = re.compile(rf"(?:\S*+\s++){{1,{WORDS_PER_LEAF}}}|\S+", re.ASCII)
# Maximum number of new leaves that can be merged into one existing leaf before the tree is rebuilt.
MAX_LEAF_GROWTH = 4

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
TREES_SCHEMA = "doc_id long, text string, tree array<int>, n_tokens long"
REVISED_SCHEMA = f"{TREES_SCHEMA}, n_tokens_before long, n_chars_encoded long"
CHARS, TOKENS = 0, 1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, edits: Column | None = None
) -> DataFrame:
    """Return one row per document: doc_id, text, its segment `tree` and `n_tokens`, excluding special tokens.

    If the edits are already known, pass their column as `edits` to get the result of `apply_edits` in a single pass.
    Null text becomes an empty string with no tokens. Rows with null or duplicate ids are counted like any other, extra
    columns are ignored, and empty input returns no rows.
    """
    get_tokenizer = make_tokenizer_loader(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        trees = _build_trees(batch["text"], get_tokenizer())
        if "edits" in batch.column_names:
            return _apply_batch_edits(batch, trees, get_tokenizer())
        return {"doc_id": batch["doc_id"], "text": batch["text"]} | _build_tree_columns(
            trees
        )

    if edits is None:
        return map_text_batches(select_texts(docs), count_batch_tokens, TREES_SCHEMA)
    return map_text_batches(
        select_texts(docs, _cast_edits(edits)), count_batch_tokens, REVISED_SCHEMA
    )


def apply_edits(counts_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's `edits` to the output of `count_tokens` or a previous call, and return the updated rows.

    An edit replaces `length` characters at `start` (zero-based, in code points) with its `replacement`. Edits apply in
    order, each to the result of the previous one. Out-of-range positions are clamped. A null start defaults to the end
    of the text, a null length to 0 and a null replacement to an empty string; null edits and a null list are no-ops.
    Adds `n_tokens_before` and `n_chars_encoded`, the number of re-tokenized characters. Extra columns are dropped.

    A null or empty `tree`, such as a new document's after a left join, is first built from the text. Null text is
    treated as empty, rows with null or duplicate ids are edited independently, and empty input returns no rows.
    """
    get_tokenizer = make_tokenizer_loader(counts_df.sparkSession, tokenizer_path)

    def edit_batch(batch: pa.RecordBatch) -> Columns:
        nodes, bounds = from_lists(batch["tree"])
        new_trees = iter(
            _build_trees(batch["text"].filter(np.diff(bounds) == 0), get_tokenizer())
        )
        nodes_per_doc = np.split(nodes.copy(), bounds[1:-1])
        trees = [
            SegmentTree(row.reshape(-1, 2)) if len(row) else next(new_trees)
            for row in nodes_per_doc
        ]
        return _apply_batch_edits(batch, trees, get_tokenizer())

    return map_text_batches(
        select_texts(counts_df, "tree", _cast_edits(F.col("edits"))),
        edit_batch,
        REVISED_SCHEMA,
    )


class SegmentTree:
    """Tree of character and token counts. Node 1 is the root, node i has children 2i and 2i + 1; leaves come last."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (character count, token count) rows, padded to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), dtype=np.int32))
        tree._store(0, width, leaves)
        return tree

    @property
    def width(self) -> int:
        """The number of leaves."""
        return len(self.nodes) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and character span of the leaf containing `position`, clamped to the last character."""
        char_count = self.nodes[:, CHARS].item
        width = self.width
        position = min(position, char_count(1) - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= start + char_count(node):
                start += char_count(node)
                node += 1
        return node - width, start, start + char_count(node)

    def replace(self, first: int, end: int, leaves: np.ndarray) -> None:
        """Replace the leaves in [`first`, `end`), merging adjacent new leaves or rebuilding if they do not fit."""
        growth = -(-len(leaves) // (end - first))
        if growth > MAX_LEAF_GROWTH:
            old_leaves = self.nodes[self.width :]
            spliced = np.concatenate([old_leaves[:first], leaves, old_leaves[end:]])
            self.nodes = self.over(spliced[spliced[:, CHARS] > 0]).nodes
        else:
            self._store(
                first,
                end,
                (
                    np.add.reduceat(leaves, range(0, len(leaves), growth))
                    if growth > 1
                    else leaves
                ),
            )

    def _store(self, first: int, end: int, leaves: np.ndarray) -> None:
        nodes = self.nodes
        low = self.width + first
        high = self.width + end
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            np.add(
                nodes[2 * low : 2 * high : 2],
                nodes[2 * low + 1 : 2 * high : 2],
                out=nodes[low:high],
            )


@dataclass
class _Document:
    text: str
    tree: SegmentTree
    edits: list[dict]
    chars_encoded: int = 0

    def splice(
        self, start: int | None, length: int | None, replacement: str | None
    ) -> tuple[int, int, list[str]]:
        """Edit the text, and return the range of invalidated leaves and the texts of their replacements.

        The range includes the leaf of the first character after the edit, as the edit may have joined two words.
        """
        start = len(self.text) if start is None else min(max(start, 0), len(self.text))
        stop = min(start + max(length or 0, 0), len(self.text))
        first_leaf, region_start, _ = self.tree.locate(start)
        last_leaf, _, region_stop = self.tree.locate(stop)
        region = (
            self.text[region_start:start]
            + (replacement or "")
            + self.text[stop:region_stop]
        )
        self.text = self.text[:region_start] + region + self.text[region_stop:]
        self.chars_encoded += len(region)
        return first_leaf, last_leaf + 1, _split_into_leaves(region)


def _build_trees(texts: pa.Array, tokenizer: WordTokenizer) -> list[SegmentTree]:
    leaves = [_split_into_leaves(text) for text in texts.to_pylist()]
    return (
        [
            SegmentTree.over(counts)
            for counts in _count_leaf_chars_and_tokens(leaves, tokenizer)
        ]
        if leaves
        else []
    )


def _apply_batch_edits(
    batch: pa.RecordBatch, trees: list[SegmentTree], tokenizer: WordTokenizer
) -> Columns:
    """Apply a batch's edits and return the `REVISED_SCHEMA` columns. Modifies `trees` in place."""
    n_tokens_before = [tree.nodes.item(1, TOKENS) for tree in trees]
    rows = zip(batch["text"].to_pylist(), trees, batch["edits"].to_pylist())
    documents = [_Document(text, tree, edits or []) for text, tree, edits in rows]
    _apply_edits_in_rounds(documents, tokenizer)
    return _build_tree_columns(trees) | {
        "doc_id": batch["doc_id"],
        "text": [document.text for document in documents],
        "n_tokens_before": n_tokens_before,
        "n_chars_encoded": [document.chars_encoded for document in documents],
    }


def _apply_edits_in_rounds(
    documents: list[_Document], tokenizer: WordTokenizer
) -> None:
    """Apply every document's first edit, then its second and so on, with one tokenizer call per round."""
    for edit_index in count():
        documents = [
            document for document in documents if edit_index < len(document.edits)
        ]
        if not documents:
            return
        starts, ends, regions = zip(
            *(document.splice(**document.edits[edit_index]) for document in documents)
        )
        for document, start, end, leaves in zip(
            documents, starts, ends, _count_leaf_chars_and_tokens(regions, tokenizer)
        ):
            document.tree.replace(start, end, leaves)


def _split_into_leaves(text: str) -> list[str]:
    return LEAF_PATTERN.findall(text) or [""]


def _count_leaf_chars_and_tokens(
    leaves: Sequence[list[str]], tokenizer: WordTokenizer
) -> list[np.ndarray]:
    """Return an array of (character count, token count) rows for each list of leaf texts."""
    texts = list(chain.from_iterable(leaves))
    counts = np.column_stack(
        [
            np.fromiter(map(len, texts), np.int64),
            tokenizer.counts(pa.array(texts, pa.string())),
        ]
    )
    return np.split(
        counts,
        np.cumsum([len(doc_leaves) for doc_leaves in leaves[:-1]], dtype=np.int64),
    )


def _build_tree_columns(trees: list[SegmentTree]) -> Columns:
    flat_trees = [tree.nodes.ravel() for tree in trees]
    return {
        "tree": to_lists(
            np.concatenate(flat_trees),
            lengths_to_bounds(np.array([len(nodes) for nodes in flat_trees])),
        ),
        "n_tokens": [tree.nodes.item(1, TOKENS) for tree in trees],
    }


def _cast_edits(edits: Column) -> Column:
    """Select the struct fields by name, in the order of `EDITS_TYPE`, and cast to that type."""
    ordered_edits = F.transform(
        edits, lambda edit: F.struct(edit["start"], edit["length"], edit["replacement"])
    )
    return ordered_edits.cast(EDITS_TYPE).alias("edits")
