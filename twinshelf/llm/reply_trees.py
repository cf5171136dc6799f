"""Find the best root-to-leaf paths in reply trees using pointer-jumping self-joins.

Each iteration joins a message to its current ancestor, takes that ancestor's pointer and adds its path sums. After
log2(depth) joins, each leaf has the length and score of its full path. The leaves are ranked, and the jump tables are
then replayed from the selected leaves to list their messages. Paths are never stored in a single row, and each join
advances only the messages that have not reached a root, so very deep or very wide trees do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.storage import Workspace
from twinshelf.operators.frames import union_by_name, get_top_n_per_key
from twinshelf.operators.matching import MAX_WINDOW_GROUP_LIMIT
from twinshelf.operators.ordered_groups import OrderedGroups

# Message count, score sum and scored-message count on the path from a message to its `above` ancestor (exclusive).
PATH_SUM_COLUMNS = ("depth", "total", "rated")


def node_key(
    message_id: Column | str = "message_id", conv_id: Column | str = "conv_id"
) -> Column:
    """Build a message's composite key. Using a struct makes equality null-safe for both fields."""
    return F.named_struct(F.lit("conv_id"), conv_id, F.lit("message_id"), message_id)


class ReplyTrees:
    """Reply trees built from rows of conv_id, message_id, parent_id and score. Valid while the workspace is open."""

    def __init__(self, workspace: Workspace, links: DataFrame) -> None:
        self._work = workspace
        self._nodes = workspace.table(_nodes(links))
        self._jumps, self._rooted = self._climb()

    def sizes(self) -> DataFrame:
        """Return the message `count` per `conv_id`."""
        return self._nodes.groupBy("node.conv_id").count()

    def best_paths(self, max_branches: int | None) -> DataFrame:
        """Return a row per `node` on each tree's best paths, with path rank (`branch`), path `score` and `position`."""
        path_nodes = self._ranked_leaves(max_branches).select(
            "node", "branch", "score", F.col("depth").alias("position")
        )
        # Apply the longest jumps first, so the row count doubles with each join and stays small until the last few.
        for level, jump_table in reversed(list(enumerate(self._jumps))):
            ancestor = F.struct(
                F.col("above").alias("node"),
                (F.col("position") - 2**level).alias("position"),
            )
            node_and_ancestor = F.inline(
                F.array(F.struct("node", "position"), ancestor)
            )
            path_nodes = (
                path_nodes.join(jump_table, "node", "left")
                .select(node_and_ancestor, "branch", "score")
                .filter("position > 0")
            )
        return path_nodes

    def _climb(self) -> tuple[list[DataFrame], DataFrame]:
        """Return the jump tables (table k holds each 2 ** k-th ancestor) and the nodes with path sums to their root."""
        jump_tables = []
        resolved_dfs = []
        nodes = self._nodes
        previous_count = None
        while True:
            pending = nodes.filter(F.isnotnull("above"))
            resolved_dfs.append(nodes.filter(F.isnull("above")))
            pending_count = pending.count()
            # Each join resolves the topmost pending node of every tree. If the count is unchanged, only cycles remain.
            if pending_count in (0, previous_count):
                return jump_tables, union_by_name(resolved_dfs)
            jump_tables.append(pending.select("node", "above"))
            ancestors = (
                union_by_name([pending, *resolved_dfs])
                .select("node", F.struct("above", *PATH_SUM_COLUMNS))
                .toDF("above", "up")
            )
            updated_sums = (
                (F.col(name) + F.col("up")[name]).alias(name)
                for name in PATH_SUM_COLUMNS
            )
            nodes = self._work.table(
                pending.join(ancestors, "above").select(
                    "node", "up.above", "leaf", *updated_sums
                )
            )
            previous_count = pending_count

    def _ranked_leaves(self, max_branches: int | None) -> DataFrame:
        score = F.try_divide("total", "rated").alias("score")
        leaves = self._rooted.filter("leaf").select(
            F.struct("node.conv_id").alias("tree"), "node", "depth", score
        )
        sort_keys = [
            F.isnull("score"),
            -F.col("score"),
            -F.col("depth"),
            F.col("node.message_id"),
        ]
        if max_branches and max_branches <= MAX_WINDOW_GROUP_LIMIT:
            return self._work.table(
                get_top_n_per_key(leaves, ["tree"], sort_keys, max_branches, "branch")
            )
        ranked = (
            OrderedGroups.measure(leaves, ["tree"], sort_keys)
            .scan(totals={"branch": F.lit(1)})
            .rows
        )
        return self._work.table(
            ranked.filter(F.col("branch") <= max_branches) if max_branches else ranked
        )


def _nodes(links: DataFrame) -> DataFrame:
    """Build one row per message. A referenced but missing parent gets a placeholder root row with depth 0."""
    parent = F.nullif(
        F.col("parent_id").cast(links.schema["message_id"].dataType),
        F.col("message_id"),
    )
    score = F.col("score").cast("double")
    messages = links.groupBy("conv_id", "message_id").agg(
        F.min(parent).alias("parent_id"),
        F.max(F.when(F.abs(score) < float("inf"), score)).alias("score"),
    )
    exploded_ids = F.posexplode(F.array("message_id", "parent_id")).alias(
        "as_parent", "message_id"
    )
    is_own_row = F.col("as_parent") == 0
    own_parent, own_score = (
        F.max(F.when(is_own_row, F.col(name))) for name in ("parent_id", "score")
    )
    return (
        messages.select("conv_id", "parent_id", "score", exploded_ids)
        .filter(is_own_row | F.isnotnull("message_id"))
        .groupBy("conv_id", "message_id")
        .agg(
            F.when(own_parent.isNotNull(), node_key(own_parent)).alias("above"),
            F.every(is_own_row).alias("leaf"),
            F.count_if(is_own_row).alias("depth"),
            F.coalesce(own_score, F.lit(0.0)).alias("total"),
            own_score.isNotNull().cast("long").alias("rated"),
        )
        .select(node_key().alias("node"), "above", "leaf", *PATH_SUM_COLUMNS)
    )
