"""Format the top branches of reply trees as training conversations with loss masks, using only DataFrame operations.

Branches are selected using only ids and scores; the message texts are joined at the end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.chat_template import ChatTemplate
from twinshelf.llm.reply_trees import ReplyTrees, node_key
from twinshelf.llm.storage import Workspace
from twinshelf.operators.frames import broadcast_if_small, union_by_name
from twinshelf.operators.ordered_groups import OrderedGroups

# The texts of a tree up to this size are shuffled once, to a single task. Larger trees are spread across tasks, at the
# cost of a second shuffle. The threshold does not affect the result.
MAX_TREE_SIZE_PER_TASK = 2_000
MAX_TURN = 2**63 - 1

BRANCH_POSITION_COLUMNS = ("branch", "score", "position")


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    max_tree_per_task: int = MAX_TREE_SIZE_PER_TASK,
) -> DataFrame:
    """Format the top `branches` branches of each reply tree, or all of them if `branches` is None.

    `messages` has conv_id, message_id, parent_id, role, text and score. Returns one row per branch, with conv_id,
    branch, score, n_turns, text and loss_spans.

    A branch is a root-to-leaf path, scored by the mean of its messages' finite scores. Branches are ranked from 1 by
    score, nulls last; ties are broken by the longer branch, then by the smaller leaf id. `loss_spans` holds the `start`
    and `stop` of each span to train on, as zero-based code point offsets into `text`. Trees can be any size, but each
    branch must fit in a row.

    A message is a root if its parent is null, missing or itself. Messages in or below a cycle belong to no branch. Rows
    with a duplicate id count as one message, with the minimum parent and the maximum score; each row produces a turn,
    ordered by role and text. A null role or text is treated as empty, a null id is a valid id, and texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    if branches is not None and branches < 1:
        raise ValueError(
            f"branches must be at least 1, or None for all, got {branches}"
        )
    with Workspace(messages.sparkSession) as workspace:
        edges = messages.select("conv_id", "message_id", "parent_id", "score")
        return _format_top_branches(
            workspace, edges, messages, template, branches, max_tree_per_task
        )


def format_turns(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) like `format_reply_trees`.

    Each turn replies to the previous one, and every row is kept. Turn numbers may have gaps, rows with the same turn
    are ordered by role and text, and null turns sort last.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN))
    messages = df.select("conv_id", turn.alias("message_id"), "role", "text")
    with Workspace(df.sparkSession) as workspace:
        turns = _with_tree_key(
            workspace.table(messages.select("conv_id", "message_id").distinct())
        )
        ordered_turns = OrderedGroups.measure(turns, ["tree"], [F.col("message_id")])
        edges = ordered_turns.scan(
            before={"parent_id": F.col("message_id")}
        ).rows.withColumn("score", F.lit(None))
        return _format_top_branches(
            workspace, edges, messages, template, 1, MAX_TREE_SIZE_PER_TASK
        )


def _format_top_branches(
    workspace: Workspace,
    edges: DataFrame,
    messages: DataFrame,
    template: ChatTemplate,
    branches: int | None,
    max_tree_per_task: int,
) -> DataFrame:
    trees = ReplyTrees(workspace, edges)
    positions = workspace.lasting_table(
        trees.best_paths(branches).select(
            "node.*", F.struct(*BRANCH_POSITION_COLUMNS).alias("place")
        )
    )
    large_trees = broadcast_if_small(
        _with_tree_key(trees.sizes())
        .filter(F.col("count") > max_tree_per_task)
        .select("tree")
    )
    content_columns = (
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("role", "text")
    )
    texts = messages.select("conv_id", "message_id", *content_columns).fillna(
        "", ["role", "text"]
    )

    def join_large_trees(how: str) -> list[DataFrame]:
        return [
            _with_tree_key(df).join(large_trees, "tree", how).drop("tree")
            for df in (texts, positions)
        ]

    positioned_turns = _join_positions_by_tree(
        *join_large_trees("anti")
    ), _join_positions_by_message(*join_large_trees("semi"))
    return union_by_name(
        _render_branches(turns, template) for turns in positioned_turns
    )


def _with_tree_key(df: DataFrame) -> DataFrame:
    return df.withColumn("tree", F.struct("conv_id"))


def _join_positions_by_tree(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each text to its branch positions using a window, so that all later steps can reuse the partitioning."""
    message_positions = F.collect_list("place").over(
        Window.partitionBy("conv_id", "message_id")
    )
    combined = (
        union_by_name([texts, positions])
        .repartition("conv_id")
        .withColumn("places", message_positions)
    )
    return combined.filter(F.isnull("place")).select(
        "conv_id", "role", "text", F.inline("places")
    )


def _join_positions_by_message(texts: DataFrame, positions: DataFrame) -> DataFrame:
    joined = texts.withColumn("node", node_key()).join(
        positions.select(node_key().alias("node"), "place"), "node"
    )
    return joined.select("conv_id", "role", "text", "place.*")


def _render_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    branch_window = Window.partitionBy("conv_id", "branch").orderBy(
        "position", "role", "text"
    )
    cumulative_window = branch_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    excluded_suffix_length = 0 if template.learn_turn_end else len(template.turn_end)
    start = F.col("end") - F.col("size") + F.length("header")
    stop = F.col("end") - excluded_suffix_length
    loss_span = F.when(
        F.col("role").isin(list(template.learned_roles)),
        F.struct(start.alias("start"), stop.alias("stop")),
    )
    rendered_turns = F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"]
    return (
        turns.withColumn("header", template.header(F.col("role")))
        .withColumn(
            "piece",
            F.concat(
                "header", template.escape(F.col("text")), F.lit(template.turn_end)
            ),
        )
        .withColumn("size", F.length("piece"))
        .withColumn("end", len(template.begin) + F.sum("size").over(cumulative_window))
        .groupBy("conv_id", "branch")
        .agg(
            F.max("score").alias("score"),
            F.count("*").alias("n_turns"),
            F.concat(F.lit(template.begin), F.array_join(rendered_turns, "")).alias(
                "text"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .withColumn("branch", F.col("branch").cast("long"))
    )
