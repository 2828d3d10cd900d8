"""Chat formatting: every chosen branch of a reply tree becomes one training conversation.

A tree is a table of messages with a parent each.  Self-joins double the
distance that each message can jump towards its root, so a thread of depth d
takes about log2(d) joins, and paths are kept as rows, never as growing arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import stored

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Make control strings harmless: ``<|`` gets a backslash inside, ``<\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_messages(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Turn linear conversations into reply trees without branches: each row answers the one before.

    Rows sort by ``order`` (null first), then by role and text, so repeated turns
    are all kept, in a fixed order.  Null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.row_number().over(Window.partitionBy(tree).orderBy(order, role, text)).cast("long")
    return (turns.select(F.col(tree).alias("tree"), place.alias("message"), role.alias("role"), text.alias("text"))
            .withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))
            .withColumn("score", F.lit(0.0)))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """One row per message of every root-to-leaf path: tree, leaf, message, height (0 at the leaf).

    ``messages`` has tree, message, parent.  A parent that is null or not in the
    table makes a root.  Messages whose parents form a circle have no leaf and so
    give no path; an empty table gives none.
    """
    links = messages.select("tree", "message", "parent").distinct()
    known = links.select("tree", F.col("message").alias("parent")).distinct()
    jumps = [stored(links.join(known, ["tree", "parent"], "left_semi").select("tree", "message", F.col("parent").alias("up")), "jump")]
    most = max(1, links.count()).bit_length()
    while len(jumps) < most:
        last = jumps[-1]
        further = stored(last.alias("a").join(last.alias("b"), (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.message")))
                         .select("a.tree", "a.message", "b.up"), "jump")
        if further.isEmpty():
            break
        jumps.append(further)
    parents = jumps[0].select("tree", F.col("up").alias("message")).distinct()
    paths = (links.select("tree", "message").distinct().join(parents, ["tree", "message"], "left_anti")
             .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height")))
    for level in reversed(range(len(jumps))):  # each distance is a sum of powers of two, so each ancestor comes once
        step = paths.join(jumps[level], ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("height") + 2 ** level).alias("height"))
        paths = stored(paths.unionByName(step), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format root-to-leaf paths as conversations with a loss mask.

    ``messages``: tree, message, parent, role, text, score.  ``branches`` keeps
    the best paths of each tree by mean score (ties: smaller leaf); None keeps
    all.  Returns tree, leaf, rank, score, formatted, and ``loss``, the spans
    (start, length in code points) of assistant texts in ``formatted``.
    Null texts and roles count as empty, null scores as 0.
    """
    paths = root_to_leaf_paths(messages).join(
        messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "message"])
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    grouped = (paths.groupBy("tree", "leaf")
               .agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text"))).alias("turns"))
               .withColumn("rank", F.row_number().over(best)))
    if branches is not None:
        grouped = grouped.filter(F.col("rank") <= branches)
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE))
    parts = grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body"))))
    # positions: what stands before turn i is the joined length of all earlier turns
    parts = parts.withColumn("sizes", F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)))
    starts = F.transform("turns", lambda t, i: F.struct(
        t["role"].alias("role"),
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, x: a + x) + F.length(t["head"])).alias("start"),
        F.length(t["body"]).alias("length")))
    spans = F.transform(F.filter(starts, lambda s: s["role"] == "assistant"), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return parts.select("tree", "leaf", "rank", "score", text.alias("formatted"), spans.alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``loss_text``, both unescaped."""
    pieces = F.filter(F.split("formatted", r"<\|start\|>"), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, MESSAGE, -1), END, 1)).alias("text")))
    masked = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(masked, ""))
