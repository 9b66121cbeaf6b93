"""Chat formatting of reply trees.

Messages name the message they reply to. Self-joins that double their reach each time list the
messages from every leaf up to its root; the branches of a tree are ranked by score, and each
chosen one becomes a conversation with a mask over what the assistant says.

A formatted turn is ``<|turn|>role<|says|>text<|end|>``. Where a role or text has ``<|`` itself,
a backslash goes between the two signs, one more if some are there already, so that reading a
conversation back gives its turns as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.llm.stored import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def replies_by_turn(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``turn``, ``role``, ``text`` as messages, each a reply to the one before.

    Rows of equal turn follow by role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                         "role", "text", F.lit(0.0).alias("score"))
            .withColumn("reply_to", F.when(F.col("message") > 1, F.col("message") - 1)))


def _climb(up: DataFrame, reach: int) -> DataFrame:
    """From links of messages to the one ``reach`` above them, those to the one twice as far.

    ``lowest`` is the smallest message that lies on the way. Messages with fewer above them drop out.
    """
    above = up.select("tree", F.col("message").alias("reply_to"), F.col("reply_to").alias("above"), F.col("lowest").alias("further"))
    return stored(up.join(above, ["tree", "reply_to"]).select(
        "tree", "message", F.col("above").alias("reply_to"), F.least("lowest", "further").alias("lowest")), f"replies-{2 * reach}")


def branches(messages: DataFrame) -> DataFrame:
    """Every path from a leaf to its root: ``tree``, ``leaf``, ``message`` and its ``distance`` from
    the leaf. ``messages`` has ``tree``, ``message`` (unique in its tree) and ``reply_to``.

    Where messages reply to each other in a circle, the smallest of them counts as a root.
    """
    links = stored(messages.select("tree", "message", "reply_to"), "replies")
    parents = links.select("tree", F.col("reply_to").alias("message")).filter("message is not null").distinct()
    path = stored(links.select("tree", "message").join(parents, ["tree", "message"], "left_anti")
                  .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("distance")), "leaves")
    up, reach = links.filter("reply_to is not null").withColumn("lowest", F.col("reply_to")), 1
    longest = links.groupBy("tree").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    while not up.isEmpty():
        if reach > longest:
            # Who still has someone above is in a circle or below one, and the one above is inside.
            roots = up.select("tree", F.col("reply_to").alias("message")).distinct().join(up, ["tree", "message"]) \
                      .filter("message = lowest").select("tree", "message", F.lit(True).alias("root"))
            return branches(links.join(roots, ["tree", "message"], "left")
                            .withColumn("reply_to", F.when(F.col("root").isNull(), F.col("reply_to"))))
        path = stored(path.unionByName(path.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("reply_to").alias("message"), (F.col("distance") + reach).alias("distance"))), "branches")
        up, reach = _climb(up, reach), 2 * reach
    return path


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the best branches of each reply tree.

    ``messages`` has ``tree`` (not null), ``message``, ``reply_to``, ``role``, ``text`` and
    ``score``. Branches rank by the sum of their scores, then the longer and the earlier one first.
    Returns ``tree``, ``leaf``, ``formatted`` and ``loss_mask``, the spans (``start``, ``length``
    in code points) of what the assistant says. Null texts and roles count as empty.
    """
    messages = stored(messages, "messages")
    full = branches(messages).join(messages.drop("reply_to"), ["tree", "message"])
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf")
    chosen = stored(full.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"),
                                                     F.count("*").alias("n"))
                    .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_tree)
                    .select("tree", "leaf"), "chosen-branches")
    clean = lambda name: escape(F.coalesce(name, F.lit("")))
    parts = (full.join(chosen, ["tree", "leaf"])
             .withColumn("head", F.concat(F.lit(TURN), clean("role"), F.lit(SAYS))).withColumn("said", clean("text"))
             .withColumn("piece", F.concat("head", "said", F.lit(END))))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(F.col("at").cast("int").alias("start"),
                                                         F.length("said").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "piece", span.alias("span"))))
    return (parts.withColumn("at", start).groupBy("tree", "leaf").agg(turns.alias("turns"))
            .select("tree", "leaf", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                    F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_mask")))


def read_back(conversations: DataFrame) -> DataFrame:
    """Add the ``turns`` (``role``, ``text``) and the ``loss_texts`` read from formatted conversations."""
    part = lambda turn, k: unescape(F.get(F.split(F.substring_index(turn, END, 1), r"<\|says\|>"), F.lit(k)))
    turns = F.filter(F.split("formatted", r"<\|turn\|>"), lambda turn, k: k > 0)
    return (conversations.withColumn("turns", F.transform(turns, lambda t: F.struct(part(t, 0).alias("role"),
                                                                                    part(t, 1).alias("text"))))
            .withColumn("loss_texts", F.transform("loss_mask", lambda s: unescape(
                F.substring(F.col("formatted"), s["start"] + 1, s["length"])))))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn and describe what can be read back from the output.

    ``conv_id``, ``n_turns``, ``turns_sha256`` of role and text each followed by a line end,
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, ``formatted_chars``.
    """
    read = read_back(format_trees(replies_by_turn(turns)))
    spoken = F.array_join("loss_texts", "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length(spoken).cast("long").alias("loss_chars"),
                       F.sha2(spoken, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
